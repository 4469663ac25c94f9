"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import saved

PARTS = 4


class Codes:
    """Signs of rotated vectors, with a rotation that keeps them close to the vectors.

    ``radius`` is the Hamming distance within which the true neighbours of sample
    vectors have their codes, but for ``miss`` of them.
    """

    def __init__(self, sample: np.ndarray, k: int, bits: int = 64, rounds: int = 30, miss: float = 0.02):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.centre = unit.mean(axis=0)
        _, _, axes = np.linalg.svd(unit - self.centre, full_matrices=False)
        self.bits = min(bits, len(axes))
        self.turn = axes[: self.bits].T
        flat = (unit - self.centre) @ self.turn
        spin = np.linalg.qr(np.random.default_rng(0).normal(size=(self.bits, self.bits)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ spin))
            spin = left @ right
        self.turn = self.turn @ spin
        codes, asked = self.of(sample), np.arange(0, len(sample), max(1, len(sample) // 500))
        likeness = unit[asked] @ unit.T
        likeness[np.arange(len(asked)), asked] = -2
        near = np.argsort(-likeness, axis=1)[:, : min(k, len(sample) - 1)]
        apart = np.bitwise_count(codes[asked][:, None] ^ codes[near])
        self.radius = int(np.quantile(apart, 1 - miss)) if apart.size else self.bits

    def of(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        signs = np.zeros((len(vectors), 64), np.uint8)
        signs[:, : self.bits] = (unit - self.centre) @ self.turn > 0
        order = np.arange(64).reshape(-1, PARTS).T.ravel()  # deal used bits to all parts
        return np.ascontiguousarray(np.packbits(signs[:, order], axis=1)).view(np.uint64).ravel()


class MultiIndex:
    """Codes indexed by each of their parts.

    A code within a radius differs from the asked one in at most a part's share of
    it in at least one part, so probing every part that far finds all of them.
    """

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        for part in codes.view(np.uint16).reshape(-1, PARTS).T:
            order = np.argsort(part, kind="stable")
            keys, starts = np.unique(part[order], return_index=True)
            self.tables.append((order, keys, starts, np.append(starts[1:], len(order))))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        hit = np.zeros(len(self.codes), bool)
        for part, (order, keys, starts, ends) in zip(np.array([code]).view(np.uint16), self.tables):
            close = np.bitwise_count(keys ^ part) <= radius // PARTS
            starts, sizes = starts[close], (ends - starts)[close]
            hit[order[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = True
        found = np.nonzero(hit)[0]
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]


def thinned(rows: DataFrame, count: int, wanted: int) -> DataFrame:
    """About twice the ``wanted`` rows out of ``count``, or all if there are fewer, by the hash of ``row``.

    Each task of a sorted limit sends as many rows as the limit to the driver.  Rows left
    out before it keep that from growing with the table.
    """
    return rows.where(F.pmod(F.xxhash64("row"), F.lit(max(1, count // (2 * wanted)))) == 0)


def nearest(
    vectors: DataFrame,
    queries: str,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 4000,
    block_rows: int = 16384,
    query_rows: int = 1024,
) -> DataFrame:
    """Find the ``k`` rows with the largest cosine for each row that meets ``queries``.

    ``queries`` is an SQL condition on ``id``.  The rotation is learned from at most
    ``sample_rows`` rows; all rows are indexed, in blocks, and every block of
    queries probes every block of rows.  A query that finds fewer than ``k`` codes
    in a block probes further out.  Candidates are ranked by the cosine of the
    original vectors in double precision, ties by the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.  Vectors that are
    null, zero, hold a null or non-finite component, or have another length than
    most take no part.  Repeated rows are rows of their own.  Only the ``k`` + 1
    smallest ids of equal vectors are kept as candidates, as no others can be among
    the nearest.
    """
    value = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), value.alias("v")).where(
        "size(v) > 0 AND forall(v, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(v, x -> x <> 0)"
    )
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query bigint, query_id bigint, id bigint, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    rows = rows.where(F.size("v") == lengths["n"])
    few = thinned(rows, lengths["count"], sample_rows)
    sample = few.orderBy(F.xxhash64("v"), "row").limit(sample_rows).select("v").toPandas()
    codes = Codes(np.stack(sample["v"].to_numpy()), k)
    same = "row_number() OVER (PARTITION BY v ORDER BY id NULLS LAST, row)"
    blocks = -(-lengths["count"] // block_rows)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "block": group["block"][:1], "ids": [group["id"].fillna(-1).to_numpy(np.int64).tobytes()],
            "rows": [group["row"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(group["v"].to_numpy()).tobytes()],
        })

    packed = "block bigint, ids binary, rows binary, vectors binary"
    dealt = lambda df, n: df.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n))).groupBy("block").applyInPandas(pack, packed)
    candidates = rows.withColumn("nth", F.expr(same)).where(F.col("nth") <= k + 1).where("id IS NOT NULL").drop("nth")
    asked = rows.where(queries)
    index = saved(dealt(candidates, blocks), "vector-blocks")
    questions = dealt(asked, -(-max(1, asked.count()) // query_rows)).select(
        F.col("block").alias("q"), F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"), F.col("vectors").alias("q_vectors"),
        F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
    )

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        found = []
        for one in pair.itertuples():
            ids, own, q_ids, q_own = (np.frombuffer(x, np.int64) for x in (one.ids, one.rows, one.q_ids, one.q_rows))
            data, asked = (np.frombuffer(x).reshape(len(n), -1) for x, n in ((one.vectors, ids), (one.q_vectors, q_ids)))
            sizes, table = np.sqrt((data * data).sum(axis=1)), MultiIndex(codes.of(data))
            for query_id, row, vector, code in zip(q_ids, q_own, asked, codes.of(asked)):
                radius = codes.radius
                while len(near := table.within(code, radius)) < min(k + 1, len(ids)):
                    radius += PARTS
                near = near[own[near] != row]
                score = (data[near] * vector).sum(axis=1) / (sizes[near] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query": row, "query_id": query_id, "id": ids[near][best], "score": score[best]}))
        return pd.concat(found)

    near = questions.join(index, "block").groupBy("q", "block").applyInPandas(search, result)
    place = F.expr("row_number() OVER (PARTITION BY query ORDER BY score DESC, id)")
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
