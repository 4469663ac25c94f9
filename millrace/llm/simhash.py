"""Near-duplicate documents by SimHash fingerprints and a trie self-join."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.frames import map_texts, saved

BITS = 64


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if set in over half the hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    n = max(1, len(words) - words_per_shingle + 1)
    first, last = starts[:n].tolist(), (starts[-n:] - 1).tolist()
    hashed = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(first, last)], np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, 8192):
        bits = np.unpackbits(hashed[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of every row."""

    def rows_of(texts):
        prints = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
        return [prints.view(np.int64)]

    return map_texts(docs, text_col, {"id": id_col}, "fingerprint bigint", rows_of)


def close_pairs(a: np.ndarray, b: np.ndarray, budget: int, merge, at_once: int = 1 << 19) -> None:
    """Walk two binary tries together and report every pair within the bit budget.

    ``a`` and ``b`` are sorted unsigned 64-bit arrays; a trie node is a range of
    one of them that shares its leading bits.  A pair of nodes carries the bits
    in which they differ so far and is dropped beyond the budget.  Pairs of
    small nodes are compared outright.  ``merge`` gets arrays of positions.
    """
    if not len(a) or not len(b):
        return
    todo = [(0, np.array([[0, len(a), 0, len(b), 0]], np.int32))]
    while todo:
        depth, nodes = todo.pop()
        if len(nodes) > at_once:
            todo += [(depth, nodes[i : i + at_once]) for i in range(0, len(nodes), at_once)]
            continue
        a0, a1, b0, b1, used = nodes.T
        pairs = (a1 - a0).astype(np.int64) * (b1 - b0)
        small = (pairs <= 32) | (depth == BITS)
        _compare(a, b, nodes[small], pairs[small], budget, merge, at_once)
        a0, a1, b0, b1, used = nodes[~small].T
        if not len(a0):
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        am, bm = _middle(a, a0, a1, bit), _middle(b, b0, b1, bit)
        below = [
            np.stack([x0, x1, y0, y1, used + d], axis=1)
            for x0, x1, y0, y1, d in (
                (a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)
            )
        ]
        below = np.concatenate(below)
        keep = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= budget)
        todo.append((depth + 1, below[keep]))


def _middle(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where the bit turns to 1 in each sorted range that shares all bits before it."""
    ones = np.zeros(len(values) + 1, np.int32)
    np.cumsum((values & bit) != 0, out=ones[1:])
    return high - (ones[high] - ones[low])


def _compare(a, b, nodes, pairs, budget, merge, at_once) -> None:
    """Compare all fingerprints of the small node pairs, in bounded pieces."""
    ends = np.cumsum(pairs)
    start = 0
    while start < len(nodes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + 4 * at_once, "right")))
        some, n = nodes[start:stop], pairs[start:stop]
        which = np.repeat(np.arange(len(some)), n)
        place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        width = (some[:, 3] - some[:, 2])[which]
        i, j = some[which, 0] + place // width, some[which, 2] + place % width
        near = np.bitwise_count(a[i] ^ b[j]) <= budget
        merge(i[near], j[near])
        start = stop


class Forest:
    """Union-find over positions, fed with arrays of links."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def merge(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            x, y = self.parent[i], self.parent[j]
            apart = x != y
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            np.minimum.at(self.parent, np.maximum(x, y), np.minimum(x, y))
            while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
                self.parent = up


def fingerprint_links(prints: DataFrame, max_bits: int, block_rows: int = 32768) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` of each other.

    The top levels of the trie cut the fingerprints into blocks; a prefix with
    more than ``block_rows`` of them is cut further.  Only pairs of blocks whose
    prefixes are within the bit budget meet, each pair in a task of its own.  A
    task returns a spanning forest of its links, not all of them, so a large
    group of near copies gives as many rows as it has members.
    """
    distinct = saved(prints.select("fingerprint").distinct(), "fingerprints")
    depth = max(0, (distinct.count() // block_rows).bit_length())
    prefix = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("bigint")
    keyed = distinct.withColumn("prefix", prefix)
    slices = keyed.groupBy("prefix").agg(F.ceil(F.count("*") / block_rows).alias("slices"))
    keyed = keyed.join(slices, "prefix").withColumn("slice", F.expr("pmod(xxhash64(fingerprint), slices)"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        return pd.DataFrame({"prefix": rows["prefix"][:1], "slice": rows["slice"][:1], "packed": [values.tobytes()]})

    blocks = saved(
        keyed.groupBy("prefix", "slice").applyInPandas(pack, "prefix bigint, slice bigint, packed binary"),
        "blocks",
    )
    masks = [m for m in range(1 << depth) if m.bit_count() <= max_bits]
    left = blocks.select(
        F.col("prefix").alias("p"), F.col("slice").alias("s"), F.col("packed").alias("one"),
        F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("mask"),
    ).withColumn("prefix", F.col("p").bitwiseXOR(F.col("mask")))
    met = left.join(blocks, "prefix").where("p < prefix or (p = prefix and s <= slice)")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for one, other in zip(rows["one"], rows["packed"]):
            a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            forest = Forest(len(a) + len(b))
            shared = np.isin(b, a)
            where = np.nonzero(shared)[0]
            forest.merge(np.searchsorted(a, b[where]), where + len(a))
            close_pairs(a, b, max_bits, lambda i, j: forest.merge(i, j + len(a)))
            both = np.concatenate([a, b]).view(np.int64)
            found.append(pd.DataFrame({"a": both, "b": both[forest.parent]}).query("a != b"))
        return pd.concat(found).drop_duplicates()

    return met.groupBy("p", "s", "prefix", "slice").applyInPandas(link, "a bigint, b bigint")


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    Returns ``id``, ``fingerprint`` and ``component_id``, the smallest id that
    links lead to, for every row.  Rows with equal texts, repeated rows
    included, share a fingerprint and so a component.  Null and blank texts have
    fingerprint zero and are linked like any other.  Null ids stay null and are
    never a component's id unless all its ids are null.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words_per_shingle), "simhash")
    roots = connected_components(fingerprint_links(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    least = saved(
        least.join(roots, least["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")),
        "roots",
    )
    component = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(least.join(component, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )
