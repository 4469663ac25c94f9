"""Packing tokenized documents into training sequences by minimum bin slack."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import saved
from millrace.llm.tokens import Encoder


def pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Tokenize documents and cut those that are longer than a sequence.

    ``part`` and ``nth`` number the pieces of one length within each task, which
    later gives every piece a place among all pieces of its length without
    sorting them.
    """
    schema = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, part int, nth bigint"
    picked = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = schema.replace("bigint", picked.schema["doc_id"].dataType.simpleString(), 1)
    if with_ids:
        schema += ", ids binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen = Encoder(vocabulary), np.zeros(capacity + 1, np.int64)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc, text in batch[at : at + 500].itertuples(index=False):
                    ids = encode(text) + end if isinstance(text, str) and text else end
                    n = len(ids) // 4
                    stops = range((n - 1) % capacity + 1, n + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - capacity) if piece else 0
                        own = ids[4 * start : 4 * stop]
                        length = stop - start
                        rows.append((doc, piece, start, length, crc32(own), part, seen[length], own)[: 8 if with_ids else 7])
                        seen[length] += 1
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"][: 8 if with_ids else 7]
                yield pd.DataFrame(rows, columns=names)

    return picked.mapInPandas(cut, schema)


def fullest(counts: np.ndarray, capacity: int) -> list[int]:
    """The lengths of the fullest sequence that the available pieces can make.

    The longest piece is set; a bitset holds the sums that the others can
    reach, longest first, until one fills the sequence or all have been tried.
    """
    lengths = np.nonzero(counts)[0][::-1].tolist()
    chosen, room = [lengths[0]], capacity - lengths[0]
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(int(counts[length]) - (length == lengths[0]), room // length)):
            more = (reached | reached << length) & mask
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total = reached.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Assign runs of equal-length pieces to sequences.

    ``counts`` holds how many pieces there are of each length, so the work does
    not depend on the number of pieces: a combination is used as often as its
    lengths allow before the next one is searched.  A row says that the pieces
    of ``length`` from the ``first`` on fill ``per`` places, from ``offset`` on,
    in each sequence from ``sequence`` on.
    """
    left, used, runs, sequence = counts.copy(), np.zeros_like(counts), [], 0
    while left.any():
        lengths, per = np.unique(fullest(left, capacity), return_counts=True)
        times, offset = int((left[lengths] // per).min()), 0
        for length, n in zip(lengths.tolist(), per.tolist()):
            runs.append((length, int(used[length]), n, offset, sequence))
            used[length] += times * n
            left[length] -= times * n
            offset += length * n
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "per", "offset", "sequence"], dtype="int64")


def pack(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into few sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a byte-level BPE rank file that every executor
    can open.  A document is its token ids and ``end_id``; a null or empty text
    is ``end_id`` alone.  Only documents longer than a sequence are cut, into
    full pieces after a first one that may be shorter.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (tokens before
    it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit numbers,
    ``sequence_id`` and ``offset`` in the sequence, and with ``with_ids`` the
    ``ids`` themselves.  Each input row is packed, repeated ids included.

    Only the number of pieces of each length goes to the driver, at most
    ``capacity`` numbers at any input size.
    """
    cut = saved(pieces(docs, vocabulary, capacity, end_id, id_col, text_col, with_ids), "pieces")
    by_part = saved(cut.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    runs = plan(counts, capacity).sort_values(["length", "first"])
    keys = (runs["length"].to_numpy() << 48) + runs["first"].to_numpy()
    table = {name: runs[name].to_numpy() for name in runs}
    columns = [c for c in cut.columns if c not in ("part", "nth")]
    before = by_part.select(
        "part", "length",
        F.expr("sum(n) OVER (PARTITION BY length ORDER BY part) - n").alias("before"),
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            length = rows["length"].to_numpy().astype(np.int64)
            nth = (rows["nth"] + rows["before"]).to_numpy()
            run = np.searchsorted(keys, (length << 48) + nth, "right") - 1
            copy, slot = np.divmod(nth - table["first"][run], table["per"][run])
            yield rows[columns].assign(
                sequence_id=table["sequence"][run] + copy, offset=table["offset"][run] + slot * length
            )

    schema = cut.select(*columns, F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema
    return cut.join(before, ["part", "length"]).mapInPandas(place, schema)
