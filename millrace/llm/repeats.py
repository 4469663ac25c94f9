"""Removing passages that repeat anywhere in a corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ODD, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def rolling(hashed: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, from runs of doubling width."""

    def both(values, apart):
        mixed = values[:-apart] * _ODD + values[apart:]
        return (mixed ^ (mixed >> np.uint64(32))) * _OTHER

    if len(hashed) < width:
        return hashed[:0]
    size = 1
    while size * 2 <= width:
        hashed, size = both(hashed, size), size * 2
    return both(hashed, width - size) if size < width else hashed


def _places(values: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, from bits that the stored part hardly uses."""
    return ((values * _ODD) >> np.uint64(33)).astype(np.int64) % buckets


def _split(values: np.ndarray, flags: np.ndarray, buckets: int, chunk: int) -> pd.DataFrame:
    """Each distinct hash of a chunk once, by bucket, with what is known of it.

    The lowest two bits say whether the chunk holds it more than once and
    whether any of its places has a flag.
    """
    order = np.argsort(values, kind="stable")
    values, flags = values[order], flags[order]
    first = np.nonzero(np.append(True, values[1:] != values[:-1]))[0] if len(values) else np.zeros(0, np.int64)
    many = np.diff(np.append(first, len(values))) > 1
    known = np.maximum.reduceat(flags, first) if len(first) else flags
    own = values[first]
    stored = (own & ~np.uint64(3)) | many.astype(np.uint64) | (known.astype(np.uint64) << np.uint64(1))
    place = _places(own, buckets)
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(buckets + 1))
    filled = np.nonzero(np.diff(ends))[0]
    return pd.DataFrame({
        "bucket": filled, "chunk": chunk, "hashes": [stored[order[ends[b] : ends[b + 1]]].tobytes() for b in filled]
    })


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Of a bucket's hashes, those that are flagged somewhere and stand in two places; for each chunk its own."""
    parts = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
    every = np.concatenate(parts)
    order = np.argsort(every, kind="stable")
    every = every[order]
    keys = every >> np.uint64(2)
    first = np.nonzero(np.append(True, keys[1:] != keys[:-1]))[0]
    low = every & np.uint64(3)
    count = np.diff(np.append(first, len(keys))) + np.maximum.reduceat(low & np.uint64(1), first).astype(np.int64)
    good = keys[first[(count > 1) & (np.maximum.reduceat(low >> np.uint64(1), first) > 0)]]
    found = [p[_within(p >> np.uint64(2), good)] for p in parts]
    out = pd.DataFrame({"chunk": rows["chunk"], "hashes": [f.tobytes() for f in found]})
    return out[[len(f) > 0 for f in found]]


def _within(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _answers(rows: pd.DataFrame) -> np.ndarray:
    """A chunk's repeated hashes from all buckets, sorted, without their flags."""
    parts = [np.frombuffer(h, np.uint64) >> np.uint64(2) for h in rows["hashes"]]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 16 << 20,
    bucket_hashes: int = 4 << 20,
) -> DataFrame:
    """Remove every passage of at least ``window`` words that also stands somewhere else.

    Words are what ASCII white space separates.  Each text is cut into fixed
    blocks of half a window; every window that repeats holds a whole block, so
    the blocks are the index and each run of as many words in any text probes it.
    Around the hits, runs are extended to full windows, and windows that are found
    again elsewhere join up to maximal exact repeats.  All copies are removed,
    the first one too.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by
    single spaces, for every row.  Null and blank texts have no words.  Repeated
    rows are copies of each other like any others.

    Texts are dealt into chunks of about ``chunk_bytes``.  A chunk sends each distinct
    hash once, packed by bucket, so a passage with very many copies loads a bucket with
    one number per chunk.  Hashes have 62 bits beside those that choose the bucket.
    """
    text = F.col(f"`{text_col}`").cast("string")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, buckets = size // chunk_bytes + 1, size // (6 * bucket_hashes) + 1
    own = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    own = own.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    block = (window + 1) // 2
    id_type = own.schema["id"].dataType.simpleString()
    sent, answered = "bucket bigint, chunk bigint, hashes binary", "chunk bigint, hashes binary"

    def words_of(value):
        return value.encode("utf-8", "surrogatepass").split() if isinstance(value, str) else []

    def probes(rows: pd.DataFrame) -> pd.DataFrame:
        runs, index = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        for value in rows["text"]:
            if len(words := words_of(value)) >= window:
                runs.append(rolling(word_hashes(words), block))
                index.append((np.arange(len(runs[-1])) % block == 0).astype(np.uint8))
        return _split(np.concatenate(runs), np.concatenate(index), buckets, rows["chunk"].iloc[0])

    def extended(rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        found, hit = [np.zeros(0, np.uint64)], _answers(hits)
        if not len(hit) or not len(rows):
            return pd.DataFrame({"bucket": [], "chunk": [], "hashes": []})
        for value in rows["text"]:
            if len(words := words_of(value)) >= window:
                hashed = word_hashes(words)
                at = np.cumsum(np.append(0, _within(rolling(hashed, block) >> np.uint64(2), hit)))
                reach = window - block + 1
                found.append(rolling(hashed, window)[at[reach:] > at[:-reach]])
        found = np.concatenate(found)
        return _split(found, np.ones(len(found), np.uint8), buckets, rows["chunk"].iloc[0])

    def removed(rows: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        hit, out = _answers(hits), []
        for doc, value in zip(rows["id"], rows["text"]):
            words = words_of(value)
            kept = words
            if len(hit) and len(words) >= window:
                again = np.nonzero(_within(rolling(word_hashes(words), window) >> np.uint64(2), hit))[0]
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, again, 1)
                np.add.at(cover, again + window, -1)
                kept = [words[i] for i in np.nonzero(np.cumsum(cover)[:-1] == 0)[0]]
            out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept"])

    texts = own.groupBy("chunk")
    hits = texts.applyInPandas(probes, sent).groupBy("bucket").applyInPandas(_repeated, answered)
    copies = (
        texts.cogroup(hits.groupBy("chunk")).applyInPandas(extended, sent)
        .groupBy("bucket").applyInPandas(_repeated, answered)
    )
    return texts.cogroup(copies.groupBy("chunk")).applyInPandas(
        removed, f"id {id_type}, n_words bigint, n_removed bigint, kept string"
    )
