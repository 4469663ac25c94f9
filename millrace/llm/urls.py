"""Judging web addresses by a list of sites and folders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import file_row, saved

#: Odd factors, one for each of the eight words of a filter block.
_FACTORS = np.arange(1, 17, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, as written; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The eight words of a hash's block, and the bit that it has in each of them."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    words = block[:, None].astype(np.int64) * 8 + np.arange(8)
    return words, np.uint64(1) << ((hashes[:, None] * _FACTORS) >> np.uint64(58))


def bloom_filter(hashes: DataFrame, most_bytes: int) -> np.ndarray:
    """A blocked Bloom filter of a column of 64-bit hashes, with about 16 bits for each.

    Each task hands over the bits that it sets, joined by word before and after the shuffle,
    so only the finished filter, of at most ``most_bytes``, comes together.
    """
    blocks = int(min(hashes.count() // 32 + 1, most_bytes // 64))

    def marked(batches):
        for batch in batches:
            words, bits = _bits(batch.column(0).to_numpy(zero_copy_only=False), blocks)
            columns = [pa.array(words.ravel()), pa.array(bits.ravel().view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "bits"])

    rows = hashes.mapInArrow(marked, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    found = rows.toPandas()
    words = np.zeros(blocks * 8, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def _listed_names(words: np.ndarray, names: pa.ListArray) -> pa.ListArray:
    """Of each row's hashes, those that the filter may hold."""
    places, bits = _bits(names.flatten().to_numpy(zero_copy_only=False), len(words) // 8)
    passed = ((words[places] & bits) == bits).all(axis=1)
    ends = np.asarray(names.offsets) - names.offsets[0].as_py()
    kept = np.append(0, np.cumsum(passed))[ends].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(kept), names.flatten().filter(pa.array(passed)))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    most_filter_bytes: int = 16 << 20,
    copies: int = 16,
) -> DataFrame:
    """Judge every address by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains, if the address's path starts with the rule's.  Of several, the one with the
    longest host and path together wins, then the one with the longer host.  Of rules with equal
    host and path the smallest verdict counts, and rules with a null part are left out.

    Returns ``id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row, repeated rows
    included.  Where no rule fits, the rule is null and the verdict ``default``.  Null addresses
    and those without ``://`` have an empty host and path.

    A rule that fits is listed under the address's host or a domain above it, with as many of the
    path's first characters as some rule has.  A Bloom filter of the list, which every task
    gets, passes the names that may be listed, and a hash join with the list decides.  Rows
    without such a name take no part in the join.  If the list is too long for
    ``most_filter_bytes``, more names pass, and the result is the same.  Each rule
    is joined in ``copies``, so that one which fits a large part of the rows isn't one task's work.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    listed = saved(listed.withColumn("name", F.xxhash64("host", "path")), "url-rules")
    sizes = [row[0] for row in listed.select(F.length("path")).distinct().collect()] or [0]
    words = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed.select("name"), most_filter_bytes))

    def possible(batches):
        for batch in batches:
            yield batch.set_column(3, "names", _listed_names(words.value, batch.column(3)))

    url = F.col(f"`{url_col}`").cast("string")
    split = pages.select(F.col(f"`{id_col}`").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    split = split.withColumn("labels", F.split("host", r"\."))
    domains = F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), ".")
    )
    starts = F.transform(
        F.filter(F.lit(sizes), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n)
    )
    split = split.withColumn("domains", domains).withColumn("starts", starts)
    names = F.flatten(F.transform("domains", lambda d: F.transform("starts", lambda s: F.xxhash64(d, s))))
    named = split.select("id", "host", "path", names.alias("names"))
    probed = saved(named.mapInArrow(possible, named.schema), "probed-urls")

    row = file_row(probed)
    hits = probed.where(F.size("names") > 0).withColumn("row", row).withColumn("copy", F.col("row.place") % copies)
    hits = hits.withColumn("name", F.explode("names"))
    copied = listed.select(
        "name", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")).alias("copy"),
    )
    fits = (
        F.endswith(F.concat(F.lit("."), "host"), F.concat(F.lit("."), "rule_host")) & F.startswith("path", "rule_path")
    )
    rule = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"),
    )
    judged = (
        hits.join(copied, ["name", "copy"], "left").groupBy("row")
        .agg(*[F.first(c).alias(c) for c in ("id", "host", "path")], F.max(F.when(fits, rule)).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return judged.select("id", "host", "path", F.col("best.rule").alias("rule"), verdict).unionByName(
        probed.where(F.size("names") == 0)
        .select("id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    )
