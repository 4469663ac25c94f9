"""Finding licence notices by diagonal voting of word pairs."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import map_texts, saved

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening lines of common licences; most of a line's word pairs must be there.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
}
#: Bytes of words stay, in lower case; all other ASCII becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def word_pairs(text: str) -> tuple[int, np.ndarray]:
    """The number of words and the hash of every two consecutive ones."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return len(words), (hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:]).view(np.int64)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_coverage: float = 0.8,
    max_shift: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    Every word pair of a text is looked up among the templates.  A hit votes for
    the diagonal on which the template would start at that word.  A phrase
    is present where all its pairs vote for one diagonal.  For a notice,
    diagonals up to ``max_shift`` words apart are merged, so added
    words do not hide it, nor do a few missing ones if it is long.  The merged span is then verified: ``min_coverage``
    of the template's different pairs must stand there, in the template's order.

    Returns a row for each input row: ``id``, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (their smallest and largest first
    word, or null), ``base_labels``, ``labels`` (sorted, joined by commas, empty if
    none) and ``score``, the best coverage.  A null text counts as empty.
    """
    templates = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    places = [
        (int(h), number, at, len(pairs), label, base)
        for number, (t, label, base) in enumerate(templates)
        for pairs in [word_pairs(t)[1]]
        for at, h in enumerate(pairs)
    ]
    wanted = np.unique([p[0] for p in places])

    def rows_of(texts):
        counts, spots, hashes = [], [], []
        for text in texts:
            n, pairs = word_pairs(text or "")
            hit = np.nonzero(np.isin(pairs, wanted))[0]
            counts.append(n)
            spots.append(hit)
            hashes.append(pairs[hit])
        return [counts, spots, hashes]

    hits = map_texts(docs, text_col, {"id": id_col}, "n_words bigint, spots array<bigint>, hashes array<bigint>", rows_of)
    hits = saved(hits.withColumn("row", F.monotonically_increasing_id()), "license-hits")
    index = docs.sparkSession.createDataFrame(
        places, "hash bigint, template int, at int, pairs int, label string, base boolean"
    )
    votes = (
        hits.select("row", F.explode(F.arrays_zip("spots", "hashes")).alias("hit"))
        .select("row", "hit.spots", F.col("hit.hashes").alias("hash"))
        .join(F.broadcast(index), "hash")
        .groupBy("row", "template", "pairs", "label", "base", (F.col("spots") - F.col("at")).alias("start"))
        .agg(F.collect_set("at").alias("ats"))
    )
    exact = votes.where("base AND size(ats) = pairs").select("row", "label", "base", "start", F.lit(1.0).alias("coverage"))
    # All hits on the diagonals from one on, by their place in the template and in the text.
    beside = f"(PARTITION BY row, template ORDER BY start RANGE BETWEEN CURRENT ROW AND {int(max_shift)} FOLLOWING)"
    together = f"flatten(collect_list(transform(ats, a -> struct(a AS at, start + a AS spot))) OVER {beside})"
    in_order = """aggregate(array_sort(hits), struct(-1 AS at, -1L AS spot, 0 AS n),
        (last, hit) -> if(hit.at > last.at AND hit.spot > last.spot, struct(hit.at AS at, hit.spot AS spot, last.n + 1 AS n), last), last -> last.n)"""
    spans = (
        votes.where("NOT base").withColumn("hits", F.expr(together))
        .withColumn("coverage", F.expr(in_order) / F.col("pairs"))
        .where(F.col("coverage") >= min_coverage).select("row", "label", "base", "start", "coverage")
    )
    found = exact.unionByName(spans).groupBy("row").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    return hits.select("row", "id", "n_words").join(found, "row", "left").select(
        "id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
