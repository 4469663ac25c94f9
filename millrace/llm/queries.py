"""The corpus operators applied to the tables of a dataset folder.

Each function takes a Spark session and the folder and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    decontamination, language, licenses, lines, neighbours, packing, personal_data, quality, repeats, simhash,
    urls,
)
from millrace.llm.frames import file_row
from millrace.llm.training import held_out
from millrace.sources.tables import read_table


def vocabulary_path() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document placed in 1024-token training sequences."""
    return packing.pack(read_table(spark, sf_dir, "documents"), vocabulary_path()).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints within four bits of each other."""
    groups = simhash.simhash_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    network = language.train(docs.where(~held_out("doc_id")))
    return language.identify(docs, network).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three quarters."""
    docs = read_table(spark, sf_dir, "documents")
    network = quality.train(docs.where(~held_out("doc_id")), labels=read_table(spark, sf_dir, "labels"))
    return quality.score(docs, network).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, as counts, a digest and all spans."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.regexp_count("fixed", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *map(count, ("email", "ip", "card", "phone")),
        F.sha2("fixed", 256).alias("base_sha256"), "spans",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of each."""
    docs, items = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contaminated(docs, items).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    found = neighbours.nearest(read_table(spark, sf_dir, "embeddings"), queries="id % 50 = 0")
    return found.withColumnRenamed("id", "vec_id")


#: Sites and folders that crawled pages are judged by: host, path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, sf_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 35 words that also stand elsewhere."""
    found = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table with one line kept of each group of similar lines."""
    docs = read_table(spark, sf_dir, "documents")
    return lines.dedupe_lines(docs, row_key=file_row(docs))
