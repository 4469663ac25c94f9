"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage takes all documents that the one
before it kept, as a table in Parquet files, and is written to the shared folder
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import decontamination, language, lines, packing, simhash
from millrace.llm.frames import file_row, saved
from millrace.llm.queries import vocabulary_path
from millrace.sources.tables import read_table

_ROW = "_pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key of their own, as ids may be null or repeat."""
    return docs.withColumn(_ROW, file_row(docs))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those that hold no letter.

    If no document is labelled, there is no language to tell apart, and the letters decide alone.
    """
    network = language.train(docs)
    if not network.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = language.identify(docs, network, id_col=others, with_text=True)
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.select(*[F.col(c if c == "text" else f"id.`{c}`") for c in docs.columns])


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line of each group of similar lines; every document stays."""
    return lines.dedupe_lines(docs, row_key=file_row(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    groups = simhash.simhash_groups(_keyed(docs), id_col=_ROW)
    first = groups.where("id = component_id").select(F.col("id").alias(_ROW))
    return _keyed(docs).join(first, _ROW, "left_semi").drop(_ROW)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = decontamination.contaminated(_keyed(docs), read_table(spark, sf_dir, "benchmark"), id_col=_ROW)
    return _keyed(docs).join(leaks.select(F.col("id").alias(_ROW)), _ROW, "left_anti").drop(_ROW)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return packing.pack(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("known_language", known_language),
    ("distinct_lines", distinct_lines),
    ("distinct_documents", distinct_documents),
    ("clean_of_benchmarks", clean_of_benchmarks),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
