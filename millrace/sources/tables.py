"""Loading the input tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reading is lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = (
    "departments",
    "categories",
    "products",
    "customers",
    "store_orders",
    "order_lines",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work, when needed.

    A table stored in one or a few large splits is read by as many tasks;
    parsing it would then use a few cores.  Only then are the rows dealt out
    round-robin; a large table already read by many tasks is left as it is,
    so this never adds a shuffle at scale.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
