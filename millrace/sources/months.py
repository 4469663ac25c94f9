"""Tables stored by month, where a refresh writes only the months that it alters.

A table folder holds ``rows/version=<n>/month=<yyyy-MM>`` and, for each version, ``altered/version=<n>``
with one row per month that this version replaced.  A month's rows are those of the newest version that
altered it.  Files are never overwritten or deleted, so readers of an earlier version are not disturbed;
a version counts only once its list of altered months is published, by a rename.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from ..operators.ranking import materialize
from ..workspace import exists, move, new_folder


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each month: one row per month that the table ever held."""
    altered = spark.read.schema("month string, version int").parquet(f"{folder}/altered")
    return altered.groupBy("month").agg(F.max("version").alias("version"))


def read_months(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table's rows with their ``month``; only files of current months are read."""
    newest: dict[int, list] = {}
    for month, version in _versions(spark, folder).collect():
        newest.setdefault(version, []).append(month)
    full = StructType(list(schema.fields)).add("version", IntegerType()).add("month", StringType())
    if not newest:
        return spark.createDataFrame([], full).drop("version")
    rows = spark.read.schema(full).parquet(f"{folder}/rows")
    current = [
        (F.col("version") == v) & (F.col("month").isin([m for m in months if m]) | (F.col("month").isNull() if None in months else F.lit(False)))
        for v, months in newest.items()
    ]
    return rows.where(reduce(Column.__or__, current)).drop("version")


def write_months(rows: DataFrame, altered: DataFrame, folder: str) -> None:
    """Publish the next version: all rows of the altered months, with their ``month``.

    A month with very many rows is split over several tasks and files.
    """
    spark = rows.sparkSession
    started = exists(spark, f"{folder}/altered")
    version = (_versions(spark, folder).agg(F.max("version")).first()[0] or 0) + 1 if started else 1
    while exists(spark, f"{folder}/rows/version={version}"):  # a stopped run may have left its rows
        version += 1
    parts = {"rows": rows.hint("rebalance", "month"), "altered": altered.select("month").coalesce(1)}
    for part, table in parts.items():
        staged = new_folder(spark, f"months-{part}")
        table.write.parquet(staged, partitionBy=["month"] if part == "rows" else None)
        move(spark, staged, f"{folder}/{part}/version={version}")


def refresh_months(spark: SparkSession, folder: str, changed: DataFrame, key: str, month: Column) -> DataFrame:
    """Lay changed rows over a table stored by month and report what changed in each month.

    ``changed`` has one row per key, which replaces all rows of that key; ``month`` says where a row belongs, so
    a row may move to another month.  Months whose rows stay the same keep their files.  The report has the
    months whose rows differ: ``n_before`` and ``n_after`` rows, and the keys added, removed and replaced.
    """
    stored = read_months(spark, folder, changed.schema)
    now = materialize(changed.withColumn("month", F.nullif(month, F.lit(""))))
    keys = now.select(key)
    one = lambda rows, was: rows.select(key, "month", F.struct(*changed.columns).alias("row"), F.lit(was).alias("was"))
    touched = one(stored.join(keys, key, "left_semi"), 1).unionByName(one(now, 0)).groupBy(key, "month").agg(
        F.sum("was").alias("before"), F.sum(1 - F.col("was")).alias("after"),
        F.min("row").eqNullSafe(F.max("row")).alias("equal"),
    )
    differing = touched.where("before <> after OR NOT equal").groupBy("month").agg(
        F.sum(F.col("after") - F.col("before")).alias("more"), F.count_if(F.col("before") == 0).alias("n_added"),
        F.count_if(F.col("after") == 0).alias("n_removed"),
        F.count_if((F.col("before") > 0) & (F.col("after") > 0)).alias("n_replaced"),
    )
    differing = materialize(differing)
    sizes = stored.groupBy("month").agg(F.count("*").alias("n"))
    before = F.coalesce("n", F.lit(0).cast("bigint"))
    report = materialize(
        differing.alias("d").join(sizes.alias("s"), F.expr("d.month <=> s.month"), "left").select(
            "d.month", before.alias("n_before"), (before + F.col("more")).alias("n_after"), "n_added", "n_removed", "n_replaced"
        )
    )
    if not report.isEmpty():
        in_altered = lambda rows: rows.alias("r").join(differing.alias("d"), F.expr("r.month <=> d.month"), "left_semi")
        kept = in_altered(stored).join(keys, key, "left_anti")
        write_months(kept.unionByName(in_altered(now)), report, folder)
    return report
