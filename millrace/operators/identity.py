"""Finding which records belong together because they share a value, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import materialize


def shared_value_groups(values: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``root``, the smallest key reachable through shared values.

    ``values`` has one row for each value of a numeric ``key``; repeats change nothing.  Only
    keys that share a value with another one are returned.  Null keys and values link nobody.

    Each key starts as its own root.  In each round, a value passes the smallest root of its keys to all of
    them and to their former roots, and every key then takes the root of its root, so long
    chains shrink by a factor each round.  No pairs are formed: a value held by very many keys
    gives one row for each, and its minimum is taken within the map tasks first.
    """
    held = values.select(F.col(key).alias("key"), F.col(value).alias("value")).dropna().distinct()
    shared = held.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    held = materialize(held.join(shared, "value", "left_semi"))
    roots = held.select("key", F.col("key").alias("root")).distinct()
    # Roots only ever become smaller, so an equal sum means that none changed.
    total, before = _total(roots), None
    while total != before:
        known = held.join(roots, "key")
        least = known.groupBy("value").agg(F.min("root").alias("least"))
        told = known.join(least, "value").where("root > least")
        told = told.select("key", "least").union(told.select("root", "least")).union(roots)
        lower = told.groupBy("key").agg(F.min("least").alias("root"))
        above = lower.select(F.col("key").alias("root"), F.col("root").alias("top"))
        roots = materialize(lower.join(above, "root").select("key", F.col("top").alias("root")))
        total, before = _total(roots), total
    return roots.withColumnRenamed("key", key)


def _total(roots: DataFrame):
    return roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
