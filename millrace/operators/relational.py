"""Set operations, cogroups and exact-duplicate handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows (a partial aggregate runs before the shuffle)."""
    return df.distinct()


def subtract_rows(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every left row that equals no right row on ``columns``, nulls equal to nulls.

    All copies of a kept row stay and all copies of a matched row go, as in a
    pair-RDD ``subtract``; neither ``subtract`` nor ``exceptAll`` does this.
    """
    columns = columns or left.columns
    names = [f"_r{i}" for i in range(len(columns))]
    r = right.select(*[F.col(c).alias(n) for c, n in zip(columns, names)]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(columns, names)]
    return left.join(r, cond, "left_anti")


def multiset_difference(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose count differs between a and b, with the side and the excess.

    Each side is counted per distinct row first, so the comparison moves one
    row per distinct value.  Nulls compare equal.
    """
    names = [f"_b{i}" for i in range(len(columns))]
    ca = a.groupBy(*columns).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(*[F.col(c).alias(n) for c, n in zip(columns, names)]).agg(
        F.count(F.lit(1)).alias("_nb")
    )
    cond = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(columns, names)]
    both = ca.join(cb, cond, "full")
    cols = [F.coalesce(F.col(c), F.col(n)).alias(c) for c, n in zip(columns, names)]
    na = F.coalesce(F.col("_na"), F.lit(0))
    nb = F.coalesce(F.col("_nb"), F.lit(0))
    diff = both.select(*cols, (na - nb).alias("_d"))
    return diff.where(F.col("_d") != 0).select(
        F.when(F.col("_d") > 0, F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        *columns,
        F.abs(F.col("_d")).cast("bigint").alias("n"),
    )


def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
    right_order: list[str] | None = None,
) -> DataFrame:
    """For each key on either side, the list of values on each side (empty if none)."""
    lg = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_name))
    if right_order:
        ordered = F.array_sort(F.collect_list(F.struct(*right_order, F.col(right_value).alias("_v"))))
        rg = right.groupBy(key).agg(F.transform(ordered, lambda s: s["_v"]).alias(right_name))
    else:
        rg = right.groupBy(key).agg(F.collect_list(right_value).alias(right_name))
    both = lg.join(rg, key, "full")
    empty = F.array().cast("array<string>")
    return both.select(
        key,
        F.coalesce(F.col(left_name), empty).alias(left_name),
        F.coalesce(F.col(right_name), empty).alias(right_name),
    )
