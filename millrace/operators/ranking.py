"""Positions and ranks over a whole table without a single-task window.

A window with no PARTITION BY sorts every row in one task.  These operators
instead range-partition the rows, freeze that layout with a reliable
checkpoint, count each range, and add each range's offset to the positions
computed inside it.  Only one number per range reaches the driver.

Ranks are computed on the distinct (group, value) pairs with their row counts,
so a value or group holding a large share of the rows is one row here; the
ranks are then joined back to the rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import shared_root

_PID = "_mr_pid"
_LOCAL_ROW = "_mr_local_row"
_LOCAL_WEIGHT = "_mr_local_weight"
_MID = "_mr_mid"


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and read it from there.

    For inputs that are expensive to recompute (aggregates over large tables)
    and are read several times by the ranking operators.
    """
    shared_root(df.sparkSession)
    staged = df.persist()
    saved = staged.checkpoint(eager=True)
    staged.unpersist()
    return saved


def attach_positions(
    df: DataFrame,
    order: list[Column],
    position: str = "position",
    weight: str | None = None,
    weighted_position: str | None = None,
    ranges: int | None = None,
    group: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    With ``weight``, also add ``weighted_position``: 1 plus the sum of the
    weights of all earlier rows.  ``order`` must be a total order (break ties
    with a unique column) for positions to be well defined.  With ``group``,
    the columns that ``order`` begins with, positions start anew in each group.
    """
    spark = df.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder is set
    n = _range_count(df, ranges)
    # Rows are range-partitioned and sorted inside each range; the id Spark
    # hands out per row then counts rows in order within the range.  The
    # reliable checkpoint freezes ranges and ids, so every later use agrees.
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .persist()
    )
    # Cached first, so writing the checkpoint does not recompute the ranges.
    laid_out = staged.checkpoint(eager=True)
    staged.unpersist()
    before = Window.partitionBy(_PID, *group).orderBy(_MID).rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = F.count(F.lit(1)).over(before) if group else F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    local = laid_out.withColumn(_LOCAL_ROW, earlier_rows + 1)
    sums = {"_mr_row_offset": F.count(F.lit(1))}
    if weight is not None:
        local = local.withColumn(_LOCAL_WEIGHT, F.coalesce(F.sum(weight).over(before), F.lit(0)) + 1)
        sums["_mr_weight_offset"] = F.sum(weight)
    # What earlier ranges hold of the same group.  Only the first group of a range can have begun in an
    # earlier one, so at most one row per range is left to broadcast.
    names = [f"_mr_g{i}" for i in range(len(group))]
    totals = laid_out.groupBy(F.col(_PID).alias("_mr_range"), *[F.col(g).alias(a) for g, a in zip(group, names)]).agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    prior = Window.partitionBy(*names).orderBy("_mr_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_mr_range", *names, *[F.sum(name).over(prior).alias(name) for name in sums])
    out = local.join(F.broadcast(offsets.where("_mr_row_offset IS NOT NULL")), F.col(_PID) == F.col("_mr_range"), "left")
    continued = reduce(and_, [F.col(g).eqNullSafe(F.col(a)) for g, a in zip(group, names)], F.lit(True))
    after = lambda offset, here: (F.coalesce(F.when(continued, F.col(offset)), F.lit(0)) + F.col(here)).cast("bigint")
    out = out.withColumn(position, after("_mr_row_offset", _LOCAL_ROW))
    if weight is not None:
        out = out.withColumn(weighted_position, after("_mr_weight_offset", _LOCAL_WEIGHT))
    keep = {position, weighted_position}
    return out.drop(*[c for c in out.columns if c.startswith("_mr_") and c not in keep])


def rank_by_value(
    df: DataFrame,
    value: str,
    group: list[str] | tuple[str, ...] = (),
    descending: bool = False,
    rank: str = "rank",
    dense_rank: str = "dense_rank",
    ranges: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add SQL ``rank`` and ``dense_rank`` of ``value`` within ``group``.

    rank is 1 plus the number of rows of the group with a strictly better
    value; dense_rank is 1 plus the number of distinct better values.  Rows
    with a null value get null ranks.

    ``counted`` names a frame with the same rows as ``df`` that is cheaper to
    read, such as saved rows that ``df`` only adds columns to.  Values are then
    counted there, and ``df`` is computed once, for the result.
    """
    group = list(group)
    keyed = (df if counted is None else counted).where(F.col(value).isNotNull())
    counts = keyed.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_mr_n"))
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    order = [F.col(g).asc_nulls_first() for g in group] + [vorder]
    placed = attach_positions(
        counts, order, position="_mr_row", weight="_mr_n",
        weighted_position="_mr_wpos", ranges=ranges, group=group,
    )
    keys = group + [value]
    knames = [f"_mr_k{i}" for i in range(len(keys))]
    placed = placed.select(
        *[F.col(k).alias(a) for k, a in zip(keys, knames)],
        F.col("_mr_wpos").cast("int").alias(rank), F.col("_mr_row").cast("int").alias(dense_rank),
    )
    base = df.drop(rank, dense_rank)
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, knames)]
    return base.join(placed, cond, "left").select(*base.columns, rank, dense_rank)


def top_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    position: str = "position",
    dense: bool = False,
) -> DataFrame:
    """The first n rows (or all rows at the first n distinct values) per group.

    Filtering directly on row_number/dense_rank lets Spark insert a
    group-limit before the shuffle, so a large group is cut to n rows in every
    map task instead of travelling whole to one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(position, fn.over(w).cast("int")).where(F.col(position) <= n)
