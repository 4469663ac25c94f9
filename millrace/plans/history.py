"""What the order change feed alters: the statuses an order went through, and revenue already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import money_double
from ..sources.tables import read_tables
from .retail import order_totals, orders_by_day
from .transfer import MERGE_SNAPSHOT_SQL, latest_per_key


def status_periods(versions: DataFrame) -> DataFrame:
    """The periods that each order spent in one status, without gap or overlap.

    ``versions`` has ``order_id``, ``last_modified`` and ``order_status``, in any order.  Versions of the
    same time count as one, with the greatest status.
    """
    each = versions.groupBy("order_id", "last_modified").agg(F.max("order_status").alias("order_status"))
    in_time = Window.partitionBy("order_id").orderBy("last_modified")
    before = each.withColumn("_first", F.row_number().over(in_time) == 1).withColumn(
        "_before", F.lag("order_status").over(in_time)
    )
    changes = before.where(F.col("_first") | ~F.col("order_status").eqNullSafe(F.col("_before")))
    until = F.lead("last_modified").over(in_time)
    return changes.select(
        "order_id", F.col("last_modified").alias("valid_from"), until.alias("valid_to"), "order_status",
        until.isNull().alias("is_current"),
    )


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's status over time, from the snapshot and the change feed."""
    snapshot, changes = read_tables(spark, base_dir, "store_orders", "order_changes")
    columns = ["order_id", "last_modified", "order_status"]
    return status_periods(snapshot.select(columns).unionByName(changes.select(columns)))


ORDER_STATUS_HISTORY_SQL = """
WITH v AS (SELECT order_id, last_modified, MAX(order_status) AS order_status
           FROM (SELECT * FROM store_orders UNION ALL SELECT * FROM order_changes) GROUP BY ALL),
p AS (SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY last_modified) AS before FROM v),
c AS (SELECT *, lead(last_modified) OVER (PARTITION BY order_id ORDER BY last_modified) AS until
      FROM p WHERE before IS DISTINCT FROM order_status)
SELECT order_id, last_modified AS valid_from, until AS valid_to, order_status, until IS NULL AS is_current FROM c
"""

#: Orders that bring no revenue.
NOT_SOLD = ("CANCELED", "SUSPECTED_FRAUD")


def restated_days(snapshot: DataFrame, changes: DataFrame, lines: DataFrame, excluded=NOT_SOLD) -> DataFrame:
    """Order days whose revenue or number of orders differs once the changes are applied.

    Only an order that moved to another day, or began or ceased to count, alters a day.  So the
    days of such orders are found first, and order lines are read for the orders of these days alone.
    """
    def sold(orders):
        return orders_by_day(orders.where(~F.col("order_status").isin(*excluded)))

    after = latest_per_key(changes.select(*snapshot.columns))
    old = sold(snapshot.join(after.select("order_id"), "order_id", "left_semi")).withColumn("is_after", F.lit(False))
    new = sold(after).withColumn("is_after", F.lit(True))
    # An order that counts on the same day before and after appears twice there, and alters nothing.
    altered = old.unionByName(new).groupBy("order_id", "order_date").agg(
        F.count("*").alias("n"), F.max("is_after").alias("is_after")
    ).where("n = 1").drop("n").withColumnRenamed("order_date", "day")
    days = altered.select("day").distinct()
    before = sold(snapshot)
    before = before.join(days, before["order_date"].eqNullSafe(days["day"]), "left_semi")
    wanted = before.select("order_id", F.col("order_date").alias("day"), F.lit(1).alias("was"), F.lit(0).alias("change"))
    wanted = wanted.unionByName(altered.select(
        "order_id", "day", F.lit(0).alias("was"), F.when(F.col("is_after"), 1).otherwise(-1).alias("change")
    ))
    ids = wanted.select(F.col("order_id").alias("order_item_order_id")).distinct()
    totals = order_totals(lines.join(ids, "order_item_order_id", "left_semi"))
    sums = wanted.join(totals, "order_id").groupBy(F.col("day").alias("order_date")).agg(
        F.sum(F.col("total") * F.col("was")).alias("revenue"), F.sum(F.col("total") * F.col("change")).alias("more"),
        F.sum("was").alias("n"), F.sum("change").alias("more_orders"),
    )
    return sums.where("more <> 0 OR more_orders <> 0").select(
        "order_date", money_double("revenue").alias("revenue_before"),
        money_double(F.col("revenue") + F.col("more")).alias("revenue_after"), money_double("more").alias("revenue_change"),
        F.col("n").alias("n_orders_before"), (F.col("n") + F.col("more_orders")).alias("n_orders_after"),
    )


def revenue_restatement(spark: SparkSession, base_dir: str, excluded=NOT_SOLD) -> DataFrame:
    """How the change feed alters the daily revenue that was already reported."""
    return restated_days(*read_tables(spark, base_dir, "store_orders", "order_changes", "order_lines"), excluded)


REVENUE_RESTATEMENT_SQL = f"""
WITH t AS (SELECT order_item_order_id AS order_id, SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
s AS (SELECT 0 AS side, order_id, order_date, order_status FROM store_orders
      UNION ALL SELECT 1, order_id, order_date, order_status FROM ({MERGE_SNAPSHOT_SQL})),
d AS (SELECT CAST(substr(order_date, 1, 10) AS DATE) AS order_date,
        COALESCE(SUM(total) FILTER (side = 0), 0) AS was, COALESCE(SUM(total) FILTER (side = 1), 0) AS is_now,
        COUNT(*) FILTER (side = 0) AS n_was, COUNT(*) FILTER (side = 1) AS n_now
      FROM s JOIN t USING (order_id) WHERE order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD') GROUP BY 1)
SELECT order_date, CAST(was AS DOUBLE) AS revenue_before, CAST(is_now AS DOUBLE) AS revenue_after,
       CAST(is_now - was AS DOUBLE) AS revenue_change, n_was AS n_orders_before, n_now AS n_orders_after
FROM d WHERE was <> is_now OR n_was <> n_now
"""
