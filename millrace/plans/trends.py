"""How the shop's figures move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import order_day
from ..operators.ranking import materialize, rank_by_value
from ..sources.tables import read_tables
from .logs import ACCESS_LOG_TABLE_SQL, parsed_requests
from .retail import DAILY_REVENUE_SQL, daily_revenue, unique_lines


def with_trend(days: DataFrame) -> DataFrame:
    """A daily series without gaps, with its seven-day mean and the change against a year earlier.

    ``days`` has one row per ``order_date`` with its ``revenue``; missing days count as zero.  Each day is handed on
    to the days whose figures it enters, and these add up what they were given, so the series is never
    sorted in one task.  29 February has no day a year earlier.  The days are read twice, for their span and
    for their revenue, so they are computed and saved first.
    """
    days = materialize(days.select("order_date", "revenue"))
    span = days.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    calendar = span.select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    exact = days.select(F.col("order_date").alias("day"), F.col("revenue").cast("decimal(18,2)").alias("revenue"))
    known = calendar.join(exact, "day", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")))
    year_later = F.when(F.date_format("day", "MM-dd") != "02-29", F.add_months("day", 12))
    reached = F.concat(
        F.transform(F.sequence(F.lit(0), F.lit(6)), lambda n: F.struct(F.date_add("day", n).alias("to"), n.alias("age"))),
        F.array(F.struct(year_later.alias("to"), F.lit(365).alias("age"))),
    )
    given = known.select("first", "last", "revenue", F.inline(reached)).where("to <= last")
    of_age = lambda n: F.max(F.when(F.col("age") == n, F.col("revenue")))
    summed = given.groupBy(F.col("to").alias("order_date")).agg(
        of_age(0).alias("revenue"), F.sum(F.when(F.col("age") < 7, F.col("revenue"))).cast("double").alias("week"),
        F.count_if(F.col("age") < 7).alias("n"), of_age(365).cast("double").alias("revenue_year_ago"),
    )
    revenue, ago = F.col("revenue").cast("double"), F.col("revenue_year_ago")
    return summed.select(
        "order_date", revenue.alias("revenue"), (F.col("week") / F.col("n")).alias("avg_7_days"), "revenue_year_ago",
        F.when(ago != 0, (revenue - ago) / ago * 100).alias("change_pct"),
    )


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue as a series without gaps, its weekly mean and its change within a year."""
    return with_trend(daily_revenue(spark, base_dir))


REVENUE_TREND_SQL = f"""
WITH d AS ({DAILY_REVENUE_SQL}),
c AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM d),
s AS (SELECT order_date, COALESCE(revenue, 0) AS revenue FROM c LEFT JOIN d USING (order_date))
SELECT s.order_date, s.revenue, AVG(s.revenue) OVER (ORDER BY s.order_date ROWS 6 PRECEDING) AS avg_7_days,
       p.revenue AS revenue_year_ago,
       CASE WHEN p.revenue <> 0 THEN (s.revenue - p.revenue) / p.revenue * 100 END AS change_pct
FROM s LEFT JOIN s p ON year(p.order_date) = year(s.order_date) - 1 AND month(p.order_date) = month(s.order_date)
                    AND day(p.order_date) = day(s.order_date)
"""

#: Statuses of an order that needs no more work.
FINISHED = ("COMPLETE", "CLOSED")


def closing_lags(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Per order month, the days from an order to the change that finished it."""
    finished = F.col("order_status").isin(*FINISHED)
    first = changes.where(finished).groupBy("order_id").agg(F.min(F.struct("last_modified", "order_date")).alias("closing"))
    moved = first.join(orders.where(finished).select("order_id"), "order_id", "left_anti")
    day = order_day("closing.order_date")
    lags = moved.select(F.date_format(day, "yyyy-MM").alias("order_month"), F.date_diff(F.to_date("closing.last_modified"), day).alias("days"))
    return lags.groupBy("order_month").agg(
        F.count("*").alias("n_orders"), F.avg("days").alias("avg_days"), F.percentile("days", 0.5).alias("median_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"),
    )


def order_close_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long orders take until the change feed completes or closes them."""
    return closing_lags(*read_tables(spark, base_dir, "store_orders", "order_changes"))


ORDER_CLOSE_LAG_SQL = """
WITH f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY last_modified, order_date) AS n
           FROM order_changes WHERE order_status IN ('COMPLETE', 'CLOSED')),
l AS (SELECT substr(order_date, 1, 7) AS order_month,
             CAST(date_diff('day', CAST(substr(order_date, 1, 10) AS DATE), CAST(last_modified AS DATE)) AS INTEGER) AS days
      FROM f WHERE n = 1 AND order_id NOT IN (SELECT order_id FROM store_orders WHERE order_status IN ('COMPLETE', 'CLOSED')))
SELECT order_month, COUNT(*) AS n_orders, AVG(days) AS avg_days, CAST(MEDIAN(days) AS DOUBLE) AS median_days,
       MIN(days) AS min_days, MAX(days) AS max_days FROM l GROUP BY 1
"""


def views_to_sales(spark: SparkSession, base_dir: str, first: str = "2024-12-01", last: str = "2024-12-14") -> DataFrame:
    """Page views beside units sold for each product, with its rank by either.

    Views and sales are counted per product before they meet, so the best-selling
    product is one row in each join.
    """
    products, orders, lines = read_tables(spark, base_dir, "products", "store_orders", "order_lines")
    seen = parsed_requests(spark, base_dir).where("method = 'GET' AND status < 400").where(F.to_date("ts").between(first, last))
    viewed = F.regexp_extract(F.substring_index("path", "?", 1), "^/product/(0|[1-9][0-9]*)$", 1)
    views = seen.select(viewed.try_cast("bigint").alias("product_id")).dropna().groupBy("product_id").agg(F.count("*").alias("n_views"))
    sold_in = orders.where(order_day("order_date").between(first, last)).select(F.col("order_id").alias("order_item_order_id"))
    wanted = lines.join(sold_in, "order_item_order_id", "left_semi")
    per_order = unique_lines(wanted).groupBy(F.col("order_item_product_id").alias("product_id"), "order_item_order_id").agg(
        F.sum("order_item_quantity").alias("units")
    )
    sales = per_order.groupBy("product_id").agg(F.sum("units").alias("units_sold"), F.count("*").alias("n_orders"))
    none = F.lit(0).cast("bigint")
    counted = products.select("product_id", "product_name").join(views.join(sales, "product_id", "full"), "product_id").select(
        "product_id", "product_name", *[F.coalesce(c, none).alias(c) for c in ("n_views", "units_sold", "n_orders")]
    )
    ranked = materialize(counted)
    for value, rank in (("n_views", "view_rank"), ("units_sold", "sales_rank")):
        ranked = rank_by_value(ranked, value, descending=True, rank=rank).withColumn(rank, F.col(rank).cast("int"))
    return ranked.select(*counted.columns, "view_rank", "sales_rank")


VIEWS_TO_SALES_SQL = f"""
WITH v AS (SELECT string_split(path, '?')[1] AS page, COUNT(*) AS n FROM ({ACCESS_LOG_TABLE_SQL})
           WHERE parsed AND method = 'GET' AND status < 400 AND CAST(ts AS DATE) BETWEEN '2024-12-01' AND '2024-12-14' GROUP BY 1),
s AS (SELECT order_item_product_id AS product_id, SUM(order_item_quantity) AS units, COUNT(DISTINCT order_id) AS n
      FROM (SELECT DISTINCT * FROM order_lines) JOIN store_orders ON order_id = order_item_order_id
      WHERE substr(order_date, 1, 10) BETWEEN '2024-12-01' AND '2024-12-14' GROUP BY 1),
p AS (SELECT product_id, product_name, COALESCE(v.n, 0) AS n_views, CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold,
             COALESCE(s.n, 0) AS n_orders
      FROM products LEFT JOIN v ON page = '/product/' || product_id LEFT JOIN s USING (product_id)
      WHERE v.page IS NOT NULL OR s.product_id IS NOT NULL)
SELECT *, CAST(RANK() OVER (ORDER BY n_views DESC) AS INTEGER) AS view_rank,
       CAST(RANK() OVER (ORDER BY units_sold DESC) AS INTEGER) AS sales_rank FROM p
"""
