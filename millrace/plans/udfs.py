"""User-defined logic: SQL functions, a partial/merge aggregate and a
per-group transform.

SQL functions are inlined by Catalyst and run in generated code.  The custom
aggregate keeps per-key state inside each partition with pandas and merges the
partial states with a built-in aggregate, the same partial/final split Spark
uses for its own aggregates.  The per-group transform runs on groups that are
bounded by construction (a fixed number of price bands per category).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .retail import order_totals


def register_functions(spark: SparkSession) -> None:
    """Session SQL functions: a lower-casing name cleaner and a negation."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION clean_name(s STRING) RETURNS STRING "
              "RETURN lower(btrim(s, ' \\t'))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION negate(x BIGINT) RETURNS BIGINT RETURN -x")


def register_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names cleaned and ids negated by session SQL functions during a load."""
    register_functions(spark)
    read_table(spark, base_dir, "customers").createOrReplaceTempView("_customers_udf")
    return spark.sql("SELECT negate(customer_id) AS neg_id, clean_name(customer_lname) AS last_name "
                     "FROM _customers_udf")


REGISTER_FUNCTION_SQL = """
SELECT -customer_id AS neg_id, lower(trim(customer_lname, ' \t')) AS last_name FROM customers
"""


def custom_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean order total per customer, combined per partition then merged across partitions.

    The per-partition combiner keeps one (sum, count) state per key, so its
    memory is bounded by the keys a partition holds, not by their rows.
    """
    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined here so it travels to the Python workers by value.
        parts = [b.groupby("customer_id")["total"].agg(s="sum", n="count") for b in batches if len(b)]
        if not parts:
            return
        merged = pd.concat(parts).groupby(level=0).sum().reset_index()
        yield merged.astype({"customer_id": "int64", "s": "float64", "n": "int64"})

    totals = order_totals(read_table(spark, base_dir, "order_lines"))
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_customer_id").isNotNull()).select(
        "order_id", F.col("order_customer_id").alias("customer_id"))
    per_order = totals.join(orders, "order_id").select("customer_id", F.col("total").cast("double").alias("total"))
    partial = per_order.mapInPandas(partial_sums, "customer_id bigint, s double, n bigint")
    merged = partial.groupBy("customer_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n_orders"))
    return merged.select("customer_id", "n_orders", (F.col("s") / F.col("n_orders")).alias("avg_total"))


CUSTOM_AGGREGATE_SQL = """
WITH t AS (SELECT order_item_order_id AS order_id, SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT o.order_customer_id AS customer_id, COUNT(*) AS n_orders, SUM(CAST(t.total AS DOUBLE)) / COUNT(*) AS avg_total
FROM t JOIN store_orders o ON t.order_id = o.order_id WHERE o.order_customer_id IS NOT NULL GROUP BY 1
"""

# Width of the price bands the per-group transform works on.
PRICE_BAND = 25.0


def custom_group_rows(spark: SparkSession, base_dir: str, band: float = PRICE_BAND) -> DataFrame:
    """Per category, the share of products in each price band and the running share.

    Products are first counted per (category, band) by a built-in aggregate,
    so each group handed to the pandas function holds at most one row per band.
    """
    def band_shares(group: pd.DataFrame) -> pd.DataFrame:
        # For one category: each band's share of products and the running share.
        g = group.sort_values("band")
        total = g["n"].sum()
        return pd.DataFrame({
            "product_category_id": g["product_category_id"].astype("int32"),
            "band": g["band"].astype("int64"),
            "n": g["n"].astype("int64"),
            "share": g["n"] / total,
            "running_share": g["n"].cumsum() / total,
        })

    p = read_table(spark, base_dir, "products").where(
        F.col("product_price").isNotNull() & F.col("product_category_id").isNotNull())
    bands = p.groupBy("product_category_id", F.floor(F.col("product_price") / band).alias("band")).agg(
        F.count(F.lit(1)).alias("n"))
    return bands.groupBy("product_category_id").applyInPandas(
        band_shares, "product_category_id int, band bigint, n bigint, share double, running_share double")
