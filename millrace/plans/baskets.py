"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


def _pairs(held: DataFrame, block: int) -> DataFrame:
    """``product_a`` < ``product_b`` for every two products of each order.

    An order of more than ``block`` products is dealt into groups of about that many, and
    each two groups meet in a task of their own.
    """
    groups = held.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("groups")).where("groups > 1")
    dealt = held.join(groups, "order_id", "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product"), "groups").cast("int"))
    one = dealt.select(
        "order_id", F.col("product").alias("x"), F.col("own").alias("i"),
        F.explode(F.sequence("own", F.col("groups") - 1)).alias("j"),
    )
    other = dealt.select(
        "order_id", F.col("product").alias("y"), F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j")
    )
    met = one.join(other, ["order_id", "i", "j"]).where("i < j OR x < y")
    return met.select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))


def pairs_in_orders(lines: DataFrame, min_orders: int = 2, block: int = 1000) -> DataFrame:
    """Products held together by at least ``min_orders`` orders, and how much more often than chance.

    Products in fewer orders than that can't be part of such a pair and are left out before
    pairs are built.  Pairs are counted by both products, so those of a best-seller are spread
    over all tasks.
    """
    held = lines.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product")).distinct()
    n_all = lines.agg(F.count_distinct("order_item_order_id")).scalar()
    sold = held.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    counts = (
        _pairs(held.join(sold.select("product"), "product", "left_semi"), block)
        .groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders")).where(F.col("n_orders") >= min_orders)
    )
    named = lambda side: sold.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_orders_{side}"))
    lift = F.col("n_orders").cast("double") * n_all / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return counts.join(named("a"), "product_a").join(named("b"), "product_b").select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift")
    )


def bought_together(spark: SparkSession, base_dir: str, min_orders: int = 2) -> DataFrame:
    """Products often bought in the same order."""
    return pairs_in_orders(read_table(spark, base_dir, "order_lines"), min_orders)


BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_lines),
n AS (SELECT p, COUNT(*) AS n FROM h GROUP BY p),
c AS (SELECT a.p AS product_a, b.p AS product_b, COUNT(*) AS n_orders FROM h a JOIN h b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
       n_orders * (SELECT COUNT(DISTINCT o) FROM h) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM c JOIN n a ON a.p = product_a JOIN n b ON b.p = product_b WHERE n_orders >= 2
"""
