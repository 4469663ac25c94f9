"""Loading the sales table, with lines that don't resolve set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import order_day
from ..sources.landing import publish_version, read_current
from ..sources.tables import read_tables
from ..workspace import new_folder
from .retail import ORDER_COLUMNS, unique_lines
from .transfer import MERGE_SNAPSHOT_SQL, merge_rows

SALES_COLUMNS = [
    "order_item_id", "order_id", "order_date", "order_status", "customer_id", "customer_state", "product_id", "product_name",
    "category_id", "category_name", "department_id", "department_name", "quantity", "subtotal",
]


def resolve_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, categories: DataFrame, departments: DataFrame
) -> DataFrame:
    """Each order line once, with what the other tables know of it, and ``reason``: why it can't be loaded, or null."""
    sold = unique_lines(lines).select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal"),
    )
    orders = orders.select(
        "order_id", order_day("order_date").alias("order_date"), "order_status",
        F.col("order_customer_id").alias("customer_id"), F.lit(True).alias("has_order"),
    )
    states = customers.select("customer_id", F.upper(F.trim("customer_state")).alias("customer_state"))
    products = products.select(
        "product_id", "product_name", F.col("product_category_id").alias("category_id"), F.lit(True).alias("has_product")
    )
    categories = categories.select("category_id", "category_name", F.col("category_department_id").alias("department_id"))
    # Customers join orders, of which there are fewer than lines.
    known = sold.join(orders.join(states, "customer_id", "left"), "order_id", "left").join(products, "product_id", "left")
    known = known.join(categories, "category_id", "left").join(
        departments.select("department_id", "department_name"), "department_id", "left"
    )
    missing = [F.when(F.col(f"has_{what}").isNull(), F.lit(f"unknown {what}")) for what in ("order", "product")]
    reason = F.concat_ws(", ", *missing)
    return known.select(*SALES_COLUMNS, F.when(reason != "", reason).alias("reason"))


def sales_table_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the shop's sales table: one row per order line with its order, customer, product and department.

    Lines whose order or product is unknown go to a quarantine with the reason.  Both
    are published as new versions under ``target``, but only once loaded and rejected lines
    add up to the lines read.
    """
    target = target or new_folder(spark, "sales")
    snapshot, changes, lines, *others = read_tables(
        spark, base_dir, "store_orders", "order_changes", "order_lines", "products", "customers", "categories", "departments"
    )
    orders = merge_rows(snapshot.select(*ORDER_COLUMNS), changes)
    resolved = resolve_lines(lines, orders, *others)
    staged = new_folder(spark, "resolved_lines")
    resolved.write.parquet(staged)
    resolved = spark.read.schema(resolved.schema).parquet(staged)
    load(resolved, lines.select("order_item_id").distinct().count(), target)
    return read_current(spark, f"{target}/sales", resolved.drop("reason").schema)


def load(resolved: DataFrame, n_lines: int, target: str) -> None:
    """Publish the lines without a reason as ``sales`` and the others as ``rejected``."""
    counts = resolved.agg(F.count("*").alias("all"), F.count_distinct("order_item_id").alias("different")).first()
    if not counts["all"] == counts["different"] == n_lines:
        raise RuntimeError(f"{n_lines} order lines were read, but {counts['all']} are loaded or rejected")
    publish_version(resolved.where("reason IS NOT NULL"), f"{target}/rejected")
    publish_version(resolved.where("reason IS NULL").drop("reason"), f"{target}/sales")


SALES_TABLE_LOAD_SQL = f"""
SELECT l.order_item_id, o.order_id, CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date, o.order_status,
       o.order_customer_id AS customer_id, upper(trim(u.customer_state, ' ')) AS customer_state, p.product_id, p.product_name,
       p.product_category_id AS category_id, c.category_name, c.category_department_id AS department_id, d.department_name,
       l.order_item_quantity AS quantity, l.order_item_subtotal AS subtotal
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) l
JOIN ({MERGE_SNAPSHOT_SQL}) o ON o.order_id = l.order_item_order_id
JOIN products p ON p.product_id = l.order_item_product_id
LEFT JOIN customers u ON u.customer_id = o.order_customer_id
LEFT JOIN categories c ON c.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = c.category_department_id
"""
