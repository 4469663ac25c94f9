"""Retail analytics over the store tables: revenue, customers, products.

Order lines are the largest table.  Jobs deduplicate exact repeated lines and
aggregate them per order or per product before joining to the smaller tables,
so joins move one row per order or product instead of one per line, and a hot
order or product is collapsed by the partial aggregate inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import order_day, order_month
from ..functions.numbers import cents, cents_or_zero, money_double
from ..operators.ranking import attach_positions, materialize, rank_by_value, top_per_group
from ..operators.relational import cogroup_lists, subtract_rows
from ..sources.tables import read_table

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status", "last_modified"]


# ---------------------------------------------------------------- helpers

def line_amount() -> "F.Column":
    """A line's subtotal at two decimals, null counted as zero."""
    return cents_or_zero("order_item_subtotal")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeated rows removed.

    Rows sharing an order_item_id are copies of one line, so keeping one row
    per line id removes exactly the repeats.  Keying on the id alone lets
    Catalyst prune the columns a job does not use, and the partial aggregate
    collapses copies inside each map task before the shuffle.
    """
    return lines.dropDuplicates(["order_item_id"])


def order_totals(lines: DataFrame) -> DataFrame:
    """(order_id, total) over exact-distinct lines, totals as exact decimals."""
    return (
        unique_lines(lines)
        .groupBy(F.col("order_item_order_id").alias("order_id"))
        .agg(F.sum(line_amount()).alias("total"))
    )


def orders_by_day(orders: DataFrame) -> DataFrame:
    """(order_id, order_date as a date) of every order."""
    return orders.select("order_id", order_day("order_date").alias("order_date"))


# ---------------------------------------------------------------- revenue

def daily_revenue_from(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and number of orders per order day.

    Lines are summed per order first; the join then carries one row per order,
    so counting rows per day counts distinct orders (order ids are unique).
    """
    per_order = order_totals(lines)
    joined = per_order.join(orders_by_day(orders), "order_id")
    return joined.groupBy("order_date").agg(
        money_double(F.sum("total")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
    )


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and number of orders per order day, from the store tables."""
    return daily_revenue_from(
        read_table(spark, base_dir, "store_orders"), read_table(spark, base_dir, "order_lines")
    )


DAILY_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (
  SELECT order_item_order_id AS order_id,
         SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
  FROM lines GROUP BY 1)
SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date,
       CAST(ROUND(SUM(p.total), 2) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS n_orders
FROM store_orders o JOIN per_order p ON o.order_id = p.order_id
GROUP BY 1
"""


def avg_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean revenue per order for each order day plus one overall row (null day)."""
    per_order = order_totals(read_table(spark, base_dir, "order_lines"))
    joined = per_order.join(orders_by_day(read_table(spark, base_dir, "store_orders")), "order_id")
    rolled = joined.rollup("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.sum("total").alias("_sum"),
        F.grouping("order_date").alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 0, F.col("order_date")).alias("order_date"),
        "n_orders",
        (F.col("_sum").cast("double") / F.col("n_orders").cast("double")).alias("avg_revenue"),
    )


AVG_ORDER_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (
  SELECT order_item_order_id AS order_id,
         SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
  FROM lines GROUP BY 1),
j AS (SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS d, p.total
      FROM store_orders o JOIN per_order p ON o.order_id = p.order_id)
SELECT d AS order_date, CAST(COUNT(*) AS BIGINT) AS n_orders,
       CAST(SUM(total) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_revenue
FROM j GROUP BY d
UNION ALL
SELECT NULL, CAST(COUNT(*) AS BIGINT), CAST(SUM(total) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) FROM j
"""


def top_customer_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's customer(s) with the highest revenue, ties all kept.

    The day maximum is a partial aggregate and is joined back on the day, so a
    busy day is not sorted in one task.
    """
    per_order = order_totals(read_table(spark, base_dir, "order_lines"))
    orders = read_table(spark, base_dir, "store_orders").where(
        F.col("order_customer_id").isNotNull()
    ).select(
        "order_id", order_day("order_date").alias("order_date"),
        F.col("order_customer_id").alias("customer_id"),
    )
    per_cust = (
        per_order.join(orders, "order_id")
        .groupBy("order_date", "customer_id").agg(F.sum("total").alias("revenue"))
    )
    best = per_cust.groupBy("order_date").agg(F.max("revenue").alias("_best"))
    cond = [per_cust["order_date"].eqNullSafe(best["order_date"]), per_cust["revenue"] == best["_best"]]
    return per_cust.join(best, cond, "left_semi").select(
        "order_date", "customer_id", money_double("revenue").alias("revenue")
    )


TOP_CUSTOMER_PER_DAY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (
  SELECT order_item_order_id AS order_id,
         SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
  FROM lines GROUP BY 1),
pc AS (SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date,
              o.order_customer_id AS customer_id, SUM(p.total) AS revenue
       FROM store_orders o JOIN per_order p ON o.order_id = p.order_id
       WHERE o.order_customer_id IS NOT NULL GROUP BY 1, 2)
SELECT order_date, customer_id, CAST(ROUND(revenue, 2) AS DOUBLE) AS revenue
FROM pc WHERE revenue = (SELECT MAX(revenue) FROM pc p2 WHERE p2.order_date IS NOT DISTINCT FROM pc.order_date)
"""


def large_cancelled_orders(
    spark: SparkSession, base_dir: str, status: str = "CANCELED", threshold: float = 1000
) -> DataFrame:
    """Orders with the given status whose line total reaches the threshold.

    Only the lines of orders with that status are aggregated: a semi join
    against the (small) set of matching order ids runs first.
    """
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_status") == status)
    ids = orders.select(F.col("order_id").alias("order_item_order_id"))
    lines = read_table(spark, base_dir, "order_lines").join(ids, "order_item_order_id", "left_semi")
    totals = order_totals(lines).where(F.col("total") >= F.lit(threshold).cast("decimal(20,2)"))
    return totals.join(orders, "order_id").select(
        "order_id", order_day("order_date").alias("order_date"), "order_customer_id",
        money_double("total").alias("total"),
    )


LARGE_CANCELLED_ORDERS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (
  SELECT order_item_order_id AS order_id,
         SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
  FROM lines GROUP BY 1)
SELECT o.order_id, CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date,
       o.order_customer_id, CAST(ROUND(p.total, 2) AS DOUBLE) AS total
FROM store_orders o JOIN per_order p ON o.order_id = p.order_id
WHERE o.order_status = 'CANCELED' AND p.total >= 1000
"""


def nth_highest(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The order at position n by total descending, then order id ascending.

    Sorting with a limit plans as a top-k (no full sort); nothing is returned
    when there are fewer than n orders.
    """
    totals = order_totals(read_table(spark, base_dir, "order_lines"))
    ranked = totals.orderBy(F.col("total").desc(), F.col("order_id").asc()).offset(n - 1).limit(1)
    return ranked.select("order_id", money_double("total").alias("total"))


NTH_HIGHEST_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (
  SELECT order_item_order_id AS order_id,
         SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
  FROM lines GROUP BY 1)
SELECT order_id, CAST(ROUND(total, 2) AS DOUBLE) AS total FROM per_order
ORDER BY total DESC, order_id ASC LIMIT 1 OFFSET 1
"""


# ---------------------------------------------------------------- products

def product_line_stats(lines: DataFrame) -> DataFrame:
    """(product_id, revenue, n_lines) over exact-distinct lines."""
    return (
        unique_lines(lines)
        .groupBy(F.col("order_item_product_id").alias("product_id"))
        .agg(F.sum(line_amount()).alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
    )


def top_categories(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k category names with the most order lines.

    Lines are counted per product before the joins, so the best-selling
    product is one row in the join, not a tenth of the table.
    """
    per_product = product_line_stats(read_table(spark, base_dir, "order_lines"))
    products = read_table(spark, base_dir, "products").select(
        "product_id", F.col("product_category_id").alias("category_id")
    )
    categories = read_table(spark, base_dir, "categories").select("category_id", "category_name")
    counted = (
        per_product.join(products, "product_id").join(categories, "category_id")
        .groupBy("category_name").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))
    )
    top = counted.orderBy(F.col("n_lines").desc(), F.col("category_name").asc()).limit(k)
    w = Window.orderBy(F.col("n_lines").desc(), F.col("category_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "category_name", "n_lines")


TOP_CATEGORIES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT c.category_name, COUNT(*) AS n
      FROM lines l JOIN products p ON l.order_item_product_id = p.product_id
      JOIN categories c ON p.product_category_id = c.category_id GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, category_name) AS INTEGER) AS position,
       category_name, CAST(n AS BIGINT) AS n_lines
FROM c ORDER BY n DESC, category_name LIMIT 5
"""


def top_revenue_products(
    spark: SparkSession, base_dir: str, excluded=("CANCELED", "SUSPECTED_FRAUD"), k: int = 10
) -> DataFrame:
    """The k products with the highest revenue outside the excluded statuses."""
    kept = read_table(spark, base_dir, "store_orders").where(
        ~F.col("order_status").isin(list(excluded))
    ).select(F.col("order_id").alias("order_item_order_id"))
    lines = unique_lines(read_table(spark, base_dir, "order_lines")).join(
        kept, "order_item_order_id", "left_semi"
    )
    per_product = lines.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.sum(line_amount()).alias("revenue")
    )
    products = read_table(spark, base_dir, "products").select("product_id", "product_name")
    top = (
        per_product.join(products, "product_id")
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    )
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "product_id", "product_name",
        money_double("revenue").alias("revenue"),
    )


TOP_REVENUE_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT l.order_item_product_id AS product_id,
             SUM(COALESCE(CAST(l.order_item_subtotal AS DECIMAL(18,2)), 0)) AS revenue
      FROM lines l JOIN store_orders o ON l.order_item_order_id = o.order_id
      WHERE o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD') GROUP BY 1),
j AS (SELECT r.product_id, p.product_name, r.revenue FROM r JOIN products p ON r.product_id = p.product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, CAST(ROUND(revenue, 2) AS DOUBLE) AS revenue
FROM j ORDER BY revenue DESC, product_id LIMIT 10
"""


def department_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, line count and product count per department."""
    per_product = product_line_stats(read_table(spark, base_dir, "order_lines"))
    products = read_table(spark, base_dir, "products").select(
        "product_id", F.col("product_category_id").alias("category_id")
    )
    categories = read_table(spark, base_dir, "categories").select(
        "category_id", F.col("category_department_id").alias("department_id")
    )
    departments = read_table(spark, base_dir, "departments").select("department_id", "department_name")
    joined = (
        per_product.join(products, "product_id").join(categories, "category_id")
        .join(departments, "department_id")
    )
    return joined.groupBy("department_id", "department_name").agg(
        money_double(F.sum("revenue")).alias("revenue"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count_distinct("product_id").cast("bigint").alias("n_products"),
    )


DEPARTMENT_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT d.department_id, d.department_name,
       CAST(ROUND(SUM(COALESCE(CAST(l.order_item_subtotal AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(DISTINCT l.order_item_product_id) AS BIGINT) AS n_products
FROM lines l JOIN products p ON l.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
GROUP BY 1, 2
"""


def mean_of_cents(total: str, n: str) -> "F.Column":
    """The mean of n amounts rounded once, half up, from their exact sum in whole cents."""
    cents_sum = (F.abs(total) * 100).cast("decimal(30,0)")
    half_up = F.floor((cents_sum * 2 + F.col(n)) / (F.col(n) * 2)).cast("double") / 100
    return F.when(F.col(n) > 0, F.when(F.col(total) < 0, -half_up).otherwise(half_up))


def half_up_2(x) -> "F.Column":
    """Round a computed double half up to cents.

    A deviation whose exact value ends in 5 at the third decimal may come out
    of floating point a hair below it; a relative nudge of 1e-11 restores the
    exact tie before rounding.
    """
    return F.round(x + F.abs(x) * F.lit(1e-11), 2)


def group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: line count, total quantity and subtotal statistics to cents."""
    lines = unique_lines(read_table(spark, base_dir, "order_lines"))
    sub = cents("order_item_subtotal")
    stats = lines.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("order_item_quantity").cast("bigint").alias("total_quantity"),
        F.max(sub).alias("_max"),
        F.min(sub).alias("_min"),
        F.sum(sub).alias("_sum"), F.count(sub).alias("_n"),
        F.stddev_pop(sub.cast("double")).alias("_std"),
    )
    return stats.select(
        "product_id", "n_lines", "total_quantity",
        money_double("_max").alias("max_subtotal"),
        money_double("_min").alias("min_subtotal"),
        mean_of_cents("_sum", "_n").alias("avg_subtotal"),
        half_up_2(F.col("_std")).alias("stddev_subtotal"),
    )


GROUP_STATS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT order_item_product_id AS product_id, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(SUM(order_item_quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(MAX(CAST(order_item_subtotal AS DECIMAL(18,2))), 2) AS DOUBLE) AS max_subtotal,
       CAST(ROUND(MIN(CAST(order_item_subtotal AS DECIMAL(18,2))), 2) AS DOUBLE) AS min_subtotal,
       CAST(FLOOR((SUM(CAST(order_item_subtotal AS DECIMAL(18,2)) * 100) * 2 + COUNT(order_item_subtotal))
                  / (2 * COUNT(order_item_subtotal))) AS DOUBLE) / 100 AS avg_subtotal,
       ROUND(STDDEV_POP(CAST(CAST(order_item_subtotal AS DECIMAL(18,2)) AS DOUBLE)) * (1 + 1e-11), 2) AS stddev_subtotal
FROM lines GROUP BY 1
"""


def category_price_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price statistics per product category plus a grand-total row."""
    products = read_table(spark, base_dir, "products")
    price = F.col("product_price").cast("double")
    rolled = products.rollup("product_category_id").agg(
        F.grouping("product_category_id").alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        F.count(price).cast("bigint").alias("n_priced"),
        F.avg(price).alias("avg_price"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
        F.stddev_pop(price).alias("stddev_price"),
    )
    return rolled.select(
        "product_category_id", (F.col("_g") == 1).alias("is_total"), "n_products", "n_priced",
        "avg_price", "max_price", "min_price", "stddev_price",
    )


CATEGORY_PRICE_ROLLUP_SQL = """
SELECT product_category_id, false AS is_total, CAST(COUNT(*) AS BIGINT) AS n_products,
       CAST(COUNT(product_price) AS BIGINT) AS n_priced,
       AVG(CAST(product_price AS DOUBLE)) AS avg_price, MAX(CAST(product_price AS DOUBLE)) AS max_price,
       MIN(CAST(product_price AS DOUBLE)) AS min_price, STDDEV_POP(CAST(product_price AS DOUBLE)) AS stddev_price
FROM products GROUP BY 1
UNION ALL
SELECT NULL, true, CAST(COUNT(*) AS BIGINT), CAST(COUNT(product_price) AS BIGINT),
       AVG(CAST(product_price AS DOUBLE)), MAX(CAST(product_price AS DOUBLE)),
       MIN(CAST(product_price AS DOUBLE)), STDDEV_POP(CAST(product_price AS DOUBLE))
FROM products
"""


def argmax_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line with the largest subtotal of each order (ties: smallest item id).

    ``max_by`` is a partial aggregate, so a large order is reduced inside each
    map task.  Repeated copies of a line cannot change the winner.
    """
    lines = read_table(spark, base_dir, "order_lines").where(F.col("order_item_subtotal").isNotNull())
    best = lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.max_by(
            F.struct("order_item_id", "order_item_product_id", "order_item_quantity", "order_item_subtotal"),
            F.struct(F.col("order_item_subtotal"), -F.col("order_item_id")),
        ).alias("b")
    )
    return best.select(
        "order_id",
        F.col("b.order_item_id").alias("order_item_id"),
        F.col("b.order_item_product_id").alias("product_id"),
        F.col("b.order_item_quantity").alias("quantity"),
        F.col("b.order_item_subtotal").alias("subtotal"),
    )


ARGMAX_BY_KEY_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_order_id
             ORDER BY order_item_subtotal DESC, order_item_id ASC) AS rn
           FROM order_lines WHERE order_item_subtotal IS NOT NULL)
SELECT order_item_order_id AS order_id, order_item_id, order_item_product_id AS product_id,
       order_item_quantity AS quantity, order_item_subtotal AS subtotal
FROM r WHERE rn = 1
"""


def concat_by_key(spark: SparkSession, base_dir: str, separator: str = "") -> DataFrame:
    """Product ids of each order's lines, in line-id order, joined into one string."""
    lines = unique_lines(read_table(spark, base_dir, "order_lines"))
    grouped = lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.array_sort(F.collect_list(F.struct("order_item_id", "order_item_product_id"))).alias("_l"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
    )
    return grouped.select(
        "order_id",
        F.array_join(
            F.transform("_l", lambda s: s["order_item_product_id"].cast("string")), separator
        ).alias("products"),
        "n_lines",
    )


CONCAT_BY_KEY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT order_item_order_id AS order_id,
       string_agg(CAST(order_item_product_id AS VARCHAR), '' ORDER BY order_item_id) AS products,
       CAST(COUNT(*) AS BIGINT) AS n_lines
FROM lines GROUP BY 1
"""


def sort_within_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's lines as a list sorted by price, then line id."""
    lines = unique_lines(read_table(spark, base_dir, "order_lines"))
    item = F.struct(
        F.col("order_item_product_price").alias("price"),
        F.col("order_item_id").alias("item_id"),
        F.col("order_item_product_id").alias("product_id"),
    )
    return lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.array_sort(F.collect_list(item)).alias("lines")
    )


SORT_WITHIN_GROUP_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_item_order_id AS order_id,
       list_sort(list({'price': order_item_product_price, 'item_id': order_item_id,
                       'product_id': order_item_product_id})) AS lines
FROM l GROUP BY 1
"""


def collect_set_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted distinct order statuses of each customer, with its order count."""
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_customer_id").isNotNull())
    return orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.sort_array(F.collect_set("order_status")).alias("statuses"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
    )


COLLECT_SET_BY_KEY_SQL = """
SELECT order_customer_id AS customer_id, list_sort(list_distinct(list(order_status))) AS statuses,
       CAST(COUNT(*) AS BIGINT) AS n_orders
FROM store_orders WHERE order_customer_id IS NOT NULL GROUP BY 1
"""


def join_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (customer, category) pairs linked through orders and their lines.

    Each hop keeps only distinct pairs, so the data shrinks before every join.
    """
    lines = read_table(spark, base_dir, "order_lines").select(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")
    ).distinct()
    products = read_table(spark, base_dir, "products").where(
        F.col("product_category_id").isNotNull()
    ).select("product_id", F.col("product_category_id").alias("category_id"))
    order_cats = lines.join(products, "product_id").select("order_id", "category_id").distinct()
    orders = read_table(spark, base_dir, "store_orders").where(
        F.col("order_customer_id").isNotNull()
    ).select("order_id", F.col("order_customer_id").alias("customer_id"))
    return order_cats.join(orders, "order_id").select("customer_id", "category_id").distinct()


JOIN_BRIDGE_SQL = """
SELECT DISTINCT o.order_customer_id AS customer_id, p.product_category_id AS category_id
FROM store_orders o JOIN order_lines l ON o.order_id = l.order_item_order_id
JOIN products p ON l.order_item_product_id = p.product_id
WHERE o.order_customer_id IS NOT NULL AND p.product_category_id IS NOT NULL
"""


def sales_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales volume per customer with its overall rank and its rank in its state."""
    per_order = order_totals(read_table(spark, base_dir, "order_lines"))
    orders = read_table(spark, base_dir, "store_orders").select(
        "order_id", F.col("order_customer_id").alias("customer_id")
    )
    volume = per_order.join(orders, "order_id").groupBy("customer_id").agg(F.sum("total").alias("_v"))
    customers = read_table(spark, base_dir, "customers").select(
        "customer_id", F.upper(F.trim("customer_state")).alias("territory")
    )
    rows = materialize(volume.join(customers, "customer_id").select(
        "customer_id", "territory", money_double("_v").alias("volume")
    ))
    ranked = rank_by_value(rows, "volume", descending=True, rank="overall_rank", dense_rank="_d1")
    ranked = rank_by_value(
        ranked, "volume", group=["territory"], descending=True, rank="territory_rank", dense_rank="_d2", counted=rows
    )
    return ranked.select("customer_id", "territory", "volume", "overall_rank", "territory_rank")


SALES_LEADERBOARD_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (
  SELECT order_item_order_id AS order_id,
         SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
  FROM lines GROUP BY 1),
v AS (SELECT o.order_customer_id AS customer_id, SUM(p.total) AS vol
      FROM per_order p JOIN store_orders o ON p.order_id = o.order_id GROUP BY 1),
r AS (SELECT c.customer_id, upper(trim(c.customer_state, ' ')) AS territory,
             CAST(ROUND(v.vol, 2) AS DOUBLE) AS volume
      FROM v JOIN customers c ON v.customer_id = c.customer_id)
SELECT customer_id, territory, volume,
       CAST(RANK() OVER (ORDER BY volume DESC) AS INTEGER) AS overall_rank,
       CAST(RANK() OVER (PARTITION BY territory ORDER BY volume DESC) AS INTEGER) AS territory_rank
FROM r
"""


# ---------------------------------------------------------------- orders and customers

def order_status_filter(
    spark: SparkSession, base_dir: str, text: str = "PENDING",
    start: str = "2024-01-01", end: str = "2024-03-31",
) -> DataFrame:
    """Orders whose status contains a text, dated in [start, end], with a customer."""
    orders = read_table(spark, base_dir, "store_orders")
    day = order_day("order_date")
    return orders.where(
        F.col("order_status").contains(text)
        & day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("order_customer_id").isNotNull()
    ).select(*ORDER_COLUMNS)


ORDER_STATUS_FILTER_SQL = """
SELECT * FROM store_orders
WHERE contains(order_status, 'PENDING')
  AND CAST(substr(order_date, 1, 10) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  AND order_customer_id IS NOT NULL
"""


def recent_orders(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31", n: int = 30) -> DataFrame:
    """Orders placed in the n days up to and including ``as_of``."""
    ref = F.lit(as_of).cast("date")
    orders = read_table(spark, base_dir, "store_orders").withColumn("_d", order_day("order_date"))
    return orders.where(F.col("_d").between(F.date_sub(ref, n), ref)).select(
        "order_id", "order_date", "order_status", F.datediff(ref, F.col("_d")).cast("int").alias("days_ago")
    )


RECENT_ORDERS_SQL = """
SELECT order_id, order_date, order_status,
       CAST(DATE '2024-12-31' - CAST(substr(order_date, 1, 10) AS DATE) AS INTEGER) AS days_ago
FROM store_orders
WHERE CAST(substr(order_date, 1, 10) AS DATE) BETWEEN DATE '2024-12-31' - 30 AND DATE '2024-12-31'
"""


def repeat_customers(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Customers with at least n orders."""
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_customer_id").isNotNull())
    counted = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders")
    )
    return counted.where(F.col("n_orders") >= n)


REPEAT_CUSTOMERS_SQL = """
SELECT order_customer_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS n_orders
FROM store_orders WHERE order_customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 5
"""


def monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and exact distinct customers per order month."""
    orders = read_table(spark, base_dir, "store_orders")
    return orders.groupBy(order_month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.count_distinct("order_customer_id").cast("bigint").alias("n_customers"),
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT substr(order_date, 1, 7) AS order_month, CAST(COUNT(*) AS BIGINT) AS n_orders,
       CAST(COUNT(DISTINCT order_customer_id) AS BIGINT) AS n_customers
FROM store_orders GROUP BY 1
"""


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that have no order lines (an anti join on the order id)."""
    orders = read_table(spark, base_dir, "store_orders")
    ids = read_table(spark, base_dir, "order_lines").select(F.col("order_item_order_id").alias("order_id"))
    return orders.join(ids, "order_id", "left_anti").select(*ORDER_COLUMNS)


ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_item_order_id = o.order_id)
"""


def first_n_per_group(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The first n orders of each customer by order date text, then order id."""
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_customer_id").isNotNull())
    top = top_per_group(
        orders.withColumnRenamed("order_customer_id", "customer_id"), ["customer_id"],
        [F.col("order_date").asc(), F.col("order_id").asc()], n,
    )
    return top.select("customer_id", "position", "order_id", "order_date")


FIRST_N_PER_GROUP_SQL = """
SELECT customer_id, position, order_id, order_date FROM (
  SELECT order_customer_id AS customer_id, order_id, order_date,
         CAST(ROW_NUMBER() OVER (PARTITION BY order_customer_id ORDER BY order_date, order_id) AS INTEGER) AS position
  FROM store_orders WHERE order_customer_id IS NOT NULL) WHERE position <= 2
"""


def dedupe_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows that differ only in modification time collapsed to the latest."""
    changes = read_table(spark, base_dir, "order_changes")
    return changes.groupBy("order_id", "order_date", "order_customer_id", "order_status").agg(
        F.max("last_modified").alias("last_modified")
    )


DEDUPE_LATEST_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, MAX(last_modified) AS last_modified
FROM order_changes GROUP BY 1, 2, 3, 4
"""


def subtract_changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows not already present, whole row, in the snapshot (copies kept)."""
    return subtract_rows(
        read_table(spark, base_dir, "order_changes").select(*ORDER_COLUMNS),
        read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS),
    )


SUBTRACT_CHANGED_ROWS_SQL = """
SELECT * FROM order_changes c WHERE NOT EXISTS (
  SELECT 1 FROM store_orders o WHERE o.order_id IS NOT DISTINCT FROM c.order_id
    AND o.order_date IS NOT DISTINCT FROM c.order_date
    AND o.order_customer_id IS NOT DISTINCT FROM c.order_customer_id
    AND o.order_status IS NOT DISTINCT FROM c.order_status
    AND o.last_modified IS NOT DISTINCT FROM c.last_modified)
"""


def order_change_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order id on either side: snapshot statuses and change statuses in time order."""
    return cogroup_lists(
        read_table(spark, base_dir, "store_orders"),
        read_table(spark, base_dir, "order_changes"),
        key="order_id", left_value="order_status", right_value="order_status",
        left_name="base_statuses", right_name="change_statuses",
        right_order=["last_modified", "order_status"],
    )


ORDER_CHANGE_COGROUP_SQL = """
WITH keys AS (SELECT order_id FROM store_orders UNION SELECT order_id FROM order_changes),
b AS (SELECT order_id, list_sort(list(order_status)) AS s FROM store_orders GROUP BY 1),
c AS (SELECT order_id, list(order_status ORDER BY last_modified, order_status) AS s FROM order_changes GROUP BY 1)
SELECT k.order_id, COALESCE(b.s, CAST([] AS VARCHAR[])) AS base_statuses,
       COALESCE(c.s, CAST([] AS VARCHAR[])) AS change_statuses
FROM keys k LEFT JOIN b ON k.order_id = b.order_id LEFT JOIN c ON k.order_id = c.order_id
"""


def two_level_aggregate(spark: SparkSession, base_dir: str, buckets: int = 4, seed: int = 5) -> DataFrame:
    """A seeded maximum of quantity inside each bucket, then a seeded sum across buckets."""
    lines = read_table(spark, base_dir, "order_lines")
    per_bucket = lines.groupBy(F.pmod(F.col("order_item_id"), F.lit(buckets)).alias("_b")).agg(
        F.greatest(F.lit(seed), F.max("order_item_quantity")).alias("_m")
    )
    return per_bucket.agg(
        (F.lit(seed) + F.coalesce(F.sum("_m"), F.lit(0))).cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("int").alias("n_buckets"),
    )


TWO_LEVEL_AGGREGATE_SQL = """
WITH b AS (SELECT order_item_id % 4 AS b, GREATEST(5, MAX(order_item_quantity)) AS m FROM order_lines GROUP BY 1)
SELECT CAST(5 + COALESCE(SUM(m), 0) AS BIGINT) AS total, CAST(COUNT(*) AS INTEGER) AS n_buckets FROM b
"""


# ---------------------------------------------------------------- catalogue ranking

def price_rank_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank and dense rank of every priced product by price over the whole catalogue."""
    products = read_table(spark, base_dir, "products").where(F.col("product_price").isNotNull())
    ranked = rank_by_value(
        products.select("product_id", "product_price"), "product_price",
        rank="price_rank", dense_rank="price_dense_rank",
    )
    return ranked.select("product_id", "product_price", "price_rank", "price_dense_rank")


PRICE_RANK_GLOBAL_SQL = """
SELECT product_id, product_price,
       CAST(RANK() OVER (ORDER BY product_price) AS INTEGER) AS price_rank,
       CAST(DENSE_RANK() OVER (ORDER BY product_price) AS INTEGER) AS price_dense_rank
FROM products WHERE product_price IS NOT NULL
"""


def rank_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank products by price within their category, highest first."""
    products = read_table(spark, base_dir, "products").where(
        F.col("product_category_id").isNotNull() & F.col("product_price").isNotNull()
    ).select("product_id", "product_category_id", "product_price")
    return rank_by_value(products, "product_price", group=["product_category_id"], descending=True)


RANK_IN_CATEGORY_SQL = """
SELECT product_id, product_category_id, product_price,
       CAST(RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) AS rank,
       CAST(DENSE_RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) AS dense_rank
FROM products WHERE product_category_id IS NOT NULL AND product_price IS NOT NULL
"""


def top_n_per_group(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The n most expensive products of each category (ties by smaller id)."""
    products = read_table(spark, base_dir, "products").where(
        F.col("product_category_id").isNotNull() & F.col("product_price").isNotNull()
    )
    top = top_per_group(
        products, ["product_category_id"], [F.col("product_price").desc(), F.col("product_id").asc()], n
    )
    return top.select("product_category_id", "position", "product_id", "product_price")


TOP_N_PER_GROUP_SQL = """
SELECT product_category_id, position, product_id, product_price FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_category_id
                 ORDER BY product_price DESC, product_id) AS INTEGER) AS position
  FROM products WHERE product_category_id IS NOT NULL AND product_price IS NOT NULL) WHERE position <= 3
"""


def top_dense_n_per_group(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """All products at the n highest distinct prices of each category."""
    products = read_table(spark, base_dir, "products").where(
        F.col("product_category_id").isNotNull() & F.col("product_price").isNotNull()
    )
    top = top_per_group(
        products, ["product_category_id"], [F.col("product_price").desc()], n,
        position="price_level", dense=True,
    )
    return top.select("product_category_id", "product_id", "product_price", "price_level")


TOP_DENSE_N_PER_GROUP_SQL = """
SELECT product_category_id, product_id, product_price, price_level FROM (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY product_category_id
                 ORDER BY product_price DESC) AS INTEGER) AS price_level
  FROM products WHERE product_category_id IS NOT NULL AND product_price IS NOT NULL) WHERE price_level <= 3
"""


def product_name_patterns(
    spark: SparkSession, base_dir: str, pattern: str = "P__ %", lo: float = 10, hi: float = 100
) -> DataFrame:
    """Products whose upper-cased name matches a LIKE pattern, priced in [lo, hi]."""
    products = read_table(spark, base_dir, "products")
    return products.where(
        F.upper("product_name").like(pattern) & F.col("product_price").between(lo, hi)
    ).select("product_id", "product_name", "product_price")


PRODUCT_NAME_PATTERNS_SQL = """
SELECT product_id, product_name, product_price FROM products
WHERE upper(product_name) LIKE 'P__ %' AND product_price BETWEEN 10 AND 100
"""


def zip_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and products paired by their position in id order."""
    customers = attach_positions(
        read_table(spark, base_dir, "customers").select("customer_id"), [F.col("customer_id").asc()]
    )
    products = attach_positions(
        read_table(spark, base_dir, "products").select("product_id"), [F.col("product_id").asc()]
    )
    return customers.join(products, "position").select("position", "customer_id", "product_id")


ZIP_BY_POSITION_SQL = """
WITH c AS (SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id) AS position FROM customers),
p AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) AS position FROM products)
SELECT CAST(c.position AS BIGINT) AS position, c.customer_id, p.product_id FROM c JOIN p ON c.position = p.position
"""


# ---------------------------------------------------------------- customer and catalogue activity

def customer_first_last_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first and last order day, the days between them and the order count."""
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_customer_id").isNotNull())
    d = order_day("order_date")
    per = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.min(d).alias("first_order"), F.max(d).alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    return per.withColumn("span_days", F.datediff("last_order", "first_order"))


CUSTOMER_FIRST_LAST_ORDER_SQL = """
SELECT order_customer_id AS customer_id, MIN(CAST(substr(order_date, 1, 10) AS DATE)) AS first_order,
  MAX(CAST(substr(order_date, 1, 10) AS DATE)) AS last_order, COUNT(*) AS n_orders,
  CAST(MAX(CAST(substr(order_date, 1, 10) AS DATE)) - MIN(CAST(substr(order_date, 1, 10) AS DATE)) AS INTEGER) AS span_days
FROM store_orders WHERE order_customer_id IS NOT NULL GROUP BY 1
"""


def stale_products(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """Products with no order line on an order dated in the n days up to ``as_of``.

    The recent (order, product) pairs are reduced to distinct product ids
    before the anti join, so the join moves one row per sold product.
    """
    ref = F.lit(as_of).cast("date")
    recent = read_table(spark, base_dir, "store_orders").where(
        order_day("order_date").between(F.date_sub(ref, days), ref)
    ).select(F.col("order_id").alias("order_item_order_id"))
    sold = read_table(spark, base_dir, "order_lines").join(recent, "order_item_order_id", "left_semi").select(
        F.col("order_item_product_id").alias("product_id")).distinct()
    products = read_table(spark, base_dir, "products").select("product_id", "product_name")
    return products.join(sold, "product_id", "left_anti")


STALE_PRODUCTS_SQL = """
SELECT product_id, product_name FROM products p WHERE NOT EXISTS (
  SELECT 1 FROM order_lines l JOIN store_orders o ON l.order_item_order_id = o.order_id
  WHERE l.order_item_product_id = p.product_id
    AND CAST(substr(o.order_date, 1, 10) AS DATE) BETWEEN DATE '2024-12-31' - 90 AND DATE '2024-12-31')
"""


def change_feed_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order in the change feed: changes, distinct statuses, first and last change time.

    A change that was delivered more than once counts once.
    """
    changes = read_table(spark, base_dir, "order_changes").distinct()
    return changes.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("order_status").alias("n_statuses"),
        F.min("last_modified").alias("first_change"),
        F.max("last_modified").alias("last_change"),
    )


CHANGE_FEED_CHURN_SQL = """
SELECT order_id, COUNT(*) AS n_changes, COUNT(DISTINCT order_status) AS n_statuses,
       MIN(last_modified) AS first_change, MAX(last_modified) AS last_change
FROM (SELECT DISTINCT * FROM order_changes) GROUP BY 1
"""


def repeat_purchase_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer with two or more orders: the mean and median days between consecutive orders.

    Consecutive orders are found without a per-customer window: orders get a
    global position in (customer, day, id) order, and each order is joined to
    the one at the previous position when it has the same customer.  The exact
    median takes a second positioning of the gaps by size; a customer with a
    very large history is spread over ranges like any other rows.
    """
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_customer_id").isNotNull()).select(
        F.col("order_customer_id").alias("customer_id"), order_day("order_date").alias("day"), "order_id"
    )
    placed = attach_positions(orders, [F.col("customer_id"), F.col("day").asc_nulls_first(), F.col("order_id")])
    prev = placed.select(
        F.col("customer_id").alias("_c"), (F.col("position") + 1).alias("_p"), F.col("day").alias("_prev")
    )
    gaps = placed.join(prev, (placed.position == prev._p) & (placed.customer_id == prev._c)).select(
        "customer_id", F.datediff("day", "_prev").alias("gap"), "order_id"
    )
    by_size = attach_positions(gaps, [F.col("customer_id"), F.col("gap").asc_nulls_last(), F.col("order_id")])
    stats = by_size.groupBy(F.col("customer_id").alias("_c")).agg(
        F.min("position").alias("_p0"), F.count(F.lit(1)).alias("_n"), F.count("gap").alias("_known"),
        F.avg("gap").alias("mean_gap_days"),
    )
    ranked = by_size.join(stats, by_size.customer_id == stats._c).withColumn("_i", F.col("position") - F.col("_p0"))
    lo = F.floor((F.col("_known") - 1) / 2)
    hi = F.ceil((F.col("_known") - 1) / 2)
    middle = ranked.where((F.col("_i") == lo) | (F.col("_i") == hi)).groupBy("customer_id").agg(
        F.avg("gap").alias("median_gap_days")
    )
    return stats.join(middle, stats._c == middle.customer_id, "left").select(
        F.col("_c").alias("customer_id"), (F.col("_n") + 1).cast("bigint").alias("n_orders"),
        "mean_gap_days", "median_gap_days",
    )


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (SELECT order_customer_id AS c, CAST(substr(order_date, 1, 10) AS DATE) AS d, order_id
           FROM store_orders WHERE order_customer_id IS NOT NULL),
g AS (SELECT c, d - LAG(d) OVER (PARTITION BY c ORDER BY d NULLS FIRST, order_id) AS gap,
             ROW_NUMBER() OVER (PARTITION BY c ORDER BY d NULLS FIRST, order_id) AS rn FROM o)
SELECT c AS customer_id, CAST(COUNT(*) + 1 AS BIGINT) AS n_orders, AVG(gap) AS mean_gap_days,
       CAST(MEDIAN(gap) AS DOUBLE) AS median_gap_days
FROM g WHERE rn > 1 GROUP BY c
"""
