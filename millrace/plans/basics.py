"""Everyday table operations on the store tables: projections, filters,
expressions, joins, aggregates, windows, sorts and set operations.

Most of these are one or two Spark calls; they are kept as named jobs so each
operation has a runnable, tested example over real tables.  Where Spark's own
call is the whole operation, the job uses it directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import order_day
from ..functions.numbers import cents, cents_or_zero, money_double
from ..functions.text import split_keep_empty
from ..operators.ranking import attach_positions, materialize, rank_by_value
from ..operators.relational import subtract_rows
from ..sources.tables import read_table
from .retail import ORDER_COLUMNS, order_totals, unique_lines


def _orders(spark, base_dir):
    return read_table(spark, base_dir, "store_orders")


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "order_lines")


def _products(spark, base_dir):
    return read_table(spark, base_dir, "products")


def _customers(spark, base_dir):
    return read_table(spark, base_dir, "customers")


# ---------------------------------------------------------------- projections and filters

def project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen, computed and renamed product columns; names may hold spaces."""
    return _products(spark, base_dir).select(
        F.col("product_id").alias("id"),
        F.col("product_name").alias("product name"),
        F.col("product_price").cast("double").alias("unit price"),
        (F.col("product_price").cast("double") * 1.2).alias("price with tax"),
    )


PROJECT_ALIAS_SQL = """
SELECT product_id AS id, product_name AS "product name", CAST(product_price AS DOUBLE) AS "unit price",
       CAST(product_price AS DOUBLE) * 1.2 AS "price with tax" FROM products
"""


def key_value_reshape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines keyed by order, value mapped to (product, quantity), then key and value swapped."""
    lines = _lines(spark, base_dir)
    keyed = lines.select(
        F.col("order_item_order_id").alias("key"),
        F.struct(F.col("order_item_product_id").alias("product_id"),
                 F.col("order_item_quantity").alias("quantity")).alias("value"),
    )
    return keyed.select(F.col("value").alias("key"), F.col("key").alias("value"))


KEY_VALUE_RESHAPE_SQL = """
SELECT {'product_id': order_item_product_id, 'quantity': order_item_quantity} AS key, order_item_order_id AS value
FROM order_lines
"""


def filter_compare(spark: SparkSession, base_dir: str, min_id: int = 1000) -> DataFrame:
    """Orders whose id exceeds a parameter."""
    return _orders(spark, base_dir).where(F.col("order_id") > min_id)


FILTER_COMPARE_SQL = "SELECT * FROM store_orders WHERE order_id > 1000"


def filter_boolean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that are neither complete nor closed, and have a customer."""
    o = _orders(spark, base_dir)
    return o.where(~((o.order_status == "COMPLETE") | (o.order_status == "CLOSED")) & o.order_customer_id.isNotNull())


FILTER_BOOLEAN_SQL = """
SELECT * FROM store_orders WHERE NOT (order_status = 'COMPLETE' OR order_status = 'CLOSED')
  AND order_customer_id IS NOT NULL
"""


def filter_contains(spark: SparkSession, base_dir: str, text: str = "PAYMENT") -> DataFrame:
    """Orders whose status contains a text (case-sensitive)."""
    return _orders(spark, base_dir).where(F.col("order_status").contains(text))


FILTER_CONTAINS_SQL = "SELECT * FROM store_orders WHERE contains(order_status, 'PAYMENT')"


def filter_like(spark: SparkSession, base_dir: str, pattern: str = "% Runner %") -> DataFrame:
    """Products whose name matches a LIKE pattern."""
    return _products(spark, base_dir).where(F.col("product_name").like(pattern)).select(
        "product_id", "product_name")


FILTER_LIKE_SQL = "SELECT product_id, product_name FROM products WHERE product_name LIKE '% Runner %'"


def filter_in(spark: SparkSession, base_dir: str, categories=(2, 3, 5, 7)) -> DataFrame:
    """Products in a literal list of categories."""
    return _products(spark, base_dir).where(F.col("product_category_id").isin(list(categories))).select(
        "product_id", "product_category_id")


FILTER_IN_SQL = "SELECT product_id, product_category_id FROM products WHERE product_category_id IN (2, 3, 5, 7)"


def filter_between(spark: SparkSession, base_dir: str, lo: float = 20, hi: float = 50) -> DataFrame:
    """Products priced in an inclusive range."""
    return _products(spark, base_dir).where(F.col("product_price").between(lo, hi)).select(
        "product_id", "product_price")


FILTER_BETWEEN_SQL = "SELECT product_id, product_price FROM products WHERE product_price BETWEEN 20 AND 50"


def filter_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers without an email address."""
    return _customers(spark, base_dir).where(F.col("customer_email").isNull()).select(
        "customer_id", "customer_fname", "customer_lname")


FILTER_NULL_SQL = "SELECT customer_id, customer_fname, customer_lname FROM customers WHERE customer_email IS NULL"


def filter_regex(spark: SparkSession, base_dir: str, pattern: str = r'"GET /product/[0-9]+ ') -> DataFrame:
    """Web log lines matching an unanchored regular expression."""
    return read_table(spark, base_dir, "web_log").where(F.col("line").rlike(pattern)).select(
        "file_name", "line_no")


FILTER_REGEX_SQL = """
SELECT file_name, line_no FROM web_log WHERE regexp_matches(line, '"GET /product/[0-9]+ ')
"""


def filter_nonempty(spark: SparkSession, base_dir: str, min_length: int = 2) -> DataFrame:
    """Words of product descriptions at least ``min_length`` characters long."""
    words = _products(spark, base_dir).select(
        "product_id", F.explode(F.split(F.coalesce("product_description", F.lit("")), " ")).alias("word"))
    return words.where(F.length("word") >= min_length)


FILTER_NONEMPTY_SQL = """
WITH w AS (SELECT product_id, unnest(string_split(COALESCE(product_description, ''), ' ')) AS word FROM products)
SELECT product_id, word FROM w WHERE length(word) >= 2
"""


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its status grouped into open, done or problem."""
    s = F.col("order_status")
    group = (F.when(s.isin("COMPLETE", "CLOSED"), "done")
             .when(s.isin("CANCELED", "SUSPECTED_FRAUD"), "problem").otherwise("open"))
    return _orders(spark, base_dir).select("order_id", "order_status", group.alias("state"))


CASE_WHEN_SQL = """
SELECT order_id, order_status, CASE WHEN order_status IN ('COMPLETE', 'CLOSED') THEN 'done'
  WHEN order_status IN ('CANCELED', 'SUSPECTED_FRAUD') THEN 'problem' ELSE 'open' END AS state
FROM store_orders
"""


# ---------------------------------------------------------------- scalar functions

def split_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee records split by position, the name split again into first and last."""
    emp = read_table(spark, base_dir, "agent_events").where(F.col("source") == "employees")
    f = split_keep_empty("body", ",")
    name = F.split(F.get(f, 0), " ", -1)
    return emp.select("event_id", F.get(name, 0).alias("first_name"), F.get(name, 1).alias("last_name"),
                      F.get(f, 1).alias("salary_text"), F.get(f, 3).alias("age_text"))


SPLIT_FIELDS_SQL = """
SELECT event_id, string_split(string_split(body, ',')[1], ' ')[1] AS first_name,
       string_split(string_split(body, ',')[1], ' ')[2] AS last_name,
       string_split(body, ',')[2] AS salary_text, string_split(body, ',')[4] AS age_text
FROM agent_events WHERE source = 'employees'
"""


def split_head(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """System log lines split at the first n spaces only (n + 1 pieces at most)."""
    logs = read_table(spark, base_dir, "sys_log")
    return logs.select("file_name", "line_no", F.split("line", " ", n + 1).alias("pieces"))


def string_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """A product label joining name, category and id."""
    p = _products(spark, base_dir)
    return p.select("product_id", F.concat(F.col("product_name"), F.lit(" / "),
                                           F.col("product_category_id").cast("string"),
                                           F.lit(" #"), F.col("product_id").cast("string")).alias("label"))


STRING_CONCAT_SQL = """
SELECT product_id, product_name || ' / ' || CAST(product_category_id AS VARCHAR) || ' #' || CAST(product_id AS VARCHAR) AS label
FROM products
"""


def string_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer last names upper-cased and emails lower-cased."""
    c = _customers(spark, base_dir)
    return c.select("customer_id", F.upper("customer_lname").alias("last_upper"),
                    F.lower("customer_email").alias("email_lower"))


STRING_CASE_SQL = "SELECT customer_id, upper(customer_lname) AS last_upper, lower(customer_email) AS email_lower FROM customers"


def string_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names trimmed of spaces and phones without punctuation."""
    c = _customers(spark, base_dir)
    return c.select("customer_id", F.trim("customer_fname").alias("first_name"),
                    F.translate("customer_phone", " -+()", "").alias("phone_digits"),
                    F.replace("customer_street", F.lit(" Rd"), F.lit(" Road")).alias("street"))


STRING_CLEAN_SQL = """
SELECT customer_id, trim(customer_fname) AS first_name, translate(customer_phone, ' -+()', '') AS phone_digits,
       replace(customer_street, ' Rd', ' Road') AS street FROM customers
"""


def string_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip prefix, initial and street length of each customer."""
    c = _customers(spark, base_dir)
    return c.select("customer_id", F.substring("customer_zipcode", 1, 3).alias("zip3"),
                    F.substring("customer_lname", 1, 1).alias("initial"),
                    F.length("customer_street").cast("int").alias("street_length"))


STRING_SLICE_SQL = """
SELECT customer_id, substr(customer_zipcode, 1, 3) AS zip3, substr(customer_lname, 1, 1) AS initial,
       CAST(length(customer_street) AS INTEGER) AS street_length FROM customers
"""


# Request part of an access-log line: method, path and protocol inside quotes.
REQUEST_PATTERN = r'"(\S+) (\S+) (\S+)"'


def regex_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One column per capture group of the request part of web log lines; null if no match."""
    w = read_table(spark, base_dir, "web_log")
    ok = F.col("line").rlike(REQUEST_PATTERN)
    return w.select("file_name", "line_no", *[
        F.when(ok, F.regexp_extract("line", REQUEST_PATTERN, i)).alias(n)
        for i, n in enumerate(["method", "path", "protocol"], start=1)])


REGEX_COLUMNS_SQL = r"""
SELECT file_name, line_no,
  CASE WHEN regexp_matches(line, '"(\S+) (\S+) (\S+)"') THEN regexp_extract(line, '"(\S+) (\S+) (\S+)"', 1) END AS method,
  CASE WHEN regexp_matches(line, '"(\S+) (\S+) (\S+)"') THEN regexp_extract(line, '"(\S+) (\S+) (\S+)"', 2) END AS path,
  CASE WHEN regexp_matches(line, '"(\S+) (\S+) (\S+)"') THEN regexp_extract(line, '"(\S+) (\S+) (\S+)"', 3) END AS protocol
FROM web_log
"""


def url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host and keyword of ad URLs through Spark's URL parser (null for unparsable URLs)."""
    ads = read_table(spark, base_dir, "ad_log")
    return ads.select("ad_id", "url", F.try_parse_url("url", F.lit("HOST")).alias("host"),
                      F.try_parse_url("url", F.lit("QUERY"), F.lit("keyword")).alias("keyword"))


def cast_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line numbers converted between text, decimal and integer without failing on bad values."""
    lines = _lines(spark, base_dir)
    return lines.select("order_item_id",
                        F.col("order_item_subtotal").cast("string").alias("subtotal_text"),
                        cents("order_item_subtotal").alias("subtotal_decimal"),
                        F.col("order_item_subtotal").cast("string").try_cast("double").try_cast("int").alias("subtotal_int"),
                        F.col("order_item_quantity").cast("bigint").alias("quantity_long"))


def arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: list value, discount, price paid per unit, parity, negation and the larger of two values."""
    lines = _lines(spark, base_dir)
    price = F.col("order_item_product_price").cast("double")
    qty = F.col("order_item_quantity")
    sub = F.col("order_item_subtotal").cast("double")
    return lines.select(
        "order_item_id",
        (price * qty).alias("list_value"),
        (price * qty - sub).alias("discount"),
        F.try_divide(sub, qty).alias("unit_paid"),
        (F.col("order_item_id") % 2).alias("parity"),
        (-qty).alias("negated_quantity"),
        F.greatest(price, sub).alias("larger"),
    )


ARITHMETIC_SQL = """
SELECT order_item_id, CAST(order_item_product_price AS DOUBLE) * order_item_quantity AS list_value,
  CAST(order_item_product_price AS DOUBLE) * order_item_quantity - CAST(order_item_subtotal AS DOUBLE) AS discount,
  CASE WHEN order_item_quantity = 0 THEN NULL ELSE CAST(order_item_subtotal AS DOUBLE) / order_item_quantity END AS unit_paid,
  order_item_id % 2 AS parity, -order_item_quantity AS negated_quantity,
  GREATEST(CAST(order_item_product_price AS DOUBLE), CAST(order_item_subtotal AS DOUBLE)) AS larger
FROM order_lines
"""


def round_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line subtotals rounded to one decimal and fixed at two as decimal(7,2)."""
    lines = _lines(spark, base_dir)
    return lines.select("order_item_id", F.round(F.col("order_item_subtotal").cast("double"), 1).alias("rounded_1"),
                        F.col("order_item_subtotal").cast("decimal(7,2)").alias("fixed_2"))


def date_parse_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order date text parsed to a date and written in other formats."""
    o = _orders(spark, base_dir)
    d = order_day("order_date")
    return o.select("order_id", d.alias("day"), F.date_format(d, "dd/MM/yyyy").alias("day_text"),
                    F.date_format(d, "MMM").alias("month_name"),
                    F.date_format("last_modified", "yyyy-MM-dd HH:mm").alias("modified_minute"))


DATE_PARSE_FORMAT_SQL = """
SELECT order_id, CAST(substr(order_date, 1, 10) AS DATE) AS day,
  strftime(CAST(substr(order_date, 1, 10) AS DATE), '%d/%m/%Y') AS day_text,
  strftime(CAST(substr(order_date, 1, 10) AS DATE), '%b') AS month_name,
  strftime(last_modified, '%Y-%m-%d %H:%M') AS modified_minute
FROM store_orders
"""


def date_part_filter(spark: SparkSession, base_dir: str, year: int = 2024, month: int = 6) -> DataFrame:
    """Orders of one year and month, compared as numbers."""
    d = order_day("order_date")
    return _orders(spark, base_dir).where((F.year(d) == year) & (F.month(d) == month)).select(*ORDER_COLUMNS)


DATE_PART_FILTER_SQL = """
SELECT * FROM store_orders WHERE year(CAST(substr(order_date, 1, 10) AS DATE)) = 2024
  AND month(CAST(substr(order_date, 1, 10) AS DATE)) = 6
"""


def date_age(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Days since each order at a reference date, and the age in whole years."""
    days = F.datediff(F.lit(as_of).cast("date"), order_day("order_date"))
    return _orders(spark, base_dir).select("order_id", days.alias("age_days"),
                                           F.floor(days / 365).cast("int").alias("age_years"))


DATE_AGE_SQL = """
SELECT order_id, CAST(DATE '2025-01-01' - CAST(substr(order_date, 1, 10) AS DATE) AS INTEGER) AS age_days,
       CAST(FLOOR((DATE '2025-01-01' - CAST(substr(order_date, 1, 10) AS DATE)) / 365) AS INTEGER) AS age_years
FROM store_orders
"""


def date_relative_filter(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31 00:00:00",
                         days: int = 90) -> DataFrame:
    """Orders modified between n days before a reference time and that time."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    start = ref - F.make_dt_interval(F.lit(days))
    return _orders(spark, base_dir).where(F.col("last_modified").between(start, ref)).select(*ORDER_COLUMNS)


DATE_RELATIVE_FILTER_SQL = """
SELECT * FROM store_orders WHERE last_modified BETWEEN TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY
  AND TIMESTAMP '2024-12-31 00:00:00'
"""


def build_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with their name and place regrouped into nested records."""
    c = _customers(spark, base_dir)
    return c.select("customer_id",
                    F.struct(F.col("customer_fname").alias("first"), F.col("customer_lname").alias("last")).alias("name"),
                    F.struct(F.col("customer_city").alias("city"), F.col("customer_state").alias("state")).alias("place"))


BUILD_STRUCT_SQL = """
SELECT customer_id, {'first': customer_fname, 'last': customer_lname} AS name,
       {'city': customer_city, 'state': customer_state} AS place FROM customers
"""


def build_array_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product with an array of its texts and a map of its attributes."""
    p = _products(spark, base_dir)
    return p.select("product_id",
                    F.array(F.col("product_name"), F.col("product_image")).alias("texts"),
                    F.create_map(F.lit("category"), F.col("product_category_id").cast("string"),
                                 F.lit("price"), F.col("product_price").cast("string")).alias("attributes"))


def row_to_map(spark: SparkSession, base_dir: str, state: str = "CA") -> DataFrame:
    """Customer rows as maps of column name to trimmed text, filtered on one entry."""
    c = _customers(spark, base_dir)
    names = ["customer_id", "customer_fname", "customer_lname", "customer_city", "customer_state"]
    as_map = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                               F.array(*[F.trim(F.col(n).cast("string")) for n in names]))
    rows = c.select(as_map.alias("record"))
    return rows.where(F.try_element_at("record", F.lit("customer_state")) == state)


def flatten_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines grouped into one row per order, then flattened back with the key repeated."""
    lines = unique_lines(_lines(spark, base_dir))
    grouped = lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.collect_list(F.struct("order_item_id", "order_item_product_id")).alias("items"))
    return grouped.select("order_id", F.inline("items"))


FLATTEN_NESTED_SQL = "SELECT DISTINCT order_item_order_id AS order_id, order_item_id, order_item_product_id FROM order_lines"


# ---------------------------------------------------------------- joins

def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined to their lines; an order with several lines repeats."""
    o = _orders(spark, base_dir).select("order_id", "order_status")
    line = _lines(spark, base_dir).select(F.col("order_item_order_id").alias("order_id"), "order_item_id")
    return o.join(line, "order_id")


JOIN_INNER_SQL = """
SELECT o.order_id, o.order_status, l.order_item_id FROM store_orders o JOIN order_lines l ON o.order_id = l.order_item_order_id
"""


def join_multiway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with their category and department names, flattened."""
    p = _products(spark, base_dir).select("product_id", F.col("product_category_id").alias("category_id"))
    c = read_table(spark, base_dir, "categories").select(
        "category_id", "category_name", F.col("category_department_id").alias("department_id"))
    d = read_table(spark, base_dir, "departments").select("department_id", "department_name")
    return p.join(c, "category_id").join(d, "department_id").select(
        "product_id", "category_name", "department_name")


JOIN_MULTIWAY_SQL = """
SELECT p.product_id, c.category_name, d.department_name FROM products p
JOIN categories c ON p.product_category_id = c.category_id JOIN departments d ON c.category_department_id = d.department_id
"""


def join_composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity and amount per (order, product), computed separately and joined on both keys."""
    lines = unique_lines(_lines(spark, base_dir))
    keys = [F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")]
    qty = lines.groupBy(*keys).agg(F.sum("order_item_quantity").cast("bigint").alias("quantity"))
    amt = lines.groupBy(*keys).agg(money_double(F.sum(cents_or_zero("order_item_subtotal"))).alias("amount"))
    return qty.join(amt, ["order_id", "product_id"])


JOIN_COMPOSITE_KEY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_item_order_id AS order_id, order_item_product_id AS product_id, CAST(SUM(order_item_quantity) AS BIGINT) AS quantity,
       CAST(ROUND(SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS amount
FROM l GROUP BY 1, 2
"""


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its line total, null when it has no lines."""
    totals = order_totals(_lines(spark, base_dir))
    return _orders(spark, base_dir).select("order_id").join(totals, "order_id", "left").select(
        "order_id", money_double("total").alias("total"))


JOIN_LEFT_SQL = """
WITH t AS (SELECT order_item_order_id AS order_id, SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT o.order_id, CAST(ROUND(t.total, 2) AS DOUBLE) AS total FROM store_orders o LEFT JOIN t ON o.order_id = t.order_id
"""


def join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order total with its order's status, null when the order is unknown."""
    totals = order_totals(_lines(spark, base_dir))
    orders = _orders(spark, base_dir).select("order_id", "order_status")
    return orders.join(totals, "order_id", "right").select(
        "order_id", "order_status", money_double("total").alias("total"))


JOIN_RIGHT_SQL = """
WITH t AS (SELECT order_item_order_id AS order_id, SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT t.order_id, o.order_status, CAST(ROUND(t.total, 2) AS DOUBLE) AS total
FROM store_orders o RIGHT JOIN t ON o.order_id = t.order_id
"""


def join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot and change rows side by side per order id, either side possibly missing."""
    base = _orders(spark, base_dir).select("order_id", F.col("order_status").alias("snapshot_status"))
    changes = read_table(spark, base_dir, "order_changes").select(
        "order_id", F.col("order_status").alias("change_status"))
    return base.join(changes, "order_id", "full")


JOIN_FULL_SQL = """
SELECT COALESCE(o.order_id, c.order_id) AS order_id, o.order_status AS snapshot_status, c.order_status AS change_status
FROM store_orders o FULL JOIN order_changes c ON o.order_id = c.order_id
"""


def join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows for orders the snapshot does not hold (new orders)."""
    changes = read_table(spark, base_dir, "order_changes")
    return changes.join(_orders(spark, base_dir).select("order_id"), "order_id", "left_anti").select(*ORDER_COLUMNS)


JOIN_ANTI_SQL = """
SELECT * FROM order_changes c WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = c.order_id)
"""

# Words left out of product-name word lists by the exclusion join.
COMMON_NAME_WORDS = ("edition", "pro", "classic", "the", "and")


def join_broadcast_exclude(spark: SparkSession, base_dir: str, excluded=COMMON_NAME_WORDS) -> DataFrame:
    """Lower-cased words of product names, minus a small excluded list.

    The list is a parameter of known, small size, so it is broadcast and the
    anti join runs without shuffling the words.
    """
    words = _products(spark, base_dir).select(
        "product_id", F.explode(F.split(F.lower("product_name"), r"\s+")).alias("word")).where(F.col("word") != "")
    stop = spark.createDataFrame([(w,) for w in excluded], "word string")
    return words.join(F.broadcast(stop), "word", "left_anti").select("product_id", "word")


JOIN_BROADCAST_EXCLUDE_SQL = """
WITH w AS (SELECT product_id, unnest(regexp_split_to_array(lower(product_name), '\\s+')) AS word FROM products)
SELECT product_id, word FROM w WHERE word <> '' AND word NOT IN ('edition', 'pro', 'classic', 'the', 'and')
"""


def join_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories and departments joined with the equality written as a filter."""
    c = read_table(spark, base_dir, "categories")
    d = read_table(spark, base_dir, "departments")
    joined = c.join(d).where(c.category_department_id == d.department_id)
    return joined.select("category_id", "category_name", "department_name")


JOIN_WHERE_SQL = """
SELECT c.category_id, c.category_name, d.department_name FROM categories c, departments d
WHERE c.category_department_id = d.department_id
"""


def join_residual(spark: SparkSession, base_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Lines billed below the catalogue price: an equi-join plus an inequality across sides."""
    lines = _lines(spark, base_dir)
    products = _products(spark, base_dir).select("product_id", "product_price")
    cond = (lines.order_item_product_id == products.product_id) & (
        products.product_price * lines.order_item_quantity - lines.order_item_subtotal > tolerance)
    return lines.join(products, cond).select("order_item_id", "product_id", "order_item_subtotal", "product_price")


JOIN_RESIDUAL_SQL = """
SELECT l.order_item_id, p.product_id, l.order_item_subtotal, p.product_price FROM order_lines l JOIN products p
  ON l.order_item_product_id = p.product_id AND p.product_price * l.order_item_quantity - l.order_item_subtotal > 0.01
"""


def join_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products joined to their line totals, aggregated before the join."""
    per = unique_lines(_lines(spark, base_dir)).groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.sum("order_item_quantity").cast("bigint").alias("units"))
    return _products(spark, base_dir).select("product_id", "product_name").join(per, "product_id")


JOIN_AGGREGATE_SQL = """
SELECT p.product_id, p.product_name, CAST(a.units AS BIGINT) AS units FROM products p JOIN
  (SELECT order_item_product_id AS product_id, SUM(order_item_quantity) AS units
   FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1) a ON p.product_id = a.product_id
"""


def join_back_to_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most expensive products of each category, ties kept: join to the per-category maximum."""
    p = _products(spark, base_dir).where(F.col("product_price").isNotNull() & F.col("product_category_id").isNotNull())
    top = p.groupBy(F.col("product_category_id").alias("c")).agg(F.max("product_price").alias("m"))
    return p.join(top, (p.product_category_id == top.c) & (p.product_price == top.m)).select(
        "product_category_id", "product_id", "product_price")


JOIN_BACK_TO_MAX_SQL = """
SELECT p.product_category_id, p.product_id, p.product_price FROM products p JOIN
  (SELECT product_category_id AS c, MAX(product_price) AS m FROM products WHERE product_price IS NOT NULL GROUP BY 1) t
  ON p.product_category_id = t.c AND p.product_price = t.m
"""


def cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer id on either side: snapshot order ids and change order ids."""
    from ..operators.relational import cogroup_lists

    o = _orders(spark, base_dir).where(F.col("order_customer_id").isNotNull()).select(
        F.col("order_customer_id").alias("customer_id"), F.col("order_id").cast("string").alias("id"))
    c = read_table(spark, base_dir, "order_changes").where(F.col("order_customer_id").isNotNull()).select(
        F.col("order_customer_id").alias("customer_id"), F.col("order_id").cast("string").alias("id"))
    return cogroup_lists(o, c, "customer_id", "id", "id", "snapshot_orders", "change_orders", right_order=["id"])


COGROUP_SQL = """
WITH keys AS (SELECT order_customer_id AS customer_id FROM store_orders WHERE order_customer_id IS NOT NULL
              UNION SELECT order_customer_id FROM order_changes WHERE order_customer_id IS NOT NULL),
a AS (SELECT order_customer_id AS customer_id, list_sort(list(CAST(order_id AS VARCHAR))) AS l FROM store_orders
      WHERE order_customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT order_customer_id AS customer_id, list_sort(list(CAST(order_id AS VARCHAR))) AS l FROM order_changes
      WHERE order_customer_id IS NOT NULL GROUP BY 1)
SELECT k.customer_id, COALESCE(a.l, CAST([] AS VARCHAR[])) AS snapshot_orders, COALESCE(b.l, CAST([] AS VARCHAR[])) AS change_orders
FROM keys k LEFT JOIN a ON k.customer_id = a.customer_id LEFT JOIN b ON k.customer_id = b.customer_id
"""


# ---------------------------------------------------------------- aggregates

def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of order lines."""
    return _lines(spark, base_dir).agg(F.count(F.lit(1)).alias("n_rows"))


COUNT_ROWS_SQL = "SELECT COUNT(*) AS n_rows FROM order_lines"


def global_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, minimum, maximum and mean of line subtotals in one pass."""
    sub = cents("order_item_subtotal")
    return _lines(spark, base_dir).agg(
        money_double(F.sum(sub)).alias("total"), money_double(F.min(sub)).alias("smallest"),
        money_double(F.max(sub)).alias("largest"), F.count(sub).alias("n"),
        (F.sum(sub).cast("double") / F.count(sub)).alias("mean"))


GLOBAL_STATS_SQL = """
SELECT CAST(ROUND(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))), 2) AS DOUBLE) AS total,
  CAST(MIN(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS smallest,
  CAST(MAX(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS largest,
  COUNT(order_item_subtotal) AS n,
  CAST(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) / COUNT(order_item_subtotal) AS mean
FROM order_lines
"""


def stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population (default) and sample standard deviation of product prices."""
    price = F.col("product_price").cast("double")
    return _products(spark, base_dir).agg(F.stddev_pop(price).alias("stddev_pop"),
                                          F.stddev_samp(price).alias("stddev_samp"))


STDDEV_SQL = """
SELECT STDDEV_POP(CAST(product_price AS DOUBLE)) AS stddev_pop, STDDEV_SAMP(CAST(product_price AS DOUBLE)) AS stddev_samp FROM products
"""


def count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per status and customer count per status (count of a column skips nulls)."""
    return _orders(spark, base_dir).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("order_customer_id").alias("n_with_customer"))


COUNT_BY_KEY_SQL = """
SELECT order_status, COUNT(*) AS n_orders, COUNT(order_customer_id) AS n_with_customer FROM store_orders GROUP BY 1
"""


def count_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each quantity occurs on order lines, kept distributed."""
    return _lines(spark, base_dir).groupBy(F.col("order_item_quantity").alias("quantity")).count()


COUNT_BY_VALUE_SQL = "SELECT order_item_quantity AS quantity, COUNT(*) AS count FROM order_lines GROUP BY 1"


def sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per product and size of the order line: one piece, two or three, or more."""
    quantity = F.col("order_item_quantity")
    bucket = F.when(quantity > 3, "4+").when(quantity > 1, "2-3").when(quantity.isNotNull(), "0-1")
    return unique_lines(_lines(spark, base_dir)).groupBy(
        F.col("order_item_product_id").alias("product_id"), bucket.alias("quantity_bucket")).agg(
        F.sum("order_item_quantity").cast("bigint").alias("units"))


SUM_BY_KEY_SQL = """
SELECT order_item_product_id AS product_id,
  CASE WHEN order_item_quantity > 3 THEN '4+' WHEN order_item_quantity > 1 THEN '2-3'
       WHEN order_item_quantity IS NOT NULL THEN '0-1' END AS quantity_bucket,
  CAST(SUM(order_item_quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2
"""


def count_sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of lines and their total per order status, in one pass."""
    lines = unique_lines(_lines(spark, base_dir))
    o = _orders(spark, base_dir).select(F.col("order_id").alias("order_item_order_id"), "order_status")
    return lines.join(o, "order_item_order_id").groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_lines"), money_double(F.sum(cents_or_zero("order_item_subtotal"))).alias("total"))


COUNT_SUM_BY_KEY_SQL = """
SELECT o.order_status, COUNT(*) AS n_lines,
       CAST(ROUND(SUM(COALESCE(CAST(l.order_item_subtotal AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS total
FROM (SELECT DISTINCT * FROM order_lines) l JOIN store_orders o ON l.order_item_order_id = o.order_id GROUP BY 1
"""


def avg_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """True mean line subtotal per product."""
    return unique_lines(_lines(spark, base_dir)).groupBy(
        F.col("order_item_product_id").alias("product_id")).agg(
        (F.sum(cents("order_item_subtotal")).cast("double") / F.count("order_item_subtotal")).alias("avg_subtotal"))


AVG_BY_KEY_SQL = """
SELECT order_item_product_id AS product_id,
       CAST(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) / COUNT(order_item_subtotal) AS avg_subtotal
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1
"""


def count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct products per order month, and overall."""
    lines = _lines(spark, base_dir)
    o = _orders(spark, base_dir).select(F.col("order_id").alias("order_item_order_id"),
                                        F.substring("order_date", 1, 7).alias("order_month"))
    return lines.join(o, "order_item_order_id").rollup("order_month").agg(
        F.count_distinct("order_item_product_id").alias("n_products"))


COUNT_DISTINCT_SQL = """
SELECT substr(o.order_date, 1, 7) AS order_month, COUNT(DISTINCT l.order_item_product_id) AS n_products
FROM order_lines l JOIN store_orders o ON l.order_item_order_id = o.order_id GROUP BY 1
UNION ALL
SELECT NULL, COUNT(DISTINCT l.order_item_product_id) FROM order_lines l JOIN store_orders o ON l.order_item_order_id = o.order_id
"""


def distinct_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct upper-cased category names per department."""
    c = read_table(spark, base_dir, "categories")
    return c.select("category_department_id", F.upper(F.trim("category_name")).alias("name")).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT category_department_id, upper(trim(category_name)) AS name FROM categories"


def having(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Categories with at least n products."""
    return _products(spark, base_dir).groupBy("product_category_id").agg(
        F.count(F.lit(1)).alias("n_products")).where(F.col("n_products") >= n)


HAVING_SQL = "SELECT product_category_id, COUNT(*) AS n_products FROM products GROUP BY 1 HAVING COUNT(*) >= 3"


def rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product counts per department and category, with department subtotals and a grand total."""
    p = _products(spark, base_dir).select(F.col("product_category_id").alias("category_id"))
    c = read_table(spark, base_dir, "categories").select(
        "category_id", F.col("category_department_id").alias("department_id"))
    return p.join(c, "category_id").rollup("department_id", "category_id").agg(
        F.count(F.lit(1)).alias("n_products"), F.grouping_id().alias("level"))


ROLLUP_SQL = """
SELECT c.category_department_id AS department_id, c.category_id, COUNT(*) AS n_products,
       CAST(GROUPING(c.category_department_id, c.category_id) AS BIGINT) AS level
FROM products p JOIN categories c ON p.product_category_id = c.category_id
GROUP BY ROLLUP (c.category_department_id, c.category_id)
"""


def argmax_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product or products with the highest price (all ties), via a one-row maximum."""
    p = _products(spark, base_dir)
    top = p.agg(F.max("product_price").alias("m"))
    return p.join(F.broadcast(top), p.product_price == top.m).select("product_id", "product_name", "product_price")


ARGMAX_GLOBAL_SQL = """
SELECT product_id, product_name, product_price FROM products WHERE product_price = (SELECT MAX(product_price) FROM products)
"""


def collect_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """All product ids of each category, sorted, duplicates kept."""
    return _products(spark, base_dir).groupBy("product_category_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids"))


COLLECT_BY_KEY_SQL = """
SELECT product_category_id, list_sort(list(product_id)) AS product_ids FROM products GROUP BY 1
"""


def group_by_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders counted per computed key: the year and quarter of the order day."""
    d = order_day("order_date")
    return _orders(spark, base_dir).groupBy(
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("quarter")).count()


GROUP_BY_EXPRESSION_SQL = """
SELECT CAST(year(CAST(substr(order_date, 1, 10) AS DATE)) AS VARCHAR) || '-Q' ||
       CAST(quarter(CAST(substr(order_date, 1, 10) AS DATE)) AS VARCHAR) AS quarter, COUNT(*) AS count
FROM store_orders GROUP BY 1
"""


# ---------------------------------------------------------------- windows

def _customer_volume(spark, base_dir):
    totals = order_totals(_lines(spark, base_dir))
    o = _orders(spark, base_dir).where(F.col("order_customer_id").isNotNull()).select(
        "order_id", F.col("order_customer_id").alias("customer_id"))
    return totals.join(o, "order_id").groupBy("customer_id").agg(money_double(F.sum("total")).alias("volume"))


def rank_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every customer by volume over all customers (gaps after ties)."""
    ranked = rank_by_value(materialize(_customer_volume(spark, base_dir)), "volume", descending=True)
    return ranked.select("customer_id", "volume", "rank")


_VOLUME_SQL = """
WITH t AS (SELECT order_item_order_id AS order_id, SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) AS total
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
v AS (SELECT o.order_customer_id AS customer_id, CAST(ROUND(SUM(t.total), 2) AS DOUBLE) AS volume
      FROM t JOIN store_orders o ON t.order_id = o.order_id WHERE o.order_customer_id IS NOT NULL GROUP BY 1)
"""

RANK_GLOBAL_SQL = _VOLUME_SQL + """
SELECT customer_id, volume, CAST(RANK() OVER (ORDER BY volume DESC) AS INTEGER) AS rank FROM v
"""


def rank_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of each product by revenue within its category, highest first."""
    per = unique_lines(_lines(spark, base_dir)).groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        money_double(F.sum(cents_or_zero("order_item_subtotal"))).alias("revenue"))
    p = _products(spark, base_dir).where(F.col("product_category_id").isNotNull()).select(
        "product_id", "product_category_id")
    rows = materialize(per.join(p, "product_id"))
    return rank_by_value(rows, "revenue", group=["product_category_id"], descending=True).select(
        "product_category_id", "product_id", "revenue", "rank")


RANK_PARTITIONED_SQL = """
WITH r AS (SELECT order_item_product_id AS product_id,
             CAST(ROUND(SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS revenue
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT p.product_category_id, r.product_id, r.revenue,
       CAST(RANK() OVER (PARTITION BY p.product_category_id ORDER BY r.revenue DESC) AS INTEGER) AS rank
FROM r JOIN products p ON r.product_id = p.product_id WHERE p.product_category_id IS NOT NULL
"""


def dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of customers by volume overall and within their state."""
    v = materialize(_customer_volume(spark, base_dir).join(
        _customers(spark, base_dir).select("customer_id", F.upper(F.trim("customer_state")).alias("customer_state")),
        "customer_id"))
    a = rank_by_value(v, "volume", descending=True, rank="_r1", dense_rank="dense_rank")
    b = rank_by_value(a, "volume", group=["customer_state"], descending=True, rank="_r2", dense_rank="state_dense_rank")
    return b.select("customer_id", "customer_state", "volume", "dense_rank", "state_dense_rank")


DENSE_RANK_SQL = _VOLUME_SQL + """
SELECT v.customer_id, UPPER(TRIM(c.customer_state)) AS customer_state, v.volume,
  CAST(DENSE_RANK() OVER (ORDER BY volume DESC) AS INTEGER) AS dense_rank,
  CAST(DENSE_RANK() OVER (PARTITION BY UPPER(TRIM(c.customer_state)) ORDER BY volume DESC) AS INTEGER) AS state_dense_rank
FROM v JOIN customers c ON v.customer_id = c.customer_id
"""


def window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each priced product with its category's top price, keeping those at the top.

    The category maximum is a partial aggregate joined back on the category,
    rather than a window, so a category holding most products is not sorted
    in one task.
    """
    p = _products(spark, base_dir).where(F.col("product_price").isNotNull())
    top = p.groupBy(F.col("product_category_id").alias("_c")).agg(F.max("product_price").alias("category_max"))
    joined = p.join(top, p.product_category_id.eqNullSafe(top._c))
    return joined.where(F.col("product_price") == F.col("category_max")).select(
        "product_category_id", "product_id", "product_price", "category_max")


WINDOW_MAX_SQL = """
SELECT * FROM (SELECT product_category_id, product_id, product_price,
  MAX(product_price) OVER (PARTITION BY product_category_id) AS category_max FROM products WHERE product_price IS NOT NULL)
WHERE product_price = category_max
"""


def dedupe_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-subtotal line or lines of each order (rank 1 keeps ties)."""
    lines = unique_lines(_lines(spark, base_dir)).where(F.col("order_item_subtotal").isNotNull())
    w = Window.partitionBy("order_item_order_id").orderBy(F.col("order_item_subtotal").desc())
    return lines.withColumn("_r", F.rank().over(w)).where("_r = 1").select(
        "order_item_order_id", "order_item_id", "order_item_subtotal")


DEDUPE_BY_RANK_SQL = """
SELECT order_item_order_id, order_item_id, order_item_subtotal FROM (
  SELECT *, RANK() OVER (PARTITION BY order_item_order_id ORDER BY order_item_subtotal DESC) AS r
  FROM (SELECT DISTINCT * FROM order_lines) WHERE order_item_subtotal IS NOT NULL) WHERE r = 1
"""


# ---------------------------------------------------------------- sorts and limits

def sort_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders in one total order (newest day first, then id), numbered."""
    o = _orders(spark, base_dir).select("order_id", "order_date")
    return attach_positions(o, [F.col("order_date").desc(), F.col("order_id").asc()]).select(
        "position", "order_id", "order_date")


SORT_GLOBAL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_date DESC, order_id) AS BIGINT) AS position, order_id, order_date FROM store_orders
"""


def sort_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products by category ascending, price descending (nulls last), id; keys need not be shown."""
    p = _products(spark, base_dir).select("product_id", "product_category_id", "product_price")
    placed = attach_positions(p, [F.col("product_category_id").asc_nulls_first(),
                                  F.col("product_price").desc_nulls_last(), F.col("product_id").asc()])
    return placed.select("position", "product_id")


SORT_MULTI_KEY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_category_id ASC NULLS FIRST, product_price DESC NULLS LAST, product_id)
       AS BIGINT) AS position, product_id FROM products
"""


def limit(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first n orders by id."""
    return _orders(spark, base_dir).orderBy("order_id").limit(n).select(*ORDER_COLUMNS)


LIMIT_SQL = "SELECT * FROM store_orders ORDER BY order_id LIMIT 10"


def top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k orders with the largest totals (ties by smaller id), without a full sort."""
    t = order_totals(_lines(spark, base_dir))
    return t.orderBy(F.col("total").desc(), F.col("order_id")).limit(k).select(
        "order_id", money_double("total").alias("total"))


TOP_K_SQL = """
SELECT order_item_order_id AS order_id, CAST(ROUND(SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS total
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1 ORDER BY SUM(COALESCE(CAST(order_item_subtotal AS DECIMAL(18,2)), 0)) DESC, 1 LIMIT 5
"""


def top_k_mixed_order(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most expensive products, ties going to the smaller id."""
    return _products(spark, base_dir).where(F.col("product_price").isNotNull()).orderBy(
        F.col("product_price").desc(), F.col("product_id").asc()).limit(k).select("product_id", "product_price")


TOP_K_MIXED_ORDER_SQL = """
SELECT product_id, product_price FROM products WHERE product_price IS NOT NULL ORDER BY product_price DESC, product_id LIMIT 5
"""


# ---------------------------------------------------------------- set operations

def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot and change-feed rows concatenated, duplicates kept."""
    return _orders(spark, base_dir).select(*ORDER_COLUMNS).unionByName(
        read_table(spark, base_dir, "order_changes").select(*ORDER_COLUMNS))


UNION_ALL_SQL = "SELECT * FROM store_orders UNION ALL SELECT * FROM order_changes"


def intersect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (order id, status) pairs present in both the snapshot and the change feed."""
    a = _orders(spark, base_dir).select("order_id", "order_status")
    b = read_table(spark, base_dir, "order_changes").select("order_id", "order_status")
    return a.intersect(b)


INTERSECT_SQL = """
SELECT order_id, order_status FROM store_orders INTERSECT SELECT order_id, order_status FROM order_changes
"""


def subtract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-feed order ids not in the snapshot, every copy kept (pair-RDD subtract semantics)."""
    a = read_table(spark, base_dir, "order_changes").select("order_id", "order_customer_id")
    b = _orders(spark, base_dir).select("order_id", "order_customer_id")
    return subtract_rows(a, b, ["order_id"])


SUBTRACT_SQL = """
SELECT order_id, order_customer_id FROM order_changes c WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = c.order_id)
"""
