"""Cleaning jobs for the customer table: whitespace, phones and mixed dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import normalize_date_text, order_day, parse_mixed_date
from ..functions.text import normalize_phone as phone_expr
from ..functions.text import strip
from ..sources.files import round_trip
from ..sources.tables import read_table

STRIPPED_COLUMNS = ("customer_fname", "customer_lname", "customer_state", "customer_phone")


def strip_customer_columns(customers: DataFrame, columns=STRIPPED_COLUMNS) -> DataFrame:
    """Customer id and the chosen text columns stripped at both ends."""
    return customers.select("customer_id", *[strip(c).alias(c) for c in columns])


def strip_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer text columns stripped of spaces, tabs, CR and LF at both ends.

    The cleaned table is written out and the written table is returned.
    """
    cleaned = strip_customer_columns(read_table(spark, base_dir, "customers"))
    return round_trip(spark, cleaned, "customers_stripped")


STRIP_COLUMNS_SQL = """
SELECT customer_id,
  trim(customer_fname, ' \t\r\n') AS customer_fname, trim(customer_lname, ' \t\r\n') AS customer_lname,
  trim(customer_state, ' \t\r\n') AS customer_state, trim(customer_phone, ' \t\r\n') AS customer_phone
FROM customers
"""


def normalize_phone(spark: SparkSession, base_dir: str, code: str = "+1") -> DataFrame:
    """Customer phones without spaces or dashes, with the country code."""
    customers = read_table(spark, base_dir, "customers")
    return customers.select("customer_id", phone_expr("customer_phone", code).alias("phone"))


NORMALIZE_PHONE_SQL = """
WITH p AS (SELECT customer_id, replace(replace(customer_phone, ' ', ''), '-', '') AS b FROM customers)
SELECT customer_id, CASE WHEN b IS NULL OR b = '' THEN NULL WHEN starts_with(b, '+1') THEN b
                         ELSE '+1' || b END AS phone FROM p
"""


def date_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth dates in mixed formats rewritten as MM/dd/yyyy; unknown text kept."""
    customers = read_table(spark, base_dir, "customers")
    return customers.select("customer_id", normalize_date_text("birth_date").alias("birth_date_norm"))


# DuckDB expression of the mixed birth-date parse, shared by the statements below.
MIXED_DATE_SQL = """CAST(CASE
  WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND try_strptime(trim(birth_date), '%Y-%m-%d') IS NOT NULL THEN try_strptime(trim(birth_date), '%Y-%m-%d')
  WHEN regexp_full_match(trim(birth_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       AND try_strptime(trim(birth_date), '%m/%d/%Y') IS NOT NULL THEN try_strptime(trim(birth_date), '%m/%d/%Y')
  WHEN regexp_full_match(trim(birth_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
       AND try_strptime(trim(birth_date), '%d-%m-%Y') IS NOT NULL THEN try_strptime(trim(birth_date), '%d-%m-%Y')
  WHEN regexp_full_match(trim(birth_date), '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}')
       THEN try_strptime(trim(birth_date), '%d %b, %Y') END AS DATE)"""

DATE_NORMALIZE_SQL = f"""
SELECT customer_id, COALESCE(strftime({MIXED_DATE_SQL}, '%m/%d/%Y'), birth_date) AS birth_date_norm
FROM customers
"""


def customer_age(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Each customer's age in days and whole years at ``as_of``."""
    customers = read_table(spark, base_dir, "customers")
    days = F.datediff(F.lit(as_of).cast("date"), parse_mixed_date("birth_date"))
    return customers.select(
        "customer_id",
        days.cast("int").alias("age_days"),
        F.floor(days / 365).cast("int").alias("age_years"),
    )


CUSTOMER_AGE_SQL = f"""
SELECT customer_id, CAST(DATE '2025-01-01' - {MIXED_DATE_SQL} AS INTEGER) AS age_days,
       CAST(FLOOR((DATE '2025-01-01' - {MIXED_DATE_SQL}) / 365) AS INTEGER) AS age_years
FROM customers
"""


def denormalize_records(spark: SparkSession, base_dir: str, month: int = 6) -> DataFrame:
    """One wide record per customer born in ``month``, with an order summary.

    Orders are summarised per customer before the join, so the join carries
    one row per customer.
    """
    customers = read_table(spark, base_dir, "customers").withColumn(
        "birth", parse_mixed_date("birth_date")
    ).where(F.month("birth") == month)
    orders = read_table(spark, base_dir, "store_orders").where(F.col("order_customer_id").isNotNull())
    summary = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(order_day("order_date")).alias("last_order_date")
    )
    ws = " \t\r\n"
    full_name = F.concat_ws(" ", F.btrim("customer_fname", F.lit(ws)), F.btrim("customer_lname", F.lit(ws)))
    return customers.join(summary, "customer_id", "left").select(
        "customer_id",
        full_name.alias("full_name"),
        F.col("birth").alias("birth_date"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_orders"),
        "last_order_date",
    )


DENORMALIZE_RECORDS_SQL = f"""
WITH c AS (SELECT customer_id, customer_fname, customer_lname, {MIXED_DATE_SQL} AS birth FROM customers),
s AS (SELECT order_customer_id AS customer_id, COUNT(*) AS n,
             MAX(CAST(substr(order_date, 1, 10) AS DATE)) AS last_order_date
      FROM store_orders WHERE order_customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, trim(customer_fname, ' \t\r\n') || ' ' || trim(customer_lname, ' \t\r\n') AS full_name,
       c.birth AS birth_date, CAST(COALESCE(s.n, 0) AS BIGINT) AS n_orders, s.last_order_date
FROM c LEFT JOIN s ON c.customer_id = s.customer_id WHERE month(c.birth) = 6
"""


# ---------------------------------------------------------------- epoch times

def epoch_month(orders_with_ms: DataFrame, ms_column: str = "order_ms") -> DataFrame:
    """Order times held as epoch milliseconds labelled with their UTC 'yyyy-MM'.

    The whole millisecond value is used (not a ten-digit prefix read as
    seconds), so times before September 2001 come out right.
    """
    from ..functions.dates import epoch_millis_month

    return orders_with_ms.select("order_id", ms_column, epoch_millis_month(ms_column).alias("order_month"))


# ---------------------------------------------------------------- malformed lines

PRODUCT_LINE_FIELDS = 4
_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def classify_product_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Naive comma-split product lines with a good flag and typed fields.

    A line is good when it has exactly four fields, an integer id, an empty
    or integer category and an empty or decimal price.  Typed fields are null
    on quarantined lines.
    """
    f = F.split(F.col(column), ",", -1)
    n = F.size(f)
    id_txt, cat_txt, name_txt, price_txt = (F.get(f, i) for i in range(4))
    good = (
        (n == PRODUCT_LINE_FIELDS)
        & id_txt.rlike(_INTEGER)
        & ((cat_txt == "") | cat_txt.rlike(_INTEGER))
        & ((price_txt == "") | price_txt.rlike(_DECIMAL))
    )
    good = F.coalesce(good, F.lit(False))

    def typed(c):
        return F.when(good, c)

    return lines.select(
        F.get(f, 0).alias("raw_id"),
        good.alias("good"),
        typed(id_txt.try_cast("bigint")).alias("product_id"),
        typed(F.when(cat_txt != "", cat_txt.try_cast("int"))).alias("category_id"),
        typed(name_txt).alias("product_name"),
        typed(F.when(price_txt != "", price_txt.try_cast("double"))).alias("product_price"),
        F.col(column).alias("line"),
    )


def quarantine_malformed(
    spark: SparkSession, lines: DataFrame, good_folder: str, bad_folder: str, column: str = "value"
) -> DataFrame:
    """Write good product lines as a table and broken lines, unchanged, to a quarantine folder.

    The lines are classified once and persisted, because both outputs come
    from the same parse; the result is both outputs read back.
    """
    classified = classify_product_lines(lines, column).persist()
    try:
        good = classified.where("good").drop("line")
        good.write.mode("overwrite").parquet(good_folder)
        classified.where(~F.col("good")).select("line").write.mode("overwrite").text(bad_folder)
    finally:
        classified.unpersist()
    good_back = spark.read.schema(good.schema).parquet(good_folder)
    bad_back = spark.read.option("lineSep", "\n").text(bad_folder)
    bad_rows = bad_back.select(
        F.get(F.split("value", ",", -1), 0).alias("raw_id"), F.lit(False).alias("good"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("int").alias("category_id"),
        F.lit(None).cast("string").alias("product_name"), F.lit(None).cast("double").alias("product_price"),
    )
    return good_back.unionByName(bad_rows)
