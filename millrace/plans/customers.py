"""Customers over time: who registered more than once, and who comes back to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import order_month
from ..functions.text import normalize_phone
from ..operators.identity import shared_value_groups
from ..sources.tables import read_table
from .cleaning import NORMALIZE_PHONE_SQL


def people(customers: DataFrame) -> DataFrame:
    """Each customer with the person they are: customers connected by an email address or a phone number.

    Emails are compared without outer spaces and in lower case, phones in one
    notation.  Missing ones link nobody.
    """
    email = F.lower(F.trim("customer_email"))
    contacts = F.array(
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.concat(F.lit("phone "), normalize_phone("customer_phone")),
    )
    held = customers.select("customer_id", F.explode(contacts).alias("contact"))
    roots = shared_value_groups(held, "customer_id", "contact")
    sizes = roots.groupBy("root").agg(F.count("*").alias("n"))
    found = roots.join(sizes, "root")
    return customers.select("customer_id").distinct().join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"),
        F.coalesce("n", F.lit(1).cast("bigint")).alias("n_customers"),
    )


def customer_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who registered more than once, found by shared contact details."""
    return people(read_table(spark, base_dir, "customers"))


CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE c AS (
  SELECT customer_id, 'email ' || lower(trim(customer_email)) AS contact FROM customers WHERE trim(customer_email) <> ''
  UNION SELECT customer_id, 'phone ' || phone FROM ({NORMALIZE_PHONE_SQL}) WHERE phone IS NOT NULL),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b USING (contact)),
r(a, b) AS (SELECT customer_id, customer_id FROM customers UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS customer_id, MIN(b) AS person_id, COUNT(*) AS n_customers FROM r GROUP BY a
"""


def cohort_activity(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in each later month.

    Orders are reduced to one row per customer and month before anything else, so a customer with
    very many orders is a few rows.  Orders without a customer or a date are left out.
    """
    active = orders.select("order_customer_id", order_month("order_date").alias("month")).dropna().distinct()
    first = F.min("month").over(Window.partitionBy("order_customer_id"))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    later = (number("month") - number("cohort_month")).alias("months_later")
    counted = active.withColumn("cohort_month", first).groupBy("cohort_month", later).agg(F.count("*").alias("n_customers"))
    # All customers of a cohort are active in its first month.
    size = F.max_by("n_customers", -F.col("months_later")).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("share", F.col("n_customers") / F.col("cohort_size"))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the customers who first ordered in each month, how many ordered again later."""
    return cohort_activity(read_table(spark, base_dir, "store_orders"))


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT order_customer_id AS c, CAST(substr(order_date, 1, 7) || '-01' AS DATE) AS m
           FROM store_orders WHERE order_customer_id IS NOT NULL),
f AS (SELECT c, MIN(m) AS first FROM o GROUP BY c),
s AS (SELECT first, COUNT(*) AS cohort_size FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, m) AS INTEGER) AS months_later,
       COUNT(DISTINCT c) AS n_customers, cohort_size, COUNT(DISTINCT c) / cohort_size AS share
FROM o JOIN f USING (c) JOIN s USING (first) GROUP BY first, m, cohort_size
"""
