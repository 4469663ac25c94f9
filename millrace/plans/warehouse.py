"""Warehouse table jobs: databases, managed and external tables, CTAS, loads,
inserts, partition pruning and SQL over views.

Databases are created with their location under the shared root, so managed
tables never land in a process's working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import TEXT_TIME_OPTIONS, land
from ..sources.tables import read_table
from ..workspace import list_files, new_folder, shared_root
from .retail import ORDER_COLUMNS


def create_database(spark: SparkSession, name: str, properties: dict | None = None) -> None:
    """Create a database under the shared root, with optional properties."""
    props = ""
    if properties:
        props = " WITH DBPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{shared_root(spark)}/warehouse/{name}.db'{props}")


def managed_table(spark: SparkSession, base_dir: str, database: str = "shop", table: str | None = None) -> DataFrame:
    """Categories copied into a managed table of a database with properties.

    Without a table name, each run creates its own table, so no earlier run's
    managed data is dropped.
    """
    create_database(spark, database, {"purpose": "store catalogue", "team": "etl"})
    table = table or "categories_" + new_folder(spark, "t").rsplit("-", 1)[1]
    read_table(spark, base_dir, "categories").createOrReplaceTempView("_categories_src")
    spark.sql(f"CREATE TABLE {database}.{table} USING parquet AS SELECT * FROM _categories_src")
    return spark.table(f"{database}.{table}")


CATEGORIES_SQL = "SELECT * FROM categories"


def external_table(spark: SparkSession, base_dir: str, table: str = "products_external") -> DataFrame:
    """A table over existing product files; dropping it keeps the files, so it can be defined again."""
    p = read_table(spark, base_dir, "products")
    folder = new_folder(spark, "products_files")
    land(p, folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    spark.sql(f"DROP TABLE {table}")
    if not list_files(spark, folder):
        raise RuntimeError("dropping the external table removed its files")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    return spark.table(table).select(*p.columns)


PRODUCTS_SQL = "SELECT * FROM products"


def create_table_as(spark: SparkSession, base_dir: str, table: str = "completed_orders") -> DataFrame:
    """Completed orders stored as a table by CREATE TABLE AS SELECT."""
    read_table(spark, base_dir, "store_orders").createOrReplaceTempView("_orders_src")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{new_folder(spark, table)}' AS "
              f"SELECT * FROM _orders_src WHERE order_status = 'COMPLETE'")
    return spark.table(table).select(*ORDER_COLUMNS)


CREATE_TABLE_AS_SQL = "SELECT * FROM store_orders WHERE order_status = 'COMPLETE'"


def load_data(spark: SparkSession, base_dir: str, table: str = "departments_loaded") -> DataFrame:
    """Delimited department files loaded into an existing table through the table's schema."""
    d = read_table(spark, base_dir, "departments")
    files = new_folder(spark, "departments_incoming")
    d.write.option("sep", "|").options(**TEXT_TIME_OPTIONS).csv(files)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} (department_id INT, department_name STRING, created_date TIMESTAMP_NTZ) "
              f"USING parquet LOCATION '{new_folder(spark, table)}'")
    schema = spark.table(table).schema
    spark.read.schema(schema).option("sep", "|").options(**TEXT_TIME_OPTIONS).csv(files).write.insertInto(table)
    return spark.table(table)


DEPARTMENTS_SQL = "SELECT * FROM departments"


def insert_select(spark: SparkSession, base_dir: str, table: str = "orders_selected") -> DataFrame:
    """A table filled by INSERT INTO twice, then replaced by INSERT OVERWRITE."""
    read_table(spark, base_dir, "store_orders").createOrReplaceTempView("_orders_sel")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} (order_id BIGINT, order_status STRING) USING parquet "
              f"LOCATION '{new_folder(spark, table)}'")
    spark.sql(f"INSERT INTO {table} SELECT order_id, order_status FROM _orders_sel WHERE order_status = 'CLOSED'")
    spark.sql(f"INSERT INTO {table} SELECT order_id, order_status FROM _orders_sel WHERE order_status = 'CLOSED'")
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT order_id, order_status FROM _orders_sel "
              f"WHERE order_status IN ('CLOSED', 'ON_HOLD')")
    return spark.table(table)


INSERT_SELECT_SQL = "SELECT order_id, order_status FROM store_orders WHERE order_status IN ('CLOSED', 'ON_HOLD')"


def partition_pruned_scan(spark: SparkSession, base_dir: str, first: str = "2024-01",
                          last: str = "2024-02") -> DataFrame:
    """Orders stored by month; a month-range query reads only those months' folders."""
    from .storage import with_order_month, write_months

    orders = with_order_month(read_table(spark, base_dir, "store_orders"))
    folder = new_folder(spark, "orders_pruned")
    write_months(orders, folder)
    scan = spark.read.schema(orders.schema).parquet(folder)
    return scan.where(F.col("order_month").between(first, last)).select(*orders.columns)


PARTITION_PRUNED_SCAN_SQL = """
SELECT *, substr(order_date, 1, 7) AS order_month FROM store_orders WHERE substr(order_date, 1, 7) BETWEEN '2024-01' AND '2024-02'
"""


def sql_query(spark: SparkSession, base_dir: str, status: str = "COMPLETE") -> DataFrame:
    """Revenue per category of one order status, as SQL over temporary views with a parameter."""
    for name in ("store_orders", "order_lines", "products", "categories"):
        read_table(spark, base_dir, name).createOrReplaceTempView(f"v_{name}")
    return spark.sql(
        """
        SELECT c.category_name,
               CAST(ROUND(SUM(COALESCE(CAST(l.order_item_subtotal AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS revenue
        FROM (SELECT DISTINCT * FROM v_order_lines) l
        JOIN v_store_orders o ON l.order_item_order_id = o.order_id
        JOIN v_products p ON l.order_item_product_id = p.product_id
        JOIN v_categories c ON p.product_category_id = c.category_id
        WHERE o.order_status = :status
        GROUP BY c.category_name
        """,
        args={"status": status},
    )


SQL_QUERY_SQL = """
SELECT c.category_name, CAST(ROUND(SUM(COALESCE(CAST(l.order_item_subtotal AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN store_orders o ON l.order_item_order_id = o.order_id
JOIN products p ON l.order_item_product_id = p.product_id JOIN categories c ON p.product_category_id = c.category_id
WHERE o.order_status = 'COMPLETE' GROUP BY c.category_name
"""
