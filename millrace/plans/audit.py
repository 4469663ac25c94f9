"""Checking the store tables after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ..sources.files import round_trip
from ..sources.tables import STORE_TABLES, read_table

#: Columns that refer to the key of another table.
REFERENCES = {
    ("categories", "category_department_id"): ("departments", "department_id"),
    ("products", "product_category_id"): ("categories", "category_id"),
    ("store_orders", "order_customer_id"): ("customers", "customer_id"),
    ("order_lines", "order_item_order_id"): ("store_orders", "order_id"),
    ("order_lines", "order_item_product_id"): ("products", "product_id"),
}


#: Rows whose values one task counts; each keeps its different values in memory.
ROWS_PER_TASK = 500_000


def _dealt(table: DataFrame) -> DataFrame:
    """The rows of a table in as many tasks as their number asks for, however few files hold them."""
    tasks = -(-table.count() // ROWS_PER_TASK)
    return table.repartition(tasks, *[F.col(f"`{c}`") for c in table.columns]) if tasks > 1 else table


def _values(name: str, table: DataFrame) -> DataFrame:
    """How often each value occurs in each column of a table, as text."""
    def text(field):
        # Adding zero makes negative zero equal to zero.
        number = isinstance(field.dataType, (FloatType, DoubleType))
        return (F.col(f"`{field.name}`") + F.lit(0).cast(field.dataType) if number else F.col(f"`{field.name}`")).cast("string")

    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in table.schema])
    return _dealt(table).select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n")).select(
        F.lit(name).alias("table_name"), "column_name", "value", "n"
    )


def audit_tables(
    tables: dict[str, DataFrame], references: dict[tuple[str, str], tuple[str, str]] = REFERENCES
) -> DataFrame:
    """Missing, blank and distinct values of every column, and references that lead nowhere.

    ``references`` maps a (table, column) to the one whose values it must hold.  Each table is read once
    and reduced to its distinct values with their counts; every measure, the search for lost
    references too, comes from these.  A value held by most rows is thus one row in the join.
    """
    spark = next(iter(tables.values())).sparkSession
    counted = reduce(DataFrame.unionByName, [_values(name, t) for name, t in tables.items()])
    counted = round_trip(spark, counted, "counted_values")
    columns = [
        (name, f.name, isinstance(f.dataType, StringType), *references.get((name, f.name), (None, None)))
        for name, t in tables.items() for f in t.schema
    ]
    columns = spark.createDataFrame(
        columns, "table_name string, column_name string, is_text boolean, to_table string, to_column string"
    )
    measured = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("n_blank"), F.count("value").alias("n_distinct"),
    )
    keys = counted.select(F.col("table_name").alias("to_table"), F.col("column_name").alias("to_column"), "value")
    # Sent to the values, as a shuffle by column would put all values of a column into one task.
    referring = counted.join(
        F.broadcast(columns.where("to_table IS NOT NULL")), ["table_name", "column_name"]
    ).where("value IS NOT NULL")
    lost = referring.join(keys, ["to_table", "to_column", "value"], "left_anti").groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_orphans")
    )
    none = F.lit(0).cast("bigint")
    return columns.join(measured, ["table_name", "column_name"], "left").join(lost, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, none).alias(c) for c in ("n_rows", "n_nulls")],
        F.when(F.col("is_text"), F.coalesce("n_blank", none)).alias("n_blank"),
        F.coalesce("n_distinct", none).alias("n_distinct"),
        F.when(F.col("to_table").isNotNull(), F.coalesce("n_orphans", none)).alias("n_orphans"),
    )


def store_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each column of the store tables, to check a load by."""
    return audit_tables({name: read_table(spark, base_dir, name) for name in STORE_TABLES})
