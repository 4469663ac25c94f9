"""File format jobs: text, delimited, JSON, SequenceFile, key/value text,
Parquet, ORC and Avro, each written from a store table and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import AVRO_FORMAT, TEXT_TIME_OPTIONS, land, read_back, round_trip, write_pairs
from ..sources.tables import read_table
from ..workspace import new_folder
from .retail import ORDER_COLUMNS


def text_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web log lines landed as text, one folder per server, and read back from all folders at once."""
    from ..workspace import hadoop_fs

    web = read_table(spark, base_dir, "web_log")
    folder = new_folder(spark, "lines_by_server")
    server = F.substring_index("file_name", "/", 1)
    land(web.select(server.alias("server"), F.col("line").alias("value")), folder, "text", partition_by=["server"])
    fs, root = hadoop_fs(spark, folder)
    paths = sorted(st.getPath().toString() for st in fs.listStatus(root) if st.isDirectory())
    return spark.read.option("lineSep", "\n").text(paths).select(F.col("value").alias("line"))


TEXT_SCAN_SQL = "SELECT line FROM web_log"


def delimited_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines as headerless comma-delimited text, read into typed columns by a declared schema."""
    lines = read_table(spark, base_dir, "order_lines")
    folder = new_folder(spark, "lines_csv")
    lines.write.option("sep", ",").csv(folder)
    return spark.read.schema(lines.schema).option("sep", ",").option("mode", "FAILFAST").csv(folder)


ORDER_LINES_SQL = "SELECT * FROM order_lines"


def header_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments written as several CSV files, each with a header line that the reader drops."""
    d = read_table(spark, base_dir, "departments")
    folder = new_folder(spark, "departments_csv")
    d.repartition(3).write.option("header", True).options(**TEXT_TIME_OPTIONS).csv(folder)
    return spark.read.schema(d.schema).option("header", True).options(**TEXT_TIME_OPTIONS).csv(folder)


DEPARTMENTS_SQL = "SELECT * FROM departments"


def text_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories written as pipe-delimited lines and read back as lines."""
    c = read_table(spark, base_dir, "categories")
    line = F.concat_ws("|", *[F.col(x).cast("string") for x in c.columns])
    folder = new_folder(spark, "categories_text")
    c.select(line.alias("value")).write.text(folder)
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


TEXT_SINK_SQL = """
SELECT CAST(category_id AS VARCHAR) || '|' || CAST(category_department_id AS VARCHAR) || '|' || category_name AS line
FROM categories
"""


def delimited_dialect_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers in a dialect with ':' line ends, single quotes and a backslash escape."""
    from .storage import read_delimited, write_delimited

    c = read_table(spark, base_dir, "customers")
    folder = new_folder(spark, "customers_dialect")
    write_delimited(c, folder, sep=",", line_sep=":", quote="'", escape="\\")
    return read_delimited(spark, folder, c.schema, sep=",", line_sep=":", quote="'", escape="\\")


CUSTOMERS_SQL = "SELECT * FROM customers"


def json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message bodies saved as gzipped JSON lines, read back inferring the schema."""
    msgs = read_table(spark, base_dir, "agent_events").where(F.col("source") == "messages")
    folder = new_folder(spark, "messages_json")
    msgs.select(F.col("body").alias("value")).write.option("compression", "gzip").text(folder)
    inferred = spark.read.json(folder)
    return inferred.select(*[c for c in ("id", "user", "lang", "text") if c in inferred.columns])


def json_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers written as gzipped JSON objects, one per line, and read back by schema."""
    c = read_table(spark, base_dir, "customers")
    return round_trip(spark, c, "customers_json", "json",
                      write_options={"compression": "gzip", **TEXT_TIME_OPTIONS}, read_options=TEXT_TIME_OPTIONS)


def sequencefile_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """(status, order id) pairs as a SequenceFile with Text keys and LongWritable values."""
    pairs = read_table(spark, base_dir, "store_orders").select("order_status", "order_id")
    folder = new_folder(spark, "status_seq")
    write_pairs(pairs, folder, "org.apache.hadoop.io.compress.DefaultCodec")
    back = spark.sparkContext.sequenceFile(folder, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.LongWritable")
    return spark.createDataFrame(back, "order_status string, order_id bigint")


SEQUENCEFILE_SINK_SQL = "SELECT order_status, order_id FROM store_orders"


def sequencefile_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product (id, name) pairs read from a SequenceFile by key and value classes."""
    pairs = read_table(spark, base_dir, "products").select("product_id", "product_name")
    folder = new_folder(spark, "products_seq")
    write_pairs(pairs, folder)
    back = spark.sparkContext.sequenceFile(folder, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(back, "product_id bigint, product_name string")


SEQUENCEFILE_SCAN_SQL = "SELECT product_id, product_name FROM products"


def keyvalue_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id and name as tab-separated key/value lines, split back at the first tab."""
    p = read_table(spark, base_dir, "products")
    folder = new_folder(spark, "products_kv")
    p.select(F.concat_ws("\t", F.col("product_id").cast("string"), "product_name").alias("value")).write.text(folder)
    kv = F.split(F.col("value"), "\t", 2)
    return spark.read.option("lineSep", "\n").text(folder).select(F.get(kv, 0).cast("bigint").alias("product_id"),
                                          F.get(kv, 1).alias("product_name"))


KEYVALUE_TEXT_SQL = "SELECT product_id, product_name FROM products"


def parquet_io(spark: SparkSession, base_dir: str, codec: str = "gzip") -> DataFrame:
    """Order lines written twice with overwrite (the second replaces the first), then read."""
    lines = read_table(spark, base_dir, "order_lines")
    folder = new_folder(spark, "lines_parquet")
    land(lines, folder, options={"compression": codec})
    land(lines, folder, options={"compression": codec})
    return read_back(spark, folder, lines.schema)


def orc_io(spark: SparkSession, base_dir: str, table: str = "products_orc") -> DataFrame:
    """Products written as zlib ORC and read through a table defined over the files."""
    p = read_table(spark, base_dir, "products")
    folder = new_folder(spark, "products_orc")
    land(p, folder, "orc", options={"compression": "zlib"})
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING orc LOCATION '{folder}'")
    return spark.table(table).select(*p.columns)


PRODUCTS_SQL = "SELECT * FROM products"


def avro_io(spark: SparkSession, base_dir: str, codec: str = "snappy") -> DataFrame:
    """Orders written and read as Avro with a codec."""
    o = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    return round_trip(spark, o, "orders_avro_io", "avro", write_options={"compression": codec})


STORE_ORDERS_SQL = "SELECT * FROM store_orders"

# Avro record schema of the department table, given inline to the table.
DEPARTMENTS_AVRO_SCHEMA = (
    '{"type": "record", "name": "department", "fields": ['
    '{"name": "department_id", "type": ["int", "null"]}, '
    '{"name": "department_name", "type": ["string", "null"]}, '
    '{"name": "created_date", "type": [{"type": "long", "logicalType": "local-timestamp-micros"}, "null"]}]}'
)


def avro_schema_table(spark: SparkSession, base_dir: str, table: str = "departments_avro") -> DataFrame:
    """A table over Avro files whose record schema is given inline."""
    d = read_table(spark, base_dir, "departments")
    folder = new_folder(spark, "departments_avro")
    land(d, folder, "avro", options={"avroSchema": DEPARTMENTS_AVRO_SCHEMA})
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING {AVRO_FORMAT} OPTIONS (avroSchema '{DEPARTMENTS_AVRO_SCHEMA}') "
              f"LOCATION '{folder}'")
    return spark.table(table)


# Order status descriptions: a small lookup table made inline.
STATUS_DESCRIPTIONS = (
    ("COMPLETE", "delivered"), ("CLOSED", "delivered and closed"), ("PENDING", "awaiting action"),
    ("PENDING_PAYMENT", "awaiting payment"), ("PROCESSING", "being prepared"),
    ("PAYMENT_REVIEW", "payment under review"), ("ON_HOLD", "on hold"), ("CANCELED", "cancelled"),
    ("SUSPECTED_FRAUD", "held for fraud review"),
)


def inline_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per status joined to a small status lookup table made inline."""
    lookup = spark.createDataFrame(list(STATUS_DESCRIPTIONS), "order_status string, description string")
    counts = read_table(spark, base_dir, "store_orders").groupBy("order_status").count()
    return counts.join(F.broadcast(lookup), "order_status", "left")


INLINE_TABLE_SQL = """
WITH lookup(order_status, description) AS (VALUES
  ('COMPLETE', 'delivered'), ('CLOSED', 'delivered and closed'), ('PENDING', 'awaiting action'),
  ('PENDING_PAYMENT', 'awaiting payment'), ('PROCESSING', 'being prepared'),
  ('PAYMENT_REVIEW', 'payment under review'), ('ON_HOLD', 'on hold'), ('CANCELED', 'cancelled'),
  ('SUSPECTED_FRAUD', 'held for fraud review'))
SELECT c.order_status, c.count, l.description
FROM (SELECT order_status, COUNT(*) AS count FROM store_orders GROUP BY 1) c LEFT JOIN lookup l ON c.order_status = l.order_status
"""
