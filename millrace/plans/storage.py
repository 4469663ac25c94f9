"""Storage jobs: formats, codecs, dialects, layouts and partitioned tables.

Each job writes real files under the shared root and returns what it reads
back, so the result proves the round trip rather than echoing the input.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..functions.dates import order_month
from ..operators.ranking import attach_positions
from ..sources.files import (
    AVRO_FORMAT,
    TEXT_TIME_OPTIONS,
    FORMAT_CODECS,
    land,
    read_back,
    read_text_lines,
    round_trip,
    write_pairs,
    write_text_lines,
)
from ..sources.nested_text import read_nested_text, write_nested_text
from ..sources.tables import read_table
from ..workspace import new_folder, shared_root
from .retail import ORDER_COLUMNS


# ---------------------------------------------------------------- text dialects

# Token that stands for null in quoted delimited text (every field is quoted,
# so an empty field is the empty string).
NULL_TOKEN = "\\N"


# A stored text of backslashes and an N gets one more backslash, so it can't be taken for the token.
LIKE_NULL_TOKEN, MASKED_NULL_TOKEN = r"^(\\+N)$", r"^\\(\\+N)$"


def _with_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Text columns with a pattern replaced; others as they are."""
    changed = {
        f.name: F.regexp_replace(F.col(f"`{f.name}`"), pattern, replacement)
        for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.withColumns(changed)


def write_delimited(
    df: DataFrame, folder: str, sep: str = "|", line_sep: str = "\n", quote: str = '"',
    escape: str = "\\", header: bool = True,
) -> str:
    """Delimited text with every field quoted; null stays distinct from ''."""
    (
        _with_texts(df, LIKE_NULL_TOKEN, r"\\$1").write.mode("overwrite")
        .option("sep", sep).option("lineSep", line_sep).option("quote", quote)
        .option("escape", escape).option("quoteAll", True).option("header", header)
        .option("nullValue", NULL_TOKEN).option("emptyValue", quote + quote)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .options(**TEXT_TIME_OPTIONS).csv(folder)
    )
    return folder


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType, sep: str = "|", line_sep: str = "\n",
    quote: str = '"', escape: str = "\\", header: bool = True,
) -> DataFrame:
    """Read delimited text with a declared schema.

    ``multiLine`` lets quoted values hold line breaks; such files are read
    whole by one task each, which is why writers should produce many files.
    """
    read = (
        spark.read.schema(schema)
        .option("sep", sep).option("lineSep", line_sep).option("quote", quote)
        .option("escape", escape).option("header", header).option("multiLine", True)
        .option("nullValue", NULL_TOKEN).option("emptyValue", "").option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .options(**TEXT_TIME_OPTIONS).csv(folder)
    )
    return _with_texts(read, MASKED_NULL_TOKEN, "$1")


def delimited_round_trip(
    spark: SparkSession, base_dir: str, sep: str = "|", line_sep: str = "\n",
    quote: str = '"', escape: str = "\\",
) -> DataFrame:
    """The product table written in a chosen delimited dialect and read back unchanged."""
    products = read_table(spark, base_dir, "products")
    folder = new_folder(spark, "products_delimited")
    write_delimited(products, folder, sep, line_sep, quote, escape)
    return read_delimited(spark, folder, products.schema, sep, line_sep, quote, escape)


PRODUCTS_SQL = "SELECT * FROM products"


# ---------------------------------------------------------------- nested text

CONTACT_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StructType([StructField("first", StringType()), StructField("last", StringType())])),
    StructField("address", StructType([
        StructField("street", StringType()), StructField("city", StringType()),
        StructField("state", StringType()), StructField("zip", StringType()),
    ])),
    StructField("phone", StructType([StructField("mobile", StringType())])),
])


def customer_contacts(customers: DataFrame) -> DataFrame:
    """Customers as nested contact records: name, address and phone structs."""
    return customers.select(
        "customer_id",
        F.struct(F.col("customer_fname").alias("first"), F.col("customer_lname").alias("last")).alias("name"),
        F.struct(
            F.col("customer_street").alias("street"), F.col("customer_city").alias("city"),
            F.col("customer_state").alias("state"), F.col("customer_zipcode").alias("zip"),
        ).alias("address"),
        F.struct(F.col("customer_phone").alias("mobile")).alias("phone"),
    )


def nested_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer contacts as nested records in three-level delimited text, read back."""
    contacts = customer_contacts(read_table(spark, base_dir, "customers"))
    folder = new_folder(spark, "contacts_text")
    write_nested_text(contacts, folder)
    return read_nested_text(spark, folder, CONTACT_SCHEMA)


NESTED_DELIMITED_SQL = """
SELECT customer_id, {'first': customer_fname, 'last': customer_lname} AS name,
  {'street': customer_street, 'city': customer_city, 'state': customer_state, 'zip': customer_zipcode} AS address,
  {'mobile': customer_phone} AS phone
FROM customers
"""


# ---------------------------------------------------------------- codecs and formats

def compressed_text(spark: SparkSession, base_dir: str, codec: str = "gzip") -> DataFrame:
    """Web log lines written as compressed text files and read back."""
    web = read_table(spark, base_dir, "web_log")
    folder = new_folder(spark, f"web_lines_{codec}")
    write_text_lines(web, "line", folder, codec)
    return read_text_lines(spark, folder, "line")


COMPRESSED_TEXT_SQL = "SELECT line FROM web_log"


def format_round_trip(
    spark: SparkSession, base_dir: str, fmt: str = "parquet", codec: str = "gzip"
) -> DataFrame:
    """Order lines written in Parquet, ORC or Avro with a codec, and read back."""
    if codec not in FORMAT_CODECS[fmt]:
        raise ValueError(f"{fmt} does not take codec {codec!r}; use one of {FORMAT_CODECS[fmt]}")
    lines = read_table(spark, base_dir, "order_lines")
    return round_trip(spark, lines, f"order_lines_{fmt}", fmt, write_options={"compression": codec})


ORDER_LINES_SQL = "SELECT * FROM order_lines"


def sequencefile_io(spark: SparkSession, base_dir: str, codec: str | None = None) -> DataFrame:
    """(order_id, order_status) pairs written as a SequenceFile and read back.

    SequenceFiles have no DataFrame source, so the pairs cross into the RDD API
    only at this boundary; keys become LongWritable and values Text.
    """
    pairs = read_table(spark, base_dir, "store_orders").select("order_id", "order_status")
    folder = new_folder(spark, "order_status_seq")
    codec_class = {
        None: None,
        "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
        "gzip": "org.apache.hadoop.io.compress.GzipCodec",
        "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    }[codec]
    write_pairs(pairs, folder, codec_class)
    back = spark.sparkContext.sequenceFile(
        folder, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
    )
    return spark.createDataFrame(back, "order_id bigint, order_status string")


SEQUENCEFILE_IO_SQL = "SELECT order_id, order_status FROM store_orders"


def avro_schema_for(fields: list[tuple[str, object]], name: str = "orders") -> str:
    """An Avro record schema (JSON text) from (name, type) pairs; dict types may carry a default."""
    return json.dumps({"type": "record", "name": name, "fields": [
        {"name": n, "type": t} if not isinstance(t, dict) or "default" not in t
        else {"name": n, "type": t["type"], "default": t["default"]}
        for n, t in fields
    ]})


# Avro record schema the orders are written with.
ORDERS_AVRO_FIELDS = [
    ("order_id", ["long", "null"]),
    ("order_date", ["string", "null"]),
    ("order_customer_id", ["long", "null"]),
    ("order_status", ["string", "null"]),
    ("last_modified", [{"type": "long", "logicalType": "local-timestamp-micros"}, "null"]),
]

# The evolved reader schema: two added fields with defaults.
ORDERS_AVRO_ADDED = [
    ("order_value", {"type": "int", "default": -9999}),
    ("order_description", {"type": "string", "default": "Not Defined"}),
]


def avro_schema_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders written as Avro under the old schema, read through the evolved one."""
    orders = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    folder = new_folder(spark, "orders_avro")
    writer_schema = avro_schema_for(ORDERS_AVRO_FIELDS)
    land(orders, folder, "avro", options={"avroSchema": writer_schema})
    reader_schema = avro_schema_for(ORDERS_AVRO_FIELDS + ORDERS_AVRO_ADDED)
    return spark.read.format(AVRO_FORMAT).option("avroSchema", reader_schema).load(folder)


AVRO_SCHEMA_EVOLUTION_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, last_modified,
       -9999 AS order_value, 'Not Defined' AS order_description
FROM store_orders
"""


# ---------------------------------------------------------------- layouts

def compact_files(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """The web log rewritten as at most n files, sorted by file and line across files.

    Range partitioning on the sort key gives each output file one contiguous
    key range, so file order plus in-file order is the total order.
    """
    web = read_table(spark, base_dir, "web_log")
    laid = web.repartitionByRange(n, "file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    folder = new_folder(spark, "web_compacted")
    land(laid, folder)
    return read_back(spark, folder, web.schema)


WEB_LOG_SQL = "SELECT file_name, line_no, line FROM web_log"


def distribute_sort(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Orders laid out so each customer's orders share a file, sorted inside each file.

    This is DISTRIBUTE BY customer SORT BY customer, date, id: a hash
    repartition and a per-partition sort, with no global ordering step.
    """
    orders = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    laid = orders.repartition(n, "order_customer_id").sortWithinPartitions(
        "order_customer_id", "order_date", "order_id"
    )
    folder = new_folder(spark, "orders_by_customer")
    land(laid, folder)
    return read_back(spark, folder, orders.schema)


STORE_ORDERS_SQL = "SELECT * FROM store_orders"


def partition_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of product names routed to four outputs by length (1, 2, 3, other)."""
    products = read_table(spark, base_dir, "products")
    word_rows = products.select(
        "product_id", F.explode(F.filter(F.split("product_name", r"\s+"), lambda w: w != "")).alias("word")
    )
    n = F.length("word")
    bucketed = word_rows.withColumn("bucket", F.when(n <= 3, n - 1).otherwise(F.lit(3)).cast("int"))
    return round_trip(spark, bucketed, "name_words", partition_by=["bucket"])


PARTITION_BY_RULE_SQL = """
WITH w AS (SELECT product_id, unnest(regexp_split_to_array(product_name, '\\s+')) AS word FROM products)
SELECT product_id, word, CAST(CASE WHEN length(word) <= 3 THEN length(word) - 1 ELSE 3 END AS INTEGER) AS bucket
FROM w WHERE word <> ''
"""


def partition_profile(
    spark: SparkSession, base_dir: str, key: str = "order_item_order_id", n: int | None = None
) -> DataFrame:
    """A skew report of the order lines laid out by hash of a key.

    For each of the n partitions a join or aggregate on ``key`` would use:
    rows, distinct keys, the rows of its largest key, and its share of all
    rows.  The partition follows from the key's hash, so rows are counted per key
    before anything moves.
    """
    lines = read_table(spark, base_dir, "order_lines")
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    per_key = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    per_part = per_key.groupBy(F.pmod(F.hash(key), F.lit(n)).alias("partition")).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.max("_rows").cast("bigint").alias("top_key_rows"),
    )
    total = F.sum("rows").over(Window.partitionBy())
    return per_part.withColumn("share", F.col("rows") / total)


def sorted_catalog(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    """The product catalogue in one total order, written as ordered files.

    Order: price descending (nulls last), then name, then id.  Positions come
    from range partitions plus per-range offsets; the files are written by
    position range, so reading them in name order gives the catalogue order.
    """
    products = read_table(spark, base_dir, "products").select("product_id", "product_price", "product_name")
    order = [F.col("product_price").desc_nulls_last(), F.col("product_name").asc(), F.col("product_id").asc()]
    placed = attach_positions(products, order)
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    laid = placed.repartitionByRange(n, "position").sortWithinPartitions("position")
    cols = ["position", "product_id", "product_price", "product_name"]
    folder = new_folder(spark, "catalogue_sorted")
    land(laid.select(*cols), folder)
    return read_back(spark, folder, laid.select(*cols).schema)


SORTED_CATALOG_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_price DESC NULLS LAST, product_name, product_id) AS BIGINT) AS position,
       product_id, product_price, product_name
FROM products
"""


# ---------------------------------------------------------------- partitioned tables

def with_order_month(orders: DataFrame) -> DataFrame:
    """Orders with their order month label."""
    return orders.select(*ORDER_COLUMNS, order_month("order_date").alias("order_month"))


def dynamic_partition_insert(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Orders written into a month-partitioned dataset, partitions taken from the data.

    Written with dynamic partition overwrite: a rerun replaces only the months
    present in its input.  Rows are rebalanced by month before the write so
    each task writes few folders.
    """
    orders = with_order_month(read_table(spark, base_dir, "store_orders"))
    folder = folder or new_folder(spark, "orders_by_month")
    write_months(orders, folder)
    return read_back(spark, folder, orders.schema).select(*orders.columns)


def write_months(orders_with_month: DataFrame, folder: str) -> str:
    """Write orders partitioned by month, replacing only the months present."""
    return land(
        orders_with_month, folder, partition_by=["order_month"], options={"partitionOverwriteMode": "dynamic"}
    )


ORDERS_WITH_MONTH_SQL = "SELECT *, substr(order_date, 1, 7) AS order_month FROM store_orders"


def create_month_table(spark: SparkSession, table: str, folder: str, replace: bool = True) -> None:
    """A month-partitioned Parquet table over a folder (data kept on drop).

    Without ``replace`` a table that exists is left as it is.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (order_id BIGINT, order_date STRING, order_customer_id BIGINT, "
        f"order_status STRING, last_modified TIMESTAMP_NTZ, order_month STRING) "
        f"USING parquet PARTITIONED BY (order_month) LOCATION '{folder}'"
    )


def static_partition_insert(
    spark: SparkSession, base_dir: str, month: str = "2024-06", table: str = "orders_monthly"
) -> DataFrame:
    """One named month of orders written into its partition, replacing only that partition.

    The table is created by the first month; other months stay in it.
    """
    create_month_table(spark, table, new_folder(spark, table), replace=False)
    read_table(spark, base_dir, "store_orders").createOrReplaceTempView("_orders_source")
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (order_month = '{month}') "
        f"SELECT {', '.join(ORDER_COLUMNS)} FROM _orders_source WHERE startswith(order_date, '{month}')"
    )
    return spark.table(table).where(F.col("order_month") == month)


STATIC_PARTITION_INSERT_SQL = """
SELECT *, '2024-06' AS order_month FROM store_orders WHERE starts_with(order_date, '2024-06')
"""


def attach_month_partitions(spark: SparkSession, table: str, folders: dict[str, str]) -> list[str]:
    """Register existing month folders as partitions of a table; return SHOW PARTITIONS."""
    for month, path in sorted(folders.items()):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (order_month = '{month}') LOCATION '{path}'")
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def scan_months(spark: SparkSession, table: str, first: str, last: str) -> DataFrame:
    """Rows of the months in [first, last]; only those partitions' folders are read."""
    return spark.table(table).where(F.col("order_month").between(first, last))


def import_to_catalog(
    spark: SparkSession, base_dir: str, database: str = "retail", table: str = "store_orders",
    mode: str = "overwrite",
) -> DataFrame:
    """Orders landed in a named warehouse table, created or replaced (or appended).

    The database is created if missing, with its location under the shared
    root so managed tables never land in a process's working folder.
    """
    source = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    return land_in_catalog(spark, source, database, table, mode)


def land_in_catalog(spark: SparkSession, df: DataFrame, database: str, table: str, mode: str) -> DataFrame:
    """Save a DataFrame as a catalog table in a database located under the shared root."""
    location = f"{shared_root(spark)}/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    df.write.mode(mode).format("parquet").saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


# ---------------------------------------------------------------- JSON documents

def convert_json_to_parquet(
    spark: SparkSession, source: str, target: str, schema, timestamp_format: str | None = None
) -> DataFrame:
    """A JSON-lines dataset read with a declared schema and rewritten as Parquet."""
    reader = spark.read.schema(schema)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    land(reader.json(source), target)
    return read_back(spark, target, schema)


CUSTOMER_DOCUMENT_SCHEMA = (
    "customer_id bigint, state string, "
    "orders array<struct<order_id: bigint, status: string, lines: array<struct<product_id: bigint, quantity: int>>>>"
)
#: Customer documents run over several lines and end with an empty one.
DOCUMENT_END = "\n\n"


def flatten_customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Nested customer documents flattened to one row per customer, order and line.

    Keys may be unquoted.  Customers without orders and orders without lines keep
    one row with nulls.  Files are split between documents, so they may be large.
    """
    docs = (
        spark.read.schema(CUSTOMER_DOCUMENT_SCHEMA).option("lineSep", DOCUMENT_END)
        .option("allowUnquotedFieldNames", True).json(folder)
    )
    orders = docs.select("customer_id", "state", F.explode_outer("orders").alias("o"))
    lines = orders.select("customer_id", "state", "o.order_id", "o.status", F.explode_outer("o.lines").alias("l"))
    return lines.select("customer_id", "state", "order_id", "status", "l.product_id", "l.quantity")
