"""Data transfer between the shop database, landed files and the warehouse:
imports (whole, filtered, split, bounded, incremental), exports (insert,
upsert, update-only), snapshot merges and reconciliation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import order_month
from ..operators.relational import multiset_difference
from ..sources import jdbc
from ..sources.dialects import MYSQL, POSTGRESQL, dialect_of
from ..sources.files import land, read_back
from ..sources.landing import (
    current_version,
    publish_batch,
    publish_version,
    read_batches,
    read_current,
)
from ..sources.months import refresh_months
from ..sources.tables import STORE_TABLES, read_table
from ..workspace import new_folder
from .retail import ORDER_COLUMNS

# Order in which competing change rows for one key are ranked: the latest
# modification wins, then the greatest status, date and customer (null lowest).
CHANGE_PRIORITY = ("last_modified", "order_status", "order_date", "order_customer_id")


# ---------------------------------------------------------------- change feeds

def latest_per_key(delta: DataFrame, key: str = "order_id", priority=CHANGE_PRIORITY) -> DataFrame:
    """One row per key: the row ranked highest by ``priority``.

    A partial ``max_by`` picks the winner, so a key changed very often is
    reduced inside each map task rather than gathered in one.
    """
    cols = [c for c in delta.columns if c != key]
    best = delta.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct(*priority)).alias("_best")
    )
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in cols]).select(*delta.columns)


def merge_rows(base: DataFrame, delta: DataFrame, key: str = "order_id") -> DataFrame:
    """Base rows whose key has no change, plus the winning change row of every key."""
    winners = latest_per_key(delta.select(*base.columns), key)
    return base.join(winners.select(key), key, "left_anti").unionByName(winners)


def merge_snapshot(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Lay the order change feed over the order snapshot, one row per key.

    The merged set is written as a new version of the target; the version it
    read from is left in place, so no folder is overwritten while read.
    """
    target = target or new_folder(spark, "orders_merged")
    snapshot = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    base = read_current(spark, target, snapshot.schema) if current_version(spark, target) else snapshot
    delta = read_table(spark, base_dir, "order_changes")
    merged = merge_rows(base.select(*ORDER_COLUMNS), delta)
    publish_version(merged, target)
    return read_current(spark, target, merged.schema)


MERGE_SNAPSHOT_SQL = """
WITH w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY last_modified DESC,
             order_status DESC, order_date DESC, order_customer_id DESC NULLS LAST) AS rn FROM order_changes)
SELECT order_id, order_date, order_customer_id, order_status, last_modified FROM w WHERE rn = 1
UNION ALL
SELECT * FROM store_orders o WHERE NOT EXISTS (SELECT 1 FROM order_changes c WHERE c.order_id = o.order_id)
"""


def refresh_orders(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    """Apply the change feed to orders stored by month, and report what changed in each altered month."""
    latest = latest_per_key(changes.select(*ORDER_COLUMNS))
    report = refresh_months(spark, folder, latest, "order_id", order_month("order_date"))
    return report.withColumnRenamed("month", "order_month")


# ---------------------------------------------------------------- reconciliation

def reconcile(source: DataFrame, target: DataFrame, report: str) -> DataFrame:
    """Rows that occur more often in the source or in its landed copy, with the side and the excess.

    Writes a report: ``differences`` holds these rows and ``row_counts`` the number of rows on each
    side.  Both sides are counted per distinct row before the comparison, so only
    one row per distinct value crosses the shuffle.
    """
    count = lambda df, side: df.agg(F.lit(side).alias("side"), F.count("*").alias("n_rows"))
    count(source, "source").unionByName(count(target, "target")).write.parquet(f"{report}/row_counts")
    found = multiset_difference(source, target, source.columns)
    return read_back(source.sparkSession, land(found, f"{report}/differences"), found.schema)


def transfer_reconcile(spark: SparkSession, base_dir: str, report: str | None = None) -> DataFrame:
    """Compare the shop's orders with the copy that another export landed."""
    source, landed = (read_table(spark, base_dir, name).select(*ORDER_COLUMNS) for name in ("store_orders", "landed_orders"))
    return reconcile(source, landed, report or new_folder(spark, "order_comparison"))


TRANSFER_RECONCILE_SQL = """
WITH n AS (SELECT order_id, order_date, order_customer_id, order_status, last_modified, SUM(d) AS d
           FROM (SELECT *, 1 AS d FROM store_orders UNION ALL BY NAME SELECT *, -1 AS d FROM landed_orders) GROUP BY ALL)
SELECT CASE WHEN d > 0 THEN 'source_only' ELSE 'target_only' END AS side, order_id, order_date, order_customer_id,
       order_status, last_modified, CAST(abs(d) AS BIGINT) AS n
FROM n WHERE d <> 0
"""


# ---------------------------------------------------------------- incremental landing

def land_initial(df: DataFrame, target: str) -> str:
    """The first full import of a target, published as batch 0."""
    return publish_batch(df, target, "000000")


def incremental_append_run(
    source: DataFrame, target: str, check_column: str, last_value=None
) -> tuple[DataFrame, object]:
    """Append source rows whose check column exceeds the last value; return (rows, new mark).

    Without ``last_value`` the mark is read from what the target holds.  The
    run is published atomically under a label derived from the mark.  A rerun
    from a mark that was already used appends nothing and returns what that run
    appended and its mark, so rows that the source gained since come with the
    next run.
    """
    spark = source.sparkSession
    if last_value is None:
        held = read_batches(spark, target, source.schema)
        last_value = held.agg(F.max(check_column)).collect()[0][0]
    new_rows = source if last_value is None else source.where(F.col(check_column) > F.lit(last_value))
    new_mark = new_rows.agg(F.max(check_column)).collect()[0][0]
    if new_mark is None:
        return new_rows, last_value
    batch = publish_batch(new_rows.where(F.col(check_column) <= F.lit(new_mark)), target, f"after-{last_value}")
    appended = spark.read.schema(source.schema).parquet(batch)
    return appended, appended.agg(F.max(check_column)).collect()[0][0]


def incremental_append(spark: SparkSession, base_dir: str, last_value=None) -> DataFrame:
    """Orders landed in full, then every change row with a larger order id appended."""
    target = new_folder(spark, "orders_incremental")
    orders = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    land_initial(orders, target)
    if last_value is None:
        last_value = orders.agg(F.max("order_id")).collect()[0][0]
    changes = read_table(spark, base_dir, "order_changes").select(*ORDER_COLUMNS)
    incremental_append_run(changes, target, "order_id", last_value)
    return read_batches(spark, target, orders.schema)


INCREMENTAL_APPEND_SQL = """
SELECT * FROM store_orders
UNION ALL
SELECT * FROM order_changes WHERE order_id > (SELECT MAX(order_id) FROM store_orders)
"""


def incremental_resume(spark: SparkSession, base_dir: str, runs: int = 2) -> DataFrame:
    """A saved incremental import run repeatedly; each run takes its mark from the target."""
    target = new_folder(spark, "orders_resumed")
    orders = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    land_initial(orders, target)
    changes = read_table(spark, base_dir, "order_changes").select(*ORDER_COLUMNS)
    for _ in range(runs):
        incremental_append_run(changes, target, "order_id")
    return read_batches(spark, target, orders.schema)


def lastmodified_window(
    source: DataFrame, target: str, column: str, last_value: str, upper: str
) -> tuple[DataFrame, str]:
    """Append rows modified in [last_value, upper); return them and the next mark (upper)."""
    lo = F.lit(last_value).cast("timestamp_ntz")
    hi = F.lit(upper).cast("timestamp_ntz")
    rows = source.where((F.col(column) >= lo) & (F.col(column) < hi))
    label = f"{last_value}_{upper}".replace(" ", "T").replace(":", "")
    publish_batch(rows, target, label)
    return rows, upper


def incremental_lastmodified(
    spark: SparkSession, base_dir: str,
    last_value: str = "2025-01-01 00:00:00", upper: str = "2025-01-08 00:00:00",
) -> DataFrame:
    """Change rows modified in the window since the last run, appended and read back."""
    target = new_folder(spark, "changes_by_time")
    changes = read_table(spark, base_dir, "order_changes").select(*ORDER_COLUMNS)
    lastmodified_window(changes, target, "last_modified", last_value, upper)
    return read_batches(spark, target, changes.schema)


INCREMENTAL_LASTMODIFIED_SQL = """
SELECT * FROM order_changes
WHERE last_modified >= TIMESTAMP '2025-01-01 00:00:00' AND last_modified < TIMESTAMP '2025-01-08 00:00:00'
"""


# ---------------------------------------------------------------- database exports

def export_insert(spark: SparkSession, base_dir: str, url: str | None = None, table: str = "STORE_ORDERS") -> DataFrame:
    """The landed orders inserted into a keyed database table in parallel batches, read back."""
    url = url or jdbc.fresh_database_url(spark, "export")
    orders = read_table(spark, base_dir, "store_orders").select(*ORDER_COLUMNS)
    jdbc.insert(orders, url, table, partitions=8, keys=["order_id"], replace=True)
    return jdbc.read_table(spark, url, table).select(*ORDER_COLUMNS)


def upsert_changes(
    spark: SparkSession, url: str, table: str, changes: DataFrame, insert_new: bool = True
) -> None:
    """Apply the winning change row of each order to a database table in one MERGE."""
    jdbc.merge(latest_per_key(changes.select(*ORDER_COLUMNS)), url, table, ["order_id"], insert_new=insert_new)


def export_other_databases(spark: SparkSession, base_dir: str, table: str = "store_orders") -> DataFrame:
    """The statements that ``upsert_changes`` runs on PostgreSQL and MySQL, to be reviewed before an export.

    One row for each database and step, with the number of rows that the order change feed holds for it.
    """
    rows = latest_per_key(read_table(spark, base_dir, "order_changes").select(*ORDER_COLUMNS))
    steps = []
    for dialect in (POSTGRESQL, MYSQL):
        types = jdbc.column_types(rows, dialect, ["order_id"])
        steps += [
            (dialect.name, "create", dialect.create(table, types, ["order_id"])),
            (dialect.name, "upsert", dialect.upsert(table, "staged_orders", types, ["order_id"])),
            (dialect.name, "update", dialect.upsert(table, "staged_orders", types, ["order_id"], insert_new=False)),
        ]
    named = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("database", "step", "statement"), step)]) for step in steps]
    return rows.agg(F.count("*").alias("n_rows")).select(F.inline(F.array(*named)), "n_rows")


def replace_folder(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Land ``df`` at ``folder``, replacing what is there without deleting it.

    The new data is written beside the folder; an existing folder is renamed
    aside (kept as ``_replaced-<id>-<name>`` next to it) and the new one is
    renamed into place.
    """
    import uuid

    from ..workspace import exists, rename

    parent, name = folder.rstrip("/").rsplit("/", 1)
    tag = uuid.uuid4().hex[:10]
    staging = f"{parent}/_incoming-{tag}-{name}"
    land(df, staging, fmt)
    if exists(spark, folder):
        rename(spark, folder, f"{parent}/_replaced-{tag}-{name}")
    if not rename(spark, staging, folder):
        raise RuntimeError(f"could not move {staging} to {folder}")
    return folder


def import_tables(
    spark: SparkSession, url: str, target: str, tables: list[str] | None = None, parallel: int = 4,
    partitions: int = 4,
) -> DataFrame:
    """Copy database tables to Parquet folders ``target/<table>``, replacing them.

    Imports run as concurrent Spark jobs, each reading its table in parallel
    ranges.  Each folder is read back and its row count returned, one row per
    table; a count other than the database's raises an error.
    """
    available = {t.lower(): t for t in jdbc.list_tables(spark, url)}
    wanted = [t.lower() for t in (tables or sorted(available))]
    missing = [t for t in wanted if t not in available]
    if missing:
        raise ValueError(f"tables not in the database: {missing}")

    def copy(name: str):
        df = jdbc.read_table(spark, url, available[name], partitions)
        df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
        folder = f"{target.rstrip('/')}/{name}"
        replace_folder(spark, df, folder)
        landed = read_back(spark, folder, df.schema).count()
        with jdbc.Connection(spark, url) as c:
            held = c.query_one(f"SELECT COUNT(*) FROM {available[name]}")[0]
        if landed != held:
            raise RuntimeError(f"{name}: {landed} rows landed, but the database holds {held}")
        return name, landed

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(copy, wanted))
    return spark.createDataFrame(results, "table_name string, rows_written bigint")


def import_split(
    spark: SparkSession, url: str, table: str, split_column: str, target: str, n: int = 8
) -> DataFrame:
    """Read a table as n parallel ranges of a column and land one output per range."""
    lo, hi = jdbc.column_bounds(spark, url, table, split_column)
    df = jdbc.read(spark, url, table, split_column, n, (lo, hi))
    replace_folder(spark, df, target)
    return read_back(spark, target, df.schema)


def import_where(
    spark: SparkSession, url: str, table: str, predicate: str, target: str, partitions: int = 4
) -> DataFrame:
    """Land only the rows matching a SQL predicate, read in parallel ranges.

    The filter is pushed to the database.
    """
    df = jdbc.read_table(spark, url, table, partitions).where(predicate)
    replace_folder(spark, df, target)
    return read_back(spark, target, df.schema)


def import_query(
    spark: SparkSession, url: str, query: str, split_column: str, target: str, n: int = 4
) -> DataFrame:
    """Land the result of a free-form query, read in parallel ranges of a column."""
    source = f"({query}) q"
    df = jdbc.read(spark, url, source, split_column, n)
    replace_folder(spark, df, target)
    return read_back(spark, target, df.schema)


def import_boundary(
    spark: SparkSession, url: str, table: str, column: str, columns: list[str], target: str,
    boundary_query: str | None = None, n: int = 4,
) -> DataFrame:
    """Land the rows with lo <= column <= hi, the bounds coming from a boundary query.

    The bounds also spread the parallel reads, but JDBC bounds alone would
    return every row, so the range is applied as a filter as well.
    """
    name = dialect_of(url).quote(column)
    with jdbc.Connection(spark, url) as c:
        q = boundary_query or f"SELECT MIN({name}), MAX({name}) FROM {table}"
        lo, hi = c.query_one(q)
    df = jdbc.read(spark, url, table, column, n, (lo, hi)).select(*columns)
    df = df.where(F.col(column).between(F.lit(lo), F.lit(hi)))
    replace_folder(spark, df, target)
    return read_back(spark, target, df.schema)


def import_null_encoded(
    df: DataFrame, target: str, null_string: str = "", null_non_string: str = "-999"
) -> str:
    """Write rows as comma-delimited text with one null token for text and one for others."""
    cols = []
    for f in df.schema.fields:
        token = null_string if f.dataType.simpleString() == "string" else null_non_string
        cols.append(F.coalesce(F.col(f.name).cast("string"), F.lit(token)).alias(f.name))
    (
        df.select(*cols).write.mode("overwrite").option("sep", ",").option("quote", '"')
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    return target


# Null marker for reading delimited text whose nulls were already written as
# tokens: a character no value holds, so every empty field reads back as ''.
_NO_NULL = "\u0000"


def read_delimited_strings(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Comma-delimited text read back with every column as a string; '' stays ''."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema).option("sep", ",").option("quote", '"').option("escape", '"')
        .option("nullValue", _NO_NULL)
        .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(folder)
    )


def decode_null_tokens(df: DataFrame, schema, null_string: str = "", null_non_string: str = "-999") -> DataFrame:
    """Strings read from text with null tokens turned back into nulls and typed columns."""
    out = []
    for f in schema.fields:
        token = null_string if f.dataType.simpleString() == "string" else null_non_string
        c = F.col(f.name)
        c = F.when(c == F.lit(token), F.lit(None)).otherwise(c)
        out.append(c.try_cast(f.dataType).alias(f.name) if f.dataType.simpleString() != "string" else c.alias(f.name))
    return df.select(*out)


# ---------------------------------------------------------------- round trip

def land_in_warehouse(df: DataFrame, folder: str) -> DataFrame:
    """Land a DataFrame in a warehouse folder (replacing it) and return the landed data."""
    replace_folder(df.sparkSession, df, folder)
    return read_back(df.sparkSession, folder, df.schema)


def daily_revenue_round_trip(
    spark: SparkSession, source_url: str, target_url: str, warehouse: str, table: str = "DAILY_REVENUE"
) -> DataFrame:
    """Import orders and lines, compute daily revenue in the warehouse, upsert it back.

    Every step replaces its own output and the export is a keyed MERGE, so the
    whole job can be rerun after a stop and ends with one row per day.
    """
    from .retail import daily_revenue_from

    orders = land_in_warehouse(
        jdbc.read(spark, source_url, "STORE_ORDERS", "order_id", 4), f"{warehouse}/store_orders"
    )
    lines = land_in_warehouse(
        jdbc.read(spark, source_url, "ORDER_LINES", "order_item_id", 4), f"{warehouse}/order_lines"
    )
    revenue = daily_revenue_from(orders, lines)
    jdbc.merge(revenue, target_url, table, ["order_date"])
    return jdbc.read_table(spark, target_url, table).select("order_date", "revenue", "n_orders")


STORE_TABLE_NAMES = STORE_TABLES

EXPORT_INSERT_SQL = "SELECT * FROM store_orders"


def import_as(
    spark: SparkSession, url: str, table: str, target: str, fmt: str = "parquet",
    split_column: str | None = None, mode: str = "overwrite", partitions: int = 4,
) -> str:
    """Copy one database table into a dataset folder in a format, appending or replacing."""
    df = jdbc.read(spark, url, table, split_column, partitions if split_column else 1)
    df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    if mode == "overwrite":
        return replace_folder(spark, df, target, fmt)
    land(df, target, fmt, mode=mode)
    return target
