"""Relational databases over JDBC: partitioned imports, batched exports, upserts.

Reads are split into parallel range queries on a numeric column.  Writes go
first to a staging table, filled in parallel by Spark's JDBC writer, and reach
the target in one SQL statement (INSERT ... SELECT or an upsert, in the
database's own dialect), so a failed or retried run never leaves half its rows in the target.  Statements that Spark's
JDBC source cannot issue (DDL, MERGE, metadata) run on the Spark driver over a
plain JDBC connection.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..workspace import new_folder
from .dialects import MAX_VARCHAR, Dialect, dialect_of

# Spark setting that names the database jobs use when none is passed.
URL_SETTING = "millrace.jdbc.url"

READ_OPTIONS = {"preferTimestampNTZ": "true"}


def database_url(spark: SparkSession, name: str) -> str:
    """The JDBC URL of the database jobs write to.

    Taken from the ``millrace.jdbc.url`` setting.  A local-mode session without
    it gets an embedded in-memory Derby database, which only this Spark process
    can see, so it is refused on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {URL_SETTING} to the JDBC URL of a database all executors reach")
    return f"jdbc:derby:memory:{name};create=true"


def fresh_database_url(spark: SparkSession, name: str) -> str:
    """A database URL for one run: a new in-memory Derby database in local mode."""
    if spark.conf.get(URL_SETTING, None):
        return spark.conf.get(URL_SETTING)
    return database_url(spark, f"{name}_{uuid.uuid4().hex[:10]}")


# JDBC's codes of TINYINT, BIGINT, INTEGER and SMALLINT.
WHOLE_NUMBERS = (-6, -5, 4, 5)


class Connection:
    """A JDBC connection on the Spark driver, for DDL, MERGE and metadata."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None):
        jvm = spark.sparkContext._jvm
        self._types = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 1)
        self._types[0] = "TABLE"
        props = jvm.java.util.Properties()
        for k, v in (properties or {}).items():
            props.setProperty(k, str(v))
        self._conn = jvm.java.sql.DriverManager.getConnection(url, props)

    def execute(self, sql: str) -> int:
        st = self._conn.createStatement()
        try:
            return st.executeUpdate(sql)
        finally:
            st.close()

    def execute_together(self, statements: Iterable[str]) -> None:
        """Run statements in one transaction: all take effect, or none."""
        self._conn.setAutoCommit(False)
        try:
            for sql in statements:
                self.execute(sql)
            self._conn.commit()
        except Exception:
            self._conn.rollback()
            raise
        finally:
            self._conn.setAutoCommit(True)

    def query_one(self, sql: str) -> list:
        st = self._conn.createStatement()
        try:
            rs = st.executeQuery(sql)
            n = rs.getMetaData().getColumnCount()
            if not rs.next():
                return []
            return [rs.getObject(i + 1) for i in range(n)]
        finally:
            st.close()

    def table_exists(self, table: str) -> bool:
        return table.upper() in {t.upper() for t in self.tables()}

    def tables(self) -> list[str]:
        rs = self._conn.getMetaData().getTables(None, None, "%", self._types)
        names = []
        while rs.next():
            schema = rs.getString("TABLE_SCHEM")
            if schema and schema.upper().startswith("SYS"):
                continue
            names.append(rs.getString("TABLE_NAME"))
        return sorted(names)

    def whole_number_column(self, table: str) -> str | None:
        """The first column of a table that holds whole numbers, or None."""
        table = next((t for t in self.tables() if t.upper() == table.upper()), table)
        rs = self._conn.getMetaData().getColumns(None, None, table, "%")
        while rs.next():
            if rs.getString("TABLE_NAME") == table and rs.getInt("DATA_TYPE") in WHOLE_NUMBERS:
                return rs.getString("COLUMN_NAME")
        return None

    def close(self) -> None:
        self._conn.close()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()


def list_tables(spark: SparkSession, url: str) -> list[str]:
    with Connection(spark, url) as c:
        return c.tables()


# ---------------------------------------------------------------- reads

def column_bounds(spark: SparkSession, url: str, source: str, column: str) -> tuple:
    """MIN and MAX of a column, computed by the database."""
    name = dialect_of(url).quote(column)
    with Connection(spark, url) as c:
        row = c.query_one(f"SELECT MIN({name}), MAX({name}) FROM {source}")
    return (row[0], row[1]) if row else (None, None)


def read(
    spark: SparkSession,
    url: str,
    source: str,
    split_column: str | None = None,
    partitions: int = 1,
    bounds: tuple | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table or ``(query) alias`` as a DataFrame, read by ranges in parallel.

    The bounds only spread the ranges; rows outside them are still read (the
    first and last ranges are open), so callers that want a range must filter.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    reader = reader.option("fetchsize", fetch_size)
    for k, v in READ_OPTIONS.items():
        reader = reader.option(k, v)
    if split_column and partitions > 1:
        lo, hi = bounds if bounds else column_bounds(spark, url, source, split_column)
        if lo is not None and hi is not None:
            reader = (
                reader.option("partitionColumn", split_column).option("lowerBound", str(lo))
                .option("upperBound", str(int(hi) + 1)).option("numPartitions", partitions)
            )
    return reader.load()


# ---------------------------------------------------------------- writes

#: The number of a staged row, which keys the staging table.
ROW_NUMBER = "staged_row"


def stage(df: DataFrame, url: str, partitions: int | None = None, batch_size: int = 1000) -> str:
    """Write rows in parallel batches to a new staging table; return its name.

    Spark commits each partition by itself, so a task that is lost after its commit is
    run again.  Rows are first saved in files and numbered from there, which gives them the same numbers
    each time, and the table's key refuses a number that is there already.
    """
    spark, dialect = df.sparkSession, dialect_of(url)
    folder = new_folder(spark, "staged_rows")
    df.write.parquet(folder)
    numbered = spark.read.schema(df.schema).parquet(folder).withColumn(ROW_NUMBER, F.monotonically_increasing_id())
    name = f"STAGE_{uuid.uuid4().hex[:16].upper()}"
    types = {f.name: dialect.column_type(f.dataType, long=True) for f in numbered.schema.fields}
    create_table_if_missing(spark, url, name, types, [ROW_NUMBER])
    write_rows(numbered, url, name, partitions, batch_size)
    return name


def write_rows(df: DataFrame, url: str, table: str, partitions: int | None = None, batch_size: int = 1000) -> None:
    """Append rows to a table that exists, in parallel batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.option("batchsize", batch_size).mode("append").save()


def column_types(df: DataFrame, dialect: Dialect, keys: Iterable[str] = ()) -> dict[str, str]:
    """The column type for each column; texts longer than ordinary text columns hold get a wider one."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    texts = texts if dialect.text != dialect.long_text else []
    longest = df.agg(*[F.max(F.length(quoted(c))).alias(c) for c in texts]).first() if texts else {}
    long = {c for c in texts if (longest[c] or 0) > MAX_VARCHAR}
    return {f.name: dialect.column_type(f.dataType, f.name in set(keys), f.name in long) for f in df.schema.fields}


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def create_table_if_missing(
    spark: SparkSession, url: str, table: str, types: dict[str, str], keys: Iterable[str] = ()
) -> None:
    with Connection(spark, url) as c:
        if not c.table_exists(table):
            c.execute(dialect_of(url).create(table, types, keys))


def insert(
    df: DataFrame, url: str, table: str, partitions: int | None = None, batch_size: int = 1000,
    keys: Iterable[str] = (), replace: bool = False,
) -> str:
    """Add rows to a table (created if missing): parallel staging, then one INSERT.

    With ``replace`` the table's old rows are deleted in the same transaction, so
    a job can run again and readers see either its old or its new result.
    """
    spark, dialect, keys = df.sparkSession, dialect_of(url), list(keys)
    types = column_types(df, dialect, keys)
    create_table_if_missing(spark, url, table, types, keys)
    staged = stage(df, url, partitions, batch_size)
    with Connection(spark, url) as c:
        try:
            old = [f"DELETE FROM {table}"] if replace else []
            c.execute_together([*old, dialect.insert(table, staged, types)])
        finally:
            c.execute(f"DROP TABLE {staged}")
    return table


def merge(
    df: DataFrame, url: str, table: str, keys: list[str], insert_new: bool = True,
    partitions: int | None = None, batch_size: int = 1000,
) -> str:
    """Update rows of ``table`` whose keys occur in ``df`` and, optionally, insert new keys.

    ``df`` must hold one row per key.  The rows are staged in parallel and
    applied with a single statement, so the change is atomic and running
    it again with the same rows leaves the same table.
    """
    spark, dialect = df.sparkSession, dialect_of(url)
    types = column_types(df, dialect, keys)
    create_table_if_missing(spark, url, table, types, keys)
    staged = stage(df, url, partitions, batch_size)
    with Connection(spark, url) as c:
        try:
            c.execute(dialect.upsert(table, staged, types, keys, insert_new))
        finally:
            c.execute(f"DROP TABLE {staged}")
    return table


def read_table(spark: SparkSession, url: str, table: str, partitions: int = 4) -> DataFrame:
    """A whole table, read in parallel ranges of its first whole-number column if it has one."""
    with Connection(spark, url) as c:
        column = c.whole_number_column(table)
    return read(spark, url, table, column, partitions)
