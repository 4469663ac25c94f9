"""Statements for databases that no test can start, and staging tables that refuse a doubled partition."""

import pytest
from pyspark.sql import functions as F

from millrace.plans import transfer
from millrace.sources import jdbc
from millrace.sources.dialects import MYSQL, POSTGRESQL, STANDARD, dialect_of

TYPES = {"id": "BIGINT", "no te": "TEXT"}


def test_dialects_by_url():
    urls = {"jdbc:mysql://h/db": MYSQL, "jdbc:mariadb://h/db": MYSQL, "jdbc:postgresql://h/db": POSTGRESQL, "jdbc:derby:memory:x": STANDARD}
    assert all(dialect_of(url) is dialect for url, dialect in urls.items())


def test_postgresql_statements():
    assert POSTGRESQL.upsert("t1", "s1", TYPES, ["id"]) == (
        'INSERT INTO t1 ("id", "no te") SELECT CAST(s."id" AS BIGINT), CAST(s."no te" AS TEXT) FROM s1 s '
        'ON CONFLICT ("id") DO UPDATE SET "no te" = EXCLUDED."no te"'
    )
    assert POSTGRESQL.upsert("t1", "s1", TYPES, ["id"], insert_new=False) == (
        'UPDATE t1 t SET "no te" = CAST(s."no te" AS TEXT) FROM s1 s WHERE t."id" = s."id"'
    )
    assert POSTGRESQL.upsert("t1", "s1", {"id": "BIGINT"}, ["id"]).endswith('ON CONFLICT ("id") DO NOTHING')


def test_mysql_statements():
    assert MYSQL.upsert("t1", "s1", TYPES, ["id"]) == (
        "INSERT INTO t1 (`id`, `no te`) SELECT s.`id`, s.`no te` FROM s1 s ON DUPLICATE KEY UPDATE t1.`no te` = s.`no te`"
    )
    assert MYSQL.upsert("t1", "s1", TYPES, ["id"], insert_new=False) == (
        "UPDATE t1 t JOIN s1 s ON t.`id` = s.`id` SET t.`no te` = s.`no te`"
    )
    assert MYSQL.quote("a`b") == "`a``b`"


def test_column_types_of_each_database(spark):
    rows = spark.createDataFrame([], "id string, at timestamp_ntz, x double, y float, ok boolean, note string, n decimal(9,2)")
    assert list(jdbc.column_types(rows, MYSQL, ["id"]).values()) == [
        "VARCHAR(255)", "DATETIME(6)", "DOUBLE", "FLOAT", "BOOLEAN", "LONGTEXT", "DECIMAL(9,2)"
    ]
    assert list(jdbc.column_types(rows, POSTGRESQL, ["id"]).values()) == [
        "TEXT", "TIMESTAMP", "DOUBLE PRECISION", "REAL", "BOOLEAN", "TEXT", "DECIMAL(9,2)"
    ]


def test_statements_of_the_order_export(spark, odd_dir):
    rows = transfer.export_other_databases(spark, odd_dir).collect()
    changed = spark.read.parquet(f"{odd_dir}/order_changes.parquet").select("order_id").distinct().count()
    assert {(r.database, r.step, r.n_rows) for r in rows} == {
        (d, s, changed) for d in ("postgresql", "mysql") for s in ("create", "upsert", "update")
    }
    assert "PRIMARY KEY (`order_id`)" in next(r.statement for r in rows if r.database == "mysql" and r.step == "create")


def test_a_partition_staged_twice_lands_once(spark, monkeypatch):
    url = jdbc.fresh_database_url(spark, "staged_twice")
    write = jdbc.write_rows

    def and_again(df, *args):
        write(df, *args)
        with pytest.raises(Exception):  # a lost task's partition, committed before, comes again
            write(df.where(F.spark_partition_id() == 0), *args)

    monkeypatch.setattr(jdbc, "write_rows", and_again)
    jdbc.insert(spark.range(40).selectExpr("id", "'note' AS note"), url, "NOTES", partitions=3)
    assert sorted(r.id for r in jdbc.read_table(spark, url, "NOTES").collect()) == list(range(40))


def test_orders_and_their_landed_copy(spark, small_dir, tmp_path):
    report = str(tmp_path / "report")
    columns = "order_id int, order_status string"
    source = spark.createDataFrame([(1, "A"), (2, None), (3, "C"), (3, "C"), (4, "D")], columns)
    landed = spark.createDataFrame([(1, "A"), (2, None), (2, None), (3, "C"), (4, "D "), (5, "E")], columns)
    found = sorted(tuple(r) for r in transfer.reconcile(source, landed, report).collect())
    assert found == [("source_only", 3, "C", 1), ("source_only", 4, "D", 1), ("target_only", 2, None, 1), ("target_only", 4, "D ", 1), ("target_only", 5, "E", 1)]
    assert dict(map(tuple, spark.read.parquet(f"{report}/row_counts").collect())) == {"source": 5, "target": 6}
