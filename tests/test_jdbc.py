"""JDBC helpers against an in-process database: split reads, staged inserts, merges."""

import pytest

from millrace.plans.logs import fanout_export, gated_log_etl
from millrace.plans.transfer import export_insert, import_tables
from millrace.sources import jdbc


@pytest.fixture()
def url(spark):
    return jdbc.fresh_database_url(spark, "helpers")


def test_split_read_returns_every_row_once(spark, url):
    df = spark.range(1, 1001).selectExpr("id AS k", "CAST(id % 7 AS STRING) AS v")
    jdbc.insert(df, url, "T", partitions=3, keys=["k"])
    assert jdbc.column_bounds(spark, url, "T", "k") == (1, 1000)
    back = jdbc.read(spark, url, "T", "k", 6)
    assert back.rdd.getNumPartitions() == 6
    assert sorted(r.k for r in back.collect()) == list(range(1, 1001))


def test_insert_keeps_nulls_and_empty_strings(spark, url):
    rows = [(1, None, ""), (2, "x", None)]
    df = spark.createDataFrame(rows, "k bigint, a string, b string")
    jdbc.insert(df, url, "N")
    assert sorted(tuple(r) for r in jdbc.read_table(spark, url, "N").collect()) == rows


def test_merge_updates_and_inserts(spark, url):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    jdbc.insert(base, url, "M", keys=["k"])
    delta = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    jdbc.merge(delta, url, "M", ["k"], insert_new=False)
    assert sorted(tuple(r) for r in jdbc.read_table(spark, url, "M").collect()) == [(1, "a"), (2, None)]
    jdbc.merge(delta, url, "M", ["k"])
    assert sorted(tuple(r) for r in jdbc.read_table(spark, url, "M").collect()) == [(1, "a"), (2, None), (3, "c")]
    assert "M" in [t.upper() for t in jdbc.list_tables(spark, url)]


def test_database_jobs_can_run_again_on_a_configured_database(spark, small_dir, tmp_path):
    spark.conf.set(jdbc.URL_SETTING, f"jdbc:derby:memory:again_{tmp_path.name};create=true")
    try:
        for job in (export_insert, fanout_export, gated_log_etl):
            first, again = (sorted(map(str, job(spark, small_dir).collect())) for _ in range(2))
            assert first == again and first
    finally:
        spark.conf.unset(jdbc.URL_SETTING)


def test_a_failed_replacement_keeps_the_old_rows(spark, tmp_path):
    url = f"jdbc:derby:memory:keep_{tmp_path.name};create=true"
    jdbc.insert(spark.range(5), url, "NUMBERS", keys=["id"], replace=True)
    with pytest.raises(Exception):
        jdbc.insert(spark.range(3).union(spark.range(3)), url, "NUMBERS", keys=["id"], replace=True)
    assert jdbc.read_table(spark, url, "NUMBERS").count() == 5


def test_whole_tables_are_read_in_ranges_and_counted(spark, tmp_path, monkeypatch):
    url = f"jdbc:derby:memory:ranges_{tmp_path.name};create=true"
    jdbc.insert(spark.range(100).selectExpr("string(id) AS name", "id"), url, "ITEMS")
    assert jdbc.read_table(spark, url, "ITEMS", 4).rdd.getNumPartitions() == 4
    assert import_tables(spark, url, str(tmp_path)).collect() == [("items", 100)]
    monkeypatch.setattr(jdbc, "read_table", lambda *args: jdbc.read(spark, url, "ITEMS").where("id > 3"))
    with pytest.raises(RuntimeError, match="96 rows landed"):
        import_tables(spark, url, str(tmp_path))
