"""Transfer jobs: merges, incremental loads and database exports."""

import pytest
from pyspark.sql import functions as F

from millrace.plans import transfer
from millrace.plans.retail import ORDER_COLUMNS
from millrace.sources import jdbc
from tests.oracle import assert_same

CASES = [
    (transfer.merge_snapshot, transfer.MERGE_SNAPSHOT_SQL),
    (transfer.incremental_append, transfer.INCREMENTAL_APPEND_SQL),
    (transfer.incremental_lastmodified, transfer.INCREMENTAL_LASTMODIFIED_SQL),
    (transfer.incremental_resume, transfer.INCREMENTAL_APPEND_SQL),
    (transfer.export_insert, "SELECT * FROM store_orders"),
    (transfer.transfer_reconcile, transfer.TRANSFER_RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def test_merge_twice_changes_nothing(spark, odd_dir, tmp_path):
    target = str(tmp_path / "merged")
    once = sorted(transfer.merge_snapshot(spark, odd_dir, target).collect())
    twice = sorted(transfer.merge_snapshot(spark, odd_dir, target).collect())
    assert once == twice


def test_latest_per_key_tie_breaks(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    # Made-up change rows: ties on time are settled by status, date, then customer (null lowest).
    rows = [(1, "2024-01-01", None, "A", t), (1, "2024-01-01", 5, "A", t), (1, "2023-01-01", 9, "A", t),
            (2, "2024-01-01", 1, "B", t), (2, "2024-01-01", 1, "C", t),
            (3, "x", 1, "Z", t), (3, "y", 2, "A", t + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "order_id bigint, order_date string, order_customer_id bigint, "
                                     "order_status string, last_modified timestamp_ntz")
    got = {r.order_id: r for r in transfer.latest_per_key(df).collect()}
    assert got[1].order_customer_id == 5 and got[1].order_date == "2024-01-01"
    assert got[2].order_status == "C"
    assert got[3].order_date == "y"


def test_incremental_windows_partition_the_feed(spark, small_dir, tmp_path):
    changes = spark.read.parquet(f"{small_dir}/order_changes.parquet").select(*ORDER_COLUMNS)
    target = str(tmp_path / "windows")
    bounds = ["2000-01-01 00:00:00", "2025-01-05 00:00:00", "2025-01-09 12:00:00", "2100-01-01 00:00:00"]
    mark = bounds[0]
    for upper in bounds[1:]:
        _, mark = transfer.lastmodified_window(changes, target, "last_modified", mark, upper)
    back = transfer.read_batches(spark, target, changes.schema)
    assert sorted(back.collect()) == sorted(changes.collect())


def test_resume_after_a_stopped_run_adds_no_duplicates(spark, small_dir, tmp_path):
    orders = spark.read.parquet(f"{small_dir}/store_orders.parquet").select(*ORDER_COLUMNS)
    changes = spark.read.parquet(f"{small_dir}/order_changes.parquet").select(*ORDER_COLUMNS)
    target = str(tmp_path / "resume")
    transfer.land_initial(orders, target)
    # A run that stopped before publishing leaves only a hidden staging folder.
    changes.write.parquet(target + "/_staging-stopped")
    transfer.incremental_append_run(changes, target, "order_id")
    transfer.incremental_append_run(changes, target, "order_id")
    back = transfer.read_batches(spark, target, orders.schema)
    top = orders.agg(F.max("order_id")).collect()[0][0]
    expected = orders.unionByName(changes.where(F.col("order_id") > top))
    assert sorted(back.collect()) == sorted(expected.collect())


def test_insert_twice_into_database_table(spark, small_dir):
    url = jdbc.fresh_database_url(spark, "twice")
    orders = spark.read.parquet(f"{small_dir}/store_orders.parquet").select(*ORDER_COLUMNS)
    jdbc.insert(orders, url, "T", partitions=3)
    jdbc.insert(orders, url, "T", partitions=5)
    assert jdbc.read_table(spark, url, "T").count() == 2 * orders.count()
