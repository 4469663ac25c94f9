"""Tables stored by month, refreshed where rows change."""

import glob

from pyspark.sql import functions as F

from millrace.plans.transfer import refresh_orders
from millrace.sources.months import read_months, write_months

SCHEMA = "order_id bigint, order_date string, order_customer_id bigint, order_status string, last_modified timestamp_ntz"


def orders(spark, *rows):
    rows = [(i, date and f"{date} 00:00:00.0", None, status) for i, date, status in rows]
    return spark.createDataFrame(rows, SCHEMA.rsplit(",", 1)[0]).withColumn("last_modified", F.lit(None).cast("timestamp_ntz"))


def test_only_altered_months_are_written(spark, tmp_path):
    folder = str(tmp_path / "orders")
    first = orders(
        spark, (1, "2024-01-05", "NEW"), (2, "2024-01-06", "NEW"), (3, "2024-02-01", "NEW"), (4, "2024-03-01", "NEW"),
        (5, "2024-04-01", "NEW"), (6, None, "NEW"), (7, None, "NEW"),
    ).withColumn("month", F.substring("order_date", 1, 7))
    write_months(first, first.select("month").distinct(), folder)
    changes = orders(
        spark, (1, "2024-01-05", "CLOSED"), (3, "2024-01-07", "NEW"), (4, "2024-03-01", "NEW"), (6, None, "CLOSED"), (9, "2024-05-01", "NEW")
    )
    changes = changes.union(changes)
    # A stopped run left rows without their list of altered months.
    first.limit(1).write.parquet(f"{folder}/rows/version=2/month=2024-04")
    found = {tuple(r) for r in refresh_orders(spark, folder, changes).collect()}
    assert found == {
        ("2024-01", 2, 3, 1, 0, 1), ("2024-02", 1, 0, 0, 1, 0), ("2024-05", 0, 1, 1, 0, 0), (None, 2, 2, 0, 0, 1)
    }
    written = {path.rsplit("month=")[1] for path in glob.glob(f"{folder}/rows/version=3/month=*")}
    assert written == {"2024-01", "2024-05", "__HIVE_DEFAULT_PARTITION__"}
    table = read_months(spark, folder, changes.schema)
    assert sorted((r.order_id, r.month, r.order_status) for r in table.collect()) == [
        (1, "2024-01", "CLOSED"), (2, "2024-01", "NEW"), (3, "2024-01", "NEW"), (4, "2024-03", "NEW"), (5, "2024-04", "NEW"),
        (6, None, "CLOSED"), (7, None, "NEW"), (9, "2024-05", "NEW"),
    ]
    assert refresh_orders(spark, folder, changes).count() == 0
    assert not glob.glob(f"{folder}/rows/version=4")
