"""Jobs run again, over folders of files, and after a stopped write."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.plans import basics
from millrace.plans.storage import static_partition_insert
from millrace.plans.transfer import incremental_append_run, land_initial
from millrace.sources import jdbc
from millrace.sources.files import read_text_lines


def test_long_texts_survive_a_database(spark):
    text = "long é " * 8000
    url = jdbc.fresh_database_url(spark, "texts")
    rows = spark.createDataFrame([(1, text, "a"), (2, None, "b")], "id bigint, body string, short string")
    jdbc.insert(rows, url, "notes", keys=["id"])
    jdbc.merge(rows.where("id = 1").withColumn("short", F.lit("c")), url, "notes", ["id"])
    found = {r["ID"] if "ID" in r else r["id"]: r for r in jdbc.read_table(spark, url, "notes").collect()}
    assert found[1]["body"] == text and found[1]["short"] == "c" and found[2]["body"] is None


def test_months_written_in_turn_are_both_there(spark, small_dir):
    june = static_partition_insert(spark, small_dir, "2024-06", "months_in_turn").count()
    july = static_partition_insert(spark, small_dir, "2024-07", "months_in_turn").count()
    assert june and july and spark.table("months_in_turn").count() == june + july


def test_carriage_returns_stay_inside_their_lines(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"one\rtwo\nthree\r\n")
    assert [r[0] for r in read_text_lines(spark, str(tmp_path)).collect()] == ["one\rtwo", "three\r"]


def test_values_worked_by_hand(spark, tmp_path):
    lines = "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, order_item_quantity int, order_item_subtotal float, order_item_product_price float"
    spark.createDataFrame(
        [(1, 1, 7, 1, 19.99, 19.99), (1, 1, 7, 1, 19.99, 19.99), (2, 1, 7, 3, 30.0, 10.0), (3, 2, 7, 2, None, 5.0), (4, 2, 8, 5, 5.5, 1.1)], lines
    ).write.parquet(f"{tmp_path}/order_lines.parquet")
    sums = {(r["product_id"], r["quantity_bucket"]): r["units"] for r in basics.sum_by_key(spark, str(tmp_path)).collect()}
    assert sums == {(7, "0-1"): 1, (7, "2-3"): 5, (8, "4+"): 5}
    whole = {r["order_item_id"]: r["subtotal_int"] for r in basics.cast_types(spark, str(tmp_path)).collect()}
    assert whole == {1: 19, 2: 30, 3: None, 4: 5}
