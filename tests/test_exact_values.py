"""Values worked out by hand for cases that the tables rarely hold."""

import pytest
from pyspark.sql import functions as F

from millrace.plans import ads, basics, cleaning, formats, retail, sales, storage


def folder_with(spark, tmp_path, **tables):
    """A dataset folder of small tables."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_means_are_rounded_once(spark, tmp_path):
    columns = "order_item_id int, order_item_product_id bigint, order_item_quantity int, order_item_subtotal float"
    rows = [(i, 1, 1, 0.0) for i in range(201)] + [(999, 1, 1, 1.0)]  # a mean of 0.00495...
    rows += [(1001, 2, 1, 0.01), (1002, 2, 1, 0.02), (1003, 3, 1, None)]
    found = retail.group_stats(spark, folder_with(spark, tmp_path, order_lines=(rows, columns))).collect()
    assert {r.product_id: r.avg_subtotal for r in found} == {1: 0.0, 2: 0.02, 3: None}
    total = spark.sql("SELECT CAST(0.99999 * 100000 AS DECIMAL(28,2)) AS s, 20000000L AS n")  # 0.00499995
    assert total.select(retail.mean_of_cents("s", "n")).first()[0] == 0.0


def test_an_empty_parameter_is_not_a_missing_one(spark):
    urls = ["http://a.com/p?keyword=&country=", "http://a.com/p", "http://a.com/p?country=DE&keyword=x"]
    rows = spark.createDataFrame([(i, u, "d", "p", "a") for i, u in enumerate(urls)], "ad_id int, url string, log_date string, pubid string, advertiserid string")
    found = ads.stored_by_host(spark, ads.with_url_parts(rows)).orderBy("ad_id").collect()
    assert [(r.keyword, r.host, r.country) for r in found] == [("", "a.com", ""), (None, "a.com", None), ("x", "a.com", "DE")]


def test_texts_like_the_null_token_and_carriage_returns_come_back(spark, tmp_path):
    rows = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, "a\\N"), (6, "a\rb"), (7, "N")]
    frame = spark.createDataFrame(rows, "id int, name string")
    storage.write_delimited(frame, str(tmp_path / "text"))
    assert sorted(map(tuple, storage.read_delimited(spark, str(tmp_path / "text"), frame.schema).collect())) == rows


def test_names_with_carriage_returns(spark, tmp_path):
    base = folder_with(spark, tmp_path / "in", products=([(1, "one\rtwo"), (2, "tab\tbed")], "product_id bigint, product_name string"))
    assert sorted(map(tuple, formats.keyvalue_text(spark, base).collect())) == [(1, "one\rtwo"), (2, "tab\tbed")]
    lines = spark.createDataFrame([("7,2,bro\rken, name,x,9.5,img",)], "value string")
    found = cleaning.quarantine_malformed(spark, lines, str(tmp_path / "good"), str(tmp_path / "bad")).collect()
    assert [(r.raw_id, r.good) for r in found] == [("7", False)]


def test_basic_values(spark, tmp_path):
    base = folder_with(
        spark, tmp_path,
        ad_log=([(1, "http://H.com/p?keyword=a%20b&x=1#f"), (2, "no url")], "ad_id int, url string"),
        order_lines=([(1, 12.25), (2, 12.35), (3, None)], "order_item_id int, order_item_subtotal double"),
        products=([(1, "n", "i", 5, 2.5), (2, "m", "j", None, None)],
                  "product_id int, product_name string, product_image string, product_category_id int, product_price double"),
        customers=([(1, " A ", "B", "C", " CA"), (2, "D", "E", "F", "NY"), (3, "G", "H", "I", None)],
                   "customer_id int, customer_fname string, customer_lname string, customer_city string, customer_state string"),
    )
    assert [tuple(r)[2:] for r in basics.url_parts(spark, base).orderBy("ad_id").collect()] == [("H.com", "a%20b"), (None, None)]
    rounded = basics.round_decimal(spark, base).orderBy("order_item_id").collect()
    assert [(r.rounded_1, r.fixed_2 and float(r.fixed_2)) for r in rounded] == [(12.3, 12.25), (12.4, 12.35), (None, None)]
    built = basics.build_array_map(spark, base).orderBy("product_id").collect()
    assert [(r.texts, r.attributes) for r in built] == [
        (["n", "i"], {"category": "5", "price": "2.5"}), (["m", "j"], {"category": None, "price": None})
    ]
    assert [r.record for r in basics.row_to_map(spark, base).collect()] == [{
        "customer_id": "1", "customer_fname": "A", "customer_lname": "B", "customer_city": "C", "customer_state": "CA"
    }]


def test_the_profile_follows_the_layout_of_a_shuffle(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet").repartition(5, "order_item_order_id")
    laid = {r[0]: r[1] for r in lines.groupBy(F.spark_partition_id()).count().collect()}
    assert {r.partition: r.rows for r in storage.partition_profile(spark, small_dir, n=5).collect()} == laid


def test_a_load_that_does_not_add_up_is_not_published(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (1, None)], "order_item_id int, reason string")
    with pytest.raises(RuntimeError, match="2 order lines were read"):
        sales.load(rows, 2, str(tmp_path))
    assert not list(tmp_path.iterdir())
