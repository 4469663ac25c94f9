"""Storage jobs: round trips against the source tables, and layout properties."""

import os

import pytest
from pyspark.sql import functions as F

from millrace.plans import formats, storage
from tests.oracle import assert_same

CASES = [
    (storage.delimited_round_trip, storage.PRODUCTS_SQL),
    (storage.nested_delimited, storage.NESTED_DELIMITED_SQL),
    (storage.compressed_text, storage.COMPRESSED_TEXT_SQL),
    (storage.format_round_trip, storage.ORDER_LINES_SQL),
    (storage.sequencefile_io, storage.SEQUENCEFILE_IO_SQL),
    (storage.avro_schema_evolution, storage.AVRO_SCHEMA_EVOLUTION_SQL),
    (storage.compact_files, storage.WEB_LOG_SQL),
    (storage.distribute_sort, storage.STORE_ORDERS_SQL),
    (storage.partition_by_rule, storage.PARTITION_BY_RULE_SQL),
    (storage.sorted_catalog, storage.SORTED_CATALOG_SQL),
    (storage.dynamic_partition_insert, storage.ORDERS_WITH_MONTH_SQL),
    (storage.static_partition_insert, storage.STATIC_PARTITION_INSERT_SQL),
    (storage.import_to_catalog, storage.STORE_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("fmt,codec", [("parquet", "snappy"), ("orc", "zlib"), ("orc", "snappy"),
                                       ("avro", "deflate"), ("avro", "snappy")])
def test_every_format_and_codec(spark, small_dir, fmt, codec):
    assert_same(storage.format_round_trip(spark, small_dir, fmt, codec), small_dir, storage.ORDER_LINES_SQL)


@pytest.mark.parametrize("codec", ["bzip2", "snappy", "none"])
def test_text_codecs(spark, small_dir, codec):
    assert_same(storage.compressed_text(spark, small_dir, codec), small_dir, storage.COMPRESSED_TEXT_SQL)


def test_sequence_files_take_small_and_large_ids(spark, tmp_path):
    ids = [1, 2**31 - 1, 2**31, 5 * 10**12]
    orders = spark.createDataFrame([(i, "CLOSED") for i in ids], "order_id bigint, order_status string")
    orders.coalesce(1).write.parquet(f"{tmp_path}/store_orders.parquet")
    products = spark.createDataFrame([(i, f"lamp {i}") for i in ids], "product_id bigint, product_name string")
    products.coalesce(1).write.parquet(f"{tmp_path}/products.parquet")
    assert sorted(storage.sequencefile_io(spark, str(tmp_path)).collect()) == [(i, "CLOSED") for i in ids]
    assert sorted(formats.sequencefile_sink(spark, str(tmp_path)).collect()) == [("CLOSED", i) for i in ids]
    assert sorted(formats.sequencefile_scan(spark, str(tmp_path)).collect()) == [(i, f"lamp {i}") for i in ids]


def test_other_dialect(spark, odd_dir):
    df = storage.delimited_round_trip(spark, odd_dir, sep=",", line_sep=":", quote="'", escape="\\")
    assert_same(df, odd_dir, storage.PRODUCTS_SQL)


def test_nested_text_keeps_awkward_values(spark):
    from millrace.sources.nested_text import decode_lines, encode_lines

    # Made-up values for the test: escapes, delimiters, the null marker as text.
    rows = [(1, ("a\\N", "x\u0001y"), ("\\", "line\nbreak", None, ""), (None,)),
            (2, (None, "\\\\n"), ("s", "c", "\u0002", "\u0003"), ("\\N",))]
    df = spark.createDataFrame(rows, storage.CONTACT_SCHEMA)
    back = decode_lines(encode_lines(df), storage.CONTACT_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def _files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_compact_files_layout(spark, small_dir):
    df = storage.compact_files(spark, small_dir, n=3)
    folder = df.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    names = _files(folder)
    assert 1 <= len(names) <= 3
    keys = []
    for name in names:
        part = spark.read.parquet(os.path.join(folder, name)).collect()
        keys += [(r.file_name, r.line_no) for r in part]
    assert keys == sorted(keys)


def test_distribute_sort_layout(spark, small_dir):
    df = storage.distribute_sort(spark, small_dir, n=4)
    folder = df.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    seen = {}
    for name in _files(folder):
        rows = spark.read.parquet(os.path.join(folder, name)).collect()
        keys = [(r.order_customer_id is not None, r.order_customer_id or 0, r.order_date, r.order_id) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert seen.setdefault(r.order_customer_id, name) == name


def test_dynamic_rerun_replaces_only_its_months(spark, small_dir, tmp_path):
    folder = str(tmp_path / "months")
    full = storage.dynamic_partition_insert(spark, small_dir, folder)
    total = full.count()
    june_before = full.where(F.col("order_month") == "2024-06").count()
    june = storage.with_order_month(spark.read.parquet(f"{small_dir}/store_orders.parquet")).where(
        F.col("order_month") == "2024-06").limit(3)
    storage.write_months(june, folder)
    after = spark.read.parquet(folder)
    assert after.where(F.col("order_month") == "2024-06").count() == 3
    assert after.where(F.col("order_month") != "2024-06").count() == total - june_before


def test_partition_profile_adds_up(spark, small_dir):
    prof = storage.partition_profile(spark, small_dir, n=5).collect()
    assert sum(r.rows for r in prof) == spark.read.parquet(f"{small_dir}/order_lines.parquet").count()
    assert abs(sum(r.share for r in prof) - 1) < 1e-9


def test_nested_text_arrays_and_maps(spark):
    from pyspark.sql.types import (ArrayType, IntegerType, MapType, StringType, StructField,
                                   StructType)

    from millrace.sources.nested_text import decode_lines, encode_lines

    schema = StructType([
        StructField("name", StringType()),
        StructField("places", ArrayType(StringType())),
        StructField("person", StructType([StructField("sex", StringType()), StructField("age", IntegerType())])),
        StructField("children", MapType(StringType(), IntegerType())),
    ])
    # Made-up family records for the test, with empty, null and awkward values.
    rows = [("a", ["x", "", None, "y\\z"], ("m", 40), {"k1": 2, "k\u00022": None}),
            ("b", [], (None, None), {}),
            (None, None, ("f", 7), None)]
    df = spark.createDataFrame(rows, schema)
    back = decode_lines(encode_lines(df), schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
