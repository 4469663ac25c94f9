"""Format, warehouse, user-function and routing jobs."""

import pytest

from millrace.plans import formats, logs, udfs, warehouse
from tests.oracle import assert_same

CASES = [
    (formats.text_scan, formats.TEXT_SCAN_SQL),
    (formats.delimited_scan, formats.ORDER_LINES_SQL),
    (formats.header_scan, formats.DEPARTMENTS_SQL),
    (formats.text_sink, formats.TEXT_SINK_SQL),
    (formats.delimited_dialect_sink, formats.CUSTOMERS_SQL),
    (formats.json_sink, formats.CUSTOMERS_SQL),
    (formats.sequencefile_sink, formats.SEQUENCEFILE_SINK_SQL),
    (formats.sequencefile_scan, formats.SEQUENCEFILE_SCAN_SQL),
    (formats.keyvalue_text, formats.KEYVALUE_TEXT_SQL),
    (formats.parquet_io, formats.ORDER_LINES_SQL),
    (formats.orc_io, formats.PRODUCTS_SQL),
    (formats.avro_io, formats.STORE_ORDERS_SQL),
    (formats.avro_schema_table, formats.DEPARTMENTS_SQL),
    (warehouse.managed_table, warehouse.CATEGORIES_SQL),
    (warehouse.external_table, warehouse.PRODUCTS_SQL),
    (warehouse.create_table_as, warehouse.CREATE_TABLE_AS_SQL),
    (warehouse.load_data, warehouse.DEPARTMENTS_SQL),
    (warehouse.insert_select, warehouse.INSERT_SELECT_SQL),
    (warehouse.partition_pruned_scan, warehouse.PARTITION_PRUNED_SCAN_SQL),
    (warehouse.sql_query, warehouse.SQL_QUERY_SQL),
    (udfs.register_function, udfs.REGISTER_FUNCTION_SQL),
    (udfs.custom_aggregate, udfs.CUSTOM_AGGREGATE_SQL),
    (logs.route_by_pattern, logs.ROUTE_BY_PATTERN_SQL),
    (formats.inline_table, formats.INLINE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def test_json_scan_infers_message_fields(spark, small_dir):
    df = formats.json_scan(spark, small_dir)
    assert {"id", "user", "lang", "text"} <= set(df.columns)
    assert df.count() > 0


def test_inline_table_covers_every_status(spark, small_dir):
    rows = formats.inline_table(spark, small_dir).collect()
    assert all(r.description is not None for r in rows)


def test_partition_pruning_reaches_the_scan(spark, small_dir):
    import re

    df = warehouse.partition_pruned_scan(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and "order_month" in filters.group(1)


def test_group_rows_shares_add_up(spark, small_dir):
    rows = udfs.custom_group_rows(spark, small_dir).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.product_category_id, []).append(r)
    for group in by_cat.values():
        assert abs(sum(r.share for r in group) - 1) < 1e-9
        assert abs(max(r.running_share for r in group) - 1) < 1e-9
