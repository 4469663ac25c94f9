"""Everyday table operations against their DuckDB statements, plus shape checks."""

import pytest

from millrace.plans import basics
from tests.oracle import assert_same

CASES = [
    (basics.key_value_reshape, basics.KEY_VALUE_RESHAPE_SQL),
    (basics.cogroup, basics.COGROUP_SQL),
    (basics.project_alias, basics.PROJECT_ALIAS_SQL),
    (basics.filter_compare, basics.FILTER_COMPARE_SQL),
    (basics.filter_boolean, basics.FILTER_BOOLEAN_SQL),
    (basics.filter_contains, basics.FILTER_CONTAINS_SQL),
    (basics.filter_like, basics.FILTER_LIKE_SQL),
    (basics.filter_in, basics.FILTER_IN_SQL),
    (basics.filter_between, basics.FILTER_BETWEEN_SQL),
    (basics.filter_null, basics.FILTER_NULL_SQL),
    (basics.filter_regex, basics.FILTER_REGEX_SQL),
    (basics.filter_nonempty, basics.FILTER_NONEMPTY_SQL),
    (basics.case_when, basics.CASE_WHEN_SQL),
    (basics.split_fields, basics.SPLIT_FIELDS_SQL),
    (basics.string_concat, basics.STRING_CONCAT_SQL),
    (basics.string_case, basics.STRING_CASE_SQL),
    (basics.string_clean, basics.STRING_CLEAN_SQL),
    (basics.string_slice, basics.STRING_SLICE_SQL),
    (basics.regex_columns, basics.REGEX_COLUMNS_SQL),
    (basics.arithmetic, basics.ARITHMETIC_SQL),
    (basics.date_parse_format, basics.DATE_PARSE_FORMAT_SQL),
    (basics.date_part_filter, basics.DATE_PART_FILTER_SQL),
    (basics.date_age, basics.DATE_AGE_SQL),
    (basics.date_relative_filter, basics.DATE_RELATIVE_FILTER_SQL),
    (basics.build_struct, basics.BUILD_STRUCT_SQL),
    (basics.flatten_nested, basics.FLATTEN_NESTED_SQL),
    (basics.join_inner, basics.JOIN_INNER_SQL),
    (basics.join_multiway, basics.JOIN_MULTIWAY_SQL),
    (basics.join_composite_key, basics.JOIN_COMPOSITE_KEY_SQL),
    (basics.join_left, basics.JOIN_LEFT_SQL),
    (basics.join_right, basics.JOIN_RIGHT_SQL),
    (basics.join_full, basics.JOIN_FULL_SQL),
    (basics.join_anti, basics.JOIN_ANTI_SQL),
    (basics.join_broadcast_exclude, basics.JOIN_BROADCAST_EXCLUDE_SQL),
    (basics.join_where, basics.JOIN_WHERE_SQL),
    (basics.join_residual, basics.JOIN_RESIDUAL_SQL),
    (basics.join_aggregate, basics.JOIN_AGGREGATE_SQL),
    (basics.join_back_to_max, basics.JOIN_BACK_TO_MAX_SQL),
    (basics.count_rows, basics.COUNT_ROWS_SQL),
    (basics.global_stats, basics.GLOBAL_STATS_SQL),
    (basics.stddev, basics.STDDEV_SQL),
    (basics.count_by_key, basics.COUNT_BY_KEY_SQL),
    (basics.count_by_value, basics.COUNT_BY_VALUE_SQL),
    (basics.sum_by_key, basics.SUM_BY_KEY_SQL),
    (basics.count_sum_by_key, basics.COUNT_SUM_BY_KEY_SQL),
    (basics.avg_by_key, basics.AVG_BY_KEY_SQL),
    (basics.count_distinct, basics.COUNT_DISTINCT_SQL),
    (basics.distinct_rows_job, basics.DISTINCT_ROWS_SQL),
    (basics.having, basics.HAVING_SQL),
    (basics.rollup, basics.ROLLUP_SQL),
    (basics.argmax_global, basics.ARGMAX_GLOBAL_SQL),
    (basics.collect_by_key, basics.COLLECT_BY_KEY_SQL),
    (basics.group_by_expression, basics.GROUP_BY_EXPRESSION_SQL),
    (basics.rank_global, basics.RANK_GLOBAL_SQL),
    (basics.rank_partitioned, basics.RANK_PARTITIONED_SQL),
    (basics.dense_rank, basics.DENSE_RANK_SQL),
    (basics.window_max, basics.WINDOW_MAX_SQL),
    (basics.dedupe_by_rank, basics.DEDUPE_BY_RANK_SQL),
    (basics.sort_global, basics.SORT_GLOBAL_SQL),
    (basics.sort_multi_key, basics.SORT_MULTI_KEY_SQL),
    (basics.limit, basics.LIMIT_SQL),
    (basics.top_k, basics.TOP_K_SQL),
    (basics.top_k_mixed_order, basics.TOP_K_MIXED_ORDER_SQL),
    (basics.union_all, basics.UNION_ALL_SQL),
    (basics.intersect, basics.INTERSECT_SQL),
    (basics.subtract, basics.SUBTRACT_SQL),
]

NO_SQL = [
    basics.split_head,
    basics.url_parts,
    basics.cast_types,
    basics.round_decimal,
    basics.build_array_map,
    basics.row_to_map,
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("job", NO_SQL, ids=[j.__name__ for j in NO_SQL])
def test_runs_on_odd_data(spark, odd_dir, job):
    assert job(spark, odd_dir).count() > 0


def test_split_head_limits_pieces(spark, small_dir):
    rows = basics.split_head(spark, small_dir, n=3).collect()
    assert all(len(r.pieces) <= 4 for r in rows)
    assert any(len(r.pieces) == 4 for r in rows)


def test_subtract_keeps_every_copy(spark):
    from millrace.operators.relational import subtract_rows

    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(2,)], "k int")
    assert sorted(r.k or 0 for r in subtract_rows(left, right).collect()) == [0, 1, 1]
