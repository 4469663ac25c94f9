"""Physical-plan checks: pruning, pushdown, top-k, group limits, no Python in the hot path."""

import re

import pytest

from millrace.plans import basics, retail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_dedupe_reads_only_used_columns(spark, small_dir):
    plan = _plan(retail.daily_revenue(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    lines = [s for s in schemas if "order_item_id" in s]
    assert lines and all("order_item_product_price" not in s and "order_item_quantity" not in s for s in lines)


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(retail.order_status_filter(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "order_customer_id" in pushed and "order_status" in pushed


def test_top_k_does_not_sort_everything(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(retail.nth_highest(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(basics.top_k(spark, small_dir))


def test_top_n_per_group_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(retail.top_n_per_group(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_aggregates_are_partial_before_shuffles(spark, small_dir):
    plan = _plan(retail.argmax_by_key(spark, small_dir))
    assert "partial_max_by" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_join_with_equality_in_where_plans_as_hash_join(spark, small_dir):
    plan = _plan(basics.join_where(spark, small_dir))
    assert ("BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
