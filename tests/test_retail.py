"""Retail jobs against their DuckDB statements, on the small and the odd data."""

import pytest

from millrace.plans import retail
from tests.oracle import assert_same

CASES = [
    (retail.daily_revenue, retail.DAILY_REVENUE_SQL),
    (retail.avg_order_revenue, retail.AVG_ORDER_REVENUE_SQL),
    (retail.top_customer_per_day, retail.TOP_CUSTOMER_PER_DAY_SQL),
    (retail.large_cancelled_orders, retail.LARGE_CANCELLED_ORDERS_SQL),
    (retail.nth_highest, retail.NTH_HIGHEST_SQL),
    (retail.top_categories, retail.TOP_CATEGORIES_SQL),
    (retail.top_revenue_products, retail.TOP_REVENUE_PRODUCTS_SQL),
    (retail.department_revenue, retail.DEPARTMENT_REVENUE_SQL),
    (retail.group_stats, retail.GROUP_STATS_SQL),
    (retail.category_price_rollup, retail.CATEGORY_PRICE_ROLLUP_SQL),
    (retail.argmax_by_key, retail.ARGMAX_BY_KEY_SQL),
    (retail.concat_by_key, retail.CONCAT_BY_KEY_SQL),
    (retail.collect_set_by_key, retail.COLLECT_SET_BY_KEY_SQL),
    (retail.join_bridge, retail.JOIN_BRIDGE_SQL),
    (retail.sales_leaderboard, retail.SALES_LEADERBOARD_SQL),
    (retail.order_status_filter, retail.ORDER_STATUS_FILTER_SQL),
    (retail.recent_orders, retail.RECENT_ORDERS_SQL),
    (retail.repeat_customers, retail.REPEAT_CUSTOMERS_SQL),
    (retail.monthly_active_customers, retail.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (retail.orders_without_lines, retail.ORDERS_WITHOUT_LINES_SQL),
    (retail.first_n_per_group, retail.FIRST_N_PER_GROUP_SQL),
    (retail.dedupe_latest, retail.DEDUPE_LATEST_SQL),
    (retail.subtract_changed_rows, retail.SUBTRACT_CHANGED_ROWS_SQL),
    (retail.two_level_aggregate, retail.TWO_LEVEL_AGGREGATE_SQL),
    (retail.price_rank_global, retail.PRICE_RANK_GLOBAL_SQL),
    (retail.rank_in_category, retail.RANK_IN_CATEGORY_SQL),
    (retail.top_n_per_group, retail.TOP_N_PER_GROUP_SQL),
    (retail.top_dense_n_per_group, retail.TOP_DENSE_N_PER_GROUP_SQL),
    (retail.product_name_patterns, retail.PRODUCT_NAME_PATTERNS_SQL),
    (retail.zip_by_position, retail.ZIP_BY_POSITION_SQL),
    (retail.customer_first_last_order, retail.CUSTOMER_FIRST_LAST_ORDER_SQL),
    (retail.stale_products, retail.STALE_PRODUCTS_SQL),
    (retail.change_feed_churn, retail.CHANGE_FEED_CHURN_SQL),
    (retail.repeat_purchase_interval, retail.REPEAT_PURCHASE_INTERVAL_SQL),
    (retail.sort_within_group, retail.SORT_WITHIN_GROUP_SQL),
    (retail.order_change_cogroup, retail.ORDER_CHANGE_COGROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
