"""Status periods, restated revenue and products bought together."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from millrace.plans import baskets, history
from millrace.plans.retail import ORDER_COLUMNS
from tests.oracle import assert_same

CASES = [
    (history.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
    (history.revenue_restatement, history.REVENUE_RESTATEMENT_SQL),
    (baskets.bought_together, baskets.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def day(n):
    return dt.datetime(2024, 1, n)


def test_an_order_returns_to_an_earlier_status(spark):
    rows = [(1, day(1), "PENDING"), (1, day(2), "PENDING"), (1, day(3), "CLOSED"), (1, day(3), "CANCELED"), (1, day(5), "PENDING")]
    versions = spark.createDataFrame(rows[::-1] + rows[:2], "order_id int, last_modified timestamp_ntz, order_status string")
    found = history.status_periods(versions).orderBy("valid_from").collect()
    assert [tuple(r)[1:] for r in found] == [
        (day(1), day(3), "PENDING", False), (day(3), day(5), "CLOSED", False), (day(5), None, "PENDING", True)
    ]


def test_days_are_restated_only_where_orders_move(spark):
    order = lambda i, d, status="COMPLETE", t=1: (i, f"2024-01-{d:02d} 00:00:00.0", None, status, day(t))
    schema = "order_id int, order_date string, order_customer_id int, order_status string, last_modified timestamp_ntz"
    snapshot = spark.createDataFrame([order(1, 1), order(2, 1), order(3, 2), order(4, 3, "CANCELED"), order(5, 4)], schema)
    changes = spark.createDataFrame(
        [order(1, 1, "CANCELED", 5), order(3, 2, "CLOSED", 5), order(4, 3, "COMPLETE", 5), order(5, 6, t=5), order(9, 4, t=5)] * 2, schema
    )
    lines = spark.createDataFrame(
        [(i, i, 7, 10.0 * i) for i in (1, 2, 3, 4, 5)] + [(1, 1, 7, 10.0)],
        "order_item_id int, order_item_order_id int, order_item_product_id int, order_item_subtotal float",
    )
    found = history.restated_days(snapshot.select(ORDER_COLUMNS), changes, lines).orderBy("order_date").collect()
    assert [(r.order_date.day, *tuple(r)[1:]) for r in found] == [
        (1, 30.0, 20.0, -10.0, 2, 1), (3, 0.0, 40.0, 40.0, 0, 1), (4, 50.0, 0.0, -50.0, 1, 0), (6, 0.0, 50.0, 50.0, 0, 1)
    ]
    assert history.restated_days(snapshot, changes.limit(0), lines).count() == 0


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_of_large_orders(spark, block):
    rng = random.Random(block)
    orders = {o: set(rng.sample(range(60), rng.choice([1, 2, 5, 40]))) | ({0} if o % 3 else set()) for o in range(40)}
    rows = [(o, p) for o, products in orders.items() for p in products] * 2
    lines = spark.createDataFrame(rows, "order_item_order_id bigint, order_item_product_id bigint")
    expected = Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(products), 2))
    found = baskets.pairs_in_orders(lines, min_orders=3, block=block).collect()
    assert {(r.product_a, r.product_b): r.n_orders for r in found} == {k: n for k, n in expected.items() if n >= 3}
    assert len(found) == len({(r.product_a, r.product_b) for r in found})
    held = Counter(p for products in orders.values() for p in products)
    assert all(abs(r.lift - r.n_orders * 40 / (held[r.product_a] * held[r.product_b])) < 1e-9 for r in found)
