"""Revenue as a series, the time until orders close, and views beside sales."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.plans import trends, visits
from tests.oracle import assert_same

CASES = [
    (trends.revenue_trend, trends.REVENUE_TREND_SQL),
    (trends.order_close_lag, trends.ORDER_CLOSE_LAG_SQL),
    (trends.views_to_sales, trends.VIEWS_TO_SALES_SQL),
    (visits.checkout_funnel, visits.CHECKOUT_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def test_trend_over_a_gap_and_a_leap_day(spark):
    days = [(dt.date(2023, 2, 28), 20.0), (dt.date(2023, 3, 2), 10.0), (dt.date(2024, 2, 28), 30.0), (dt.date(2024, 3, 1), 7.0)]
    found = {r.order_date: tuple(r)[1:] for r in trends.with_trend(spark.createDataFrame(days, "order_date date, revenue double")).collect()}
    assert len(found) == 368
    assert found[dt.date(2023, 2, 28)] == (20.0, 20.0, None, None)
    assert found[dt.date(2023, 3, 2)] == (10.0, 10.0, None, None)
    assert found[dt.date(2024, 2, 28)] == (30.0, 30.0 / 7, 20.0, 50.0)
    assert found[dt.date(2024, 2, 29)] == (0.0, 30.0 / 7, None, None)
    assert found[dt.date(2024, 3, 1)] == (7.0, 37.0 / 7, 0.0, None)
    assert trends.with_trend(spark.createDataFrame([], "order_date date, revenue double")).count() == 0


def test_trend_computes_its_days_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(day):
        computed.add(1)
        return day

    days = spark.createDataFrame([(dt.date(2024, 5, 1), 2.0), (dt.date(2024, 5, 3), 4.0), (None, 9.0)], "order_date date, revenue double")
    seen = days.select(F.udf(counted, "date")("order_date").alias("order_date"), "revenue")
    found = {r.order_date: r.avg_7_days for r in trends.with_trend(seen).collect()}
    assert found == {dt.date(2024, 5, 1): 2.0, dt.date(2024, 5, 2): 1.0, dt.date(2024, 5, 3): 2.0}
    assert computed.value == 3


def test_steps_count_in_order(spark):
    at = lambda minute, day=1: dt.datetime(2024, 12, day, 23, 0) + dt.timedelta(minutes=minute)
    rows = [
        ("all", at(50), "/product/4"), ("all", at(70), "/cart?add=4"), ("all", at(95), "/checkout"),
        ("tie", at(5), "/checkout?now"), ("tie", at(5), "/cart"), ("tie", at(5), "/product/1"),
        ("backwards", at(1), "/checkout"), ("backwards", at(2), "/cart"), ("backwards", at(3), "/product/1"),
        ("backwards", at(61), "/cart"), ("again", at(1), "/product/2"), ("again", at(2), "/checkout"), ("again", at(3), "/cart"),
    ]
    requests = spark.createDataFrame(rows[::-1] + rows[:4], "host string, ts timestamp_ntz, path string")
    found = {tuple(r) for r in visits.funnel_by_day(requests).collect()}
    assert found == {(dt.date(2024, 12, 1), 4, 4, 3, 2), (dt.date(2024, 12, 2), 1, 0, 0, 0)}


def test_pages_that_are_no_step_count_as_visits_only(spark):
    at = lambda minute: dt.datetime(2024, 12, 1, 10, minute)
    rows = [("a", at(1), "/search"), ("a", at(2), None), ("b", at(1), "/help"), ("b", at(2), "/product/1"), ("b", at(35), "/cart"),
            (None, at(1), "/product/1"), (None, None, "/product/1"), (None, None, "/cart")]
    requests = spark.createDataFrame(rows, "host string, ts timestamp_ntz, path string")
    found = {tuple(r) for r in visits.funnel_by_day(requests, gap_minutes=33).collect()}
    assert found == {(dt.date(2024, 12, 1), 3, 2, 1, 0), (None, 1, 1, 1, 0)}
