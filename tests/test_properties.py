"""Property tests over generated inputs: date parsing and cleaning functions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions.dates import normalize_date_text, parse_mixed_date

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _shapes(d: dt.date) -> list[str]:
    return [
        d.strftime("%Y-%m-%d"),
        f"{d.month}/{d.day}/{d.year}",
        d.strftime("%d-%m-%Y"),
        f"{d.day} {MONTHS[d.month - 1].upper()}, {d.year}",
    ]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31)), min_size=1, max_size=40))
def test_every_shape_parses_to_the_same_date(spark, dates):
    rows = [(i, s) for i, d in enumerate(dates) for s in _shapes(d)]
    df = spark.createDataFrame(rows, "i int, s string")
    got = df.select("i", parse_mixed_date("s").alias("d"), normalize_date_text("s").alias("n")).collect()
    for r in got:
        assert r.d == dates[r.i]
        assert r.n == dates[r.i].strftime("%m/%d/%Y")


def test_impossible_and_unknown_dates_stay_as_written(spark):
    # Made-up malformed birth dates for the test.
    values = ["2023-02-30", "13/01/2000", "31-04-1999", "32 Jan, 2000", "unknown", "", None, "  7 Jun, 1968  "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.n for r in df.select(normalize_date_text("s").alias("n")).collect()]
    assert got == values[:-1] + ["06/07/1968"]
