"""Sessions, visitor estimates and failures near errors."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators.sessions import gap_sessions
from millrace.plans import visits
from tests.oracle import assert_same

CASES = [(visits.web_sessions, visits.WEB_SESSIONS_SQL), (visits.failures_near_errors, visits.FAILURES_NEAR_ERRORS_SQL)]
NOON = dt.datetime(2024, 12, 1, 12)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def test_sessions_run_over_the_ends_of_hours(spark):
    minutes = [0, 30, 59, 60, 89, 120, 151, 151, 600, 630, 661]
    rows = [("crawler", NOON + dt.timedelta(minutes=m), 1) for m in minutes] + [("other", NOON, 1), ("other", None, 1)]
    events = spark.createDataFrame(rows, "host string, ts timestamp_ntz, n int")
    found = gap_sessions(events, "host", "ts", 30 * 60, {"n": F.sum}).collect()
    at = lambda t: t and int((t - NOON).total_seconds() // 60)
    assert Counter((r.host, at(r.session_start), at(r.session_end), r.n) for r in found) == Counter([
        ("crawler", 0, 89, 5), ("crawler", 120, 120, 1), ("crawler", 151, 151, 2), ("crawler", 600, 630, 2),
        ("crawler", 661, 661, 1), ("other", 0, 0, 1), ("other", None, None, 1),
    ])


def test_sessions_of_any_gap_match_a_walk_through_the_events(spark):
    rng = random.Random(7)
    start = dt.datetime(1969, 12, 31, 23, 59, 50)
    for gap in (0, 1, 2, 10):
        rows = [(rng.choice(["a", "b", None]), start + dt.timedelta(milliseconds=250 * rng.randrange(4 * 60))) for _ in range(60)]
        expected = Counter()
        for host in {h for h, _ in rows}:
            visit = []
            for t in sorted(t for h, t in rows if h == host):
                if visit and (t - visit[-1]).total_seconds() > gap:
                    expected[host, visit[0], visit[-1], len(visit)] += 1
                    visit = []
                visit.append(t)
            expected[host, visit[0], visit[-1], len(visit)] += 1
        events = spark.createDataFrame([(*r, 1) for r in rows + [(None, None)] * 2], "host string, ts timestamp_ntz, n int")
        found = Counter(tuple(r) for r in gap_sessions(events, "host", "ts", gap, {"n": F.sum}).collect())
        assert found == expected + Counter([(None, None, None, 2)])


def test_sessions_move_events_once_and_their_pieces_once(spark):
    events = spark.createDataFrame([("a", NOON, 1)], "host string, ts timestamp_ntz, n int")
    plan = gap_sessions(events, "host", "ts", 30 * 60, {"n": F.sum})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_estimates_hold_their_bound_in_any_order_and_days_add_up(spark, tmp_path):
    rng = random.Random(4)
    rows = [(f"h{rng.randrange(4000)}", NOON + dt.timedelta(days=rng.randrange(10))) for _ in range(30_000)]
    exact = {("day", d): len({h for h, t in rows if t.date() == d}) for d in {t.date() for _, t in rows}}
    monday = lambda d: d - dt.timedelta(days=d.weekday())
    exact |= {("week", w): len({h for h, t in rows if monday(t.date()) == w}) for w in {monday(d) for _, d in exact}}
    results = []
    for turn, parts in enumerate((1, 5)):
        folder = str(tmp_path / f"days{turn}")
        rng.shuffle(rows)
        for half in (rows[:9000], rows[9000:]):  # later requests of the same days
            requests = spark.createDataFrame([*half, ("x", None)], "host string, ts timestamp_ntz")
            visits.summarize_days(requests.repartition(parts), folder)
        results.append({(r.period, r.period_start): (r.n_requests, r.n_visitors)
                        for r in visits.estimate_visitors(spark.read.parquet(folder)).collect()})
    assert results[0] == results[1] and results[0].keys() == exact.keys()
    assert all(abs(results[0][k][1] - n) <= 0.05 * n for k, n in exact.items())
    assert sum(n for (period, _), (n, _) in results[0].items() if period == "day") == len(rows)
    assert sum(n for (period, _), (n, _) in results[0].items() if period == "week") == len(rows)


def test_errors_on_the_edge_of_the_gap(spark):
    second = lambda s: NOON + dt.timedelta(seconds=s)
    failures = spark.createDataFrame([(1, second(0)), (2, second(0)), (3, second(500)), (4, None)], "id int, ts timestamp_ntz")
    errors = spark.createDataFrame(
        [(second(-60), "b"), (second(60), "a"), (second(60), "a"), (second(61), "c"), (second(-61), "c"), (None, "d")],
        "log_ts timestamp_ntz, node string",
    )
    near = visits.near_errors(failures, errors)
    rows = {r.id: (r.n_errors, r.n_nodes, r.nearest_seconds, r.nearest_node) for r in near.collect()}
    assert rows == {1: (3, 2, 60, "a"), 2: (3, 2, 60, "a"), 3: (0, 0, None, None), 4: (0, 0, None, None)}
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
