"""Log and ad jobs against their DuckDB statements, plus a brute-force quake check."""

import csv
import datetime as dt
import io
import os

import pandas as pd
import pytest

from millrace.plans import ads, logs
from tests.oracle import assert_same

CASES = [
    (logs.access_log_table, logs.ACCESS_LOG_TABLE_SQL),
    (logs.syslog_table, logs.SYSLOG_TABLE_SQL),
    (logs.log_event_counts, logs.LOG_EVENT_COUNTS_SQL),
    (logs.time_slice_scan, logs.TIME_SLICE_SCAN_SQL),
    (ads.ad_log_partition, ads.AD_LOG_PARTITION_SQL),
    (ads.ad_cost_by_domain, ads.AD_COST_BY_DOMAIN_SQL),
    (ads.ad_log_cleanse, ads.AD_LOG_CLEANSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def _expected_quakes(base_dir, as_of, threshold):
    ev = pd.read_parquet(os.path.join(base_dir, "agent_events.parquet"))
    ev = ev[ev.source == "quakes"].drop_duplicates("event_id")
    end = dt.datetime.fromisoformat(as_of)
    rows = []
    for body in ev.body:
        f = next(csv.reader(io.StringIO(body)))
        if len(f) < 14 or not f[4].strip():
            continue
        t = dt.datetime.strptime(f[0], "%Y-%m-%dT%H:%M:%S.%fZ")
        if end - dt.timedelta(hours=1) <= t < end:
            rows.append((f[11], t, float(f[4]), f[13]))
    if not rows:
        return []
    m = max(r[2] for r in rows)
    return sorted(r for r in rows if m >= threshold and r[2] >= m)


@pytest.mark.parametrize("as_of,threshold", [("2024-12-03 16:00:00", 1.0), ("2024-12-02 09:00:00", 0.0)])
def test_threshold_extract_against_sql(spark, odd_dir, as_of, threshold):
    sql = logs.THRESHOLD_EXTRACT_SQL.replace("2024-12-07 12:00:00", as_of).replace(">= 4.0", f">= {threshold}")
    assert_same(logs.threshold_extract(spark, odd_dir, as_of, threshold), odd_dir, sql)


@pytest.mark.parametrize("as_of,threshold", [("2024-12-07 12:00:00", 4.0), ("2024-12-03 16:00:00", 1.0),
                                             ("2024-12-05 10:00:00", 0.0)])
def test_threshold_extract_brute_force(spark, small_dir, as_of, threshold):
    got = sorted(tuple(r) for r in logs.threshold_extract(spark, small_dir, as_of, threshold).collect())
    assert got == _expected_quakes(small_dir, as_of, threshold)


@pytest.mark.parametrize("job,sql", [(logs.gated_log_etl, logs.GATED_LOG_ETL_SQL),
                                     (logs.fanout_export, logs.FANOUT_EXPORT_SQL)],
                         ids=["gated_log_etl", "fanout_export"])
def test_database_jobs(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_gate_closed_gives_nothing(spark, small_dir):
    assert logs.gated_log_etl(spark, small_dir, minimum=10**9).count() == 0


@pytest.mark.parametrize("job,sql", [(logs.hourly_status_classes, logs.HOURLY_STATUS_CLASSES_SQL),
                                     (logs.syslog_error_bursts, logs.SYSLOG_ERROR_BURSTS_SQL)],
                         ids=["hourly_status_classes", "syslog_error_bursts"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_summaries(spark, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ad_keyword_spend(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    assert_same(ads.ad_keyword_spend(spark, base), base, ads.AD_KEYWORD_SPEND_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_crawler_share_by_day(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    assert_same(logs.crawler_share_by_day(spark, base), base, logs.CRAWLER_SHARE_BY_DAY_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_paths_by_status(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    assert_same(logs.top_paths_by_status(spark, base), base, logs.TOP_PATHS_BY_STATUS_SQL)
