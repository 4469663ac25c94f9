"""Visitors of the web shop: their sessions, how many there are, and what failed for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sessions import gap_sessions
from ..sources.tables import read_table
from ..workspace import new_folder
from .logs import ACCESS_LOG_TABLE_SQL, SYSLOG_TABLE_SQL, parse_syslog, parsed_requests


def sessions_of(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Requests grouped into visits of one host."""
    seen = requests.select(
        "host", "ts", F.lit(1).cast("bigint").alias("n_requests"),
        F.startswith("path", F.lit("/product/")).cast("bigint").alias("n_product_views"),
        (F.substring_index("path", "?", 1) == "/checkout").alias("reached_checkout"),
    )
    merge = {"n_requests": F.sum, "n_product_views": F.sum, "reached_checkout": F.bool_or}
    return gap_sessions(seen, "host", "ts", gap_minutes * 60, merge)


def web_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """When each visit began and ended, what was viewed and whether it reached the checkout."""
    return sessions_of(parsed_requests(spark, base_dir), gap_minutes)


WEB_SESSIONS_SQL = f"""
WITH r AS (SELECT host, ts, path FROM ({ACCESS_LOG_TABLE_SQL}) WHERE parsed),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM r
      WINDOW w AS (PARTITION BY host ORDER BY ts)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM m)
SELECT host, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS n_requests,
       CAST(SUM(CAST(starts_with(path, '/product/') AS INTEGER)) AS BIGINT) AS n_product_views,
       BOOL_OR(string_split(path, '?')[1] = '/checkout') AS reached_checkout
FROM s GROUP BY host, n
"""


# ---------------------------------------------------------------- the way to the checkout

def _progress(part: str):
    """The steps reached after some requests, from each step reached before them; null if they change none.

    A piece of a visit is kept as ``reached``: the step that a visitor ends at who came to it at step 0
    (nothing yet), 1 (viewed), 2 (in the cart) or 3 (checked out).  Pieces are chained in
    order of time, so a visit needs no list of its requests.
    """
    pieces = F.sort_array(F.collect_set(part))
    start = F.array(*[F.lit(i) for i in range(4)])
    chained = F.aggregate(pieces, start, lambda so_far, piece: F.transform(so_far, lambda step: F.get(piece["reached"], step)))
    first = F.get(pieces, F.lit(0))
    return F.when(first.isNotNull(), F.struct(first["at"].alias("at"), first["step"].alias("step"), chained.alias("reached")))


def funnel_by_day(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits by the day they start on, and how many got to a product, then the cart, then the checkout.

    ``requests`` has ``host``, ``ts`` and ``path``.  A step counts if its request is not before that
    of the step it follows; others may lie between.
    """
    page = F.substring_index("path", "?", 1)
    step = F.when(F.startswith("path", F.lit("/product/")), 1).when(page == "/cart", 2).when(page == "/checkout", 3).otherwise(0)
    # The request of step n takes visitors there who are at step n - 1; others stay where they are.
    reached = F.array(*[F.when(F.col("step") == i + 1, i + 1).otherwise(i) for i in range(4)])
    progress = F.when(F.col("step") > 0, F.struct(F.col("ts").alias("at"), "step", reached.alias("reached")))
    seen = requests.select("host", "ts", step.alias("step")).select("host", "ts", progress.alias("progress"))
    visits = gap_sessions(seen, "host", "ts", gap_minutes * 60, {"progress": _progress})
    last = F.col("progress.reached")[0]
    return visits.groupBy(F.to_date("session_start").alias("visit_date")).agg(
        F.count("*").alias("n_visits"),
        *[F.count_if(last >= i + 1).alias(name) for i, name in enumerate(["n_viewed", "n_carted", "n_checked_out"])],
    )


def checkout_funnel(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How far each day's visits get on their way to the checkout."""
    return funnel_by_day(parsed_requests(spark, base_dir), gap_minutes)


CHECKOUT_FUNNEL_SQL = f"""
WITH r AS (SELECT host, ts, string_split(path, '?')[1] AS page FROM ({ACCESS_LOG_TABLE_SQL}) WHERE parsed),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM r
      WINDOW w AS (PARTITION BY host ORDER BY ts)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY host ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM m),
v AS (SELECT *, MIN(ts) FILTER (starts_with(page, '/product/')) OVER (PARTITION BY host, n) AS viewed FROM s),
c AS (SELECT *, MIN(ts) FILTER (page = '/cart' AND ts >= viewed) OVER (PARTITION BY host, n) AS carted FROM v),
d AS (SELECT CAST(MIN(ts) AS DATE) AS visit_date, MIN(viewed) AS viewed, MIN(carted) AS carted,
             MIN(ts) FILTER (page = '/checkout' AND ts >= carted) AS bought FROM c GROUP BY host, n)
SELECT visit_date, COUNT(*) AS n_visits, COUNT(viewed) AS n_viewed, COUNT(carted) AS n_carted,
       COUNT(bought) AS n_checked_out FROM d GROUP BY 1
"""


# ---------------------------------------------------------------- distinct visitors

def summarize_days(requests: DataFrame, folder: str) -> None:
    """Add a summary of each day's visitors to a folder: a sketch of the hosts and the number of requests.

    Later requests of a day add another summary; nothing is read again.
    """
    days = requests.where("ts IS NOT NULL").groupBy(F.col("ts").cast("date").alias("day"))
    days.agg(F.count("*").alias("n_requests"), F.hll_sketch_agg("host", F.lit(14)).alias("visitors")).write.mode(
        "append"
    ).parquet(folder)


def estimate_visitors(summaries: DataFrame) -> DataFrame:
    """Visitors per day and per week, from the summaries of days alone.

    Sketches of 2^14 registers have a standard error of 0.8 percent.
    """
    starts = {"day": F.col("day"), "week": F.date_sub("day", F.weekday("day"))}
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), s.alias("period_start")) for p, s in starts.items()]))
    # Each sketch is merged twice: only estimates of merged sketches don't depend on the order of rows.
    merged = F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("n_visitors")
    twice = summaries.select(each.alias("p"), "n_requests", "visitors", F.explode(F.array(F.lit(1), F.lit(0))).alias("counted"))
    return twice.groupBy("p.period", "p.period_start").agg(
        F.sum(F.col("n_requests") * F.col("counted")).alias("n_requests"), merged
    )


def visitor_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct visitors per day and week; the weeks come from saved daily summaries."""
    folder = new_folder(spark, "visitors_by_day")
    summarize_days(parsed_requests(spark, base_dir), folder)
    return estimate_visitors(spark.read.parquet(folder))


# ---------------------------------------------------------------- failures

def near_errors(failures: DataFrame, errors: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Each failure with the errors at most ``gap_seconds`` before or after it.

    ``failures`` has ``ts``; ``errors`` has ``log_ts`` and ``node``.  Errors are first counted by second and
    node, and failures reduced to the seconds in which any occurred, so an outage with very many of
    both joins a few rows for each second.  Times are dealt into slots as long as the
    gap, and a second meets only the errors of its slot and the two beside it.
    """
    second = lambda c: F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c))
    slot = lambda c: F.floor(F.col(c) / max(gap_seconds, 1))
    at = failures.select("ts").distinct().withColumn("at", second("ts"))
    counted = errors.where("log_ts IS NOT NULL").groupBy(second("log_ts").alias("error_at"), "node").agg(F.count("*").alias("n"))
    reach = F.explode(F.sequence(slot("error_at") - 1, slot("error_at") + 1)).alias("slot")
    apart = F.abs(F.col("at") - F.col("error_at"))
    nodes = (
        at.withColumn("slot", slot("at")).join(counted.select("*", reach), "slot").where(apart <= gap_seconds)
        .groupBy("ts", "node").agg(F.sum("n").alias("n"), F.min(apart).alias("apart"))
    )
    found = nodes.groupBy("ts").agg(
        F.sum("n").alias("n_errors"), F.count("*").alias("n_nodes"), F.min(F.struct("apart", "node")).alias("nearest")
    )
    none = F.lit(0).cast("bigint")
    return failures.join(found, "ts", "left").select(
        *[F.col(c) for c in failures.columns],
        F.coalesce("n_errors", none).alias("n_errors"), F.coalesce("n_nodes", none).alias("n_nodes"),
        F.col("nearest.apart").cast("int").alias("nearest_seconds"), F.col("nearest.node").alias("nearest_node"),
    )


def failures_near_errors(spark: SparkSession, base_dir: str, gap_seconds: int = 60) -> DataFrame:
    """For each failed web request, the system-log errors around it, on any node."""
    failed = parsed_requests(spark, base_dir).where("status >= 500").select("file_name", "line_no", "ts", "status")
    errors = parse_syslog(read_table(spark, base_dir, "sys_log")).where(F.lower("message").contains("error"))
    return near_errors(failed, errors, gap_seconds)


FAILURES_NEAR_ERRORS_SQL = f"""
WITH f AS (SELECT file_name, line_no, ts, status FROM ({ACCESS_LOG_TABLE_SQL}) WHERE parsed AND status >= 500),
e AS (SELECT node, TRY_CAST(year || '-' || month || '-' || day || ' ' || log_time AS TIMESTAMP) AS at
      FROM ({SYSLOG_TABLE_SQL}) WHERE lower(message) LIKE '%error%'),
p AS (SELECT f.*, e.node, abs(epoch(f.ts) - epoch(e.at)) AS apart
      FROM f LEFT JOIN e ON e.at BETWEEN f.ts - INTERVAL 60 SECOND AND f.ts + INTERVAL 60 SECOND)
SELECT file_name, line_no, ts, status, COUNT(node) AS n_errors, COUNT(DISTINCT node) AS n_nodes,
       CAST(MIN(apart) AS INTEGER) AS nearest_seconds, arg_min(node, (apart, node)) AS nearest_node
FROM p GROUP BY ALL
"""
