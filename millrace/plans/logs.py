"""Log ETL: typed tables from web access logs and system logs, per-day event
counts, hourly time slices, and the quake threshold extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.logs import access_log_fields, process_name, syslog_fields
from ..functions.records import iso_utc_time, quake_struct
from ..sources.files import land, round_trip
from ..sources.tables import read_table, spread
from ..workspace import hadoop_fs, new_folder, write_marker

ACCESS_COLUMNS = [
    "file_name", "line_no", "parsed", "host", "ts", "method", "path", "protocol",
    "status", "size", "referer", "agent",
]

SYSLOG_COLUMNS = [
    "file_name", "line_no", "year", "month", "day", "log_time", "node", "process", "message",
]


def parse_access_log(web_log: DataFrame) -> DataFrame:
    """One typed row per access-log line; ``parsed`` tells whether it matched."""
    return access_log_fields(spread(web_log), "line", keep=["file_name", "line_no"])


def parsed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The access-log lines that parse, as typed requests."""
    parsed = parse_access_log(read_table(spark, base_dir, "web_log"))
    return parsed.where("parsed")


def access_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web access log lines parsed into a typed request table, written and read back."""
    parsed = parse_access_log(read_table(spark, base_dir, "web_log"))
    return round_trip(spark, parsed, "access_log")


# DuckDB: the access-log parse, one row per web_log row.
ACCESS_LOG_TABLE_SQL = r"""
WITH m AS (
  SELECT file_name, line_no,
    COALESCE(regexp_full_match(line, '(\S+) (\S+) (\S+) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)( "([^"]*)" "([^"]*)")?'), false) AS ok,
    regexp_extract(line, '^(\S+) (\S+) (\S+) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)( "([^"]*)" "([^"]*)")?$',
      ['host','ident','usr','dd','mon','yy','hh','mi','ss','off','method','path','protocol','status','size','tail','referer','agent']) AS g
  FROM web_log)
SELECT file_name, line_no, ok AS parsed,
  CASE WHEN ok THEN g.host END AS host,
  CASE WHEN ok THEN try(make_timestamp(TRY_CAST(g.yy AS BIGINT),
      list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(g.mon)),
      TRY_CAST(g.dd AS BIGINT), TRY_CAST(g.hh AS BIGINT), TRY_CAST(g.mi AS BIGINT), TRY_CAST(g.ss AS DOUBLE)))
    - to_minutes(CAST((CASE WHEN substr(g.off, 1, 1) = '-' THEN -1 ELSE 1 END)
        * (TRY_CAST(substr(g.off, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(g.off, 4, 2) AS INTEGER)) AS BIGINT)) END AS ts,
  CASE WHEN ok THEN g.method END AS method,
  CASE WHEN ok THEN g.path END AS path,
  CASE WHEN ok THEN g.protocol END AS protocol,
  CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
  CASE WHEN ok AND g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS size,
  CASE WHEN ok AND g.tail <> '' THEN g.referer END AS referer,
  CASE WHEN ok AND g.tail <> '' THEN g.agent END AS agent
FROM m
"""


def parse_syslog(sys_log: DataFrame, year: int = 2024) -> DataFrame:
    """System log lines that match the layout, with typed parts."""
    parsed = syslog_fields(spread(sys_log), year, "line", keep=["file_name", "line_no"])
    return parsed.where("parsed").drop("parsed")


def syslog_table(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """System log lines parsed and written as a table partitioned by year and month."""
    parsed = parse_syslog(read_table(spark, base_dir, "sys_log"), year).select(*SYSLOG_COLUMNS)
    return round_trip(spark, parsed, "syslog", partition_by=["year", "month"])


SYSLOG_TABLE_SQL = r"""
WITH m AS (
  SELECT file_name, line_no,
    regexp_extract(line, '^([A-Za-z]{3}) {1,2}([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+) ([^: ]+): (.*)$',
      ['mon','dd','hh','mi','ss','node','process','message']) AS g,
    regexp_full_match(line, '([A-Za-z]{3}) {1,2}([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+) ([^: ]+): (.*)') AS ok
  FROM sys_log),
p AS (SELECT *, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(g.mon)) AS mo
      FROM m WHERE ok)
SELECT file_name, line_no, 2024 AS year, CAST(mo AS INTEGER) AS month, TRY_CAST(g.dd AS INTEGER) AS day,
       g.hh || ':' || g.mi || ':' || g.ss AS log_time, g.node, g.process, g.message
FROM p WHERE mo IS NOT NULL
"""


def log_event_counts(
    spark: SparkSession, base_dir: str, year: int = 2024, table: str = "log_event_counts"
) -> DataFrame:
    """Parsed system-log events counted per day and process, stored as a catalog table.

    The table is registered with its data in a fresh folder under the shared
    root, so dropping it never deletes another run's data.
    """
    parsed = parse_syslog(read_table(spark, base_dir, "sys_log"), year)
    counts = parsed.groupBy("year", "month", "day", process_name("process").alias("event")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    folder = new_folder(spark, table)
    counts.write.mode("overwrite").format("parquet").option("path", folder).saveAsTable(table)
    return spark.table(table).select("year", "month", "day", "event", "n")


LOG_EVENT_COUNTS_SQL = f"""
WITH p AS ({SYSLOG_TABLE_SQL})
SELECT year, month, day, regexp_replace(process, '\\[[0-9]*\\]$', '') AS event, CAST(COUNT(*) AS BIGINT) AS n
FROM p GROUP BY 1, 2, 3, 4
"""


def write_hourly_slices(requests: DataFrame, folder: str) -> list[str]:
    """Write requests into one folder per UTC hour and mark every folder ready.

    Returns the hour labels written.  A late line lands in the folder of its
    own earlier hour; a request without a real time lands in the null-hour
    folder, which no time range selects.  Markers are written only after the
    data is committed.
    """
    spark = requests.sparkSession
    sliced = requests.withColumn("hour", F.date_format("ts", "yyyy-MM-dd-HH"))
    land(sliced, folder, partition_by=["hour"])
    fs, root = hadoop_fs(spark, folder)
    hours = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("hour="):
            write_marker(spark, status.getPath().toString())
            hours.append(name[len("hour="):])
    return sorted(hours)


def read_ready_slices(
    spark: SparkSession, folder: str, schema, start: str, end: str
) -> DataFrame:
    """Rows with start <= ts < end from the hour folders that carry a ready marker."""
    fs, root = hadoop_fs(spark, folder)
    jvm = spark.sparkContext._jvm
    lo = start[:13].replace(" ", "-").replace("T", "-")
    hi = end[:13].replace(" ", "-").replace("T", "-")
    paths = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("hour=")):
            continue
        hour = name[len("hour="):]
        ready = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if ready and lo <= hour <= hi:
            paths.append(status.getPath().toString())
    if not paths:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    ts = F.col("ts")
    return df.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def time_slice_scan(
    spark: SparkSession, base_dir: str,
    start: str = "2024-12-03 00:00:00", end: str = "2024-12-03 06:00:00",
) -> DataFrame:
    """Parsed requests landed in hourly folders; the ready hours in [start, end) read back."""
    requests = parsed_requests(spark, base_dir).select("file_name", "line_no", "ts", "host", "path", "status")
    folder = new_folder(spark, "request_hours")
    write_hourly_slices(requests, folder)
    columns = list(requests.columns)
    schema = StructType(list(requests.schema.fields) + [StructField("hour", StringType())])
    return read_ready_slices(spark, folder, schema, start, end).select(*columns)


TIME_SLICE_SCAN_SQL = f"""
WITH a AS ({ACCESS_LOG_TABLE_SQL})
SELECT file_name, line_no, ts, host, path, status FROM a
WHERE parsed AND ts >= TIMESTAMP '2024-12-03 00:00:00' AND ts < TIMESTAMP '2024-12-03 06:00:00'
"""


def quakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quake feed events (each event id once) with a magnitude, parsed from CSV bodies."""
    events = read_table(spark, base_dir, "agent_events").where(F.col("source") == "quakes")
    q = events.dropDuplicates(["event_id"]).select(quake_struct("body").alias("q"))
    return q.select(
        F.col("q.id").alias("quake_id"),
        iso_utc_time(F.col("q.time")).alias("quake_time"),
        F.trim(F.col("q.mag")).try_cast("double").alias("mag"),
        F.col("q.place").alias("place"),
    ).where(F.col("mag").isNotNull())


def threshold_extract(
    spark: SparkSession, base_dir: str, as_of: str = "2024-12-07 12:00:00", threshold: float = 4.0
) -> DataFrame:
    """The last hour's quakes at the hour's largest magnitude, if it reaches the threshold.

    The largest magnitude is a one-row aggregate; it is broadcast and joined on
    ``mag >= m`` so the extract is a single lazy plan.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr("INTERVAL 1 HOUR")
    hour = quakes(spark, base_dir).where((F.col("quake_time") >= start) & (F.col("quake_time") < end))
    peak = hour.agg(F.max("mag").alias("_m")).where(F.col("_m") >= F.lit(threshold))
    return hour.join(F.broadcast(peak), F.col("mag") >= F.col("_m")).select(
        "quake_id", "quake_time", "mag", "place"
    )


THRESHOLD_EXTRACT_SQL = r"""
WITH e AS (SELECT DISTINCT ON (event_id) event_id, body FROM agent_events WHERE source = 'quakes'),
f AS (SELECT regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS x FROM e),
q AS (SELECT x[12] AS quake_id, TRY_CAST(replace(replace(x[1], 'T', ' '), 'Z', '') AS TIMESTAMP) AS quake_time,
             TRY_CAST(trim(x[5]) AS DOUBLE) AS mag,
             CASE WHEN x[14] LIKE '"%"' THEN replace(substr(x[14], 2, length(x[14]) - 2), '""', '"') ELSE x[14] END AS place
      FROM f),
h AS (SELECT * FROM q WHERE mag IS NOT NULL AND quake_time >= TIMESTAMP '2024-12-07 12:00:00' - INTERVAL 1 HOUR
        AND quake_time < TIMESTAMP '2024-12-07 12:00:00')
SELECT quake_id, quake_time, mag, place FROM h
WHERE (SELECT MAX(mag) FROM h) >= 4.0 AND mag >= (SELECT MAX(mag) FROM h)
"""


# ---------------------------------------------------------------- log exports

SYSLOG_EVENT_COLUMNS = ["file_name", "line_no", "log_ts", "node", "process", "message"]


def gated_log_etl(
    spark: SparkSession, base_dir: str, minimum: int = 1, year: int = 2024,
    url: str | None = None, database: str = "logs", table: str = "syslog_events",
) -> DataFrame:
    """If the system log holds at least ``minimum`` records: parse it, pass it
    through a database table into a warehouse table, and split it by node.

    The gate counts at most ``minimum`` rows (a limit, not a full count).
    Returns the warehouse table, or no rows when the gate is closed.
    """
    from ..sources import jdbc
    from .storage import land_in_catalog

    sys_log = read_table(spark, base_dir, "sys_log")
    parsed = parse_syslog(sys_log, year).select(*SYSLOG_EVENT_COLUMNS)
    if sys_log.limit(minimum).count() < minimum:
        return spark.createDataFrame([], parsed.schema)
    url = url or jdbc.fresh_database_url(spark, "logs")
    jdbc.insert(parsed, url, "SYSLOG_EVENTS", partitions=8, replace=True)
    imported = jdbc.read(spark, url, "SYSLOG_EVENTS", "line_no", 4).select(*SYSLOG_EVENT_COLUMNS)
    warehouse = land_in_catalog(spark, imported, database, table, "overwrite")
    land(warehouse, new_folder(spark, "syslog_by_node"), partition_by=["node"])
    return warehouse


GATED_LOG_ETL_SQL = f"""
WITH p AS ({SYSLOG_TABLE_SQL})
SELECT file_name, line_no,
  make_timestamp(2024, month, day, CAST(substr(log_time, 1, 2) AS BIGINT), CAST(substr(log_time, 4, 2) AS BIGINT),
                 CAST(substr(log_time, 7, 2) AS DOUBLE)) AS log_ts,
  node, process, message
FROM p
"""

# Routes of the web-log fan-out and the SQL LIKE pattern (case-sensitive) each host must match.
WEB_ROUTES = {"crawler": "%spider%", "private": "10.%", "isp": "%.example.net"}


def fanout_export(
    spark: SparkSession, base_dir: str, routes: dict | None = None, url: str | None = None,
    parallel: int = 3,
) -> DataFrame:
    """Parsed web requests split by host pattern, each route exported to its own table.

    The parsed rows are cached once and the route exports run as concurrent
    Spark jobs.  A request matching several patterns goes to each of them.  Each
    run replaces what the tables held.
    """
    from concurrent.futures import ThreadPoolExecutor

    from ..sources import jdbc

    routes = routes or WEB_ROUTES
    url = url or jdbc.fresh_database_url(spark, "routes")
    requests = parsed_requests(spark, base_dir).select("file_name", "line_no", "host", "ts", "status")
    requests = requests.persist()
    try:
        def export(item):
            name, pattern = item
            matching = requests.where(F.col("host").like(pattern))
            jdbc.insert(matching, url, f"ROUTE_{name.upper()}", partitions=4, replace=True)
            return name

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            names = list(pool.map(export, sorted(routes.items())))
    finally:
        requests.unpersist()
    parts = [
        jdbc.read_table(spark, url, f"ROUTE_{n.upper()}").select(
            F.lit(n).alias("route"), "file_name", "line_no", "host", "ts", "status"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FANOUT_EXPORT_SQL = f"""
WITH a AS ({ACCESS_LOG_TABLE_SQL})
SELECT 'crawler' AS route, file_name, line_no, host, ts, status FROM a WHERE parsed AND host LIKE '%spider%'
UNION ALL SELECT 'private', file_name, line_no, host, ts, status FROM a WHERE parsed AND host LIKE '10.%'
UNION ALL SELECT 'isp', file_name, line_no, host, ts, status FROM a WHERE parsed AND host LIKE '%.example.net'
"""


def route_by_pattern(spark: SparkSession, base_dir: str, routes: dict | None = None) -> DataFrame:
    """Parsed web requests written to one output per route whose host pattern matches.

    A row may match several routes or none; the matching route names are
    exploded and the result is written once, partitioned by route.
    """
    routes = routes or WEB_ROUTES
    req = parsed_requests(spark, base_dir).select("file_name", "line_no", "host", "status")
    matched = F.filter(
        F.array(*[F.when(F.col("host").like(p), F.lit(n)) for n, p in sorted(routes.items())]),
        lambda x: x.isNotNull(),
    )
    routed = req.select(F.explode(matched).alias("route"), "file_name", "line_no", "host", "status")
    return round_trip(spark, routed, "routed_requests", partition_by=["route"])


ROUTE_BY_PATTERN_SQL = f"""
WITH a AS ({ACCESS_LOG_TABLE_SQL})
SELECT 'crawler' AS route, file_name, line_no, host, status FROM a WHERE parsed AND host LIKE '%spider%'
UNION ALL SELECT 'private', file_name, line_no, host, status FROM a WHERE parsed AND host LIKE '10.%'
UNION ALL SELECT 'isp', file_name, line_no, host, status FROM a WHERE parsed AND host LIKE '%.example.net'
"""


# ---------------------------------------------------------------- log summaries

def hourly_status_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per host and UTC hour, split by status class (2xx to 5xx).

    A partial aggregate runs before the shuffle, so the crawler host that
    makes a large share of requests is collapsed inside each map task.
    """
    req = parsed_requests(spark, base_dir).where(F.col("ts").isNotNull())
    cls = (F.col("status") / 100).cast("int")
    return req.groupBy("host", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(F.when(cls == c, 1)).alias(f"s{c}xx") for c in (2, 3, 4, 5)],
    )


HOURLY_STATUS_CLASSES_SQL = f"""
WITH a AS ({ACCESS_LOG_TABLE_SQL})
SELECT host, date_trunc('hour', ts) AS hour, COUNT(*) AS requests,
  COUNT(CASE WHEN status // 100 = 2 THEN 1 END) AS s2xx, COUNT(CASE WHEN status // 100 = 3 THEN 1 END) AS s3xx,
  COUNT(CASE WHEN status // 100 = 4 THEN 1 END) AS s4xx, COUNT(CASE WHEN status // 100 = 5 THEN 1 END) AS s5xx
FROM a WHERE parsed AND ts IS NOT NULL GROUP BY 1, 2
"""


def syslog_error_bursts(
    spark: SparkSession, base_dir: str, minutes: int = 10, threshold: int = 3, year: int = 2024
) -> DataFrame:
    """Per node, the fixed time windows in which at least ``threshold`` error messages were logged.

    A message counts as an error when it mentions 'error' in any case.
    """
    parsed = parse_syslog(read_table(spark, base_dir, "sys_log"), year).where(F.col("log_ts").isNotNull())
    errors = parsed.where(F.lower("message").contains("error"))
    w = F.window("log_ts", f"{minutes} minutes")
    bursts = errors.groupBy("node", w.alias("w")).agg(F.count(F.lit(1)).alias("n_errors"))
    return bursts.where(F.col("n_errors") >= threshold).select(
        "node", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_errors"
    )


SYSLOG_ERROR_BURSTS_SQL = f"""
WITH p AS ({GATED_LOG_ETL_SQL}),
e AS (SELECT node, time_bucket(INTERVAL 10 MINUTE, log_ts) AS window_start FROM p WHERE contains(lower(message), 'error'))
SELECT node, window_start, window_start + INTERVAL 10 MINUTE AS window_end, COUNT(*) AS n_errors
FROM e GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""


def crawler_share_by_day(spark: SparkSession, base_dir: str, pattern: str = "%spider%") -> DataFrame:
    """Per UTC day: requests, requests from crawler hosts (LIKE pattern) and their share.

    Both counts come from one partial aggregate per day, so the crawler that
    makes a large share of requests is counted inside each map task.
    """
    req = parsed_requests(spark, base_dir).where(F.col("ts").isNotNull())
    crawler = F.col("host").like(pattern)
    per_day = req.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(crawler, 1)).alias("crawler_requests")
    )
    return per_day.withColumn("crawler_share", F.col("crawler_requests") / F.col("requests"))


CRAWLER_SHARE_BY_DAY_SQL = f"""
WITH a AS ({ACCESS_LOG_TABLE_SQL})
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS requests, COUNT(CASE WHEN host LIKE '%spider%' THEN 1 END) AS crawler_requests,
       COUNT(CASE WHEN host LIKE '%spider%' THEN 1 END) / COUNT(*) AS crawler_share
FROM a WHERE parsed AND ts IS NOT NULL GROUP BY 1
"""


def top_paths_by_status(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per UTC day, the k most requested paths among error responses (4xx and 5xx).

    Requests are counted per (day, path) with a partial aggregate; the top k
    per day are then kept with a group limit before the shuffle.  Ties go to
    the smaller path in binary order.
    """
    from ..operators.ranking import top_per_group

    req = parsed_requests(spark, base_dir).where(F.col("ts").isNotNull() & (F.col("status") >= 400))
    counts = req.groupBy(F.to_date("ts").alias("day"), "path").agg(F.count(F.lit(1)).alias("n"))
    top = top_per_group(counts, ["day"], [F.col("n").desc(), F.col("path").asc()], k)
    return top.select("day", "position", "path", "n")


TOP_PATHS_BY_STATUS_SQL = f"""
WITH a AS ({ACCESS_LOG_TABLE_SQL}),
c AS (SELECT CAST(ts AS DATE) AS day, path, COUNT(*) AS n FROM a WHERE parsed AND ts IS NOT NULL AND status >= 400
      GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, path) AS INTEGER) AS position FROM c)
SELECT day, position, path, n FROM r WHERE position <= 5
"""
