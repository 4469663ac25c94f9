"""Log line parsers: web access logs and syslog-style system logs.

A line is parsed only if it fully matches its layout; otherwise every parsed
field is null.  Each line is matched once: one ``regexp_replace`` rewrites a
matching line into its capture groups joined by a separator, and the groups
are taken from the split result in a separate projection, so the regular
expression is not re-run per field.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dates import month_number, ntz_from_parts, utc_from_offset

# host ident user [dd/MMM/yyyy:HH:mm:ss Z] "METHOD path protocol" status size
# optionally followed by "referer" "agent".
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) '
    r'([+-][0-9]{4})\] "(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)( "([^"]*)" "([^"]*)")?$'
)
ACCESS_LOG_GROUPS = 18

# MMM d HH:mm:ss node process: message  (day space-padded to two characters)
SYSLOG_PATTERN = r"^([A-Za-z]{3}) {1,2}([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+) ([^: ]+): (.*)$"
SYSLOG_GROUPS = 8

_GROUP_SEP = "\u0001"
_OK, _PARTS, _GROUPS = "_mr_ok", "_mr_parts", "_mr_groups"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_regex_groups(df: DataFrame, text: str, pattern: str, n: int) -> DataFrame:
    """Add ``_mr_ok`` (full match) and ``_mr_groups`` (the n capture groups).

    The groups come from one ``regexp_replace`` per row.  Should a group hold
    the separator character itself, that row falls back to one
    ``regexp_extract`` per group, so the result is always exact.  The
    projections are kept apart, so Spark does not inline the expensive
    expression into every use of a field.
    """
    template = _GROUP_SEP.join(f"${i}" for i in range(1, n + 1))
    t = F.col(text)
    staged = df.withColumn(_OK, F.coalesce(t.rlike(pattern), F.lit(False))).withColumn(
        _PARTS, F.when(F.col(_OK), F.split(F.regexp_replace(t, pattern, template), _GROUP_SEP, -1))
    )
    exact = F.array(*[F.regexp_extract(t, pattern, i) for i in range(1, n + 1)])
    grouped = staged.withColumn(
        _GROUPS, F.when(F.size(_PARTS) == n, F.col(_PARTS)).when(F.col(_OK), exact)
    ).drop(_PARTS)
    # Lines seen and lines parsed are published as named metrics.  The
    # observation also keeps later filters on parsed fields above this point,
    # so they test the computed fields instead of re-running the expression.
    return grouped.observe(
        f"parse_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col(_OK), 1)).alias("parsed"),
    )


def _g(i: int) -> Column:
    return F.get(F.col(_GROUPS), i - 1)


def access_log_fields(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """keep + parsed, host, ts (UTC), method, path, protocol, status, size, referer, agent."""
    staged = with_regex_groups(df, line, ACCESS_LOG_PATTERN, ACCESS_LOG_GROUPS)
    ok = F.col(_OK)
    local = ntz_from_parts(
        _g(6).cast("int"), month_number(_g(5)), _g(4).cast("int"),
        _g(7).cast("int"), _g(8).cast("int"), _g(9).cast("int"),
    )
    has_tail = F.length(_g(16)) > 0

    def when_ok(c):
        return F.when(ok, c)

    return staged.select(
        *(keep or []),
        ok.alias("parsed"),
        when_ok(_g(1)).alias("host"),
        when_ok(utc_from_offset(local, _g(10))).alias("ts"),
        when_ok(_g(11)).alias("method"),
        when_ok(_g(12)).alias("path"),
        when_ok(_g(13)).alias("protocol"),
        when_ok(_g(14).cast("int")).alias("status"),
        when_ok(F.when(_g(15) != "-", _g(15).try_cast("bigint"))).alias("size"),
        when_ok(F.when(has_tail, _g(17))).alias("referer"),
        when_ok(F.when(has_tail, _g(18))).alias("agent"),
    )


def syslog_fields(df: DataFrame, year: int, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """keep + parsed, year, month, day, log_time, node, process, message, log_ts."""
    staged = with_regex_groups(df, line, SYSLOG_PATTERN, SYSLOG_GROUPS)
    month = month_number(_g(1))
    ok = F.col(_OK) & month.isNotNull()

    def when_ok(c):
        return F.when(ok, c)

    return staged.select(
        *(keep or []),
        F.coalesce(ok, F.lit(False)).alias("parsed"),
        when_ok(F.lit(year)).cast("int").alias("year"),
        when_ok(month).cast("int").alias("month"),
        when_ok(_g(2).cast("int")).alias("day"),
        when_ok(F.concat_ws(":", _g(3), _g(4), _g(5))).alias("log_time"),
        when_ok(_g(6)).alias("node"),
        when_ok(_g(7)).alias("process"),
        when_ok(_g(8)).alias("message"),
        when_ok(
            ntz_from_parts(F.lit(year), month, _g(2).cast("int"), _g(3).cast("int"), _g(4).cast("int"),
                           _g(5).cast("int"))
        ).alias("log_ts"),
    )


def process_name(process) -> Column:
    """A process with any trailing bracketed pid removed: 'sshd[12]' -> 'sshd'."""
    return F.regexp_replace(_col(process), r"\[[0-9]*\]$", "")
