"""Date and time expressions.

Times are handled as ``timestamp_ntz`` built from their parts, so no result
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order (January is month 1).
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(abbr) -> Column:
    """1-12 for an English month abbreviation in any case, else null."""
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name.upper()), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), F.upper(_col(abbr)))


def order_day(c) -> Column:
    """The date written in the first ten characters of an order date text."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def order_month(c) -> Column:
    """The 'yyyy-MM' label in the first seven characters of an order date text."""
    return F.substring(_col(c), 1, 7)


# Accepted birth date shapes, tried in this order: a full-match pattern and the
# Spark datetime format that reads it.
BIRTH_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}$", "d MMM, yyyy"),
)


def parse_mixed_date(c) -> Column:
    """A date written in one of several shapes, or null.

    The value is trimmed; the first shape it fully matches and that names a
    real calendar date wins.  Month names are English and case-insensitive.
    """
    text = F.trim(_col(c))
    parsed = None
    for pattern, fmt in BIRTH_DATE_FORMATS:
        attempt = F.when(text.rlike(pattern), F.try_to_date(text, fmt))
        parsed = attempt if parsed is None else F.coalesce(parsed, attempt)
    return parsed


def normalize_date_text(c, out_format: str = "MM/dd/yyyy") -> Column:
    """Mixed-format date text rewritten in one format; unknown text unchanged."""
    parsed = parse_mixed_date(c)
    return F.when(parsed.isNotNull(), F.date_format(parsed, out_format)).otherwise(_col(c))


def ntz_from_parts(year, month, day, hour, minute, second) -> Column:
    """A timestamp_ntz from its parts; null when they name no real time."""
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), _col(hour), _col(minute), _col(second)
    )


def shift_minutes(ts, minutes) -> Column:
    """Move a timestamp_ntz by a signed number of minutes."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), _col(minutes), F.lit(0))


def utc_from_offset(local_ts, offset_text) -> Column:
    """Local wall-clock time with a '+hhmm'/'-hhmm' offset, converted to UTC."""
    off = _col(offset_text)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    mins = F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 4, 2).cast("int")
    return shift_minutes(local_ts, -sign * mins)


def epoch_millis_month(ms) -> Column:
    """UTC 'yyyy-MM' of epoch milliseconds, using the whole millisecond value."""
    days = F.floor(_col(ms) / F.lit(86_400_000)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")


def days_between(later, earlier) -> Column:
    return F.datediff(_col(later), _col(earlier))
