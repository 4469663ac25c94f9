"""Grouping events into sessions that a long enough pause ends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _joined(spans: DataFrame, key: str, gap_seconds: int, merge: dict[str, Callable]) -> DataFrame:
    """Join the spans of a key that follow each other after at most the gap."""
    in_order = Window.partitionBy(key).orderBy("session_start")
    pause = F.col("session_start") - F.lag("session_end").over(in_order)
    starts = F.coalesce(pause > F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True))
    numbered = spans.withColumn("_starts", starts.cast("int"))
    numbered = numbered.withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy(key, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[f(name).alias(name) for name, f in merge.items()],
    ).drop("_session")


def gap_sessions(
    events: DataFrame, key: str, time: str, gap_seconds: int, merge: dict[str, Callable[[str], Column]]
) -> DataFrame:
    """One row per session: key, ``session_start``, ``session_end`` and the merged measures.

    Events of a key stay in one session while each comes at most ``gap_seconds`` after the one
    before.  ``merge`` names the columns to carry and how they add up, such as ``F.sum``; the
    function is applied to partial results too.  Events without a time make up a session
    of their own for each key.

    A key that has a large part of all events is never gathered in one task.  Events are dealt into slots
    no longer than the gap, so those of a key and slot always belong together; they are merged before
    the shuffle, and only these pieces, one for each key and slot, are joined over the ends of slots.
    """
    # Whole seconds are cut towards 1970, so a slot is a second shorter than the gap.
    slot = F.floor(F.unix_timestamp(time) / (gap_seconds - 1)) if gap_seconds > 1 else F.col(time)
    spans = events.groupBy(key, slot.alias("_slot")).agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"),
        *[f(name).alias(name) for name, f in merge.items()],
    )
    return _joined(spans.drop("_slot"), key, gap_seconds, merge)
