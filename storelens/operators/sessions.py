"""Sessions of device activity split by a silence gap.

Sessionizing is sequential per device, so a device with a large share of all
activity would put that share into one window partition. The rows are
first cut into sessions within (device, UTC hour) partitions, and the
resulting fragments, far fewer than rows, are then joined across hours per
device with the same gap rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _islands(df: DataFrame, part: list[str], start: str, end: str, gap_us: int) -> DataFrame:
    """Number runs of intervals whose start is within gap of the running max end."""
    w = Window.partitionBy(*part).orderBy(start, end)
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = prev_end.isNull() | ((F.unix_micros(F.col(start)) - F.unix_micros(prev_end)) > gap_us)
    flagged = df.withColumn("_new", new.cast("int"))
    return flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def merge_fragments(fragments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge per-device fragments (mid, s, e, items, launches) whose gap is within ``gap_minutes``."""
    gap_us = gap_minutes * 60 * 1_000_000
    merged = _islands(fragments, ["mid"], "s", "e", gap_us)
    return merged.groupBy("mid", "_sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"),
        F.sum("items").alias("items"), F.sum("launches").alias("launches"),
    ).select(
        "mid", "session_start", "session_end", "items", "launches",
        (F.col("items") - F.col("launches")).alias("events"),
    )


def hourly_fragments(acts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions within each device and UTC hour, (mid, s, e, items, launches), from (mid, t, is_launch)."""
    gap_us = gap_minutes * 60 * 1_000_000
    rows = acts.select("mid", "t", "is_launch", F.date_trunc("hour", "t").alias("_hour"), F.col("t").alias("_t2"))
    return _islands(rows, ["mid", "_hour"], "t", "_t2", gap_us).groupBy("mid", "_hour", "_sid").agg(
        F.min("t").alias("s"), F.max("t").alias("e"),
        F.count(F.lit(1)).alias("items"), F.sum("is_launch").cast("bigint").alias("launches"),
    ).drop("_hour", "_sid")


def sessionize(acts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(mid, session_start, session_end, items, launches, events) from (mid, t, is_launch).

    A next item within ``gap_minutes`` of the previous one (inclusive)
    continues the session.
    """
    return merge_fragments(hourly_fragments(acts, gap_minutes), gap_minutes)


def daily_summary(sessions: DataFrame) -> DataFrame:
    """Per UTC date of a session's start: sessions, their median length in seconds, and items per session."""
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000)
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.median(seconds).alias("median_seconds"),
        (F.sum("items") / F.count(F.lit(1))).alias("items_per_session"),
    )


def activity(launches: DataFrame, events: DataFrame) -> DataFrame:
    """(log_id, mid, t, is_launch) for launches and events."""
    return launches.select("log_id", "mid", F.col("event_time").alias("t"), F.lit(1).alias("is_launch")).unionByName(
        events.select("log_id", "mid", F.col("event_time").alias("t"), F.lit(0).alias("is_launch"))
    )
