"""Daily active devices and the activity measures built on them.

The central table is ``dau``: one row per (log_date, mid), holding the
device's earliest launch of that UTC day. It is computed with a grouped
``min`` over a struct ordered (received_at, log_id, ...), which Spark
aggregates partially on the map side, so a device sending a large share of
all messages does not overload a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


DAU_COLUMNS = [
    "log_date", "mid", "log_id", "event_time", "log_hour", "log_hour_minute",
    "uid", "os", "area", "ch", "vs", "appid", "log_type",
]


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per key: the row smallest by ``order`` (then by ``carry``), as columns."""
    first = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + carry])


def dau_records(launches: DataFrame) -> DataFrame:
    """Each device's earliest launch per UTC day, with its parsed fields."""
    rows = earliest_per_key(
        launches,
        ["log_date", "mid"],
        ["event_time", "log_id"],
        ["log_hour", "log_hour_minute", "uid", "os", "area", "ch", "vs", "appid"],
    )
    return rows.withColumn("log_type", F.lit("startup")).select(*DAU_COLUMNS)


def first_launch_hours(launches: DataFrame) -> DataFrame:
    """(log_date, mid, log_hour) of each device's earliest launch per day.

    Only the time is needed, so a plain ``min`` (a hash aggregate, combined on
    the map side) replaces the struct minimum of ``dau_records``; ties on the
    time cannot change the hour.
    """
    firsts = launches.groupBy("log_date", "mid").agg(F.min("event_time").alias("event_time"))
    return firsts.select("log_date", "mid", "event_time", F.date_format("event_time", "HH").alias("log_hour"))


def first_seen_per_day(df: DataFrame, key: str, date_col: str = "log_date") -> DataFrame:
    """Count keys by the date of their first appearance: (log_date, n)."""
    first = df.groupBy(key).agg(F.min(date_col).alias(date_col))
    return first.groupBy(date_col).agg(F.count(F.lit(1)).alias("n"))


def hour_spine(spark: SparkSession) -> DataFrame:
    """The 24 hour labels '00'..'23' as rows of one column ``hour``."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def dense_hours(spark: SparkSession, hourly: DataFrame, value_cols: list[str], hour_col: str = "hour") -> DataFrame:
    """Left-join a sparse hourly series onto all 24 hours, missing values as 0."""
    spine = hour_spine(spark)
    joined = spine.join(hourly.withColumnRenamed(hour_col, "hour"), "hour", "left")
    return joined.select(
        "hour", *[F.coalesce(F.col(c), F.lit(0).cast(hourly.schema[c].dataType)).alias(c) for c in value_cols]
    )


def versus_previous_day(df: DataFrame, date_col: str, hour_col: str, day: dt.date, value: Column | None) -> DataFrame:
    """Per hour, the measure on ``day`` and on the calendar day before, from one scan.

    ``value`` is summed; ``None`` counts rows.
    """
    today = F.lit(day)
    yesterday = F.date_sub(today, 1)
    v = F.lit(1) if value is None else value
    zero = F.lit(0) if value is None else F.lit(0).cast(df.select(value).schema[0].dataType)
    return (
        df.where(F.col(date_col).isin(day, day - dt.timedelta(days=1)))
        .groupBy(F.col(hour_col).alias("hour"))
        .agg(
            F.sum(F.when(F.col(date_col) == today, v).otherwise(zero)).alias("today"),
            F.sum(F.when(F.col(date_col) == yesterday, v).otherwise(zero)).alias("yesterday"),
        )
    )


def change_against_previous_day(daily: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Add ``change_pct`` against the calendar day before (null if missing or 0).

    ``daily`` has one row per date, so the self-join is bounded by the number
    of days.
    """
    prev = daily.select(
        F.date_add(F.col(date_col), 1).alias(date_col), F.col(value_col).alias("_prev")
    )
    j = daily.join(prev, date_col, "left")
    pct = F.try_divide((F.col(value_col) - F.col("_prev")).cast("double") * 100.0, F.col("_prev").cast("double"))
    return j.select(
        date_col, value_col,
        F.when(F.col("_prev") != 0, pct).cast("double").alias("change_pct"),
    )


def date_spine(bounds: DataFrame, start_col: str, end_col: str, out_col: str) -> DataFrame:
    """Every date from ``start`` to ``end`` of a one-row frame, one row each."""
    return bounds.select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias(out_col))


def device_days(launches: DataFrame) -> DataFrame:
    """Distinct (mid, log_date) pairs with a launch."""
    return launches.select("mid", "log_date").distinct()


def weekly_active(launches: DataFrame) -> DataFrame:
    """Distinct devices in the seven days ending on each date, next to dau.

    Each active day ``d`` of a device counts towards the dates from ``d`` to
    ``d + 6`` that its previous active day has not already covered, so every
    (device, date) pair is produced once and a plain count gives the distinct
    number without a second dedupe.
    """
    days = device_days(launches)
    w = Window.partitionBy("mid").orderBy("log_date")
    prev = F.lag("log_date").over(w)
    start = F.when(prev.isNull(), F.col("log_date")).otherwise(
        F.greatest(F.col("log_date"), F.date_add(prev, 7))
    )
    # sequence(start, end) with start > end counts down; keep only forward spans.
    spans = days.select(
        start.alias("_s"), F.date_add(F.col("log_date"), 6).alias("_e")
    ).where(F.col("_s") <= F.col("_e")).select(
        F.explode(F.sequence(F.col("_s"), F.col("_e"))).alias("log_date")
    )
    wau = spans.groupBy("log_date").agg(F.count(F.lit(1)).alias("wau"))
    dau = days.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))
    bounds = days.agg(F.min("log_date").alias("lo"), F.max("log_date").alias("hi"))
    spine = date_spine(bounds, "lo", "hi", "log_date")
    return spine.join(dau, "log_date", "left").join(wau, "log_date", "left").select(
        "log_date",
        F.coalesce("dau", F.lit(0).cast("bigint")).alias("dau"),
        F.coalesce("wau", F.lit(0).cast("bigint")).alias("wau"),
    )


def retention_by_cohort(launches: DataFrame, horizon: int = 7) -> DataFrame:
    """Devices first seen on a date that launch again 0..horizon days later."""
    days = device_days(launches)
    cohort = F.min("log_date").over(Window.partitionBy("mid"))
    tagged = days.select("mid", "log_date", cohort.alias("cohort_date"))
    offs = tagged.select(
        "cohort_date", F.datediff("log_date", "cohort_date").cast("int").alias("day_offset")
    ).where(F.col("day_offset") <= horizon)
    active = offs.groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where(F.col("day_offset") == 0).select(
        "cohort_date", F.col("active").alias("cohort_size")
    )
    # The last launch date is one scalar of a one-row aggregate.
    last_date = days.agg(F.max("log_date")).first()[0]
    grid = sizes.select(
        "cohort_date", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset"),
    ).where(F.date_add("cohort_date", F.col("day_offset")) <= F.lit(last_date))
    return grid.join(active, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        "day_offset",
        "cohort_size",
        F.coalesce("active", F.lit(0).cast("bigint")).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("rate"),
    )


def funnel(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Per date: devices launched, of those clicked an item, of those added to cart."""
    marks = launches.select("log_date", "mid", F.lit(1).alias("l"), F.lit(0).alias("c"), F.lit(0).alias("a")).unionByName(
        events.select(
            "log_date", "mid", F.lit(0).alias("l"),
            (F.col("evid") == "item_click").cast("int").alias("c"),
            (F.col("evid") == "cart_add").cast("int").alias("a"),
        )
    )
    per_device = marks.groupBy("log_date", "mid").agg(
        F.max("l").alias("l"), F.max("c").alias("c"), F.max("a").alias("a")
    )
    return (
        per_device.where(F.col("l") == 1)
        .groupBy("log_date")
        .agg(
            F.count(F.lit(1)).alias("launched"),
            F.count_if(F.col("c") == 1).alias("clicked"),
            F.count_if((F.col("c") == 1) & (F.col("a") == 1)).alias("carted"),
        )
    )
