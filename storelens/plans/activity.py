"""Queries over app logs: daily active devices, new devices, hourly series,
events and their derived measures. Each takes the session and the folder of
the shop's tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import age_band, whole_years
from storelens.operators import activity as A
from storelens.operators import app_logs as AL
from storelens.plans.common import DEFAULT_DAY, as_date, at_least, utc_midnight
from storelens.session import checkpoint_root, job_folder, prepare
from storelens.sources.loads import complete_loads, next_load, read_loads, write_load
from storelens.sources.sinks import append_partitioned, read_back
from storelens.sources.tables import read_table

DAU_SCHEMA = (
    "mid string, log_id bigint, event_time timestamp, log_hour string, log_hour_minute string, "
    "uid string, os string, area string, ch string, vs string, appid string, log_type string, "
    "log_date date"
)


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(prepare(spark), base_dir, "app_logs")


def _logs_on_days(spark: SparkSession, base_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """App logs received on UTC days first..last; the range reaches the Parquet scan."""
    start = utc_midnight(first)
    end = utc_midnight(last + dt.timedelta(days=1))
    return AL.received_between(_logs(spark, base_dir), F.lit(start), F.lit(end))


def dau_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the dau table (earliest launch per device and UTC day) and read it back."""
    table = job_folder(spark, "dau")
    rows = A.dau_records(AL.launches(_logs(spark, base_dir)))
    append_partitioned(rows, table, "log_date")
    return read_back(spark, table, DAU_SCHEMA).select(*A.DAU_COLUMNS)


def new_devices_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices counted on the UTC day of their first-ever launch: (log_date, n)."""
    return A.first_seen_per_day(AL.launches(_logs(spark, base_dir)), "mid")


def new_users_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed-in users counted on the UTC day of their first launch with a uid: (log_date, n)."""
    launches = AL.launches(_logs(spark, base_dir)).where(F.length("uid") > 0)
    return A.first_seen_per_day(launches, "uid")


def launch_count_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches (distinct log ids) and distinct devices per UTC day."""
    return AL.launches(_logs(spark, base_dir)).groupBy("log_date").agg(
        F.count_distinct("log_id").alias("launches"), F.count_distinct("mid").alias("devices")
    )


def _dau_of_day(spark: SparkSession, base_dir: str, day: dt.date, first: dt.date | None = None) -> DataFrame:
    logs = _logs_on_days(spark, base_dir, first or day, day)
    return A.first_launch_hours(AL.launches(logs))


def dau_hourly_comparison(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per hour: devices first active that day in that hour, today and the day before."""
    d = as_date(day)
    dau = _dau_of_day(spark, base_dir, d, d - dt.timedelta(days=1))
    hourly = A.versus_previous_day(dau, "log_date", "log_hour", d, None)
    return A.dense_hours(spark, hourly, ["today", "yesterday"])


def cumulative_dau_by_hour(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Running total through the day of devices that became active, for all 24 hours."""
    from pyspark.sql import Window

    d = as_date(day)
    dau = _dau_of_day(spark, base_dir, d)
    hourly = dau.groupBy(F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    dense = A.dense_hours(spark, hourly, ["n"])
    # 24 rows: a single ordered window over them is bounded.
    running = F.sum("n").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    return dense.select("hour", running.cast("bigint").alias("value"))


def _distinct_by_hour(spark: SparkSession, base_dir: str, day: str, key: str) -> DataFrame:
    d = as_date(day)
    launches = AL.launches(_logs_on_days(spark, base_dir, d, d)).where(F.col("log_date") == F.lit(d))
    if key == "uid":
        launches = launches.where(F.length("uid") > 0)
    hourly = launches.groupBy(F.col("log_hour").alias("hour")).agg(F.count_distinct(key).alias("value"))
    return A.dense_hours(spark, hourly, ["value"])


def active_devices_by_hour(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct devices launching in each UTC hour of a day; a device counts in every hour it launched."""
    return _distinct_by_hour(spark, base_dir, day, "mid")


def active_users_by_hour(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct signed-in users launching in each UTC hour of a day."""
    return _distinct_by_hour(spark, base_dir, day, "uid")


def daily_dau(launches: DataFrame) -> DataFrame:
    """Distinct launching devices per UTC day: (log_date, dau)."""
    return launches.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def dau_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active devices with the percent change against the calendar day before."""
    daily = daily_dau(AL.launches(_logs(spark, base_dir)))
    return A.change_against_previous_day(daily, "log_date", "dau")


def weekly_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices active in the seven days ending on each day, next to that day's dau, with no gaps."""
    return A.weekly_active(AL.launches(_logs(spark, base_dir)))


def device_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices first seen on a day that launch again 0 to 7 days later, with the share of the cohort."""
    return A.retention_by_cohort(AL.launches(_logs(spark, base_dir)))


def event_funnel_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: devices that launched, of those clicked an item, of those added to cart."""
    logs = _logs(spark, base_dir)
    return A.funnel(AL.launches(logs), AL.events(logs))


def page_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between app pages over all event logs, with the devices making them."""
    ev = AL.events(_logs(spark, base_dir)).where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    return ev.groupBy("pgid", "npgid").agg(
        F.count_distinct("log_id").alias("moves"), F.count_distinct("mid").alias("devices")
    )


def top_items_by_clicks(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most clicked items per day (ties by smaller item id)."""
    from pyspark.sql import Window

    at_least("k", k, 1)
    clicks = AL.events(_logs(spark, base_dir)).where(
        (F.col("evid") == "item_click") & F.col("itemid").isNotNull()
    )
    per_item = clicks.groupBy("log_date", "itemid").agg(
        F.count_distinct("log_id").alias("clicks"), F.count_distinct("mid").alias("devices")
    )
    # Partitions hold one row per item of a day, bounded by the catalog.
    w = Window.partitionBy("log_date").orderBy(F.col("clicks").desc(), F.col("itemid").asc())
    return per_item.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "log_date", F.col("rank").cast("int"), "itemid", "clicks", "devices"
    )


def dau_by_version_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active devices by operating system, channel and app version of their first launch."""
    dau = A.dau_records(AL.launches(_logs(spark, base_dir)))
    return dau.groupBy("log_date", "os", "ch", "vs").agg(F.count(F.lit(1)).alias("devices"))


def event_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, acting devices and signed-in users per day and event kind."""
    ev = AL.events(_logs(spark, base_dir))
    return ev.groupBy("log_date", "evid").agg(
        F.count_distinct("log_id").alias("events"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct(F.when(F.length("uid") > 0, F.col("uid"))).alias("users"),
    )


EVENT_SCHEMA = (
    "log_id bigint, event_time timestamp, log_hour string, mid string, uid string, os string, "
    "area string, evid string, pgid int, npgid int, itemid int, log_date date"
)


def parse_event_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the typed event table partitioned by log_date and read it back."""
    table = job_folder(spark, "events")
    append_partitioned(AL.event_table(_logs(spark, base_dir)), table, "log_date")
    return read_back(spark, table, EVENT_SCHEMA).select(
        "log_id", "event_time", "log_date", "log_hour", "mid", "uid", "os", "area",
        "evid", "pgid", "npgid", "itemid",
    )


STAMPED_SCHEMA = "log_id bigint, value string, topic string, log_date date"


def collect_app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamp, route and archive app logs; quarantine non-object bodies.

    Writes one folder per topic, an archive of every stamped log by date, and
    a rejects folder apart from them; returns the routed rows.
    """
    root = job_folder(spark, "collect")
    logs = _logs(spark, base_dir)
    routed = AL.stamp_and_route(logs).dropDuplicates(["log_id"])
    routed.write.partitionBy("topic", "log_date").parquet(f"{root}/topics")
    AL.rejects(logs).where(F.col("reason") == "not_json").write.parquet(f"{root}/rejects")
    stored = read_back(spark, f"{root}/topics", "log_id bigint, value string, topic string, log_date date")
    stored.select("log_date", "value").write.partitionBy("log_date").text(f"{root}/archive")
    return stored.select("log_id", "log_date", "topic", "value")


def app_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine app log rows that are not JSON objects or are startup/event logs without a device."""
    root = job_folder(spark, "log_rejects")
    AL.rejects(_logs(spark, base_dir)).write.parquet(root)
    return read_back(spark, root, "log_id bigint, received_at timestamp, reason string, raw string")


LOADED_DAU_SCHEMA = "mid string, event_time timestamp, log_id bigint, log_date date"
SEEN_SCHEMA = "mid string, log_date date"


def load_dau_batch(spark: SparkSession, launches: DataFrame, dau_dir: str, seen_dir: str) -> None:
    """Load one batch of launches into the dau table, skipping keys already seen.

    The seen set (log_date, mid) is its own table. A load counts once its keys
    are stored there, so one that stops halfway can be repeated, and a batch
    loaded twice adds nothing.
    """
    keys = ["log_date", "mid"]
    # Reduce to one row per key first (combined map-side), then drop seen keys.
    fresh = A.earliest_per_key(launches, keys, ["event_time", "log_id"], []).checkpoint(eager=True)
    first, last = fresh.agg(F.min("log_date"), F.max("log_date")).first()
    # Only the days that the batch touches are read from the seen set.
    seen = read_loads(spark, seen_dir, SEEN_SCHEMA, complete_loads(spark, seen_dir))
    fresh = fresh.join(seen.where(F.col("log_date").between(F.lit(first), F.lit(last))), keys, "left_anti")
    number = next_load(spark, dau_dir, seen_dir)
    write_load(fresh, dau_dir, number, "log_date")
    stored = read_loads(spark, dau_dir, LOADED_DAU_SCHEMA, [number])
    write_load(stored.select(*keys), seen_dir, number, "log_date")


def read_loaded_dau(spark: SparkSession, dau_dir: str, seen_dir: str) -> DataFrame:
    """The dau table as its complete loads left it."""
    return read_loads(spark, dau_dir, LOADED_DAU_SCHEMA, complete_loads(spark, seen_dir)).select(
        "log_date", "mid", "log_id", "event_time"
    )


def dau_incremental_load(
    spark: SparkSession, base_dir: str, cutoff: str = "2026-12-15 00:00:00", table_dir: str | None = None
) -> DataFrame:
    """Load launches before and after a UTC cutoff as two batches into the dau table.

    ``table_dir`` names a lasting table, which later runs extend; by default it is new.
    """
    checkpoint_root(spark)
    cut = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    root = table_dir or job_folder(spark, "dau_incremental")
    launches = AL.launches(_logs(spark, base_dir))
    for part in (launches.where(F.col("event_time") < F.lit(cut)), launches.where(F.col("event_time") >= F.lit(cut))):
        load_dau_batch(spark, part, f"{root}/dau", f"{root}/seen")
    return read_loaded_dau(spark, f"{root}/dau", f"{root}/seen")


def late_records(launches: DataFrame, dau: DataFrame) -> DataFrame:
    """Earliest launch of each (log_date, mid) that the dau table lacks."""
    # One row per key before the anti join, so a device with a large share of
    # all launches is reduced map-side instead of crossing the shuffle whole.
    firsts = A.earliest_per_key(launches, ["log_date", "mid"], ["event_time", "log_id"], [])
    missing = firsts.join(dau.select("log_date", "mid"), ["log_date", "mid"], "left_anti")
    return missing.select("log_date", "mid", "log_id", "event_time")


def dau_late_reconcile(spark: SparkSession, base_dir: str, dau: DataFrame | None = None, late_dir: str | None = None) -> DataFrame:
    """Recover launches missing from a dau table and append them to its sibling table.

    ``dau`` defaults to a freshly built table; ``late_dir`` to a new folder.
    """
    launches = AL.launches(_logs(spark, base_dir))
    if dau is None:
        dau = A.dau_records(launches)
    out = late_dir or job_folder(spark, "dau_late")
    append_partitioned(late_records(launches, dau), out, "log_date")
    return read_back(spark, out, "mid string, log_id bigint, event_time timestamp, log_date date").select(
        "log_date", "mid", "log_id", "event_time"
    )


def active_users_by_demographic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active signed-in users by upper-cased gender and age band."""
    launches = AL.launches(_logs(spark, base_dir)).where(F.length("uid") > 0)
    active = launches.select("log_date", "uid").distinct()
    users = read_table(spark, base_dir, "user_info").select(
        F.col("id").cast("string").alias("uid"), F.upper("gender").alias("gender"), "birthday"
    )
    j = active.join(users, "uid")
    band = age_band(whole_years(F.col("birthday"), F.col("log_date")))
    return j.groupBy("log_date", "gender", band.alias("band")).agg(F.count(F.lit(1)).alias("users"))
