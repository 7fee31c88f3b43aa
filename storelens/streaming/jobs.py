"""Structured Streaming jobs over the app log and change log feeds.

Every job reads its feed under an explicit schema, keeps its progress in a
checkpoint folder, and can be stopped and started again without losing or
repeating rows. ``run`` drives a job with ``availableNow`` so that a
scheduled run processes everything that has arrived and then stops; the same
query runs continuously with a processing-time trigger.

The live aggregates use ``foreachBatch``: each micro-batch appends its rows
to an epoch table and recomputes only the groups it touched, from the rows
of those groups' days (partition-pruned). Late rows therefore count in their
own group whenever they arrive, and distinct counts stay exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.logs import utc_hour
from storelens.operators import activity as A
from storelens.operators import app_logs as AL
from storelens.operators import orders as O
from storelens.operators.sessions import activity as activity_rows
from storelens.operators.sessions import hourly_fragments, merge_fragments
from storelens.sources.sinks import append_partitioned
from storelens.streaming.epochs import fresh_keys, has_epochs, keep_if_reread, read_epochs, summed, write_epoch

DEFAULT_DELAY = "30 hours"
#: A device-day's state must outlive its day, or the device would count twice.
LEAST_DELAY = dt.timedelta(hours=25)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _start_batches(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], name: str, once: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


# ---------------------------------------------------------------- dau stream

DAU_STREAM_COLUMNS = ["log_date", "mid", "log_id", "event_time", "log_hour"]
DAU_STREAM_SCHEMA = "mid string, log_id bigint, event_time timestamp, log_hour string, log_date date"


def start_dau_stream(raw_logs: DataFrame, dau_dir: str, rejects_dir: str, checkpoint: str, delay: str = DEFAULT_DELAY, once: bool = True) -> list[StreamingQuery]:
    """Keep the first launch to arrive per (log_date, mid) and append it to the dau table.

    State for a key is evicted once the watermark passes it, so state stays
    bounded by the delay; launches behind the watermark are dropped here and
    recovered by ``reconcile_dau``. Startup-typed logs without a usable
    device go to a rejects folder. A ``delay`` under 25 hours is refused.
    """
    length = raw_logs.sparkSession.range(1).select(F.expr(f"INTERVAL {delay}").cast("interval day to second")).first()[0]
    if length < LEAST_DELAY:
        raise ValueError(f"delay must be at least 25 hours, got {delay!r}")
    launches = AL.launches(raw_logs)
    firsts = (
        launches.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["log_date", "mid"])
        .select(*DAU_STREAM_COLUMNS)
    )
    trig = {"availableNow": True} if once else {"processingTime": "5 seconds"}
    q1 = (
        firsts.writeStream.format("parquet").partitionBy("log_date")
        .option("checkpointLocation", f"{checkpoint}/dau").trigger(**trig).start(dau_dir)
    )
    bad = AL.reject_rows(raw_logs)
    q2 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trig).start(rejects_dir)
    )
    return [q1, q2]


def reconcile_dau(spark: SparkSession, all_logs: DataFrame, dau_dir: str, late_dir: str, since: dt.date | None = None) -> None:
    """Append to the sibling table the launches of keys that neither table has yet.

    ``since`` limits the pass to logs received on or after that UTC day (the
    range reaches the Parquet scan), so a scheduled reconcile reads only the
    days the stream may have dropped rows from, not the whole history.
    """
    from storelens.plans.activity import late_records

    logs = all_logs
    seen = read_dau(spark, dau_dir, late_dir)
    if since is not None:
        start = dt.datetime(since.year, since.month, since.day, tzinfo=dt.timezone.utc)
        logs = logs.where(F.col("received_at") >= F.lit(start))
        seen = seen.where(F.col("log_date") >= F.lit(since))
    append_partitioned(late_records(AL.launches(logs), seen), late_dir, "log_date")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder has been made, on whatever file system holds it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def read_dau(spark: SparkSession, dau_dir: str, late_dir: str) -> DataFrame:
    """The dau table as readers see it: the stream's rows plus recovered late rows."""
    main = spark.read.schema(DAU_STREAM_SCHEMA).parquet(dau_dir).select(*DAU_STREAM_COLUMNS)
    if not exists(spark, late_dir):  # before the first reconcile
        return main
    late = spark.read.schema("mid string, log_id bigint, event_time timestamp, log_date date").parquet(late_dir)
    return main.unionByName(late.select(*DAU_STREAM_COLUMNS[:4], utc_hour(F.col("event_time")).alias("log_hour")))


# ------------------------------------------------------- live launch tables

DAU_KEY_SCHEMA = "mid string, log_id bigint, event_time timestamp, log_hour string, area string, log_date date"


def start_dau_by_hour_area(raw_logs: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Newly active devices per (log_date, log_hour, area), as increments per micro-batch.

    Each batch keeps its first launch of every (log_date, mid) not seen in an
    earlier epoch, adds those keys to the key table and writes the count per
    group as that epoch's increment; readers sum the increments.
    """
    spark = raw_logs.sparkSession

    def batch(df: DataFrame, epoch: int) -> None:
        firsts = A.earliest_per_key(
            AL.launches(df), ["log_date", "mid"], ["event_time", "log_id"], ["log_hour", "area"]
        )
        fresh = fresh_keys(spark, f"{root}/keys", firsts, ["log_date", "mid"], "log_date", DAU_KEY_SCHEMA, epoch).persist()
        write_epoch(fresh.select("mid", "log_id", "event_time", "log_hour", "area", "log_date"), f"{root}/keys", epoch, "log_date")
        inc = fresh.groupBy("log_date", "log_hour", "area").agg(F.count(F.lit(1)).alias("devices"))
        write_epoch(inc, f"{root}/counts", epoch)
        fresh.unpersist()

    return _start_batches(raw_logs, checkpoint, batch, "dau_by_hour_area", once)


def read_dau_by_hour_area(spark: SparkSession, root: str) -> DataFrame:
    counts = read_epochs(spark, f"{root}/counts", "log_date date, log_hour string, area string, devices bigint")
    return summed(counts, ["log_date", "log_hour", "area"], ["devices"])


def _hour_of(ts):
    return F.date_trunc("hour", ts)


FIRST_SCHEMA = "mid string, event_time timestamp, log_date date"
LOG_KEY_SCHEMA = "log_id bigint, log_date date"
BUCKET_PAIR_SCHEMA = "bucket_start timestamp, mid string, log_date date"


def start_hourly_buckets(raw_logs: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Launches, devices and new devices per UTC hour bucket, as increments per micro-batch.

    New launches are log ids no earlier epoch holds, new devices of a bucket
    are (bucket, mid) pairs no earlier epoch holds. A device-day's first
    launch can move earlier when a late row arrives; the batch then moves its
    count from the old bucket to the new one (-1 and +1).
    """
    spark = raw_logs.sparkSession

    def batch(df: DataFrame, epoch: int) -> None:
        rows = AL.launches(df).select("log_id", "mid", "event_time", "log_date")
        new_logs = fresh_keys(spark, f"{root}/log_ids", rows, ["log_id"], "log_date", LOG_KEY_SCHEMA + ", mid string, event_time timestamp", epoch).persist()
        write_epoch(new_logs, f"{root}/log_ids", epoch, "log_date")
        pairs = new_logs.select(_hour_of(F.col("event_time")).alias("bucket_start"), "mid", "log_date")
        new_pairs = fresh_keys(spark, f"{root}/pairs", pairs, ["bucket_start", "mid"], "log_date", BUCKET_PAIR_SCHEMA, epoch).persist()
        write_epoch(new_pairs, f"{root}/pairs", epoch, "log_date")

        firsts = new_logs.groupBy("log_date", "mid").agg(F.min("event_time").alias("event_time"))
        if has_epochs(spark, f"{root}/firsts"):
            known = read_epochs(spark, f"{root}/firsts", FIRST_SCHEMA, before=epoch).join(
                firsts.select("log_date").distinct(), "log_date", "left_semi"
            ).groupBy("log_date", "mid").agg(F.min("event_time").alias("_known"))
            cmp = firsts.join(known, ["log_date", "mid"], "left")
        else:
            cmp = firsts.withColumn("_known", F.lit(None).cast("timestamp"))
        moved = cmp.where(F.col("_known").isNull() | (F.col("event_time") < F.col("_known"))).persist()
        write_epoch(moved.select("mid", "event_time", "log_date"), f"{root}/firsts", epoch, "log_date")
        plus = moved.select(_hour_of(F.col("event_time")).alias("bucket_start"), F.lit(1).alias("d"))
        minus = moved.where(F.col("_known").isNotNull()).select(_hour_of(F.col("_known")).alias("bucket_start"), F.lit(-1).alias("d"))
        new_devices = plus.unionByName(minus).groupBy("bucket_start").agg(F.sum("d").cast("bigint").alias("new_devices"))

        launches_inc = new_logs.groupBy(_hour_of(F.col("event_time")).alias("bucket_start")).agg(F.count(F.lit(1)).alias("launches"))
        devices_inc = new_pairs.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("devices"))
        inc = launches_inc.join(devices_inc, "bucket_start", "full").join(new_devices, "bucket_start", "full").select(
            "bucket_start",
            *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ["launches", "devices", "new_devices"]],
        )
        write_epoch(inc, f"{root}/buckets", epoch)
        for f in (new_logs, new_pairs, moved):
            f.unpersist()

    return _start_batches(raw_logs, checkpoint, batch, "hourly_buckets", once)


def read_hourly_buckets(spark: SparkSession, root: str) -> DataFrame:
    b = read_epochs(spark, f"{root}/buckets", "bucket_start timestamp, launches bigint, devices bigint, new_devices bigint")
    return summed(b, ["bucket_start"], ["launches", "devices", "new_devices"]).where(F.col("launches") > 0)


# ------------------------------------------------------------ event minutes

EVENT_PAIR_SCHEMA = "bucket_start timestamp, evid_key string, mid string, log_date date"


def start_event_minutes(raw_logs: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Events and devices per (UTC minute, evid), as increments per micro-batch.

    New events are those whose log_id no earlier epoch holds; new devices of
    a group are (minute, evid, mid) triples no earlier epoch holds.
    """
    spark = raw_logs.sparkSession

    def batch(df: DataFrame, epoch: int) -> None:
        rows = AL.events(df).select(
            "log_id", "mid", "evid", F.date_trunc("minute", "event_time").alias("bucket_start"), "log_date",
            F.coalesce("evid", F.lit("\u0000")).alias("evid_key"),
        )
        rows = keep_if_reread(spark, f"{root}/events", rows)
        ev = fresh_keys(spark, f"{root}/events", rows, ["log_id"], "log_date", LOG_KEY_SCHEMA, epoch).persist()
        write_epoch(ev.select("log_id", "log_date"), f"{root}/events", epoch, "log_date")
        rows.unpersist()
        pairs = fresh_keys(
            spark, f"{root}/pairs", ev.select("bucket_start", "evid_key", "mid", "log_date"),
            ["bucket_start", "evid_key", "mid"], "log_date", EVENT_PAIR_SCHEMA, epoch,
        ).persist()
        write_epoch(pairs, f"{root}/pairs", epoch, "log_date")
        inc_events = ev.groupBy("bucket_start", "evid_key").agg(F.count(F.lit(1)).alias("events"), F.first("evid").alias("evid"))
        inc_devices = pairs.groupBy("bucket_start", "evid_key").agg(F.count(F.lit(1)).alias("devices"))
        inc = inc_events.join(inc_devices, ["bucket_start", "evid_key"], "full").select(
            "bucket_start", "evid_key", "evid",
            F.coalesce("events", F.lit(0).cast("bigint")).alias("events"),
            F.coalesce("devices", F.lit(0).cast("bigint")).alias("devices"),
        )
        write_epoch(inc, f"{root}/counts", epoch)
        ev.unpersist()
        pairs.unpersist()

    return _start_batches(raw_logs, checkpoint, batch, "event_minutes", once)


def read_event_minutes(spark: SparkSession, root: str) -> DataFrame:
    c = read_epochs(spark, f"{root}/counts", "bucket_start timestamp, evid_key string, evid string, events bigint, devices bigint")
    return c.groupBy("bucket_start", "evid_key").agg(
        F.max("evid").alias("evid"), F.sum("events").alias("events"), F.sum("devices").alias("devices")
    ).select("bucket_start", "evid", "events", "devices")


# ------------------------------------------------------------ order hourly

ORDER_ROW_SCHEMA = (
    "entry_id bigint, row_index int, create_hour string, total_amount decimal(18,2), create_date date"
)


def _order_rows(batch: DataFrame) -> DataFrame:
    c = O.classify_orders(batch).where(F.col("reason").isNull())
    return c.select(
        "entry_id", "row_index", F.date_format("create_time", "HH").alias("create_hour"),
        "total_amount", F.to_date("create_time").alias("create_date"),
    )


def start_order_hourly(raw_binlog: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Valid orders and revenue per creation hour, as increments; replayed entries count once."""
    spark = raw_binlog.sparkSession

    def batch(df: DataFrame, epoch: int) -> None:
        fresh = fresh_keys(spark, f"{root}/orders", _order_rows(df), ["entry_id", "row_index"], "create_date", ORDER_ROW_SCHEMA, epoch).persist()
        write_epoch(fresh, f"{root}/orders", epoch, "create_date")
        inc = fresh.groupBy("create_date", "create_hour").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("amount")
        )
        write_epoch(inc, f"{root}/counts", epoch)
        fresh.unpersist()

    return _start_batches(raw_binlog, checkpoint, batch, "order_hourly", once)


def read_order_hourly(spark: SparkSession, root: str) -> DataFrame:
    c = read_epochs(spark, f"{root}/counts", "create_date date, create_hour string, orders bigint, amount decimal(38,2)")
    return summed(c, ["create_date", "create_hour"], ["orders", "amount"]).select(
        "create_date", "create_hour", "orders", F.col("amount").cast("double").alias("amount")
    )


# ------------------------------------------------------------ daily totals


DAY_KEY_SCHEMA = "mid string, log_date date"


def start_live_totals(raw_logs: DataFrame, raw_binlog: DataFrame, root: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Per-day dau, order count and revenue, as increments per micro-batch of each feed."""
    spark = raw_logs.sparkSession

    def logs_batch(df: DataFrame, epoch: int) -> None:
        pairs = AL.launches(df).select("mid", "log_date")
        fresh = fresh_keys(spark, f"{root}/device_days", pairs, ["log_date", "mid"], "log_date", DAY_KEY_SCHEMA, epoch).persist()
        write_epoch(fresh, f"{root}/device_days", epoch, "log_date")
        write_epoch(fresh.groupBy(F.col("log_date").alias("day")).agg(F.count(F.lit(1)).alias("dau")), f"{root}/dau", epoch)
        fresh.unpersist()

    def orders_batch(df: DataFrame, epoch: int) -> None:
        fresh = fresh_keys(spark, f"{root}/orders", _order_rows(df), ["entry_id", "row_index"], "create_date", ORDER_ROW_SCHEMA, epoch).persist()
        write_epoch(fresh, f"{root}/orders", epoch, "create_date")
        inc = fresh.groupBy(F.col("create_date").alias("day")).agg(
            F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(38,2)").alias("order_amount")
        )
        write_epoch(inc, f"{root}/revenue", epoch)
        fresh.unpersist()

    return [
        _start_batches(raw_logs, f"{checkpoint}/logs", logs_batch, "live_totals_logs", once),
        _start_batches(raw_binlog, f"{checkpoint}/binlog", orders_batch, "live_totals_orders", once),
    ]


def read_live_totals(spark: SparkSession, root: str) -> DataFrame:
    dau = summed(read_epochs(spark, f"{root}/dau", "day date, dau bigint"), ["day"], ["dau"])
    rev = summed(
        read_epochs(spark, f"{root}/revenue", "day date, order_count bigint, order_amount decimal(38,2)"),
        ["day"], ["order_count", "order_amount"],
    )
    j = dau.join(rev, "day", "full")
    return j.select(
        "day",
        F.coalesce("dau", F.lit(0).cast("bigint")).alias("dau"),
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce(F.col("order_amount").cast("double"), F.lit(0.0)).alias("order_amount"),
    )


# ------------------------------------------------------------------ sessions

SESSION_ROW_SCHEMA = "mid string, session_start timestamp, session_end timestamp, items bigint, launches bigint, end_date date"
REMOVED_SCHEMA = "mid string, session_start timestamp, end_date date"


def _live_sessions(spark: SparkSession, root: str, before: int | None = None, from_date=None) -> DataFrame:
    """Sessions added in epochs (before ``before``) and not removed by a later epoch."""
    adds = read_epochs(spark, f"{root}/added", SESSION_ROW_SCHEMA, before)
    if from_date is not None:
        adds = adds.where(F.col("end_date") >= F.lit(from_date))
    if not has_epochs(spark, f"{root}/removed"):
        return adds
    rem = read_epochs(spark, f"{root}/removed", REMOVED_SCHEMA, before)
    if from_date is not None:
        rem = rem.where(F.col("end_date") >= F.lit(from_date))
    rem = rem.select(F.col("mid").alias("_m"), F.col("session_start").alias("_s"), F.col("epoch").alias("_r"))
    cond = (adds["mid"] == rem["_m"]) & (adds["session_start"] == rem["_s"]) & (rem["_r"] > adds["epoch"])
    return adds.join(rem, cond, "left_anti")


def start_sessions(raw_logs: DataFrame, root: str, checkpoint: str, gap_minutes: int = 30, once: bool = True) -> StreamingQuery:
    """Device sessions, kept current per micro-batch with work bounded by the batch.

    New rows (log ids no earlier epoch holds) can only merge with sessions of
    their device that end within the gap before the batch's first row of that
    device and start within the gap after its last; sessions are more than
    the gap apart, so no other session can change. Those sessions are read
    (the table is partitioned by end date), merged with the new rows as
    interval fragments, and replaced: the merged sessions are added and the
    old ones recorded as removed, in one epoch.
    """
    spark = raw_logs.sparkSession
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def batch(df: DataFrame, epoch: int) -> None:
        rows = activity_rows(AL.launches(df), AL.events(df)).withColumn("log_date", F.to_date("t"))
        rows = keep_if_reread(spark, f"{root}/log_ids", rows)
        new = fresh_keys(spark, f"{root}/log_ids", rows, ["log_id"], "log_date", LOG_KEY_SCHEMA, epoch).persist()
        write_epoch(new.select("log_id", "log_date"), f"{root}/log_ids", epoch, "log_date")
        rows.unpersist()
        first = new.agg(F.min("t")).first()[0]
        if first is None:
            new.unpersist()
            return
        span = new.groupBy("mid").agg(F.min("t").alias("_lo"), F.max("t").alias("_hi"))
        # Cut by device and hour first, so that a busy device's rows are not one task's work.
        parts = hourly_fragments(new, gap_minutes)
        near = None
        if has_epochs(spark, f"{root}/added"):
            cutoff = (first - dt.timedelta(minutes=gap_minutes)).date()
            near = _live_sessions(spark, root, epoch, cutoff).join(span, "mid").where(
                (F.col("session_end") >= F.col("_lo") - gap) & (F.col("session_start") <= F.col("_hi") + gap)
            ).persist()
            old = near.select(
                "mid", F.col("session_start").alias("s"), F.col("session_end").alias("e"), "items", "launches"
            )
            write_epoch(near.select("mid", "session_start", "end_date"), f"{root}/removed", epoch, "end_date")
            parts = parts.unionByName(old)
        merged = merge_fragments(parts, gap_minutes).select(
            "mid", "session_start", "session_end", "items", "launches", F.to_date("session_end").alias("end_date")
        )
        write_epoch(merged, f"{root}/added", epoch, "end_date")
        new.unpersist()
        if near is not None:
            near.unpersist()

    return _start_batches(raw_logs, checkpoint, batch, "device_sessions", once)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    s = _live_sessions(spark, root)
    return s.select(
        "mid", "session_start", "session_end", "items", "launches",
        (F.col("items") - F.col("launches")).alias("events"),
    )
