"""Streaming queries run to completion over the feeds' folder.

Each function starts the streaming job over the folder's files with an
``availableNow`` trigger and fresh checkpoint and table folders, waits for
it, and returns the result table as readers see it. In production the same
``start_*`` functions run with a processing-time trigger against the landing
folder, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.sessions import daily_summary
from storelens.plans.orders import ORDERS_SCHEMA
from storelens.session import job_folder, prepare
from storelens.sources.sinks import append_partitioned
from storelens.sources.tables import read_table, stream_table
from storelens.streaming import jobs as J
from storelens.operators import orders as O

#: Bytes of input of one micro-batch; it bounds the batch's work, however many files the feed has.
BATCH_SIZE = 256 * 1024 * 1024
REJECTS_SCHEMA = "entry_id long, id string, reason string, raw string"


def _logs_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(prepare(spark), base_dir, "app_logs", bytes_per_trigger=BATCH_SIZE)


def _binlog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(prepare(spark), base_dir, "binlog_entries", bytes_per_trigger=BATCH_SIZE)


def _run_all(queries) -> None:
    for q in queries:
        J.run(q)


def dau_stream(spark: SparkSession, base_dir: str, delay: str = J.DEFAULT_DELAY) -> DataFrame:
    """The dau table kept by the stream, plus launches recovered after it."""
    root = job_folder(spark, "dau_stream")
    _run_all(J.start_dau_stream(_logs_stream(spark, base_dir), f"{root}/dau", f"{root}/rejects", f"{root}/_checkpoint", delay))
    J.reconcile_dau(spark, read_table(spark, base_dir, "app_logs"), f"{root}/dau", f"{root}/dau_late")
    return J.read_dau(spark, f"{root}/dau", f"{root}/dau_late")


def dau_by_hour_area_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newly active devices per day, hour and area, kept live as startup logs stream in."""
    root = job_folder(spark, "dau_by_hour_area")
    J.run(J.start_dau_by_hour_area(_logs_stream(spark, base_dir), root, f"{root}/_checkpoint"))
    return J.read_dau_by_hour_area(spark, root)


def live_hourly_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches, devices and new devices per hour bucket, kept live as startup logs stream in."""
    root = job_folder(spark, "hourly_buckets")
    J.run(J.start_hourly_buckets(_logs_stream(spark, base_dir), root, f"{root}/_checkpoint"))
    return J.read_hourly_buckets(spark, root)


def event_stream_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and devices per minute and event kind, kept live as event logs stream in."""
    root = job_folder(spark, "event_minutes")
    J.run(J.start_event_minutes(_logs_stream(spark, base_dir), root, f"{root}/_checkpoint"))
    return J.read_event_minutes(spark, root)


def order_amount_stream_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per creation hour, kept live as order inserts stream in."""
    root = job_folder(spark, "order_hourly")
    J.run(J.start_order_hourly(_binlog_stream(spark, base_dir), root, f"{root}/_checkpoint"))
    return J.read_order_hourly(spark, root)


def live_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day active devices, orders and revenue, kept live from both streams."""
    root = job_folder(spark, "live_totals")
    _run_all(J.start_live_totals(_logs_stream(spark, base_dir), _binlog_stream(spark, base_dir), root, f"{root}/_checkpoint"))
    return J.read_live_totals(spark, root)


def device_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device sessions split by 30 minutes of silence, kept live as app logs stream in."""
    root = job_folder(spark, "sessions")
    J.run(J.start_sessions(_logs_stream(spark, base_dir), root, f"{root}/_checkpoint"))
    return J.read_sessions(spark, root)


def device_sessions_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day, their median length and items per session, from the stored sessions table."""
    return daily_summary(device_sessions(spark, base_dir))


def start_orders_stream(raw_binlog: DataFrame, orders_dir: str, rejects_dir: str, checkpoint: str, once: bool = True):
    """The orders table as a stream: the same parsing as the batch job, appended by create_date.

    Replayed entries are dropped within a watermark on execution time, so the
    dedupe state stays bounded. An entry behind the watermark is dropped, be it a
    copy or an original; ``reconcile_orders`` and ``reconcile_order_rejects`` file
    the originals.
    """
    classified = O.classify_orders(
        raw_binlog.withWatermark("executed_at", J.DEFAULT_DELAY).dropDuplicatesWithinWatermark(["entry_id"]),
        distinct=False,
    )
    good = O.orders_from_classified(classified.where(F.col("reason").isNull())).select(*O.ORDER_COLUMNS)
    bad = classified.where(F.col("reason").isNotNull()).select(
        "entry_id", F.col("img")["id"].alias("id"), "reason", F.to_json("img").alias("raw")
    )
    trig = {"availableNow": True} if once else {"processingTime": "5 seconds"}
    q1 = good.writeStream.format("parquet").partitionBy("create_date").option(
        "checkpointLocation", f"{checkpoint}/orders").trigger(**trig).start(orders_dir)
    q2 = bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trig).start(rejects_dir)
    return [q1, q2]


def read_orders(spark: SparkSession, orders_dir: str, late_dir: str) -> DataFrame:
    """The orders table as readers see it: the stream's rows and the late ones filed after it."""
    stored = [spark.read.schema(ORDERS_SCHEMA).parquet(d) for d in (orders_dir, late_dir) if J.exists(spark, d)]
    empty = spark.createDataFrame([], ORDERS_SCHEMA)
    return reduce(DataFrame.unionByName, stored, empty).select(*O.ORDER_COLUMNS)


def reconcile_orders(spark: SparkSession, binlog: DataFrame, orders_dir: str, late_dir: str) -> None:
    """File the valid orders whose entries the stream dropped as too late, under their own creation date."""
    seen = read_orders(spark, orders_dir, late_dir).select("entry_id").distinct()
    missing = O.orders(binlog).join(seen, "entry_id", "left_anti").select(*O.ORDER_COLUMNS)
    append_partitioned(missing, late_dir, "create_date")


def read_order_rejects(spark: SparkSession, rejects_dir: str, late_dir: str) -> DataFrame:
    """The invalid orders as readers see them: those of the stream and the late ones filed after it."""
    stored = [spark.read.schema(REJECTS_SCHEMA).parquet(d) for d in (rejects_dir, late_dir) if J.exists(spark, d)]
    return reduce(DataFrame.unionByName, stored, spark.createDataFrame([], REJECTS_SCHEMA))


def reconcile_order_rejects(spark: SparkSession, binlog: DataFrame, rejects_dir: str, late_dir: str) -> None:
    """File the invalid orders whose entries the stream dropped as too late. Filing again adds nothing."""
    seen = read_order_rejects(spark, rejects_dir, late_dir).select("entry_id").distinct()
    O.order_rejects(binlog).join(seen, "entry_id", "left_anti").write.mode("append").parquet(late_dir)


def orders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """orders_from_change_log run as a stream, with late orders and late invalid ones filed after it."""
    root = job_folder(spark, "orders_stream")
    binlog = read_table(spark, base_dir, "binlog_entries")
    _run_all(start_orders_stream(_binlog_stream(spark, base_dir), f"{root}/orders", f"{root}/rejects", f"{root}/_checkpoint"))
    reconcile_orders(spark, binlog, f"{root}/orders", f"{root}/orders_late")
    reconcile_order_rejects(spark, binlog, f"{root}/rejects", f"{root}/rejects_late")
    return read_orders(spark, f"{root}/orders", f"{root}/orders_late")
