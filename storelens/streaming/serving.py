"""Lasting dau and orders tables, fed by streams of JSON messages.

Both tables are partitioned by day, then by micro-batch. A batch replaces only its own
partitions, so one that broke off and runs again adds nothing twice. The dau table is a merge:
a batch adds a device's launch only if no earlier batch has one as early on that day, and
readers take the earliest. A batch reads the days it touches, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.logs import utc_hour
from storelens.operators.messages import launches_of_messages, orders_of_messages
from storelens.streaming.jobs import _start_batches, exists

DAU_SCHEMA = "mid string, event_time timestamp, log_date date, batch bigint"
ORDERS_SCHEMA = (
    "id string, user_id string, area string, consignee string, consignee_tel string, order_status string, payment_way string, "
    "total_amount decimal(18,2), create_time timestamp_ntz, create_hour string, create_hour_minute string, create_date date, batch bigint"
)


def _replace_batch(rows: DataFrame, path: str, day: str, batch: int) -> None:
    """Write a batch's rows under its own number, in place of an earlier attempt."""
    writer = rows.withColumn("batch", F.lit(batch)).hint("rebalance", day).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(day, "batch").parquet(path)


def _keep_rejects(rows: DataFrame, path: str, batch: int) -> None:
    rows.write.mode("overwrite").text(f"{path}/batch={batch}")


def start_dau_table(messages: DataFrame, table: str, rejects: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge startup messages (``value``) into the dau table; messages that are no launch go to ``rejects``."""
    spark = messages.sparkSession

    def merge(batch_rows: DataFrame, batch: int) -> None:
        parsed = launches_of_messages(batch_rows).persist()
        firsts = parsed.where("mid IS NOT NULL").groupBy("log_date", "mid").agg(F.min("event_time").alias("event_time"))
        if exists(spark, table):
            days = [r.log_date for r in parsed.where("mid IS NOT NULL").select("log_date").distinct().collect()]
            earlier = spark.read.schema(DAU_SCHEMA).parquet(table).where(F.col("log_date").isin(days) & (F.col("batch") < batch))
            known = earlier.groupBy("log_date", "mid").agg(F.min("event_time").alias("known"))
            joined = firsts.join(known, ["log_date", "mid"], "left")
            firsts = joined.where(F.col("known").isNull() | (F.col("event_time") < F.col("known"))).drop("known")
        _replace_batch(firsts, table, "log_date", batch)
        _keep_rejects(parsed.where("mid IS NULL").select("value"), rejects, batch)
        parsed.unpersist()

    return _start_batches(messages, checkpoint, merge, "dau_table", once)


def start_orders_table(messages: DataFrame, table: str, rejects: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add order messages (``value``) to the orders table; messages that are no valid order go to ``rejects``."""

    def add(batch_rows: DataFrame, batch: int) -> None:
        parsed = orders_of_messages(batch_rows).persist()
        _replace_batch(parsed.where("reason IS NULL").drop("value", "reason"), table, "create_date", batch)
        _keep_rejects(parsed.where("reason IS NOT NULL").select("value"), rejects, batch)
        parsed.unpersist()

    return _start_batches(messages, checkpoint, add, "orders_table", once)


def read_dau_table(spark: SparkSession, table: str) -> DataFrame:
    """Each device's earliest launch per day."""
    rows = spark.read.schema(DAU_SCHEMA).parquet(table)
    return rows.groupBy("log_date", "mid").agg(F.min("event_time").alias("event_time"))


def read_orders_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ORDERS_SCHEMA).parquet(table).drop("batch")


def hourly_board(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Newly active devices, orders and revenue per day and hour that has any."""
    devices = dau.groupBy(F.col("log_date").alias("day"), utc_hour(F.col("event_time")).alias("hour")).agg(F.count(F.lit(1)).alias("dau"))
    revenue = orders.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("order_amount")
    )
    return devices.join(revenue, ["day", "hour"], "full").select(
        "day", "hour", F.coalesce("dau", F.lit(0)).alias("dau"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("order_amount", F.lit(0)).cast("decimal(28,2)").alias("order_amount"),
    )
