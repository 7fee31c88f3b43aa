"""Orders credited to the app channel through which the buyer last opened the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, key: str, at: str, order: list[str], value: str) -> DataFrame:
    """An as-of join: adds to each row of ``left`` the ``value`` of its key's latest row in ``right`` that is not after it.

    Both sides have ``key`` and the timestamp ``at``; ``order`` lists columns of ``right`` that
    break ties, largest last. Rows of both sides are put in order hour by hour, so that a busy
    key is spread over tasks. What an hour starts with comes from one row per key and
    hour. Rows of ``left`` without a key or a match get null.
    """
    hour = F.date_trunc("hour", at).alias("_hour")
    found = F.struct(F.col(at).alias("at"), *order, F.col(value).alias("value"))
    known = right.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), hour, F.col(at).alias("_at"), found.alias("_found"))
    asked = left.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), hour, F.col(at).alias("_at"), F.struct(*left.columns).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True)

    # At equal times the rows of the right side come first, in their order.
    in_hour = Window.partitionBy("_key", "_hour").orderBy("_at", F.col("_row").isNotNull(), "_found")
    here = both.withColumn("_here", F.last("_found", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).where("_row IS NOT NULL")

    hours = both.groupBy("_key", "_hour").agg(F.max("_found").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("_key", "_hour", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    joined = here.join(carried, ["_key", "_hour"]).select("_row.*", F.coalesce("_here", "_carried")["value"].alias(value))
    missing = left.where(F.col(key).isNull()).withColumn(value, F.lit(None).cast(right.schema[value].dataType))
    return joined.unionByName(missing)


def channel_revenue(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Per creation date and channel: orders, distinct buyers and revenue.

    An order belongs to the channel of its buyer's latest launch that is not after it,
    or to no channel.
    """
    placed = orders.select("create_date", "user_id", "total_amount", F.col("create_time").cast("timestamp").alias("at"))
    opened = launches.select(F.col("uid").alias("user_id"), F.col("event_time").alias("at"), "log_id", "ch")
    credited = latest_before(placed, opened, "user_id", "at", ["log_id"], "ch")
    return credited.groupBy("create_date", "ch").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("total_amount").cast("decimal(28,2)").alias("amount")
    )
