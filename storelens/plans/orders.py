"""Queries over the order database's change log: the orders table, its
rejects, table replicas and revenue measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import mask_phone
from storelens.operators import activity as A
from storelens.operators import app_logs as AL
from storelens.operators import orders as O
from storelens.operators import replica as R
from storelens.operators.attribution import channel_revenue
from storelens.plans.common import DEFAULT_DAY, as_date, at_least
from storelens.session import job_folder, prepare
from storelens.sources.change_log import change_rows
from storelens.sources.sinks import append_partitioned, read_back
from storelens.sources.tables import read_table

ORDERS_SCHEMA = (
    "entry_id bigint, id string, user_id string, area string, consignee string, "
    "consignee_tel string, order_status string, payment_way string, total_amount decimal(18,2), "
    "create_time timestamp_ntz, create_hour string, create_hour_minute string, create_date date"
)


def _binlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(prepare(spark), base_dir, "binlog_entries")


def valid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid inserted orders from the change log, parsed and masked."""
    return O.orders(_binlog(spark, base_dir))


def orders_from_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append valid orders to the orders table by create_date; rejects go apart."""
    root = job_folder(spark, "orders")
    classified = O.classify_orders(_binlog(spark, base_dir)).checkpoint(eager=True)
    good = O.orders_from_classified(classified.where(F.col("reason").isNull())).drop("executed_at")
    append_partitioned(good, f"{root}/orders", "create_date")
    bad = classified.where(F.col("reason").isNotNull()).select(
        "entry_id", F.col("img")["id"].alias("id"), "reason", F.to_json("img").alias("raw")
    )
    bad.write.parquet(f"{root}/rejects")
    return read_back(spark, f"{root}/orders", ORDERS_SCHEMA).select(*O.ORDER_COLUMNS)


def order_change_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine inserted order rows lacking an id, a numeric amount or a full creation time."""
    root = job_folder(spark, "order_rejects")
    O.order_rejects(_binlog(spark, base_dir)).write.parquet(root)
    return read_back(spark, root, "entry_id bigint, id string, reason string, raw string")


def change_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log flattened to one record per changed row with before and after maps."""
    return change_rows(_binlog(spark, base_dir))


def _replica(spark: SparkSession, base_dir: str, table: str, table_dir: str | None) -> DataFrame:
    state_dir = table_dir or job_folder(spark, f"{table}_replica")
    return R.current_rows(spark.read.parquet(R.refresh_replica(spark, _binlog(spark, base_dir), table, state_dir)))


def order_info_replica(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current state of the order table after applying every insert, update and delete.

    With a lasting ``table_dir``, a run applies only entries newer than the last one applied.
    """
    rows = _replica(spark, base_dir, "order_info", table_dir)
    img = F.col("img")
    return rows.select(
        "id",
        img["order_status"].alias("order_status"),
        img["user_id"].alias("user_id"),
        img["total_amount"].try_cast(O.MONEY).alias("total_amount"),
        img["create_time"].alias("create_time"),
        img["operate_time"].alias("operate_time"),
        img["tracking_no"].alias("tracking_no"),
        mask_phone(img["consignee_tel"]).alias("consignee_tel"),
        "last_entry_id",
    )


def user_info_replica(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current state of the user table after applying every insert, update and delete.

    With a lasting ``table_dir``, a run applies only entries newer than the last one applied.
    """
    rows = _replica(spark, base_dir, "user_info", table_dir)
    img = F.col("img")
    return rows.select(
        "id",
        *[img[c].alias(c) for c in ["login_name", "gender", "birthday", "user_level"]],
        mask_phone(img["phone_num"]).alias("phone_num"),
        img["create_time"].alias("create_time"),
        img["operate_time"].alias("operate_time"),
        "last_entry_id",
    )


def order_amount_hourly_comparison(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Order revenue per creation hour of a day, next to the same for the day before."""
    d = as_date(day)
    orders = valid_orders(spark, base_dir)
    hourly = A.versus_previous_day(orders, "create_date", "create_hour", d, F.col("total_amount"))
    dense = A.dense_hours(spark, hourly, ["today", "yesterday"])
    return dense.select("hour", F.col("today").cast("double"), F.col("yesterday").cast("double"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Valid orders and exact revenue per creation date."""
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount_exact")
    )


def order_amount_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily order revenue with the percent change against the calendar day before."""
    daily = daily_revenue(valid_orders(spark, base_dir)).select(
        "create_date", F.col("amount_exact").alias("amount")
    )
    out = A.change_against_previous_day(daily, "create_date", "amount")
    return out.select("create_date", F.col("amount").cast("double"), "change_pct")


def order_amount_by_area(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, band_width: int = 100) -> DataFrame:
    """Orders and revenue per area for one day, with a band index for map shading."""
    d = as_date(day)
    at_least("band_width", band_width, 1)
    orders = valid_orders(spark, base_dir).where(F.col("create_date") == F.lit(d))
    per_area = orders.groupBy("area").agg(
        F.count(F.lit(1)).alias("orders"), O.money_as_double(F.sum("total_amount")).alias("amount")
    )
    return per_area.select(
        "area", "orders", "amount", F.floor(F.col("orders") / F.lit(band_width)).cast("bigint").alias("band")
    )


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order status changes seen in updates, by old and new status."""
    return O.status_transitions(_binlog(spark, base_dir))


def user_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: orders, exact revenue and first and last order times."""
    return O.user_summary(valid_orders(spark, base_dir))


def order_payment_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: orders paid and unpaid, matching inserted orders with inserted payments."""
    binlog = _binlog(spark, base_dir)
    return O.payment_match(binlog, O.orders(binlog))


def late_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation date: how late inserted orders reached the change log."""
    return O.late_audit(valid_orders(spark, base_dir))


def order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per day."""
    return O.amount_quantiles(valid_orders(spark, base_dir))


def user_info_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every user with the time span in which it was valid; the open ones are the current state."""
    table = job_folder(spark, "user_info_history")
    R.versions(R.table_changes(_binlog(spark, base_dir), "user_info")).write.parquet(table)
    img = F.col("img")
    return spark.read.parquet(table).select(
        "id", "version", "valid_from", "valid_to", "entry_id",
        *[img[c].alias(c) for c in ["login_name", "gender", "birthday", "user_level"]],
        mask_phone(img["phone_num"]).alias("phone_num"),
        img["create_time"].alias("create_time"),
        img["operate_time"].alias("operate_time"),
    )


def order_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation day and status, the orders that reached it and the median hours this took."""
    return O.lead_times(_binlog(spark, base_dir))


def order_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, buyers and revenue per creation day and the app channel of the buyer's last launch before ordering."""
    orders = O.orders(_binlog(spark, base_dir))
    return channel_revenue(orders, AL.launches(read_table(spark, base_dir, "app_logs")))
