"""Dashboard queries that combine app activity with order revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import activity as A
from storelens.operators import app_logs as AL
from storelens.operators import orders as O
from storelens.plans.activity import _logs, daily_dau, dau_records
from storelens.plans.common import DEFAULT_DAY, as_date
from storelens.plans.orders import daily_revenue, orders_from_change_log, valid_orders


def daily_totals(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Three rows for one day: dau, newMid and orderAmount, in that order.

    Active and new devices come from one pass over the launches: per device,
    the first launch date and whether it launched on the day.
    """
    d = F.lit(as_date(day))
    launches = AL.launches(_logs(spark, base_dir))
    per_device = launches.groupBy("mid").agg(
        F.min("log_date").alias("first_date"), F.max((F.col("log_date") == d).cast("int")).alias("on_day")
    )
    devices = per_device.agg(
        F.count_if(F.col("on_day") == 1).alias("dau"), F.count_if(F.col("first_date") == d).alias("new")
    )
    amount = valid_orders(spark, base_dir).where(F.col("create_date") == d).agg(
        O.money_as_double(F.sum("total_amount")).alias("value")
    )
    parts = [
        devices.select(F.lit(1).alias("position"), F.lit("dau").alias("id"), F.col("dau").cast("double").alias("value")),
        devices.select(F.lit(2).alias("position"), F.lit("newMid").alias("id"), F.col("new").cast("double").alias("value")),
        amount.select(F.lit(3).alias("position"), F.lit("orderAmount").alias("id"), F.col("value").cast("double")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _device_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per launch date: active devices and devices launching for the first time.

    One shuffle makes the (device, date) pairs; a window over each device's
    dates (bounded by the days it was active) marks its first one.
    """
    from pyspark.sql import Window

    pairs = AL.launches(_logs(spark, base_dir)).select("mid", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("mid"))
    return (
        pairs.select("log_date", (F.col("log_date") == first).alias("_first"))
        .groupBy(F.col("log_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("dau"), F.count_if("_first").alias("new_devices"))
    )


def _day_span(*frames: DataFrame) -> DataFrame:
    days = None
    for f in frames:
        d = f.select("day")
        days = d if days is None else days.unionByName(d)
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return A.date_spine(bounds, "lo", "hi", "day")


def daily_totals_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices, new devices and order revenue for every day at once, with no gaps."""
    devices = _device_days(spark, base_dir)
    rev = daily_revenue(valid_orders(spark, base_dir)).withColumnRenamed("create_date", "day")
    spine = _day_span(devices, rev)
    j = spine.join(devices, "day", "left").join(rev, "day", "left")
    return j.select(
        "day",
        F.coalesce("dau", F.lit(0).cast("bigint")).alias("dau"),
        F.coalesce("new_devices", F.lit(0).cast("bigint")).alias("new_devices"),
        O.money_as_double(F.col("amount_exact")).alias("order_amount"),
    )


def hourly_series_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense hourly series of newly active devices and order revenue for every day at once."""
    dau = A.first_launch_hours(AL.launches(_logs(spark, base_dir)))
    dau_h = dau.groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("dau")
    )
    rev_h = valid_orders(spark, base_dir).groupBy(
        F.col("create_date").alias("day"), F.col("create_hour").alias("hour")
    ).agg(F.sum("total_amount").alias("amount_exact"))
    days = _day_span(dau_h, rev_h)
    grid = days.select("day", F.explode(F.array(*[F.lit(f"{h:02d}") for h in range(24)])).alias("hour"))
    j = grid.join(dau_h, ["day", "hour"], "left").join(rev_h, ["day", "hour"], "left")
    return j.select(
        "day", "hour",
        F.coalesce("dau", F.lit(0).cast("bigint")).alias("dau"),
        O.money_as_double(F.col("amount_exact")).alias("order_amount"),
    )


def revenue_per_active_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, order revenue next to active devices and revenue per device."""
    launches = AL.launches(_logs(spark, base_dir))
    dau = daily_dau(launches).withColumnRenamed("log_date", "day")
    rev = daily_revenue(valid_orders(spark, base_dir)).withColumnRenamed("create_date", "day")
    j = dau.join(rev, "day", "full")
    amount = O.money_as_double(F.col("amount_exact"))
    dau_c = F.coalesce("dau", F.lit(0).cast("bigint"))
    return j.select(
        "day",
        dau_c.alias("dau"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        amount.alias("amount"),
        F.when(dau_c > 0, amount / dau_c).alias("per_device"),
    )


def area_activity_vs_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and area, newly active devices beside orders and revenue; null areas match each other."""
    dau = A.dau_records(AL.launches(_logs(spark, base_dir)))
    dev = dau.groupBy(F.col("log_date").alias("day"), F.col("area").alias("area")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    rev = valid_orders(spark, base_dir).groupBy(
        F.col("create_date").alias("day"), F.col("area").alias("o_area")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount_exact")).withColumnRenamed(
        "day", "o_day"
    )
    cond = (dev["day"] == rev["o_day"]) & dev["area"].eqNullSafe(rev["o_area"])
    j = dev.join(rev, cond, "full")
    return j.select(
        F.coalesce("day", "o_day").alias("day"),
        F.when(F.col("day").isNotNull(), F.col("area")).otherwise(F.col("o_area")).alias("area"),
        F.coalesce("devices", F.lit(0).cast("bigint")).alias("devices"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        O.money_as_double(F.col("amount_exact")).alias("amount"),
    )


HOURLY_METRICS = ("dau", "orderAmount")


def hourly_comparison(spark: SparkSession, base_dir: str, metric: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The dashboard's hourly chart: metric 'dau' or 'orderAmount', today against the day before."""
    from storelens.plans.activity import dau_hourly_comparison
    from storelens.plans.orders import order_amount_hourly_comparison

    if metric == "dau":
        return dau_hourly_comparison(spark, base_dir, day)
    if metric == "orderAmount":
        return order_amount_hourly_comparison(spark, base_dir, day)
    raise ValueError(f"metric must be one of {HOURLY_METRICS}, got {metric!r}")


def totals_response(totals: DataFrame) -> DataFrame:
    """The totals as one JSON array of {id, name, value} in position order.

    ``totals`` has one row per metric (three), gathered into one row.
    """
    names = {"dau": "active devices", "newMid": "new devices", "orderAmount": "order revenue"}
    from storelens.functions.text import label

    items = F.array_sort(F.collect_list(F.struct("position", "id", label(F.col("id"), names).alias("name"), "value")))
    return totals.agg(F.to_json(F.transform(items, lambda e: e.dropFields("position"))).alias("json"))


def hourly_response(hourly: DataFrame) -> DataFrame:
    """The hourly chart as one JSON object {today: {hour: v}, yesterday: {hour: v}} over 24 rows."""
    today = F.map_from_entries(F.collect_list(F.struct("hour", "today")))
    yesterday = F.map_from_entries(F.collect_list(F.struct("hour", "yesterday")))
    return hourly.agg(F.to_json(F.struct(today.alias("today"), yesterday.alias("yesterday"))).alias("json"))


#: Display names of the headline totals, as the dashboard shows them.
TOTAL_NAMES = {"dau": "新增日活", "newMid": "新增设备", "orderAmount": "新增交易额"}


def _by_hour(rows: DataFrame, day: str, hour: str, value: Column) -> DataFrame:
    """(day, hours): the value of each hour with rows, as a map of at most 24 entries."""
    hourly = rows.groupBy(F.col(day).alias("day"), F.col(hour).alias("hour")).agg(value.alias("value"))
    return hourly.groupBy("day").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "value")))).alias("hours"))


def json_answers(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """(day, answer, json): totals and both hourly charts of every day, from the dau and orders tables."""
    days = dau.select(F.col("log_date").alias("day")).union(orders.select("create_date")).distinct()
    per_day = (
        days.join(dau.groupBy(F.col("log_date").alias("day")).agg(F.count(F.lit(1)).alias("dau")), "day", "left")
        .join(dau.groupBy("mid").agg(F.min("log_date").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("newMid")), "day", "left")
        .join(orders.groupBy(F.col("create_date").alias("day")).agg(F.sum("total_amount").alias("orderAmount")), "day", "left")
    )
    items = [
        F.to_json(F.struct(F.lit(k).alias("id"), F.lit(name).alias("name"), F.coalesce(k, F.lit(0)).alias("value")))
        for k, name in TOTAL_NAMES.items()
    ]
    answers = per_day.select("day", F.lit("total").alias("answer"), F.concat(F.lit("["), F.concat_ws(",", *items), F.lit("]")).alias("json"))
    charts = {
        "dau": _by_hour(dau, "log_date", "log_hour", F.count(F.lit(1))),
        "orderAmount": _by_hour(orders, "create_date", "create_hour", F.sum("total_amount")),
    }
    for name, hours in charts.items():
        kind = hours.schema["hours"].dataType.valueType.simpleString()
        none = F.map_from_entries(F.array().cast(f"array<struct<hour:string,value:{kind}>>"))
        before = hours.select(F.date_add("day", 1).alias("day"), F.col("hours").alias("hours_before"))
        chart = F.struct(F.coalesce("hours", none).alias("today"), F.coalesce("hours_before", none).alias("yesterday"))
        joined = days.join(hours, "day", "left").join(before, "day", "left")
        answers = answers.unionByName(joined.select("day", F.lit(name).alias("answer"), F.to_json(chart).alias("json")))
    return answers


def dashboard_json_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day's totals and hourly charts as JSON, answered from stored dau and orders tables."""
    return json_answers(dau_records(spark, base_dir), orders_from_change_log(spark, base_dir))
