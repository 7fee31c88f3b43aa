"""Demand forecasts for stock planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import bind

WEEK = 7
#: Weight of each new day in the level of demand.
SMOOTHING = 0.05
#: A weekday counts as if it had been seen so many more times, with average demand.
USUAL_WEEKS = 6


def forecast_week(history: Column) -> Column:
    """Forecast of the seven days after a daily series: its smoothed level times each weekday's share.

    The level starts at the mean of the series and moves a little with each day. Weekdays
    with little history stay near the average.
    """

    def with_mean(days: Column, mean: Column) -> Column:
        level = F.aggregate(days, mean, lambda now, x: now + SMOOTHING * (x - now))

        def share(weekday: Column) -> Column:
            same = F.filter(days, lambda _, i: i % WEEK == weekday)
            total = F.aggregate(same, F.lit(0.0), lambda a, x: a + x) + USUAL_WEEKS * mean
            return F.coalesce(F.try_divide(total / (F.size(same) + USUAL_WEEKS), mean), F.lit(1.0))

        later = F.sequence(F.lit(0), F.lit(WEEK - 1))
        return bind(level, lambda now: F.transform(later, lambda k: F.greatest(F.lit(0.0), now * share((F.size(days) + k) % WEEK))))

    mean = lambda days: F.aggregate(days, F.lit(0.0), lambda a, x: a + x) / F.size(days)
    return bind(history, lambda days: bind(mean(days), lambda m: with_mean(days, m)))


def daily_series(lines: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Units sold per category on every day between the first and the last one with a line: category3_id, last_day, units.

    Lines are summed per SKU and day before the join. A category has one number a day.
    """
    per_sku = lines.groupBy("sku_id", F.to_date("create_time").alias("day")).agg(F.sum("sku_num").alias("n"))
    skus = sku_info.select(F.col("id").alias("sku_id"), "category3_id")
    daily = per_sku.join(skus, "sku_id").groupBy("category3_id", "day").agg(F.sum("n").cast("double").alias("n"))
    span = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    by_day = daily.groupBy("category3_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day")).withColumn("span", span)
    days = F.sequence(F.col("span.first"), F.col("span.last"))
    units = F.transform(days, lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0.0)))
    return by_day.select("category3_id", F.col("span.last").alias("last_day"), units.alias("units"))


def demand_forecast(lines: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Per category and each of the next seven days, the expected units.

    ``model_error`` is the mean absolute error of the same model for the last seven days, made
    from the days before them; ``mean_error`` that of the mean of those days. Both are null
    when there are no such days.
    """
    n = F.size("units")
    before, held_out = F.slice("units", F.lit(1), n - WEEK), F.slice("units", n - WEEK + 1, F.lit(WEEK))
    mean = F.aggregate(before, F.lit(0.0), lambda a, x: a + x) / F.size(before)
    miss = lambda guess: F.aggregate(F.zip_with(held_out, guess, lambda a, b: F.abs(a - b)), F.lit(0.0), lambda a, x: a + x) / WEEK
    rows = daily_series(lines, sku_info).select(
        "category3_id", "last_day", F.posexplode(forecast_week(F.col("units"))).alias("k", "expected"),
        F.when(n > WEEK, miss(forecast_week(before))).alias("model_error"),
        F.when(n > WEEK, miss(F.array_repeat(mean, WEEK))).alias("mean_error"),
    )
    return rows.select("category3_id", F.date_add("last_day", F.col("k") + 1).alias("day"), F.col("expected").alias("units"), "model_error", "mean_error")
