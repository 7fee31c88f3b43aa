"""Mergeable approximate aggregates.

Distinct devices are estimated with HyperLogLog sketches (Spark's
``hll_sketch_agg``): each sketch is built per group on the map side, merged
in the shuffle, and can be stored and unioned later with ``hll_union_agg``.
The estimate depends only on the set of ids, not on row order, batching or
repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the register count; 2^14 registers give about 0.8% relative error.
HLL_LG_K = 14


def distinct_estimate(df: DataFrame, keys: list[str], id_col: str, out: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(id_col), HLL_LG_K)).cast("double").alias(out)
    )


def daily_sketches(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Stored form: one binary sketch per group, for later unions."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(id_col), HLL_LG_K).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate")
    )


def heavy_hitters(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Items drawing at least ``share`` of a day's clicks, with their click counts.

    Counts per (day, item) are exact: the grouped count is combined map-side,
    so its shuffle is bounded by days x items however hot an item is. Each
    window partition holds one day's items only.
    """
    per_item = clicks.groupBy("log_date", "itemid").agg(F.count_distinct("log_id").alias("clicks_estimate"))
    day_total = F.sum("clicks_estimate").over(Window.partitionBy("log_date"))
    return per_item.withColumn("_c", day_total).where(F.col("clicks_estimate") >= F.col("_c") * share).select(
        "log_date", "itemid", "clicks_estimate"
    )
