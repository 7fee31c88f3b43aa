"""Dense 1-based ranks over a whole DataFrame without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned and sorted by the ranking order, the
sorted result is checkpointed so that its partitions are fixed, and each row's
rank is its partition's offset (a running sum over one count per partition)
plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order`` (ties broken arbitrarily but stably)."""
    checkpoint_root(df.sparkSession)
    # A per-row tie-breaker lets the range partitioner split runs of equal
    # keys (such as repeated rows) instead of sending each run to one task.
    tie = F.monotonically_increasing_id().alias("_tie")
    ordered = df.select("*", tie).orderBy(*order, F.col("_tie")).drop("_tie").checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded frame, so its window and broadcast are cheap.
    before = F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = counts.select("_pid", before.alias("_offset"))
    first_id = F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_mono") - first_id + 1).cast("bigint"))
        .drop("_pid", "_mono", "_offset")
    )
