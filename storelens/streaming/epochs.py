"""Idempotent micro-batch tables for ``foreachBatch`` sinks.

Each micro-batch writes its rows under ``epoch=<id>`` in overwrite mode, so
a batch replayed after a failure replaces its own earlier attempt and never
adds rows twice. Readers take all epochs, or those before a given one, and
the latest version of each key when a table holds refreshed aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(df: DataFrame, path: str, epoch: int, partition_col: str | None = None) -> None:
    """Write one micro-batch's rows; those of a date come together, in a few files and not one from every task."""
    w = df.hint("rebalance", partition_col).write.partitionBy(partition_col) if partition_col else df.write
    w.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def read_epochs(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows of an epoch table (schema without ``epoch``); optionally only older epochs. None before the first epoch."""
    if not has_epochs(spark, path):
        return spark.createDataFrame([], f"{schema}, epoch bigint")
    df = spark.read.schema(f"{schema}, epoch bigint").option("basePath", path).parquet(path)
    if before is not None:
        df = df.where(F.col("epoch") < F.lit(before))
    return df


def has_epochs(spark: SparkSession, path: str) -> bool:
    """Whether any epoch was written yet (a listing of the folder, not a data scan)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and len(fs.listStatus(jvm_path)) > 0


def fresh_keys(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], part_col: str, schema: str, epoch: int) -> DataFrame:
    """Rows of this micro-batch whose key no earlier epoch holds, one per key.

    The earlier epochs are read only for the partitions (days) the batch
    touches, and the batch is reduced to one row per key before the anti
    join, so the work follows the batch, not the table. When there are earlier
    epochs, ``rows`` is read twice, first for its days: see ``keep_if_reread``.
    """
    batch = rows.dropDuplicates(keys)
    if not has_epochs(spark, path):
        return batch
    day = F.col(part_col).cast("string")  # Python has no dates after the year 9999
    days = [r[0] for r in rows.select(day).distinct().collect()]
    seen = read_epochs(spark, path, schema, before=epoch).where(day.isin(days)).select(*keys)
    return batch.join(seen, keys, "left_anti")


def keep_if_reread(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """``rows``, persisted if ``fresh_keys`` will read them twice, so that a feed is read and parsed once."""
    return rows.persist() if has_epochs(spark, path) else rows


def summed(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each group: the sum of its increments over all epochs."""
    return df.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
