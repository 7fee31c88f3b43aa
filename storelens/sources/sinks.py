"""Writers for the date-partitioned serving and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows to a Parquet table partitioned by a date column.

    The rebalance hint lets adaptive execution group rows by partition value
    while splitting large partitions and merging small ones, so each day is
    written as a few right-sized files rather than one file per task.
    """
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def read_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by these jobs under its known schema."""
    return spark.read.schema(schema).parquet(path)
