"""Tables that grow load by load and survive a failure at any point.

Every load writes a new folder ``load=<number>``. Spark marks a folder once its
write has ended, and only marked folders are read. A load that broke off is passed
over and can simply be run again; nothing needs to be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _load_numbers(spark: SparkSession, path: str, inside: str = "") -> list[int]:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/load=*{inside}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().toString().rsplit("load=", 1)[1].split("/")[0]) for f in found or [])


def complete_loads(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the loads whose write has ended."""
    return _load_numbers(spark, path, "/_SUCCESS")


def next_load(spark: SparkSession, *paths: str) -> int:
    """A number above every load begun in any of the tables."""
    return 1 + max((n for p in paths for n in _load_numbers(spark, p)), default=-1)


def write_load(df: DataFrame, path: str, number: int, partition_col: str | None = None) -> None:
    """Write one load, grouped by a date column if one is given."""
    writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col) if partition_col else df.write
    writer.parquet(f"{path}/load={number}")


def read_loads(spark: SparkSession, path: str, schema: str, numbers: list[int]) -> DataFrame:
    """The rows of some loads, under the table's known schema."""
    if not numbers:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/load={n}" for n in numbers))
    return rows.select(*spark.createDataFrame([], schema).columns)
