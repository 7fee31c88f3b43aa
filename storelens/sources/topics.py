"""Message topics: Kafka when its connector is on the classpath, folders otherwise.

A topic carries unkeyed JSON strings. The Kafka variants need the
``spark-sql-kafka`` package; the folder variants keep one text folder per
topic and have the same shape (a ``value`` string column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.logs import parse_object


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Stream one Kafka topic as ``value`` strings; offsets live in the query's checkpoint."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(F.col("value").cast("string").alias("value"))
    )


def write_topic(routed: DataFrame, servers: str, checkpoint: str) -> StreamingQuery:
    """Publish rows (topic, value) to the Kafka topic each row names."""
    return (
        routed.select("topic", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_topic_folder(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Stream a topic kept as a folder of text files, one JSON message per line."""
    return spark.readStream.schema("value string").text(f"{root}/topic={topic}")


def write_topic_folders(routed: DataFrame, root: str) -> None:
    """Write rows (topic, value) as one text folder per topic."""
    routed.select("topic", "value").write.mode("append").partitionBy("topic").text(root)


def append_json(docs: DataFrame, schema: str, path: str, partition_col: str, rejects_path: str) -> None:
    """Append ready-made JSON documents (``value``) to a table under its schema.

    Documents that are not one JSON object go to ``rejects_path`` as they came.
    """
    parsed = docs.select("value", F.explode(F.array(parse_object(F.col("value"), f"struct<{schema}>"))).alias("d"))
    parsed.where("d IS NOT NULL").select("d.*").write.mode("append").partitionBy(partition_col).parquet(path)
    parsed.where("d IS NULL").select("value").write.mode("append").parquet(rejects_path)
