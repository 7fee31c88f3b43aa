"""Queries that publish the shop's messages to topics, and tables kept from these topics."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import app_logs as AL
from storelens.operators import messages as M
from storelens.session import job_folder, prepare
from storelens.sources.tables import read_table
from storelens.sources.topics import read_topic_folder, write_topic_folders
from storelens.streaming import serving
from storelens.streaming.jobs import run


def publish_order_messages(spark: SparkSession, base_dir: str, topics_dir: str | None = None) -> DataFrame:
    """Publish every inserted order row to the order topic and return the messages with their origin."""
    made = job_folder(prepare(spark), "order_messages")
    M.order_messages(read_table(spark, base_dir, "binlog_entries")).write.parquet(made)
    messages = spark.read.schema("entry_id bigint, row_index int, value string").parquet(made)
    write_topic_folders(messages.select(F.lit(M.ORDER_TOPIC).alias("topic"), "value"), topics_dir or job_folder(spark, "topics"))
    return messages


def publish_startup_messages(spark: SparkSession, base_dir: str, topics_dir: str) -> None:
    """Publish every received launch log, stamped with its receipt time, to the startup topic."""
    logs = read_table(prepare(spark), base_dir, "app_logs")
    routed = AL.stamp_and_route(logs.where(AL.may_have_type(F.col("body"), AL.STARTUP)))
    write_topic_folders(routed.where(F.col("topic") == AL.STARTUP), topics_dir)


def load_topics(spark: SparkSession, topics_dir: str, tables_dir: str) -> DataFrame:
    """Bring the dau and orders tables up to date with all messages published so far, and read the hourly board.

    Both tables and the progress of both streams stay in ``tables_dir``, so the next call
    continues where this one ended, however it ended.
    """
    prepare(spark)
    jobs = [(AL.STARTUP, serving.start_dau_table, "dau"), (M.ORDER_TOPIC, serving.start_orders_table, "orders")]
    queries = [
        start(read_topic_folder(spark, topics_dir, topic), f"{tables_dir}/{name}", f"{tables_dir}/{name}_rejects", f"{tables_dir}/_{name}_checkpoint")
        for topic, start, name in jobs
    ]
    # One table's failure doesn't stop the other; it is raised once both have ended.
    failures = []
    for query in queries:
        try:
            run(query)
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]
    return serving.hourly_board(serving.read_dau_table(spark, f"{tables_dir}/dau"), serving.read_orders_table(spark, f"{tables_dir}/orders"))


def topics_to_serving_tables(spark: SparkSession, base_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Publish the launches and orders, load both topics into lasting tables and read the hourly board from them."""
    topics = job_folder(spark, "topics")
    publish_startup_messages(spark, base_dir, topics)
    publish_order_messages(spark, base_dir, topics)
    return load_topics(spark, topics, tables_dir or job_folder(spark, "serving"))
