"""Readers for the shop's feeds and warehouse tables.

Every table is read under an explicit schema so that column types never
depend on inference, and so that Spark can prune columns and push filters
into the Parquet scan. A warehouse folder holds one ``<name>.parquet`` per
table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COL = "struct<name:string,value:string,is_null:boolean,updated:boolean>"

SCHEMAS: dict[str, str] = {
    # One message as the log collector received it.
    "app_logs": "log_id bigint, received_at timestamp, collector string, body string",
    # One entry of the shop database's change log.
    "binlog_entries": (
        "entry_id bigint, binlog_file string, log_pos bigint, executed_at timestamp, "
        "entry_type string, schema_name string, table_name string, event_type string, "
        f"rows array<struct<before:array<{_COL}>,after:array<{_COL}>>>"
    ),
    # One user's purchases of one SKU on one warehouse day.
    "sale_detail_daycount": (
        "user_id string, sku_id string, user_gender string, user_age string, "
        "user_level string, sku_price decimal(16,2), sku_name string, sku_tm_id string, "
        "sku_category1_id string, sku_category2_id string, sku_category3_id string, "
        "sku_category1_name string, sku_category2_name string, sku_category3_name string, "
        "spu_id string, sku_num bigint, order_count int, order_amount decimal(16,2), dt string"
    ),
    "order_detail": (
        "id bigint, order_id bigint, user_id bigint, sku_id bigint, sku_name string, "
        "order_price decimal(10,2), sku_num bigint, create_time timestamp"
    ),
    "user_info": (
        "id bigint, login_name string, nick_name string, name string, phone_num string, "
        "email string, gender string, birthday date, user_level string, "
        "create_time timestamp, operate_time timestamp"
    ),
    "sku_info": (
        "id bigint, spu_id bigint, price decimal(10,2), sku_name string, sku_desc string, "
        "weight double, tm_id bigint, category3_id bigint, create_time timestamp"
    ),
    "category_tree": (
        "category3_id bigint, category3_name string, category2_id bigint, "
        "category2_name string, category1_id bigint, category1_name string"
    ),
    "analyzer_words": "word string, added_at timestamp",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder under its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one table's files as a stream, in file order, one file per trigger.

    With ``bytes_per_trigger`` a trigger takes as many files as fit in that size, and
    one at least, so that a feed of many small files needs few triggers.

    The table is one file, a folder of files, or several of either whose names begin
    with its own. New files that land there are picked up by the next micro-batch.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(schema_of(name))
        .option(*limit)
        .parquet(os.path.join(base_dir, f"{name}*.parquet"))
    )
