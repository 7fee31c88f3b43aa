"""JSON messages of the shop's topics, and what can be read back from their text alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import logs as L
from storelens.functions.text import camel_name
from storelens.operators import orders as O
from storelens.sources.change_log import image_type, select_entries

ORDER_TOPIC = "order"
#: Columns of the order table that the orders table is made of.
_ORDER_INPUT = ["id", "user_id", "area", "consignee", "consignee_tel", "order_status", "payment_way", "total_amount", "create_time"]


def order_messages(binlog: DataFrame) -> DataFrame:
    """One JSON message per inserted order row: entry_id, row_index, value.

    Every column of the row is a key in camel case, with its text as written or null. Where
    two columns give one key, the last counts. Replayed entries are dropped after the
    messages are made, so the shuffle carries each order's text once.
    """
    entries = select_entries(binlog, tables=["order_info"], events=["INSERT"], distinct=False)
    named = F.transform(
        F.coalesce(F.col("r.after"), F.array().cast(image_type())),
        lambda c: F.struct(camel_name(c["name"]).alias("key"), F.when(~c["is_null"], c["value"]).alias("value")),
    )
    value = F.to_json(F.map_from_entries(named), {"ignoreNullFields": "false"})
    rows = entries.select("entry_id", F.posexplode("rows").alias("row_index", "r"))
    return rows.select("entry_id", "row_index", value.alias("value")).dropDuplicates(["entry_id", "row_index"])


def launches_of_messages(messages: DataFrame) -> DataFrame:
    """Startup messages with their device and time: value, mid, event_time, log_date; nulls where a message is no launch."""
    parsed = messages.select("value", F.explode(F.array(L.parse_object(F.col("value"), "struct<mid:string,ts:bigint>"))).alias("j"))
    mid = L.device_id(F.col("j"), F.col("value"))
    at = F.timestamp_millis(F.col("j.ts"))
    good = mid.isNotNull() & at.isNotNull()
    return parsed.select("value", F.when(good, mid).alias("mid"), F.when(good, at).alias("event_time")).withColumn("log_date", F.to_date("event_time"))


def orders_of_messages(messages: DataFrame) -> DataFrame:
    """Order messages with the fields of the orders table and a reject ``reason``, null for valid orders."""
    parsed = messages.select("value", F.explode(F.array(L.parse_object(F.col("value"), "map<string,string>"))).alias("m"))
    pairs = [x for name in _ORDER_INPUT for x in (F.lit(name), F.col("m")[camel_name(F.lit(name))])]
    classified = O.classify_images(parsed.select("value", F.create_map(*pairs).alias("img")))
    return classified.select("value", "reason", *O.order_fields())
