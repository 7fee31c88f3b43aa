"""Orders from the change log, their rejects, replicas and revenue measures.

Revenue counts inserted orders only: later updates and deletes do not change
it, and an order id inserted twice counts twice. Money is summed as
decimal(18,2) and shown as double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import mask_phone
from storelens.sources.change_log import row_images, select_entries

MONEY = "decimal(18,2)"
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

ORDER_COLUMNS = [
    "entry_id", "id", "user_id", "area", "consignee", "consignee_tel", "order_status",
    "payment_way", "total_amount", "create_time", "create_date", "create_hour", "create_hour_minute",
]


def inserted_images(binlog: DataFrame, table: str, distinct: bool = True) -> DataFrame:
    """After images of inserts on one shop table; ``distinct`` as in ``select_entries``."""
    entries = select_entries(binlog, tables=[table], events=["INSERT"], distinct=distinct)
    return row_images(entries).select("entry_id", "executed_at", "row_index", F.col("after").alias("img"))


def _amount(img: Column) -> Column:
    return img["total_amount"].try_cast(MONEY)


def _wall_clock(text: Column) -> Column:
    return F.when(text.rlike(WALL_CLOCK), text.try_cast("timestamp_ntz"))


def classify_orders(binlog: DataFrame, distinct: bool = True) -> DataFrame:
    """Inserted order images with their parsed fields and a reject reason (null if valid)."""
    parsed = classify_images(inserted_images(binlog, "order_info", distinct))
    return parsed.select("entry_id", "executed_at", "row_index", "img", "total_amount", "create_time", "reason")


def classify_images(imgs: DataFrame) -> DataFrame:
    """Adds the parsed amount and creation time of order images (``img``, a map by column name) and a reject reason."""
    img = F.col("img")
    amount = _amount(img)
    created = _wall_clock(img["create_time"])
    reason = (
        F.when(img["id"].isNull(), "missing_id")
        .when(amount.isNull(), "bad_amount")
        .when(created.isNull(), "bad_time")
    )
    return imgs.select("*", amount.alias("total_amount"), created.alias("create_time"), reason.alias("reason"))


def orders(binlog: DataFrame) -> DataFrame:
    """Valid inserted orders: phone masked, amount typed, creation time split.

    Replayed copies are dropped last, so that the shuffle carries the order
    fields that a job reads and not whole row images.
    """
    c = classify_orders(binlog, distinct=False).where(F.col("reason").isNull())
    return orders_from_classified(c).dropDuplicates(["entry_id", "row_index"]).drop("row_index")


def orders_from_classified(c: DataFrame) -> DataFrame:
    return c.select("entry_id", *order_fields(), "executed_at", "row_index")


def order_fields() -> list[Column]:
    """The fields of the orders table, from classified images."""
    img = F.col("img")
    ct = F.col("create_time")
    return [
        img["id"].alias("id"),
        img["user_id"].alias("user_id"),
        img["area"].alias("area"),
        img["consignee"].alias("consignee"),
        mask_phone(img["consignee_tel"]).alias("consignee_tel"),
        img["order_status"].alias("order_status"),
        img["payment_way"].alias("payment_way"),
        F.col("total_amount"),
        ct.alias("create_time"),
        F.to_date(ct).alias("create_date"),
        F.date_format(ct, "HH").alias("create_hour"),
        F.date_format(ct, "HH:mm").alias("create_hour_minute"),
    ]


def order_rejects(binlog: DataFrame) -> DataFrame:
    """Inserted order images failing a check, with the first failing reason and raw image."""
    return classify_orders(binlog).where(F.col("reason").isNotNull()).select(
        "entry_id", F.col("img")["id"].alias("id"), "reason", F.to_json("img").alias("raw")
    )


def money_as_double(total: Column) -> Column:
    return F.coalesce(total, F.lit(0).cast(MONEY)).cast("double")


def status_transitions(binlog: DataFrame) -> DataFrame:
    """Order status changes in updates: (from_status, to_status, changes, orders)."""
    entries = select_entries(binlog, tables=["order_info"], events=["UPDATE"])
    rows = row_images(entries).select(
        F.col("before")["order_status"].alias("from_status"),
        F.col("after")["order_status"].alias("to_status"),
        F.col("after")["id"].alias("id"),
    ).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return rows.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("orders")
    )


def user_summary(orders_df: DataFrame) -> DataFrame:
    return (
        orders_df.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast(MONEY).alias("amount"),
            F.min("create_time").alias("first_order"),
            F.max("create_time").alias("last_order"),
        )
    )


def payment_match(binlog: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Per creation date: orders, paid, unpaid and paid amount.

    Payments are reduced to their distinct order ids before the join, so each
    order matches at most one row and no order is counted twice.
    """
    paid_ids = (
        inserted_images(binlog, "payment_info")
        .select(F.col("img")["order_id"].alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    j = orders_df.select("id", "create_date", "total_amount").join(paid_ids, "id", "left")
    is_paid = F.coalesce(F.col("paid"), F.lit(False))
    return j.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_paid).alias("paid"),
        F.count_if(~is_paid).alias("unpaid"),
        money_as_double(F.sum(F.when(is_paid, F.col("total_amount")))).alias("paid_amount"),
    )


def late_audit(orders_df: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """How late inserts reach the log relative to their written creation time."""
    created_utc = F.col("create_time").cast("timestamp")
    lag = F.floor(
        (F.unix_micros(F.col("executed_at")) - F.unix_micros(created_utc)) / F.lit(1_000_000)
    ).cast("bigint")
    return (
        orders_df.select("create_date", F.greatest(lag, F.lit(0).cast("bigint")).alias("lag"))
        .groupBy("create_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("lag") > threshold_seconds).alias("late"),
            F.max("lag").alias("max_lag"),
        )
    )


def amount_quantiles(orders_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order amounts per creation date."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders_df.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "create_date", "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def lead_times(binlog: DataFrame) -> DataFrame:
    """(create_date, status, orders, reached, median_hours) from creation to each later status.

    An order id counts with its first valid insert. Replayed entries need no
    dedupe, since only earliest times are taken.
    """
    valid = orders_from_classified(classify_orders(binlog, distinct=False).where(F.col("reason").isNull()))
    first = F.min_by(F.struct("create_date", "create_time"), F.struct("executed_at", "entry_id", "row_index"))
    created = valid.groupBy("id").agg(first.alias("o")).select("id", "o.*")
    updates = row_images(select_entries(binlog, tables=["order_info"], events=["UPDATE"], distinct=False))
    reached = (
        updates.select(F.col("after")["id"].alias("id"), F.col("after")["order_status"].alias("status"), "executed_at")
        .where(F.col("status").isNotNull())
        .groupBy("id", "status")
        .agg(F.min("executed_at").alias("at"))
    )
    hours = (F.unix_micros("at") - F.unix_micros(F.col("create_time").cast("timestamp"))) / F.lit(3_600_000_000)
    per_status = created.join(reached, "id").groupBy("create_date", "status").agg(
        F.count(F.lit(1)).alias("reached"), F.median(hours).alias("median_hours")
    )
    per_day = created.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"))
    return per_status.join(per_day, "create_date").select("create_date", "status", "orders", "reached", "median_hours")
