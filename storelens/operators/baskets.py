"""SKUs that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: SKUs of one order that are paired within one task, about. Larger orders are split.
SHARE = 64


def bought_together(lines: DataFrame, share: int = SHARE) -> DataFrame:
    """Per pair of SKUs in a common order: its orders, those of each SKU, and the lift over chance.

    ``lines`` has order_id, sku_id and sku_num; lines of less than one unit are ignored.
    The SKUs of an order are dealt into shares by a hash. Each two shares, and each share with
    itself, are paired on their own, so an order of thousands of SKUs is spread over many tasks.
    """
    held = lines.where(F.col("sku_num") >= 1).select("order_id", "sku_id").distinct()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("shares"))
    dealt = held.join(sizes, "order_id").withColumn("mine", F.pmod(F.xxhash64("sku_id"), F.col("shares")).cast("int"))
    met = dealt.select("order_id", "sku_id", "mine", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("other"))
    cells = met.groupBy("order_id", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b")).agg(
        F.collect_list(F.struct("sku_id", "mine")).alias("skus")
    )
    partners = lambda x: F.filter("skus", lambda y: (y["sku_id"] > x["sku_id"]) & ((F.col("a") == F.col("b")) | (y["mine"] != x["mine"])))
    pairs = F.flatten(F.transform("skus", lambda x: F.transform(partners(x), lambda y: F.struct(x["sku_id"].alias("sku_a"), y["sku_id"].alias("sku_b")))))
    together = cells.select(F.explode(pairs).alias("p")).groupBy("p.sku_a", "p.sku_b").agg(F.count(F.lit(1)).alias("orders"))

    per_sku = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = sizes.agg(F.count(F.lit(1)).alias("n")).scalar()
    of = lambda side: per_sku.select(F.col("sku_id").alias(f"sku_{side}"), F.col("n").alias(f"orders_{side}"))
    lift = F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.join(of("a"), "sku_a").join(of("b"), "sku_b").select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
