"""Estimates, graph measures and models over the app logs and change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import app_logs as AL
from storelens.operators import graphs as G
from storelens.operators import models as M
from storelens.operators import sketches as K
from storelens.operators.forecast import demand_forecast
from storelens.plans.activity import _logs
from storelens.plans.orders import _binlog
from storelens.session import prepare
from storelens.sources.change_log import row_images, select_entries
from storelens.operators import orders as O
from storelens.sources.tables import read_table


def approx_dau_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active devices estimated from mergeable HyperLogLog sketches."""
    return K.distinct_estimate(AL.launches(_logs(spark, base_dir)), ["log_date"], "mid", "dau_estimate")


def approx_active_devices_by_area_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active devices per day, hour and area, estimated with sketches over launches and events."""
    logs = _logs(spark, base_dir)
    cols = ["log_date", "log_hour", "area", "mid"]
    activity = AL.launches(logs).select(*cols).unionByName(AL.events(logs).select(*cols))
    return K.distinct_estimate(activity, ["log_date", "log_hour", "area"], "mid", "devices_estimate")


def heavy_hitter_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's items drawing at least one percent of item clicks, with their click counts."""
    clicks = AL.events(_logs(spark, base_dir)).where(
        (F.col("evid") == "item_click") & F.col("itemid").isNotNull()
    )
    return K.heavy_hitters(clicks, 0.01)


def page_rank_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """App pages ranked by PageRank over the weighted graph of page-to-page moves."""
    ev = AL.event_table(_logs(spark, base_dir)).where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    edges = ev.groupBy(F.col("pgid").alias("src"), F.col("npgid").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    return G.pagerank(edges).select(F.col("node").cast("int").alias("page"), "rank")


def device_user_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices grouped with the signed-in users they appear with, as connected components."""
    logs = _logs(spark, base_dir)
    pairs = AL.launches(logs).select("mid", "uid").unionByName(AL.events(logs).select("mid", "uid"))
    links = pairs.where(F.length("uid") > 0).select(F.col("mid").alias("left"), F.col("uid").alias("right")).distinct()
    comp = G.connected_components(links)
    members = links.join(comp, "left")
    sizes = members.groupBy("component").agg(
        F.count_distinct("left").alias("devices"), F.count_distinct("right").alias("users")
    )
    return comp.join(sizes, "component").select(F.col("left").alias("mid"), "component", "devices", "users")


def device_behavior_clusters(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Devices clustered by activity profile (launches, event mix, active days and hours, pages)."""
    logs = _logs(spark, base_dir)
    return M.cluster_devices(M.device_profiles(AL.launches(logs), AL.events(logs), logs.count()), k)


def item_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top listed SKUs per device from implicit feedback (clicks, favourites, cart adds) with ALS."""
    feedback = M.implicit_feedback(AL.events(_logs(spark, base_dir)))
    skus = read_table(spark, base_dir, "sku_info").select(F.col("id").alias("sku_id"), "sku_name")
    recs = M.recommend_items(feedback, skus, k)
    return recs.join(skus, "sku_id", "left").select("mid", "rank", "sku_id", "sku_name", "score")


def order_cancellation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation probability of every order from a model trained on a held-out split of the change log."""
    binlog = _binlog(spark, base_dir)
    orders = O.orders(binlog)
    updates = row_images(select_entries(binlog, tables=["order_info"], events=["UPDATE"]))
    cancelled = updates.where(F.col("after")["order_status"] == "CANCELLED").select(
        F.col("after")["id"].alias("id")
    ).distinct()
    users = read_table(spark, base_dir, "user_info")
    examples = M.held_out(M.cancellation_examples(orders, cancelled, users), "id")
    return M.fit_cancellation_model(examples)


def category_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that each product category will sell on each of the next seven days."""
    prepare(spark)
    return demand_forecast(read_table(spark, base_dir, "order_detail"), read_table(spark, base_dir, "sku_info"))
