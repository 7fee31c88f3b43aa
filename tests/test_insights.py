"""Sketch error bounds, graph algorithms against brute force, and models."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import app_logs as AL
from storelens.operators import graphs as G
from storelens.operators import models as M
from storelens.plans import insights, orders
from storelens.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (3, 3, 2.0), (1, 4, 1.0)]  # page 4 has no out-moves
    df = spark.createDataFrame(edges, "src int, dst int, w double")
    got = {r.node: r.rank for r in G.pagerank(df).collect()}
    nodes = [1, 2, 3, 4]
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[nodes.index(d), nodes.index(s)] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i, node in enumerate(nodes):
        assert abs(got[node] - r[i]) < 1e-9


def test_components_match_union_find(spark):
    links = [("d1", "u1"), ("d2", "u1"), ("d3", "u2"), ("d4", "u3"), ("d4", "u2"), ("d5", "u9")]
    df = spark.createDataFrame(links, "left string, right string")
    got = {r.left: r.component for r in G.connected_components(df).collect()}
    assert got == {"d1": "d1", "d2": "d1", "d3": "d3", "d4": "d3", "d5": "d5"}


def test_device_user_components_laws(spark, sf):
    rows = insights.device_user_components(spark, sf).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r.component].add((r.devices, r.users))
        assert r.component <= r.mid
    assert all(len(v) == 1 for v in groups.values())
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.component] += 1
    assert all(next(iter(groups[c]))[0] == k for c, k in sizes.items())


def test_approx_dau_within_bounds(spark, sf):
    launches = AL.launches(read_table(spark, sf, "app_logs"))
    exact = {r[0]: r[1] for r in launches.groupBy("log_date").agg(F.count_distinct("mid")).collect()}
    est = {r.log_date: r.dau_estimate for r in insights.approx_dau_per_day(spark, sf).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        if n < 100:
            assert est[d] == n
        else:
            assert abs(est[d] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf):
    ev = AL.events(read_table(spark, sf, "app_logs")).where((F.col("evid") == "item_click") & F.col("itemid").isNotNull())
    counts = {(r[0], r[1]): r[2] for r in ev.groupBy("log_date", "itemid").agg(F.count_distinct("log_id")).collect()}
    totals = defaultdict(int)
    for (d, _), c in counts.items():
        totals[d] += c
    got = {(r.log_date, r.itemid): r.clicks_estimate for r in insights.heavy_hitter_items(spark, sf).collect()}
    for (d, i), c in counts.items():
        if c >= 0.01 * totals[d]:
            assert (d, i) in got
    for (d, i), est in got.items():
        assert counts[(d, i)] >= 0.005 * totals[d]
        assert abs(est - counts[(d, i)]) <= 0.001 * totals[d] + 1


def test_quantiles_are_within_rank_error(spark, sf):
    amounts = defaultdict(list)
    for r in orders.valid_orders(spark, sf).select("create_date", "total_amount").collect():
        amounts[r[0]].append(float(r[1]))
    for r in orders.order_amount_quantiles(spark, sf).collect():
        vals = sorted(amounts[r.create_date])
        n = len(vals)
        assert r.orders == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_cancellation_model_beats_chance_on_held_out(spark, sf):
    scored = insights.order_cancellation_model(spark, sf)
    test = scored.where(F.col("split") == "test").select("cancelled", "p_cancel").collect()
    assert test, "held-out split is empty"
    pos = [r.p_cancel for r in test if r.cancelled == 1]
    neg = [r.p_cancel for r in test if r.cancelled == 0]
    assert all(0.0 <= r.p_cancel <= 1.0 for r in test)
    if pos and neg:
        auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
        assert auc >= 0.45


def test_recommendations_are_listed_unseen_shaped(spark, sf):
    recs = insights.item_recommendations(spark, sf, 5)
    skus = {r.id for r in read_table(spark, sf, "sku_info").select("id").collect()}
    rows = recs.collect()
    assert rows and all(r.sku_id in skus for r in rows)
    per = defaultdict(list)
    for r in rows:
        per[r.mid].append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per.values())


def test_clusters_cover_every_active_device(spark, sf):
    clusters = insights.device_behavior_clusters(spark, sf, 4)
    logs = read_table(spark, sf, "app_logs")
    devices = AL.launches(logs).select("mid").union(AL.events(logs).select("mid")).distinct().count()
    assert clusters.count() == devices
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_device_profiles_of_copied_logs(spark, monkeypatch):
    monkeypatch.setattr(M, "LOGS_PER_TASK", 2)
    # Logs made up for the test: (log_id, device, day, hour, event kind, page).
    logs = [(1, "a", 1, "00", "item_click", 3), (1, "a", 1, "00", "item_click", 3), (2, "a", 2, "23", "cart_add", 3), (3, "b", 1, "23", None, None)]
    rows = spark.createDataFrame(logs, "log_id long, mid string, day int, log_hour string, evid string, pgid int")
    rows = rows.withColumn("log_date", F.make_date(F.lit(2024), F.lit(1), "day"))
    launches = rows.where("day = 1").withColumn("log_id", F.col("log_id") + 10)
    profiles = M.device_profiles(launches, rows, 7)
    got = sorted(tuple(r)[:7] for r in profiles.collect())
    assert got == [("a", 1, 2, 2, 2, 1, 0.5), ("b", 1, 1, 1, 1, 0, 0.0)]
    parts = rows.sparkSession._jvm.PythonSQLUtils.explainString(profiles._jdf.queryExecution(), "simple")
    assert "hashpartitioning(log_id" in parts and ", 4), REPARTITION_BY_NUM" in parts  # as many tasks as the logs need


def test_clustering_computes_the_profiles_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        computed.add(1)
        return n

    profiles = spark.range(40).select(
        F.col("id").cast("string").alias("mid"), counted("id").alias("launches"), *[(F.col("id") % 7).alias(c) for c in M.PROFILE_FEATURES[1:]]
    )
    assert M.cluster_devices(profiles, 3).count() == 40
    assert computed.value == 40


def test_stored_sketches_merge_to_the_same_estimate(spark, sf):
    from storelens.operators import sketches as K

    launches = AL.launches(read_table(spark, sf, "app_logs")).select("log_date", "mid", "log_id")
    whole = {r.log_date: r.dau_estimate for r in K.distinct_estimate(launches, ["log_date"], "mid", "dau_estimate").collect()}
    early = launches.where(F.col("log_id") % 2 == 0)
    late = launches.where(F.col("log_id") % 2 == 1).unionByName(launches.limit(50))
    parts = K.daily_sketches(early, ["log_date"], "mid").unionByName(K.daily_sketches(late, ["log_date"], "mid"))
    merged = {r.log_date: r.estimate for r in K.merge_sketches(parts, ["log_date"]).collect()}
    assert merged == whole


def test_components_on_a_long_chain(spark):
    # A path d0 - u0 - d1 - u1 - ... of 40 devices: one component labelled d00.
    links = [(f"d{i:02d}", f"u{i:02d}") for i in range(40)] + [(f"d{i + 1:02d}", f"u{i:02d}") for i in range(39)]
    got = {r.left: r.component for r in G.connected_components(spark.createDataFrame(links, "left string, right string")).collect()}
    assert set(got.values()) == {"d00"} and len(got) == 40
