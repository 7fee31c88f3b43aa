"""Attribution, baskets, forecasts, searches for several keywords and refreshed sales tables. All rows are made up."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators import sales as S
from storelens.operators import search as Q
from storelens.operators.attribution import latest_before
from storelens.operators.baskets import bought_together
from storelens.operators.forecast import demand_forecast
from storelens.plans import sales
from storelens.sources.tables import schema_of

T0 = dt.datetime(2026, 12, 15, 8, tzinfo=dt.timezone.utc)


def test_latest_before_equals_a_search_through_all_rows(spark):
    pick = random.Random(1)
    # User "7" has most rows; times repeat, so ties are common.
    user = lambda: pick.choices(["7", "8", "9", None], [20, 3, 1, 1])[0]
    time = lambda: T0 + dt.timedelta(minutes=10 * pick.randint(0, 400))
    orders = [(i, user(), time()) for i in range(400)]
    launches = [(i, user(), time(), pick.choice(["x", "y", None])) for i in range(600)]
    left = spark.createDataFrame(orders, "n int, user string, at timestamp")
    right = spark.createDataFrame(launches, "log_id int, user string, at timestamp, ch string")
    got = {r.n: r.ch for r in latest_before(left, right, "user", "at", ["log_id"], "ch").collect()}
    assert len(got) == 400
    for n, who, at in orders:
        found = max(((t, i, ch or "") for i, u, t, ch in launches if u == who and u is not None and t <= at), default=(0, 0, ""))
        assert (got[n] or "") == found[2]


def test_pairs_of_split_orders_equal_brute_force(spark):
    pick = random.Random(2)
    orders = {o: set(pick.sample(range(60), pick.randint(1, 40))) for o in range(30)}
    lines = [(o, s, 1) for o, skus in orders.items() for s in skus] * 2 + [(1, 99, 0)]
    got = {(r.sku_a, r.sku_b): r for r in bought_together(spark.createDataFrame(lines, "order_id long, sku_id long, sku_num long"), share=5).collect()}
    pairs = Counter(p for skus in orders.values() for p in itertools.combinations(sorted(skus), 2))
    n = Counter(s for skus in orders.values() for s in skus)
    assert {k: r.orders for k, r in got.items()} == pairs
    assert all((r.orders_a, r.orders_b) == (n[a], n[b]) and abs(r.lift - r.orders * 30 / (n[a] * n[b])) < 1e-9 for (a, b), r in got.items())


def lines_of(spark, per_day, start=T0):
    rows = [(i, i, 1, 1, "x", Decimal(1), units, start + dt.timedelta(days=i)) for i, units in enumerate(per_day)]
    return spark.createDataFrame(rows, schema_of("order_detail"))


def test_forecast_learns_weekdays_and_level(spark):
    skus = spark.createDataFrame([(1, 5)], "id long, category3_id long")
    weekly = [10, 10, 10, 10, 10, 40, 40] * 12
    rows = demand_forecast(lines_of(spark, weekly), skus).orderBy("day").collect()
    assert [r.day for r in rows] == [(T0 + dt.timedelta(days=84 + k)).date() for k in range(7)]
    assert min(r.units for r in rows[5:]) > 1.5 * max(r.units for r in rows[:5])
    assert rows[0].model_error < 0.6 * rows[0].mean_error
    short = demand_forecast(lines_of(spark, [3, 0, 3]), skus).collect()
    assert all(r.units >= 0 and r.model_error is None and r.mean_error is None for r in short)
    assert demand_forecast(lines_of(spark, [1]).limit(0), skus).collect() == []


def test_several_keywords_equal_single_searches(spark, data_root):
    words = ["gaming phone", "手机", "Phone GAMING", "", "no such thing", "phone"]
    base = f"{data_root}/sf0.01"
    got = {r.keyword: r for r in sales.sale_search_multi_keyword(spark, base, keywords=(*words, "phone"), page_no=2, page_size=2).collect()}
    assert set(got) == set(words) and got["phone"].total > 2
    for word in words:
        alone = sales.sale_search_summary(spark, base, keyword=word).first()
        page = sales.sale_search_page(spark, base, keyword=word, page_no=2, page_size=2).orderBy("rank").collect()
        assert tuple(got[word])[1:7] == tuple(alone)
        assert [tuple(r) for r in got[word].page] == [(r.user_id, r.sku_id, r.sku_name) for r in page]


def test_more_keywords_add_no_scan(spark, data_root):
    day = spark.read.parquet(f"{data_root}/sf0.001/sale_detail_daycount.parquet")
    scans = lambda *words: Q.search_keywords(day, list(words))._jdf.queryExecution().optimizedPlan().toString().count("parquet")
    assert scans("phone") == scans("phone", "laptop", "手机") <= 3


def test_refresh_replaces_days_and_empties_those_without_lines(spark, scratch_dir):
    def built(*rows):
        columns = "user_id long, sku_id long, dt date, sku_name string, sku_num long, order_amount decimal(18,2)"
        df = spark.createDataFrame([(u, s, dt.date(2026, 12, d), name, 1, Decimal(2)) for u, s, d, name in rows], columns)
        return df.select("*", F.lit(1).alias("order_count"), *[F.lit(None).cast("string").alias(c) for c in S.SALE_COLUMNS if c not in {*df.columns, "order_count"}])

    def refresh(*rows):
        report = S.refresh_serving(built(*rows), f"{scratch_dir}/sales", f"{scratch_dir}/aside")
        return {r.dt.day: (r.stored, r.set_aside, r.buyers, r.units, float(r.order_amount)) for r in report.collect()}

    first = [(1, 1, 1, "a"), (1, 2, 1, "b"), (2, 2, 1, None), (1, 1, 2, "a"), (1, 9, 3, None)]
    want = {1: (2, 1, 1, 2, 4.0), 2: (1, 0, 1, 1, 2.0), 3: (0, 1, 0, 0, 0.0)}
    assert refresh(*first) == want
    assert refresh(*first) == want
    assert refresh((5, 1, 2, "a"), (6, 1, 2, "a")) == {2: (2, 0, 2, 2, 4.0)}
    assert S.read_serving(spark, f"{scratch_dir}/sales").count() == 2
