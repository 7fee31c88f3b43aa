"""Keyword search: matching, shares, BM25 order, pages and facets."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from storelens.operators import search as Q
from storelens.operators.ranking import global_row_number
from storelens.sources.tables import schema_of

# Product names made up for the test.
NAMES = [
    "星河X9 Pro 8GB+128GB 游戏手机", "Kestrel Air 5 gaming phone", "gaming phone gaming edition",
    "Lumio Pad 11", None, "Orbix 手机 壳", "Zephyra Pro Max 12 gaming", "gaming phone",
]


def _rows(spark, ages=None):
    ages = ages or ["18", "18", "18", "25", "25", "40", "41", "42"]
    genders = ["M", "M", "M", None, "F", "F", "U", "M"]
    data = []
    for i, name in enumerate(NAMES):
        data.append((
            str(i % 3), str(100 + i), genders[i], ages[i], "1", None, name, "1", "c1", "c2", "c3",
            f"cat{i % 2}", "n2", "n3", "5", i + 1, 1, None, "2026-12-15",
        ))
    data.append(data[1])  # a repeated row counts each time
    return spark.createDataFrame(data, schema_of("sale_detail_daycount"))


def _tokens(text):
    if text is None:
        return []
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", text.lower())


def test_summary_counts_and_shares(spark):
    s = Q.summary(Q.matching(_rows(spark), "Gaming")).first()
    assert s.total == 5
    # Matches: rows 1, 2, 6, 7 and the repeat of row 1; genders M, M, U, M, M; ages 18, 18, 41, 42, 18.
    assert (s.gender_m, s.gender_f) == (80.0, 0.0)
    assert (s.age_under_20, s.age_20_to_30, s.age_over_30) == (60.0, 0.0, 40.0)


def test_empty_search_gives_zero_shares(spark):
    s = Q.summary(Q.matching(_rows(spark), "nothing here")).first()
    assert tuple(s) == (0, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_bm25_matches_brute_force(spark):
    rows = _rows(spark)
    scored = {(r.user_id, r.sku_id): r.score for r in Q.scored_matches(rows, "phone GAMING").collect()}
    docs = [(r.user_id, r.sku_id, _tokens(r.sku_name)) for r in rows.collect()]
    n_docs, avgdl = len(docs), sum(len(t) for _, _, t in docs) / len(docs)
    q = sorted(set(_tokens("phone GAMING")))
    want = {}
    for u, s, toks in docs:
        if not all(t in toks for t in q):
            continue
        tf, score = Counter(toks), 0.0
        for t in q:
            n = sum(1 for _, _, d in docs if t in d)
            idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
            score += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
        want[(u, s)] = round(score, 6)
    assert scored.keys() == want.keys()
    for k in want:
        assert math.isclose(scored[k], want[k], abs_tol=1e-9)


def test_ranking_slices_into_pages(spark):
    scored = Q.scored_matches(_rows(spark), "gaming")
    ranked = global_row_number(scored, Q.rank_order(), "rank")
    full = [(r.rank, r.user_id, r.sku_id) for r in ranked.orderBy("rank").collect()]
    assert [r[0] for r in full] == list(range(1, len(full) + 1))
    expect = [(r.user_id, r.sku_id) for r in scored.orderBy(*Q.rank_order()).collect()]
    assert [(u, s) for _, u, s in full] == expect


def test_facet_keeps_largest_buckets(spark):
    got = [tuple(r) for r in Q.facet(Q.matching(_rows(spark), "gaming"), "sku_category1_name", 1).collect()]
    assert got == [(1, "cat1", 3)]


def test_age_shares_top_two_ages(spark):
    rows = _rows(spark, ["18", "18", "18", "25", "25", "40", "41", "42"])
    every = spark.createDataFrame(rows.rdd.map(lambda r: r).collect()[:8], rows.schema).withColumn("sku_name", F.lit("x"))
    got = [tuple(r) for r in Q.age_shares_top_ages(Q.matching(every, "x"), 2).orderBy("position").collect()]
    assert got == [(1, "under_20", 37.5), (2, "20_to_30", 25.0), (3, "over_30", 0.0)]
    all_ages = [tuple(r) for r in Q.age_shares_top_ages(Q.matching(every, "x"), 10).orderBy("position").collect()]
    assert all_ages == [(1, "under_20", 37.5), (2, "20_to_30", 25.0), (3, "over_30", 37.5)]
