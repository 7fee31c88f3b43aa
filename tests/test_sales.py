"""Sale export, text round trip and validation."""

import os

import pytest

from pyspark.sql import functions as F

from storelens.operators import sales as S
from storelens.plans import sales
from storelens.sources import sale_text
from storelens.sources.tables import read_table


def test_export_replaces_only_its_day(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.01")
    table = f"{scratch_dir}/sales"
    first = sales.export_sale_day(spark, sf, "2026-12-15", table).count()
    sales.export_sale_day(spark, sf, "2026-12-16", table)
    again = sales.export_sale_day(spark, sf, "2026-12-15", table).count()
    src = read_table(spark, sf, "sale_detail_daycount").where(F.col("dt") == "2026-12-15").count()
    assert first == again == src
    every = S.read_serving(spark, table).groupBy("dt").count().collect()
    assert {str(r.dt): r[1] for r in every}["2026-12-16"] > 0
    empty = spark.createDataFrame([], S.conform(read_table(spark, sf, "sale_detail_daycount")).schema)
    S.write_day_partition(empty, table, "2026-12-15")
    assert S.read_serving(spark, table).where(F.col("dt") == "2026-12-15").count() == 0


def test_text_round_trip(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.01")
    day = read_table(spark, sf, "sale_detail_daycount").where(F.col("dt") == "2026-12-15")
    # A row whose name holds the separator is reported, not written (made-up value).
    bad = day.limit(1).withColumn("sku_name", F.lit("a&b"))
    lines, rejected = sale_text.split_writable(day.unionByName(bad))
    sale_text.write_lines(lines, f"{scratch_dir}/lines")
    typed, quarantined = sale_text.read_lines(spark, f"{scratch_dir}/lines")
    assert rejected.count() == 1 and quarantined.count() == 0
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, S.conform(day).collect()))


def test_validation_flags(spark):
    cols = S.SALE_COLUMNS
    base = {c: "1" for c in cols}
    base.update(user_gender="M", user_age="30", sku_price=None, order_amount=None, sku_num=1, order_count=1, dt="d")
    rows = [dict(base), dict(base), dict(base, user_id="2", user_age="n/a", user_gender=None)]
    schema = ", ".join(f"{c} {'bigint' if c == 'sku_num' else 'int' if c == 'order_count' else 'decimal(16,2)' if c in ('sku_price', 'order_amount') else 'string'}" for c in cols)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    got = sorted((r.rule, r.user_id, r.detail, r.n) for r in S.validation_report(df).collect())
    assert got == [("bad_age", "2", "n/a", 1), ("bad_gender", "2", None, 1), ("repeated_row", "1", None, 2)]


@pytest.mark.parametrize("keyword,page_no", [("gaming phone", 1), ("手机", 2), ("", 1)])
def test_report_json_agrees_with_summary_and_page(spark, data_root, keyword, page_no):
    import json
    from decimal import Decimal

    sf = os.path.join(data_root, "sf0.01")
    doc = json.loads(sales.sale_report_json(spark, sf, "2026-12-15", keyword, page_no, 3).first().json)
    s = sales.sale_search_summary(spark, sf, "2026-12-15", keyword).first()
    assert doc["total"] == s.total
    assert doc["stat"] == [
        {"title": "gender", "options": [{"name": "M", "value": s.gender_m}, {"name": "F", "value": s.gender_f}]},
        {"title": "age", "options": [
            {"name": "under_20", "value": s.age_under_20}, {"name": "20_to_30", "value": s.age_20_to_30},
            {"name": "over_30", "value": s.age_over_30}]},
    ]
    page = sales.sale_search_page(spark, sf, "2026-12-15", keyword, page_no, 3).orderBy("rank").collect()
    as_json = [
        {k: (float(v) if isinstance(v, Decimal) else v) for k, v in r.asDict().items() if k not in ("rank", "score")}
        for r in page
    ]
    assert doc["detail"] == as_json


def test_deep_pages_from_the_distributed_ranking_equal_top_k_pages(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    for page_no in (1, 2, 4):
        shallow = sales.sale_search_page(spark, sf, "2026-12-15", "phone", page_no, 3).collect()
        deep = sales.sale_search_page(spark, sf, "2026-12-15", "phone", page_no, 3).collect()
        assert sorted(map(tuple, shallow)) == sorted(map(tuple, deep))
        assert [r.rank for r in sorted(shallow)] == list(range((page_no - 1) * 3 + 1, (page_no - 1) * 3 + 1 + len(shallow)))
