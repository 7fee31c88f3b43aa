"""Dashboard responses, metric choice, labels and topic folders."""

import json
import os
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.functions.text import label, today
from storelens.plans import activity, dashboard, orders
from storelens.sources.topics import append_json, write_topic_folders


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_hourly_comparison_metrics(spark, sf):
    rows = dashboard.hourly_comparison(spark, sf, "orderAmount").collect()
    assert [r.hour for r in rows] == [f"{h:02d}" for h in range(24)]
    with pytest.raises(ValueError):
        dashboard.hourly_comparison(spark, sf, "clicks")


def test_responses(spark, sf):
    totals = json.loads(dashboard.totals_response(dashboard.daily_totals(spark, sf)).first().json)
    assert [t["id"] for t in totals] == ["dau", "newMid", "orderAmount"]
    assert totals[0]["name"] == "active devices"
    hourly = json.loads(dashboard.hourly_response(dashboard.hourly_comparison(spark, sf, "dau")).first().json)
    assert len(hourly["today"]) == 24 and set(hourly) == {"today", "yesterday"}


def test_json_answers_match_the_stored_tables(spark, sf):
    dau, sold = activity.dau_records(spark, sf).collect(), orders.orders_from_change_log(spark, sf).collect()
    first, amount = {}, defaultdict(Decimal)
    active, devices = Counter(), Counter()
    for r in dau:
        first[r.mid] = min(r.log_date, first.get(r.mid, r.log_date))
        active[r.log_date, r.log_hour] += 1
        devices[r.log_date] += 1
    for r in sold:
        amount[r.create_date, r.create_hour] += r.total_amount
    new = Counter(first.values())
    of_day = lambda hours, day: {h: v for (d, h), v in hours.items() if d == day}
    want = {}
    for day in {r.log_date for r in dau} | {r.create_date for r in sold}:
        values = (devices[day], new[day], sum(of_day(amount, day).values()))
        want[day, "total"] = [{"id": k, "name": n, "value": v} for (k, n), v in zip(dashboard.TOTAL_NAMES.items(), values)]
        for name, hours in (("dau", active), ("orderAmount", amount)):
            want[day, name] = {"today": of_day(hours, day), "yesterday": of_day(hours, day - timedelta(days=1))}
    answers = dashboard.dashboard_json_answers(spark, sf).collect()
    assert {(r.day, r.answer): json.loads(r.json, parse_float=Decimal) for r in answers} == want


def test_label_and_today(spark):
    df = spark.createDataFrame([("M",), ("F",), ("U",), (None,)], "g string")
    got = [r[0] for r in df.select(label(F.col("g"), {"M": "male", "F": "female"})).collect()]
    assert got == ["male", "female", None, None]
    assert spark.range(1).select(today("UTC")).first()[0] is not None


def test_topic_folders_and_json_append(spark, scratch_dir):
    # Messages made up for the test.
    routed = spark.createDataFrame(
        [("startup", '{"mid":"a","log_date":"2026-12-15"}'), ("event", '{"mid":"b","log_date":"2026-12-15"}'), ("event", "{bad")],
        "topic string, value string",
    )
    write_topic_folders(routed, f"{scratch_dir}/topics")
    back = spark.read.text(f"{scratch_dir}/topics").groupBy("topic").count().collect()
    assert {r.topic: r[1] for r in back} == {"startup": 1, "event": 2}
    append_json(routed.select("value"), "mid string, log_date string", f"{scratch_dir}/docs", "log_date", f"{scratch_dir}/rejects")
    assert spark.read.parquet(f"{scratch_dir}/docs").count() == 2
