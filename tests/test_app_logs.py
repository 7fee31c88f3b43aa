"""Parsing, routing and rejecting app log bodies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storelens.functions.logs import parse_object
from storelens.operators import app_logs as AL

T0 = dt.datetime(2026, 12, 15, 8, 0, 0, 5000, tzinfo=dt.timezone.utc)

# Bodies made up for the test, including malformed and edge-case ones.
BODIES = [
    (1, '{"type":"startup","mid":"mid_1","uid":7,"os":"ios","area":"north","ch":"appstore","vs":"2.4.0","appid":"shop","ts":123}'),
    (2, '{"type":"Startup","mid":"mid_2"}'),
    (3, '{"type":"event","mid":"mid_1","evid":"item_click","pgid":"12","npgid":4,"itemid":"x7","uid":"7"}'),
    (4, '{"type":"crash","stack":"boom"}'),
    (5, '{"mid":"mid_3"}'),
    (6, '{"type":"startup","mid":""}'),
    (7, '{"type":"event","mid":null}'),
    (8, '{"type":"startup","mid":5}'),
    (9, '{"type":"startup","mid":"mid_4 "'),
    (10, ""),
    (11, None),
    (12, "[1,2]"),
    (13, '{"type":"startup","mid":"mid_4 ","uid":null}'),
]


def _logs(spark, rows=BODIES):
    data = [(i, T0 + dt.timedelta(minutes=i), "col-a01", b) for i, b in rows]
    return spark.createDataFrame(data, "log_id bigint, received_at timestamp, collector string, body string")


def test_launches_keep_exact_type_and_string_mid(spark):
    rows = AL.launches(_logs(spark)).orderBy("log_id").collect()
    assert [(r.log_id, r.mid, r.uid) for r in rows] == [(1, "mid_1", "7"), (13, "mid_4 ", None)]
    assert rows[0].log_hour == "08" and rows[0].log_date == dt.date(2026, 12, 15)


def test_events_parse_ids(spark):
    rows = AL.events(_logs(spark)).collect()
    assert [(r.log_id, r.pgid, r.npgid, r.itemid, r.uid) for r in rows] == [(3, 12, 4, None, "7")]


def test_routing_and_stamping(spark):
    routed = {r.log_id: r for r in AL.stamp_and_route(_logs(spark)).collect()}
    assert set(routed) == {1, 2, 3, 4, 5, 6, 7, 8, 13}
    assert routed[1].topic == "startup" and routed[2].topic == "event" and routed[5].topic == "event"
    value = json.loads(routed[1].value)
    assert value["ts"] == int((T0 + dt.timedelta(minutes=1)).timestamp() * 1000)
    assert value["uid"] == 7 and value["vs"] == "2.4.0"
    assert routed[1].value.count('"ts"') == 1


def test_rejects_reasons(spark):
    got = {r.log_id: r.reason for r in AL.rejects(_logs(spark)).collect()}
    assert got == {6: "missing_mid", 7: "missing_mid", 8: "missing_mid", 9: "not_json", 10: "not_json",
                   11: "not_json", 12: "not_json"}


def test_every_object_is_routed_once_and_nothing_is_lost(spark):
    logs = _logs(spark)
    routed = {r.log_id for r in AL.stamp_and_route(logs).collect()}
    not_json = {r.log_id for r in AL.rejects(logs).collect() if r.reason == "not_json"}
    assert routed.isdisjoint(not_json)
    assert routed | not_json == {i for i, _ in BODIES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collect_app_logs_matches_python(spark, data_root, folder):
    import math
    import os

    import pyarrow.parquet as pq

    from storelens.plans import activity

    src = os.path.join(data_root, folder)
    got = {r.log_id: (r.log_date, r.topic, json.loads(r.value)) for r in activity.collect_app_logs(spark, src).collect()}
    want = {}
    for row in pq.read_table(os.path.join(src, "app_logs.parquet")).to_pylist():
        body = row["body"]
        try:
            obj = json.loads(body) if body else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        ms = math.floor(row["received_at"].timestamp() * 1000)
        obj.pop("ts", None)
        obj["ts"] = ms
        topic = "startup" if obj.get("type") == "startup" else "event"
        want[row["log_id"]] = (row["received_at"].astimezone(dt.timezone.utc).date(), topic, obj)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == v, k


def test_only_exact_json_objects_count(spark):
    # Bodies made up for the test: only the first and the last two are one JSON object.
    bodies = [
        '{"type":"startup","mid":"x"}',
        '{"type":"startup","mid":"x"} xyz',
        '{"type":"startup","mid":"x"},{"type":"startup","mid":"y"}',
        '{"type":"startup","mid":"x"}]',
        "{'type':'startup','mid':'x'}",
        '{"type":"startup","mid":"x","ts":NaN}',
        '[{"type":"startup","mid":"x"}]',
        '{"type":"event","mid":"x","pgid":"-5","npgid":-5,"itemid":"7\\n"}',
        '{"type":"event","mid":"x","pgid":"5","npgid":6,"itemid":" 7"}',
    ]
    logs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "log_id long, body string").withColumn(
        "received_at", F.lit("2026-12-01 10:00:00").cast("timestamp")
    )
    assert [r.log_id for r in AL.launches(logs).collect()] == [0]
    assert sorted(r.log_id for r in AL.stamp_and_route(logs).collect()) == [0, 7, 8]
    assert sorted(r.log_id for r in AL.rejects(logs).collect()) == [1, 2, 3, 4, 5, 6]
    events = {r.log_id: (r.pgid, r.npgid, r.itemid) for r in AL.events(logs).collect()}
    assert events == {7: (None, -5, None), 8: (5, 6, None)}


def test_only_whole_json_objects_are_parsed(spark):
    good = ['{"mid":"a"}', ' {"mid":"a","x":[1,{"y":"]"}]} ', '{"mid":"a","mid":"a","x":[]}', '{"mid":"a","x":"}] ["}']
    bad = ['{"mid":"a"}] x [{}', '{"mid":"a"}}] x [{"v":{}', '{"mid":"a"},{}', '{"mid":"a"} x', '{"mid":"a"} {}', "[]", "", '{"mid":"a"', '{"mid":"a"}]', '{"mid":"a"}},{"v":{}', None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string").select(parse_object(F.col("body"), "struct<mid:string>")["mid"]).collect()
    assert [r[0] for r in rows] == ["a"] * len(good) + [None] * len(bad)
