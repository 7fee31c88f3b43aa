"""Streams equal batch: late rows, restarts and replays."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storelens.operators import activity as A
from storelens.operators import app_logs as AL
from storelens.operators import orders as O
from storelens.operators.sessions import activity as activity_rows
from storelens.operators.sessions import sessionize
from storelens.plans import activity, dashboard, streams
from storelens.plans.streams import read_order_rejects, read_orders, reconcile_order_rejects, reconcile_orders, start_orders_stream
from storelens.sources.tables import read_table, stream_table
from storelens.streaming import jobs as J

UTC = dt.timezone.utc


def _land(folder, name, tables):
    """Write each pyarrow table as the next file of a landing folder, in order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, t in enumerate(tables):
        path = os.path.join(folder, f"{name}_{i:03d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (base + i, base + i))


def _launch_batch(rows):
    """Startup logs made up for the test: (log_id, device, received_at)."""
    return pa.table({
        "log_id": pa.array([r[0] for r in rows], pa.int64()),
        "received_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "collector": pa.array(["col-a01"] * len(rows)),
        "body": pa.array([f'{{"type":"startup","mid":"{r[1]}"}}' for r in rows]),
    })


def t(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC)


SEQUENCE = [
    [(1, "a", t(1, 10))],
    [(2, "a", t(1, 8)), (3, "b", t(1, 23, 59, 59))],
    [(4, "a", t(2, 0, 0, 1))],
    [(5, "a", t(1, 23))],
    [(6, "z", t(9, 0))],
    [(7, "y", t(9, 1))],
    [(8, "late", t(1, 5)), (8, "late", t(1, 5))],
]


def test_dau_stream_late_rows_and_restart(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(landing, "app_logs", [_launch_batch(b) for b in SEQUENCE[:3]])
    for q in J.start_dau_stream(stream_table(spark, landing, "app_logs"), f"{root}/dau", f"{root}/rej", f"{root}/ck"):
        J.run(q)
    _land(landing, "app_logs", [_launch_batch(b) for b in SEQUENCE])  # same first files, then more
    for q in J.start_dau_stream(stream_table(spark, landing, "app_logs"), f"{root}/dau", f"{root}/rej", f"{root}/ck"):
        J.run(q)
    streamed = {(r.log_date, r.mid) for r in spark.read.parquet(f"{root}/dau").collect()}
    assert ("2024-01-01", "late") not in {(str(d), m) for d, m in streamed}
    J.reconcile_dau(spark, spark.read.parquet(landing), f"{root}/dau", f"{root}/late")
    final = J.read_dau(spark, f"{root}/dau", f"{root}/late").collect()
    keys = [(r.log_date, r.mid) for r in final]
    assert len(keys) == len(set(keys))
    batch = A.dau_records(AL.launches(spark.read.parquet(landing)))
    assert set(keys) == {(r.log_date, r.mid) for r in batch.collect()}
    first_a = [r for r in final if r.mid == "a" and r.log_date == dt.date(2024, 1, 1)][0]
    assert first_a.log_id == 1  # the first to arrive wins in the stream


@pytest.fixture(scope="module")
def feeds(data_root, tmp_path_factory):
    """The sf0.001 feeds split into four files each, in table order."""
    src = os.path.join(data_root, "sf0.001")
    landing = str(tmp_path_factory.mktemp("feeds"))
    for name in ["app_logs", "binlog_entries"]:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        n = table.num_rows
        cuts = [0, n // 4, n // 2, 3 * n // 4, n]
        _land(landing, name, [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)])
    return src, landing


def test_live_aggregates_equal_batch(spark, feeds, scratch_dir):
    src, landing = feeds
    logs = read_table(spark, src, "app_logs")
    root = scratch_dir
    J.run(J.start_dau_by_hour_area(stream_table(spark, landing, "app_logs"), f"{root}/area", f"{root}/ck_area"))
    J.run(J.start_hourly_buckets(stream_table(spark, landing, "app_logs"), f"{root}/hb", f"{root}/ck_hb"))
    J.run(J.start_event_minutes(stream_table(spark, landing, "app_logs"), f"{root}/em", f"{root}/ck_em"))
    J.run(J.start_order_hourly(stream_table(spark, landing, "binlog_entries"), f"{root}/oh", f"{root}/ck_oh"))
    for q in J.start_live_totals(stream_table(spark, landing, "app_logs"), stream_table(spark, landing, "binlog_entries"), f"{root}/lt", f"{root}/ck_lt"):
        J.run(q)
    J.run(J.start_sessions(stream_table(spark, landing, "app_logs"), f"{root}/ss", f"{root}/ck_ss"))

    launches = AL.launches(logs)
    dau = A.dau_records(launches)
    per_day = {r.log_date: r[1] for r in dau.groupBy("log_date").count().collect()}
    area = J.read_dau_by_hour_area(spark, f"{root}/area").groupBy("log_date").agg(F.sum("devices")).collect()
    assert {r[0]: r[1] for r in area} == per_day

    hb = {r.bucket_start: (r.launches, r.devices, r.new_devices) for r in J.read_hourly_buckets(spark, f"{root}/hb").collect()}
    bucket = F.date_trunc("hour", "event_time")
    want_basic = {r[0]: (r[1], r[2]) for r in launches.groupBy(bucket).agg(F.count_distinct("log_id"), F.count_distinct("mid")).collect()}
    want_new = {r[0]: r[1] for r in dau.groupBy(bucket).count().collect()}
    assert hb == {k: (v[0], v[1], want_new.get(k, 0)) for k, v in want_basic.items()}

    em = J.read_event_minutes(spark, f"{root}/em").groupBy(F.to_date("bucket_start").alias("d"), "evid").agg(F.sum("events")).collect()
    ev = activity.event_counts_by_type(spark, src).collect()
    assert {(r[0], r[1]): r[2] for r in em} == {(r.log_date, r.evid): r.events for r in ev}

    oh = {(r.create_date, r.create_hour): (r.orders, round(r.amount, 2)) for r in J.read_order_hourly(spark, f"{root}/oh").collect()}
    orders = O.orders(read_table(spark, src, "binlog_entries"))
    want_oh = orders.groupBy("create_date", "create_hour").agg(F.count(F.lit(1)), F.sum("total_amount")).collect()
    assert oh == {(r[0], r[1]): (r[2], round(float(r[3]), 2)) for r in want_oh}

    lt = {r.day: (r.dau, round(r.order_amount, 2)) for r in J.read_live_totals(spark, f"{root}/lt").collect()}
    hist = {r.day: (r.dau, round(r.order_amount, 2)) for r in dashboard.daily_totals_history(spark, src).collect()}
    assert lt == {d: v for d, v in hist.items() if d in lt}
    assert all(v == (0, 0.0) for d, v in hist.items() if d not in lt)

    ss = sorted(tuple(r) for r in J.read_sessions(spark, f"{root}/ss").collect())
    want_ss = sorted(tuple(r) for r in sessionize(activity_rows(launches, AL.events(logs)).dropDuplicates(["log_id"])).collect())
    assert ss == want_ss


def test_orders_stream_equals_batch_across_restart(spark, feeds, scratch_dir):
    src, landing = feeds
    half = f"{scratch_dir}/half"
    os.makedirs(half)
    files = sorted(f for f in os.listdir(landing) if f.startswith("binlog_entries"))
    for f in files[:2]:
        os.link(os.path.join(landing, f), os.path.join(half, f))
    out = f"{scratch_dir}/orders"
    for q in start_orders_stream(stream_table(spark, half, "binlog_entries"), out, f"{scratch_dir}/rej", f"{scratch_dir}/ck"):
        J.run(q)
    for f in files[2:]:
        os.link(os.path.join(landing, f), os.path.join(half, f))
    for q in start_orders_stream(stream_table(spark, half, "binlog_entries"), out, f"{scratch_dir}/rej", f"{scratch_dir}/ck"):
        J.run(q)
    streamed = sorted((r.entry_id, r.id, r.total_amount) for r in spark.read.parquet(out).collect())
    batch = sorted((r.entry_id, r.id, r.total_amount) for r in O.orders(read_table(spark, src, "binlog_entries")).collect())
    assert streamed == batch


def test_hourly_buckets_move_a_first_launch_that_arrives_late(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(landing, "app_logs", [_launch_batch(b) for b in SEQUENCE])
    J.run(J.start_hourly_buckets(stream_table(spark, landing, "app_logs"), root, f"{root}/ck"))
    got = {r.bucket_start: (r.launches, r.devices, r.new_devices) for r in J.read_hourly_buckets(spark, root).collect()}
    launches = AL.launches(spark.read.parquet(landing))
    dau = A.dau_records(launches)
    bucket = F.date_trunc("hour", "event_time")
    basic = {r[0]: (r[1], r[2]) for r in launches.groupBy(bucket).agg(F.count_distinct("log_id"), F.count_distinct("mid")).collect()}
    new = {r[0]: r[1] for r in dau.groupBy(bucket).count().collect()}
    assert got == {k: (v[0], v[1], new.get(k, 0)) for k, v in basic.items()}
    # Device a first launched at 10:00 in the stream, then a row at 08:00 arrived.
    assert got[dt.datetime(2024, 1, 1, 8)][2] == 1 and got[dt.datetime(2024, 1, 1, 10)][2] == 0


def naive(x):
    return x.replace(tzinfo=None)


def test_sessions_bridge_when_a_late_row_fills_the_gap(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    batches = [
        [(1, "a", t(1, 10)), (2, "a", t(1, 11)), (3, "b", t(1, 9))],
        [(4, "a", t(1, 10, 30)), (4, "a", t(1, 10, 30))],
        [(5, "a", t(1, 11, 31))],
    ]
    _land(landing, "app_logs", [_launch_batch(b) for b in batches])
    J.run(J.start_sessions(stream_table(spark, landing, "app_logs"), root, f"{root}/ck"))
    got = sorted((r.mid, r.session_start, r.session_end, r.items) for r in J.read_sessions(spark, root).collect())
    assert got == [
        ("a", naive(t(1, 10)), naive(t(1, 11)), 3),
        ("a", naive(t(1, 11, 31)), naive(t(1, 11, 31)), 1),
        ("b", naive(t(1, 9)), naive(t(1, 9)), 1),
    ]


def _feed_of_repeats(landing):
    """Three files of events and launches made up for the test; later files repeat logs and bring late ones."""
    files = [
        [(1, "a", t(1, 10)), (2, "a", t(1, 10, 20)), (3, "b", t(2, 9)), (3, "b", t(2, 9))],
        [(2, "a", t(1, 10, 20)), (4, "a", t(1, 10, 20, 5)), (5, "c", t(12, 9)), (6, "a", t(1, 9, 40))],
        [(5, "c", t(12, 9)), (7, "c", t(12, 9, 0, 30)), (3, "b", t(2, 9)), (1, "a", t(1, 10))],
    ]
    tables = []
    for rows in files:
        logs = _launch_batch(rows)
        # Logs with an even id are events, some of them without a kind.
        kind = {2: ',"evid":"click"', 4: ',"evid":"click"', 6: ""}
        bodies = [f'{{"type":"event","mid":"{m}"{kind[i]}}}' if i in kind else f'{{"type":"startup","mid":"{m}"}}' for i, m, _ in rows]
        tables.append(logs.set_column(logs.column_names.index("body"), "body", pa.array(bodies)))
    _land(landing, "app_logs", tables)


def _rows_read(query):
    """Rows that each micro-batch read from the feed; a row read twice counts twice."""
    return [p.numInputRows for p in query.recentProgress if p.numInputRows]


def test_sessions_read_a_later_batch_no_more_often_than_the_first(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _feed_of_repeats(landing)
    query = J.run(J.start_sessions(stream_table(spark, landing, "app_logs"), root, f"{root}/ck"))
    assert _rows_read(query) == [8, 8, 8]  # four logs a file, once for launches and once for events
    assert set(spark.read.parquet(f"{root}/log_ids").columns) == {"log_id", "log_date", "epoch"}  # what tells a repeated log
    got = sorted(tuple(r) for r in J.read_sessions(spark, root).collect())
    assert got == [
        ("a", naive(t(1, 9, 40)), naive(t(1, 10, 20, 5)), 4, 1, 3),
        ("b", naive(t(2, 9)), naive(t(2, 9)), 1, 1, 0),
        ("c", naive(t(12, 9)), naive(t(12, 9, 0, 30)), 2, 2, 0),
    ]


def test_event_minutes_read_every_batch_once(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _feed_of_repeats(landing)
    query = J.run(J.start_event_minutes(stream_table(spark, landing, "app_logs"), root, f"{root}/ck"))
    assert _rows_read(query) == [4, 4, 4]
    assert set(spark.read.parquet(f"{root}/events").columns) == {"log_id", "log_date", "epoch"}  # what tells a repeated event
    got = sorted(tuple(r) for r in J.read_event_minutes(spark, root).collect())
    assert got == [(naive(t(1, 9, 40)), None, 1, 1), (naive(t(1, 10, 20)), "click", 2, 1)]


def test_reconcile_since_a_day_reads_only_recent_logs(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(landing, "app_logs", [_launch_batch(b) for b in SEQUENCE])
    for q in J.start_dau_stream(stream_table(spark, landing, "app_logs"), f"{root}/dau", f"{root}/rej", f"{root}/ck"):
        J.run(q)
    J.reconcile_dau(spark, spark.read.parquet(landing), f"{root}/dau", f"{root}/late", since=dt.date(2024, 1, 2))
    keys = {r.mid for r in J.read_dau(spark, f"{root}/dau", f"{root}/late").collect()}
    assert "late" not in keys  # its row is from 2024-01-01, before the reconciled days
    J.reconcile_dau(spark, spark.read.parquet(landing), f"{root}/dau", f"{root}/late", since=dt.date(2024, 1, 1))
    rows = J.read_dau(spark, f"{root}/dau", f"{root}/late").collect()
    assert sorted(r.mid for r in rows if r.mid == "late") == ["late"]
    assert len({(r.log_date, r.mid) for r in rows}) == len(rows)


def _order_batch(rows, amount="5.00"):
    """Order inserts made up for the test: (entry_id, executed_at)."""
    col = lambda name, value: {"name": name, "value": value, "is_null": False, "updated": True}
    image = lambda i, at: [col("id", str(i)), col("total_amount", amount), col("create_time", f"{at:%Y-%m-%d %H:%M:%S}")]
    n = len(rows)
    columns = pa.list_(pa.struct({"name": pa.string(), "value": pa.string(), "is_null": pa.bool_(), "updated": pa.bool_()}))
    return pa.table({
        "entry_id": pa.array([r[0] for r in rows], pa.int64()),
        "binlog_file": ["log.1"] * n,
        "log_pos": pa.array([r[0] for r in rows], pa.int64()),
        "executed_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "entry_type": ["ROWDATA"] * n,
        "schema_name": ["shop"] * n,
        "table_name": ["order_info"] * n,
        "event_type": ["INSERT"] * n,
        "rows": pa.array([[{"before": [], "after": image(*r)}] for r in rows], pa.list_(pa.struct({"before": columns, "after": columns}))),
    })


def test_orders_that_arrive_days_late_are_filed(spark, scratch_dir):
    landing, out, late = f"{scratch_dir}/landing", f"{scratch_dir}/orders", f"{scratch_dir}/late"
    _land(landing, "binlog_entries", [
        _order_batch([(1, t(1, 10)), (2, t(1, 11))]), _order_batch([(3, t(10, 9))]), _order_batch([(4, t(10, 10))]),
        _order_batch([(5, t(1, 12)), (1, t(1, 10))]),
    ])
    for q in start_orders_stream(stream_table(spark, landing, "binlog_entries"), out, f"{scratch_dir}/rej", f"{scratch_dir}/ck"):
        J.run(q)
    assert 5 not in {r.entry_id for r in read_orders(spark, out, late).collect()}
    for _ in range(2):  # filing again adds nothing
        reconcile_orders(spark, spark.read.parquet(landing), out, late)
        assert sorted(r.entry_id for r in read_orders(spark, out, late).collect()) == [1, 2, 3, 4, 5]


def test_invalid_orders_that_arrive_days_late_are_filed(spark, scratch_dir):
    landing, out, rejects, late = (f"{scratch_dir}/{name}" for name in ("landing", "orders", "rejects", "late"))
    _land(landing, "binlog_entries", [
        _order_batch([(1, t(1, 10))], "much"), _order_batch([(2, t(10, 9))]), _order_batch([(3, t(10, 10))]),
        _order_batch([(4, t(1, 12)), (1, t(1, 10))], "much"),
    ])
    for q in start_orders_stream(stream_table(spark, landing, "binlog_entries"), out, rejects, f"{scratch_dir}/ck"):
        J.run(q)
    assert [r.entry_id for r in read_order_rejects(spark, rejects, late).collect()] == [1]
    for _ in range(2):
        reconcile_order_rejects(spark, spark.read.parquet(landing), rejects, late)
        found = read_order_rejects(spark, rejects, late).collect()
        assert sorted((r.entry_id, r.reason) for r in found) == [(1, "bad_amount"), (4, "bad_amount")]


def test_a_delay_shorter_than_a_day_is_refused(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    _land(landing, "app_logs", [_launch_batch(SEQUENCE[0])])
    with pytest.raises(ValueError, match="25 hours"):
        J.start_dau_stream(stream_table(spark, landing, "app_logs"), f"{scratch_dir}/d", f"{scratch_dir}/r", f"{scratch_dir}/c", delay="1 hour")


@pytest.fixture(scope="module")
def table_folders(tmp_path_factory):
    """Feeds made up for the test, each a folder of two files."""
    base = str(tmp_path_factory.mktemp("folders"))
    last = _launch_batch([(3, "a", t(1, 11)), (4, "a", t(1, 11, 10))])
    bodies = [last["body"][0].as_py(), '{"type":"event","mid":"a","evid":"item_click"}']
    last = last.set_column(last.column_names.index("body"), "body", pa.array(bodies))
    _land(f"{base}/app_logs.parquet", "part", [_launch_batch([(1, "a", t(1, 10)), (2, "b", t(1, 10, 5))]), last])
    _land(f"{base}/binlog_entries.parquet", "part", [_order_batch([(1, t(1, 10))]), _order_batch([(2, t(1, 11))])])
    return base


DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("query, rows", [
    (streams.dau_by_hour_area_stream, [(DAY, "10", None, 2)]),
    (streams.device_sessions, [
        ("a", naive(t(1, 10)), naive(t(1, 10)), 1, 1, 0), ("a", naive(t(1, 11)), naive(t(1, 11, 10)), 2, 1, 1),
        ("b", naive(t(1, 10, 5)), naive(t(1, 10, 5)), 1, 1, 0),
    ]),
    (streams.device_sessions_daily_summary, [(DAY, 3, 0.0, 4 / 3)]),
    (streams.event_stream_minute_counts, [(naive(t(1, 11, 10)), "item_click", 1, 1)]),
    (streams.live_daily_totals, [(DAY, 2, 2, 10.0)]),
    (streams.live_hourly_buckets, [(naive(t(1, 10)), 2, 2, 2), (naive(t(1, 11)), 1, 1, 0)]),
    (streams.order_amount_stream_hourly, [(DAY, "10", 1, 5.0), (DAY, "11", 1, 5.0)]),
])
def test_a_table_of_several_files_is_streamed_whole(spark, table_folders, query, rows):
    assert sorted(tuple(r) for r in query(spark, table_folders).collect()) == rows


def test_a_feed_without_activity_has_no_sessions(spark, scratch_dir):
    _land(scratch_dir, "app_logs", [_launch_batch([])])
    assert streams.device_sessions(spark, scratch_dir).collect() == []
