"""Orders, rejects and replicas from hand-made change-log entries."""

import datetime as dt
import os
from decimal import Decimal

from storelens.operators import orders as O
from storelens.operators import replica as R
from storelens.sources.change_log import change_rows
from tests.changelog_rows import entry, frame, image


def order(i, amount="19.90", ct="2026-12-15 10:05:00", tel="55500001111", **kw):
    return image(id=i, user_id="12", consignee_tel=tel, total_amount=amount, create_time=ct, order_status="CREATED", **kw)


def _entries():
    return [
        entry(1, "order_info", "INSERT", [(None, order("1")), (None, order("2", amount="5.5", tel=None))]),
        entry(2, "order_info", "UPDATE", [(order("1"), image(id="1", order_status="PAID"))], minutes=1),
        entry(3, "order_info", "DELETE", [(order("2"), None)], minutes=2),
        entry(4, "user_info", "INSERT", [(None, image(id="9", login_name="u9", phone_num="5551234"))], minutes=3),
        entry(5, None, None, None, minutes=4, entry_type="TRANSACTIONEND"),
        entry(1, "order_info", "INSERT", [(None, order("1")), (None, order("2", amount="5.5", tel=None))]),
        entry(6, "order_info", "INSERT", [(None, order(None)), (None, order("3", amount="abc")), (None, order("4", ct="2026-12-15"))], minutes=5),
        entry(7, "order_info", "INSERT", [(None, order("5"))], minutes=6, schema="shop_test"),
    ]


def test_inserts_only_each_entry_once(spark):
    rows = O.orders(frame(spark, _entries())).orderBy("id").collect()
    assert [(r.id, r.total_amount, r.consignee_tel) for r in rows] == [
        ("1", Decimal("19.90"), "5550*******"), ("2", Decimal("5.50"), None)
    ]
    assert rows[0].create_time == dt.datetime(2026, 12, 15, 10, 5) and rows[0].create_hour == "10"


def test_rejects_first_failing_reason(spark):
    got = sorted(((r.entry_id, r.id, r.reason) for r in O.order_rejects(frame(spark, _entries())).collect()), key=str)
    assert got == sorted([(6, None, "missing_id"), (6, "3", "bad_amount"), (6, "4", "bad_time")], key=str)


def test_change_rows_maps_and_changed(spark):
    rows = change_rows(frame(spark, _entries())).orderBy("entry_id", "row_index").collect()
    assert [(r.entry_id, r.row_index) for r in rows] == [(1, 0), (1, 1), (2, 0), (3, 0), (4, 0), (6, 0), (6, 1), (6, 2), (7, 0)]
    assert rows[1].after["consignee_tel"] is None and rows[0].before == {}
    assert rows[3].after == {} and rows[2].changed == ["id", "order_status"]


def test_replica_upserts_and_deletes(spark):
    state = R.merge_state(None, R.table_changes(frame(spark, _entries()), "order_info"))
    cur = {r.id: (r.img["order_status"], r.last_entry_id) for r in R.current_rows(state).collect()}
    assert cur == {"1": ("PAID", 2), "3": ("CREATED", 6), "4": ("CREATED", 6)}


def test_replica_incremental_equals_full_and_ignores_replays(spark, scratch_dir):
    entries = _entries()
    first = frame(spark, [e for e in entries if e[0] <= 2])
    R.refresh_replica(spark, first, "order_info", scratch_dir)
    out = R.refresh_replica(spark, frame(spark, entries), "order_info", scratch_dir)
    inc = sorted((r.id, r.last_entry_id) for r in R.current_rows(spark.read.parquet(out)).collect())
    full = R.merge_state(None, R.table_changes(frame(spark, entries), "order_info"))
    assert inc == sorted((r.id, r.last_entry_id) for r in R.current_rows(full).collect())


def test_replica_applies_a_later_entry_with_a_smaller_id(spark, scratch_dir):
    first = [entry(9, "order_info", "INSERT", [(None, order("1"))])]
    later = entry(3, "order_info", "UPDATE", [(order("1"), image(id="1", order_status="PAID"))], minutes=1)
    R.refresh_replica(spark, frame(spark, first), "order_info", scratch_dir)
    # A version whose write broke off leaves a folder without Spark's mark.
    os.makedirs(f"{scratch_dir}/load=1")
    out = R.refresh_replica(spark, frame(spark, [*first, later]), "order_info", scratch_dir)
    assert [(r.img["order_status"], r.last_entry_id) for r in R.current_rows(spark.read.parquet(out)).collect()] == [("PAID", 3)]


def test_open_versions_are_the_current_state(spark):
    changes = R.table_changes(frame(spark, _entries()), "order_info")
    versions = R.versions(changes).collect()
    current = {(r.id, r.last_entry_id) for r in R.current_rows(R.merge_state(None, changes)).collect()}
    assert {(r.id, r.entry_id) for r in versions if r.valid_to is None} == current
    assert sorted(r.version for r in versions if r.id == "1") == [1, 2]
