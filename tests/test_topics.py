"""Topics and the lasting tables kept from them. All logs, orders and messages are made up."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from storelens.operators.messages import order_messages
from storelens.plans.topics import load_topics
from storelens.sources.topics import write_topic_folders
from storelens.streaming import serving
from tests.changelog_rows import entry, frame, image

DAY = 1_797_292_800_000  # 2026-12-15 00:00 UTC
HOUR = 3_600_000


def publish(spark, root, topic, *messages):
    rows = [(topic, m if isinstance(m, str) else json.dumps(m)) for m in messages]
    write_topic_folders(spark.createDataFrame(rows, "topic string, value string"), root)


def launch(mid, hours):
    return {"type": "startup", "mid": mid, "ts": DAY + int(hours * HOUR)}


def order(i, amount="10.00", created="2026-12-15 09:00:00"):
    return {"id": i, "totalAmount": amount, "createTime": created, "userId": "7", "consigneeTel": "13912345678"}


def board(df):
    return {(r.day.isoformat()[-2:], r.hour): (r.dau, r.orders, float(r.order_amount)) for r in df.collect()}


def test_tables_follow_late_messages_and_restarts(spark, scratch_dir):
    topics, tables = f"{scratch_dir}/topics", f"{scratch_dir}/tables"
    publish(spark, topics, "startup", launch("a", 9), launch("a", 11), launch("b", 30), launch("", 9), {"mid": "c"}, {"mid": 5, "ts": DAY})
    publish(spark, topics, "order", order("1"), order("1"), order(None), order("2", "x"), "[1]")
    first = {("15", "09"): (1, 2, 20.0), ("16", "06"): (1, 0, 0.0)}
    assert board(load_topics(spark, topics, tables)) == first
    assert board(load_topics(spark, topics, tables)) == first

    # A late message moves a device to an earlier hour; a later launch changes nothing.
    publish(spark, topics, "startup", launch("a", 7), launch("b", 31), launch("c", 7))
    publish(spark, topics, "order", order("3", "5.50", "2026-12-14 23:59:59"))
    second = {("14", "23"): (0, 1, 5.5), ("15", "07"): (2, 0, 0.0), ("15", "09"): (0, 2, 20.0), ("16", "06"): (1, 0, 0.0)}
    assert board(load_topics(spark, topics, tables)) == second
    assert spark.read.text(f"{tables}/dau_rejects").count() == 3
    assert spark.read.text(f"{tables}/orders_rejects").count() == 3
    phones = serving.read_orders_table(spark, f"{tables}/orders").select("consignee_tel").distinct().collect()
    assert [r[0] for r in phones] == ["1391*******"]


def test_a_batch_that_broke_off_is_replaced(spark, scratch_dir, monkeypatch):
    topics, tables = f"{scratch_dir}/topics", f"{scratch_dir}/tables"
    publish(spark, topics, "startup", launch("a", 9))
    publish(spark, topics, "order", order("1"))
    keep = serving._keep_rejects
    monkeypatch.setattr(serving, "_keep_rejects", lambda *_: 1 / 0)  # after the table was written
    with pytest.raises(StreamingQueryException):
        load_topics(spark, topics, tables)
    monkeypatch.setattr(serving, "_keep_rejects", keep)
    assert board(load_topics(spark, topics, tables)) == {("15", "09"): (1, 1, 10.0)}


def test_order_messages_keep_nulls_and_the_last_of_equal_keys(spark):
    row = image(id="1", order_status=None, Order_Status="PAID", ORDER__status="é\n\"x", _x="y", total_amount=None)
    binlog = frame(spark, [entry(1, "order_info", "INSERT", [(None, row), (None, None)])] * 2 + [entry(2, "order_info", "UPDATE", [(row, row)])])
    got = {(r.entry_id, r.row_index): json.loads(r.value) for r in order_messages(binlog).collect()}
    assert got == {(1, 0): {"id": "1", "orderStatus": "é\n\"x", "X": "y", "totalAmount": None}, (1, 1): {}}
