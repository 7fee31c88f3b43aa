"""Builders of change-log entries for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from storelens.sources.tables import schema_of

T0 = dt.datetime(2026, 12, 15, 8, 0, tzinfo=dt.timezone.utc)


def image(**cols):
    return [(k, "" if v is None else str(v), v is None, True) for k, v in cols.items()]


def entry(entry_id, table, op, rows, minutes=0, schema="shop", entry_type="ROWDATA"):
    return (
        entry_id, "binlog.000001", entry_id * 100, T0 + dt.timedelta(minutes=minutes),
        entry_type, schema, table, op,
        None if rows is None else [(b or [], a or []) for b, a in rows],
    )


def frame(spark, entries):
    return spark.createDataFrame(entries, schema_of("binlog_entries"))
