"""Laws of the dau table and the measures built on it."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.operators import activity as A
from storelens.operators import app_logs as AL
from storelens.plans import activity, dashboard
from storelens.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_hours_sum_to_daily_dau(spark, sf):
    hourly = activity.dau_hourly_comparison(spark, sf, "2026-12-15").collect()
    totals = {r.id: r.value for r in dashboard.daily_totals(spark, sf, "2026-12-15").collect()}
    assert len(hourly) == 24
    assert sum(r.today for r in hourly) == totals["dau"]
    cumulative = activity.cumulative_dau_by_hour(spark, sf, "2026-12-15").collect()
    values = [r.value for r in cumulative]
    assert values == sorted(values) and values[-1] == totals["dau"]


def test_dau_records_is_idempotent_and_one_row_per_key(spark, sf):
    launches = AL.launches(read_table(spark, sf, "app_logs"))
    dau = A.dau_records(launches)
    assert dau.count() == dau.select("log_date", "mid").distinct().count()
    again = A.dau_records(
        dau.select("log_id", "event_time", "log_date", "log_hour", "log_hour_minute", "mid", "uid", "os", "area", "ch", "vs", "appid")
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dau.collect()))


def test_incremental_load_equals_batch(spark, sf):
    inc = activity.dau_incremental_load(spark, sf).collect()
    batch = A.dau_records(AL.launches(read_table(spark, sf, "app_logs"))).select("log_date", "mid", "log_id", "event_time").collect()
    assert sorted(map(tuple, inc)) == sorted(map(tuple, batch))


def test_repeated_and_broken_loads_leave_one_row_per_key(spark, sf, scratch_dir):
    table = f"{scratch_dir}/dau"
    once = sorted(map(tuple, activity.dau_incremental_load(spark, sf, table_dir=table).collect()))
    # A load that wrote its rows but stopped before its keys does not count.
    spark.read.parquet(f"{table}/dau/load=0").write.partitionBy("log_date").parquet(f"{table}/dau/load=2")
    again = sorted(map(tuple, activity.dau_incremental_load(spark, sf, table_dir=table).collect()))
    assert once and again == once


def test_late_reconcile_recovers_removed_keys(spark, sf, scratch_dir):
    launches = AL.launches(read_table(spark, sf, "app_logs"))
    full = A.dau_records(launches).select("log_date", "mid", "log_id", "event_time")
    partial = full.where(F.hour("event_time") < 12)
    out = activity.dau_late_reconcile(spark, sf, dau=partial, late_dir=f"{scratch_dir}/late")
    got = {(r.log_date, r.mid, r.log_id) for r in out.collect()}
    want = {(r.log_date, r.mid, r.log_id) for r in full.where(F.hour("event_time") >= 12).collect()}
    assert got == want
    again = activity.dau_late_reconcile(spark, sf, dau=partial.unionByName(out), late_dir=f"{scratch_dir}/late2")
    assert again.count() == 0


def test_weekly_active_matches_brute_force(spark, sf):
    launches = AL.launches(read_table(spark, sf, "app_logs"))
    pairs = {(r.mid, r.log_date) for r in launches.select("mid", "log_date").distinct().collect()}
    got = {r.log_date: (r.dau, r.wau) for r in A.weekly_active(launches).collect()}
    days = sorted({d for _, d in pairs})
    assert sorted(got) == [days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)]
    for d, (dau, wau) in got.items():
        window = {d - dt.timedelta(days=i) for i in range(7)}
        assert dau == len({m for m, x in pairs if x == d})
        assert wau == len({m for m, x in pairs if x in window})


def test_retention_matches_brute_force(spark, sf):
    launches = AL.launches(read_table(spark, sf, "app_logs"))
    pairs = {(r.mid, r.log_date) for r in launches.select("mid", "log_date").distinct().collect()}
    first = {}
    for m, d in pairs:
        first[m] = min(d, first.get(m, d))
    last = max(d for _, d in pairs)
    got = {(r.cohort_date, r.day_offset): (r.cohort_size, r.active) for r in A.retention_by_cohort(launches).collect()}
    for (c, k), (size, active) in got.items():
        members = {m for m, f in first.items() if f == c}
        assert size == len(members)
        assert active == len({m for m in members if (m, c + dt.timedelta(days=k)) in pairs})
        assert c + dt.timedelta(days=k) <= last
    assert len(got) == sum(min(7, (last - c).days) + 1 for c in set(first.values()))


def test_funnel_is_monotone(spark, sf):
    for r in activity.event_funnel_by_day(spark, sf).collect():
        assert r.launched >= r.clicked >= r.carted
