"""Physical plans: filters reach the scan, no Python evaluation, partial aggregation before shuffles."""

import os

import pytest

from storelens.operators import activity as A
from storelens.operators import app_logs as AL
from storelens.plans import activity, dashboard, orders, sales
from storelens.sources.tables import read_table


def _plan(df) -> str:
    """The formatted physical plan, with each scan's full pushed filters and read schema."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_day_range_reaches_the_scan(spark, sf):
    plan = _plan(activity.dau_hourly_comparison(spark, sf, "2026-12-15"))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(received_at,2026-12-14" in plan and "LessThan(received_at,2026-12-16" in plan


def test_only_needed_columns_are_read(spark, sf):
    plan = _plan(activity.new_devices_per_day(spark, sf))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("collector" not in line for line in schemas)


def test_served_day_prunes_partitions(spark, sf, scratch_dir):
    df = sales.export_sale_day(spark, sf, "2026-12-15", f"{scratch_dir}/sales")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-12-15" in plan


@pytest.mark.parametrize("name", [
    "dau_records", "daily_totals", "weekly_active_devices", "sale_search_page", "orders_from_change_log",
])
def test_no_python_evaluation(spark, sf, name):
    mod = {"daily_totals": dashboard, "sale_search_page": sales, "orders_from_change_log": orders}.get(name, activity)
    plan = _plan(getattr(mod, name)(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dau_aggregates_partially_before_the_shuffle(spark, sf):
    dau = A.dau_records(AL.launches(read_table(spark, sf, "app_logs")))
    plan = _plan(dau)
    assert "partial_min" in plan and "hashpartitioning(log_date" in plan


def test_each_body_is_parsed_once_per_use(spark, sf):
    opt = _optimized(AL.launches(read_table(spark, sf, "app_logs")))
    # One parse of the body, plus the type check of ambiguous device ids.
    assert opt.count("from_json(") <= 3
