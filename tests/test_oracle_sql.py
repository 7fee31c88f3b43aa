"""Each SQL file states a query's exact result; Spark must produce the same rows."""

import os

import duckdb
import pytest

from storelens.plans import activity, dashboard, insights, orders, sales, streams, topics
from storelens.plans.sql import oracle_queries
from tests.compare import assert_same_rows

TABLES = [
    "app_logs", "binlog_entries", "sale_detail_daycount", "order_detail",
    "user_info", "sku_info", "category_tree", "analyzer_words",
]
QUERIES = {}
for module in (activity, dashboard, insights, orders, sales, streams, topics):
    for name in oracle_queries():
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    """The regular tables, and a small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, duck, sf_dir, name):
    assert name in QUERIES, f"no Spark query named {name}"
    df = QUERIES[name](spark, sf_dir)
    expected = duck.execute(oracle_queries()[name]).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
