"""Every metric that has a SQL statement, run over the small tables with
nulls, repeated rows and repeated keys, must agree with DuckDB."""

import os

import duckdb
import pytest

from tablero.plans import (business, campaigns, customers, cx, expected_sql, report, sql_names, surveys,
                           topics)
from tablero.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import PROJECT_TABLES

MODULES = [business, cx, campaigns, customers, surveys, topics, report, streams]


def _job(name):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise LookupError(name)


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", [n for n in sql_names() if n != "support_backlog"])  # tested with rounded ages
def test_odd_tables_agree(spark, odd_root, odd_duck, name):
    assert_same_rows(_job(name)(spark, odd_root), odd_duck, expected_sql(name))
