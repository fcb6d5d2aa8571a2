"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_folder
from veloflux.plans import queries, stream_queries
from veloflux.plans.oracle import ORACLE_SQL

BATCH = sorted(name for name in ORACLE_SQL if hasattr(queries, name))
STREAMS = sorted(name for name in ORACLE_SQL if hasattr(stream_queries, name))
TABLES = ["snapshots", "feed_pages", "forecast_pages", "city_codes"]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no data folder {folder}")
    assert_same_rows(rows_of(getattr(queries, name)(spark, path)), duckdb_rows(path, ORACLE_SQL[name]))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_query_matches_reference_sql(spark, name):
    path = data_folder("sf0.01")
    actual = rows_of(getattr(stream_queries, name)(spark, path))
    assert_same_rows(actual, duckdb_rows(path, ORACLE_SQL[name]))
