"""Shared fixtures: one Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from fitforge.session import build_session
from fitforge.sources.tables import TABLE_NAMES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="fitforge-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """(tables folder, DuckDB connection with views) for each test data set."""
    folder = tables_dir(request.param)
    return folder, duck_for(folder)


@pytest.fixture(scope="session")
def small():
    folder = tables_dir("sf0.001")
    return folder, duck_for(folder)
