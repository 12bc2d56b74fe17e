"""Shared fixtures: a local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarrylake.session import build_session, ensure_checkpoint_dir

STAGING_TABLES = ["mines", "production_logs", "equipment_sensors", "weather",
                  "weather_responses", "source_columns", "equipment_assignments"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="quarrylake-tests",
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="quarrylake-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STAGING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_views(odd)


@pytest.fixture(scope="session")
def data_dir_small() -> str:
    return os.path.join(data_root(), "sf0.001")
