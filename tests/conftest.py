"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from citylake.session import build_session

    scratch = tempfile.mkdtemp(prefix="citylake-test-")
    session = build_session("local[*]", app_name="citylake-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir():
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="citylake-out-")


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as comparable tuples, sorted."""
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in r) for r in res), key=repr)
