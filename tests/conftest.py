"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(v):
    if isinstance(v, float):
        return repr(round(v, 3))
    if isinstance(v, tuple):
        return "(" + ",".join(_sort_key(x) for x in v) + ")"
    return repr(v)


def as_bag(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_bags_equal(got, expected):
    got, expected = as_bag(got), as_bag(expected)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert _close(g, e), f"{g} != {e}"


def assert_same_rows(df, con, sql: str):
    ref = con.sql(sql)
    assert list(df.columns) == list(ref.columns)
    assert_bags_equal(df.collect(), ref.fetchall())


def make_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
