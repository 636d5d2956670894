"""Shared fixtures: one local Spark session, the table folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import numbers
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("area_records", "facility_records", "regions", "named_areas", "indicator_groups")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="arealens-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("arealens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _key(v, digits: int):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return (1, str(bool(v)))
    if isinstance(v, numbers.Number):
        return (1, f"{round(float(v), digits):.{digits}f}")
    if type(v) is dt.date:
        v = pd.Timestamp(v)
    return (1, str(v))


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    df = _normalise(df)
    rows = []
    for rec in df.itertuples(index=False):
        rows.append(tuple(_key(None if (not isinstance(v, (list, tuple, dict)) and pd.isna(v)) else v, digits) for v in rec))
    return sorted(rows)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, digits: int = 9, on=None):
    """Compare a Spark result with a DuckDB result as multisets of rows.

    ``on`` restricts the comparison to some columns, for reports whose rows tied
    in every ordering column are interchangeable.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    if on is not None:
        got, duck_df = got[list(on)], duck_df[list(on)]
    a, b = rows_of(got, digits), rows_of(duck_df, digits)
    assert len(a) == len(b), f"{len(a)} rows instead of {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
