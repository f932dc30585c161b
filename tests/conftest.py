"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "comments", "pagecounts", "weather_obs", "daily_tmax", "access_log", "graph_links", "colour_samples",
    "text_lines", "xy_messages", "call_messages", "cell_towers", "call_pairs", "orders", "lineitem", "part",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kestrel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") if v != 0 else 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    return v


def canon_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark DataFrame and the DuckDB statement give the same columns and row multiset."""
    want = con.execute(sql).fetchdf()
    got = df.toPandas()
    assert list(got.columns) == list(want.columns)
    assert canon_rows(got) == canon_rows(want)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
