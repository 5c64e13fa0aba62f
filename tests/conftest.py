"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the sample scale factors (sf0.001, sf0.01, sf0.1) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["order_feed", "customer_feed", "catalog_sheets", "order_export_lines",
          "customer_json_lines"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    from starmart.session import get_session
    session = get_session("starmart-tests", master="local[8]",
                          conf={"spark.sql.shuffle.partitions": "8",
                                "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-test-"))
    yield session


def duck_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(value):
    """Make Spark and DuckDB values comparable."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(tuple(value))
    return value


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, folder: str, sql: str) -> int:
    """Spark result and DuckDB result hold the same multiset of rows."""
    got = canonical(df.collect())
    want = canonical(duck_rows(folder, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
    return len(got)
