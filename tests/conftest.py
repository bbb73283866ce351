"""Shared fixtures: one local Spark session, the test table folders, and row comparison."""

from __future__ import annotations

import datetime as dt
import importlib
import math
import os
import pkgutil
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

import tagbrew.plans

SHOP_TABLES = (
    "shop_member", "shop_order", "order_commodity", "coupon", "coupon_member",
    "delivery", "feedback", "feedback_time", "order_coupon", "behavior", "search_log", "user_doc",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tagbrew-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tagbrew-tests-"))
    yield session


def find_job(name: str):
    """The job function called ``name`` in one of the ``tagbrew.plans`` modules."""
    for info in pkgutil.iter_modules(tagbrew.plans.__path__):
        module = importlib.import_module(f"tagbrew.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise KeyError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (int, str, dt.date, dt.datetime)):
        return v
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(canon(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  got      {a}\n  expected {e}"


def ts(text: str) -> dt.datetime:
    """A timestamp from ISO text (date only means midnight)."""
    return dt.datetime.fromisoformat(text) if len(text) > 10 else dt.datetime.fromisoformat(text + "T00:00:00")


def shop_frame(spark: SparkSession, table: str, rows: list[tuple]):
    """A shop table with its declared schema, from literal rows."""
    from tagbrew.sources.tables import SHOP_SCHEMAS

    return spark.createDataFrame(rows, SHOP_SCHEMAS[table])
