"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB oracle runner."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from profitloom.session import local_session  # noqa: E402
from profitloom.sources.tables import SOURCE_NAMES  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="profitloom-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(source_dir, name)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return f"f{round(v, 6):.6f}"
    if isinstance(v, decimal.Decimal):
        return f"d{v.quantize(decimal.Decimal('0.000000000001')):f}"
    if isinstance(v, bool):
        return f"b{v}"
    if isinstance(v, int):
        return f"i{v}"
    if isinstance(v, dt.datetime):
        return "t" + v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return "D" + v.isoformat()
    return "s" + str(v)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple("" if x is None else x for x in t))


def spark_rows(df) -> list[tuple]:
    return normalized_rows(tuple(r) for r in df.collect())


def duck_rows(source_dir: str, sql: str, columns: list[str], views: dict[str, str] | None = None) -> list[tuple]:
    con = duck(source_dir)
    for name, files in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], f"oracle columns {got} != {columns}"
    return normalized_rows(rel.fetchall())
