"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from scoutbook.session import local_session

SQL_DIR = Path(__file__).resolve().parent.parent / "scoutbook" / "plans"

TABLES = ["match_results", "match_sheets", "sheet_lines", "player_profiles", "squad_profiles", "position_aliases", "driver_careers"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="scoutbook-tests")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scoutbook-test-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def expected(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places=9):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected_rows, places=9):
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalized(got, places), normalized(expected_rows, places)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
