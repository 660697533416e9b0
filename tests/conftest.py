"""Shared fixtures: one local Spark session, the test-table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from stackmine.session import build_session

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                              "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archive = shutil.make_archive(os.path.join(scratch, "stackmine"), "zip", ROOT, "stackmine")
    session.sparkContext.addPyFile(archive)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW \"{f[:-8]}\" AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


def norm_value(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return norm_value(float(v), digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def norm_rows(rows, digits: int = 9) -> list:
    return sorted((tuple(norm_value(v, digits) for v in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    """Spark rows and DuckDB rows agree as multisets, columns by name and order."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = norm_rows(res.fetchall(), digits)
    assert spark_df.columns == cols
    got = norm_rows([tuple(r) for r in spark_df.collect()], digits)
    assert len(got) == len(expected)
    assert got == expected
