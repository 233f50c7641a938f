"""Shared fixtures: one local Spark session, the stored test tables, and a DuckDB connection over them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("employee_records", "sheet_lines", "workbook_cells")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rosterlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session.conf.set("rosterlens.output.dir", out)
    if not session.conf.get("spark.checkpoint.dir", None):
        try:
            has_dir = session.sparkContext.getCheckpointDir()
        except Exception:
            has_dir = None
        if not has_dir:
            session.sparkContext.setCheckpointDir(out + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = data_root() + "/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale factors")
    return folder


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "date") and callable(getattr(v, "date")) and not isinstance(v, str):
        try:
            return v.date().isoformat()
        except Exception:
            pass
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", str(v) if not isinstance(v, float) else f"{v:.9g}") for v in row)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    """Equal as multisets of rows (or as sequences when ``ordered``), floats to a relative tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(got.columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (i, c, x, y)
            else:
                assert u == v, (i, c, x, y)
