"""Shared fixtures: a local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["movies_raw", "catalogue", "api_responses", "fetch_requests", "catalogue_versions"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck():
    return duckdb_for


def duckdb_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='America/Los_Angeles'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (int, float))):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in items)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, keys: list[str], rel: float = 1e-9, cols=None):
    """Equal row sets (matched on keys), floats within a relative tolerance."""
    cols = cols or list(spark_pdf.columns)
    assert list(ref_pdf.columns) == cols or set(ref_pdf.columns) >= set(cols), (list(ref_pdf.columns), cols)
    a = spark_pdf[cols]
    b = ref_pdf[cols]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"

    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in keys)
            assert k not in out, f"duplicate key {k}"
            out[k] = rec
        return out

    ka, kb = keyed(a), keyed(b)
    assert set(ka) == set(kb), f"keys differ: {sorted(set(ka) ^ set(kb), key=str)[:10]}"
    for k in ka:
        for c in cols:
            x, y = _norm(ka[k][c]), _norm(kb[k][c])
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (k, c, x, y)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)
