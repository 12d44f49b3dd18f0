"""Shared fixtures: one local Spark session, the test-data folder and helpers
to build small inputs and compare results exactly."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from settlekit.schemas import INPUT_SCHEMAS, SETTLEMENT_INPUTS
from settlekit.sources.inputs import Inputs
from settlekit.functions.text import blank_to_null


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="settlekit-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("settlekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def M(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x))


def table(spark, name: str, rows: list[dict]):
    """A small input table with its declared schema; unlisted columns are NULL."""
    schema = INPUT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return blank_to_null(spark.createDataFrame(data, schema))


def make_inputs(spark, **tables: list[dict]) -> Inputs:
    """Inputs from row lists; tables not given are empty."""
    frames = {n: table(spark, n, tables.get(n, [])) for n in SETTLEMENT_INPUTS}
    requests = table(spark, "run_requests", tables.get("run_requests", []))
    return Inputs(**frames, run_requests=requests)


def _canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if pd.isna(v):
            return None
        return f"{decimal.Decimal(repr(v)):.6f}"
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return f"{decimal.Decimal(v):.6f}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].astype(object).map(_canon)
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as bags of rows over the expected columns (order-insensitive)."""
    got = got[list(expected.columns)]
    a, b = canonical(got), canonical(expected)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differing rows:\n{diff.head(20).to_string()}")


def duck(input_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in (*SETTLEMENT_INPUTS, "run_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{input_dir}/{name}.parquet')")
    return con
