"""Each job whose result is stated in SQL returns the same rows as DuckDB does."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tarmac.plans import cleaning_jobs, feature_jobs, model_jobs
from tarmac.plans.expected_sql import expected_sql
from tarmac.streaming import jobs as stream_jobs

TABLES = ["flight_records", "run_requests", "carrier_codes", "airport_codes", "aircraft_registry"]
MODULES = [cleaning_jobs, feature_jobs, model_jobs, stream_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(float(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    return v


def sort_key(row):
    def part(x):
        if isinstance(x, float):
            return (False, f"{x:.6g}")
        if isinstance(x, tuple):
            return (False, ",".join(f"{v:.6g}" for v in x))
        return (x is None, str(x))

    return tuple(part(x) for x in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def normalize(df: pd.DataFrame):
    rows = [tuple(cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=sort_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql(spark, duck, name):
    folder, con = duck
    want = con.execute(expected_sql()[name]).df()
    got = job(name)(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    got_rows, want_rows = normalize(got), normalize(want)
    assert len(got_rows) == len(want_rows)
    bad = [(g, w) for g, w in zip(got_rows, want_rows) if not (len(g) == len(w) and all(close(x, y) for x, y in zip(g, w)))]
    assert not bad, bad[:3]
