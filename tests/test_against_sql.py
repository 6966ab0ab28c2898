"""Jobs compared with their SQL restatements, run by DuckDB over the same parquet tables."""

import datetime
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelscore.plans import air, events, panel, requests, scorecard


def _text(v):
    if isinstance(v, (list, np.ndarray)):
        return str([float(f"{x:.9g}") for x in v])
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    return str(v)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if s.dtype.kind in "fiu" or str(s.dtype) in ("Int8", "Int16", "Int32", "Int64", "Float64"):
            out[c] = s.astype(float).round(6).map(lambda v: None if pd.isna(v) else repr(v))
        else:
            out[c] = s.map(_text)
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


@pytest.fixture(scope="module")
def duck(data_root):
    src = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{src}/{f}')")
    return con


def test_event_check_values(spark, sf001):
    got = {r.level: (r.goods, r.bads, round(r.woe, 6)) for r in events.event_error_woe(spark, sf001).filter("factor = 'click'").collect()}
    assert got == {1: (157, 178, -0.291249), 2: (78, 59, 0.11346), 3: (171, 107, 0.303123)}
