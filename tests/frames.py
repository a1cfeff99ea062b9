"""Helpers to compare a Spark result with a DuckDB result or with expected rows."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["card_txns", "score_requests", "scoring_log", "model_scores", "live_scores", "model_versions"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys, rel=1e-6, abs_=1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g = sorted(rows(got, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in keys]))
    e = sorted(rows(expected, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in keys]))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for rg, re_ in zip(g, e):
        for c, x, y in zip(cols, rg, re_):
            assert same(x, y, rel, abs_), f"column {c}: {x!r} != {y!r}\nspark row {rg}\nduck row {re_}"
