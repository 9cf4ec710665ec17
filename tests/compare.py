"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["movies", "ratings", "tags", "links", "genome_scores", "genome_tags"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False,
                     tol: float = 1e-9) -> None:
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (list(got_pd.columns), list(expected.columns))
    got, exp = _rows(got_pd), _rows(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e)
        assert all(_close(a, b, tol) for a, b in zip(g, e)), f"row {i}: {g} != {e}"
