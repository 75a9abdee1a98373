"""Comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("offers", "offers_test", "offer_scores", "airports", "model_runs")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats compared with a tolerance."""
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    order = key or list(spark_df.columns)
    a = [tuple(_norm(x) for x in r) for r in spark_df[list(spark_df.columns)].itertuples(index=False)]
    b = [tuple(_norm(x) for x in r) for r in duck_df[list(duck_df.columns)].itertuples(index=False)]
    idx = [list(spark_df.columns).index(c) for c in order]

    def sort_key(row):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (row[i] for i in idx))

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        for col, x, y in zip(spark_df.columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, ra, rb)
            else:
                assert x == y, (col, ra, rb)
