"""Profiling jobs against pandas statements of the same rules, on the odd tables (nulls, NaN, repeats)."""

from __future__ import annotations

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from skyrank.plans import profiling
from tests.conftest import data_dir

NUMERIC = ("int32", "int64", "double")


@pytest.fixture(scope="module")
def odd_offers():
    path = os.path.join(data_dir("odd"), "offers.parquet")
    schema = pq.read_schema(path)
    numeric = [f.name for f in schema if str(f.type) in NUMERIC]
    return pd.read_parquet(path), numeric


def _close(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-9,
                                                                                                abs_tol=1e-9)


def test_null_profile(spark, odd_offers):
    pdf, _ = odd_offers
    got = profiling.null_profile(spark, data_dir("odd")).toPandas()
    miss = pdf.isna().sum()
    want = sorted(((int(v), c) for c, v in miss.items()), key=lambda t: (-t[0], t[1]))
    assert [(r.column_name, r.missing, r.rank) for r in got.sort_values("rank").itertuples()] == \
        [(c, m, i + 1) for i, (m, c) in enumerate(want)]
    assert all(math.isclose(r.share, r.missing / len(pdf)) for r in got.itertuples())


def test_numeric_profile_and_outliers(spark, odd_offers):
    pdf, numeric = odd_offers
    prof = profiling.numeric_profile(spark, data_dir("odd")).toPandas().set_index("column_name")
    out = profiling.outlier_report(spark, data_dir("odd")).toPandas().set_index("column_name")
    assert sorted(prof.index) == sorted(numeric) == sorted(out.index)
    for c in numeric:
        x = pd.to_numeric(pdf[c], errors="coerce").dropna().astype(float)
        r = prof.loc[c]
        assert r["n"] == len(x)
        if len(x) == 0:
            assert all(pd.isna(r[k]) for k in ("mean", "std", "min", "p25", "p50", "p75", "max"))
            continue
        for k, v in (("mean", x.mean()), ("min", x.min()), ("max", x.max()), ("p25", x.quantile(0.25)),
                     ("p50", x.quantile(0.5)), ("p75", x.quantile(0.75))):
            assert _close(float(r[k]), float(v)), (c, k)
        assert _close(None if pd.isna(r["std"]) else float(r["std"]), None if len(x) < 2 else float(x.std()))
        q1, q3 = x.quantile(0.25), x.quantile(0.75)
        iqr = q3 - q1
        n_out = int(((x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr)).sum())
        assert out.loc[c, "outliers"] == n_out, c
        assert math.isclose(out.loc[c, "pct"], 100.0 * n_out / len(x))


def test_schema_advice(spark, odd_offers):
    pdf, numeric = odd_offers
    got = profiling.schema_advice(spark, data_dir("odd")).toPandas().set_index("column_name")
    ranges = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2**31, 2**31 - 1),
              ("bigint", -2**63, 2**63 - 1)]
    path = os.path.join(data_dir("odd"), "offers.parquet")
    types = {f.name: str(f.type) for f in pq.read_schema(path)}
    for c in numeric:
        x = pd.to_numeric(pdf[c], errors="coerce").dropna().astype(float)
        r = got.loc[c]
        if len(x) == 0:
            assert r["advised"] is None or pd.isna(r["advised"])
            continue
        assert math.isclose(r["min_value"], x.min()) and math.isclose(r["max_value"], x.max())
        if (x == x.round()).all():
            want = next(name for name, lo, hi in ranges if lo <= x.min() and x.max() <= hi)
        else:
            want = "float" if types[c] == "double" else None
        assert r["advised"] == want, c


def test_quality_report_table_section(spark, odd_offers):
    pdf, _ = odd_offers
    got = profiling.quality_report(spark, data_dir("odd")).toPandas()
    table = {r.metric: r.value for r in got[got.section == "table"].itertuples()}
    distinct = len(pdf.astype(str).drop_duplicates())
    assert table == {"rows": len(pdf), "columns": len(pdf.columns), "duplicate_rows": len(pdf) - distinct}
    missing = got[got.section == "missing"].set_index("name")["value"]
    assert all(missing[c] == v for c, v in pdf.isna().sum().items())
