"""Fitted option features: training statistics against pandas, rules on the applied table."""

from __future__ import annotations

import math
import os

import pandas as pd

from skyrank.operators.fitted_features import fit_global_stats
from skyrank.plans import features
from tests.conftest import data_dir


def test_fitted_statistics_match_pandas(spark):
    folder = data_dir("sf0.01")
    train = pd.read_parquet(os.path.join(folder, "offers.parquet"))
    row = fit_global_stats(spark.read.parquet(os.path.join(folder, "offers.parquet"))).first()
    assert math.isclose(row["price_mean"], train["totalPrice"].mean(), rel_tol=1e-9)
    assert math.isclose(row["price_std"], train["totalPrice"].std(), rel_tol=1e-9)
    assert math.isclose(row["price_q25"], train["totalPrice"].quantile(0.25), rel_tol=1e-9)
    counts = train["legs0_segments0_marketingCarrier_code"].dropna().value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert list(row["top_airlines"]) == [k for k, _ in top]
    ends = pd.concat([train["legs0_segments0_departureFrom_airport_iata"],
                      train["legs0_segments0_arrivalTo_airport_iata"]]).dropna().value_counts()
    assert list(row["top_airports"]) == [k for k, _ in sorted(ends.items(), key=lambda kv: (-kv[1], kv[0]))[:20]]


def test_applied_features_keep_every_test_row(spark):
    folder = data_dir("odd")
    got = features.fitted_option_features(spark, folder).toPandas()
    test = pd.read_parquet(os.path.join(folder, "offers_test.parquet"))
    assert len(got) == len(test)
    assert got["booking_advance_days"].between(0, 365).all()
    assert set(got["booking_timing_category"]) <= {"LastMinute", "Weekly", "Monthly", "Advanced"}
    assert got["value_score"].dropna().between(0, 1).all()
