"""Feature families over the encoded table against pandas statements of their rules (odd tables)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from skyrank.plans import features
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def encoded(spark):
    return features.encoded_offers(spark, data_dir("odd")).toPandas()


def _same_multiset(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a = got.astype(float).round(9).fillna(-99999).sort_values(list(got.columns)).to_numpy()
    b = want.astype(float).round(9).fillna(-99999).sort_values(list(want.columns)).to_numpy()
    assert a.shape == b.shape and np.array_equal(a, b)


def test_core_features(spark, encoded):
    e = encoded
    d0, d1 = e["legs0_duration"], e["legs1_duration"]
    want = pd.DataFrame({
        "Id": e["Id"],
        "tax_rate": e["taxes_bin"] / (e["totalPrice_bin"] + 1),
        "log_price_proxy": np.log1p(e["totalPrice_bin"].astype(float)),
        "total_duration": d0.where(d0 != -1, 0) + d1.where(d1 != -1, 0),
        "duration_ratio": np.where(d1 > 0, d0 / (d1 + 1), 1.0),
        "is_one_way": d1.isin([-1, 0]).astype(int),
        "n_segments_leg0": sum((e[f"legs0_segments{k}_flightNumber"] != -1).astype(int) for k in range(4)),
        "n_segments_leg1": sum((e[f"legs1_segments{k}_flightNumber"] != -1).astype(int) for k in range(4)),
        "has_frequent_flyer": (e["frequentFlyer"] != -1).astype(int),
        "has_corporate_tariff": (e["corporateTariffCode"] != -1).astype(int),
        "has_access_tp": (e["pricingInfo_isAccessTP"] != -1).astype(int),
        "is_vip": e["isVip"].fillna(False).astype(bool).astype(int),
        "free_cancel": ((e["miniRules0_monetaryAmount"] == 0) & (e["miniRules0_statusInfos"] == 1)).astype(int),
        "free_exchange": ((e["miniRules1_monetaryAmount"] == 0) & (e["miniRules1_statusInfos"] == 1)).astype(int),
    })
    got = features.core_features(spark, data_dir("odd")).drop("ranker_id").toPandas()
    _same_multiset(got, want)


def test_time_features(spark, encoded):
    e = encoded
    cols = {"Id": e["Id"]}
    for t in ("legs0_departureAt", "legs0_arrivalAt", "legs1_departureAt", "legs1_arrivalAt"):
        x = e[t]
        hour = np.where(x == -1, 12, (x % 86400) // 3600)
        cols[f"{t}_hour"] = hour
        cols[f"{t}_weekday"] = np.where(x == -1, 0, (x // 86400 + 4) % 7)
        cols[f"{t}_business_time"] = (((hour >= 6) & (hour <= 9)) | ((hour >= 17) & (hour <= 20))).astype(int)
        cols[f"{t}_is_redeye"] = ((hour >= 22) | (hour <= 6)).astype(int)
    for leg in (0, 1):
        dep, req = e[f"legs{leg}_departureAt"], e["requestDate"]
        days = np.where((dep == -1) | (req == -1), 7, np.clip((dep - req) // 86400, 0, 365))
        cols[f"legs{leg}_days_ahead"] = days
        cols[f"legs{leg}_booking_type"] = np.select([days <= 0, days <= 7, days <= 30], [0, 1, 2], 3)
    got = features.time_features(spark, data_dir("odd")).drop("ranker_id").toPandas()
    _same_multiset(got, pd.DataFrame(cols))


def _avg_rank(e: pd.DataFrame, c: str) -> pd.Series:
    return e.groupby("ranker_id")[c].rank(method="average")


def test_auto_rank_and_group_agg(spark, encoded):
    e = encoded
    rank_cols, agg_cols = {"Id": e["Id"]}, {"Id": e["Id"]}
    for c in ("totalPrice_bin", "legs0_duration", "legs0_segments0_seatsAvailable"):
        ar = _avg_rank(e, c)
        n = e.groupby("ranker_id")[c].transform("count")
        mx = e.groupby("ranker_id")[c].transform("max")
        rank_cols[f"auto_rank_{c}"] = np.trunc(ar)
        # scaled before dividing, so rank 58 of 100 gives 58 (100 * 0.58 = 57.99...)
        rank_cols[f"auto_pct_rank_{c}"] = np.floor(100 * ar / n)
        rank_cols[f"auto_vs_max_{c}"] = np.trunc(100 * e[c] / (mx + 1))
    got = features.auto_rank(spark, data_dir("odd")).drop("ranker_id").toPandas()
    _same_multiset(got, pd.DataFrame(rank_cols))
    g = e.groupby("ranker_id")
    for c in ("totalPrice_bin", "legs0_duration"):
        agg_cols[f"auto_group_mean_{c}"] = g[c].transform("mean")
        agg_cols[f"auto_group_std_{c}"] = g[c].transform("std")
        agg_cols[f"auto_group_range_{c}"] = g[c].transform("max") - g[c].transform("min")
        agg_cols[f"auto_group_q75_q25_{c}"] = g[c].transform(lambda s: s.quantile(0.75) - s.quantile(0.25))
    got = features.auto_group_agg(spark, data_dir("odd")).drop("ranker_id").toPandas()
    _same_multiset(got, pd.DataFrame(agg_cols))
    assert not math.isnan(got.iloc[0, 1])
