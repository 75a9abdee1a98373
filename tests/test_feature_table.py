"""The feature table's comparisons and popularity columns against pandas, and families chosen by name."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from skyrank.operators import feature_table as ft
from skyrank.plans import features
from tests.conftest import data_dir

PRICE, TIME = ft.PRICE_CODE, ft.DURATION
DEP, ARR = (f"legs0_segments0_{end}_airport_iata" for end in ("departureFrom", "arrivalTo"))


@pytest.fixture(scope="module")
def table(spark):
    enc = features.encoded_offers(spark, data_dir("odd"))
    out = ft.feature_table(enc).toPandas()
    assert len(out) == enc.count() and not out.columns.duplicated().any()
    return out


def test_comparisons_with_the_session(table):
    for _, session in table.groupby("ranker_id"):
        for column, name in ((PRICE, "price"), (TIME, "duration")):
            x = session[column].where(session[column] != -1).astype(float)
            assert np.allclose(session[f"{name}_zscore"], (x - x.mean()) / (x.std() + 1e-6), equal_nan=True)
        good = session[(session[PRICE] != -1) & (session[TIME] != -1)]
        x, y = good[PRICE].astype(float), good[TIME].astype(float)
        corr = x.corr(y) if len(good) > 2 and x.nunique() > 1 and y.nunique() > 1 else 0.0
        assert np.allclose(session.price_duration_corr, corr, atol=1e-6)
        price = session[PRICE].where(session[PRICE] != -1)
        assert (session.price_competitive_advantage == (price.rank() / price.count() <= 0.25)).all()


def test_popularity(table):
    counts = table.groupby("companyID").Id.transform("size")
    assert (table.companyID_count == counts).all() and (table.companyID_rarity == 1000 // (counts + 1)).all()
    ends = pd.concat([table[DEP], table[ARR]])
    activity = ends[ends != -1].value_counts() / 2
    hubs = set(activity[activity > activity.quantile(0.9)].index)
    assert (table.is_hub_departure == table[DEP].isin(hubs)).all() and (table.is_hub_arrival == table[ARR].isin(hubs)).all()
    known = table[(table[DEP] != -1) & (table[ARR] != -1)]
    rows = known.groupby([DEP, ARR]).size()
    assert known[known.is_popular_route == 1].groupby([DEP, ARR]).ngroups == (rows > rows.quantile(0.8)).sum()
    price = table[PRICE].where(table[PRICE] != -1)
    assert (table.price_outlier == ((price > price.quantile(0.9)) | (price < price.quantile(0.1)))).all()


def test_families_that_compare_rows_can_be_chosen(spark, table):
    got = features.choose_feature_families(spark, data_dir("odd"), ("auto", "session", "passenger")).toPandas()
    assert {"auto_rank_legs0_duration", "price_zscore", "is_group_travel"} <= set(got.columns) and "market_share" not in got.columns
    shared = [c for c in got.columns if c in table.columns and table[c].dtype.kind in "if"]
    order = lambda t: t[shared].astype(float).round(6).fillna(-9).sort_values(shared).to_numpy()
    assert np.allclose(order(got), order(table))
    with pytest.raises(ValueError, match="unknown"):
        features.choose_feature_families(spark, data_dir("odd"), ("none",))


def test_columns_that_are_not_compared_travel_as_one(spark):
    enc = features.encoded_offers(spark, data_dir("odd"))
    out, steps = ft.feature_table(enc), enc
    for _, step in ft.FAMILIES:
        steps = step(steps)
    assert out.schema == steps.schema
    below_windows = out._jdf.queryExecution().optimizedPlan().toString().split("Window [")[-1]
    assert " AS _aside" in below_windows
