"""Encoders checked against plain-Python statements of their rules on small made-up tables."""

from __future__ import annotations

import hashlib
import math

import pandas as pd
from pyspark.sql import functions as F

from skyrank.operators import encode as enc


def test_label_codes_follow_sorted_values_and_apply_to_other_tables(spark):
    # made-up carrier codes, with a null and repeated values
    values = ["SU", "S7", None, "UT", "SU", "AA", "S7"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "Id bigint, c string").repartition(3)
    coded, mapping = enc.label_encode(df, "c")
    order = sorted({v for v in values if v is not None})
    got = {r["Id"]: r["c_code"] for r in coded.collect()}
    assert got == {i: (order.index(v) if v is not None else -1) for i, v in enumerate(values)}
    other = spark.createDataFrame([(0, "UT"), (1, "ZZ")], "Id bigint, c string")
    assert {r["Id"]: r["c_code"] for r in enc.apply_label_codes(other, mapping, "c").collect()} == {0: order.index("UT"), 1: -1}


def test_sorted_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    got = enc.sorted_positions(df, "v").collect()
    assert all(r["pos"] == r["v"] for r in got) and len(got) == 5000


def test_privilege_geo_and_sha(spark):
    # made-up traveller flags and airport coordinates
    df = spark.createDataFrame([(1, True, False, "SU"), (2, None, True, None), (3, False, False, None)],
                               "Id bigint, isVip boolean, isAccess3D boolean, frequentFlyer string")
    got = {r["Id"]: r["p"] for r in df.select("Id", enc.privilege_code().alias("p")).collect()}
    assert got == {1: 5, 2: 2, 3: 0}
    airports = spark.createDataFrame([("AAA", "AAA", "XX", 56.18, 92.48)],
                                     "iata string, city_iata string, country_code string, latitude double, "
                                     "longitude double")
    opts = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, None)], "Id bigint, dep string")
    grid = {r["Id"]: r["g"] for r in enc.geo_grid_code(opts, airports, "dep", "g").collect()}
    assert grid == {1: int((56.18 * 100 + 92.48) * 10000), 2: 0, 3: 0}
    words = spark.createDataFrame([("AAA",), ("KJA",)], "code string")
    got = [r["b"] for r in words.select(enc.sha_bucket("code").alias("b")).collect()]
    assert got == [int(hashlib.sha256(w.encode()).hexdigest()[:8], 16) % 1024 for w in ("AAA", "KJA")]


def test_safe_numeric_reads_boolean_words_only_when_most_fail(spark):
    mostly_words = spark.createDataFrame([("yes",), ("No",), ("1",), ("maybe",)], "x string")
    got = [r["x"] for r in enc.safe_numeric(mostly_words, "x", default=-1.0).collect()]
    assert got == [1.0, 0.0, 1.0, -1.0]
    mostly_numbers = spark.createDataFrame([("3.5",), ("2",), ("yes",)], "x string")
    got = [r["x"] for r in enc.safe_numeric(mostly_numbers, "x").collect()]
    assert got == [3.5, 2.0, 0.0]


def test_clean_impute_and_clip_against_pandas(spark):
    # made-up values with NaN, an infinity and a null
    vals = [1.0, 2.0, float("nan"), 4.0, None, float("inf"), 10.0, 3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "Id bigint, x double")
    cleaned = {r["Id"]: r["x"] for r in enc.clean_numeric(df, ["x"]).collect()}
    assert cleaned == {i: (v if v is not None and math.isfinite(v) else -1.0) for i, v in enumerate(vals)}
    finite = pd.Series([v for v in vals if v is not None and math.isfinite(v)])
    med = finite.median()
    imputed = {r["Id"]: r["x"] for r in enc.median_impute(df, ["x"]).collect()}
    want = {i: (0.0 if v is not None and math.isinf(v) else v if v is not None and not math.isnan(v) else med)
            for i, v in enumerate(vals)}
    assert imputed == want
    plain = spark.createDataFrame([(float(v),) for v in range(101)], "x double")
    clipped = sorted(r["x"] for r in enc.percentile_clip(plain, ["x"], 0.1, 0.9).collect())
    assert clipped[0] == 10.0 and clipped[-1] == 90.0 and clipped[50] == 50.0


def test_decoded_bins_cover_codes(spark):
    model = enc.EncoderModel(edges={"totalPrice": [0.0, 10.0, 20.0, 50.0]})
    df = spark.createDataFrame([(1, 0), (2, 2), (3, -1)], "Id bigint, totalPrice_bin int")
    got = {r["Id"]: r["totalPrice_range"] for r in enc.decode_bins(df, model, "totalPrice").collect()}
    assert got == {1: "[0, 10]", 2: "(20, 50]", 3: None}


def test_one_hot_marks_missing_in_the_extra_slot(spark):
    df = spark.createDataFrame([(1, 0), (2, 2), (3, -1)], "Id bigint, c int")
    got = {r["Id"]: r["c_onehot"].toArray().tolist() for r in enc.one_hot(df, "c").collect()}
    assert got == {1: [1.0, 0.0, 0.0, 0.0], 2: [0.0, 0.0, 1.0, 0.0], 3: [0.0, 0.0, 0.0, 1.0]}


def test_feature_selector_round_trip(spark, tmp_path):
    from skyrank.operators.selection import FeatureSelector, random_cut

    # made-up table: a constant column, two perfectly correlated columns and two free ones
    rows = [(i, "s", i % 2, 1, i, 2 * i, (i * 7) % 5, (i * 3) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "Id bigint, ranker_id string, selected int, c int, a int, b int, x int, y int")
    assert FeatureSelector(max_features=10).fit(df, ["c", "a", "b", "x", "y"]).selected == ["a", "b", "x", "y"]
    sel = FeatureSelector(max_features=3).fit(df, ["c", "a", "b", "x", "y"])  # too many vary: correlated ones go
    assert sel.selected == ["a", "x", "y"]
    sel.save(spark, str(tmp_path / "sel"))
    back = FeatureSelector.load(spark, str(tmp_path / "sel"))
    other = spark.createDataFrame([(1, "t", 5)], "Id bigint, ranker_id string, a int")
    assert back.transform(other).columns == ["Id", "ranker_id", "a", "x", "y"]
    assert back.transform(other).first()["x"] == -1
    assert set(random_cut(["a", "b", "c", "d"], 2)) == set(random_cut(["d", "c", "b", "a"], 2))


def test_sample_rows_is_exact_and_seeded(spark):
    from skyrank.operators.models import sample_rows

    df = spark.range(0, 1000).withColumnRenamed("id", "Id").repartition(5)
    a = sorted(r["Id"] for r in sample_rows(df, 37).collect())
    b = sorted(r["Id"] for r in sample_rows(df.repartition(3), 37).collect())
    assert len(a) == 37 and a == b
    assert sample_rows(df, 5000).count() == 1000


def test_standardizer_matches_numpy(spark):
    import numpy as np

    from skyrank.operators.models import standardizer

    # made-up feature rows, one column constant
    rows = [[float(i % 7), float(i * i % 13), 3.0] for i in range(50)]
    df = spark.createDataFrame([(r,) for r in rows], "features array<double>")
    means, stds = standardizer(df, ["a", "b", "c"])
    x = np.array(rows)
    assert np.allclose(means, x.mean(axis=0)) and np.allclose(stds, x.std(axis=0) + 1e-8)


def test_carrier_cabin_code(spark):
    # made-up carriers and cabin classes; ZZ is unseen when the codes are fitted
    train = spark.createDataFrame([(1, "SU", 1.0), (2, "AA", 2.0)], "Id bigint, c string, cab double")
    _, mapping = enc.label_encode(train, "c")
    test = spark.createDataFrame([(1, "SU", 4.0), (2, "AA", None), (3, "ZZ", 1.0)], "Id bigint, c string, cab double")
    got = {r["Id"]: r["airline_cabin"] for r in enc.carrier_cabin_code(test, mapping, "c", "cab").collect()}
    assert got == {1: 1 * 10 + 4, 2: 0 * 10 - 1, 3: -1 * 10 + 1}
