"""Column helpers and small operators on rows built here, including odd rows (nulls, ties, copies)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skyrank.functions.expr import avg_rank, parse_duration, pct_rank, qcut_code, safe_corr, seeded_unit
from skyrank.operators import ranking as rk
from skyrank.operators import session_features as sf


def test_average_rank_with_ties_and_nulls(spark):
    rows = [(1, "a", 5.0), (2, "a", 5.0), (3, "a", 7.0), (4, "a", 9.0), (5, "a", None),
            (6, "b", 5.0), (7, "b", 5.0), (8, "b", 5.0), (9, "b", 9.0)]
    df = spark.createDataFrame(rows, "Id bigint, ranker_id string, p double")
    out = {r["Id"]: r for r in df.select("Id", avg_rank("p", "ranker_id").alias("r"),
                                         pct_rank("p", "ranker_id").alias("pct")).collect()}
    assert [out[i]["r"] for i in (1, 2, 3, 4)] == [1.5, 1.5, 3.0, 4.0]
    assert [out[i]["pct"] for i in (1, 2, 3, 4)] == [0.375, 0.375, 0.75, 1.0]
    assert out[5]["r"] is None and out[5]["pct"] is None
    assert [out[i]["r"] for i in (6, 7, 8, 9)] == [2.0, 2.0, 2.0, 4.0]


def test_price_rank_cheapest_flag_follows_truncated_rank(spark):
    rows = [(1, "a", 5.0, "01:00:00"), (2, "a", 5.0, "02:00:00"), (3, "a", 7.0, None), (4, "a", 9.0, "n/a"),
            (6, "b", 5.0, "01:00:00"), (7, "b", 5.0, "01:00:00"), (8, "b", 5.0, "01:00:00"), (9, "b", 9.0, "x")]
    df = spark.createDataFrame(rows, "Id bigint, ranker_id string, totalPrice double, legs0_duration string")
    out = {r["Id"]: r for r in sf.price_rank(df).collect()}
    assert [out[i]["is_cheapest"] for i in (1, 2, 3, 4)] == [1, 1, 0, 0]
    assert [out[i]["is_cheapest"] for i in (6, 7, 8, 9)] == [0, 0, 0, 0]
    assert [out[i]["price_rank"] for i in (1, 2, 3, 4)] == [1, 1, 3, 4]


def test_parse_duration_rules(spark):
    texts = ["02:30:00", "00:45:10", None, "n/a", "1.02:00:00", "3", "10:30"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_duration("d")).collect()]
    assert got == [9000, 2710, -1, 0, 0, 10800, 630]


def test_equal_frequency_codes(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 3.0, 4.0, None]], "x double")
    edges = F.array(*[F.lit(v) for v in (1.0, 2.0, 3.0, 4.0)])
    got = [r[0] for r in df.select(qcut_code("x", edges)).collect()]
    assert got == [0, 0, 1, 2, None]


def test_correlation_is_zero_when_undefined(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 1.0, 3.0), ("b", 1.0, 1.0), ("c", 1.0, 1.0),
                                ("c", 2.0, 2.0), ("c", 3.0, 3.0)], "k string, x double, y double")
    got = {r["k"]: r["c"] for r in df.groupBy("k").agg(safe_corr("x", "y").alias("c")).collect()}
    assert got["a"] == 0.0 and got["b"] == 0.0
    assert math.isclose(got["c"], 1.0)


def test_seeded_unit_is_a_function_of_value_and_seed(spark):
    df = spark.createDataFrame([(i,) for i in range(50)] * 2, "Id bigint")
    u = df.select("Id", seeded_unit("Id", 7).alias("u")).distinct()
    assert u.count() == 50
    assert u.where((F.col("u") < 0) | (F.col("u") >= 1)).count() == 0


def test_rank_fill_missing_puts_unscored_after_scored(spark):
    options = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (3, "a"), (4, "b")], "Id bigint, ranker_id string")
    ranked = spark.createDataFrame([(2, "a", 1)], "Id bigint, ranker_id string, rank int")
    got = {r["Id"]: r["rank"] for r in rk.rank_fill_missing(options, ranked).collect()}
    assert got == {2: 1, 1: 2, 3: 3, 4: 1}


def test_validate_ranks_reports_ties(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "a", 3), (4, "b", 1), (5, "b", 2)],
                               "Id bigint, ranker_id string, rank int")
    bad = rk.validate_ranks(df).collect()
    assert [(r["ranker_id"], r["n"], r["distinct_ranks"]) for r in bad] == [("a", 3, 2)]


def test_binary_metrics_against_brute_force(spark):
    # made-up scores with ties between a chosen and an unchosen option
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 0), (0.1, 1), (0.1, 0)]
    df = spark.createDataFrame(rows, "score double, _y int")
    got = rk.binary_metrics(df).first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(got["auc"], auc)
    thr = sorted(s for s, _ in rows)[len(rows) // 2]
    tp = sum(1 for s, y in rows if s > thr and y == 1)
    pp = sum(1 for s, _ in rows if s > thr)
    assert math.isclose(got["threshold"], thr)
    assert math.isclose(got["precision"], tp / pp)
    assert math.isclose(got["recall"], tp / len(pos))


def test_binary_metrics_with_many_ranges_against_brute_force(spark):
    # made-up scores: 4,000 rows over 1,000 distinct values, so the ranges of the running count split
    rows = [(float((i * 37) % 1000) / 7.0, 1 if (i * 13) % 9 == 0 else 0) for i in range(4000)]
    df = spark.createDataFrame(rows, "score double, _y int")
    scored = df.groupBy("score").agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_cp")) \
        .withColumnRenamed("score", "_s")
    below = {r["_s"]: r["_below"] for r in rk._rows_below(scored, target_per_bucket=50).collect()}
    values = sorted(s for s, _ in rows)
    assert all(below[v] == values.index(v) for v in set(values))
    got = rk.binary_metrics(df).first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(got["auc"], auc)
    m = (len(values) - 1) / 2
    thr = values[int(m)] + (values[int(m) + 1] - values[int(m)]) * (m - int(m))
    assert math.isclose(got["threshold"], thr)
