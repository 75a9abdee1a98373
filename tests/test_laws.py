"""Laws of jobs whose exact output depends on a seed or a model: row sets, permutations, shares."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from skyrank.operators import models as md
from skyrank.plans import profiling, ranking, segmentation
from skyrank.plans.features import encoded_offers
from skyrank.sources import tables
from tests.conftest import data_dir


def _assert_permutation(df, rank="rank"):
    g = df.groupBy("ranker_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Id").alias("ids"),
                                    F.min(rank).alias("lo"), F.max(rank).alias("hi"),
                                    F.count_distinct(rank).alias("d"))
    bad = g.where((F.col("n") != F.col("ids")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n"))
                  | (F.col("d") != F.col("n")))
    assert bad.count() == 0


def test_group_split_share_and_stability(spark):
    folder = data_dir("sf0.1")
    split = ranking.group_split(spark, folder)
    n = split.count()
    assert n >= 1000 and n == split.select("ranker_id").distinct().count()
    share = split.where(F.col("part") == "valid").count() / n
    assert abs(share - 0.15) <= 0.01
    again = ranking.group_split(spark, folder).repartition(7)
    assert split.join(again, ["ranker_id", "part"]).count() == n


def test_group_kfold_balance(spark):
    folds = ranking.group_kfold(spark, data_dir("sf0.1"))
    n = folds.count()
    for row in folds.groupBy("fold").count().collect():
        assert 0 <= row["fold"] < 3
        assert abs(row["count"] / n - 1 / 3) <= 0.02


def test_sample_sessions_takes_whole_sessions(spark, small_dir):
    raw = tables.offers(spark, small_dir)
    n = raw.select("ranker_id").distinct().count()
    sample = ranking.sample_sessions(spark, small_dir)
    chosen = sample.select("ranker_id").distinct()
    assert chosen.count() == min(5000, max(1, int(n / 10)))
    assert sample.count() == raw.join(chosen, "ranker_id", "left_semi").count()


def test_cap_session_keeps_choice_and_bounds_size(spark, odd_dir):
    capped = ranking.cap_session(spark, odd_dir)
    raw = tables.offers(spark, odd_dir).select("Id", "ranker_id", "selected").distinct()
    per = capped.groupBy("ranker_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(F.col("selected") == 1).alias("c"))
    assert per.where(F.col("n") > F.greatest(F.lit(20), F.col("c"))).count() == 0
    assert raw.where("selected = 1").join(capped, ["Id", "ranker_id"], "left_anti").count() == 0
    sizes = raw.groupBy("ranker_id").count().where("count <= 20")
    kept = capped.groupBy("ranker_id").count()
    assert sizes.join(kept, ["ranker_id", "count"], "left_anti").count() == 0


def test_layers_have_exact_size(spark, small_dir):
    layers = md.seeded_layers(tables.offers(spark, small_dir), size=50)
    counts = sorted((r["layer"], r["count"]) for r in layers.groupBy("layer").count().collect())
    assert all(c == 50 for _, c in counts[:-1]) and 0 < counts[-1][1] <= 50
    assert [lay for lay, _ in counts] == list(range(len(counts)))


def test_model_matrix_sessions_have_one_choice(spark, odd_dir):
    m = ranking.prepare_model_matrix(spark, odd_dir)
    per = m.groupBy("ranker_id").agg(F.sum("label").alias("s"))
    assert per.where(F.col("s") != 1).count() == 0
    assert m.select(F.size("features").alias("n"), F.size("feature_names").alias("k")).where("n != k").count() == 0


def test_pairs_are_chosen_versus_other(spark, odd_dir):
    pairs = ranking.pairwise_pairs(spark, odd_dir)
    assert pairs.groupBy("ranker_id").count().where("count > 25").count() == 0
    labels = tables.offers(spark, odd_dir).select("Id", "ranker_id", "selected").distinct()
    pos = pairs.join(labels.withColumnRenamed("Id", "pos_id"), ["ranker_id", "pos_id"])
    assert pos.where("selected != 1").count() == 0
    neg = pairs.join(labels.withColumnRenamed("Id", "neg_id"), ["ranker_id", "neg_id"])
    assert neg.where("selected = 1").count() == 0


def test_rankings_are_permutations(spark, odd_dir):
    _assert_permutation(ranking.random_rank(spark, odd_dir))
    _assert_permutation(ranking.rank_fill_missing(spark, odd_dir))
    base = ranking.baseline_rank(spark, odd_dir)
    for c in ("rank_price", "rank_duration", "rank_departure", "rank_weighted"):
        _assert_permutation(base, c)


def test_submission_covers_every_test_option(spark, odd_dir):
    sub = ranking.predict_submission(spark, odd_dir)
    test = tables.offers_test(spark, odd_dir).select("Id", "ranker_id").distinct()
    assert sub.count() == test.count()
    assert test.join(sub, ["Id", "ranker_id"], "left_anti").count() == 0
    _assert_permutation(sub, "selected")
    ids = [r["Id"] for r in sub.collect()]
    assert ids == sorted(ids)


def test_approx_distinct_within_five_percent(spark, small_dir):
    got = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_distinct_values(spark, small_dir).collect()}
    con = duckdb.connect()
    path = f"{small_dir}/offers.parquet"
    for name, est in got.items():
        exact = con.execute(f'SELECT count(DISTINCT "{name}") FROM read_parquet(\'{path}\')').fetchall()[0][0]
        assert (exact == 0 and est == 0) or abs(est - exact) <= 0.05 * exact, (name, est, exact)


def test_segmentation_keeps_every_row_and_session(spark, odd_dir):
    rows = segmentation.segmentation_integrity(spark, odd_dir).where("metric = 'ok'").collect()
    assert rows and all(r["value"] == 1 for r in rows)
    assert segmentation.segment_overlap(spark, odd_dir).count() == 0
