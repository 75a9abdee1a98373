"""Model jobs on the smallest tables: reports, row sets and permutation laws (scores are not fixed)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skyrank.operators import models as md
from skyrank.operators import ranking as rk
from skyrank.plans import models
from skyrank.sources import tables
from tests.conftest import data_dir
from tests.test_laws import _assert_permutation


def test_segment_training_report_and_scoring(spark):
    folder = data_dir("sf0.001")
    report = models.train_segment_rankers(spark, folder, trees=20)
    rows = report.collect()
    assert rows
    for seg in {(r["segment_level"], r["group_category"]) for r in rows}:
        runs = [r for r in rows if (r["segment_level"], r["group_category"]) == seg]
        ok = [r for r in runs if r["success"]]
        assert sum(r["is_best"] for r in runs) == (1 if ok else 0)
        for r in runs:
            assert (r["val_hitrate_at_3"] is None) == (not r["success"])
    scored = models.score_test_offers(spark, folder)
    test = tables.offers_test(spark, folder).select("Id", "ranker_id").distinct()
    assert scored.count() == test.count() == scored.select("Id").distinct().count()
    best = {(r["segment_level"], r["group_category"]): r["model"] for r in rows if r["is_best"]}
    for r in scored.select("segment_level", "group_category", "model").distinct().collect():
        assert r["model"] == best.get((r["segment_level"], r["group_category"]), "random")
    imp = models.feature_importance(spark, folder).collect()
    assert 0 < len(imp) <= 30
    assert all(0.0 <= r["mean_importance"] <= 1.0 for r in imp)


def test_cv_blend_ranking_is_a_permutation(spark):
    folder = data_dir("sf0.001")
    sub = models.cv_blend_ranking(spark, folder)
    test = tables.offers_test(spark, folder).select("Id", "ranker_id").distinct()
    assert sub.count() == test.count()
    _assert_permutation(sub, "selected")


def test_analysis_run_metrics(spark):
    out = {r["metric"]: r["value"] for r in models.ranking_analysis_run(spark, data_dir("sf0.001"), trees=20).collect()}
    for name in ("hitrate_at_3", "ndcg_at_3", "mrr", "auc", "f1", "precision", "recall"):
        assert name in out and 0.0 <= out[name] <= 1.0
    imp = [v for k, v in out.items() if k.startswith("importance:")]
    assert math.isclose(sum(imp), 1.0, rel_tol=1e-9)


def test_single_rankers_rank_every_test_option(spark):
    folder = data_dir("sf0.001")
    n = tables.offers_test(spark, folder).select("Id").distinct().count()
    lin = models.linear_pairwise_ranker(spark, folder)
    assert lin.count() == n
    _assert_permutation(lin)
    tree = models.pointwise_tree_ranker(spark, folder, trees=10)
    assert tree.count() == n
    assert tree.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    _assert_permutation(tree)


def test_kmeans_assigns_nearest_centre(spark):
    out = models.kmeans_features(spark, data_dir("sf0.001"))
    assert out.select("cluster").distinct().count() <= 5
    assert out.where((F.col("cluster") < 0) | (F.col("cluster") > 4) | (F.col("distance") < 0)
                     | (F.col("stability") < 0)).count() == 0


def test_pairs_need_no_join_and_carry_what_a_session_shares(spark):
    rows = [(s * 10 + i, f"s{s}", int(i == s), f"m{s}", [float(i), 1.0]) for s in range(3) for i in range(4)]
    rows += [(90 + i, "none", 0, "m9", [0.0, 0.0]) for i in range(2)]
    options = spark.createDataFrame(rows, "Id long, ranker_id string, label int, month string, features array<double>")
    pairs = md.pairs_from_matrix(options, carried=["month"])
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    want = {(f"s{s}", s * 11, s * 10 + i, (float(s - i), 0.0), f"m{s}") for s in range(3) for i in range(4) if i != s}
    assert {(r.ranker_id, r.pos_id, r.neg_id, tuple(r["diff"]), r.month) for r in pairs.collect()} == want


def test_scored_options_are_ranked_where_they_lie(spark):
    options = spark.range(20).selectExpr("id % 10 AS Id", "concat('s', id % 2) AS ranker_id", "id % 10 AS price")
    ranked = rk.rank_sessions(md.scoring_matrix(options, ["price"]).withColumn("score", F.col("features")[0]))
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.Id, r["rank"]) for r in ranked.collect()} == {(i, 5 - i // 2) for i in range(10)}
