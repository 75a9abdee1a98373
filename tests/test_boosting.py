"""Early stopping of the boosted-tree ranker, whole flight days and stage folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyrank.functions.expr import parse_duration, whole_duration
from skyrank.operators import models as md


def test_rounds_end_after_patience_without_gain():
    assert md.rounds_to_keep([3, 2, 1, 2, 2, 0], patience=2) == 3
    assert md.rounds_to_keep([3, 2, 1, 2, 2, 0], patience=9) == 6


def test_boosting_goes_on_while_the_held_out_loss_falls(spark):
    # made-up options: the choice follows the sum of two features
    rows = spark.range(4000).select(
        F.array(F.rand(1), F.rand(2)).alias("features"), (F.col("id") % 5 == 0).alias("valid")).withColumn(
        "label", (F.col("features")[0] + F.col("features")[1] > 1.2).cast("int"))
    model = md.fit_tree_classifier(rows, trees=8, depth=2, step=0.1, validation="valid")
    assert model.getNumTrees > 1
    assert model.transform(rows.select(md._to_vector("features").alias("features"))).count() == 4000


def test_mean_probabilities_are_those_of_single_models(spark):
    # made-up options: the choice follows the sum of two features
    rows = spark.range(400).select(F.col("id").alias("Id"), F.lit("a").alias("ranker_id"), F.array(F.rand(1), F.rand(2)).alias("features")).withColumn(
        "label", (F.col("features")[0] + F.col("features")[1] > 1.2).cast("int")).localCheckpoint()
    boosted = [md.fit_tree_classifier(rows, trees=3, depth=2, seed=seed) for seed in (1, 2)]
    forest = md.fit_forest_classifier(rows, trees=3, depth=2)
    got = md.mean_probabilities({"a": boosted, "b": [forest]}, rows)
    assert got.columns == ["Id", "ranker_id", "label", "a", "b"]
    one, two, other = ({r["Id"]: r["probability"] for r in md.probability_scores(m, rows).collect()} for m in (*boosted, forest))
    for r in got.collect():
        assert abs(r["a"] - (one[r["Id"]] + two[r["Id"]]) / 2) < 1e-12 and abs(r["b"] - other[r["Id"]]) < 1e-12


def test_durations_of_over_a_day_and_junk(spark):
    rows = spark.createDataFrame([("999999:00:00",), ("1.02:30:00",), ("02:30:00",), (None,)], "d string")
    got = [tuple(r) for r in rows.select(parse_duration("d"), whole_duration("d")).collect()]
    assert got == [(0, 0), (0, 95400), (9000, 9000), (-1, -1)]
