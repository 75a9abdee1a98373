"""Rows of large tables are spread over enough tasks, with every session in one of them."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from skyrank.operators import models as md
from skyrank.operators import ranking as rk
from skyrank.operators import segment as sg
from skyrank.operators import selection as sel
from skyrank.sources.tables import ROWS_PER_TASK, by_session


@pytest.fixture(scope="module")
def many(spark):
    """Options that are much alike, so that they take little space once compressed."""
    rows = 10 * ROWS_PER_TASK
    return spark.range(rows).select(F.col("id").alias("Id"), (F.col("id") % 20_000).cast("string").alias("ranker_id"), F.lit(1.0).alias("totalPrice"),
                                    F.lit("02:00:00").alias("legs0_duration"), F.lit("2024-06-01T10:00:00").alias("legs0_departureAt"))


def most_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_session_lies_in_one_task_and_no_task_holds_many_rows(many):
    placed = by_session(many).withColumn("part", F.spark_partition_id())
    assert placed.groupBy("ranker_id").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0
    assert most_rows(placed) < 1.1 * ROWS_PER_TASK


def test_ranks_by_rule_sort_few_rows_per_task(many):
    assert most_rows(rk.baseline_rank(many)) < 1.1 * ROWS_PER_TASK


def test_filled_ranks_sort_few_rows_per_task(many):
    ranked = many.where("Id % 2 = 0").select("Id", "ranker_id", F.lit(1).alias("rank"))
    assert most_rows(rk.rank_fill_missing(many, ranked)) < 1.1 * ROWS_PER_TASK


def test_segmented_options_sort_few_rows_per_task(many):
    wide = many.withColumn("legs0_segments0_cabinClass", F.lit(1.0))
    assert most_rows(sg.with_segments(wide, "train")) < 0.5 * ROWS_PER_TASK


def test_discovered_session_ranks_sort_few_rows_per_task(many):
    ranks = [("place", F.rank().over(Window.partitionBy("ranker_id").orderBy("Id")))]
    assert most_rows(sel.feature_rows(many, ranks)) < 0.5 * ROWS_PER_TASK


def test_a_fit_runs_no_more_tasks_than_it_needs():
    assert md.fit_tasks(100_000, 8) == 5
    assert md.fit_tasks(1_300_000, 8) == 8  # not 65
    assert md.fit_tasks(13_000_000, 8) == 52


def counted(spark):
    """A number column that passes through Python, and how often a value of it was computed."""
    calls = spark.sparkContext.accumulator(0)

    def same(x):
        calls.add(1)
        return float(x)

    return F.udf(same, "double"), calls


def test_cluster_inputs_are_not_computed_for_every_search(spark):
    same, calls = counted(spark)
    rows = spark.range(100).select(F.col("id").alias("Id"), F.lit("a").alias("ranker_id"))
    assert md.kmeans_features(rows, [same("Id")], k=2).count() == 100
    assert calls.value <= 200  # once for the mean and deviation, once to be stored


def test_a_forest_on_many_rows_reads_few_per_task(many):
    few = many.coalesce(2).select("ranker_id", F.array(F.lit(1.0)).alias("features"), F.lit(1).alias("label"))
    assert most_rows(few) > 4 * ROWS_PER_TASK
    assert most_rows(md.in_bounded_tasks(few)) < 1.1 * ROWS_PER_TASK


def test_fits_read_a_stored_matrix_in_parallel(many):
    rows = 8 * ROWS_PER_TASK // 10
    matrix = many.where(F.col("Id") < rows).select("Id", "ranker_id", F.array(F.lit(1.0)).alias("features"), F.lit(1).alias("label"))
    at_once = many.sparkSession.sparkContext.defaultParallelism
    assert md.stored_for_fits(matrix, rows).rdd.getNumPartitions() == at_once
    scoring = md.scoring_matrix(matrix.drop("features").withColumn("price", F.lit(1.0)), ["price"])
    assert md.stored_for_fits(scoring, rows).rdd.getNumPartitions() == at_once
