"""Segments as written: nothing lost, replaced inputs noticed, one shuffle of the option table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyrank.operators import segment as sg
from skyrank.plans import segmentation
from skyrank.sources import tables


def test_counts_cover_all_segments(spark, odd_dir):
    rows = segmentation.segment_verification(spark, odd_dir).toPandas()
    assert len(rows) == 2 * 36 and not rows.duplicated(["data_type", "scope", "metric"]).any()
    for data_type, df in tables.labelled(spark, odd_dir).items():
        mine = rows[rows.data_type == data_type].set_index(["scope", "metric"]).value
        assert mine["before", "rows"] == mine["after", "rows"] == df.count()
        assert mine["before", "sessions"] == mine["after", "sessions"] == df.select("ranker_id").distinct().count()
        for metric in ("rows", "sessions"):
            segments = [v for (scope, m), v in mine.items() if scope.startswith("segment_") and m == metric]
            assert len(segments) == 15 and sum(segments) == mine["after", metric]
        assert mine["integrity", "rows_match"] == mine["integrity", "sessions_match"] == 1


def test_lost_rows_show(spark, odd_dir):
    raw = tables.offers(spark, odd_dir)
    after = sg.with_segments(raw, "train")
    some = after.first().ranker_id
    counts = sg.verification({"train": raw}, after.where(F.col("ranker_id") != some)).where("scope = 'integrity'").collect()
    assert [r.value for r in counts] == [0, 0]


def test_segments_follow_replaced_inputs(spark, odd_dir, tmp_path):
    def store(n):
        for name in ("offers", "offers_test"):
            tables.read_table(spark, odd_dir, name).limit(n).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    for n in (30, 80):
        store(n)
        got = segmentation.segment_sessions(spark, str(tmp_path)).groupBy("data_type").agg(F.sum("n_options")).collect()
        assert {r[1] for r in got} == {n}


def test_options_are_shuffled_once(spark, odd_dir):
    df = tables.offers(spark, odd_dir)
    plan = sg.with_segments(df, "train")._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.split("\n") if "Exchange hashpartitioning(ranker_id" in line]
    assert len(wide) == 2  # the table, and the session sizes alone
