"""Exact quantiles, category codes, bounds, chosen columns and submission checks on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyrank.operators import encode, ranking, selection


@pytest.mark.parametrize("dictionary", [1, 50_000])
def test_category_codes_serve_later_data(spark, monkeypatch, dictionary):
    monkeypatch.setattr(encode, "DICTIONARY_VALUES", dictionary)
    schema = "frequentFlyer string, x_flightNumber string, n int"
    train = spark.createDataFrame([("b", None, 1), ("", None, 2), ("a ", None, 3), ("b", None, 4), (None, None, 5)], schema)
    columns = encode.category_columns(train)
    codes = encode.fit_category_codes(train, columns)
    assert {(r.value, r.code, r.n) for r in codes.collect()} == {("", 0, 1), ("a ", 1, 1), ("b", 2, 2)}
    later = spark.createDataFrame([("b", "7", 1), ("a", None, 2), (None, "7", 3)], schema)
    assert sorted(map(tuple, encode.apply_category_codes(later, codes, columns).collect())) == [(-1, -1, 2), (-1, -1, 3), (2, -1, 1)]


def test_cleaning_twice_changes_nothing_more(spark):
    df = spark.createDataFrame([(float(i), None) for i in range(200)] + [(None, None), (float("nan"), None)], "x double, empty double")
    bounds = encode.numeric_bounds(df, ["x", "empty"])
    clean = encode.fill_and_clip(df, bounds)
    assert encode.cells_to_change(df, bounds) == {"x": (2, 4)} and encode.cells_to_change(clean, bounds) == {"x": (0, 0)}
    assert clean.count() == 202 and clean.where("x = 99.5").count() == 2


def test_selector_keeps_a_seeded_choice_of_varied_columns(spark):
    df = spark.range(50).selectExpr("id AS Id", "'s' AS ranker_id", "1 AS fixed", "id AS a", "2 * id AS b", "id % 7 AS c", "id % 3 AS d")
    few = selection.FeatureSelector(max_features=4).fit(df, ["fixed", "a", "b", "c", "d"])
    assert few.verdicts[0] == ("fixed", True, False, False) and few.selected == ["a", "b", "c", "d"]
    cut = selection.FeatureSelector(max_features=2).fit(df, ["fixed", "a", "b", "c", "d"])
    assert cut.verdicts[2] == ("b", False, True, False) and len(cut.selected) == 2


def test_broken_submissions_are_named_and_refused(spark, tmp_path):
    options = spark.createDataFrame([(1, "s"), (2, "s"), (3, "t"), (3, "t")], "Id long, ranker_id string")
    good = spark.createDataFrame([(1, "s", 2), (2, "s", 1), (3, "t", 1)], "Id long, ranker_id string, selected int")
    assert ranking.submission_checks(good, options).where("NOT ok").count() == 0
    ranking.write_submission(good, options, str(tmp_path / "good"))
    bad = spark.createDataFrame([(1, "s", 1.5), (1, "s", 1.0), (9, "t", None)], "Id long, ranker_id string, selected double")
    assert {r.check: r.offences for r in ranking.submission_checks(bad, options).collect()} == {
        "columns": 0, "empty": 0, "missing": 2, "unknown": 1, "repeated": 1, "bad_rank": 2, "broken_sessions": 2}
    with pytest.raises(ValueError, match="broken_sessions"):
        ranking.write_submission(bad, options, str(tmp_path / "bad"))
    partial = {r.check: (r.offences, r.ok) for r in ranking.submission_checks(good.drop("selected"), options).collect()}
    assert partial["columns"] == (1, False) and partial["bad_rank"] == (None, False) and partial["missing"] == (0, True)


def test_candidates_are_judged_until_enough_have_passed(spark, monkeypatch):
    df = spark.range(20).selectExpr("id AS a", "1 AS fixed", "CAST(NULL AS INT) AS empty")
    good, bad = F.col("a"), [F.col("fixed"), F.col("empty")]
    named = [(f"c{i}", good if i % 5 == 4 else bad[i % 2]) for i in range(40)]
    judged = []
    judge = selection.judge
    monkeypatch.setattr(selection, "judge", lambda df, part: judged.append(len(part)) or judge(df, part))
    for top_k in (1, 3, 8, 20):
        assert [n for n, _ in selection.keep_first_stored(df, named, top_k)] == [n for n, _ in selection.keep_first(df, named, top_k)]
    judged.clear()
    selection.keep_first_stored(df, named, 3)
    assert judged == [6, 6, 6]
    assert selection.keep_first_stored(df.where("a < 0"), named, 3) == [] and selection.keep_first_stored(df, [], 3) == []
