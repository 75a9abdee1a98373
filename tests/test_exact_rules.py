"""Rules whose results must be exact, on small made-up tables."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from skyrank.operators import row_features, selection, session_features
from skyrank.plans import models


def test_session_ranks_are_exact_quotients_cut_toward_zero(spark):
    # made-up values: 50 ranks, a missing code of -1 beside a maximum of 8, a session of missing codes only
    values = {"a": list(range(50)), "b": [-1, 8, 3, 3], "c": [-1, -1]}
    rows = [(i, s, v) for s, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "Id bigint, ranker_id string, x int")
    got = session_features.auto_rank(df, ("x",)).collect()
    assert len(got) == len(rows)
    found = defaultdict(dict)
    for row in got:
        found[row.ranker_id][row.Id] = tuple(row[2:])
    for session, vs in values.items():
        for i, v in enumerate(vs):
            rank = Fraction(sum(o < v for o in vs) * 2 + vs.count(v) + 1, 2)
            share = int(Fraction(100 * v, max(vs) + 1)) if max(vs) != -1 else None
            assert found[session][i] == (int(rank), int(100 * rank / len(vs)), share)
    assert found["a"][28][1] == 58 and found["b"][0][2] == -11


def test_columns_go_that_follow_a_dropped_one(spark):
    # made-up columns: b follows a, c follows b but not a
    x = [i % 10 for i in range(100)]
    y = [(i * 7) % 13 for i in range(100)]
    rows = [(float(a), a + 0.2 * b, a + 0.4 * b, 1.0) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    m = selection.correlation_matrix(df, ["a", "b", "c"])
    cut = (m[0][2] + min(m[0][1], m[1][2])) / 2
    got = [tuple(r) for r in selection.select_uncorrelated(df, ["a", "b", "c", "d"], cut).collect()]
    assert got == [("a", True, None), ("b", False, "a"), ("c", False, "b"), ("d", True, None)]


def test_layovers_count_days_and_only_flown_slots(spark):
    # made-up itineraries: leg duration, then (flight number, duration) of the first flights
    cases = [("1.02:30:00", [("1", "10:00:00"), ("2", "1.01:00:00")], -8.5), ("05:00:00", [("1", "02:00:00"), ("2", "01:30:00")], 1.5),
             ("05:00:00", [("1", "02:00:00"), (None, "01:30:00")], 0.0), ("05:00:00", [("1", "02:00:00"), ("2", None)], 0.0),
             ("n/a", [("1", "02:00:00"), ("2", "01:00:00")], 0.0), ("05:00:00", [("1", "n/a"), ("2", "01:00:00")], 0.0)]
    rows = [(i, "s", "2024-06-01T05:00:00", leg, *flights[0], *flights[1], None, None, None, None)
            for i, (leg, flights, _) in enumerate(cases)]
    slots = ", ".join(f"legs0_segments{k}_flightNumber string, legs0_segments{k}_duration string" for k in range(4))
    df = spark.createDataFrame(rows, f"Id bigint, ranker_id string, legs0_departureAt string, legs0_duration string, {slots}")
    got = {r.Id: r for r in row_features.layover_features(df).collect()}
    assert [got[i].layover_hours for i in range(len(cases))] == [hours for *_, hours in cases]
    assert {(r.time_category, r.red_eye) for r in got.values()} == {(0, 1)}


def test_months_without_earlier_choices_are_ranked_by_price(spark, tmp_path):
    # made-up months: the first has single options only
    rows = [(1, "a", "2024-06-01", 1, 5.0)]
    rows += [(10 + i, "b", "2024-07-02", int(i == 1), 10.0 + i) for i in range(12)]
    rows += [(30 + i, "c", "2024-08-02", int(i == 1), 10.0 + i) for i in range(12)]
    df = spark.createDataFrame(rows, "Id bigint, ranker_id string, day string, selected int, totalPrice double")
    df.select("*", F.col("day").cast("timestamp_ntz").alias("requestDate")).write.parquet(str(tmp_path / "offers.parquet"))
    got = [tuple(r) for r in models.time_split_backtest(spark, str(tmp_path)).orderBy("month").collect()]
    assert [r[:3] for r in got] == [("2024-07", 1, 1), ("2024-08", 2, 1)]
    assert got[0][3:] == (1.0, 1.0) and got[1][4] == 1.0
