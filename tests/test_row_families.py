"""New row families checked against plain-Python statements of the same rules on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from skyrank.operators import row_features as rf


def _cluster(days: int) -> int:
    edges = rf.BOOKING_CLUSTER_EDGES
    for i in range(1, len(edges)):
        if edges[i - 1] < days <= edges[i]:
            return i - 1
    return 0


def _days_bin(days: int):
    edges = rf.DAYS_AHEAD_EDGES
    for i in range(1, len(edges)):
        if (edges[i - 1] <= days if i == 1 else edges[i - 1] < days) and days <= edges[i]:
            return i - 1
    return None


def test_temporal_columns_match_calendar(spark):
    # made-up encoded epochs: request time and departure time in seconds, -1 for missing
    base = int(dt.datetime(2024, 6, 1).timestamp()) - int(dt.datetime(1970, 1, 1).timestamp())
    rows = [(i, base, base + i * 86400 * 3 + 3600 * (i % 24)) for i in range(0, 140)] + [(999, base, -1)]
    df = spark.createDataFrame(rows, "Id bigint, requestDate bigint, legs0_departureAt bigint")
    got = {r["Id"]: r for r in df.select("Id", *rf.temporal_columns()).collect()}
    for i, req, dep in rows:
        r = got[i]
        if dep == -1:
            assert r["week_position"] is None and r["is_weekend"] == 0
            continue
        when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=dep)
        assert r["week_position"] == when.weekday()
        assert r["is_weekend"] == int(when.weekday() in (5, 6))
        assert r["is_month_end"] == int(when.day >= 25) and r["is_month_start"] == int(when.day <= 5)
        days = min(max(math.floor((dep - req) / 86400), 0), 365)
        assert r["booking_time_cluster"] == _cluster(days)
        assert r["days_ahead_bin"] == _days_bin(days)


def test_behavioral_and_operational_tiers(spark):
    # made-up encoded options; -1 marks a missing code
    rows = [(1, 0, 50, 9, 2, 3, 1), (2, 40, -1, 9, 5, -1, 2), (3, -1, -1, 0, 0, 20, 4), (4, 10, 10, 2, 8, 7, 1)]
    df = spark.createDataFrame(rows, "Id bigint, miniRules0_monetaryAmount int, miniRules1_monetaryAmount int, "
                                     "totalPrice_bin int, taxes_bin int, legs0_segments0_seatsAvailable int, "
                                     "legs0_segments0_cabinClass int")
    df = df.select("*", F.lit(-1).cast("bigint").alias("legs0_arrivalAt"), F.lit(-1).cast("bigint")
                   .alias("legs0_departureAt"), *[F.lit(1).alias(f"legs{leg}_segments{k}_flightNumber")
                                                  for leg in (0, 1) for k in range(4)],
                   F.lit(7).alias("legs0_segments0_departureFrom_airport_iata"),
                   F.lit(9).alias("legs0_segments0_arrivalTo_airport_iata"))
    got = {r["Id"]: r for r in df.select("Id", *rf.behavioral_columns(), *rf.operational_columns()).collect()}
    for i, a0, a1, price, taxes, seats, _ in rows:
        r = got[i]
        loss = max(a0, a1)
        assert r["max_cancellation_loss"] == loss
        assert math.isclose(r["loss_aversion_ratio"], loss / (price + 1))
        assert r["is_low_risk_option"] == int(a0 == 0 or a1 == 0)
        t = taxes / (price + 1)
        assert r["hidden_cost_perception"] == (2 if t > 0.3 else 1 if t > 0.15 else 0)
        assert r["seat_scarcity"] == (3 if seats <= 3 else 2 if seats <= 7 else 1 if seats <= 15 else 0)
        assert r["availability_pressure"] == (None if seats == -1 else 1 / (seats + 1))
        assert r["connection_complexity"] == 6 and r["hub_dependency"] == 1
        assert r["route_identifier"] == "7_9"


def test_leg_segment_count_first_cabin_and_price_deviation(spark):
    import math

    from skyrank.operators import session_features as sf

    # made-up raw options: 10 present cells on leg 0 for option 1, 25 for option 2, none for option 3
    names = [f"legs0_segments{k}_f{j}" for k in range(3) for j in range(10)] + ["legs0_segments0_cabinClass",
                                                                                "legs1_segments0_cabinClass"]
    rows = [(1, "s", 100.0, *([1] * 10 + [None] * 20), 2, None),
            (2, "s", 300.0, *([1] * 25 + [None] * 5), 4, 1),
            (3, "t", 50.0, *([None] * 30), None, None)]
    schema = "Id bigint, ranker_id string, totalPrice double, " + ", ".join(f"{n} int" for n in names)
    df = spark.createDataFrame(rows, schema)
    got = {r["Id"]: r for r in df.select("Id", *rf.leg_segment_columns(df)).collect()}
    assert [got[i]["legs0_segment_count"] for i in (1, 2, 3)] == [1, 2, 0]
    assert [got[i]["legs0_first_cabin"] for i in (1, 2, 3)] == [2, 4, None]
    assert [got[i]["legs1_segment_count"] for i in (1, 2, 3)] == [0, 0, 0]
    dev = {r["Id"]: r["price_deviation"] for r in sf.price_deviation(df).collect()}
    std = math.sqrt(((100 - 200) ** 2 + (300 - 200) ** 2) / 1)
    assert math.isclose(dev[1], -100 / std) and math.isclose(dev[2], 100 / std) and dev[3] is None
