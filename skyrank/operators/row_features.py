"""Row-level option features: plain projections, no grouping, no shuffle.

Functions taking *encoded* options expect the output of
:func:`skyrank.operators.encode.encode` (missing = -1, durations in seconds,
times in epoch seconds).  Functions taking *raw* options read the columns as
they arrive.  Each ``*_columns`` function returns named ``Column``s so a caller
can add many families in one ``select``; each family function returns the
option key columns plus the family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.functions.expr import (
    first_match, flag, parse_time, readable_duration, right_closed_code,
)

LEGS = (0, 1)
SLOTS = (0, 1, 2, 3)
KEYS = ("Id", "ranker_id")


def slot(leg: int, k: int, field: str) -> str:
    return f"legs{leg}_segments{k}_{field}"


def slot_columns(field: str, legs=LEGS) -> list[str]:
    return [slot(leg, k, field) for leg in legs for k in SLOTS]


def _keep(df: DataFrame, cols: list[Column]) -> DataFrame:
    return df.select(*[c for c in KEYS if c in df.columns], *cols)


# ------------------------------------------------------------------ encoded input

def n_flights(leg: int) -> Column:
    """Number of flight slots of a leg whose flight number is present (not -1)."""
    return sum((F.col(slot(leg, k, "flightNumber")) != -1).cast("int") for k in SLOTS)


def one_way(duration1: Column) -> Column:
    return duration1.isin(-1, 0)


def zero_if_missing(c: Column) -> Column:
    return F.when(c == -1, 0).otherwise(c)


def core_columns() -> list[Column]:
    d0, d1 = F.col("legs0_duration"), F.col("legs1_duration")
    return [
        F.try_divide(F.col("taxes_bin").cast("double"), F.col("totalPrice_bin") + 1).alias("tax_rate"),
        F.log1p(F.col("totalPrice_bin").cast("double")).alias("log_price_proxy"),
        (zero_if_missing(d0) + zero_if_missing(d1)).cast("int").alias("total_duration"),
        F.when(d1 > 0, F.try_divide(d0.cast("double"), d1 + 1)).otherwise(F.lit(1.0)).alias("duration_ratio"),
        flag(one_way(d1)).alias("is_one_way"),
        n_flights(0).alias("n_segments_leg0"),
        n_flights(1).alias("n_segments_leg1"),
        flag(F.col("frequentFlyer") != -1).alias("has_frequent_flyer"),
        flag(F.col("corporateTariffCode") != -1).alias("has_corporate_tariff"),
        flag(F.col("pricingInfo_isAccessTP") != -1).alias("has_access_tp"),
        flag(F.col("isVip")).alias("is_vip"),
        flag((F.col("miniRules0_monetaryAmount") == 0) & (F.col("miniRules0_statusInfos") == 1)).alias("free_cancel"),
        flag((F.col("miniRules1_monetaryAmount") == 0) & (F.col("miniRules1_statusInfos") == 1)).alias("free_exchange"),
    ]


def core_features(enc: DataFrame) -> DataFrame:
    """Tax rate, price proxy, durations, one-way flag, flights per leg, presence and free-rule flags."""
    return _keep(enc, core_columns())


def mean_cabin() -> Column:
    """Mean cabin class over the flights that have one; 0 without any."""
    cabins = F.array(*[F.col(c) for c in slot_columns("cabinClass")])
    valid = F.filter(cabins, lambda x: x != -1)
    return F.when(F.size(valid) > 0,
                  F.aggregate(valid, F.lit(0.0), lambda a, x: a + x) / F.size(valid)).otherwise(F.lit(0.0))


def route_columns() -> list[Column]:
    n0, n1 = n_flights(0), n_flights(1)
    direct0 = flag(n0 == 1)
    direct1 = F.when(one_way(F.col("legs1_duration")), F.lit(0)).otherwise(flag(n1 == 1))
    return [
        mean_cabin().alias("avg_cabin_class"),
        direct0.alias("is_direct_leg0"),
        direct1.alias("is_direct_leg1"),
        (n0 + n1).alias("total_segments"),
        (direct0 * direct1).alias("both_direct"),
    ]


def route_features(enc: DataFrame) -> DataFrame:
    """Average cabin class and direct-flight indicators."""
    return _keep(enc, route_columns())


TIME_POINTS = ("legs0_departureAt", "legs0_arrivalAt", "legs1_departureAt", "legs1_arrivalAt")


def epoch_hour(e: Column) -> Column:
    return F.when(e == -1, F.lit(12)).otherwise(F.floor(F.pmod(e, F.lit(86400)) / 3600)).cast("int")


def epoch_weekday(e: Column) -> Column:
    """Weekday of an epoch with Sunday = 0 (1970-01-01 was a Thursday)."""
    return F.when(e == -1, F.lit(0)).otherwise(F.pmod(F.floor(e / 86400) + 4, F.lit(7))).cast("int")


def days_ahead(leg: int) -> Column:
    dep, req = F.col(f"legs{leg}_departureAt"), F.col("requestDate")
    days = F.least(F.greatest(F.floor((dep - req) / 86400), F.lit(0)), F.lit(365))
    return F.when((dep == -1) | (req == -1), F.lit(7)).otherwise(days).cast("int")


def booking_type(days: Column) -> Column:
    return first_match([(days <= 0, 0), (days <= 7, 1), (days <= 30, 2)], 3).cast("int")


def time_columns() -> list[Column]:
    out = []
    for t in TIME_POINTS:
        h = epoch_hour(F.col(t))
        out += [
            h.alias(f"{t}_hour"),
            epoch_weekday(F.col(t)).alias(f"{t}_weekday"),
            flag(h.between(6, 9) | h.between(17, 20)).alias(f"{t}_business_time"),
            flag((h >= 22) | (h <= 6)).alias(f"{t}_is_redeye"),
        ]
    for leg in LEGS:
        d = days_ahead(leg)
        out += [d.alias(f"legs{leg}_days_ahead"), booking_type(d).alias(f"legs{leg}_booking_type")]
    return out


def time_features(enc: DataFrame) -> DataFrame:
    """Hour, weekday, business-time and red-eye flags; days booked ahead and booking type."""
    return _keep(enc, time_columns())


def booking_urgency(days: Column) -> Column:
    return first_match([(days <= 1, 4), (days <= 7, 3), (days <= 14, 2), (days <= 30, 1)], 0).cast("int")


def economic_columns() -> list[Column]:
    h = epoch_hour(F.col("legs0_departureAt"))
    days = days_ahead(0)
    segs = n_flights(0) + n_flights(1)
    return [
        F.try_divide(F.col("totalPrice_bin").cast("double"), F.col("legs0_segments0_cabinClass") + 1)
        .alias("price_quality_ratio"),
        flag(h.isin(7, 8, 9, 17, 18, 19)).alias("is_business_prime_time"),
        flag(h.isin(22, 23, 0, 1, 2, 3, 4, 5)).alias("is_redeye_discount"),
        flag(h.isin(10, 11, 14, 15, 16)).alias("is_golden_time"),
        booking_urgency(days).alias("booking_urgency"),
        flag(days.between(21, 60)).alias("in_optimal_booking_window"),
        flag(days <= 3).alias("is_impulse_booking"),
        first_match([(segs == 2, 2), (segs == 3, 1)], 0).cast("int").alias("convenience_score"),
    ]


def economic_features(enc: DataFrame) -> DataFrame:
    """Price-quality ratio, prime-time flags and booking-urgency indicators."""
    return _keep(enc, economic_columns())


def passenger_columns() -> list[Column]:
    n = F.col("pricingInfo_passengerCount")
    vip = flag(F.col("isVip"))
    ff = flag(F.col("frequentFlyer") != -1)
    corp = flag(F.col("corporateTariffCode") != -1)
    return [
        F.greatest(vip, ff).alias("is_vip_or_freq"),
        (vip * corp).alias("vip_corporate"),
        flag(n == 1).alias("is_single_passenger"),
        flag(n >= 3).alias("is_group_travel"),
    ]


def round_trip_columns() -> list[Column]:
    return [
        flag((F.col("legs0_segments0_marketingCarrier_code") == F.col("legs1_segments0_marketingCarrier_code"))
             & (F.col("legs0_segments0_marketingCarrier_code") != -1)).alias("same_carrier_roundtrip"),
    ]


def interaction_columns() -> list[Column]:
    h = epoch_hour(F.col("legs0_departureAt"))
    price = F.col("totalPrice_bin")
    direct = flag(n_flights(0) == 1)
    return [
        (price * h).cast("int").alias("price_hour_interaction"),
        (price * direct).cast("int").alias("direct_price_interaction"),
        (flag(F.col("isVip")) * mean_cabin()).cast("int").alias("vip_cabin_interaction"),
    ]


def behavioral_columns() -> list[Column]:
    """Loss-aversion, arrival-time and price-framing indicators (encoded fare-rule amounts, -1 kept)."""
    a0, a1 = F.col("miniRules0_monetaryAmount"), F.col("miniRules1_monetaryAmount")
    loss = F.greatest(F.coalesce(a0, F.lit(0)), F.coalesce(a1, F.lit(0)))
    price = F.col("totalPrice_bin")
    arr_h = epoch_hour(F.col("legs0_arrivalAt"))
    transparency = F.try_divide(F.col("taxes_bin").cast("double"), price + 1)
    return [
        loss.alias("max_cancellation_loss"),
        F.try_divide(loss.cast("double"), price + 1).alias("loss_aversion_ratio"),
        flag((a0 == 0) | (a1 == 0)).alias("is_low_risk_option"),
        first_match([(arr_h.between(8, 12), 2), (arr_h.between(13, 18), 1)], 0).cast("int")
        .alias("arrival_time_preference"),
        transparency.alias("price_transparency"),
        first_match([(transparency > 0.3, 2), (transparency > 0.15, 1)], 0).cast("int")
        .alias("hidden_cost_perception"),
    ]


# departure and arrival hours of airport rush periods, and the preferred departure hours
CONGESTED_HOURS = (7, 8, 17, 18, 19)
PREFERRED_DEPARTURE_HOURS = (8, 9, 10, 17, 18, 19)


def operational_columns() -> list[Column]:
    """Route identifier, seat scarcity, connection complexity and schedule-convenience flags."""
    seats = F.col("legs0_segments0_seatsAvailable")
    segs = n_flights(0) + n_flights(1)
    dep_h, arr_h = epoch_hour(F.col("legs0_departureAt")), epoch_hour(F.col("legs0_arrivalAt"))
    return [
        F.concat_ws("_", F.col(slot(0, 0, "departureFrom_airport_iata")).cast("string"),
                    F.col(slot(0, 0, "arrivalTo_airport_iata")).cast("string")).alias("route_identifier"),
        first_match([(seats <= 3, 3), (seats <= 7, 2), (seats <= 15, 1)], 0).cast("int").alias("seat_scarcity"),
        F.try_divide(F.lit(1.0), seats + 1).alias("availability_pressure"),
        (segs - 2).cast("int").alias("connection_complexity"),
        flag(segs > 2).alias("hub_dependency"),
        flag(~dep_h.isin(*CONGESTED_HOURS) & ~arr_h.isin(*CONGESTED_HOURS)).alias("avoids_congestion"),
        flag(dep_h.isin(*PREFERRED_DEPARTURE_HOURS)).alias("optimal_departure_window"),
    ]


def customer_columns() -> list[Column]:
    """Business-traveller and brand-loyalty indicators of the traveller."""
    return [
        flag((F.col("corporateTariffCode") != -1) | F.col("isVip")).alias("business_traveler_score"),
        flag((F.col("frequentFlyer") != -1) & (F.col(slot(0, 0, "marketingCarrier_code")) != -1))
        .alias("brand_loyalty_indicator"),
    ]


# right-closed day edges of the booking-time clusters (the lowest edge excluded) and of the days-ahead bins
BOOKING_CLUSTER_EDGES = (0, 1, 3, 7, 14, 21, 30, 60, 90, float("inf"))
DAYS_AHEAD_EDGES = (0, 1, 7, 14, 30, 365)


def iso_weekday(e: Column) -> Column:
    """Weekday of an epoch with Monday = 0 (1970-01-01 was a Thursday); null when missing."""
    return F.when(e != -1, F.pmod(F.floor(e / 86400) + 3, F.lit(7))).cast("int")


def epoch_day_of_month(e: Column) -> Column:
    return F.when(e != -1, F.dayofmonth(F.date_from_unix_date(F.floor(e / 86400).cast("int"))))


def temporal_columns() -> list[Column]:
    """Weekday cycle and month-end flags of the departure, and booking-time clusters and bins."""
    e = F.col("legs0_departureAt")
    wd, day, days = iso_weekday(e), epoch_day_of_month(e), days_ahead(0)
    return [
        flag(wd.isin(5, 6)).alias("is_weekend"),
        wd.alias("week_position"),
        flag(wd <= 3).alias("business_week_cycle"),
        flag(day >= 25).alias("is_month_end"),
        flag(day <= 5).alias("is_month_start"),
        F.coalesce(right_closed_code(days, BOOKING_CLUSTER_EDGES, include_lowest=False), F.lit(0))
        .alias("booking_time_cluster"),
        right_closed_code(days, DAYS_AHEAD_EDGES).alias("days_ahead_bin"),
    ]


# business hours of the departure used by the convenience score
CONVENIENT_DEPARTURE_HOURS = (7, 8, 9, 17, 18, 19, 20)


def combination_columns() -> list[Column]:
    """Price per hour, convenience and risk-adjusted price (needs core, route and time columns)."""
    price, total = F.col("totalPrice_bin"), F.col("total_duration")
    return [
        F.try_divide(price.cast("double"), total / 60 + 1).alias("price_per_hour"),
        (F.col("is_direct_leg0") * 2 + flag(F.col("legs0_departureAt_hour").isin(*CONVENIENT_DEPARTURE_HOURS)))
        .cast("int").alias("convenience_score_auto"),
        (price * (2 - F.col("free_cancel"))).cast("int").alias("risk_adjusted_price"),
    ]


# columns whose presence (not -1) makes up the completeness of an option
KEY_FEATURES = ("totalPrice_bin", "total_duration", "legs0_departureAt_hour", "business_traveler_score",
                "booking_urgency")


def meta_columns() -> list[Column]:
    n = sum(flag(F.col(k) != -1) for k in KEY_FEATURES)
    return [n.cast("int").alias("key_features_available"), (n / float(len(KEY_FEATURES))).alias("feature_completeness")]


def deep_interaction_columns() -> list[Column]:
    """Second-order products of row, session and market features, truncated to int."""
    return [
        (F.col("totalPrice_bin") * F.col("booking_urgency")).cast("int").alias("price_urgency_interaction"),
        (F.col("business_traveler_score") * F.col("is_business_prime_time")).cast("int").alias("business_time_match"),
        (F.col("convenience_score") * F.col("competition_intensity")).cast("int").alias("convenience_competition"),
        (F.col("price_sensitivity_segment") * F.col("market_share")).cast("int").alias("price_brand_interaction"),
    ]


# ------------------------------------------------------------------ raw input

def fare_rule_columns() -> list[Column]:
    price = F.col("totalPrice")

    def cost(r: int) -> Column:
        status = F.col(f"miniRules{r}_statusInfos")
        amount = F.coalesce(F.col(f"miniRules{r}_monetaryAmount"), F.lit(0.0))
        pct = F.coalesce(F.col(f"miniRules{r}_percentage"), F.lit(0.0))
        return F.when(status.isNull(), F.lit(None).cast("double")).when(status == 0, F.lit(99999.0)) \
            .otherwise(amount + price * pct / 100.0)

    c0, c1 = cost(0), cost(1)
    strict = flag(F.col("miniRules0_statusInfos") == 0) + flag(F.col("miniRules1_statusInfos") == 0)
    return [
        c0.alias("cancellation_cost"),
        c1.alias("change_penalty"),
        strict.cast("int").alias("rule_strictness"),
        F.greatest(c0, c1).alias("max_cancellation_loss"),
    ]


def fare_rule_cost(raw: DataFrame) -> DataFrame:
    """Money cost of cancelling and changing under the fare rules, and rule strictness."""
    return _keep(raw, fare_rule_columns())


def calendar_columns(ts: str = "requestDate") -> list[Column]:
    t = F.col(ts)
    dow = F.weekday(t)
    dom = F.dayofmonth(t)
    return [
        F.hour(t).alias("hour"),
        dow.alias("day_of_week"),
        dom.alias("day_of_month"),
        F.month(t).alias("month"),
        F.quarter(t).alias("quarter"),
        flag(dow.isin(5, 6)).alias("is_weekend"),
        flag(dom >= 25).alias("is_month_end"),
        flag(dom <= 5).alias("is_month_start"),
    ]


def calendar_features(raw: DataFrame, ts: str = "requestDate") -> DataFrame:
    """Calendar parts of the search time (ISO weekday, Monday = 0)."""
    return _keep(raw, calendar_columns(ts))


def row_mode(values: Column) -> Column:
    """Most frequent non-null element of an array column; smallest on ties; null if none."""
    present = F.array_compact(values)
    distinct = F.array_sort(F.array_distinct(present))

    def count_of(x: Column) -> Column:
        return F.size(F.filter(present, lambda y: y == x))

    top = F.array_max(F.transform(distinct, count_of))
    return F.try_element_at(F.filter(distinct, lambda x: count_of(x) == top), F.lit(1))


def carrier_row_columns() -> list[Column]:
    cells = F.array(*[F.col(c) for c in slot_columns("marketingCarrier_code")])
    primary = row_mode(cells)
    loyalty = F.filter(F.split(F.col("frequentFlyer"), "/"), lambda x: x != "")
    first0, first1 = F.col("legs0_segments0_marketingCarrier_code"), F.col("legs1_segments0_marketingCarrier_code")
    return [
        F.size(F.array_distinct(F.array_compact(cells))).alias("unique_carriers"),
        primary.alias("primary_carrier"),
        flag(F.array_contains(loyalty, primary)).alias("loyalty_match"),
        flag(first0.isNotNull() & first1.isNotNull() & (first0 == first1)).alias("same_carrier_roundtrip"),
    ]


def carrier_row_features(raw: DataFrame) -> DataFrame:
    """Distinct marketing carriers, the primary carrier and loyalty-programme match per option."""
    return _keep(raw, carrier_row_columns())


KG_PER_PIECE = 23  # one checked piece counts as 23 kg


def baggage_columns() -> list[Column]:
    kgs = []
    for leg in LEGS:
        for k in SLOTS:
            q = F.col(slot(leg, k, "baggageAllowance_quantity"))
            t = F.col(slot(leg, k, "baggageAllowance_weightMeasurementType"))
            kgs.append(F.when(t == 1, q).when(t == 0, q * KG_PER_PIECE))
    return [
        F.least(*kgs).cast("double").alias("min_baggage_kg"),
        F.greatest(*kgs).cast("double").alias("max_baggage_kg"),
        flag(F.col("legs0_segments0_baggageAllowance_quantity") >= 2).alias("generous_baggage"),
    ]


def baggage_features(raw: DataFrame) -> DataFrame:
    """Baggage allowance in kilograms (pieces count 23 kg) and its row minimum and maximum."""
    return _keep(raw, baggage_columns())


def layover_columns() -> list[Column]:
    flown = [F.col(slot(0, k, "flightNumber")).isNotNull() for k in SLOTS]
    in_air = sum(F.when(f, readable_duration(F.col(slot(0, k, "duration")))).otherwise(0) for k, f in zip(SLOTS, flown))
    layover = (readable_duration(F.col("legs0_duration")) - in_air) / 3600.0
    several = sum(f.cast("int") for f in flown) > 1
    h = F.hour(parse_time(F.col("legs0_departureAt")))
    return [
        F.coalesce(F.when(several, layover), F.lit(0.0)).alias("layover_hours"),
        first_match([(h < 6, 0), (h < 12, 1), (h < 18, 2)], F.when(h.isNotNull(), 3)).cast("int")
        .alias("time_category"),
        F.when(h.isNotNull(), flag((h >= 22) | (h <= 5))).alias("red_eye"),
    ]


def layover_features(raw: DataFrame) -> DataFrame:
    """Layover hours between flights of leg 0, time-of-day category and red-eye flag."""
    return _keep(raw, layover_columns())


# flight cells per segment slot counted as one flight by the leg segment count
CELLS_PER_FLIGHT = 10


def leg_segment_columns(df: DataFrame) -> list[Column]:
    """Per leg: flights read as non-null segment cells // 10, and the first flight's cabin class (raw input)."""
    out = []
    for leg in LEGS:
        cells = [c for c in df.columns if c.startswith(f"legs{leg}_segments")]
        present = sum(F.col(c).isNotNull().cast("int") for c in cells) if cells else F.lit(0)
        out += [F.floor(present / CELLS_PER_FLIGHT).cast("int").alias(f"legs{leg}_segment_count"),
                F.col(slot(leg, 0, "cabinClass")).alias(f"legs{leg}_first_cabin")]
    return out


def time_price_interaction() -> Column:
    """Departure hour times the price decile code (encoded input)."""
    return (epoch_hour(F.col("legs0_departureAt")) * F.col("totalPrice_bin")).cast("int").alias("time_price_int")
