"""Option features whose statistics are learned on training options and applied to any option table.

Fitting yields one row: the training price mean, standard deviation (at
least 1e-6) and quartiles, the ten most frequent first carriers and the
twenty most frequent first-flight airports.  Applying it is a broadcast of
that one row, so scoring a table never recomputes the training statistics
and train and test are described on the same scale.

The rules, per option:

* traveller flags ``bySelf``, ``isVip``, ``isAccess3D`` as 0/1 (missing 0),
  ``sex`` as 0/1 (missing -1); travel-policy flag (missing 0);
* ``passenger_count`` (missing 1) and ``is_group_booking`` (> 1 passenger);
* ``booking_advance_days`` = whole days from search to leg-0 departure,
  clipped to 0..365 (0 when a time does not parse); ``booking_timing_category``
  over the right-closed edges -1, 7, 30, 90, 365; ``is_last_minute`` (< 7
  days) and ``advance_booking`` (> 30 days);
* ``departure_hour`` (12 when unknown), ``is_weekend_departure`` (Saturday or
  Sunday), ``business_friendly_departure`` (hours 7-9 and 17-20);
* ``flight_duration_hours`` of leg 0 and ``is_long_flight`` (> 6 hours);
* ``tax_ratio`` = taxes / (price + 1e-6) and ``price_zscore`` against the
  training price mean and standard deviation;
* ``uses_major_airline``, ``departure_major_airport``, ``arrival_major_airport``
  against the fitted top lists;
* ``is_premium_cabin`` (cabin class > 2), ``low_seat_availability`` (<= 5
  seats), ``generous_baggage`` (>= 2 pieces), ``has_free_changes`` (change fee 0);
* ``value_score`` = mean of (1 - price / highest price of the table) and the
  business-friendly flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.functions.expr import flag, parse_time, whole_duration

CARRIER0 = "legs0_segments0_marketingCarrier_code"
DEP0 = "legs0_segments0_departureFrom_airport_iata"
ARR0 = "legs0_segments0_arrivalTo_airport_iata"
# departure hours counted as business friendly
BUSINESS_HOURS = (7, 8, 9, 17, 18, 19, 20)


def _top(values: DataFrame, k: int) -> DataFrame:
    """One row with the ``k`` most frequent codes (ties by code) as an array; at most k values are gathered."""
    top = values.where(F.col("code").isNotNull()).groupBy("code").count() \
        .orderBy(F.desc("count"), F.asc("code")).limit(k)
    ranked = top.select((-F.col("count")).alias("_n"), "code")
    return ranked.agg(F.sort_array(F.collect_list(F.struct("_n", "code"))).alias("_s")) \
        .select(F.transform("_s", lambda s: s["code"]).alias("codes"))


def fit_global_stats(train: DataFrame, top_airlines: int = 10, top_airports: int = 20) -> DataFrame:
    """One row of training statistics: price mean, std, quartiles, top carriers and top airports."""
    p = F.col("totalPrice").cast("double")
    price = train.agg(F.avg(p).alias("price_mean"), F.greatest(F.stddev_samp(p), F.lit(1e-6)).alias("price_std"),
                      F.percentile(p, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    airlines = _top(train.select(F.col(CARRIER0).cast("string").alias("code")), top_airlines) \
        .withColumnRenamed("codes", "top_airlines")
    ends = train.select(F.col(DEP0).cast("string").alias("code")).unionAll(
        train.select(F.col(ARR0).cast("string").alias("code")))
    airports = _top(ends, top_airports).withColumnRenamed("codes", "top_airports")
    return price.crossJoin(airlines).crossJoin(airports).select(
        "price_mean", "price_std", F.col("_q")[0].alias("price_q25"), F.col("_q")[1].alias("price_q75"),
        "top_airlines", "top_airports")


def _as01(c: Column, missing: int) -> Column:
    return F.coalesce(c.cast("int"), F.lit(missing))


def fitted_features(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Apply fitted statistics to an option table; one row out per row in."""
    hi = df.agg(F.max(F.col("totalPrice").cast("double")).alias("_max_price"))
    # both joined tables hold exactly one row
    j = df.crossJoin(F.broadcast(stats)).crossJoin(F.broadcast(hi))
    req, dep = parse_time(F.col("requestDate").cast("string")), parse_time(F.col("legs0_departureAt"))
    days = F.coalesce(F.floor(F.timestamp_diff("SECOND", req, dep) / 86400), F.lit(0))
    days = F.least(F.greatest(days, F.lit(0)), F.lit(365)).cast("int")
    timing = (F.when(days <= 7, "LastMinute").when(days <= 30, "Weekly").when(days <= 90, "Monthly")
              .otherwise("Advanced"))
    hour = F.coalesce(F.hour(dep), F.lit(12))
    weekend = F.coalesce(F.weekday(dep) >= 5, F.lit(False))
    dur = whole_duration(F.col("legs0_duration"))
    hours = F.when(dur > 0, dur / 3600.0).otherwise(F.lit(0.0))
    price, taxes = F.col("totalPrice").cast("double"), F.col("taxes").cast("double")
    n = F.coalesce(F.col("pricingInfo_passengerCount").cast("int"), F.lit(1))
    friendly = flag(hour.isin(*BUSINESS_HOURS))
    keys = [c for c in ("Id", "ranker_id") if c in df.columns]
    return j.select(
        *keys,
        _as01(F.col("bySelf"), 0).alias("by_self"), _as01(F.col("isVip"), 0).alias("is_vip"),
        _as01(F.col("isAccess3D"), 0).alias("is_access_3d"), _as01(F.col("sex"), -1).alias("sex_code"),
        F.coalesce(F.col("pricingInfo_isAccessTP").cast("double"), F.lit(0.0)).alias("policy_compliant"),
        n.alias("passenger_count"), flag(n > 1).alias("is_group_booking"),
        days.alias("booking_advance_days"), timing.alias("booking_timing_category"),
        flag(days < 7).alias("is_last_minute"), flag(days > 30).alias("advance_booking"),
        hour.cast("int").alias("departure_hour"), flag(weekend).alias("is_weekend_departure"),
        friendly.alias("business_friendly_departure"),
        hours.alias("flight_duration_hours"), flag(hours > 6).alias("is_long_flight"),
        (taxes / (price + 1e-6)).alias("tax_ratio"),
        ((price - F.col("price_mean")) / F.col("price_std")).alias("price_zscore"),
        flag(F.array_contains("top_airlines", F.col(CARRIER0).cast("string"))).alias("uses_major_airline"),
        flag(F.array_contains("top_airports", F.col(DEP0).cast("string"))).alias("departure_major_airport"),
        flag(F.array_contains("top_airports", F.col(ARR0).cast("string"))).alias("arrival_major_airport"),
        flag(F.col("legs0_segments0_cabinClass") > 2).alias("is_premium_cabin"),
        flag(F.col("legs0_segments0_seatsAvailable") <= 5).alias("low_seat_availability"),
        flag(F.col("legs0_segments0_baggageAllowance_quantity") >= 2).alias("generous_baggage"),
        flag(F.col("miniRules1_monetaryAmount") == 0).alias("has_free_changes"),
        (((1 - F.try_divide(price, F.col("_max_price"))) + friendly) / 2.0).alias("value_score"),
    )
