"""Feature jobs: each reads the option tables of a data folder and returns one feature family.

Row and session families keep one row per input row (copies included) with
``Id`` and ``ranker_id``; session-level and market-level summaries return one
row per session or per attribute value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.functions.expr import flag
from skyrank.operators import encode as enc_ops
from skyrank.operators import market_features as mf
from skyrank.operators import row_features as rf
from skyrank.operators import session_features as sf
from skyrank.operators import travel
from skyrank.operators.feature_table import chosen_families
from skyrank.operators.feature_table import feature_metadata as _feature_metadata
from skyrank.sources import tables


def encoded_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training options encoded with decile edges fitted on them."""
    raw = tables.offers(spark, data_dir)
    return enc_ops.encode(tables.spread(raw), enc_ops.fit_encoder(raw))


def encode_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded training table (missing = -1, durations in seconds, times in epoch seconds)."""
    return encoded_offers(spark, data_dir)


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.core_features(encoded_offers(spark, data_dir))


def route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.route_features(encoded_offers(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.time_features(encoded_offers(spark, data_dir))


def economic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.economic_features(encoded_offers(spark, data_dir))


def fare_rule_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.fare_rule_cost(tables.offers(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.calendar_features(tables.offers(spark, data_dir))


def carrier_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.carrier_row_features(tables.offers(spark, data_dir))


def baggage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.baggage_features(tables.offers(spark, data_dir))


def layover_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.layover_features(tables.offers(spark, data_dir))


def price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.price_rank(tables.offers(spark, data_dir))


def session_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.session_price_stats(tables.offers(spark, data_dir))


def price_from_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.price_from_median(tables.offers(spark, data_dir))


def direct_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.direct_cheapest(tables.offers(spark, data_dir))


def popular_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.popular_carrier(tables.offers(spark, data_dir))


def carrier_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.carrier_competition(tables.offers(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.price_sensitivity(tables.offers(spark, data_dir))


def session_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.session_corr(tables.offers(spark, data_dir))


def session_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.session_zscore(tables.offers(spark, data_dir))


def choice_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.choice_complexity(tables.offers(spark, data_dir))


def session_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.session_quartile(tables.offers(spark, data_dir))


def competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.competitiveness(tables.offers(spark, data_dir))


def auto_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.auto_rank(encoded_offers(spark, data_dir))


def auto_group_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.auto_group_agg(encoded_offers(spark, data_dir))


def carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.carrier_market_share(tables.offers(spark, data_dir))


def market_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.market_hhi(tables.offers(spark, data_dir))


def carrier_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.carrier_network(tables.offers(spark, data_dir))


def cabin_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.cabin_price_gap(tables.offers(spark, data_dir))


def airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.airport_centrality(tables.offers(spark, data_dir))


def popular_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.popular_route(tables.offers(spark, data_dir))


def major_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.major_carrier(tables.offers(spark, data_dir))


def frequency_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.frequency_tier(tables.offers(spark, data_dir))


def target_encoding(spark: SparkSession, data_dir: str,
                    column: str = "legs0_segments0_marketingCarrier_code") -> DataFrame:
    return mf.target_encoding(tables.offers(spark, data_dir), tables.offers_test(spark, data_dir), column)


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.anomaly_flags(tables.offers(spark, data_dir))


def feature_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_metadata(encoded_offers(spark, data_dir))


def choose_feature_families(spark: SparkSession, data_dir: str,
                            families: tuple[str, ...] = ("passenger", "interaction", "behavioral")) -> DataFrame:
    """The option features of the families named, and no others."""
    raw = tables.offers(spark, data_dir)
    carrier = F.col(sf.CARRIER0)
    popular = flag(carrier == F.mode(carrier, True).over(sf.session()))
    enc = enc_ops.encode(tables.spread(raw).withColumn("is_popular_carrier_choice", popular), enc_ops.fit_encoder(raw))
    return chosen_families(enc, families)


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each traveller had booked before every search."""
    return travel.booking_history(tables.offers(spark, data_dir))


def flight_detour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much further than the direct distance the first leg of each option flies."""
    return travel.flight_detour(tables.offers(spark, data_dir), tables.airports(spark, data_dir))


def kmeans_inputs(raw: DataFrame) -> list:
    """Price, leg-0 duration seconds (-1 as null) and leg-0 days ahead, for clustering."""
    from skyrank.functions.expr import epoch_seconds, parse_duration

    d = parse_duration(F.col("legs0_duration"))
    dep, req = epoch_seconds(F.col("legs0_departureAt")), epoch_seconds(F.col("requestDate"))
    days = F.when(dep.isNull() | req.isNull(), F.lit(7)).otherwise(
        F.least(F.greatest(F.floor((dep - req) / 86400), F.lit(0)), F.lit(365)))
    return [F.col("totalPrice"), F.when(d != -1, d), days]


# ---------------------------------------------------------------- SQL restatements
# Independent statements of what the jobs above return, in portable SQL over
# the tables registered under their own names; the tests run them on DuckDB.

FIRST_CARRIER_SHARES_SQL = """
WITH g AS (
    SELECT legs0_segments0_marketingCarrier_code AS carrier, count(*) AS rows FROM offers
    WHERE legs0_segments0_marketingCarrier_code IS NOT NULL GROUP BY 1),
s AS (SELECT carrier, rows, rows * 1.0 / sum(rows) OVER () AS market_share FROM g)
SELECT carrier, CAST(rows AS BIGINT) AS rows, market_share,
       CAST(CASE WHEN market_share > 0.3 THEN 3 WHEN market_share > 0.15 THEN 2
                 WHEN market_share > 0.05 THEN 1 ELSE 0 END AS INTEGER) AS market_position,
       CAST(CASE WHEN market_share > 0.2 THEN 1 ELSE 0 END AS INTEGER) AS is_market_leader
FROM s"""

FIRST_CARRIER_CONCENTRATION_SQL = f"""
SELECT sum(market_share * market_share) AS hhi, CAST(count(*) AS BIGINT) AS carriers
FROM ({FIRST_CARRIER_SHARES_SQL})"""

SESSION_PRICE_STATISTICS_SQL = """
WITH w AS (
    SELECT Id, ranker_id, totalPrice AS p,
           avg(totalPrice) OVER s AS price_mean, stddev_samp(totalPrice) OVER s AS price_std,
           min(totalPrice) OVER s AS price_min, max(totalPrice) OVER s AS price_max,
           count(totalPrice) OVER s AS price_n, count(*) OVER s AS group_size
    FROM offers WINDOW s AS (PARTITION BY ranker_id))
SELECT Id, ranker_id, price_mean, price_std, price_min, price_max, CAST(price_n AS BIGINT) AS price_n,
       (p - price_min) / (price_max - price_min + 1) AS price_relative_position,
       price_std / (price_mean + 1) AS price_coefficient_variation,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p = price_max THEN 1 ELSE 0 END AS INTEGER) AS is_price_anchor_high,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p = price_min THEN 1 ELSE 0 END AS INTEGER) AS is_price_anchor_low,
       p - price_min AS price_gap_from_min, CAST(group_size AS BIGINT) AS group_size, ln(1 + group_size) AS group_size_log
FROM w"""

# number of leg-0 flight slots holding a flight number
_LEG0_FLIGHTS = " + ".join(
    f"CASE WHEN legs0_segments{k}_flightNumber IS NOT NULL THEN 1 ELSE 0 END" for k in range(4))

PRICE_DISTANCE_FROM_MEDIAN_SQL = """
SELECT Id, ranker_id,
       (totalPrice - quantile_cont(totalPrice, 0.5) OVER s) / (stddev_samp(totalPrice) OVER s + 1) AS price_from_median
FROM offers WINDOW s AS (PARTITION BY ranker_id)"""

SESSION_PRICE_QUARTILE_SQL = """
WITH w AS (
    SELECT Id, ranker_id, totalPrice AS p,
           quantile_cont(totalPrice, 0.25) OVER s AS q1, quantile_cont(totalPrice, 0.5) OVER s AS q2,
           quantile_cont(totalPrice, 0.75) OVER s AS q3
    FROM offers WINDOW s AS (PARTITION BY ranker_id))
SELECT Id, ranker_id,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p <= q1 THEN 0 WHEN p <= q2 THEN 1 WHEN p <= q3 THEN 2 ELSE 3 END
            AS INTEGER) AS price_session_quartile,
       CAST(CASE WHEN p IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY ranker_id ORDER BY p) END
            AS INTEGER) AS price_dense_rank
FROM w"""

CHEAPEST_DIRECT_OPTION_SQL = f"""
WITH f AS (SELECT Id, ranker_id, totalPrice AS p, {_LEG0_FLIGHTS} AS n0 FROM offers),
w AS (SELECT *, min(CASE WHEN n0 = 1 THEN p END) OVER s AS cheapest_direct_price, min(n0) OVER s AS min_n0
      FROM f WINDOW s AS (PARTITION BY ranker_id))
SELECT Id, ranker_id, cheapest_direct_price,
       CAST(CASE WHEN n0 = 1 AND p = cheapest_direct_price THEN 1 ELSE 0 END AS INTEGER) AS is_direct_cheapest,
       CAST(CASE WHEN n0 = min_n0 THEN 1 ELSE 0 END AS INTEGER) AS is_min_segments
FROM w"""

POPULAR_FIRST_CARRIER_SQL = """
WITH c AS (
    SELECT ranker_id, legs0_segments0_marketingCarrier_code AS code, count(*) AS n FROM offers
    WHERE legs0_segments0_marketingCarrier_code IS NOT NULL GROUP BY 1, 2),
m AS (
    SELECT ranker_id, code AS popular_carrier
    FROM (SELECT *, row_number() OVER (PARTITION BY ranker_id ORDER BY n DESC, code) AS r FROM c) WHERE r = 1)
SELECT o.Id, o.ranker_id, m.popular_carrier,
       CAST(CASE WHEN o.legs0_segments0_marketingCarrier_code = m.popular_carrier THEN 1 ELSE 0 END AS INTEGER)
           AS is_popular_carrier_choice
FROM offers o LEFT JOIN m ON o.ranker_id = m.ranker_id"""

FIRST_CARRIER_COMPETITION_SQL = """
WITH g AS (
    SELECT ranker_id, count(DISTINCT legs0_segments0_marketingCarrier_code) AS carriers FROM offers GROUP BY 1)
SELECT ranker_id, CAST(carriers AS BIGINT) AS carriers,
       CAST(CASE WHEN carriers >= 5 THEN 3 WHEN carriers >= 3 THEN 2 WHEN carriers >= 2 THEN 1 ELSE 0 END AS INTEGER)
           AS competition_level
FROM g"""

MINIMUM_PRICE_SHARE_SQL = f"""
WITH f AS (SELECT ranker_id, totalPrice AS p, {_LEG0_FLIGHTS} AS n0 FROM offers),
w AS (SELECT *, min(p) OVER s AS mp, min(n0) OVER s AS mn FROM f WINDOW s AS (PARTITION BY ranker_id)),
g AS (SELECT ranker_id, avg(CASE WHEN p = mp THEN 1.0 ELSE 0.0 END) AS a, avg(CASE WHEN n0 = mn THEN 1.0 ELSE 0.0 END) AS b
      FROM w GROUP BY 1)
SELECT ranker_id, CAST(a AS DOUBLE) AS at_min_price_share, CAST(b AS DOUBLE) AS at_min_segments_share,
       CAST(CASE WHEN a > 0.7 THEN 2 WHEN a > 0.3 THEN 1 ELSE 0 END AS INTEGER) AS sensitivity_tier
FROM g"""

MEAN_PRICE_BY_CABIN_SQL = """
WITH m AS (
    SELECT legs0_segments0_cabinClass AS cabin, avg(totalPrice) AS cabin_mean_price FROM offers
    WHERE legs0_segments0_cabinClass IS NOT NULL GROUP BY 1)
SELECT o.Id, o.ranker_id, CASE WHEN o.totalPrice IS NULL THEN NULL ELSE m.cabin_mean_price END AS cabin_mean_price,
       o.totalPrice - m.cabin_mean_price AS price_gap_to_cabin
FROM offers o LEFT JOIN m ON o.legs0_segments0_cabinClass = m.cabin"""

AIRPORT_ACTIVITY_SQL = """
WITH e AS (
    SELECT legs0_segments0_departureFrom_airport_iata AS airport, 1 AS d, 0 AS a FROM offers
    UNION ALL SELECT legs0_segments0_arrivalTo_airport_iata, 0, 1 FROM offers),
g AS (SELECT airport, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
             (sum(d) + sum(a)) / 2.0 AS centrality FROM e WHERE airport IS NOT NULL GROUP BY 1)
SELECT airport, departures, arrivals, CAST(centrality AS DOUBLE) AS centrality,
       CAST(CASE WHEN centrality > (SELECT quantile_cont(centrality, 0.9) FROM g) THEN 1 ELSE 0 END AS INTEGER) AS is_hub
FROM g"""

ROUTE_POPULARITY_SQL = """
WITH g AS (
    SELECT legs0_segments0_departureFrom_airport_iata || '_' || legs0_segments0_arrivalTo_airport_iata AS route,
           count(*) AS rows
    FROM offers
    WHERE legs0_segments0_departureFrom_airport_iata IS NOT NULL AND legs0_segments0_arrivalTo_airport_iata IS NOT NULL
    GROUP BY 1)
SELECT route, CAST(rows AS BIGINT) AS rows,
       CAST(CASE WHEN rows > (SELECT quantile_cont(rows, 0.8) FROM g) THEN 1 ELSE 0 END AS INTEGER) AS is_popular_route
FROM g"""

CARRIER_ROUTE_NETWORK_SQL = """
WITH g AS (
    SELECT legs0_segments0_marketingCarrier_code AS carrier,
           count(DISTINCT legs0_segments0_departureFrom_airport_iata || '_' || legs0_segments0_arrivalTo_airport_iata)
               AS routes
    FROM offers WHERE legs0_segments0_marketingCarrier_code IS NOT NULL GROUP BY 1),
e AS (SELECT list_sort(list_distinct(quantile_cont(routes, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS edges FROM g)
SELECT carrier, CAST(routes AS BIGINT) AS routes,
       CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < routes)) AS INTEGER) AS network_tier
FROM g, e"""

TOP_CARRIER_AND_AIRPORT_FLAGS_SQL = """
WITH c AS (
    SELECT code FROM (SELECT legs0_segments0_marketingCarrier_code AS code, count(*) AS n FROM offers
                      WHERE legs0_segments0_marketingCarrier_code IS NOT NULL GROUP BY 1)
    ORDER BY n DESC, code LIMIT 5),
e AS (SELECT legs0_segments0_departureFrom_airport_iata AS code FROM offers
      UNION ALL SELECT legs0_segments0_arrivalTo_airport_iata FROM offers),
a AS (SELECT code FROM (SELECT code, count(*) AS n FROM e WHERE code IS NOT NULL GROUP BY 1) ORDER BY n DESC, code LIMIT 20)
SELECT Id, ranker_id,
       CAST(CASE WHEN legs0_segments0_marketingCarrier_code IN (SELECT code FROM c) THEN 1 ELSE 0 END AS INTEGER)
           AS is_major_carrier,
       CAST(CASE WHEN legs0_segments0_departureFrom_airport_iata IN (SELECT code FROM a)
                   OR legs0_segments0_arrivalTo_airport_iata IN (SELECT code FROM a) THEN 1 ELSE 0 END AS INTEGER)
           AS is_major_airport_route
FROM offers"""

COUNT_RARITY_TIER_SQL = """
WITH n AS (
    SELECT Id, ranker_id,
           CASE WHEN profileId IS NOT NULL THEN count(*) OVER (PARTITION BY profileId) END AS pc,
           CASE WHEN companyID IS NOT NULL THEN count(*) OVER (PARTITION BY companyID) END AS cc,
           CASE WHEN searchRoute IS NOT NULL THEN count(*) OVER (PARTITION BY searchRoute) END AS rc
    FROM offers),
e AS (SELECT list_sort(list_distinct(quantile_cont(pc, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS pe,
             list_sort(list_distinct(quantile_cont(cc, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS ce,
             list_sort(list_distinct(quantile_cont(rc, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS re FROM n)
SELECT Id, ranker_id,
       CAST(pc AS BIGINT) AS profileId_count, CAST(floor(1000.0 / (pc + 1)) AS INTEGER) AS profileId_rarity,
       CAST(CASE WHEN pc IS NOT NULL THEN len(list_filter(pe[2:len(pe) - 1], lambda x: x < pc)) END AS INTEGER)
           AS profileId_tier,
       CAST(cc AS BIGINT) AS companyID_count, CAST(floor(1000.0 / (cc + 1)) AS INTEGER) AS companyID_rarity,
       CAST(CASE WHEN cc IS NOT NULL THEN len(list_filter(ce[2:len(ce) - 1], lambda x: x < cc)) END AS INTEGER)
           AS companyID_tier,
       CAST(rc AS BIGINT) AS searchRoute_count, CAST(floor(1000.0 / (rc + 1)) AS INTEGER) AS searchRoute_rarity,
       CAST(CASE WHEN rc IS NOT NULL THEN len(list_filter(re[2:len(re) - 1], lambda x: x < rc)) END AS INTEGER)
           AS searchRoute_tier
FROM n, e"""

SMOOTHED_CHOICE_RATE_SQL = """
WITH p AS (SELECT avg(selected) AS prior FROM offers),
v AS (SELECT legs0_segments0_marketingCarrier_code AS value, count(*) AS n, avg(selected) AS m FROM offers
      WHERE legs0_segments0_marketingCarrier_code IS NOT NULL GROUP BY 1)
SELECT t.Id, t.ranker_id, CAST(coalesce((v.n * v.m + 100 * p.prior) / (v.n + 100), p.prior) AS DOUBLE) AS enc
FROM offers_test t CROSS JOIN p LEFT JOIN v ON t.legs0_segments0_marketingCarrier_code = v.value"""


def _duration_seconds_sql(c: str) -> str:
    """SQL text of the duration rule: H:M:S, minutes:seconds, plain hours; null -> -1; junk -> 0."""
    part = r"'^\s*[+-]?[0-9]+\s*$'"
    p = f"string_split({c}, ':')"
    return (f"CASE WHEN {c} IS NULL THEN -1 "
            f"WHEN len({p}) = 3 AND regexp_matches({p}[1], {part}) AND regexp_matches({p}[2], {part}) "
            f"AND regexp_matches({p}[3], {part}) "
            f"THEN CAST(trim({p}[1]) AS BIGINT) * 3600 + CAST(trim({p}[2]) AS BIGINT) * 60 + CAST(trim({p}[3]) AS BIGINT) "
            f"WHEN len({p}) = 2 AND regexp_matches({p}[1], {part}) AND regexp_matches({p}[2], {part}) "
            f"THEN CAST(trim({p}[1]) AS BIGINT) * 60 + CAST(trim({p}[2]) AS BIGINT) "
            f"WHEN {c} LIKE '%:%' THEN 0 "
            f"ELSE coalesce(TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE) * 3600) AS BIGINT), 0) END")


_LEG0_SECONDS = _duration_seconds_sql("legs0_duration")

FARE_RULE_COST_SQL = """
WITH c AS (
    SELECT Id, ranker_id, miniRules0_statusInfos AS s0, miniRules1_statusInfos AS s1,
           CASE WHEN miniRules0_statusInfos IS NULL THEN NULL WHEN miniRules0_statusInfos = 0 THEN 99999.0
                ELSE coalesce(miniRules0_monetaryAmount, 0) + totalPrice * coalesce(miniRules0_percentage, 0) / 100 END
               AS cancellation_cost,
           CASE WHEN miniRules1_statusInfos IS NULL THEN NULL WHEN miniRules1_statusInfos = 0 THEN 99999.0
                ELSE coalesce(miniRules1_monetaryAmount, 0) + totalPrice * coalesce(miniRules1_percentage, 0) / 100 END
               AS change_penalty
    FROM offers)
SELECT Id, ranker_id, CAST(cancellation_cost AS DOUBLE) AS cancellation_cost, CAST(change_penalty AS DOUBLE) AS change_penalty,
       CAST((CASE WHEN s0 = 0 THEN 1 ELSE 0 END) + (CASE WHEN s1 = 0 THEN 1 ELSE 0 END) AS INTEGER) AS rule_strictness,
       CAST(CASE WHEN cancellation_cost IS NULL THEN change_penalty WHEN change_penalty IS NULL THEN cancellation_cost
                 ELSE greatest(cancellation_cost, change_penalty) END AS DOUBLE) AS max_cancellation_loss
FROM c"""

SEARCH_CALENDAR_SQL = """
SELECT Id, ranker_id, CAST(hour(requestDate) AS INTEGER) AS hour, CAST(isodow(requestDate) - 1 AS INTEGER) AS day_of_week,
       CAST(day(requestDate) AS INTEGER) AS day_of_month, CAST(month(requestDate) AS INTEGER) AS month,
       CAST(quarter(requestDate) AS INTEGER) AS quarter,
       CAST(CASE WHEN isodow(requestDate) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN day(requestDate) >= 25 THEN 1 ELSE 0 END AS INTEGER) AS is_month_end,
       CAST(CASE WHEN day(requestDate) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_month_start
FROM offers"""

_BAGGAGE_KG = ", ".join(
    f"CASE WHEN legs{leg}_segments{k}_baggageAllowance_weightMeasurementType = 1 "
    f"THEN legs{leg}_segments{k}_baggageAllowance_quantity "
    f"WHEN legs{leg}_segments{k}_baggageAllowance_weightMeasurementType = 0 "
    f"THEN legs{leg}_segments{k}_baggageAllowance_quantity * 23 END"
    for leg in (0, 1) for k in range(4))

BAGGAGE_KILOGRAMS_SQL = f"""
WITH b AS (SELECT Id, ranker_id, list_filter([{_BAGGAGE_KG}], lambda x: x IS NOT NULL) AS kg,
                  legs0_segments0_baggageAllowance_quantity AS q FROM offers)
SELECT Id, ranker_id, CAST(list_min(kg) AS DOUBLE) AS min_baggage_kg, CAST(list_max(kg) AS DOUBLE) AS max_baggage_kg,
       CAST(CASE WHEN q >= 2 THEN 1 ELSE 0 END AS INTEGER) AS generous_baggage
FROM b"""

_CARRIER_CELLS = ", ".join(f"legs{leg}_segments{k}_marketingCarrier_code" for leg in (0, 1) for k in range(4))

ROW_CARRIER_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM offers),
u AS (SELECT rid, unnest([{_CARRIER_CELLS}]) AS code FROM r),
c AS (SELECT rid, code, count(*) AS n FROM u WHERE code IS NOT NULL GROUP BY 1, 2),
p AS (SELECT rid, code AS primary_carrier, cnt AS unique_carriers
      FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY n DESC, code) AS k,
                   count(*) OVER (PARTITION BY rid) AS cnt FROM c) WHERE k = 1)
SELECT r.Id, r.ranker_id, CAST(coalesce(p.unique_carriers, 0) AS INTEGER) AS unique_carriers, p.primary_carrier,
       CAST(CASE WHEN p.primary_carrier IS NOT NULL AND r.frequentFlyer IS NOT NULL
                  AND list_contains(string_split(r.frequentFlyer, '/'), p.primary_carrier) THEN 1 ELSE 0 END AS INTEGER)
           AS loyalty_match,
       CAST(CASE WHEN r.legs0_segments0_marketingCarrier_code IS NOT NULL
                  AND r.legs0_segments0_marketingCarrier_code = r.legs1_segments0_marketingCarrier_code THEN 1 ELSE 0 END
            AS INTEGER) AS same_carrier_roundtrip
FROM r LEFT JOIN p ON r.rid = p.rid"""

PRICE_AVERAGE_RANK_SQL = f"""
WITH d AS (SELECT Id, ranker_id, totalPrice AS p, {_LEG0_SECONDS} AS dur FROM offers),
r AS (
    SELECT Id, ranker_id, p,
           CASE WHEN p IS NOT NULL THEN rank() OVER (PARTITION BY ranker_id ORDER BY p)
                + (count(*) OVER (PARTITION BY ranker_id, p) - 1) / 2.0 END AS ar,
           count(p) OVER (PARTITION BY ranker_id) AS n,
           rank() OVER (PARTITION BY ranker_id ORDER BY dur) + (count(*) OVER (PARTITION BY ranker_id, dur) - 1) / 2.0
               AS dr
    FROM d)
SELECT Id, ranker_id, CAST(trunc(ar) AS INTEGER) AS price_rank, CAST(ar / n AS DOUBLE) AS price_pct_rank,
       CAST(CASE WHEN ar IS NULL THEN NULL WHEN trunc(ar) = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_cheapest,
       CAST(trunc(dr) AS INTEGER) AS duration_rank
FROM r"""

SESSION_PRICE_DURATION_CORR_SQL = f"""
WITH d AS (SELECT ranker_id, totalPrice AS p, {_LEG0_SECONDS} AS dur FROM offers),
v AS (SELECT * FROM d WHERE p IS NOT NULL AND dur >= 0),
g AS (SELECT ranker_id, count(*) AS n, covar_pop(p, dur) AS cv, stddev_pop(p) AS sp, stddev_pop(dur) AS sd
      FROM v GROUP BY 1)
SELECT s.ranker_id,
       CAST(CASE WHEN g.n IS NULL OR g.n <= 2 OR g.sp = 0 OR g.sd = 0 THEN 0.0 ELSE g.cv / (g.sp * g.sd) END AS DOUBLE)
           AS price_duration_corr
FROM (SELECT DISTINCT ranker_id FROM offers) s LEFT JOIN g ON s.ranker_id = g.ranker_id"""

SESSION_ZSCORE_SQL = f"""
WITH d AS (SELECT Id, ranker_id, totalPrice AS p, CASE WHEN ({_LEG0_SECONDS}) <> -1 THEN ({_LEG0_SECONDS}) END AS dur,
                  legs0_segments0_seatsAvailable AS s FROM offers),
w AS (SELECT *, avg(p) OVER x AS pm, stddev_samp(p) OVER x AS ps, avg(dur) OVER x AS dm, stddev_samp(dur) OVER x AS ds,
             avg(s) OVER x AS sm, stddev_samp(s) OVER x AS ss FROM d WINDOW x AS (PARTITION BY ranker_id))
SELECT Id, ranker_id, pm AS price_session_mean, ps AS price_session_std, (p - pm) / (ps + 1e-6) AS price_zscore,
       CAST(dm AS DOUBLE) AS duration_session_mean, ds AS duration_session_std, (dur - dm) / (ds + 1e-6) AS duration_zscore,
       sm AS seats_session_mean, ss AS seats_session_std, (s - sm) / (ss + 1e-6) AS seats_zscore
FROM w"""

CHOICE_COMPLEXITY_SQL = f"""
WITH d AS (SELECT ranker_id, totalPrice AS p,
                  CASE WHEN ({_LEG0_SECONDS}) <> -1 THEN ({_LEG0_SECONDS}) END AS dur FROM offers),
g AS (SELECT ranker_id, count(*) AS n, stddev_samp(p) AS price_std, max(p) AS price_max, min(p) AS price_min,
             stddev_samp(dur) AS duration_std, avg(dur) AS duration_mean FROM d GROUP BY 1)
SELECT ranker_id, CAST(n AS BIGINT) AS n_options, price_std, price_max, price_min, duration_std,
       CAST(duration_mean AS DOUBLE) AS duration_mean,
       CAST(CASE WHEN n >= 20 THEN 3 WHEN n >= 10 THEN 2 WHEN n >= 5 THEN 1 ELSE 0 END AS INTEGER) AS choice_overload_score,
       1 / (price_std + 1) AS choice_concentration
FROM g"""

PRICE_DURATION_ANOMALY_SQL = f"""
WITH d AS (SELECT Id, ranker_id, CAST(totalPrice AS DOUBLE) AS p,
                  CAST(CASE WHEN ({_LEG0_SECONDS}) <> -1 THEN ({_LEG0_SECONDS}) END AS DOUBLE) AS dur FROM offers),
s AS (SELECT quantile_cont(p, 0.1) AS p10, quantile_cont(p, 0.5) AS pm, quantile_cont(p, 0.9) AS p90,
             quantile_cont(dur, 0.1) AS d10, quantile_cont(dur, 0.9) AS d90, avg(dur) AS dm, stddev_samp(dur) AS ds FROM d)
SELECT Id, ranker_id,
       CAST(CASE WHEN p > p90 OR p < p10 THEN 1 ELSE 0 END AS INTEGER) AS price_outlier,
       least(greatest((p - pm) / (p90 - p10), 0.0), 5.0) AS price_outlier_score,
       CAST(CASE WHEN abs(dur - dm) > 2 * ds THEN 1 ELSE 0 END AS INTEGER) AS duration_outlier,
       CAST(CASE WHEN (p > p90 AND dur < d10) OR (p < p10 AND dur > d90) THEN 1 ELSE 0 END AS INTEGER)
           AS price_duration_anomaly
FROM d, s"""


def fitted_option_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test options described with price, carrier and airport statistics fitted on training options."""
    from skyrank.operators.fitted_features import fit_global_stats, fitted_features

    stats = fit_global_stats(tables.offers(spark, data_dir))
    return fitted_features(tables.offers_test(spark, data_dir), stats)

SESSION_AND_TABLE_COMPETITIVENESS_SQL = f"""
WITH d AS (SELECT Id, ranker_id, totalPrice AS p, {_LEG0_SECONDS} AS dur FROM offers),
r AS (
    SELECT Id, ranker_id,
           CASE WHEN p IS NOT NULL THEN (rank() OVER (PARTITION BY ranker_id ORDER BY p)
                + (count(*) OVER (PARTITION BY ranker_id, p) - 1) / 2.0) / count(p) OVER (PARTITION BY ranker_id) END AS pp,
           (rank() OVER (PARTITION BY ranker_id ORDER BY dur)
                + (count(*) OVER (PARTITION BY ranker_id, dur) - 1) / 2.0) / count(dur) OVER (PARTITION BY ranker_id) AS tp
    FROM d),
e AS (SELECT list_sort(list_distinct(quantile_cont(pp, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS edges FROM r),
f AS (SELECT Id, ranker_id, pp, tp, edges,
             CASE WHEN pp IS NOT NULL THEN CASE WHEN pp <= 0.25 THEN 1 ELSE 0 END END AS pa,
             CASE WHEN tp IS NOT NULL THEN CASE WHEN tp <= 0.3 THEN 1 ELSE 0 END END AS ta FROM r, e)
SELECT Id, ranker_id,
       CAST(CASE WHEN pp IS NOT NULL THEN len(list_filter(edges[2:len(edges) - 1], lambda x: x < pp)) END AS INTEGER)
           AS price_quartile,
       CAST(pa AS INTEGER) AS price_competitive_advantage, CAST(ta AS INTEGER) AS time_competitive_advantage,
       CAST(pa + ta AS INTEGER) AS overall_competitiveness
FROM f"""

BOOKINGS_BEFORE_EACH_SEARCH_SQL = """
WITH o AS (SELECT DISTINCT ON (ranker_id, Id) * FROM offers),
s AS (SELECT ranker_id, first(profileId ORDER BY Id) AS p, first(requestDate ORDER BY Id) AS t FROM o GROUP BY 1),
c AS (SELECT s.p, s.t, o.totalPrice AS price, o.legs0_segments0_marketingCarrier_code AS carrier
      FROM o JOIN s USING (ranker_id) WHERE o.selected = 1),
n AS (SELECT s.ranker_id, count(b.ranker_id) AS past FROM s LEFT JOIN s b ON b.p = s.p AND b.t < s.t GROUP BY 1),
h AS (SELECT s.ranker_id, count(c.p) AS choices, avg(c.price) AS price, max(c.t) AS latest
      FROM s LEFT JOIN c ON c.p = s.p AND c.t < s.t GROUP BY 1),
k AS (SELECT s.ranker_id, c.carrier, row_number() OVER (PARTITION BY s.ranker_id ORDER BY count(*) DESC, c.carrier) AS place
      FROM s JOIN c ON c.p = s.p AND c.t < s.t WHERE c.carrier IS NOT NULL GROUP BY 1, 2)
SELECT s.ranker_id, s.p AS profileId, n.past AS past_sessions, h.choices AS past_choices, h.price AS mean_price,
       k.carrier AS usual_carrier,
       CAST(floor((epoch_us(s.t) - epoch_us(h.latest)) / 86400000000.0) AS INTEGER) AS days_since_choice
FROM s JOIN n USING (ranker_id) JOIN h USING (ranker_id) LEFT JOIN k ON k.ranker_id = s.ranker_id AND k.place = 1"""

_FLIGHTS = range(4)


def _km_sql(a: str, b: str) -> str:
    return (f"2 * 6371 * asin(sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
            f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))")


FIRST_LEG_DETOUR_SQL = f"""
WITH f AS (
    SELECT row_number() OVER () AS r, Id, ranker_id, unnest([{", ".join(
        f"{{'k': {k}, 'd': legs0_segments{k}_departureFrom_airport_iata, 'a': legs0_segments{k}_arrivalTo_airport_iata}}"
        for k in _FLIGHTS)}], recursive := true) FROM offers),
g AS (SELECT * FROM f WHERE d IS NOT NULL OR a IS NOT NULL),
e AS (SELECT r, count(*) AS flights, min_by({{'x': d}}, k).x AS d, max_by({{'x': a}}, k).x AS a,
             CASE WHEN count({_km_sql("p", "q")}) = count(*) THEN sum({_km_sql("p", "q")}) END AS flown
      FROM g LEFT JOIN airports p ON p.iata = g.d LEFT JOIN airports q ON q.iata = g.a GROUP BY r),
w AS (SELECT e.*, {_km_sql("p", "q")} AS direct FROM e LEFT JOIN airports p ON p.iata = e.d LEFT JOIN airports q ON q.iata = e.a)
SELECT f.Id, f.ranker_id, CAST(coalesce(w.flights, 0) AS INTEGER) AS flights, w.flown AS flown_km, w.direct AS direct_km,
       CASE WHEN w.d <> w.a THEN w.flown / w.direct END AS detour
FROM f LEFT JOIN w USING (r) WHERE f.k = 0"""
