"""Profiling and validation jobs over the raw option tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators import increments
from skyrank.operators import profile as pf
from skyrank.plans.segmentation import folder_tag
from skyrank.sources import storage, tables

CARRIER0 = "legs0_segments0_marketingCarrier_code"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.quality_report(tables.offers(spark, data_dir), "offers")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.null_profile(tables.offers(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.numeric_profile(tables.offers(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.duplicate_rows(tables.offers(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str, column: str = CARRIER0) -> DataFrame:
    return pf.top_values(tables.offers(spark, data_dir), column)


def value_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.value_samples(tables.offers(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.outlier_report(tables.offers(spark, data_dir))


def check_single_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.check_single_selection(tables.offers(spark, data_dir))


def consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.consistency_rules(tables.offers(spark, data_dir))


def quarantine_flight_times(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag rows whose arrival is not after departure; write them to a quarantine CSV and the rest onward.

    Returns the key and time columns of every row with the ``quarantined`` flag.
    """
    raw = tables.offers(spark, data_dir)
    flagged = pf.quarantine_flight_times(raw)
    out = out_dir or storage.new_run_dir(spark, "quarantine")
    flagged.where("quarantined").drop("quarantined").write.option("header", True).csv(f"{out}/quarantine")
    flagged.where("not quarantined").drop("quarantined").write.parquet(f"{out}/clean")
    return flagged.select("Id", "ranker_id", "legs0_departureAt", "legs0_arrivalAt", "legs1_departureAt",
                          "legs1_arrivalAt", "quarantined")


def fd_check(spark: SparkSession, data_dir: str, a: str = "profileId", b: str = "companyID") -> DataFrame:
    return pf.fd_check(tables.offers(spark, data_dir), a, b)


def schema_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.schema_advice(tables.offers(spark, data_dir))


def session_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.session_size_stats(tables.offers(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.user_segments(tables.offers(spark, data_dir))


def company_tariff_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.company_tariff_pivot(tables.offers(spark, data_dir))


def selection_rate(spark: SparkSession, data_dir: str, column: str = CARRIER0) -> DataFrame:
    return pf.selection_rate(tables.offers(spark, data_dir), column)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_distinct_values(tables.offers(spark, data_dir))


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_deciles(tables.offers(spark, data_dir), "totalPrice")


# ---------------------------------------------------------------- SQL restatements
# Independent statements of what the jobs above return, in portable SQL over
# the tables registered under their own names; the tests run them on DuckDB.

SESSIONS_WITHOUT_ONE_CHOICE_SQL = """
WITH d AS (SELECT DISTINCT Id, ranker_id, selected FROM offers)
SELECT ranker_id, CAST(sum(CASE WHEN selected = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_selected,
       CAST(count(DISTINCT Id) AS BIGINT) AS n_options
FROM d GROUP BY ranker_id HAVING sum(CASE WHEN selected = 1 THEN 1 ELSE 0 END) <> 1"""

SESSION_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT ranker_id, count(*) AS n FROM offers GROUP BY ranker_id)
SELECT CAST(count(*) AS BIGINT) AS n_sessions, avg(n) AS mean, quantile_cont(n, 0.5) AS median,
       CAST(min(n) AS BIGINT) AS min, CAST(max(n) AS BIGINT) AS max, stddev_samp(n) AS std,
       quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.75) AS p75, quantile_cont(n, 0.9) AS p90,
       quantile_cont(n, 0.95) AS p95, quantile_cont(n, 0.99) AS p99,
       CAST(sum(CASE WHEN n > 10 THEN 1 ELSE 0 END) AS BIGINT) AS sessions_over_10
FROM s"""

CHOICE_RATE_BY_FIRST_CARRIER_SQL = """
WITH g AS (
    SELECT legs0_segments0_marketingCarrier_code AS value, count(*) AS options,
           sum(CASE WHEN selected = 1 THEN 1 ELSE 0 END) AS chosen
    FROM offers WHERE legs0_segments0_marketingCarrier_code IS NOT NULL GROUP BY 1)
SELECT value, CAST(options AS BIGINT) AS options, CAST(chosen AS BIGINT) AS chosen, chosen * 1.0 / options AS rate,
       CAST(row_number() OVER (ORDER BY chosen * 1.0 / options DESC, value) AS INTEGER) AS rank
FROM g"""

ROWS_BY_COMPANY_AND_TARIFF_SQL = """
SELECT companyID, coalesce(CAST(corporateTariffCode AS VARCHAR), 'none') AS tariff, CAST(count(*) AS BIGINT) AS rows
FROM offers GROUP BY 1, 2"""

TRAVELLERS_WITH_SEVERAL_COMPANIES_SQL = """
SELECT CAST(profileId AS VARCHAR) AS key_value, CAST(count(DISTINCT companyID) AS BIGINT) AS partners
FROM offers WHERE profileId IS NOT NULL AND companyID IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT companyID) > 1"""

TOP_FIRST_CARRIERS_SQL = """
WITH g AS (
    SELECT legs0_segments0_marketingCarrier_code AS value, count(*) AS rows FROM offers
    WHERE legs0_segments0_marketingCarrier_code IS NOT NULL GROUP BY 1)
SELECT value, CAST(rows AS BIGINT) AS rows, CAST(rank AS INTEGER) AS rank, CAST(d AS BIGINT) AS distinct
FROM (SELECT value, rows, row_number() OVER (ORDER BY rows DESC, value) AS rank, count(*) OVER () AS d FROM g)
WHERE rank <= 20"""

TRAVELLER_ATTRIBUTE_SHARES_SQL = """
WITH t AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profileId ORDER BY Id) AS r FROM offers) WHERE r = 1),
a AS (
    SELECT 'isVip' AS attribute, CAST(isVip AS VARCHAR) AS value FROM t
    UNION ALL SELECT 'bySelf', CAST(bySelf AS VARCHAR) FROM t
    UNION ALL SELECT 'isAccess3D', CAST(isAccess3D AS VARCHAR) FROM t
    UNION ALL SELECT 'sex', CAST(sex AS VARCHAR) FROM t
    UNION ALL SELECT 'nationality', CAST(nationality AS VARCHAR) FROM t
    UNION ALL SELECT 'has_frequent_flyer', CAST(frequentFlyer IS NOT NULL AS VARCHAR) FROM t
    UNION ALL SELECT 'has_corporate_tariff', CAST(corporateTariffCode IS NOT NULL AS VARCHAR) FROM t)
SELECT attribute, coalesce(value, 'null') AS value, CAST(count(*) AS BIGINT) AS travellers,
       count(*) * 1.0 / (SELECT count(DISTINCT profileId) FROM offers) AS share
FROM a GROUP BY 1, 2"""

FULL_ROW_COPIES_SQL = """
SELECT Id, ranker_id, copies FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM offers GROUP BY ALL)
WHERE copies > 1"""

_CABINS = [f"legs{leg}_segments{k}_cabinClass" for leg in (0, 1) for k in range(4)]


def _leg_rules_sql(leg: int) -> str:
    dep, arr = f"TRY_CAST(legs{leg}_departureAt AS TIMESTAMP)", f"TRY_CAST(legs{leg}_arrivalAt AS TIMESTAMP)"
    both = f"({dep} IS NOT NULL AND {arr} IS NOT NULL)"
    given = f"(legs{leg}_departureAt IS NOT NULL OR legs{leg}_arrivalAt IS NOT NULL)"
    bad = (f"((legs{leg}_departureAt IS NOT NULL AND {dep} IS NULL) "
           f"OR (legs{leg}_arrivalAt IS NOT NULL AND {arr} IS NULL))")
    return (f"SELECT 'leg{leg}_arrival_after_departure' AS rule, count_if({both}) AS checked, "
            f"count_if({both} AND {arr} <= {dep}) AS violations FROM offers "
            f"UNION ALL SELECT 'leg{leg}_bad_time', count_if({given}), count_if({bad}) FROM offers")


RULE_VIOLATIONS_SQL = f"""
WITH r AS (
    SELECT 'price_ge_taxes' AS rule, count_if(totalPrice IS NOT NULL AND taxes IS NOT NULL) AS checked,
           count_if(taxes > totalPrice) AS violations FROM offers
    UNION ALL {_leg_rules_sql(0)}
    UNION ALL {_leg_rules_sql(1)}
    UNION ALL SELECT 'cabin_class_valid', count_if({" OR ".join(f"{c} IS NOT NULL" for c in _CABINS)}),
                     count_if({" OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (1, 2, 4))" for c in _CABINS)})
              FROM offers)
SELECT rule, CAST(checked AS BIGINT) AS checked, CAST(violations AS BIGINT) AS violations,
       CASE WHEN checked = 0 THEN 0.0 ELSE violations * 1.0 / checked END AS share
FROM r"""

QUARANTINE_FLAGS_SQL = """
SELECT Id, ranker_id, legs0_departureAt, legs0_arrivalAt, legs1_departureAt, legs1_arrivalAt,
       coalesce(TRY_CAST(legs0_arrivalAt AS TIMESTAMP) <= TRY_CAST(legs0_departureAt AS TIMESTAMP), false)
       OR coalesce(TRY_CAST(legs1_arrivalAt AS TIMESTAMP) <= TRY_CAST(legs1_departureAt AS TIMESTAMP), false)
           AS quarantined
FROM offers"""


def updatable_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price deciles as known at the end of every month, from one saved summary per month."""
    inputs = storage.input_tag(spark, [tables.table_path(data_dir, tables.OFFERS)])
    store = storage.work_dir(spark, "price_summaries", folder_tag(data_dir), inputs)
    months = F.date_format("requestDate", "yyyy-MM")
    return increments.update_price_deciles(tables.offers(spark, data_dir), months, "totalPrice", store)
