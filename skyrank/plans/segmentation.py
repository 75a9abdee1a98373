"""Segmentation jobs: classify sessions, write the segmented layout, and check it.

The segmented layout is one Parquet dataset partitioned by ``data_type``,
``segment_level`` and ``group_category`` (an empty segment is simply an
absent partition).  The rows of a session arrive in one task, so they sit in
one file, sorted by ``Id``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators import profile as pf
from skyrank.operators import segment as sg
from skyrank.sources import storage, tables

PARTITIONS = list(sg.PARTITIONS)


def folder_tag(data_dir: str) -> str:
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]


def classify(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Raw tables by data type and the session classes of both."""
    raw = tables.labelled(spark, data_dir)
    classes = None
    for data_type, df in raw.items():
        c = sg.classify_sessions(df, data_type)
        classes = c if classes is None else classes.unionByName(c)
    return raw, classes


def write_segments(spark: SparkSession, data_dir: str, force: bool = False) -> str:
    """Write (or reuse) the segmented layout of a data folder; returns its path.

    Outputs are kept apart for every state of the input files.  The counts
    beside them must show that no row and no session was lost.
    """
    files = [tables.table_path(data_dir, name) for name in (tables.OFFERS, tables.OFFERS_TEST)]
    stage = storage.work_dir(spark, "segments", folder_tag(data_dir), storage.input_tag(spark, files))
    raw = tables.labelled(spark, data_dir)
    path = None if force else storage.committed_version(spark, stage)
    if path is None:
        path = storage.next_version(spark, stage)
        train, test = (sg.with_segments(df, data_type) for data_type, df in raw.items())
        train.unionByName(test, allowMissingColumns=True).sortWithinPartitions(*PARTITIONS, "Id") \
            .write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(path)
    if not storage.exists(spark, f"{path}_verification/{storage.SUCCESS}"):  # also after a stop before it was written
        counts = sg.verification(raw, spark.read.parquet(path))
        counts.coalesce(1).write.mode("overwrite").json(f"{path}_verification")
    lost = spark.read.json(f"{path}_verification").where("scope = 'integrity' AND value = 0").collect()
    if lost:
        raise RuntimeError(f"segmentation changed the options: {lost}")
    return path


def segment_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sessions before, after and in every segment, as written beside the segmented options."""
    return spark.read.json(f"{write_segments(spark, data_dir)}_verification").select("data_type", "scope", "metric", "value")


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the segmented layout and returns the class of every session in it."""
    written = spark.read.parquet(write_segments(spark, data_dir))
    return written.groupBy("data_type", "ranker_id", "segment_level", "group_category").agg(F.count(F.lit(1)).alias("n_options"))


def segmentation_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_segments(spark, data_dir)
    return sg.integrity(tables.labelled(spark, data_dir), spark.read.parquet(path))


def segment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    _, classes = classify(spark, data_dir)
    return sg.histogram(classes)


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_segments(spark, data_dir)
    written = spark.read.parquet(path).where(F.col("data_type") == "train")
    return sg.overlap(tables.offers(spark, data_dir), written)


def unsegmented_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, classes = classify(spark, data_dir)
    out = None
    for data_type, df in raw.items():
        part = sg.unsegmented(df, classes, data_type)
        out = part if out is None else out.unionByName(part)
    return out.orderBy("data_type", "ranker_id")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.offers(spark, data_dir)
    rows = sg.with_segments(raw, "train").drop("data_type")
    return pf.constant_columns(rows, ("segment_level", "group_category"))


# ---------------------------------------------------------------- SQL restatements
# Independent statements of what the jobs above return, in portable SQL over
# the tables registered under their own names; the tests run them on DuckDB.

_TEXT_FIELDS = ("aircraft_code", "arrivalTo_airport_city_iata", "arrivalTo_airport_iata",
                "departureFrom_airport_iata", "flightNumber", "marketingCarrier_code", "operatingCarrier_code",
                "duration")
_NUMBER_FIELDS = ("baggageAllowance_quantity", "baggageAllowance_weightMeasurementType", "cabinClass",
                  "seatsAvailable")


def _slot_valid_sql(k: int) -> str:
    cells = [f"(legs{leg}_segments{k}_{f} IS NOT NULL AND legs{leg}_segments{k}_{f} <> '-1')"
             for leg in (0, 1) for f in _TEXT_FIELDS]
    cells += [f"(legs{leg}_segments{k}_{f} IS NOT NULL AND legs{leg}_segments{k}_{f} <> -1)"
              for leg in (0, 1) for f in _NUMBER_FIELDS]
    return " OR ".join(cells)


_ROW_LEVEL_SQL = "CASE " + " ".join(f"WHEN {_slot_valid_sql(k)} THEN {k}" for k in (3, 2, 1, 0)) + " ELSE -1 END"


def _sessions_sql(table: str, data_type: str) -> str:
    return (f"SELECT '{data_type}' AS data_type, ranker_id, max({_ROW_LEVEL_SQL}) AS segment_level, "
            f"count(*) AS n_options FROM {table} GROUP BY ranker_id")


SESSION_CLASSES_SQL = f"""
WITH s AS ({_sessions_sql("offers", "train")} UNION ALL {_sessions_sql("offers_test", "test")}),
q AS (SELECT data_type, quantile_cont(n_options, 0.25) AS q25, quantile_cont(n_options, 0.75) AS q75
      FROM s GROUP BY 1)
SELECT s.data_type, s.ranker_id, CAST(s.segment_level AS INTEGER) AS segment_level,
       CASE WHEN s.n_options <= q.q25 THEN 'small' WHEN s.n_options <= q.q75 THEN 'medium' ELSE 'big' END
           AS group_category,
       CAST(s.n_options AS BIGINT) AS n_options
FROM s JOIN q ON s.data_type = q.data_type"""

SEGMENT_SPREAD_SQL = f"""
WITH c AS ({SESSION_CLASSES_SQL}),
g AS (SELECT data_type, segment_level, group_category, count(*) AS sessions, sum(n_options) AS rows FROM c GROUP BY 1, 2, 3)
SELECT data_type, segment_level, group_category, CAST(sessions AS BIGINT) AS sessions, CAST(rows AS BIGINT) AS rows,
       sessions * 1.0 / sum(sessions) OVER (PARTITION BY data_type) AS share_sessions, rows * 1.0 / sessions AS avg_options
FROM g"""

UNSEGMENTED_SESSIONS_SQL = f"""
SELECT data_type, ranker_id, n_options, CAST(0 AS BIGINT) AS nonnull_cells
FROM ({SESSION_CLASSES_SQL}) WHERE segment_level = -1"""
