"""Readers of the tables a data folder holds.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  The
readers only declare the scan; column pruning and filter pushdown are left to
Catalyst, so a job that touches two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OFFERS = "offers"
OFFERS_TEST = "offers_test"
OFFER_SCORES = "offer_scores"
AIRPORTS = "airports"
MODEL_RUNS = "model_runs"

KEY = "ranker_id"
ID = "Id"
TARGET = "selected"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw training options: one row per option shown in a search session."""
    return read_table(spark, data_dir, OFFERS)


def offers_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw options to rank (no ``selected`` column)."""
    return read_table(spark, data_dir, OFFERS_TEST)


def offer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of test options, one row per option, model and fold."""
    return read_table(spark, data_dir, OFFER_SCORES)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIRPORTS)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_RUNS)


def labelled(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Training and test options keyed by their data type name."""
    return {"train": offers(spark, data_dir), "test": offers_test(spark, data_dir)}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A headed CSV file or folder (such as a submission or a quarantine file).

    With a ``schema`` (DDL text) the types are declared and no inference pass
    is made; without one every column is read as text.
    """
    reader = spark.read.option("header", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


# rows that one task sorts when options are compared within sessions, and when whole wide rows are sorted
ROWS_PER_TASK = 200_000
WIDE_ROWS_PER_TASK = 60_000


def by_session(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK, rows: int | None = None) -> DataFrame:
    """Place the rows of a session (or of other ``keys``) in one task, with about ``rows_per_task`` rows in each at most.

    Spark merges shuffle partitions by their compressed size.  Options compress
    so well that a merged partition can take many times the memory of a task
    once it is sorted.  A given number of partitions is never merged.  ``rows``
    saves counting a table that is costly to compute.
    """
    rows = df.count() if rows is None else rows
    at_once = min(df.sparkSession.sparkContext.defaultParallelism, -(-rows // 10_000))
    return df.repartition(max(1, at_once, -(-rows // rows_per_task)), *(keys or [KEY]))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the session can run at once.

    Row-level work (parsing, hashing) runs in as many tasks as the scan has
    splits; a small table stored as one file would otherwise keep one core
    busy.  A large input already has enough splits and is returned as it is,
    so no shuffle is added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
