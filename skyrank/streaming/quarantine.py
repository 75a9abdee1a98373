"""Quarantine of flight times for option files as they arrive, with Structured Streaming.

Raw option files land in a folder over time.  This job reads every new file
once and splits its rows: rows whose arrival is not after departure on leg 0
or leg 1 (both times parse) go to a quarantine CSV with a header, every other
row goes on to a clean Parquet folder, columns unchanged.  The rule is per
row, so a micro-batch needs nothing from other batches.

Each output is its own streaming query with a file sink.  The sink records
the files of every committed batch in its metadata log, and the file source
records which input files each batch read in the query's checkpoint, so a
query stopped at any point (or a lost executor) resumes without losing or
repeating rows, and nothing is ever deleted.  Readers should read the output
folders with Spark, which follows the metadata log.

``available_now=True`` processes the files present at start and stops (a
scheduled incremental run); otherwise the queries keep watching the folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyrank.operators.profile import bad_flight_times
from skyrank.sources import storage


def flagged_stream(spark: SparkSession, source_dir: str, schema: StructType | str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The arriving options with a ``quarantined`` flag."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    return stream.withColumn("quarantined", bad_flight_times(stream))


def quarantine_stream(spark: SparkSession, source_dir: str, out_dir: str, schema: StructType | str,
                      checkpoint_root: str | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      interval: str = "1 minute") -> tuple[StreamingQuery, StreamingQuery]:
    """Start the quarantine (CSV) and clean (Parquet) queries; returns both.

    Checkpoints default to a folder under the shared work folder named after
    the source folder, so a restart with the same arguments resumes.
    """
    tag = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:12]
    root = checkpoint_root or storage.work_dir(spark, "streams", "quarantine", tag)
    flagged = flagged_stream(spark, source_dir, schema, max_files_per_trigger)
    bad = flagged.where("quarantined").drop("quarantined")
    good = flagged.where("not quarantined").drop("quarantined")

    def start(df: DataFrame, fmt: str, name: str) -> StreamingQuery:
        writer = df.writeStream.format(fmt).outputMode("append") \
            .option("path", f"{out_dir.rstrip('/')}/{name}") \
            .option("checkpointLocation", f"{root}/{name}")
        if fmt == "csv":
            writer = writer.option("header", True)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    return start(bad, "csv", "quarantine"), start(good, "parquet", "clean")


def run_until_done(queries: tuple[StreamingQuery, ...], timeout_seconds: int | None = None) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination(timeout_seconds)
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
