"""Prices per route and day, kept current while search results stream in.

Every batch is stored in a folder of its own, sorted by day so that readers skip
other days.  Then only the routes and
days that it touches are worked out anew, from all rows stored for them, and
take their places in a new version of the market table.  Rows may therefore
arrive in any order, however late, and more than once.  A batch counts once its
market table is complete, so a stream that stops goes on without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyrank.sources import storage

PLACE = ["searchRoute", "day"]


def route_days(options: DataFrame) -> DataFrame:
    """Options, sessions, lowest and mean price of every route and day; each Id counts once."""
    return options.dropDuplicates(["Id"]).groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("options"), F.count_distinct("ranker_id").alias("sessions"), F.min("totalPrice").alias("min_price"),
        F.avg("totalPrice").alias("mean_price"))


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """The complete outputs of all batches, in their order."""
    found = [storage.committed_version(spark, f"{folder}/{batch}") for batch in sorted(storage.list_dirs(spark, folder))]
    return [path for path in found if path]


def add_batch(batch: DataFrame, number: int, store: str) -> None:
    """Update the market in ``store`` with a batch; one that is already in it changes nothing."""
    spark = batch.sparkSession
    arrived, market = (f"{store}/{kind}/{number:012d}" for kind in ("arrived", "market"))
    if storage.committed_version(spark, market):
        return
    if not storage.committed_version(spark, arrived):
        rows = batch.select("Id", "ranker_id", "searchRoute", F.to_date("requestDate").alias("day"), "totalPrice")
        rows.sortWithinPartitions("day").write.parquet(storage.next_version(spark, arrived))
    new = spark.read.parquet(storage.committed_version(spark, arrived))
    touched = storage.checkpoint(new.select(*PLACE).distinct())
    days = [r.day for r in touched.select("day").distinct().collect()]  # the days of one batch
    stored = spark.read.parquet(*_finished(spark, f"{store}/arrived")).where(F.col("day").isin(days))
    current = route_days(stored.join(touched, PLACE, "left_semi"))
    before = _finished(spark, f"{store}/market")
    if before:
        current = current.unionByName(spark.read.parquet(before[-1]).join(touched, PLACE, "left_anti"))
    current.write.parquet(storage.next_version(spark, market))


def follow_market(spark: SparkSession, source: str, store: str, schema: StructType | str, max_files_per_trigger: int = 100,
                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start to update the market in ``store`` with the option files that arrive in ``source``.

    With ``available_now``, the files present are taken in and the query ends.  A restart goes on where the last one ended.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = stream.writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, store)).option("checkpointLocation", f"{store}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def market_prices(spark: SparkSession, store: str) -> DataFrame:
    """The market as of the last batch, with ``price_change`` against the route's latest earlier day that has options."""
    days = _finished(spark, f"{store}/market")
    if not days:
        raise FileNotFoundError(f"no batch has arrived in {store}")
    earlier = F.lag("mean_price").over(Window.partitionBy("searchRoute").orderBy("day"))
    return spark.read.parquet(days[-1]).select(*PLACE, "options", "sessions", "min_price", "mean_price",
                                               (F.try_divide("mean_price", earlier) - 1).alias("price_change"))
