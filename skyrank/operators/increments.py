"""Results that grow with the data: new deliveries update what is stored, and old rows are not read again.

``store`` is a folder that belongs to one growing table.  A delivery or month
counts as finished once its output there is complete, so a stopped run goes on
with the first unfinished one, and a finished one is never done twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.operators import segment as sg
from skyrank.sources import storage

KEY = "ranker_id"
# items per level of a price summary; ranks are then off by about 0.2 % of the rows at most
SUMMARY_SIZE = 2000


# ------------------------------------------------------------------ session classes

def merge_delivery(known: DataFrame | None, rows: DataFrame, key: str = KEY) -> DataFrame:
    """The class of every session after new rows, from the classes before and the new rows alone.

    ``known`` has the columns of the result.  Those are ``key``, ``segment_level``, ``n_options``, ``group_category``; ``gained``
    (rows in this delivery), ``seen`` (before it) and ``moved`` (seen, with another level or category now).
    A session that gains no row can still move, as the quartiles of session sizes shift.
    """
    new = rows.groupBy(key).agg(F.max(sg.row_level(rows)).cast("int").alias("_level"), F.count(F.lit(1)).alias("_gained"))
    if known is None:
        known = new.select(key, F.lit(None).cast("int").alias("segment_level"), F.lit(None).cast("long").alias("n_options"),
                           F.lit(None).cast("string").alias("group_category")).limit(0)
    before = known.select(key, F.col("segment_level").alias("_old_level"), F.col("n_options").alias("_old_n"),
                          F.col("group_category").alias("_old_category"))
    both = storage.checkpoint(before.join(new, key, "full").select(
        key, "_old_level", "_old_category", F.greatest("_old_level", "_level").alias("segment_level"),
        (F.coalesce("_old_n", F.lit(0)) + F.coalesce("_gained", F.lit(0))).alias("n_options"), F.coalesce("_gained", F.lit(0)).alias("gained")))
    quartiles = both.agg(F.percentile("n_options", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))  # one row
    now = both.crossJoin(F.broadcast(quartiles)).withColumn(
        "group_category", sg.size_class(F.col("n_options"), F.col("_q")[0], F.col("_q")[1]))
    seen = F.col("_old_category").isNotNull()
    changed = (F.col("_old_level") != F.col("segment_level")) | (F.col("_old_category") != F.col("group_category"))
    return now.select(key, "segment_level", "n_options", "group_category", "gained", seen.alias("seen"), (seen & changed).alias("moved"))


def finished(spark, store: str) -> list[str]:
    """Names of the finished outputs in a store, in order."""
    return sorted(name for name in storage.list_dirs(spark, store) if storage.committed_version(spark, f"{store}/{name}"))


def process_deliveries(rows: DataFrame, delivery: Column, store: str) -> DataFrame:
    """Update the session classes in ``store`` with every delivery not yet finished, in order of name; report all.

    ``delivery`` tells to which delivery a row belongs; rows without one are not delivered yet.  Returns per delivery its
    ``rows``, ``new_sessions``, ``reopened_sessions`` (known before), ``moved_sessions``, and how many sessions are ``small``,
    ``medium`` and ``big`` after it.  An empty table has no delivery.
    """
    spark = rows.sparkSession
    named = rows.withColumn("_delivery", delivery)
    names = sorted(r[0] for r in named.select("_delivery").distinct().where("_delivery IS NOT NULL").collect())  # one row per delivery
    known = None
    reports = []
    for name in names:
        path = storage.committed_version(spark, f"{store}/{name}")
        if path is None:
            path = storage.next_version(spark, f"{store}/{name}")
            merge_delivery(known, named.where(F.col("_delivery") == name)).write.mode("errorifexists").parquet(path)
        known = spark.read.parquet(path)
        gained = F.col("gained") > 0
        reports.append(known.agg(
            F.lit(name).alias("delivery"), F.sum("gained").alias("rows"), F.count_if(gained & ~F.col("seen")).alias("new_sessions"),
            F.count_if(gained & F.col("seen")).alias("reopened_sessions"), F.count_if("moved").alias("moved_sessions"),
            *[F.count_if(F.col("group_category") == size).alias(size) for size in ("small", "medium", "big")]).first())
    return spark.createDataFrame(reports, "delivery string, rows long, new_sessions long, reopened_sessions long, moved_sessions long, "
                                          "small long, medium long, big long")


# ------------------------------------------------------------------ price deciles

def _inner_edges(sketch: Column, n: int, bins: int) -> Column:
    """Quantile edges between the lowest and the highest of n prices; the price at place i (from 0) is the quantile at (i + 0.5) / n."""
    if n < 2:
        return F.array(*[F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)) if n else F.lit(None).cast("double")] * (bins - 1))
    places = [i * (n - 1) / bins for i in range(1, bins)]
    below, above = (F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((int(p) + d + 0.5) / n) for p in places])) for d in (0, 1))
    return F.array(*[below[i] + (p % 1) * (above[i] - below[i]) for i, p in enumerate(places)])


def update_price_deciles(rows: DataFrame, month: Column, price: str, store: str, bins: int = 10, size: int = SUMMARY_SIZE) -> DataFrame:
    """(month, edge_index, edge, rows_so_far): quantile edges of all prices up to the end of each month.

    Every month is worked out once, in order, from its own prices and the summary saved for the month before; then its own summary
    and edges are saved.  Edges lie between neighbouring prices as exact quantiles do, up to the error of the summary; the first and
    the last are the exact minimum and maximum.  Null and NaN prices are left out.  Rows of a finished month that arrive later are not
    counted.
    """
    spark = rows.sparkSession
    prices = rows.select(month.alias("month"), F.nanvl(F.col(price).cast("double"), F.lit(None).cast("double")).alias("price"))
    names = sorted(r[0] for r in prices.select("month").distinct().where("month IS NOT NULL").collect())  # one row per month
    done = finished(spark, store)
    for name in names:
        if name in done:
            continue
        own = prices.where(F.col("month") == name).agg(
            F.lit(name).alias("month"), F.kll_sketch_agg_double("price", F.lit(size)).alias("sketch"), F.count("price").alias("n"),
            F.min("price").alias("low"), F.max("price").alias("high"))
        before = [storage.committed_version(spark, f"{store}/{earlier}") for earlier in done if earlier < name][-1:]
        if before:  # two single rows
            last = spark.read.parquet(*before).select(*[F.col(c).alias(f"_{c}") for c in ("sketch", "n", "low", "high")])
            own = own.crossJoin(last).select(
                "month", F.kll_sketch_merge_double("sketch", "_sketch").alias("sketch"), (F.col("n") + F.col("_n")).alias("n"),
                F.least("low", "_low").alias("low"), F.greatest("high", "_high").alias("high"))
        own = storage.checkpoint(own)
        edges = F.concat(F.array("low"), _inner_edges(F.col("sketch"), own.first()["n"], bins), F.array("high"))
        own.withColumn("edges", edges).write.mode("errorifexists").parquet(storage.next_version(spark, f"{store}/{name}"))
        done = sorted([*done, name])
    if not done:
        return spark.createDataFrame([], "month string, edge_index int, edge double, rows_so_far long")
    saved = spark.read.parquet(*[storage.committed_version(spark, f"{store}/{name}") for name in done])
    return saved.select("month", F.posexplode("edges").alias("edge_index", "edge"), F.col("n").alias("rows_so_far"))
