"""Mixing sources to target weights by Poisson replication.

A source whose target size is r times its own size has repetition rate r.  Each
of its documents appears as often as a Poisson number with mean r says, drawn
by inverting the distribution at a number that the seed and the document fix.
No document is compared with another, so every partition decides alone, and a
restarted task draws the same counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.sources.storage import bounded_broadcast


def poisson_steps(rate: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... events, as far as they differ from 1."""
    if not rate > 0:
        return np.ones(1)
    most = int(rate + 12 * np.sqrt(rate) + 40)
    log_factorial = np.r_[0, np.cumsum(np.log(np.arange(1, most + 1)))]
    steps = np.cumsum(np.exp(np.arange(most + 1) * np.log(rate) - rate - log_factorial))
    return steps[: int(np.searchsorted(steps, 1 - 2**-50)) + 1]


def tempered_weights(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.5) -> DataFrame:
    """(source, weight): the size of each source to a power under 1, which lifts small sources."""
    size = F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size.cast("double"), F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Documents repeated so that each source's text has its share of ``weights``, in random order.

    The expected output size is ``epochs`` times the input.  ``copy`` numbers a
    document's appearances from 1.  Rows without a source form a source of
    their own.  A source missing from ``weights`` has weight 0 and goes.  Equal
    rows (same id and text) are drawn alike.  An input column ``copy`` is replaced.
    """
    docs = docs.drop("copy")

    @F.pandas_udf("array<double>")
    def steps(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_steps)

    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("double").alias("size"))
    known = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(sizes["source"], "size", "weight")
    total = known.agg(F.sum("weight").alias("all_weight")).crossJoin(sizes.agg(F.sum("size").alias("all_size")))
    rates = known.crossJoin(F.broadcast(total)).select(
        F.col("source").alias("_source"),
        steps(F.lit(float(epochs)) * F.col("all_size") * F.col("weight") / F.col("all_weight") / F.col("size")).alias("_steps"))
    rates, _ = bounded_broadcast(rates)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 11) / F.lit(float(1 << 53))
    drawn = (docs.join(rates, F.col(source).eqNullSafe(F.col("_source")))
             .withColumn("_draw", draw).withColumn("_times", F.expr("size(filter(_steps, s -> s <= _draw))"))
             .where("_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "_times")))
             .drop("_source", "_steps", "_draw", "_times"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.xxhash64(F.lit(seed + 1), key, "copy", F.octet_length(text))
    return (drawn.withColumn("_place", place).repartition(partitions, "_place")
            .sortWithinPartitions("_place").drop("_place"))
