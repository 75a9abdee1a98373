"""Shards by jump consistent hashing.

The key and the number of shards alone decide the shard; there is no table to
keep.  With one more shard, a row either stays or moves to the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.sources.storage import checkpoint


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every 64-bit key.  Each step jumps to the next shard count at which the key would move."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        to = np.floor((shard[moving] + 1) * (2.0**31 / draw))
        moving, to = moving[to < shards], to[to < shards]
        shard[moving] = to.astype(np.int64)
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 .. shards - 1 of a key of any type; all rows without a key share one shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the row's place in its shard from 0.

    Slots have no gaps.  They are counted per stored partition and moved up by
    the sizes of the partitions before, so no task handles a whole shard, and a
    key that many rows share is spread like any other.  Repeated rows get slots
    of their own.  Columns named like an added one are replaced.
    """
    added = {"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1),
             "_part": F.spark_partition_id()}
    placed = checkpoint(rows.drop("slot", *added).withColumns(added))
    part = Window.partitionBy("shard", "_part")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
             .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (placed.withColumn("slot", F.row_number().over(part.orderBy(key)).cast("long") - 1)
            .join(sizes, ["shard", "_part"]).withColumn("slot", F.col("slot") + F.col("_before")).drop("_part", "_before"))
