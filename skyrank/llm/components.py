"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.sources.storage import checkpoint

LINKS_PER_TASK = 200_000


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``); component is its smallest node.

    Every round hangs each node and its neighbours under the smallest of them,
    first among larger neighbours, then among smaller ones.  The number of
    rounds grows with the logarithm of the longest chain.  A node of any degree
    costs one row per link: the smallest neighbour is a minimum, added up
    before the shuffle.  Each round is checkpointed, in few files when there
    are few links.
    """
    links = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = 1 + links.count() // LINKS_PER_TASK
    links = links.coalesce(tasks)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(down, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(down.select("a", F.col("m").alias("b"))).distinct())
        after = checkpoint(smaller.coalesce(tasks))
        if _same(links, after):
            roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        links = after


def _same(x: DataFrame, y: DataFrame) -> bool:
    """Whether two tables of distinct links hold the same rows, by count and sums of hashes."""
    total = [F.count("*"), *[F.coalesce(F.bit_xor(F.xxhash64("a", "b", F.lit(k))), F.lit(0)) for k in (0, 1)]]
    return x.agg(*total).first() == y.agg(*total).first()
