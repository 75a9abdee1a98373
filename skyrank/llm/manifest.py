"""A Merkle manifest: one digest for a whole table, and a proof for every row.

Every row is a leaf.  Three neighbouring nodes at a time become the digest of
their digests, until one is left per group of rows; the groups' digests form a
tree of their own in the same way, up to the root of the table.

A tree is cut into blocks of 3**``LEVELS`` neighbouring leaves, each built in one
task.  The tops of the blocks are the leaves of the next tree, and so on, so no
task holds more than a block.  A changed row makes a new version of the tree
that shares all nodes but the row's ancestors: the block's task copies those
inside the block and goes on with those above it, whose siblings it is sent.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.sources.storage import bounded_broadcast, checkpoint

FANOUT = 3
LEVELS = 7


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of one row: each value as its length in bytes, a colon and the value itself; ``-`` for a missing one."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class BlockTree:
    """The nodes over neighbouring leaves: ``levels[0]`` are the leaves, the last level is the top."""

    def __init__(self, leaves: list[str], size: int, levels: int):
        """``size`` is the number of leaves of the whole tree; with more than a block, the top is always ``levels`` up."""
        self.levels = [leaves]
        while len(self.levels) <= levels if size > FANOUT**levels else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([sha256("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])

    def siblings(self, place: int) -> list[tuple[str, str]]:
        """What stands left and right of a leaf and of each of its ancestors below the top."""
        found = []
        place %= FANOUT**(len(self.levels) - 1)
        for level in self.levels[:-1]:
            run = place - place % FANOUT
            found.append(("".join(level[run:place]), "".join(level[place + 1:run + FANOUT])))
            place //= FANOUT
        return found


def copy_ancestors(node: str, siblings: list[tuple[str, str]]) -> list[str]:
    """A changed node and the new versions of its ancestors, upwards; every sibling is shared with the old tree."""
    copies = [node]
    for left, right in siblings:
        copies.append(sha256(left + copies[-1] + right))
    return copies


def pack_path(siblings: list[tuple[str, str]]) -> str:
    return "".join(f"{left}*{right}/" for left, right in siblings)


def unpack_path(path: str) -> list[tuple[str, str]]:
    return [tuple(level.split("*")) for level in path.split("/")[:-1]]


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf upwards and from left to right."""
    return F.sha2(F.translate(path, "*/", ""), 256)


def place_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the row's place in its ``tree`` from 0, and ``size``, the number of rows of that tree.

    Rows are sorted over all tasks and counted per task, so a tree that holds
    most of the rows is spread like any other.
    """
    ordered = checkpoint(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
            .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("n").over(tree).alias("size")))
    return (ordered.withColumn("part", part).join(bounded_broadcast(runs)[0], ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _in_order(block: pa.Table, levels: int) -> tuple[pa.Table, BlockTree]:
    block = block.sort_by("place")
    return block, BlockTree(block.column("leaf").to_pylist(), block.column("size")[0].as_py(), levels)


def paths_to_top(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, block, top, path) for every block of nodes (tree, place, size, leaf): siblings from its top to the tree's."""
    block_size = FANOUT**levels

    def build(block: pa.Table) -> pa.Table:
        row = block.slice(0, 1)
        _, tree = _in_order(block, levels)
        size = row.column("size")[0].as_py()
        return pa.table({"tree": row.column("tree"), "place": [row.column("place")[0].as_py() // block_size],
                         "size": [-(-size // block_size)], "leaf": tree.levels[-1]})

    tops = checkpoint(nodes.select("tree", "place", "size", "leaf").groupBy("tree", _block(levels))
                      .applyInArrow(build, "tree string, place long, size long, leaf string"))
    if not tops.where("size > 1").take(1):
        return tops.select("tree", F.col("place").alias("block"), F.col("leaf").alias("top"), F.lit("").alias("path"))

    def descend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, tree = _in_order(block, levels)
        over = above.column("path")[0].as_py()
        return pa.table({"tree": block.column("tree"), "block": block.column("place"),
                         "top": above.column("top").take([0] * len(block)),
                         "path": [pack_path(tree.siblings(place)) + over for place in block.column("place").to_pylist()]})

    return checkpoint(_with_paths(tops, paths_to_top(tops, levels), levels).applyInArrow(descend, "tree string, block long, top string, path string"))


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT**levels)


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int):
    """Every block of nodes together with the one row of what is above it."""
    return (nodes.withColumn("block", _block(levels)).groupBy("tree", "block")
            .cogroup(above.groupBy("tree", "block")))


def table_manifest(rows: DataFrame, key: str, group: str, leaf: Column, current: Column | None = None,
                   levels: int = LEVELS) -> DataFrame:
    """The manifest of a table whose rows have the digests ``leaf``, and what it says of their ``current`` digests.

    Returns per row: ``key``, ``leaf``, ``subroot`` (of its group), ``root``,
    ``path`` (siblings up to the root), ``current_root`` (of the version of the
    tree in which this row alone has its current digest) and ``verified``, whether
    that is the root.  Rows stand in the order of their keys, a missing key first
    and equal keys by digest; groups in that of their names in UTF-8, the missing one
    first.  Repeated rows are leaves of their own.  An empty table has an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = checkpoint(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"),
                                    (leaf if current is None else current).alias("current")))
    leaves = checkpoint(place_leaves(leaves, ["key", "leaf", "current"]))
    in_group = paths_to_top(leaves, levels)
    groups = in_group.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("leaf"))
    groups = checkpoint(place_leaves(groups, ["name"]))

    def place_group(block: pa.Table, above: pa.Table) -> pa.Table:
        block, tree = _in_order(block, levels)
        over = above.column("path")[0].as_py()
        return pa.table({"tree": block.column("name"), "root": above.column("top").take([0] * len(block)),
                         "to_root": [pack_path(tree.siblings(place)) + over for place in block.column("place").to_pylist()]})

    to_root = _with_paths(groups, paths_to_top(groups, levels), levels).applyInArrow(place_group, "tree string, root string, to_root string")
    above = in_group.join(bounded_broadcast(to_root)[0], "tree")

    def versions(block: pa.Table, above: pa.Table) -> pa.Table:
        block, tree = _in_order(block, levels)
        over = above.column("path")[0].as_py() + above.column("to_root")[0].as_py()
        upper = unpack_path(over)
        paths, roots = [], []
        for place, node in zip(block.column("place").to_pylist(), block.column("current").to_pylist()):
            inside = tree.siblings(place)
            roots.append(copy_ancestors(node, inside + upper)[-1])
            paths.append(pack_path(inside) + over)
        same = [0] * len(block)
        return pa.table({"key": block.column("key"), "leaf": block.column("leaf"), "subroot": above.column("top").take(same),
                         "root": above.column("root").take(same), "path": paths, "current_root": roots})

    kind = rows.schema[key].dataType.simpleString()
    found = _with_paths(leaves, above, levels).applyInArrow(
        versions, f"key {kind}, leaf string, subroot string, root string, path string, current_root string")
    return found.withColumnRenamed("key", key).withColumn("verified", F.col("current_root") == F.col("root"))
