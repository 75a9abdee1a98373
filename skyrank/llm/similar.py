"""Documents linked by the Jaccard similarity of their word shingles, exactly.

Each document is the set of its distinct shingles of ``size`` words (A-Z in
lower case).  Two documents link when the sets' similarity is at least
``percent`` %.

Candidates come from token-combination prefixes.  If two sets of similarity t
link, at most ``d = n (1 - t) / t`` shingles of either set are not shared.  All
sets are sorted the same way, rare shingles first.  The first shared shingle is
then among the first d + 1 of both sets.  If it is rare, it serves as the key.
If it is frequent, all shared ones are, and among the first k (d + 1) shingles
some k shared ones stand side by side in both sets; those k together are the
key.  So no link is lost, frequent shingles meet only in combinations, and
shingles that occur once make no key at all.

Equal sets are one node.  Inside a key, the set with the most copies is the
hub: first only links to hubs are verified, so a large group of near copies
costs one pair per member.  Then sets that share a key but are still in
different components are compared with each other.  A bitmap of shingle
parities, which bounds the difference of two sets from below, drops nearly all
pairs that cannot link before any set is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.llm import words as W
from skyrank.llm.components import components
from skyrank.llm.sketch import frequent_items
from skyrank.sources.storage import bounded_broadcast, checkpoint

SHINGLE = 3
PERCENT = 90
COMBINED = 2
FREQUENT = 64
PARITY_LONGS = 8
# what counts as a near copy when only one document of a group is to stay
NEAR_SHINGLE = 5
NEAR_PERCENT = 80


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Owner and hash of every distinct shingle, sorted by owner, then hash."""
    t = W.texts(column, lower=True)
    w = W.words(t)
    hashes, at = W.ngrams(w, size)
    owner = w.text[at]
    counts = np.diff(w.first)
    for n in range(1, size):
        short, start = W.ngrams(w, n)
        only = counts[w.text[start]] == n
        hashes, owner = np.r_[hashes, short[only]], np.r_[owner, w.text[start[only]]]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new], len(t)


def _measured(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles whose frequency is estimated, chosen by hash: about twice as many as a prefix holds.

    The others rank as frequent, so they stand behind the prefix of a set whose shingles are mostly its own.
    """
    return hashes % np.uint64(max(1, percent // (2 * (100 - percent)))) == 0 if percent < 100 else np.zeros(len(hashes), bool)


def _keys(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, seen, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix keys (owner, key) of all sets, by the rule in the module's docstring."""
    kind = np.full(len(hashes), 2, np.int8)
    some = np.flatnonzero(_measured(hashes, percent))
    kind[some] = seen.reach(hashes[some], 0).astype(np.int8) + seen.reach(hashes[some], 1)
    order = np.lexsort((hashes, kind, owner))
    hashes, kind = hashes[order], kind[order]
    place = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[owner]
    differ = sizes * (100 - percent) // percent
    reach = np.where(differ > 0, differ + 1, 0)[owner]  # without room for a difference only equal sets link
    single = (kind == 1) & (place < reach)
    crowded = np.bincount(owner[(kind == 2) & (place < reach)], minlength=len(sizes)) > 0
    m = max(0, len(hashes) - COMBINED + 1)
    combined = hashes[:m].copy()
    for k in range(1, COMBINED):
        combined = W.mix(combined) + hashes[k:k + m]
    run = (kind[:m] == 2) & crowded[owner[:m]] & (owner[:m] == owner[COMBINED - 1:]) & (place[:m] + COMBINED <= COMBINED * reach[:m])
    return np.r_[owner[single], owner[:m][run]], np.r_[hashes[single], W.mix(combined[run])]


def _lists(owner: np.ndarray, values: np.ndarray, size: int) -> pa.Array:
    """One list of whole numbers per text."""
    order = np.argsort(owner, kind="stable")
    offset = np.r_[0, np.cumsum(np.bincount(owner, minlength=size))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offset), pa.array(values[order].view(np.int64)))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for sets whose sizes or parities rule out a link."""
    apart = " + ".join(f"bit_count({a}.parity[{k}] ^ {b}.parity[{k}])" for k in range(PARITY_LONGS))
    return F.expr(f"least({a}.n, {b}.n) * 100 >= greatest({a}.n, {b}.n) * {percent}"
                  f" AND ({apart}) * {100 + percent} <= ({a}.n + {b}.n) * {100 - percent}")


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, percent: int, size: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    needed, _ = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            owner, hashes, rows = _sets(batch.column(text), size)
            at = np.searchsorted(owner, np.arange(rows + 1))
            yield pa.record_batch({"id": batch.column(key), "held": pa.array(
                [hashes[at[i]:at[i + 1]].tobytes() for i in range(rows)], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(linked, pa.bool_()))

    sets = checkpoint(docs.join(needed, F.col(key) == F.col("_id"), "left_semi").select(F.col(key).cast("long").alias(key), text)
                      .mapInArrow(whole, "id long, held binary"))
    if sets.count() > sets.select("id").distinct().count():  # rows that repeat an id
        sets = sets.dropDuplicates(["id", "held"])
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("held").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("held").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct())


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                      size: int = SHINGLE) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A text of fewer than ``size`` words is one shingle.  A missing, empty or blank text
    has none and links with nothing, not even another blank one.  ``key`` is a
    whole number and unique; rows that repeat an id are each returned, and the
    id links if one of its texts does.  Rows without an id are returned with
    ``component_id`` null.
    """
    docs = docs.select(F.col(key).cast("long").alias(key), text)
    named = docs.where(F.col(key).isNotNull())

    def measured(batch: pa.RecordBatch) -> np.ndarray:
        hashes = _sets(batch.column(text), size)[1]
        return hashes[_measured(hashes, percent)]

    seen = docs.sparkSession.sparkContext.broadcast(frequent_items(named, text, measured, levels=(2, FREQUENT + 1)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            owner, hashes, count = _sets(batch.column(text), size)
            sizes = np.bincount(owner, minlength=count)
            ends = np.r_[0, np.cumsum(sizes)]
            total = [np.r_[np.uint64(0), np.cumsum(W.mix(hashes + np.uint64(k)))] for k in (1, 2)]
            bit = (W.mix(hashes) >> np.uint64(40)) % np.uint64(64 * PARITY_LONGS)
            odd = np.bincount(owner * 64 * PARITY_LONGS + bit.astype(np.int64), minlength=count * 64 * PARITY_LONGS) % 2
            parity = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
            yield pa.record_batch({
                "id": batch.column(key), "n": sizes.astype(np.int64),
                **{f"sum{k}": (x[ends[1:]] - x[ends[:-1]]).view(np.int64) for k, x in enumerate(total)},
                "parity": _lists(np.repeat(np.arange(count), PARITY_LONGS), parity, count),
                "keys": _lists(*_keys(owner, hashes, sizes, seen.value, percent), count)})

    digests = checkpoint(docs.mapInArrow(digest, "id long, n long, sum0 long, sum1 long, parity array<long>, keys array<long>"))
    same = ["n", "sum0", "sum1"]
    sets = checkpoint(digests.where("n > 0 AND id IS NOT NULL").groupBy(*same)
                      .agg(F.min("id").alias("set"), F.count("*").alias("copies"),
                           F.min_by(F.struct("parity", "keys"), "id").alias("d")).select(*same, "set", "copies", "d.*"))

    # parities are as long as eight keys, so rows of keys go without and pairs fetch them
    marks = sets.select("set", F.struct("set", "n", "parity").alias("s"))
    rows = sets.where("size(keys) > 0").select(F.explode(F.array_distinct("keys")).alias("key"), "set", "n", "copies")
    hubs = (rows.groupBy("key").agg(F.max_by(F.struct("set", "n"), F.struct("copies", -F.col("set"))).alias("hub"),
                                    F.count("*").alias("members"))
            .where("members > 1").drop("members"))
    shared = checkpoint(rows.join(hubs, "key").select("key", "set", "n", "hub"))
    to_hub = checkpoint(
        shared.where("set <> hub.set").where(f"least(n, hub.n) * 100 >= greatest(n, hub.n) * {percent}")
        .select(F.least("set", "hub.set").alias("a"), F.greatest("set", "hub.set").alias("b")).distinct()
        .join(marks.select(F.col("set").alias("a"), F.col("s").alias("x")), "a")
        .join(marks.select(F.col("set").alias("b"), F.col("s").alias("y")), "b")
        .where(_may_link("x", "y", percent)).select("a", "b"))
    links = checkpoint(_verified(to_hub, docs, key, text, percent, size))
    found = components(links)

    placed = (shared.join(found, F.col("set") == F.col("node"), "left")
              .select("key", "set", F.coalesce("component", "set").alias("c")))
    split = placed.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("key")
    placed = checkpoint(placed.join(split, "key", "left_semi")).join(marks, "set").select("key", "s", "c")
    rest = (placed.alias("x").join(placed.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.c") < F.col("y.c"))
                                   & _may_link("x.s", "y.s", percent))
            .select(F.least("x.s.set", "y.s.set").alias("a"), F.greatest("x.s.set", "y.s.set").alias("b")).distinct()
            .join(to_hub, ["a", "b"], "left_anti"))
    more = _verified(checkpoint(rest), docs, key, text, percent, size)
    found = components(links.unionByName(more))

    placed = sets.join(found, F.col("set") == F.col("node"), "left").select(*same, F.coalesce("component", "set").alias("component"))
    own = digests.select("id", *same).join(placed, same, "left")
    if_repeated = own.groupBy("id").agg(F.min("component").alias("least"), F.count("*").alias("times")).where("times > 1 AND id IS NOT NULL")
    return (own.join(if_repeated.select("id", "least"), "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("least", "component", "id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = NEAR_PERCENT,
                      size: int = NEAR_SHINGLE) -> DataFrame:
    """The documents without those similar to one with a smaller id; of rows equal in id and text, one stays."""
    groups = checkpoint(similar_documents(docs, key, text, percent, size))
    later, _ = bounded_broadcast(groups.where(F.col("component_id") < F.col(key)).select(F.col(key).alias("_id")).distinct())
    repeated, _ = bounded_broadcast(groups.groupBy(F.col(key).alias("_id")).agg(F.count("*").alias("_times"))
                                    .where("_times > 1").select("_id"))
    kept = docs.join(later, F.col(key) == F.col("_id"), "left_anti")
    same_id = F.col(key).eqNullSafe(F.col("_id"))
    # only rows that share an id are compared, so the other texts are not shuffled
    return (kept.join(repeated, same_id, "left_anti")
            .unionByName(kept.join(repeated, same_id, "left_semi").dropDuplicates([key, text])))
