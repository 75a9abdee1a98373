"""Similarity fingerprints from the improbable parts of a text.

Every window of 64 bytes has an entropy.  Ranks learnt from the whole corpus
say how common each entropy is; windows of nearly constant bytes rank last, as
they say nothing about a text.  In any run of 64 neighbouring windows the rarest
one gets a vote, and windows with enough votes are the features.  They go into
a chain of small Bloom filters, each closed once it holds ``PER_FILTER``
features.  The likeness of two fingerprints is the overlap of their filters
beyond chance, as a share of what filters of their sizes can have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.llm import words as W

WINDOW = 64
VOTES = 12
FILTER_BYTES = 256
PER_FILTER = 128
PROBES = 4
LEVELS = 1000
# text handled at once by one task; entropies and ranks need about 100 bytes per byte of text
SLICE_BYTES = 1 << 19
LOWEST_LEVEL = 250
SHORT = 512
SMALL = 12
SMALL_SHARE = 4

_LOG = np.r_[0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))]
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _levels(data: np.ndarray) -> np.ndarray:
    """Entropy of every window, from 0 (one byte value) to LEVELS (all different)."""
    n = len(data)
    later = np.zeros(n, np.uint8)  # equal bytes among the 63 that follow
    before = np.zeros(n, np.uint8)
    for k in range(1, min(WINDOW, n)):
        same = data[k:] == data[:-k]
        later[:-k] += same
        before[k:] += same
    if n < WINDOW:
        return np.zeros(0, np.int16)
    step = np.diff(_LOG)
    leaves, enters = step[later], step[before]
    first = np.bincount(data[:WINDOW], minlength=256)
    total = _LOG[first].sum() + np.r_[0, np.cumsum(enters[WINDOW:] - leaves[: n - WINDOW])]
    return np.clip(np.rint((np.log2(WINDOW) - total / WINDOW) * LEVELS / np.log2(WINDOW)), 0, LEVELS).astype(np.int16)


def _windows(t: W.Texts) -> np.ndarray:
    """Whether a window that starts here lies inside one text."""
    inside = np.ones(max(0, len(t.data) - WINDOW + 1), bool)
    for end in t.offset[1:-1]:
        inside[max(0, end - WINDOW + 1):end] = False
    return inside


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of every entropy level, 0 for the rarest in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS + 1, np.int64)
        for batch in W.slices(batches, text, SLICE_BYTES):
            t = W.texts(batch.column(text))
            seen += np.bincount(_levels(t.data)[_windows(t)], minlength=LEVELS + 1)
        yield pa.record_batch({"level": np.flatnonzero(seen).astype(np.int32), "n": seen[seen > 0]})

    total = np.zeros(LEVELS + 1)
    for level, n in docs.select(text).mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n")).collect():
        total[level] = n
    total[:LOWEST_LEVEL] += total.sum()
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((np.arange(LEVELS + 1), total))] = np.arange(LEVELS + 1)
    return ranks


def _features(t: W.Texts, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every feature.

    Texts under SHORT bytes have few windows or none, so one in SMALL_SHARE of
    their SMALL-byte windows counts too, chosen by hash, and the whole text.
    So it is with longer texts where most windows are equally rare and their
    votes scatter, as in a row of dashes; there every SMALL-byte window counts.
    """
    size = np.diff(t.offset)
    inside = _windows(t)
    text = found = np.zeros(0, np.int64)
    scattered = size >= SHORT
    if len(inside):
        place = np.arange(len(inside))
        rarest = np.where(inside, ranks[_levels(t.data)], LEVELS + 1) << 32 | place
        span = 1
        while span < WINDOW:
            rarest = np.minimum(rarest, np.r_[rarest[span:], np.full(min(span, len(rarest)), np.iinfo(np.int64).max)][:len(rarest)])
            span *= 2
        text = np.searchsorted(t.offset, place, "right") - 1
        chosen = rarest & 0xFFFFFFFF
        votes = np.bincount(chosen[inside & (text[chosen] == text)], minlength=len(inside))
        found = np.flatnonzero(votes >= VOTES)
        scattered &= 2 * np.bincount(text[found], votes[found], len(size)) < size - WINDOW
        text = text[found]
    short = np.flatnonzero((size > 0) & (size < SHORT) | scattered)
    many = np.maximum(size[short] - SMALL + 1, 0)
    owner = np.repeat(short, many)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + t.offset[owner]
    some = scattered[owner] | (W.span_hashes(t.data, start, start + SMALL) % np.uint64(SMALL_SHARE) == 0)
    owner, start = np.r_[owner[some], short, text], np.r_[start[some], t.offset[short], found]
    end = np.r_[start[:some.sum()] + SMALL, t.offset[short + 1], found + WINDOW]
    order = np.argsort(owner, kind="stable")
    return owner[order], W.span_hashes(t.data, start[order], end[order])


def fingerprints(column: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    """For every text its filters, one row of FILTER_BYTES each; an empty text has none."""
    t = W.texts(column)
    owner, hashes = _features(t, ranks)
    keep = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1, return_index=True)[1] if len(owner) else []
    keep = np.sort(keep).astype(np.int64)
    owner, hashes = owner[keep], hashes[keep]
    count = np.bincount(owner, minlength=len(t))
    chain = -(-count // PER_FILTER)
    first = np.cumsum(chain) - chain
    own = first[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) // PER_FILTER
    bits = np.zeros((int(chain.sum()), FILTER_BYTES * 8), np.uint8)
    for k in range(PROBES):
        bits[own, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BYTES * 8)] = 1
    return np.split(np.packbits(bits, axis=1), first[1:]) if len(t) else []


def likeness(x: np.ndarray, y: np.ndarray) -> float:
    """From 0 (no more in common than chance) to 1 (equal).  Two empty fingerprints are equal."""
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    if x.shape == y.shape and (x == y).all():
        return 1.0
    if len(x) > len(y) or len(x) == len(y) and x.tobytes() > y.tobytes():
        x, y = y, x
    own, other = _BITS[x].sum(1, dtype=np.int64), _BITS[y].sum(1, dtype=np.int64)
    best = np.zeros(len(x))
    for i, filter_bits in enumerate(x):
        both = _BITS[filter_bits & y].sum(1, dtype=np.int64)
        chance = own[i] * other / (8 * FILTER_BYTES)
        most = np.sqrt(own[i] * other)
        best[i] = np.clip((both - chance) / np.maximum(most - chance, 1), 0, 1).max()
    return float(np.average(best, weights=own))


def fingerprint_batches(batches: Iterator[pa.RecordBatch], ranks: np.ndarray, texts: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """What ``add_fingerprints`` does in one task; for tasks that prepare the texts themselves."""
    for batch in W.slices(batches, next(iter(texts)), SLICE_BYTES):
        found = {name: pa.array([x.tobytes().hex() for x in fingerprints(batch.column(text), ranks)], pa.string())
                 for text, name in texts.items()}
        yield pa.record_batch({n: batch.column(n) for n in batch.schema.names} | found)


def add_fingerprints(docs: DataFrame, ranks: np.ndarray, texts: dict[str, str]) -> DataFrame:
    """Add the fingerprint of some text columns, in hexadecimal; ``texts`` names the new column of each.

    Equal texts have equal fingerprints.  A missing text counts as empty and
    has an empty one.  Columns named like an added one are replaced.
    """
    docs = docs.drop(*texts.values())
    names = docs.columns
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprint_batches(batches, known.value, texts):
            yield batch.select([*names, *texts.values()])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, *[T.StructField(n, T.StringType()) for n in texts.values()]]))


def fingerprint_likeness(x: Column, y: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""

    def filters(text: str | None) -> np.ndarray:
        return np.frombuffer(bytes.fromhex(text or ""), np.uint8).reshape(-1, FILTER_BYTES)

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(filters(a), filters(b)) for a, b in zip(x, y)], dtype="float64")

    return compare(x, y)
