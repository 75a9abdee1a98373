"""A count-min sketch of hashed items, counted in parallel and merged by cell.

Each task counts what it reads; the partial sketches are shuffled by blocks of
cells and added up.  A cell holds the sum of all items that fall into it, so an
estimate (the smallest cell of an item over all rows) is never below the true
count.  Callers only ask whether a count reaches a level, so the merged sketch
is reduced to one bit per cell and level.  A fuller sketch names more items as
frequent than are, which costs its callers work; it never misses one.  So it
grows with the texts, up to a size that is still safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm import words as W

BLOCK_BITS = 16
BUFFERED_CELLS = 4_000_000
# smallest and largest number of cells in a row, as powers of two; the largest takes 128 MB per row and level
LEAST_BITS, MOST_BITS = 27, 30


def _cells(items: np.ndarray, bits: int, row: int) -> np.ndarray:
    return W.mix(items + np.uint64(row + 1)) >> np.uint64(64 - bits)


def bits_for(docs: DataFrame, text: str, bytes_per_cell: int) -> int:
    """The power of two of cells that gives every ``bytes_per_cell`` bytes of text a cell, within the bounds."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(max((size // bytes_per_cell).bit_length(), LEAST_BITS), MOST_BITS)


class Frequent:
    """Answers which items may have a count of at least ``levels[i]``."""

    def __init__(self, maps: np.ndarray, bits: int):
        self.maps, self.bits = maps, bits

    def reach(self, items: np.ndarray, level: int = 0) -> np.ndarray:
        found = np.ones(len(items), bool)
        for row, cells in enumerate(self.maps[level]):
            at = _cells(items, self.bits, row)
            found &= (cells[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return found


def frequent_items(docs: DataFrame, text: str, items: Callable[[pa.RecordBatch], np.ndarray],
                   levels: tuple[int, ...] = (2,), bytes_per_cell: int = 6, rows: int = 1) -> Frequent:
    """Count ``items(batch)`` over all rows of ``docs`` and keep which cells reach each level (up to 255).

    ``bytes_per_cell`` is the length of text that brings at most about half an item.
    """
    bits = bits_for(docs, text, bytes_per_cell)
    blocks = 1 << (bits - BLOCK_BITS)

    def partial(held: list[np.ndarray]) -> pa.RecordBatch:
        items = np.concatenate(held)
        cells = np.sort(np.concatenate([_cells(items, bits, row) + np.uint64(row << bits) for row in range(rows)]))
        at = np.searchsorted(cells, np.arange(rows * blocks + 1, dtype=np.uint64) << np.uint64(BLOCK_BITS))
        full = np.flatnonzero(np.diff(at))
        low = (cells & np.uint64(0xFFFF)).astype(np.uint16)
        return pa.record_batch({"block": pa.array(full.astype(np.int32)),
                                "cells": pa.array([low[at[b]:at[b + 1]].tobytes() for b in full], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in W.slices(batches, text):
            held.append(items(batch))
            size += len(held[-1])
            if size * rows >= BUFFERED_CELLS:
                yield partial(held)
                held, size = [], 0
        if size:
            yield partial(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                cells = np.frombuffer(cells, np.uint16)  # in order
                first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
                at = cells[first]
                counts = total.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
                counts[at] = np.minimum(counts[at] + np.diff(np.r_[first, len(cells)]), 255)
        for block, cells in total.items():
            yield pa.record_batch({
                "block": pa.array([block], pa.int32()),
                "maps": pa.array([b"".join(np.packbits(cells >= x, bitorder="little").tobytes() for x in levels)], pa.binary())})

    partitions = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    merged = (docs.select(F.col(text)).mapInArrow(count, "block int, cells binary")
              .repartition(partitions, "block").mapInArrow(merge, "block int, maps binary"))
    size = 1 << (BLOCK_BITS - 3)
    maps = np.zeros((len(levels), rows * blocks, size), np.uint8)
    for block, found in merged.toLocalIterator(prefetchPartitions=True):
        maps[:, block] = np.frombuffer(found, np.uint8).reshape(len(levels), size)
    return Frequent(maps.reshape(len(levels), rows, -1), bits)
