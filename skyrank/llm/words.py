"""Words, lines and word n-grams of whole text columns, as numpy arrays.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so the
functions work on the bytes of an Arrow string column and never build a Python
object per word.  Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# as LOWER, with ASCII punctuation turned into spaces
PLAIN = np.array([c if c > 127 or chr(c).isalnum() or SEPARATOR[c] else 32 for c in LOWER], np.uint8)

# text handled at once by one task; numpy needs about 60 bytes per byte of text
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(n + 1, SLICE_BYTES + 2), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] for many spans at once."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power(_BASE, n)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, n)[start] + (end - start).astype(np.uint64))


@dataclass
class Texts:
    """The bytes of some texts on end: text i is data[offset[i]:offset[i + 1]]."""

    data: np.ndarray
    offset: np.ndarray

    def __len__(self) -> int:
        return len(self.offset) - 1


@dataclass
class Words:
    """Word j is data[start[j]:end[j]] and belongs to text text[j]; text i has words first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def texts(column: pa.Array, lower: bool = False) -> Texts:
    """The texts of an Arrow string column (null: empty), with A-Z in lower case on request."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offset = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offset) == 0:
        offset = np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offset[0] : offset[-1]] if body is not None else np.zeros(0, np.uint8)
    return Texts(LOWER[data] if lower else data, offset - offset[0])


def plain_words(column: pa.Array) -> Words:
    """Words without regard to ASCII case and punctuation."""
    t = texts(column)
    return words(Texts(PLAIN[t.data], t.offset))


def _spans(t: Texts, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs without a gap byte, cut at the ends of texts."""
    n = len(t.data)
    before = np.ones(n + 1, bool)
    before[1:] = gap
    before[t.offset] = True
    after = np.ones(n + 1, bool)
    after[:n] = gap
    after[t.offset] = True
    return np.flatnonzero(~gap & before[:n]), np.flatnonzero(~gap & after[1:]) + 1


def words(t: Texts) -> Words:
    start, end = _spans(t, SEPARATOR[t.data])
    first = np.searchsorted(start, t.offset)
    return Words(start, end, np.repeat(np.arange(len(t)), np.diff(first)), first, span_hashes(t.data, start, end))


def ngrams(w: Words, n: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows inside one text, and the index of each window's first word."""
    m = len(w.hash) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(m, salt + n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + w.hash[k : k + m]
        total ^= total >> np.uint64(29)
    at = np.flatnonzero(w.text[:m] == w.text[n - 1 :])
    return mix(total[at]), at


def covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in one of the n-word windows that start at ``at``."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + n, -1)
    return np.cumsum(edge)[:size] > 0


def per_text(owner: np.ndarray, size: int, weight: np.ndarray | None = None) -> np.ndarray:
    """Count (or sum of weights) per text, as whole numbers."""
    return np.bincount(owner, weight, size).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size; a longer single text has a batch of its own."""
    for batch in batches:
        size = np.cumsum(np.diff(texts(batch.column(column)).offset))
        at = 0
        while at < len(size):
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
