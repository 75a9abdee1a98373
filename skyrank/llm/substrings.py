"""Removal of passages that already stand in an earlier document.

A window is ``size`` consecutive words of one document.  A word goes if some
window over it also starts in a document with a smaller id; so each passage
stays where it has the smallest id and leaves every other document.

1. A count-min sketch estimates in how many documents each window occurs.  A
   window is counted by its minimiser, the smallest hash among its inner
   7-word runs: equal windows share it, so the estimate is never too low, and
   neighbouring windows mostly share it too, so the sketch holds about a
   quarter of the windows.
2. Only windows estimated to be in two documents or more are grouped exactly,
   by 96 hash bits, to find the first document of each.  The group keeps one id
   per window, added up before the shuffle, so a passage that a third of all
   documents share costs no more than a rare one.
3. Each document gets the list of estimated windows it is the first to have,
   and drops the other estimated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.llm import words as W
from skyrank.llm.sketch import frequent_items

WINDOW = 13
INNER = 7
# a window's minimiser changes every few words, so this much text brings about half an item
BYTES_PER_CELL = 12
SKETCH_ROWS = 2
ADDED = ("n_words", "n_removed", "kept_text")


def _windows(w: W.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and minimiser of every window."""
    inner = min(INNER, size)
    hashes, at = W.ngrams(w, size)
    runs, where = W.ngrams(w, inner)
    run = np.zeros(len(w.hash), np.uint64)
    run[where] = runs
    least = run[at]
    for k in range(1, size - inner + 1):
        np.minimum(least, run[at + k], out=least)
    return hashes, at, least


def _joined(t: W.Texts, w: W.Words, keep: np.ndarray, layout: bool) -> pa.Array:
    """The kept words of each text with one space, or one of the white-space characters they had, between them."""
    start, end, text = w.start[keep], w.end[keep], w.text[keep]
    gap = np.zeros(len(text), np.int64)
    gap[1:] = text[1:] == text[:-1]
    length = end - start + gap
    to = np.cumsum(length)
    data = t.data[np.arange(to[-1] if len(to) else 0) + np.repeat(start - gap - to + length, length)]
    if not layout:
        data[(to - length)[gap > 0]] = 32
    offset = np.zeros(len(t) + 1, np.int32)
    offset[1:] = np.cumsum(W.per_text(text, len(t), length))
    return pa.StringArray.from_buffers(len(t), pa.py_buffer(offset), pa.py_buffer(data))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW,
                             layout: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (the words that stay, one space apart) to every document.

    With ``layout``, each word keeps the white-space character before it, so line ends stay.

    ``key`` is a whole number.  Rows with the same id count as one document, so
    none loses words to another; a row without an id neither takes words from
    others nor loses any.  A missing text has no words and an empty
    ``kept_text``.  Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop(*ADDED)
    names = docs.columns

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        w = W.words(W.texts(batch.column(text)))
        _, at, least = _windows(w, size)
        changed = np.ones(len(at), bool)
        changed[1:] = (least[1:] != least[:-1]) | (w.text[at[1:]] != w.text[at[:-1]])
        own = w.text[at[changed]].astype(np.uint64)
        _, once = np.unique(least[changed] ^ W.mix(own), return_index=True)
        return least[changed][once]

    seen = docs.sparkSession.sparkContext.broadcast(
        frequent_items(docs, text, counted, bytes_per_cell=BYTES_PER_CELL, rows=SKETCH_ROWS))

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            w = W.words(W.texts(batch.column(text)))
            hashes, at, least = _windows(w, size)
            maybe = seen.value.reach(least)
            second = W.ngrams(w, size, salt=1)[0][maybe] >> np.uint64(32)
            owner = batch.column(key).to_numpy(zero_copy_only=False)[w.text[at[maybe]]]
            order = np.lexsort((owner, hashes[maybe]))
            found = hashes[maybe][order]
            first = order[np.flatnonzero(np.r_[True, found[1:] != found[:-1]])] if len(found) else order
            yield pa.record_batch({"window": hashes[maybe][first].view(np.int64), "check": second[first].astype(np.int64),
                                   "owner": owner[first].astype(np.int64)})

    firsts = (docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), text)
              .mapInArrow(estimated, "window long, check long, owner long")
              .groupBy("window", "check").agg(F.min("owner").alias("_owner"))
              .groupBy("_owner").agg(F.collect_list("window").alias("_stays")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            t = W.texts(batch.column(text))
            w = W.words(t)
            hashes, at, least = _windows(w, size)
            own = W.mix(np.arange(len(t), dtype=np.uint64))
            stays = batch.column("_stays")
            known = stays.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            lengths = stays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            named = batch.column(key).is_valid().to_numpy(zero_copy_only=False)
            maybe = np.flatnonzero(seen.value.reach(least) & named[w.text[at]])
            gone = ~np.isin(hashes[maybe] ^ own[w.text[at[maybe]]], known ^ np.repeat(own, lengths))
            drop = W.covered(at[maybe[gone]], size, len(w.hash))
            columns = {n: batch.column(n) for n in names}
            yield pa.record_batch(columns | {
                "n_words": np.diff(w.first).astype(np.int64),
                "n_removed": W.per_text(w.text[drop], len(t)),
                "kept_text": _joined(t, w, ~drop, layout)})

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return (docs.join(firsts, F.col(key) == F.col("_owner"), "left").drop("_owner").mapInArrow(cut, schema))
