"""Toxicity by comparing two class-conditional language models.

Both models are Kneser-Ney smoothed unigram models of words: one of toxic, one
of ordinary texts.  A word counts once per document and preceding word, so a
phrase that a text repeats does not count again.  The discount taken from every
count is given to one backoff distribution that both models share.  A word seen
once in a class thus gets its probability from the shared counts alone and says
next to nothing.

A text is judged by its log-likelihood ratio per word, over the whole text and
over its ``WORST`` most toxic words, as a long text can hold a single insult.
A logistic curve, fitted on labelled texts that the models have not seen, turns
both into a score.

Word counts are kept in a fixed number of slots, so the model has the same size
for any vocabulary and can be broadcast.  They are gathered from all labelled
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.llm import words as W
from skyrank.sources.storage import bounded_broadcast, checkpoint

SLOT_BITS = 22
DISCOUNT = 1.0
WORST = 2
BUFFERED_WORDS = 2_000_000


def _slots(w: W.Words) -> np.ndarray:
    return (w.hash >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def word_counts(labelled: DataFrame, text: str = "text", label: str = "label") -> np.ndarray:
    """Counts by class (0 ordinary, 1 toxic) and slot over all rows."""

    def partial(held: list[np.ndarray]) -> pa.RecordBatch:
        found, count = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"cell": found, "n": count.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in W.slices(batches, text):
            w = W.plain_words(batch.column(text))
            if len(w.hash) == 0:
                continue
            before = np.r_[np.uint64(0), w.hash[:-1]]
            before[w.first[:-1][w.first[:-1] < len(before)]] = 0
            context = W.mix(W.mix(w.hash) + before) ^ W.mix(w.text.astype(np.uint64))
            once = np.unique(context, return_index=True)[1]
            toxic = batch.column(label).to_numpy(zero_copy_only=False)[w.text[once]].astype(np.int64)
            held.append(_slots(w)[once] << 1 | toxic)
            size += len(once)
            if size >= BUFFERED_WORDS:
                yield partial(held)
                held, size = [], 0
        if size:
            yield partial(held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({k: pa.array([batch.column(k).to_numpy().tobytes()], pa.binary()) for k in ("cell", "n")})

    total = np.zeros((1 << SLOT_BITS) * 2)
    summed = labelled.select(text, label).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for cell, n in summed.mapInArrow(pack, "cell binary, n binary").toLocalIterator():
        total[np.frombuffer(cell, np.int64)] = np.frombuffer(n, np.int64)
    return total.reshape(-1, 2).T


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of toxic over ordinary probability of every slot."""
    shared = (counts.sum(0) + 1) / (counts.sum() + counts.shape[1])
    models = []
    for own in counts:
        total = max(own.sum(), 1)
        kept = np.maximum(own - DISCOUNT, 0)
        models.append(kept / total + (1 - kept.sum() / total) * shared)
    floor = np.finfo(np.float64).tiny
    return np.log(np.maximum(models[1], floor) / np.maximum(models[0], floor)).astype(np.float32)


def likelihood_ratios(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, whole, worst): log-likelihood ratio per word of each text and of its most toxic words; 0 without words."""
    known = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            w = W.plain_words(batch.column(text))
            ratio = known.value[_slots(w)].astype(np.float64)
            size = np.diff(w.first)
            order = np.lexsort((-ratio, w.text))
            place = np.arange(len(order)) - w.first[:-1][w.text]
            top = place < WORST
            sums = [np.bincount(w.text, ratio, len(size)), np.bincount(w.text[top], ratio[order][top], len(size))]
            yield pa.record_batch({key: batch.column(key), "whole": sums[0] / np.maximum(size, 1),
                                   "worst": sums[1] / np.clip(size, 1, WORST)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}, whole double, worst double")


def _curve(rows: DataFrame) -> Column:
    """The probability of label 1 given ``whole`` and ``worst``, fitted on rows that also have ``label``."""
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:  # nothing to tell apart: every text gets the only label seen
        return F.lit(float(next(iter(seen), 0)))
    rows = VectorAssembler(inputCols=["whole", "worst"], outputCol="features").transform(rows)
    fitted = LogisticRegression(labelCol="label", regParam=0.001).fit(rows)
    whole, worst = fitted.coefficients
    return 1 / (1 + F.exp(-(F.lit(float(fitted.intercept)) + float(whole) * F.col("whole") + float(worst) * F.col("worst"))))


def score_toxicity(docs: DataFrame, labels: DataFrame, calibration: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): how likely each text is toxic, from 0 to 1.

    ``labels`` has ``key`` and ``label`` (1 toxic, 0 ordinary).  Rows for which
    ``calibration`` holds fit the curve, the others the word counts.  Rows
    without a label or a key are not used; a key with two labels counts as
    toxic.  A missing text counts as empty.
    """
    labels = (labels.where(F.col(key).isNotNull() & F.col("label").isNotNull())
              .groupBy(key).agg(F.max("label").cast("int").alias("label"), F.max(calibration).alias("_fits_curve")))
    labels, _ = bounded_broadcast(labels)
    ratios = log_ratios(word_counts(docs.select(key, text).join(labels.where("NOT _fits_curve"), key)))
    judged = checkpoint(likelihood_ratios(docs, ratios, key, text))
    curve = _curve(judged.join(labels.where("_fits_curve"), key))
    return judged.select(key, curve.alias("score"))
