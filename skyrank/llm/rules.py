"""Quality rules as a ledger: every rule is tried once per document, its failures kept as bits.

``rule_ledger`` measures each whole text and stores the measurements together
with ``failed``, a number in which bit i is set if rule i of ``RULES`` fails.
A policy is a versioned set of rules.  Applying one, or asking what each of its
rules removes alone, only looks at the bits and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.llm import words as W

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower")

# name and the condition under which a document fails; a rule's place is its bit and never changes
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words + 10"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("upper_case", "n_upper > n_lower"),
)
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(name for name, _ in RULES),
}
LATEST = "2"


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an item occurs twice or more in its text, and whether it equals an earlier item of the text."""
    _, first, group, count = np.unique(hashes ^ W.mix(owner.astype(np.uint64)), return_index=True,
                                       return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    return count[group] > 1, later


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    t = W.texts(column)
    w = W.words(t)
    n = len(t)

    def among(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return np.diff(total[t.offset])

    letter = ~W.SEPARATOR[t.data]
    start, end = W._spans(t, t.data == 10)
    filled = np.r_[0, np.cumsum(letter)]
    with_word = filled[end] > filled[start]
    start, end = start[with_word], end[with_word]
    line = np.searchsorted(t.offset, start, "right") - 1
    triples, at = W.ngrams(w, 3)
    twice, _ = _repeated(w.text[at], triples)
    return {
        "n_words": np.diff(w.first), "word_chars": among(letter & ((t.data & 0xC0) != 0x80)),
        "n_symbols": among(np.isin(t.data, np.frombuffer(SYMBOLS, np.uint8))), "n_lines": W.per_text(line, n),
        "n_dup_lines": W.per_text(line[_repeated(line, W.span_hashes(t.data, start, end))[1]], n),
        "n_repeat_words": W.per_text(w.text[W.covered(at[twice], 3, len(w.hash))], n),
        "n_upper": among((t.data >= 65) & (t.data <= 90)), "n_lower": among((t.data >= 97) & (t.data <= 122)),
    }


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed`` to every document.

    A missing text counts as empty: all measurements are 0 and only
    ``few_words`` fails.  Columns named like an added one are replaced.
    """
    docs = docs.drop(*MEASURES, "failed")
    names = docs.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            found = _measure(batch.column(text))
            yield pa.record_batch({n: batch.column(n) for n in names} | {k: found[k].astype(np.int64) for k in MEASURES})

    schema = T.StructType([*docs.schema.fields, *[T.StructField(k, T.LongType()) for k in MEASURES]])
    bits = " | ".join(f"IF({rule}, {1 << i}, 0)" for i, (_, rule) in enumerate(RULES))
    return docs.mapInArrow(measure, schema).withColumn("failed", F.expr(bits))


def passes(policy: str = LATEST) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(mask(policy)) == 0


def ablation(ledger: DataFrame, policy: str = LATEST) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    seen = ledger.groupBy(F.col("failed").bitwiseAND(mask(policy)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    return (seen.select("failed", "n", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.expr("IF(failed & bit != 0, n, 0)")).alias("n_failed"),
                 F.sum(F.expr("IF(failed = bit, n, 0)")).alias("n_failed_alone")))
