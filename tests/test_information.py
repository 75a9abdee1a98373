"""Information of exact values against a version that compares all options."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyrank.operators import selection


def digamma(n: int) -> float:
    return -0.5772156649015329 + sum(1 / k for k in range(1, n))


def expected(rows, column, k=3):
    x = [(r[0], 0.0 if r[column] is None or r[column] != r[column] else float(r[column])) for r in rows]
    size = {label: sum(o[0] == label for o in x) for label in (0, 1)}
    total = 0.0
    for i, (label, v) in enumerate(x):
        others = [(o, abs(w - v)) for j, (o, w) in enumerate(x) if j != i]
        far = sorted(d for o, d in others if o == label)[k - 1]
        total += digamma(sum(o == label and d <= far for o, d in others)) - digamma(size[label]) - digamma(sum(d <= far for _, d in others))
    return max(0.0, digamma(len(x)) + total / len(x))


def test_binned_information_counts_every_row_without_one_task_holding_a_column(spark, monkeypatch):
    rnd = random.Random(3)
    rows = [(int(rnd.random() < 0.3), rnd.choice([None, *range(40)]), rnd.choice([1, 1, 1, 7]), None) for _ in range(500)]
    df = spark.createDataFrame(rows, "selected int, a int, ties int, empty int")
    monkeypatch.setattr(F, "percentile", None)  # keeps all distinct values of a column in one buffer
    got = {r.column_name: r.mi for r in selection.mutual_information(df, ["a", "ties", "empty"]).collect()}

    def binned(i):
        x = np.array([r[i] for r in rows if r[i] is not None], float)
        edges = np.unique(np.quantile(x, np.arange(11) / 10))[1:-1] if len(x) else []
        return [-1 if r[i] is None else sum(r[i] > e for e in edges) for r in rows]

    for i, name in enumerate(["a", "ties", "empty"], 1):
        both = list(zip(binned(i), (r[0] for r in rows)))
        bins, labels, pairs = Counter(b for b, _ in both), Counter(y for _, y in both), Counter(both)
        want = sum(n / 500 * math.log(n * 500 / (bins[b] * labels[y])) for (b, y), n in pairs.items())
        assert got[name] == pytest.approx(want, abs=1e-9)
