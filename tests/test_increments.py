"""Growing tables: deliveries one by one against everything at once."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyrank.operators import increments
from skyrank.operators import segment as sg
from skyrank.sources import storage, tables

CLASS = ["ranker_id", "segment_level", "n_options", "group_category"]


def test_deliveries_end_like_one_run(spark, odd_dir, tmp_path):
    raw = tables.offers(spark, odd_dir)
    # stand-ins for deliveries: sessions are spread over all of them
    delivery = F.concat(F.lit("d"), F.abs(F.xxhash64("Id")) % 3)
    store = str(tmp_path / "classes")
    first = increments.process_deliveries(raw.where(delivery != "d2"), delivery, store).collect()
    kept = [storage.committed_version(spark, f"{store}/{name}") for name in ("d0", "d1")]
    reports = increments.process_deliveries(raw, delivery, store).collect()
    assert reports[:2] == first and increments.finished(spark, store) == ["d0", "d1", "d2"]
    assert [storage.committed_version(spark, f"{store}/{name}") for name in ("d0", "d1")] == kept
    last = spark.read.parquet(storage.committed_version(spark, f"{store}/d2"))
    whole = sg.classify_sessions(raw, "train")
    assert sorted(map(tuple, last.select(CLASS).collect())) == sorted(map(tuple, whole.select(CLASS).collect()))

    before: dict = {}
    for n, report in enumerate(reports):
        mine = raw.where(delivery == f"d{n}").groupBy("ranker_id").count().collect()
        so_far = sg.classify_sessions(raw.where(delivery <= f"d{n}"), "train").collect()
        now = {r.ranker_id: (r.segment_level, r.group_category) for r in so_far}
        sizes = [category for _, category in now.values()]
        assert tuple(report) == (f"d{n}", sum(r[1] for r in mine), sum(r[0] not in before for r in mine), sum(r[0] in before for r in mine),
                                 sum(now[s] != c for s, c in before.items()), *map(sizes.count, ("small", "medium", "big")))
        before = now


def test_stopped_delivery_is_done_again(spark, odd_dir, tmp_path):
    store = str(tmp_path / "classes")
    (tmp_path / "classes/all/v1/part").mkdir(parents=True)  # left by a run that stopped while writing
    report = increments.process_deliveries(tables.offers(spark, odd_dir), F.lit("all"), store).collect()
    assert len(report) == 1 and storage.committed_version(spark, f"{store}/all").endswith("/v2")
    assert increments.process_deliveries(tables.offers(spark, odd_dir).limit(0), F.lit("all"), str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("size", [8, 20_000])
def test_deciles_stay_within_their_bound(spark, tmp_path, size):
    rnd = random.Random(size)
    rows = [(f"m{rnd.randint(0, 4)}", rnd.choice([None, float("nan"), float(int(rnd.expovariate(1e-4)))] + [rnd.random()] * 3)) for _ in range(size)]
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "month string, price double").cache()
    store = str(tmp_path / "prices")
    early = increments.update_price_deciles(df.where("month < 'm3'"), F.col("month"), "price", store).collect()
    got = increments.update_price_deciles(df, F.col("month"), "price", store).collect()
    assert set(early) <= set(got) and len(got) == 11 * len({m for m, _ in rows})
    for month in {m for m, _ in rows}:
        prices = np.array([p for m, p in rows if m <= month and p is not None and p == p])
        edges = [r.edge for r in sorted(got, key=lambda r: r.edge_index) if r.month == month]
        assert {r.rows_so_far for r in got if r.month == month} == {len(prices)}
        if not len(prices):
            assert edges == [None] * 11
            continue
        assert edges == sorted(edges) and (edges[0], edges[-1]) == (prices.min(), prices.max())
        for i, edge in enumerate(edges):
            low, high = np.quantile(prices, [max(0, i / 10 - 0.01), min(1, i / 10 + 0.01)])
            assert low - 1e-9 <= edge <= high + 1e-9
