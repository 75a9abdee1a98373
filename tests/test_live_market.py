"""The streamed market does not depend on order, batches, repeats or restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyrank.sources import storage, tables
from skyrank.streaming import market
from skyrank.streaming.quarantine import run_until_done


def test_late_and_repeated_rows_count_on_their_day(spark, odd_dir, tmp_path):
    raw = tables.offers(spark, odd_dir)
    part = F.abs(F.xxhash64("Id")) % 3  # every day is spread over all deliveries
    source, store = str(tmp_path / "in"), str(tmp_path / "market")
    for n in (2, 0):
        raw.where(part == n).coalesce(1).write.mode("append").parquet(source)
    run_until_done((market.follow_market(spark, source, store, raw.schema, max_files_per_trigger=1),), 300)
    assert len(storage.list_dirs(spark, f"{store}/market")) == 2
    raw.where(part != 2).coalesce(1).write.mode("append").parquet(source)  # a third of the rows again, and the rest
    run_until_done((market.follow_market(spark, source, store, raw.schema, max_files_per_trigger=1),), 300)
    got = market.market_prices(spark, store).drop("price_change").collect()
    want = market.route_days(raw.withColumn("day", F.to_date("requestDate"))).collect()
    assert {tuple(r[:5]): round(r[5], 6) for r in got} == {tuple(r[:5]): round(r[5], 6) for r in want} and len(got) == len(want)

    market.add_batch(raw, 0, store)  # a finished batch that is sent again
    assert len(storage.list_dirs(spark, f"{store}/market")) == 3
