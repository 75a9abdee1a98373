"""Incremental quarantine: every arriving row lands once, in the right output, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from skyrank.operators.profile import bad_flight_times
from skyrank.streaming.quarantine import quarantine_stream, run_until_done
from tests.conftest import data_dir


def test_rows_are_split_once_across_two_arrivals(spark):
    odd = spark.read.parquet(os.path.join(data_dir("odd"), "offers.parquet"))
    small = spark.read.parquet(os.path.join(data_dir("sf0.001"), "offers.parquet")).select(*odd.columns)
    schema = odd.schema
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"

    odd.coalesce(1).write.parquet(f"{source}/part-a")
    run_until_done(quarantine_stream(spark, f"{source}/*", out, schema, checkpoint_root=ckpt), 300)
    small.coalesce(1).write.parquet(f"{source}/part-b")
    # a restarted run with the same checkpoints reads only the new file
    run_until_done(quarantine_stream(spark, f"{source}/*", out, schema, checkpoint_root=ckpt), 300)

    both = odd.unionByName(small)
    want_bad = both.where(bad_flight_times(both)).count()
    clean = spark.read.parquet(f"{out}/clean")
    bad = spark.read.schema(schema).option("header", True).csv(f"{out}/quarantine")
    assert clean.count() + bad.count() == both.count()
    assert bad.count() == want_bad
    assert clean.where(bad_flight_times(clean)).count() == 0
    assert clean.select(F.sum("Id")).first()[0] + (bad.select(F.sum("Id")).first()[0] or 0) == \
        both.select(F.sum("Id")).first()[0]
