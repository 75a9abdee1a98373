"""Split sessions into segments by itinerary depth and choice-set size.

* ``segment_level`` of a session = the deepest flight slot K (3..0) for which
  some option of the session has a valid cell in any ``legs{0,1}_segments{K}_*``
  column (present, and not the missing code -1 of encoded tables); -1 when no
  slot is valid (such sessions are kept, not dropped).
* ``group_category`` compares the session's option count with the quartiles
  of session sizes within its data set: ``small`` (<= q25), ``medium``
  (<= q75), ``big``.

The session table comes from one ``groupBy`` on the session key (map-side
combined); the quartiles are one aggregate over that table and are joined as a
one-row broadcast.  Options get the columns of their session from windows on
the key, so a wide table is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.functions.expr import any_of
from skyrank.sources.tables import WIDE_ROWS_PER_TASK, by_session

KEY = "ranker_id"
SLOTS = (0, 1, 2, 3)
PARTITIONS = ("data_type", "segment_level", "group_category")


def slot_cells(df: DataFrame, k: int) -> list[str]:
    return [c for c in df.columns if c.startswith(f"legs0_segments{k}_") or c.startswith(f"legs1_segments{k}_")]


def valid_cell(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        return c.isNotNull() & (c != "-1")
    if isinstance(df.schema[name].dataType, T.NumericType):
        return c.isNotNull() & (c != -1)
    return c.isNotNull()


def row_level(df: DataFrame) -> Column:
    """Deepest valid slot of one option, -1 if none."""
    levels = [F.when(any_of([valid_cell(df, c) for c in slot_cells(df, k)]), F.lit(k))
              for k in SLOTS if slot_cells(df, k)]
    return F.coalesce(F.greatest(*levels), F.lit(-1)) if len(levels) > 1 else F.coalesce(*levels, F.lit(-1))


def size_class(n: Column, q25: Column, q75: Column) -> Column:
    return F.when(n <= q25, "small").when(n <= q75, "medium").otherwise("big")


def classify_sessions(df: DataFrame, data_type: str, key: str = KEY) -> DataFrame:
    """One row per session: data_type, key, segment_level, group_category, n_options."""
    sessions = df.groupBy(key).agg(F.max(row_level(df)).cast("int").alias("segment_level"),
                                   F.count(F.lit(1)).alias("n_options"))
    q = sessions.agg(F.percentile("n_options", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    out = sessions.crossJoin(F.broadcast(q))
    return out.select(F.lit(data_type).alias("data_type"), key, "segment_level",
                      size_class(F.col("n_options"), F.col("_q")[0], F.col("_q")[1]).alias("group_category"),
                      "n_options")


def with_segments(df: DataFrame, data_type: str, key: str = KEY) -> DataFrame:
    """Options with their session's segment columns, in one shuffle of the table on the session key."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    q = sizes.agg(F.percentile("n", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))  # one row
    session = Window.partitionBy(key)
    rows = by_session(df, key, rows_per_task=WIDE_ROWS_PER_TASK).withColumns({"_level": F.max(row_level(df)).over(session).cast("int"), "_n": F.count(F.lit(1)).over(session)})
    return rows.crossJoin(F.broadcast(q)).select(
        *df.columns, F.lit(data_type).alias("data_type"), F.col("_level").alias("segment_level"),
        size_class(F.col("_n"), F.col("_q")[0], F.col("_q")[1]).alias("group_category"))


def verification(before: dict[str, DataFrame], after: DataFrame, key: str = KEY) -> DataFrame:
    """Rows and sessions before and after segmentation and in each of the 15 segments, empty ones included.

    One row per (data_type, scope, metric); the scope ``integrity`` says whether both counts are kept.
    """
    total = [F.sum("n").alias("rows"), F.count_distinct(key).alias("sessions")]
    counts = None
    for data_type, df in before.items():
        part = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(*total).select(
            F.lit(data_type).alias("data_type"), F.lit("before").alias("scope"), "rows", "sessions")
        counts = part if counts is None else counts.unionByName(part)
    per = after.groupBy(*PARTITIONS, key).agg(F.count(F.lit(1)).alias("n"))
    scope = F.concat_ws("_", F.lit("segment"), "segment_level", "group_category")
    types = counts.select("data_type")
    names = [f"segment_{level}_{size}" for level in (-1, *SLOTS) for size in ("small", "medium", "big")]
    found = (per.groupBy("data_type").agg(*total).withColumn("scope", F.lit("after"))
             .unionByName(per.groupBy("data_type", scope.alias("scope")).agg(*total)))
    counts = counts.unionByName(
        types.select("data_type", F.explode(F.array(*map(F.lit, ["after", *names]))).alias("scope"))
        .join(found, ["data_type", "scope"], "left").select("data_type", "scope", "rows", "sessions")).fillna(0)
    kept = [(F.min(m) == F.max(m)).cast("bigint").alias(f"{m}_match") for m in ("rows", "sessions")]
    match = counts.where(F.col("scope").isin("before", "after")).groupBy("data_type").agg(*kept)
    return counts.select("data_type", "scope", F.expr("stack(2, 'rows', rows, 'sessions', sessions) as (metric, value)")).unionByName(
        match.select("data_type", F.lit("integrity").alias("scope"), F.expr(
            "stack(2, 'rows_match', rows_match, 'sessions_match', sessions_match) as (metric, value)")))


def integrity(before: dict[str, DataFrame], after: DataFrame, key: str = KEY) -> DataFrame:
    """Per data type: rows and sessions before and after, and ok = 1 when both are kept."""
    v = verification(before, after, key)
    wide = v.groupBy("data_type").pivot("scope", ["before", "after"]).agg(
        F.first(F.when(F.col("metric") == "rows", F.col("value")), ignorenulls=True).alias("rows"),
        F.first(F.when(F.col("metric") == "sessions", F.col("value")), ignorenulls=True).alias("sessions"))
    wide = wide.na.fill(0)
    ok = ((F.col("before_rows") == F.col("after_rows")) & (F.col("before_sessions") == F.col("after_sessions")))
    return wide.select("data_type", F.expr(
        "stack(5, 'rows_before', before_rows, 'rows_after', after_rows, 'sessions_before', before_sessions, "
        "'sessions_after', after_sessions, 'ok', cast(0 as bigint)) as (metric, value)"), ok.alias("_ok")) \
        .select("data_type", "metric", F.when(F.col("metric") == "ok", F.col("_ok").cast("bigint"))
                .otherwise(F.col("value")).cast("bigint").alias("value"))


def histogram(sessions: DataFrame) -> DataFrame:
    """Sessions and rows per (data_type, segment_level, group_category), with shares."""
    g = sessions.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("sessions"), F.sum("n_options").alias("rows"))
    total = sessions.groupBy("data_type").agg(F.count(F.lit(1)).alias("_all"))
    return g.join(F.broadcast(total), "data_type").select(
        *PARTITIONS, "sessions", F.col("rows").cast("bigint").alias("rows"),
        (F.col("sessions") / F.col("_all")).alias("share_sessions"),
        (F.col("rows") / F.col("sessions")).alias("avg_options"))


def overlap(original: DataFrame, segmented: DataFrame, partitions: Sequence[str] = PARTITIONS,
            key: str = KEY) -> DataFrame:
    """Sessions missing from, extra in, or split across the segment partitions."""
    orig = original.select(key).distinct().withColumn("_in_orig", F.lit(True))
    parts = segmented.groupBy(key).agg(F.count_distinct(F.struct(*partitions)).cast("int").alias("partitions"))
    j = orig.join(parts, key, "full")
    problem = F.when(F.col("partitions").isNull(), "missing").when(F.col("_in_orig").isNull(), "extra") \
        .when(F.col("partitions") > 1, "split")
    return j.select(key, problem.alias("problem"), F.coalesce(F.col("partitions"), F.lit(0)).alias("partitions")) \
        .where(F.col("problem").isNotNull())


def unsegmented(df: DataFrame, sessions: DataFrame, data_type: str, key: str = KEY) -> DataFrame:
    """Sessions with no valid flight slot: size and number of non-null slot cells."""
    cells = [c for c in df.columns if c.startswith("legs0_segments") or c.startswith("legs1_segments")]
    bad = sessions.where((F.col("segment_level") == -1) & (F.col("data_type") == data_type)).select(key)
    nonnull = sum(F.col(c).isNotNull().cast("int") for c in cells) if cells else F.lit(0)
    g = df.join(bad, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n_options"),
                                                          F.sum(nonnull).cast("bigint").alias("nonnull_cells"))
    return g.select(F.lit(data_type).alias("data_type"), key, "n_options", "nonnull_cells")
