"""Profiling and validation of option tables.

Every column-wise profile is computed with *one* aggregate over the table
(partial aggregation per task, a one-row result) and then unpivoted, instead
of one job per column.  Exact quantiles come from
:mod:`skyrank.operators.quantiles`, which spreads the values of a column over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.functions.expr import parse_time
from skyrank.operators.quantiles import exact_quantiles
from skyrank.sources.storage import bounded_broadcast

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
KEY = "ranker_id"
ID = "Id"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """The value when it is not missing (null, or NaN for floating columns), else null."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if is_floating(df, name) else c


def missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_floating(df, name) else c.isNull()


def _wide_agg(df: DataFrame, names: Sequence[str], exprs: dict[str, callable]) -> DataFrame:
    """One aggregate with ``exprs[f](name)`` for every name, then unpivoted to one row per name."""
    aggs = [fn(n).alias(f"{n}__{f}") for n in names for f, fn in exprs.items()]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', " + ", ".join(f"`{n}__{f}`" for f in exprs) for n in names)
    cols = ", ".join(exprs)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (column_name, {cols})")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count and share per column, largest first, with rank."""
    names = df.columns
    total = F.count(F.lit(1))
    out = _wide_agg(df, names, {"missing": lambda n: F.sum(missing(df, n).cast("bigint")),
                                "rows": lambda n: total})
    order = Window.orderBy(F.desc("missing"), F.asc("column_name"))
    return out.select("column_name", F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
                      F.try_divide(F.col("missing"), F.col("rows")).alias("share")) \
        .withColumn("rank", F.row_number().over(order))


def numeric_profile(df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column."""
    names = numeric_columns(df)

    def x(n: str) -> Column:
        return present(df, n).cast("double")

    out = _wide_agg(df, names, {"n": lambda n: F.count(x(n)), "mean": lambda n: F.avg(x(n)),
                                "std": lambda n: F.stddev_samp(x(n)), "min": lambda n: F.min(x(n)), "max": lambda n: F.max(x(n))})
    quartiles = df.sparkSession.createDataFrame(
        [(n, *q) for n, q in exact_quantiles(df, names, (0.25, 0.5, 0.75)).items()],
        "column_name string, p25 double, p50 double, p75 double")
    return out.join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def duplicate_rows(df: DataFrame, id_col: str = ID, key: str = KEY) -> DataFrame:
    """Full rows that occur more than once, with their number of copies."""
    return _copies(df, id_col).select(id_col, key, "copies")


def _copies(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Every repeated row once, with ``copies``.

    Copies share their id, so only rows whose id is repeated are compared in full; of the others, nothing but the id is shuffled.
    """
    columns = df.columns
    if id_col in columns:
        repeated = df.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id")
        df = df.join(bounded_broadcast(repeated)[0], F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def top_values(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The k most frequent non-null values (ties by value) with rank, and the distinct count."""
    v = df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
    counts = v.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct"))
    top = counts.orderBy(F.desc("rows"), F.asc("value")).limit(k)
    return top.crossJoin(F.broadcast(distinct)).select(
        "value", "rows", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("value"))).alias("rank"),
        "distinct")


def value_samples(df: DataFrame, per_column: int = 5) -> DataFrame:
    """Up to five smallest distinct non-null values per column, as ``[type] value`` text.

    Each round is one aggregate over all columns taking the smallest text
    above the previous round's pick, so memory stays bounded and nothing is
    shuffled beyond one row per round.
    """
    names = df.columns
    text = {n: F.col(n).cast("string") for n in names}
    picks: dict[str, list] = {n: [] for n in names}
    last: dict[str, str | None] = {n: None for n in names}
    for _ in range(per_column):
        aggs = []
        for i, n in enumerate(names):
            cond = text[n].isNotNull() if last[n] is None else (text[n] > F.lit(last[n]))
            aggs.append(F.min(F.when(cond, text[n])).alias(f"c{i}"))
        row = df.agg(*aggs).first()
        moved = False
        for i, n in enumerate(names):
            v = row[f"c{i}"]
            if v is not None:
                picks[n].append(v)
                last[n] = v
                moved = True
        if not moved:
            break
    spark = df.sparkSession
    rows = [(n, ", ".join(f"[{df.schema[n].dataType.simpleString()}] {v}" for v in picks[n])) for n in names]
    return spark.createDataFrame(rows, "column_name string, samples string")


def outlier_report(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Values outside ``k`` interquartile ranges, per numeric column."""
    names = numeric_columns(df)
    quartiles = exact_quantiles(df, names, (0.25, 0.75))

    def outside(n: str) -> Column:
        if n not in quartiles:
            return F.lit(0).cast("bigint")
        q1, q3 = quartiles[n]
        x = present(df, n).cast("double")
        return F.count_if((x < q1 - k * (q3 - q1)) | (x > q3 + k * (q3 - q1)))

    long = _wide_agg(df, names, {"q1": lambda n: F.lit(quartiles.get(n, (None, None))[0]).cast("double"),
                                 "q3": lambda n: F.lit(quartiles.get(n, (None, None))[1]).cast("double"),
                                 "outliers": outside, "n": lambda n: F.count(present(df, n))})
    return long.select("column_name", "q1", "q3", "outliers",
                       F.coalesce(F.try_divide(100.0 * F.col("outliers"), F.col("n")), F.lit(0.0)).alias("pct"))


def quality_report(df: DataFrame, name: str = "offers") -> DataFrame:
    """One tall table: table shape and duplicates, per-column missing counts, numeric statistics."""
    spark = df.sparkSession
    rows = df.count()
    repeats = _copies(df).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    table = spark.createDataFrame(
        [("table", name, "rows", float(rows)), ("table", name, "columns", float(len(df.columns))),
         ("table", name, "duplicate_rows", float(repeats))],
        "section string, name string, metric string, value double")
    miss = null_profile(df).select(F.lit("missing").alias("section"), F.col("column_name").alias("name"),
                                   F.lit("missing_count").alias("metric"), F.col("missing").cast("double")
                                   .alias("value"))
    prof = numeric_profile(df).select(
        F.lit("stats").alias("section"), F.col("column_name").alias("name"),
        F.expr("stack(8, 'count', cast(n as double), 'mean', mean, 'std', std, 'min', min, 'max', max, "
               "'p25', p25, 'p50', p50, 'p75', p75) as (metric, value)"))
    return table.unionByName(miss).unionByName(prof)


def check_single_selection(df: DataFrame, key: str = KEY, id_col: str = ID, target: str = "selected") -> DataFrame:
    """Sessions whose number of chosen options (copies counted once) is not exactly one."""
    distinct = df.repartition(key).dropDuplicates([key, id_col])
    g = distinct.groupBy(key).agg(F.sum((F.col(target) == 1).cast("bigint")).alias("n_selected"),
                                  F.count_distinct(id_col).alias("n_options"))
    return g.where(F.col("n_selected") != 1)


def consistency_rules(df: DataFrame) -> DataFrame:
    """Violations of the raw-data rules: price vs taxes, arrival after departure, bad times, cabin classes."""
    p, t = F.col("totalPrice"), F.col("taxes")
    aggs = [F.count_if(p.isNotNull() & t.isNotNull()).alias("price_ge_taxes__checked"),
            F.count_if(t > p).alias("price_ge_taxes__violations")]
    for leg in (0, 1):
        dep, arr = F.col(f"legs{leg}_departureAt"), F.col(f"legs{leg}_arrivalAt")
        pd_, pa = parse_time(dep), parse_time(arr)
        both = pd_.isNotNull() & pa.isNotNull()
        aggs += [F.count_if(both).alias(f"leg{leg}_arrival_after_departure__checked"),
                 F.count_if(both & (pa <= pd_)).alias(f"leg{leg}_arrival_after_departure__violations")]
        given = dep.isNotNull() | arr.isNotNull()
        bad = (dep.isNotNull() & pd_.isNull()) | (arr.isNotNull() & pa.isNull())
        aggs += [F.count_if(given).alias(f"leg{leg}_bad_time__checked"),
                 F.count_if(bad).alias(f"leg{leg}_bad_time__violations")]
    cabins = [F.col(c) for c in df.columns if c.endswith("_cabinClass")]
    any_cabin = F.lit(False)
    invalid = F.lit(False)
    for c in cabins:
        any_cabin = any_cabin | c.isNotNull()
        invalid = invalid | (c.isNotNull() & ~c.isin(1, 2, 4))
    aggs += [F.count_if(any_cabin).alias("cabin_class_valid__checked"),
             F.count_if(invalid).alias("cabin_class_valid__violations")]
    rules = ["price_ge_taxes", "leg0_arrival_after_departure", "leg1_arrival_after_departure",
             "leg0_bad_time", "leg1_bad_time", "cabin_class_valid"]
    stack = ", ".join(f"'{r}', `{r}__checked`, `{r}__violations`" for r in rules)
    long = df.agg(*aggs).selectExpr(f"stack({len(rules)}, {stack}) as (rule, checked, violations)")
    return long.select("rule", "checked", "violations",
                       F.coalesce(F.try_divide(F.col("violations"), F.col("checked")), F.lit(0.0)).alias("share"))


def bad_flight_times(df: DataFrame) -> Column:
    """True when arrival is not after departure on leg 0 or leg 1 (both times parse)."""
    conds = []
    for leg in (0, 1):
        if f"legs{leg}_departureAt" in df.columns:
            d, a = parse_time(F.col(f"legs{leg}_departureAt")), parse_time(F.col(f"legs{leg}_arrivalAt"))
            conds.append(d.isNotNull() & a.isNotNull() & (a <= d))
    out = F.lit(False)
    for c in conds:
        out = out | c
    return F.coalesce(out, F.lit(False))


def quarantine_flight_times(df: DataFrame) -> DataFrame:
    """All options unchanged plus ``quarantined`` for rows whose arrival is not after departure."""
    return df.withColumn("quarantined", bad_flight_times(df))


def fd_check(df: DataFrame, a: str = "profileId", b: str = "companyID") -> DataFrame:
    """Values of ``a`` that map to more than one distinct non-null value of ``b``."""
    g = df.where(F.col(a).isNotNull()).groupBy(F.col(a).cast("string").alias("key_value")).agg(
        F.count_distinct(F.col(b)).alias("partners"))
    return g.where(F.col("partners") > 1)


def constant_columns(df: DataFrame, group: Sequence[str] = ("segment_level", "group_category"),
                     exclude: Sequence[str] = ()) -> DataFrame:
    """(group..., column_name) where the column holds one value only (missing counts as a value)."""
    names = [c for c in df.columns if c not in group and c not in exclude]
    aggs = []
    for i, n in enumerate(names):
        v = present(df, n)
        m = F.count(v)
        const = (m == 0) | ((m == F.count(F.lit(1))) & (F.min(v) == F.max(v)))
        aggs.append(const.alias(f"k{i}"))
    wide = df.groupBy(*group).agg(*aggs)
    arr = F.array(*[F.when(F.col(f"k{i}"), F.lit(n)) for i, n in enumerate(names)])
    return wide.select(*group, F.explode(F.array_compact(arr)).alias("column_name"))


INT_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
              ("int", -2147483648, 2147483647), ("bigint", -(2**63), 2**63 - 1)]


def schema_advice(df: DataFrame) -> DataFrame:
    """Narrowest integer type holding each numeric column's range, or ``float`` for fractional doubles."""
    names = numeric_columns(df)
    aggs = []
    for i, n in enumerate(names):
        x = present(df, n).cast("double")
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"),
                 F.count_if(x.isNotNull() & (x != F.floor(x))).alias(f"fr{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, n in enumerate(names):
        mn, mx, fr = row[f"mn{i}"], row[f"mx{i}"], row[f"fr{i}"]
        advised = None
        if mn is not None:
            if fr == 0:
                advised = next((t for t, lo, hi in INT_RANGES if lo <= mn and mx <= hi), "bigint")
            elif is_floating(df, n):
                advised = "float"
        out.append((n, mn, mx, advised))
    return df.sparkSession.createDataFrame(out, "column_name string, min_value double, max_value double, "
                                                "advised string")


def session_size_stats(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distribution of session sizes (rows per session)."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile(F.col("n"), F.array(*[F.lit(x) for x in (0.5, 0.25, 0.75, 0.9, 0.95, 0.99)]))
    g = sizes.agg(F.count(F.lit(1)).alias("n_sessions"), F.avg("n").alias("mean"), q.alias("_q"),
                  F.min("n").alias("min"), F.max("n").alias("max"), F.stddev_samp("n").alias("std"),
                  F.count_if(F.col("n") > 10).alias("sessions_over_10"))
    return g.select("n_sessions", "mean", F.col("_q")[0].alias("median"), "min", "max", "std",
                    F.col("_q")[1].alias("p25"), F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"),
                    F.col("_q")[4].alias("p95"), F.col("_q")[5].alias("p99"), "sessions_over_10")


USER_ATTRIBUTES = ("isVip", "bySelf", "isAccess3D", "sex", "nationality", "has_frequent_flyer",
                   "has_corporate_tariff")


def user_segments(df: DataFrame, user: str = "profileId", id_col: str = ID) -> DataFrame:
    """Share of travellers per profile attribute value, each traveller counted once (smallest Id)."""
    attrs = F.struct(
        F.col("isVip").cast("string").alias("isVip"), F.col("bySelf").cast("string").alias("bySelf"),
        F.col("isAccess3D").cast("string").alias("isAccess3D"), F.col("sex").cast("string").alias("sex"),
        F.col("nationality").cast("string").alias("nationality"),
        F.col("frequentFlyer").isNotNull().cast("string").alias("has_frequent_flyer"),
        F.col("corporateTariffCode").isNotNull().cast("string").alias("has_corporate_tariff"))
    users = df.groupBy(user).agg(F.min_by(attrs, F.col(id_col)).alias("a"))
    stack = ", ".join(f"'{a}', a.{a}" for a in USER_ATTRIBUTES)
    long = users.selectExpr(f"stack({len(USER_ATTRIBUTES)}, {stack}) as (attribute, value)")
    long = long.select("attribute", F.coalesce(F.col("value"), F.lit("null")).alias("value"))
    g = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("travellers"))
    total = users.agg(F.count(F.lit(1)).alias("_all"))
    return g.crossJoin(F.broadcast(total)).select("attribute", "value", "travellers",
                                                  (F.col("travellers") / F.col("_all")).alias("share"))


def company_tariff_pivot(df: DataFrame) -> DataFrame:
    """Rows per (company, tariff code) in long form; a null tariff reads ``none``."""
    tariff = F.coalesce(F.col("corporateTariffCode").cast("string"), F.lit("none"))
    return df.groupBy("companyID", tariff.alias("tariff")).agg(F.count(F.lit(1)).alias("rows"))


def selection_rate(df: DataFrame, column: str, target: str = "selected") -> DataFrame:
    """Choice rate per value of a categorical column, highest first, with rank."""
    g = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("options"), F.count_if(F.col(target) == 1).alias("chosen"))
    g = g.withColumn("rate", F.col("chosen") / F.col("options"))
    return g.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rate"), F.asc("value"))))


def long_values(df: DataFrame, names: Sequence[str], cast: str) -> DataFrame:
    """``(column_name, value)`` rows of the given columns, one per non-null cell.

    The unpivot is a generator inside the scan's stage, so no row of the wide
    table is copied per column before the aggregation that follows.
    """
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast(cast).alias("value")) for n in names])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, names: Sequence[str], cast: str = "double") -> DataFrame:
    """Exact distinct non-null count per column: one shuffle of distinct (column, value) pairs.

    Many ``count(DISTINCT ...)`` aggregates in one ``agg`` make Spark expand
    every row once per column; here each task first reduces its cells to the
    distinct pairs it holds, so only those cross the network.
    """
    pairs = long_values(df, names, cast).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def approx_distinct_values(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values of every text column, in one pass.

    One sketch per column; tasks merge their sketches before the shuffle, so
    the exchange carries at most one sketch per column and task.
    """
    names = string_columns(df)
    spark = df.sparkSession
    found = long_values(df, names, "string").groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    every = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, _pos int")
    return every.join(found, "column_name", "left").orderBy("_pos").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))


def approx_deciles(df: DataFrame, column: str = "totalPrice", bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate decile edges of a column and the rows falling into each bin."""
    from skyrank.functions.expr import qcut_code, qcut_edges
    x = present(df, column).cast("double")
    edges = df.agg(qcut_edges(x, bins, approx=True, accuracy=accuracy).alias("_e"))
    binned = df.select(x.alias("_x")).crossJoin(F.broadcast(edges)).select(
        qcut_code(F.col("_x"), F.col("_e")).alias("code"))
    counts = binned.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("bin_rows"))
    idx = edges.select(F.posexplode("_e").alias("edge_index", "edge"), F.size("_e").alias("_m"))
    return idx.join(counts, idx["edge_index"] == counts["code"], "left").select(
        F.col("edge_index").cast("int"), "edge",
        F.when(F.col("edge_index") < F.col("_m") - 1, F.coalesce(F.col("bin_rows"), F.lit(0)))
        .cast("bigint").alias("bin_rows"))
