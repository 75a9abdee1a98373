"""Feature discovery, quality gates and feature selection.

Candidate features are ``Column`` expressions generated on the driver; every
candidate is judged inside *one* aggregate over the table (population
variance, missing share, min and max), and only the survivors are projected.
Selection statistics (variances, correlations, F statistics, binned mutual
information) are likewise single aggregates with map-side combining, so their
cost is one scan regardless of the number of columns.  Only per-column
summaries -- a handful of numbers per column -- ever reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.expr import qcut_code, quantile_fractions, safe_corr
from skyrank.operators.quantiles import exact_quantiles, quantiles_of_counts, value_counts
from skyrank.operators.session_features import rank_columns
from skyrank.sources.storage import checkpoint
from skyrank.sources.tables import WIDE_ROWS_PER_TASK, by_session

EXCLUDE = ("Id", "profileId", "companyID", "selected")

# binary operations tried by arithmetic discovery, in enumeration order
ARITHMETIC: dict[str, Callable[[Column, Column], Column]] = {
    "add": lambda a, b: a + b,
    "absdiff": lambda a, b: F.abs(a - b),
    "mul": lambda a, b: a * b,
    "div": lambda a, b: F.when(b != -1, F.try_divide(a, b + 1)),
    "max": lambda a, b: F.greatest(a, b),
    "min": lambda a, b: F.least(a, b),
}


def quality_aggs(named: Sequence[tuple[str, Column]]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (_, c) in enumerate(named):
        x = c.cast("double")
        aggs += [F.var_pop(x).alias(f"v{i}"), F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    return aggs


def judge(df: DataFrame, named: Sequence[tuple[str, Column]], min_var: float = 0.01,
          max_missing: float = 0.8) -> list[bool]:
    """Quality gate for many candidates in one aggregate: variance, missing share, two distinct values."""
    if not named:
        return []
    row = df.agg(*quality_aggs(named)).first()
    rows = row["__rows"] or 0
    out = []
    for i in range(len(named)):
        v, n, lo, hi = row[f"v{i}"], row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]
        miss = 1.0 - (n / rows) if rows else 1.0
        out.append(v is not None and v >= min_var and miss <= max_missing and lo is not None and lo != hi)
    return out


def feature_quality(enc: DataFrame, cols: Sequence[str], min_var: float = 0.01,
                    max_missing: float = 0.8) -> DataFrame:
    """Population variance, missing share, distinct count and pass flag of every column."""
    from skyrank.operators.profile import distinct_counts

    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.var_pop(x).alias(f"v{i}"), F.count(x).alias(f"n{i}")]
    wide = enc.agg(*aggs)
    stack = ", ".join(f"'{c}', v{i}, n{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("__rows", f"stack({len(cols)}, {stack}) as (column_name, var_pop, n)")
    order = enc.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    distinct = distinct_counts(enc, cols)
    long = long.join(order, "column_name").join(distinct, "column_name", "left").orderBy("_pos") \
        .withColumn("n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint"))
    miss = F.coalesce(F.try_divide(F.col("__rows") - F.col("n"), F.col("__rows")), F.lit(1.0))
    passes = F.coalesce((F.col("var_pop") >= min_var) & (miss <= max_missing) & (F.col("n_distinct") >= 2),
                        F.lit(False))
    return long.select("column_name", "var_pop", miss.alias("missing_share"), "n_distinct", passes.alias("passes"))


def arithmetic_candidates(cols: Sequence[str], first: int = 10) -> list[tuple[str, Column]]:
    base = list(cols)[:first]
    out = []
    for a, b in itertools.combinations(base, 2):
        for op, fn in ARITHMETIC.items():
            value = fn(F.col(a).cast("double"), F.col(b).cast("double")).try_cast("bigint")
            out.append((f"auto_{op}_{a}_{b}", value))
    return out


def keep_first(df: DataFrame, named: Sequence[tuple[str, Column]], top_k: int) -> list[tuple[str, Column]]:
    verdicts = judge(df, named)
    return [nc for nc, ok in zip(named, verdicts) if ok][:top_k]


def keep_first_stored(df: DataFrame, named: Sequence[tuple[str, Column]], top_k: int) -> list[tuple[str, Column]]:
    """Like :func:`keep_first` for a stored table, which is read again until ``top_k`` candidates have passed."""
    kept: list[tuple[str, Column]] = []
    for start in range(0, len(named), 2 * top_k):
        kept += keep_first(df, named[start:start + 2 * top_k], top_k - len(kept))
        if len(kept) == top_k:
            break
    return kept


def discover_arithmetic(enc: DataFrame, cols: Sequence[str], top_k: int = 20, keep=keep_first) -> list[tuple[str, Column]]:
    """Pairwise add / abs-diff / product / ratio / max / min of the first ten columns that pass the gate."""
    return keep(enc, arithmetic_candidates(cols), top_k)


def conditional_candidates(enc: DataFrame, cols: Sequence[str], first: int = 8) -> list[tuple[str, Column]]:
    base = list(cols)[:first]
    if not base:
        return []
    q = exact_quantiles(enc, base, (0.5, 0.75))
    med, p75 = ({c: q[c][i] if c in q else None for c in base} for i in (0, 1))
    out = []
    for a, b in itertools.combinations(base, 2):
        both = (F.col(a) > F.lit(med[a])) & (F.col(b) > F.lit(med[b]))
        either = (F.col(a) > F.lit(p75[a])) | (F.col(b) > F.lit(p75[b]))
        out.append((f"auto_both_high_{a}_{b}", F.coalesce(both, F.lit(False)).cast("int")))
        out.append((f"auto_either_high_{a}_{b}", F.coalesce(either, F.lit(False)).cast("int")))
    return out


def discover_conditional(enc: DataFrame, cols: Sequence[str], top_k: int = 15, keep=keep_first) -> list[tuple[str, Column]]:
    """Both-above-median and either-above-p75 indicators over ordered pairs of the first eight columns."""
    return keep(enc, conditional_candidates(enc, cols), top_k)


# columns that discovery combines and ranks
DISCOVERY_COLUMNS = 10


def discover(train: DataFrame, cols: Sequence[str], arithmetic: int = 16, conditional: int = 12
             ) -> list[tuple[str, Column]]:
    """Arithmetic, session-rank and conditional features of the first ten columns, as expressions for any encoded table.

    Which features exist, and the medians and quartiles that conditions compare
    with, depend on ``train`` alone, which should be stored, as it is read several times.
    """
    ranks = [(f"auto_{kind}_{c}", x) for c in cols[:DISCOVERY_COLUMNS]
             for kind, x in zip(("rank", "pct_rank", "vs_max"), rank_columns(F.col(c), c))]
    return (discover_arithmetic(train, cols, arithmetic, keep_first_stored) + ranks
            + discover_conditional(train, cols, conditional, keep_first_stored))


def feature_rows(df: DataFrame, named: Sequence[tuple[str, Column]]) -> DataFrame:
    """(Id, ranker_id, features): the discovered features of every option, as whole numbers in one array.

    Session ranks sort the options of a task once per column, and all these
    sorts are held at once, so a task takes fewer rows than elsewhere.
    """
    placed = by_session(df, rows_per_task=WIDE_ROWS_PER_TASK)
    return (placed.select("Id", "ranker_id", *[c.cast("bigint").alias(n) for n, c in named])
            .select("Id", "ranker_id", F.array(*[F.col(n) for n, _ in named]).alias("features")))


def as_positions(spark, named: Sequence[tuple[str, Column]]) -> DataFrame:
    return spark.createDataFrame([(n, i + 1) for i, (n, _) in enumerate(named)], "feature string, position int")


def poly_interactions(enc: DataFrame, cols: Sequence[str], first: int = 5, keep: int = 50) -> DataFrame:
    """Pairwise products of the first five columns, ranked by sample variance (ties by name)."""
    base = list(cols)[:first]
    prods = [(f"{a}_x_{b}", F.col(a).cast("double") * F.col(b).cast("double"))
             for a, b in itertools.combinations(base, 2)]
    if not prods:
        return enc.sparkSession.createDataFrame([], "feature string, variance double, position int")
    wide = enc.agg(*[F.var_samp(c).alias(f"v{i}") for i, (_, c) in enumerate(prods)])
    stack = ", ".join(f"'{n}', v{i}" for i, (n, _) in enumerate(prods))
    long = wide.selectExpr(f"stack({len(prods)}, {stack}) as (feature, variance)")
    w = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("feature"))
    return long.withColumn("position", F.row_number().over(w)).where(F.col("position") <= keep)


def _numeric_stack(wide: DataFrame, cols: Sequence[str], prefix: str, name: str) -> DataFrame:
    stack = ", ".join(f"'{c}', {prefix}{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, {name})")


def select_nonconstant(enc: DataFrame, cols: Sequence[str], max_top_share: float = 0.995) -> DataFrame:
    """Drop constant columns and columns whose most frequent value (null included) covers >= 99.5 % of rows."""
    counts = value_counts(enc, cols, lambda c: F.col(c).cast("double"))
    per = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("d"), F.max("n").alias("t"), F.sum("n").alias("n"))
    names = enc.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    rows = enc.agg(F.count(F.lit(1)).alias("rows"))
    # one row per column and a one-row total
    long = names.join(per, "column_name", "left").fillna(0).crossJoin(F.broadcast(rows))
    nulls = F.col("rows") - F.col("n")
    top_share = F.try_divide(F.greatest("t", nulls), F.col("rows"))
    keep = (F.col("d") + (nulls > 0).cast("int") > 1) & (top_share < max_top_share)
    return long.select("column_name", top_share.alias("top_share"), F.coalesce(keep, F.lit(False)).alias("keep"))


def correlation_matrix(enc: DataFrame, cols: Sequence[str], fill: float = 0.0) -> list[list[float]]:
    """Pearson correlation matrix of the columns (nulls filled) via MLlib; undefined entries are 0."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    filled = enc.select(*[F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c) for c in cols])
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(filled).select("_v")
    m = Correlation.corr(vec, "_v").first()[0].toArray()
    n = len(cols)
    return [[0.0 if m[i][j] != m[i][j] else float(m[i][j]) for j in range(n)] for i in range(n)]


def select_uncorrelated(enc: DataFrame, cols: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Drop every column whose |corr| with an earlier one, itself kept or not, exceeds the threshold."""
    m = correlation_matrix(enc, cols)
    partners = [next((cols[j] for j in range(i) if abs(m[i][j]) > threshold), None) for i in range(len(cols))]
    rows = [(c, partner is None, partner) for c, partner in zip(cols, partners)]
    return enc.sparkSession.createDataFrame(rows, "column_name string, keep boolean, correlated_with string")


def variance_topk(enc: DataFrame, cols: Sequence[str], k: int = 80) -> DataFrame:
    """Top-k columns by sample variance (ties by name)."""
    wide = enc.agg(*[F.var_samp(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])
    long = _numeric_stack(wide, cols, "v", "variance")
    w = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("column_name"))
    return long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def target_correlation(enc: DataFrame, cols: Sequence[str], target: str = "selected") -> DataFrame:
    """|Pearson correlation| of each column with the target, ranked descending (ties by name)."""
    y = F.col(target).cast("double")
    wide = enc.agg(*[F.abs(safe_corr(F.col(c).cast("double"), y)).alias(f"r{i}") for i, c in enumerate(cols)])
    long = _numeric_stack(wide, cols, "r", "abs_corr")
    w = Window.orderBy(F.col("abs_corr").desc(), F.col("column_name"))
    return long.withColumn("rank", F.row_number().over(w))


def high_corr_pairs(enc: DataFrame, cols: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Column pairs whose |Pearson correlation| exceeds the threshold (signed value kept)."""
    m = correlation_matrix(enc, cols)
    values = {(i, j): m[i][j] for i, j in itertools.combinations(range(len(cols)), 2)}
    rows = [(cols[i], cols[j], float(r)) for (i, j), r in values.items() if abs(r) > threshold]
    return enc.sparkSession.createDataFrame(rows, "column_a string, column_b string, corr double")


def mutual_information(enc: DataFrame, cols: Sequence[str], target: str = "selected", bins: int = 10,
                       k: int = 50) -> DataFrame:
    """Mutual information (nats) of each decile-binned column with the target; top k.

    Every value is counted once per target.  Decile edges and bins then come from
    these counts, so the work on a value does not grow with its rows.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    counts = checkpoint(enc.select(F.col(target).alias("_y"), F.inline(cells)).groupBy("column_name", "value", "_y")
                        .agg(F.count(F.lit(1)).alias("n")))
    values = counts.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    found = quantiles_of_counts(values, quantile_fractions(bins))
    edges = enc.sparkSession.createDataFrame([(c, list(dict.fromkeys(found.get(c, [])))) for c in cols],
                                             "column_name string, edges array<double>")  # one row per column
    bin_of = F.coalesce(qcut_code("value", F.col("edges")), F.lit(-1))
    joint = counts.join(F.broadcast(edges), "column_name").groupBy("column_name", bin_of.alias("bin"), "_y").agg(F.sum("n").alias("n"))
    w_all = Window.partitionBy("column_name")
    w_bin = Window.partitionBy("column_name", "bin")
    w_y = Window.partitionBy("column_name", "_y")
    total = F.sum("n").over(w_all)
    p = F.col("n") / total
    px = F.sum("n").over(w_bin) / total
    py = F.sum("n").over(w_y) / total
    terms = joint.select("column_name", (p * F.log(p / (px * py))).alias("t"))
    mi = terms.groupBy("column_name").agg(F.sum("t").alias("mi"))
    w = Window.orderBy(F.col("mi").desc(), F.col("column_name"))
    return mi.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def anova_f(enc: DataFrame, cols: Sequence[str], target: str = "selected", k: int = 50) -> DataFrame:
    """One-way ANOVA F of each column between chosen and not-chosen options (nulls as -1); top k."""
    y = F.col(target)
    aggs = []
    for i, c in enumerate(cols):
        x = F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
        for g, cond in (("1", y == 1), ("0", y != 1)):
            aggs += [F.count_if(cond).alias(f"n{g}_{i}"), F.sum(F.when(cond, x)).alias(f"s{g}_{i}"),
                     F.sum(F.when(cond, x * x)).alias(f"q{g}_{i}")]
    row = enc.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        n1, n0 = row[f"n1_{i}"] or 0, row[f"n0_{i}"] or 0
        s1, s0 = row[f"s1_{i}"] or 0.0, row[f"s0_{i}"] or 0.0
        q1, q0 = row[f"q1_{i}"] or 0.0, row[f"q0_{i}"] or 0.0
        n = n1 + n0
        f = None
        if n1 > 0 and n0 > 0 and n > 2:
            mean = (s1 + s0) / n
            ssb = n1 * (s1 / n1 - mean) ** 2 + n0 * (s0 / n0 - mean) ** 2
            ssw = (q1 - s1 * s1 / n1) + (q0 - s0 * s0 / n0)
            if ssw > 1e-12 * max(1.0, q1 + q0):
                f = (ssb / 1.0) / (ssw / (n - 2))
        out.append((c, f))
    df = enc.sparkSession.createDataFrame(out, "column_name string, f double")
    w = Window.orderBy(F.col("f").desc_nulls_last(), F.col("column_name"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def random_cut(names: Sequence[str], n: int, seed: int = 4201) -> list[str]:
    """At most ``n`` names, chosen by a seeded hash of the name (independent of list order)."""
    import hashlib

    def key(name: str) -> str:
        return hashlib.md5(f"{seed}#{name}".encode()).hexdigest()

    chosen = set(sorted(names, key=key)[:n])
    return [c for c in names if c in chosen]


class FeatureSelector:
    """Fitted choice of model columns: near-constant filter, then correlation filter, then a seeded cut.

    Only if more than ``max_features`` columns vary, those correlated with an
    earlier one go, and a seeded choice is made among what is left.

    ``fit`` judges the candidate columns of a training table (keys and target
    are never candidates and are always kept); ``transform`` projects any
    table onto the kept columns, filling columns the table lacks with -1 so
    training and test matrices line up.  The fitted list is saved as one JSON
    row.
    """

    def __init__(self, max_features: int = 80, max_top_share: float = 0.995, corr_threshold: float = 0.95,
                 seed: int = 4201, keep: Sequence[str] = ("Id", "ranker_id", "selected")):
        self.max_features = max_features
        self.max_top_share = max_top_share
        self.corr_threshold = corr_threshold
        self.seed = seed
        self.keep = list(keep)
        self.selected: list[str] = []
        self.verdicts: list[tuple[str, bool, bool, bool]] = []  # name, constant, correlated, kept

    def fit(self, df: DataFrame, cols: Sequence[str]) -> "FeatureSelector":
        cols = [c for c in cols if c not in self.keep]
        varied = {r["column_name"] for r in select_nonconstant(df, cols, self.max_top_share).collect() if r["keep"]}
        named = [c for c in cols if c in varied]
        correlated: set[str] = set()
        if len(named) > self.max_features:
            m = correlation_matrix(df, named)
            correlated = {c for i, c in enumerate(named) if any(abs(r) > self.corr_threshold for r in m[i][:i])}
        self.selected = random_cut([c for c in named if c not in correlated], self.max_features, self.seed)
        self.verdicts = [(c, c not in varied, c in correlated, c in self.selected) for c in cols]
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        keys = [F.col(c) for c in self.keep if c in df.columns]
        feats = [F.col(c) if c in df.columns else F.lit(-1).alias(c) for c in self.selected]
        return df.select(*keys, *feats)

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.selected, self.keep)], "selected array<string>, keep array<string>") \
            .coalesce(1).write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark, path: str) -> "FeatureSelector":
        row = spark.read.json(path).first()
        out = FeatureSelector(keep=list(row["keep"]))
        out.selected = list(row["selected"])
        return out


def select_varied(enc: DataFrame, cols: Sequence[str], max_mode_share: float = 0.95,
                  min_distinct_ratio: float = 0.01) -> DataFrame:
    """Keep columns with several values, no value on ``max_mode_share`` of rows, and enough distinct values.

    Over non-null values: ``distinct`` and the count of the most frequent
    value, both relative to all rows.  One unpivot to (column, value) and one
    count per pair (combined map-side) give every column's value counts in a
    single job; many exact distinct counts in one aggregate would instead
    copy every row once per column.
    """
    cols = list(cols)
    rows = enc.agg(F.count(F.lit(1)).alias("_rows"))
    long = enc.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_cv")).select("_cv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"), F.max("_n").alias("_mode"))
    names = enc.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    # one row per candidate column and a one-row total: both bounded by the column count
    j = F.broadcast(names).join(per, "column_name", "left").crossJoin(F.broadcast(rows))
    distinct = F.coalesce(F.col("distinct"), F.lit(0))
    mode_share = F.coalesce(F.col("_mode"), F.lit(0)) / F.col("_rows")
    ratio = distinct / F.col("_rows")
    keep = (distinct > 1) & (mode_share < max_mode_share) & (ratio > min_distinct_ratio)
    return j.orderBy("_pos").select("column_name", distinct.alias("distinct"), mode_share.alias("mode_share"),
                                    ratio.alias("distinct_ratio"), F.coalesce(keep, F.lit(False)).alias("keep"))
