"""Turn scores into per-session permutations and evaluate them.

Ranks are ``row_number`` over the session ordered by score descending with the
option ``Id`` as tie-breaker, so every session gets a strict permutation
1..n that does not depend on row order.  Metrics are one aggregate per
session followed by one global aggregate; a top-k filter on a rank becomes a
``WindowGroupLimit`` that prunes rows before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.expr import parse_duration, pct_rank, readable_duration, seeded_unit
from skyrank.sources.tables import by_session

KEY = "ranker_id"
ID = "Id"


def distinct_options(df: DataFrame, key: str = KEY, id_col: str = ID) -> DataFrame:
    """One row per option: exact copies (same Id) collapse to one.

    The table is hash-partitioned on the session key first, so the
    de-duplication and any later per-session window reuse one exchange.
    """
    return by_session(df, key).dropDuplicates([key, id_col])


def fold_mean(scores: DataFrame, model: str | None = None, score: str = "score") -> DataFrame:
    """Mean of an option's usable (non-null, non-NaN) scores over folds, per model or for one model."""
    s = F.col(score)
    usable = scores.where(s.isNotNull() & ~F.isnan(s))
    if model is not None:
        # placed by session first, so ranking the means needs no second shuffle
        usable = by_session(usable.where(F.col("model") == model), KEY, rows=scores.count())
        return usable.groupBy(ID, KEY).agg(F.avg(s).alias("score"))
    return usable.groupBy(ID, KEY, "model").agg(F.avg(s).alias("score"))


def rank_desc(score: str | Column, key: str = KEY, id_col: str = ID) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.row_number().over(Window.partitionBy(key).orderBy(s.desc_nulls_last(), F.col(id_col).asc()))


def rank_asc(value: str | Column, key: str = KEY, id_col: str = ID) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.row_number().over(Window.partitionBy(key).orderBy(v.asc_nulls_last(), F.col(id_col).asc()))


def rank_sessions(scored: DataFrame, score: str = "score", key: str = KEY, id_col: str = ID) -> DataFrame:
    """Strict rank per session by score descending, ties by Id."""
    return scored.withColumn("rank", rank_desc(score, key, id_col))


def top_k(ranked: DataFrame, k: int = 3, rank: str = "rank") -> DataFrame:
    return ranked.where(F.col(rank) <= k)


def random_rank(options: DataFrame, seed: int = 4201, key: str = KEY, id_col: str = ID) -> DataFrame:
    """Seeded pseudo-random permutation of each session's distinct options."""
    d = options.select(id_col, key).distinct()
    return d.withColumn("rank", rank_asc(seeded_unit(F.col(id_col), seed), key, id_col))


def baseline_rank(raw: DataFrame, key: str = KEY, id_col: str = ID) -> DataFrame:
    """Rule baselines over distinct options: price, leg-0 duration, departure time, weighted sum."""
    d = distinct_options(raw.select(id_col, key, "totalPrice", "legs0_duration", "legs0_departureAt"), key, id_col)
    d = d.withColumn("_dur", readable_duration("legs0_duration"))
    weighted = 0.7 * pct_rank(F.col("totalPrice"), key) + 0.3 * pct_rank(F.col("_dur"), key)
    d = d.withColumn("_w", weighted)
    return d.select(id_col, key,
                    rank_asc("totalPrice", key, id_col).alias("rank_price"),
                    rank_asc("_dur", key, id_col).alias("rank_duration"),
                    rank_asc("legs0_departureAt", key, id_col).alias("rank_departure"),
                    rank_asc("_w", key, id_col).alias("rank_weighted"))


def _chosen_with_rank(ranked: DataFrame, labels: DataFrame, rank: str, key: str = KEY,
                      id_col: str = ID, target: str = "selected") -> DataFrame:
    """Distinct options with their rank and 0/1 label."""
    lab = labels.select(id_col, key, F.col(target).alias("_y")).dropDuplicates([key, id_col])
    return ranked.select(id_col, key, F.col(rank).alias("_r")).join(lab, [key, id_col])


def hitrate_at_k(ranked: DataFrame, labels: DataFrame, rank: str = "rank", k: int = 3, min_options: int = 11,
                 key: str = KEY, id_col: str = ID, target: str = "selected") -> DataFrame:
    """Share of eligible sessions whose chosen option is ranked within the top k."""
    j = _chosen_with_rank(ranked, labels, rank, key, id_col, target)
    per = j.groupBy(key).agg(F.count_distinct(id_col).alias("_n"),
                             F.max((F.col("_y") == 1).cast("int")).alias("_pos"),
                             F.max(((F.col("_y") == 1) & (F.col("_r") <= k)).cast("int")).alias("_hit"))
    eligible = per.where((F.col("_n") >= min_options) & (F.col("_pos") == 1))
    g = eligible.agg(F.count(F.lit(1)).alias("sessions"), F.sum("_hit").cast("bigint").alias("hits"))
    return g.select(F.lit(k).alias("k"), F.lit(min_options).alias("min_options"), "sessions",
                    F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
                    F.try_divide(F.col("hits").cast("double"), F.col("sessions")).alias("hitrate"))


def ndcg_at_k(ranked: DataFrame, labels: DataFrame, rank: str = "rank", k: int = 3, key: str = KEY,
              id_col: str = ID, target: str = "selected") -> DataFrame:
    """Mean NDCG@k over sessions with at least one chosen option (binary gains)."""
    j = _chosen_with_rank(ranked, labels, rank, key, id_col, target)
    pos = (F.col("_y") == 1).cast("int")
    per = j.groupBy(key).agg(
        F.sum(F.when((F.col("_r") <= k) & (F.col("_y") == 1), 1.0 / F.log2(F.col("_r") + 1)).otherwise(0.0))
        .alias("_dcg"), F.sum(pos).alias("_m"))
    per = per.where(F.col("_m") > 0)
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("_m"), F.lit(k))), F.lit(0.0),
                        lambda acc, i: acc + 1.0 / F.log2(i + 1))
    per = per.select((F.col("_dcg") / ideal).alias("_ndcg"))
    return per.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("sessions"), F.avg("_ndcg").alias("ndcg"))


def mrr(ranked: DataFrame, labels: DataFrame, rank: str = "rank", k: int = 3, key: str = KEY,
        id_col: str = ID, target: str = "selected") -> DataFrame:
    """Mean reciprocal rank of the chosen option, with precision and recall at k."""
    j = _chosen_with_rank(ranked, labels, rank, key, id_col, target)
    chosen = F.col("_y") == 1
    per = j.groupBy(key).agg(F.min(F.when(chosen, F.col("_r"))).alias("_best"),
                             F.count_if(chosen).alias("_m"),
                             F.count_if(chosen & (F.col("_r") <= k)).alias("_top"))
    per = per.where(F.col("_m") > 0)
    return per.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("sessions"), F.avg(1.0 / F.col("_best")).alias("mrr"),
                   F.avg(F.col("_top") / k).alias("precision_at_k"),
                   F.avg(F.col("_top") / F.col("_m")).alias("recall_at_k"))


def _rows_below(counts: DataFrame, value: str = "_s", count: str = "_c",
                target_per_bucket: int = 200_000) -> DataFrame:
    """Add ``_below``, the number of rows whose value is smaller, to a table of distinct values.

    A running sum over all values in one window would move every distinct
    value into one task.  Instead the values are cut into ranges at
    approximate quantile edges (each range about ``target_per_bucket``
    distinct values; equal values always share a range), the running sum is
    taken within each range, and each range adds the rows of all lower
    ranges, a table with one row per range that is broadcast.  The result is
    exact; only the range boundaries are approximate.
    """
    n_values = counts.count()
    buckets = max(1, min(65536, -(-n_values // target_per_bucket)))
    if buckets == 1:
        ranged = counts.withColumn("_b", F.lit(0.0))
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        edges = counts.agg(F.percentile_approx(value, fractions, 10 * buckets)).first()[0]
        splits = [float("-inf"), *sorted(set(float(e) for e in edges)), float("inf")]
        ranged = Bucketizer(splits=splits, inputCol=value, outputCol="_b", handleInvalid="keep").transform(counts)
    in_range = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum(count).over(in_range), F.lit(0)))
    per_range = ranged.groupBy("_b").agg(F.sum(count).alias("_bc"))
    # one row per range: at most 65,536 rows, so the running sum and the broadcast are bounded
    offsets = per_range.select("_b", (F.sum("_bc").over(Window.orderBy("_b")) - F.col("_bc")).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_b").select(
        *counts.columns, (F.col("_offset") + F.col("_local")).alias("_below"))


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "_y") -> DataFrame:
    """AUC (Mann-Whitney with half credit for ties) and precision/recall/F1 above the median score.

    Both the AUC and the median need the position of each distinct score in
    the sorted order; :func:`_rows_below` gives it without a global sort in
    one task.  The median is read from those positions (linear interpolation
    between the two middle order statistics), so it is exact.
    """
    s, y = F.col(score), F.col(label)
    d = scored.where(s.isNotNull()).select(s.cast("double").alias("_s"), (y == 1).cast("int").alias("_p"))
    g = d.groupBy("_s").agg(F.count(F.lit(1)).alias("_c"), F.sum("_p").alias("_cp"))
    g = _rows_below(g)
    # positions are 0-based; the median sits between positions floor(m) and ceil(m), m = (n - 1) / 2
    totals = g.agg(F.sum("_c").alias("_n"), F.sum("_cp").alias("_np"),
                   F.sum(F.col("_cp") * (F.col("_below") + (F.col("_c") + 1) / 2.0)).alias("_rs"))
    mid = g.crossJoin(F.broadcast(totals)).select(
        "*", ((F.col("_n") - 1) / 2.0).alias("_m"))

    def holds(pos: Column) -> Column:
        return (F.col("_below") <= pos) & (pos < F.col("_below") + F.col("_c"))

    lo, hi = F.floor(F.col("_m")), F.ceil(F.col("_m"))
    stats = mid.agg(F.first("_n").alias("_n"), F.first("_np").alias("_np"), F.first("_rs").alias("_rs"),
                    F.max(F.when(holds(lo), F.col("_s"))).alias("_lo"),
                    F.max(F.when(holds(hi), F.col("_s"))).alias("_hi"),
                    F.first(F.col("_m") - F.floor(F.col("_m"))).alias("_frac"))
    thr = stats.select("*", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("threshold"))
    counts = d.crossJoin(F.broadcast(thr.select("threshold"))).agg(
        F.count_if((F.col("_s") > F.col("threshold")) & (F.col("_p") == 1)).alias("_tp"),
        F.count_if(F.col("_s") > F.col("threshold")).alias("_pp"),
        F.sum("_p").alias("_ap"))
    j = thr.crossJoin(counts)
    n_pos, n_all = F.col("_np"), F.col("_n")
    n_neg = n_all - n_pos
    auc = F.try_divide(F.col("_rs") - n_pos * (n_pos + 1) / 2.0, n_pos * n_neg)
    precision = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_ap")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return j.select(auc.alias("auc"), "threshold", precision.alias("precision"), recall.alias("recall"),
                    f1.alias("f1"))


def blend_scores(scores: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted blend of per-model fold means; a model missing for an option drops out of its weights."""
    weights = weights or {"tree_pairwise": 0.6, "tree_listwise": 0.4}
    m = fold_mean(scores).where(F.col("model").isin(*weights))
    w = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])[F.col("model")]
    g = m.groupBy(ID, KEY).agg((F.sum(w * F.col("score")) / F.sum(w)).alias("blended"))
    return g.withColumn("rank", rank_desc("blended"))


def rank_average(scores: DataFrame) -> DataFrame:
    """Mean of the per-model ranks of each option, re-ranked ascending per session."""
    m = fold_mean(scores)
    r = m.withColumn("_r", F.row_number().over(
        Window.partitionBy(KEY, "model").orderBy(F.col("score").desc(), F.col(ID).asc())))
    g = r.groupBy(ID, KEY).agg(F.avg("_r").alias("avg_rank"))
    return g.withColumn("final_rank", rank_asc("avg_rank"))


def rank_fill_missing(options: DataFrame, ranked: DataFrame, rank: str = "rank") -> DataFrame:
    """Every distinct option with a rank; unscored options follow the scored ones by Id."""
    # options and ranks meet in the tasks that hold their session, which the windows below need as well
    known = ranked.where(F.col(ID).isNotNull() & F.col(KEY).isNotNull()).select(ID, KEY, F.col(rank).alias("_r"), F.lit(False).alias("_shown"))
    both = options.select(ID, KEY, F.lit(True).alias("_shown")).unionByName(known, allowMissingColumns=True)
    j = (by_session(both, KEY, rows=2 * options.count()).groupBy(ID, KEY).agg(F.max("_r").alias("_r"), F.max("_shown").alias("_shown"))
         .where("_shown").drop("_shown"))
    w = Window.partitionBy(KEY)
    top = F.coalesce(F.max("_r").over(w), F.lit(0))
    extra = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("_r").isNotNull(), F.col(ID)))
    j = j.withColumn("_top", top).withColumn("_extra", extra)
    return j.select(ID, KEY, F.coalesce(F.col("_r"), F.col("_top") + F.col("_extra")).cast("int").alias("rank"))


def validate_ranks(ranked: DataFrame, rank: str = "rank", key: str = KEY, id_col: str = ID) -> DataFrame:
    """Sessions whose ranks are not a permutation of 1..n (n = distinct options)."""
    r = F.col(rank)
    g = ranked.groupBy(key).agg(F.count_distinct(id_col).alias("n"), F.min(r).cast("int").alias("min_rank"),
                                F.max(r).cast("int").alias("max_rank"),
                                F.count_distinct(r).alias("distinct_ranks"),
                                F.count_if(r.isNull() | (r < 1)).alias("_bad"))
    bad = (F.col("min_rank") != 1) | (F.col("max_rank") != F.col("n")) | (F.col("distinct_ranks") != F.col("n")) \
        | (F.col("_bad") > 0) | F.col("min_rank").isNull()
    return g.where(bad).select(key, "n", "min_rank", "max_rank", "distinct_ranks")


def competition_rank(scored: DataFrame, score: str = "score", key: str = KEY) -> DataFrame:
    """Standard competition rank (ties share the best place), which exposes tied scores."""
    return scored.withColumn("rank", F.rank().over(Window.partitionBy(key).orderBy(F.col(score).desc())))


def require_permutation(ranked: DataFrame, rank: str = "rank") -> None:
    """Raise when any session's ranks are not a permutation of 1..n."""
    bad = validate_ranks(ranked, rank).limit(5).collect()
    if bad:
        raise ValueError(f"ranks are not a permutation in sessions: {[r[KEY] for r in bad]}")


def best_model(runs: DataFrame, default: str = "tree_pairwise") -> DataFrame:
    """Best successful model per segment by validation HitRate@3 (ties: latest run, then name)."""
    seg = ["segment_level", "group_category"]
    ok = runs.where(F.col("success") & F.col("val_hitrate_at_3").isNotNull())
    w = Window.partitionBy(*seg).orderBy(F.col("val_hitrate_at_3").desc(), F.col("finished_at").desc(),
                                         F.col("model").asc())
    best = ok.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
        .select(*seg, F.col("model").alias("_best"), F.col("val_hitrate_at_3").alias("hitrate"))
    segs = runs.select(*seg).distinct()
    j = segs.join(best, seg, "left")
    return j.select(*seg, F.coalesce(F.col("_best"), F.lit(default)).alias("best"), "hitrate",
                    F.col("_best").isNull().alias("is_default"))


def prediction_summary(submission: DataFrame, scored_ids: DataFrame | None = None) -> DataFrame:
    """Samples, sessions, options per session and share of options with a usable score."""
    per = submission.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    g = per.agg(F.sum("_n").alias("samples"), F.count(F.lit(1)).alias("sessions"), F.avg("_n").alias("avg_options"),
                F.min("_n").alias("min_options"), F.max("_n").alias("max_options"))
    if scored_ids is not None:
        s = submission.join(scored_ids.select(ID).distinct(), ID, "left_semi").agg(F.count(F.lit(1)).alias("_s"))
        g = g.crossJoin(s).withColumn("scored_share", F.col("_s") / F.col("samples")).drop("_s")
    metrics = [c for c in g.columns]
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
    return g.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, value)")


def submission_checks(submission: DataFrame, options: DataFrame, rank: str = "selected", key: str = KEY,
                      id_col: str = ID) -> DataFrame:
    """One row per rule of a ranking file: ``(check, offences, ok)``.

    ``options`` holds the options to rank.  Rules that need a column which the
    file lacks have null offences and are not ok.
    """
    shown = options.count()

    def placed(df: DataFrame, *keys: str) -> DataFrame:
        return by_session(df, *keys, rows=shown)  # a ranking file has about one row per option

    has = set(submission.columns)
    x = F.col(rank).try_cast("double")
    bad = F.coalesce((x < 1) | (x % 1 != 0), F.lit(True))
    n = F.count(F.lit(1))

    def per_session() -> DataFrame:
        ranks = placed(submission.select(key, x.alias("_r"), bad.alias("_bad")), key).groupBy(key).agg(
            n.alias("_n"), F.count_distinct("_r").alias("_distinct"), F.max("_r").alias("_max"), F.max("_bad").alias("_bad"))
        return ranks.where(F.col("_bad") | (F.col("_distinct") != F.col("_n")) | (F.col("_max") != F.col("_n")))

    absent = sum(c not in has for c in (id_col, key, rank))
    checks = [
        ("columns", (), lambda: submission.agg(F.lit(absent).alias("offences"))),
        ("empty", (), lambda: submission.agg((n == 0).cast("int").alias("offences"))),
        ("missing", (id_col,), lambda: placed(options.select(id_col), id_col).distinct()
         .join(placed(submission.select(id_col), id_col), id_col, "left_anti").agg(n.alias("offences"))),
        ("unknown", (id_col, key), lambda: placed(submission.select(id_col, key), id_col, key)
         .join(placed(options.select(id_col, key), id_col, key).distinct(), [id_col, key], "left_anti").agg(n.alias("offences"))),
        ("repeated", (id_col,), lambda: placed(submission.select(id_col).where(F.col(id_col).isNotNull()), id_col).groupBy(id_col).agg(n.alias("_n"))
         .where(F.col("_n") > 1).agg(n.alias("offences"))),
        ("bad_rank", (rank,), lambda: submission.agg(F.count_if(bad).alias("offences"))),
        ("broken_sessions", (key, rank), lambda: per_session().agg(n.alias("offences"))),
    ]
    unknown = submission.agg(F.lit(None).alias("offences"))
    rows = [(found() if has.issuperset(needed) else unknown)
            .select(F.lit(name).alias("check"), F.col("offences").cast("bigint")) for name, needed, found in checks]
    return reduce(DataFrame.unionByName, rows).withColumn("ok", F.coalesce(F.col("offences") == 0, F.lit(False)))


def write_submission(submission: DataFrame, options: DataFrame, path: str) -> None:
    """Write a ranking file in Id order, or raise if it breaks a rule of :func:`submission_checks`."""
    broken = submission_checks(submission, options).where("NOT ok").collect()
    if broken:
        raise ValueError(f"submission refused: {({r['check']: r['offences'] for r in broken})}")
    submission.orderBy(ID).write.option("header", True).csv(path)


def failure_analysis(raw: DataFrame, ranked: DataFrame, rank: str = "rank_price", k: int = 3, min_options: int = 11,
                     key: str = KEY, id_col: str = ID) -> DataFrame:
    """Hit rate by route type and traveller group, and what the choice cost and saved where the ranking missed.

    A session's traits are those of its row with the smallest Id.  Per trait and
    value: sessions, hits (the best-ranked chosen option is in the top ``k``),
    ``extra_price`` and ``hours_saved`` of the chosen option against the one
    ranked first, both as means over missed sessions.
    """
    d = distinct_options(raw.select(id_col, key, "totalPrice", "legs0_duration", "selected", "searchRoute", "isVip", "bySelf",
                                    "corporateTariffCode"), key, id_col)
    d = d.join(ranked.select(id_col, key, F.col(rank).alias("_r")), [id_col, key])
    seconds = parse_duration(F.col("legs0_duration"))
    option = F.struct("_r", F.col("totalPrice").alias("price"), F.when(seconds > 0, seconds).alias("seconds"))
    route = F.when(F.col("searchRoute").contains("/"), "round_trip").otherwise("one_way")
    traits = {"all": F.lit("all"), "route_type": route, "isVip": F.col("isVip").cast("string"),
              "bySelf": F.col("bySelf").cast("string"), "has_tariff": F.col("corporateTariffCode").isNotNull().cast("string")}
    per = d.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(F.col("selected") == 1, option)).alias("pick"),
        F.min(F.when(F.col("_r") == 1, option)).alias("top"),
        F.min_by(F.array(*[F.struct(F.lit(t).alias("trait"), v.alias("value")) for t, v in traits.items()]), id_col).alias("traits"))
    hit = F.col("pick._r") <= k
    judged = per.where((F.col("_n") >= min_options) & F.col("pick").isNotNull()).select(
        F.inline("traits"), hit.alias("hit"), F.when(~hit, F.col("pick.price") - F.col("top.price")).alias("extra"),
        F.when(~hit, (F.col("top.seconds") - F.col("pick.seconds")) / 3600).alias("saved"))
    return judged.where(F.col("value").isNotNull()).groupBy("trait", "value").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("hit").alias("hits"), F.avg(F.col("hit").cast("double")).alias("hitrate"),
        F.avg("extra").alias("extra_price"), F.avg("saved").alias("hours_saved"))
