"""Ranking jobs: scores to per-session permutations, rule baselines, metrics and submissions.

Scores come from ``offer_scores`` (one row per option, model and fold); the
ranking of a session is always a strict permutation 1..n, ties broken by the
option ``Id``.  Metrics of the rule baselines are computed against the
``selected`` flag of the training options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.functions.expr import pct_rank
from skyrank.operators import models as md
from skyrank.operators import ranking as rk
from skyrank.sources import storage, tables

DEFAULT_MODEL = "tree_pairwise"


def model_scores(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Fold-mean score of every scored test option for one model."""
    return rk.fold_mean(tables.offer_scores(spark, data_dir), model)


def rank_sessions(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    ranked = rk.rank_sessions(model_scores(spark, data_dir, model))
    return ranked.select("Id", "ranker_id", "score", F.col("rank").cast("int"))


def top3(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return rk.top_k(rank_sessions(spark, data_dir, model), 3).select("Id", "ranker_id", "rank")


def random_rank(spark: SparkSession, data_dir: str, seed: int = 4201) -> DataFrame:
    r = rk.random_rank(tables.offers_test(spark, data_dir), seed)
    return r.select("Id", "ranker_id", F.col("rank").cast("int"))


def baseline_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rk.baseline_rank(tables.offers(spark, data_dir))
    return r.select("Id", "ranker_id", *[F.col(c).cast("int") for c in
                                         ("rank_price", "rank_duration", "rank_departure", "rank_weighted")])


def _price_ranks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = tables.offers(spark, data_dir)
    return rk.baseline_rank(raw), raw


def hitrate_at_k(spark: SparkSession, data_dir: str, k: int = 3, min_options: int = 11) -> DataFrame:
    ranked, raw = _price_ranks(spark, data_dir)
    out = rk.hitrate_at_k(ranked, raw, rank="rank_price", k=k, min_options=min_options)
    return out.select(F.col("k").cast("int"), F.col("min_options").cast("int"), F.col("sessions").cast("bigint"),
                      F.col("hits").cast("bigint"), "hitrate")


def ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    ranked, raw = _price_ranks(spark, data_dir)
    out = rk.ndcg_at_k(ranked, raw, rank="rank_price", k=k)
    return out.select(F.col("k").cast("int"), F.col("sessions").cast("bigint"), "ndcg")


def mrr(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    ranked, raw = _price_ranks(spark, data_dir)
    out = rk.mrr(ranked, raw, rank="rank_price", k=k)
    return out.select(F.col("k").cast("int"), F.col("sessions").cast("bigint"), "mrr", "precision_at_k",
                      "recall_at_k")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and median-threshold F1 of the cheapest-first score (negated price percent rank)."""
    raw = tables.offers(spark, data_dir)
    d = rk.distinct_options(raw.select("Id", "ranker_id", "totalPrice", "selected"))
    scored = d.select((-pct_rank(F.col("totalPrice"), "ranker_id")).alias("score"), F.col("selected").alias("_y"))
    return rk.binary_metrics(scored)


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rk.blend_scores(tables.offer_scores(spark, data_dir))
    return out.select("Id", "ranker_id", "blended", F.col("rank").cast("int"))


def rank_average(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rk.rank_average(tables.offer_scores(spark, data_dir))
    return out.select("Id", "ranker_id", "avg_rank", F.col("final_rank").cast("int"))


def rank_fill_missing(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    ranked = rank_sessions(spark, data_dir, model)
    return rk.rank_fill_missing(tables.offers_test(spark, data_dir), ranked)


def validate_ranks(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Sessions whose competition ranks (ties share a place) are not a permutation."""
    ranked = rk.competition_rank(model_scores(spark, data_dir, model))
    out = rk.validate_ranks(ranked)
    return out.select("ranker_id", F.col("n").cast("bigint"), "min_rank", "max_rank",
                      F.col("distinct_ranks").cast("bigint"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rk.best_model(tables.model_runs(spark, data_dir))
    return out.select(F.col("segment_level").cast("int"), "group_category", "best", "hitrate", "is_default")


def submission_rows(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Every distinct test option with ``selected`` = its place in the session."""
    filled = rank_fill_missing(spark, data_dir, model)
    return filled.select("Id", "ranker_id", F.col("rank").cast("int").alias("selected"))


def predict_submission(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                       out_dir: str | None = None) -> DataFrame:
    """Validated submission: checks the permutation law, writes the CSV in Id order and a summary.

    The rows are checkpointed once so validation, the CSV and the summary read
    the same materialised ranking instead of recomputing the windows.
    """
    rows = storage.checkpoint(submission_rows(spark, data_dir, model))
    out = out_dir or storage.new_run_dir(spark, "submission")
    rk.write_submission(rows, tables.offers_test(spark, data_dir), f"{out}/submission")
    scored = model_scores(spark, data_dir, model).select("Id")
    rk.prediction_summary(rows, scored).coalesce(1).write.json(f"{out}/summary")
    return rows.orderBy("Id")


def check_submission(spark: SparkSession, data_dir: str, submission: DataFrame | None = None) -> DataFrame:
    """Every rule that a ranking file must keep, with its offences, before the file is handed in.

    Without a ``submission``, the first fold of one model is judged: an option's
    place is one more than the number of better scores in its session.
    """
    if submission is None:
        s = F.col("score")
        usable = s.isNotNull() & ~F.isnan(s)
        place = F.rank().over(Window.partitionBy("ranker_id", usable).orderBy(s.desc()))
        scores = tables.offer_scores(spark, data_dir)
        fold = scores.where((F.col("model") == DEFAULT_MODEL) & (F.col("fold") == 0))
        submission = (tables.by_session(fold, rows=scores.count())
                      .select("Id", "ranker_id", F.when(usable, place).alias("selected")))
    return rk.submission_checks(submission, tables.offers_test(spark, data_dir))


def failure_analysis(spark: SparkSession, data_dir: str, rank: str = "rank_price") -> DataFrame:
    """Where ranking by price (or another baseline rank) misses the traveller's choice, and what that choice cost."""
    raw = tables.offers(spark, data_dir)
    return rk.failure_analysis(raw, rk.baseline_rank(raw), rank)


def prediction_summary(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    rows = submission_rows(spark, data_dir, model)
    scored = model_scores(spark, data_dir, model).select("Id")
    return rk.prediction_summary(rows, scored)


def group_split(spark: SparkSession, data_dir: str, valid_share: float = 0.15, seed: int = 4201) -> DataFrame:
    return md.group_split(tables.offers(spark, data_dir), valid_share, seed)


def group_kfold(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 4201) -> DataFrame:
    return md.group_kfold(tables.offers(spark, data_dir), k, seed)


def sample_sessions(spark: SparkSession, data_dir: str, max_sessions: int = 5000, fraction: float = 0.1,
                    seed: int = 4201) -> DataFrame:
    raw = tables.offers(spark, data_dir).select("Id", "ranker_id")
    return md.sample_sessions(raw, max_sessions, fraction, seed).select("Id", "ranker_id")


def cap_session(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 4201) -> DataFrame:
    raw = tables.offers(spark, data_dir).select("Id", "ranker_id", "selected")
    return md.cap_session(raw, k, seed).select("Id", "ranker_id", F.col("selected").cast("int"))


def pairwise_pairs(spark: SparkSession, data_dir: str, cap: int = 20, max_pairs: int = 25,
                   seed: int = 4201) -> DataFrame:
    raw = tables.offers(spark, data_dir)
    return md.pairwise_pairs(raw, md.feature_columns(raw), cap, max_pairs, seed)


def prepare_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.prepare_matrix(tables.offers(spark, data_dir))


# ---------------------------------------------------------------- SQL restatements
# Independent statements of what the jobs above return, in portable SQL over
# the tables registered under their own names; the tests run them on DuckDB.

_FOLD_MEAN_SQL = """
    SELECT Id, ranker_id, avg(score) AS score FROM offer_scores
    WHERE model = 'tree_pairwise' AND score IS NOT NULL AND NOT isnan(score)
    GROUP BY Id, ranker_id"""

RANK_BY_FOLD_MEAN_SQL = f"""
WITH s AS ({_FOLD_MEAN_SQL})
SELECT Id, ranker_id, score,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY score DESC, Id) AS INTEGER) AS rank
FROM s"""

TOP3_BY_FOLD_MEAN_SQL = f"""
SELECT Id, ranker_id, rank FROM ({RANK_BY_FOLD_MEAN_SQL}) WHERE rank <= 3"""

BLEND_OF_TWO_MODELS_SQL = """
WITH m AS (
    SELECT Id, ranker_id, model, avg(score) AS s FROM offer_scores
    WHERE score IS NOT NULL AND NOT isnan(score) AND model IN ('tree_pairwise', 'tree_listwise')
    GROUP BY Id, ranker_id, model),
b AS (
    SELECT Id, ranker_id,
           CASE WHEN count(*) = 2
                THEN 0.6 * max(CASE WHEN model = 'tree_pairwise' THEN s END)
                   + 0.4 * max(CASE WHEN model = 'tree_listwise' THEN s END)
                ELSE max(s) END AS blended
    FROM m GROUP BY Id, ranker_id)
SELECT Id, ranker_id, blended,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY blended DESC, Id) AS INTEGER) AS rank
FROM b"""

AVERAGE_OF_MODEL_RANKS_SQL = """
WITH m AS (
    SELECT Id, ranker_id, model, avg(score) AS s FROM offer_scores
    WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY Id, ranker_id, model),
r AS (
    SELECT Id, ranker_id, row_number() OVER (PARTITION BY ranker_id, model ORDER BY s DESC, Id) AS r FROM m),
a AS (SELECT Id, ranker_id, avg(r) AS avg_rank FROM r GROUP BY Id, ranker_id)
SELECT Id, ranker_id, avg_rank,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY avg_rank, Id) AS INTEGER) AS final_rank
FROM a"""

RANKS_OF_ALL_TEST_OPTIONS_SQL = f"""
WITH r AS ({RANK_BY_FOLD_MEAN_SQL}),
d AS (SELECT DISTINCT Id, ranker_id FROM offers_test),
j AS (SELECT d.Id, d.ranker_id, r.rank FROM d LEFT JOIN r ON d.Id = r.Id AND d.ranker_id = r.ranker_id)
SELECT Id, ranker_id,
       CAST(coalesce(rank, coalesce(max(rank) OVER (PARTITION BY ranker_id), 0)
            + row_number() OVER (PARTITION BY ranker_id, rank IS NULL ORDER BY Id)) AS INTEGER) AS rank
FROM j"""

NON_PERMUTATION_SESSIONS_SQL = f"""
WITH s AS ({_FOLD_MEAN_SQL}),
r AS (SELECT Id, ranker_id, rank() OVER (PARTITION BY ranker_id ORDER BY score DESC) AS rank FROM s),
g AS (
    SELECT ranker_id, count(DISTINCT Id) AS n, CAST(min(rank) AS INTEGER) AS min_rank,
           CAST(max(rank) AS INTEGER) AS max_rank, count(DISTINCT rank) AS distinct_ranks,
           sum(CASE WHEN rank IS NULL OR rank < 1 THEN 1 ELSE 0 END) AS bad
    FROM r GROUP BY ranker_id)
SELECT ranker_id, n, min_rank, max_rank, distinct_ranks FROM g
WHERE min_rank <> 1 OR max_rank <> n OR distinct_ranks <> n OR bad > 0"""

BEST_RUN_PER_SEGMENT_SQL = """
WITH ok AS (
    SELECT segment_level, group_category, model, val_hitrate_at_3,
           row_number() OVER (PARTITION BY segment_level, group_category
                              ORDER BY val_hitrate_at_3 DESC, finished_at DESC, model) AS r
    FROM model_runs WHERE success AND val_hitrate_at_3 IS NOT NULL),
segs AS (SELECT DISTINCT segment_level, group_category FROM model_runs)
SELECT CAST(s.segment_level AS INTEGER) AS segment_level, s.group_category,
       coalesce(ok.model, 'tree_pairwise') AS best, ok.val_hitrate_at_3 AS hitrate, ok.model IS NULL AS is_default
FROM segs s LEFT JOIN ok ON s.segment_level = ok.segment_level AND s.group_category = ok.group_category AND ok.r = 1"""

_PRICE_RANKED_SQL = """
    SELECT Id, ranker_id, selected,
           row_number() OVER (PARTITION BY ranker_id ORDER BY totalPrice NULLS LAST, Id) AS rank
    FROM (SELECT DISTINCT Id, ranker_id, totalPrice, selected FROM offers)"""

HITRATE_OF_CHEAPEST_FIRST_SQL = f"""
WITH r AS ({_PRICE_RANKED_SQL}),
s AS (
    SELECT ranker_id, count(DISTINCT Id) AS n, max(CASE WHEN selected = 1 THEN 1 ELSE 0 END) AS pos,
           max(CASE WHEN selected = 1 AND rank <= 3 THEN 1 ELSE 0 END) AS hit
    FROM r GROUP BY ranker_id),
e AS (SELECT * FROM s WHERE n >= 11 AND pos = 1)
SELECT CAST(3 AS INTEGER) AS k, CAST(11 AS INTEGER) AS min_options, CAST(count(*) AS BIGINT) AS sessions,
       CAST(coalesce(sum(hit), 0) AS BIGINT) AS hits,
       CASE WHEN count(*) > 0 THEN sum(hit) * 1.0 / count(*) END AS hitrate
FROM e"""

NDCG_OF_CHEAPEST_FIRST_SQL = f"""
WITH r AS ({_PRICE_RANKED_SQL}),
s AS (
    SELECT ranker_id,
           sum(CASE WHEN selected = 1 AND rank <= 3 THEN 1.0 / log2(rank + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN selected = 1 THEN 1 ELSE 0 END) AS m
    FROM r GROUP BY ranker_id)
SELECT CAST(3 AS INTEGER) AS k, CAST(count(*) AS BIGINT) AS sessions,
       avg(dcg / CASE WHEN m >= 3 THEN 1 + 1 / log2(3) + 1 / log2(4)
                      WHEN m = 2 THEN 1 + 1 / log2(3) ELSE 1 END) AS ndcg
FROM s WHERE m > 0"""

MRR_OF_CHEAPEST_FIRST_SQL = f"""
WITH r AS ({_PRICE_RANKED_SQL}),
s AS (
    SELECT ranker_id, min(CASE WHEN selected = 1 THEN rank END) AS best,
           sum(CASE WHEN selected = 1 THEN 1 ELSE 0 END) AS m,
           sum(CASE WHEN selected = 1 AND rank <= 3 THEN 1 ELSE 0 END) AS top
    FROM r GROUP BY ranker_id)
SELECT CAST(3 AS INTEGER) AS k, CAST(count(*) AS BIGINT) AS sessions, avg(1.0 / best) AS mrr,
       avg(top / 3.0) AS precision_at_k, avg(top * 1.0 / m) AS recall_at_k
FROM s WHERE m > 0"""

RULE_BASELINE_RANKS_SQL = """
WITH d AS (
    SELECT DISTINCT ON (ranker_id, Id) Id, ranker_id, totalPrice AS p, legs0_departureAt AS dep,
           regexp_replace(legs0_duration, '^\\s*\\d{1,4}\\.(\\d+:\\d+:\\d+)', '\\1') AS t,
           86400 * coalesce(TRY_CAST(regexp_extract(legs0_duration, '^\\s*(\\d{1,4})\\.\\d+:\\d+:\\d+', 1) AS BIGINT), 0) AS days
    FROM offers),
e AS (
    SELECT *, days + CASE
        WHEN regexp_full_match(t, '\\s*[+-]?\\d+\\s*:\\s*[+-]?\\d+\\s*:\\s*[+-]?\\d+\\s*')
            THEN CAST(trim(split_part(t, ':', 1)) AS BIGINT) * 3600 + CAST(trim(split_part(t, ':', 2)) AS BIGINT) * 60
                 + CAST(trim(split_part(t, ':', 3)) AS BIGINT)
        WHEN regexp_full_match(t, '\\s*[+-]?\\d+\\s*:\\s*[+-]?\\d+\\s*')
            THEN CAST(trim(split_part(t, ':', 1)) AS BIGINT) * 60 + CAST(trim(split_part(t, ':', 2)) AS BIGINT)
        ELSE TRY_CAST(trunc(TRY_CAST(trim(t) AS DOUBLE) * 3600) AS BIGINT) END AS dur
    FROM d),
a AS (
    SELECT *,
           CASE WHEN p IS NOT NULL THEN (rank() OVER (PARTITION BY ranker_id ORDER BY p)
                + (count(*) OVER (PARTITION BY ranker_id, p) - 1) / 2.0) / count(p) OVER (PARTITION BY ranker_id) END AS pp,
           CASE WHEN dur IS NOT NULL THEN (rank() OVER (PARTITION BY ranker_id ORDER BY dur)
                + (count(*) OVER (PARTITION BY ranker_id, dur) - 1) / 2.0) / count(dur) OVER (PARTITION BY ranker_id) END
               AS dp
    FROM e)
SELECT Id, ranker_id,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY p ASC NULLS LAST, Id) AS INTEGER) AS rank_price,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY dur ASC NULLS LAST, Id) AS INTEGER) AS rank_duration,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY dep ASC NULLS LAST, Id) AS INTEGER) AS rank_departure,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY 0.7 * pp + 0.3 * dp ASC NULLS LAST, Id) AS INTEGER)
           AS rank_weighted
FROM a"""


def _seeded_unit_sql(column: str, seed: int = 4201) -> str:
    """SQL text of the seeded number in [0, 1): 48 bits of md5 over '<seed>#<value>'."""
    return (f"CAST(('0x' || substr(md5(concat_ws('#', '{seed}', CAST({column} AS VARCHAR))), 1, 12)) AS BIGINT)"
            f" / 281474976710656.0")


SEEDED_VALIDATION_SPLIT_SQL = f"""
SELECT ranker_id, CASE WHEN {_seeded_unit_sql("ranker_id")} < 0.15 THEN 'valid' ELSE 'train' END AS part
FROM (SELECT DISTINCT ranker_id FROM offers)"""

SEEDED_SESSION_FOLDS_SQL = f"""
SELECT ranker_id,
       CAST((row_number() OVER (ORDER BY {_seeded_unit_sql("ranker_id")}, ranker_id) - 1) % 3 AS INTEGER) AS fold
FROM (SELECT DISTINCT ranker_id FROM offers)"""

SEEDED_SESSION_SAMPLE_SQL = f"""
WITH s AS (SELECT DISTINCT ranker_id FROM offers),
m AS (SELECT least(5000, greatest(1, CAST(floor(count(*) * 0.1) AS BIGINT))) AS m FROM s),
chosen AS (
    SELECT ranker_id FROM (
        SELECT ranker_id, row_number() OVER (ORDER BY {_seeded_unit_sql("ranker_id")}, ranker_id) AS r FROM s)
    WHERE r <= (SELECT m FROM m))
SELECT Id, ranker_id FROM offers WHERE ranker_id IN (SELECT ranker_id FROM chosen)"""

CAPPED_SESSION_OPTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT Id, ranker_id, selected FROM offers),
r AS (SELECT *, row_number() OVER (PARTITION BY ranker_id
                                   ORDER BY selected DESC NULLS LAST, {_seeded_unit_sql("Id")}, Id) AS r FROM d)
SELECT Id, ranker_id, CAST(selected AS INTEGER) AS selected FROM r WHERE r <= 20 OR selected = 1"""

SEEDED_RANDOM_RANKS_SQL = f"""
SELECT Id, ranker_id,
       CAST(row_number() OVER (PARTITION BY ranker_id ORDER BY {_seeded_unit_sql("Id")}, Id) AS INTEGER) AS rank
FROM (SELECT DISTINCT Id, ranker_id FROM offers_test)"""

CHEAPEST_FIRST_BINARY_METRICS_SQL = """
WITH d AS (SELECT DISTINCT Id, ranker_id, totalPrice AS p, selected FROM offers),
r AS (
    SELECT CASE WHEN p IS NOT NULL THEN -((rank() OVER (PARTITION BY ranker_id ORDER BY p)
                + (count(*) OVER (PARTITION BY ranker_id, p) - 1) / 2.0) / count(p) OVER (PARTITION BY ranker_id)) END
               AS score,
           CASE WHEN selected = 1 THEN 1 ELSE 0 END AS y
    FROM d),
v AS (SELECT score, y FROM r WHERE score IS NOT NULL),
k AS (SELECT y, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS ar FROM v),
a AS (SELECT sum(CASE WHEN y = 1 THEN ar ELSE 0 END) AS rs, sum(y) AS np, count(*) AS n FROM k),
t AS (SELECT quantile_cont(score, 0.5) AS threshold FROM v),
c AS (SELECT count_if(score > threshold AND y = 1) AS tp, count_if(score > threshold) AS pp, sum(y) AS ap FROM v, t),
m AS (SELECT (rs - np * (np + 1) / 2.0) / (np * (n - np)) AS auc, threshold,
             coalesce(tp * 1.0 / nullif(pp, 0), 0.0) AS precision, coalesce(tp * 1.0 / nullif(ap, 0), 0.0) AS recall
      FROM a, t, c)
SELECT CAST(auc AS DOUBLE) AS auc, threshold, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS DOUBLE)
           AS f1
FROM m"""

SUBMISSION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT Id, ranker_id FROM offers_test),
s AS (SELECT DISTINCT Id FROM offer_scores
      WHERE model = 'tree_pairwise' AND score IS NOT NULL AND NOT isnan(score)),
per AS (SELECT ranker_id, count(*) AS n FROM d GROUP BY 1),
g AS (SELECT sum(n) AS samples, count(*) AS sessions, avg(n) AS avg_options, min(n) AS min_options,
             max(n) AS max_options FROM per),
sc AS (SELECT count(*) AS scored FROM d WHERE Id IN (SELECT Id FROM s))
SELECT 'samples' AS metric, CAST(samples AS DOUBLE) AS value FROM g
UNION ALL SELECT 'sessions', CAST(sessions AS DOUBLE) FROM g
UNION ALL SELECT 'avg_options', CAST(avg_options AS DOUBLE) FROM g
UNION ALL SELECT 'min_options', CAST(min_options AS DOUBLE) FROM g
UNION ALL SELECT 'max_options', CAST(max_options AS DOUBLE) FROM g
UNION ALL SELECT 'scored_share', scored * 1.0 / samples FROM g, sc"""

FIRST_FOLD_SUBMISSION_CHECKS_SQL = """
WITH s AS (
    SELECT a.Id, a.ranker_id, CASE WHEN a.score IS NULL OR isnan(a.score) THEN NULL ELSE 1 + (
        SELECT count(*) FROM offer_scores b WHERE b.ranker_id = a.ranker_id AND b.model = 'tree_pairwise' AND b.fold = 0
            AND NOT isnan(b.score) AND b.score > a.score) END AS selected
    FROM offer_scores a WHERE a.model = 'tree_pairwise' AND a.fold = 0),
e AS (SELECT DISTINCT Id, ranker_id FROM offers_test),
g AS (SELECT ranker_id FROM s GROUP BY 1
      HAVING list_sort(list(coalesce(selected, -1))) <> range(1, count(*) + 1)),
c AS (
    SELECT 'columns' AS "check", 0 AS offences
    UNION ALL SELECT 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM s
    UNION ALL SELECT 'missing', count(DISTINCT Id) FROM e WHERE Id NOT IN (SELECT Id FROM s WHERE Id IS NOT NULL)
    UNION ALL SELECT 'unknown', count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.Id = s.Id AND e.ranker_id = s.ranker_id)
    UNION ALL SELECT 'repeated', count(*) FROM (SELECT Id FROM s GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'bad_rank', count(*) FROM s WHERE selected IS NULL
    UNION ALL SELECT 'broken_sessions', count(*) FROM g)
SELECT "check", CAST(offences AS BIGINT) AS offences, offences = 0 AS ok FROM c"""

CHOICES_MISSED_BY_PRICE_SQL = f"""
WITH o AS (
    SELECT DISTINCT ON (ranker_id, Id) *, CASE WHEN regexp_full_match(legs0_duration, '[0-9]+:[0-9]+:[0-9]+') THEN
        CAST(split_part(legs0_duration, ':', 1) AS INT) * 3600 + CAST(split_part(legs0_duration, ':', 2) AS INT) * 60
        + CAST(split_part(legs0_duration, ':', 3) AS INT) END AS seconds FROM offers),
j AS (SELECT o.*, r.rank_price AS r FROM o JOIN ({RULE_BASELINE_RANKS_SQL}) r USING (ranker_id, Id)),
p AS (SELECT ranker_id, min(r) AS r FROM j WHERE selected = 1 GROUP BY 1),
t AS (SELECT ranker_id, count(*) AS n, first(searchRoute ORDER BY Id) AS route, first(isVip ORDER BY Id) AS vip,
             first(bySelf ORDER BY Id) AS own, first(corporateTariffCode ORDER BY Id) AS tariff FROM j GROUP BY 1),
s AS (SELECT t.*, p.r <= 3 AS hit, a.totalPrice - b.totalPrice AS extra,
             CASE WHEN a.seconds > 0 AND b.seconds > 0 THEN (b.seconds - a.seconds) / 3600 END AS saved
      FROM t JOIN p USING (ranker_id) JOIN j a ON a.ranker_id = t.ranker_id AND a.r = p.r
      JOIN j b ON b.ranker_id = t.ranker_id AND b.r = 1 WHERE n > 10),
l AS (SELECT 'all' AS trait, 'all' AS value, * FROM s
      UNION ALL SELECT 'route_type', CASE WHEN route LIKE '%/%' THEN 'round_trip' ELSE 'one_way' END, * FROM s
      UNION ALL SELECT 'isVip', CAST(vip AS VARCHAR), * FROM s
      UNION ALL SELECT 'bySelf', CAST(own AS VARCHAR), * FROM s
      UNION ALL SELECT 'has_tariff', CAST(tariff IS NOT NULL AS VARCHAR), * FROM s)
SELECT trait, value, count(*) AS sessions, count(*) FILTER (hit) AS hits, avg(CAST(hit AS INT)) AS hitrate,
       avg(extra) FILTER (NOT hit) AS extra_price, avg(saved) FILTER (NOT hit) AS hours_saved
FROM l GROUP BY 1, 2"""
