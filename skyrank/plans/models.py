"""Model jobs: per-segment rankers, test scoring, cross-validated blends and analysis runs.

Training data are the committed feature tables of the data-processing run
(:mod:`skyrank.plans.processing`), which are partitioned by data type and
segment, so a segment's fit reads only its own partition.  Fits are MLlib
estimators; independent fits (segments, folds) are submitted from a small
thread pool so their Spark jobs share the executors instead of queueing.

Fitted models are written under the shared work folder with their feature
lists; a training run counts as finished once its report is committed, and
scoring always reads the newest committed report.
"""

from __future__ import annotations

import logging
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.functions.expr import seeded_unit
from skyrank.operators import models as md
from skyrank.operators import ranking as rk
from skyrank.plans import processing
from skyrank.plans.features import kmeans_inputs
from skyrank.plans.segmentation import folder_tag
from skyrank.sources import storage, tables

SEGMENT = ["segment_level", "group_category"]
CANDIDATES = ("gbt_pointwise", "linear_pairwise")
RANDOM = "random"
REPORT_SCHEMA = ("segment_level int, group_category string, model string, val_hitrate_at_3 double, "
                 "training_time double, success boolean, n_features int, n_train_samples bigint, "
                 "n_val_samples bigint, is_best boolean, model_path string, features array<string>")
PARALLEL_FITS = 8
# small segments get shallower trees: with fewer chosen options per leaf, these would be learnt by heart
CHOICES_PER_LEAF = 8
# layers of the cross-validated blend that are fitted on
MAX_LAYERS = 10

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ fitted rankers

@dataclass
class Ranker:
    """A fitted scorer over a fixed feature list; higher score = more likely chosen."""

    name: str
    features: list[str]
    tree: object | None = None
    weights: list[float] = field(default_factory=list)
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)

    def score(self, matrix: DataFrame) -> DataFrame:
        """``matrix`` has ``features`` (array in this ranker's order); adds ``score``."""
        if self.tree is not None:
            return md.probability_scores(self.tree, matrix).withColumnRenamed("probability", "score")
        return matrix.withColumn("score", md.linear_scores(matrix, self.weights, self.means, self.stds)) \
            .drop("features")

    def importances(self) -> list[tuple[str, float]]:
        if self.tree is not None:
            return md.normalised_importances(self.tree, self.features)
        total = sum(abs(w) for w in self.weights)
        return [(n, abs(w) / total if total > 0 else 0.0) for n, w in zip(self.features, self.weights)]

    def save(self, spark: SparkSession, path: str) -> None:
        meta = spark.createDataFrame([(self.name, self.features, self.weights, self.means, self.stds)],
                                     "name string, features array<string>, weights array<double>, "
                                     "means array<double>, stds array<double>")
        meta.coalesce(1).write.mode("errorifexists").json(f"{path}/meta")
        if self.tree is not None:
            self.tree.save(f"{path}/tree")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Ranker:
        m = spark.read.json(f"{path}/meta").first()
        tree = None
        if storage.exists(spark, f"{path}/tree"):
            from pyspark.ml.classification import GBTClassificationModel
            tree = GBTClassificationModel.load(f"{path}/tree")
        return Ranker(m["name"], list(m["features"]), tree, list(m["weights"] or []), list(m["means"] or []),
                      list(m["stds"] or []))


def fit_gbt(matrix: DataFrame, names: list[str], trees: int = 200, depth: int = 8, step: float = 0.03,
            subsample: float = 0.8, validation: str | None = None, choices_per_leaf: int | None = None) -> Ranker:
    model = md.fit_tree_classifier(matrix, trees=trees, depth=depth, step=step, subsample=subsample,
                                   validation=validation, choices_per_leaf=choices_per_leaf)
    return Ranker("gbt_pointwise", list(names), tree=model)


def fit_pairwise(matrix: DataFrame, names: list[str], pairs: DataFrame | None = None) -> Ranker:
    """Linear RankNet on capped chosen-versus-other pairs, standardised on the training rows.

    ``matrix`` holds training rows ``(Id, ranker_id, label, features)``; the
    pairs are built from its distinct options, unless ``pairs`` has them already.
    """
    means, stds = md.standardizer(matrix, names)
    if pairs is None:
        pairs = md.pairs_from_matrix(rk.distinct_options(matrix.select("Id", "ranker_id", "label", "features")))
    weights = md.fit_linear_pairwise(pairs, stds)
    return Ranker("linear_pairwise", list(names), weights=weights, means=means, stds=stds)


def hitrate_of(ranker: Ranker, matrix: DataFrame, k: int = 3) -> tuple[float | None, int]:
    """HitRate@k over sessions of ``matrix`` with more than one option (label column = chosen)."""
    scored = ranker.score(matrix.select("Id", "ranker_id", "label", "features"))
    ranked = rk.rank_sessions(scored)
    per = ranked.groupBy("ranker_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.max(((F.col("label") == 1) & (F.col("rank") <= k)).cast("int")).alias("hit"))
    row = per.where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("s"), F.sum("hit").alias("h")).first()
    return (float(row["h"]) / row["s"] if row["s"] else None), int(row["s"])


# ------------------------------------------------------------------ per-segment training

def feature_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Committed feature tables of training and test options (runs missing processing stages)."""
    root = processing.processing_root(spark, data_dir)
    out = {}
    for data_type in processing.DATA_TYPES:
        path = processing.committed_stage(spark, root, data_type, "feature_table")
        if path is None:
            processing.run_data_processing(spark, data_dir)
            path = processing.committed_stage(spark, root, data_type, "feature_table")
        out[data_type] = spark.read.parquet(path)
    return out


def _train_segment(spark: SparkSession, rows: DataFrame, level: int, category: str, model_dir: str,
                   candidates: tuple[str, ...], trees: int) -> list[tuple]:
    names = md.feature_columns(rows)
    kept = md.single_choice_sessions(rows)
    # the first 15 % of the sessions in seeded order, so two sessions are enough for both parts
    order = md.seeded_positions(kept, 4201)
    held_out = math.ceil(0.15 * order.count())
    matrix = (md.prepare_matrix(kept, names).drop("feature_names")
              .join(order.select("ranker_id", (F.col("pos") < held_out).alias("_valid")), "ranker_id"))
    matrix = md.stored_for_fits(matrix, rows.count())
    train, valid = matrix.where(~F.col("_valid")), matrix.where(F.col("_valid"))
    n_train, n_val = train.count(), valid.count()
    out = []
    for name in candidates:
        start = time.time()
        path = f"{model_dir}/L{level}_{category}/{name}"
        try:
            if n_train == 0 or n_val == 0:
                raise ValueError("segment has no training or no validation sessions")
            if name == "gbt_pointwise":
                ranker = fit_gbt(matrix, names, trees=trees, validation="_valid", choices_per_leaf=CHOICES_PER_LEAF)
            else:
                ranker = fit_pairwise(train, names)
            hitrate, _ = hitrate_of(ranker, valid)
            ranker.save(spark, path)
            ok = True
        except Exception:  # a failed fit is reported as an unsuccessful run, like the training log
            log.warning("no %s for segment level %s, %s", name, level, category, exc_info=True)
            hitrate, ok, path = None, False, None
        out.append((level, category, name, hitrate, time.time() - start, ok, len(names), n_train, n_val, path,
                    names))
    return out


def _report_folder(spark: SparkSession, data_dir: str) -> str:
    """Where training reports of a data folder lie, apart for every state of its training options."""
    inputs = storage.input_tag(spark, [tables.table_path(data_dir, tables.OFFERS)])
    return storage.work_dir(spark, "models", folder_tag(data_dir), inputs)


def train_segment_rankers(spark: SparkSession, data_dir: str, candidates: tuple[str, ...] = CANDIDATES,
                          trees: int = 200) -> DataFrame:
    """Fit every candidate per training segment, report each run and mark the best per segment.

    Beside the models lie ``summary`` (segments, and how many got a model) and
    ``best`` (each segment's best model, its folder and features) as JSON.
    """
    train = feature_tables(spark, data_dir)["train"]
    segments = [(r["segment_level"], r["group_category"]) for r in
                train.select(*SEGMENT).distinct().orderBy(*SEGMENT).collect()]
    stage = _report_folder(spark, data_dir)
    model_dir = storage.new_run_dir(spark, "models", folder_tag(data_dir), "fitted")

    def job(seg):
        level, category = seg
        rows = train.where((F.col("segment_level") == level) & (F.col("group_category") == category))
        return _train_segment(spark, rows, level, category, model_dir, candidates, trees)

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        runs = [r for seg_runs in pool.map(job, segments) for r in seg_runs]
    report = []
    for level, category in segments:
        seg_runs = [r for r in runs if r[0] == level and r[1] == category]
        ok = [r for r in seg_runs if r[5] and r[3] is not None]
        best = max(ok, key=lambda r: (r[3], -candidates.index(r[2]))) if ok else None
        for r in seg_runs:
            report.append((int(r[0]), r[1], r[2], r[3], float(r[4]), r[5], r[6], r[7], r[8], r is best, r[9], r[10]))
    df = spark.createDataFrame(report, REPORT_SCHEMA)
    trained = sum(r[9] for r in report)
    spark.createDataFrame([(len(segments), trained, trained / max(len(segments), 1))],
                          "segments int, trained int, trained_share double").coalesce(1).write.json(f"{model_dir}/summary")
    df.where("is_best").select(*SEGMENT, "model", "model_path", "features").coalesce(1).write.json(f"{model_dir}/best")
    df.coalesce(1).write.mode("errorifexists").json(storage.next_version(spark, stage))
    return df.drop("model_path", "features")


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest committed training report (training first when none exists)."""
    stage = _report_folder(spark, data_dir)
    path = storage.committed_version(spark, stage)
    if path is None:
        train_segment_rankers(spark, data_dir)
        path = storage.committed_version(spark, stage)
    return spark.read.schema(REPORT_SCHEMA).json(path)


def train_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs in the saved training report, with the columns that training returned."""
    return training_report(spark, data_dir).drop("model_path", "features")


def score_test_offers(spark: SparkSession, data_dir: str, seed: int = 4201) -> DataFrame:
    """Score each distinct test option with its segment's best model, else a seeded random score."""
    report = training_report(spark, data_dir)
    best = {(r["segment_level"], r["group_category"]): (r["model"], r["model_path"])
            for r in report.where("is_best").collect()}
    test = feature_tables(spark, data_dir)["test"]
    segments = [(r["segment_level"], r["group_category"]) for r in
                test.select(*SEGMENT).distinct().collect()]
    parts = []
    for level, category in segments:
        # the segment filter reads only that segment's partition; a session (and every copy of an
        # option) lies in one segment, so copies are dropped within it, on the scored columns only
        rows = test.where((F.col("segment_level") == level) & (F.col("group_category") == category))
        if (level, category) in best:
            name, path = best[(level, category)]
            ranker = Ranker.load(spark, path)
            matrix = rows.select("Id", "ranker_id", md.feature_array(rows, ranker.features).alias("features")) \
                .dropDuplicates(["ranker_id", "Id"])
            scored = ranker.score(matrix).select("Id", "ranker_id", F.col("score").cast("double"))
            parts.append(scored.select("Id", "ranker_id", F.lit(level).alias("segment_level"),
                                       F.lit(category).alias("group_category"), F.lit(name).alias("model"), "score"))
        else:
            options = rows.select("Id", "ranker_id").dropDuplicates(["ranker_id", "Id"])
            parts.append(options.select("Id", "ranker_id", F.lit(level).alias("segment_level"),
                                        F.lit(category).alias("group_category"), F.lit(RANDOM).alias("model"),
                                        seeded_unit(F.col("Id"), seed).alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("Id", "ranker_id", F.col("segment_level").cast("int"), "group_category", "model", "score")


def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    """Mean normalised importance of each feature over the saved per-segment models."""
    report = training_report(spark, data_dir).where("success and model_path is not null")
    rows = []
    for r in report.collect():
        for name, value in Ranker.load(spark, r["model_path"]).importances():
            rows.append((name, float(value)))
    imp = spark.createDataFrame(rows, "feature string, importance double")
    g = imp.groupBy("feature").agg(F.avg("importance").alias("mean_importance"),
                                   F.count(F.lit(1)).cast("int").alias("n_models"))
    w = Window.orderBy(F.col("mean_importance").desc(), F.col("feature"))
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)


# ------------------------------------------------------------------ single rankers on raw options

def pointwise_tree_ranker(spark: SparkSession, data_dir: str, trees: int = 200, depth: int = 8,
                          step: float = 0.03, subsample: float = 0.8) -> DataFrame:
    """Boosted-tree classifier of the choice on the raw numeric columns; test options ranked by probability."""
    raw = tables.offers(spark, data_dir)
    names = md.feature_columns(raw)
    matrix = storage.checkpoint(md.prepare_matrix(raw, names))
    ranker = fit_gbt(matrix, names, trees, depth, step, subsample)
    test = md.scoring_matrix(tables.offers_test(spark, data_dir), names)
    scored = ranker.score(test).withColumnRenamed("score", "probability")
    return rk.rank_sessions(scored, "probability").select("Id", "ranker_id", "probability",
                                                          F.col("rank").cast("int"))


def linear_pairwise_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear pairwise ranker on the raw numeric columns; test options scored and ranked."""
    raw = tables.offers(spark, data_dir)
    names = md.feature_columns(raw)
    matrix = storage.checkpoint(md.prepare_matrix(raw, names))
    ranker = fit_pairwise(matrix, names)
    test = md.scoring_matrix(tables.offers_test(spark, data_dir), names)
    return rk.rank_sessions(ranker.score(test)).select("Id", "ranker_id", "score", F.col("rank").cast("int"))


def kmeans_features(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 4201) -> DataFrame:
    raw = tables.offers(spark, data_dir)
    return md.kmeans_features(raw, kmeans_inputs(raw), k=k, seed=seed)


def time_split_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """HitRate@3 of every month, ranked by a model of all earlier months and by price.

    A session belongs to the month of its search.  Only sessions with exactly
    one choice are used, and only those with more than ten options are judged.
    Where no earlier session offered a choice, there is nothing to learn, and
    the month is ranked by price.
    """
    raw = tables.offers(spark, data_dir)
    names = md.feature_columns(raw)
    options = md.single_choice_sessions(rk.distinct_options(raw))
    searched = F.min_by("requestDate", "Id").over(Window.partitionBy("ranker_id"))
    matrix = storage.checkpoint(options.select(
        "Id", "ranker_id", F.col("selected").cast("int").alias("label"), F.date_format(searched, "yyyy-MM").alias("month"),
        rk.rank_asc("totalPrice").alias("by_price"), F.count(F.lit(1)).over(Window.partitionBy("ranker_id")).alias("options"),
        md.feature_array(options, names).alias("features")).where(F.col("month").isNotNull()))
    sessions = dict(matrix.groupBy("month").agg(F.count_distinct("ranker_id")).collect())  # one row per month
    months = sorted(sessions)
    pairs = storage.checkpoint(md.pairs_from_matrix(matrix, carried=["month"]))  # a session's pairs serve every later month

    def test(month: str) -> tuple:
        earlier, now = matrix.where(F.col("month") < month), matrix.where(F.col("month") == month)
        if earlier.where("options > 1").take(1):
            ranked = rk.rank_sessions(fit_pairwise(earlier, names, pairs.where(F.col("month") < month)).score(now))
        else:
            ranked = now.withColumn("rank", F.col("by_price"))
        picks = ranked.where((F.col("label") == 1) & (F.col("options") > 10))
        n, hitrate, baseline = picks.agg(F.count(F.lit(1)), F.avg((F.col("rank") <= 3).cast("double")),
                                         F.avg((F.col("by_price") <= 3).cast("double"))).first()
        return month, sum(sessions[m] for m in months if m < month), n, hitrate, baseline

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        rows = list(pool.map(test, months[1:]))
    return spark.createDataFrame(rows, "month string, train_sessions bigint, test_sessions bigint, hitrate_at_3 double, "
                                       "baseline_hitrate double")


# ------------------------------------------------------------------ cross-validated blend

def cv_blend_scores(spark: SparkSession, data_dir: str, layer_size: int = 1000, folds: int = 3,
                    weights: tuple[float, float] = (0.6, 0.4), seed: int = 4201,
                    max_layers: int = MAX_LAYERS) -> DataFrame:
    """Blended test score per distinct test option from layered, grouped k-fold tree rankers.

    Ranker A is a boosted-tree classifier, ranker B a random forest; each is
    fitted on the training folds of every layer, and the test score is
    ``wA * mean(A) + wB * mean(B)`` over all fits.  At most ``max_layers`` layers
    are fitted on, which bounds the labelled sessions and the number of fits;
    every test option is scored by all of them.
    """
    raw = tables.offers(spark, data_dir)
    names = md.feature_columns(raw)
    kept = md.single_choice_sessions(raw)
    layers = md.seeded_layers(kept, layer_size, seed).where(F.col("layer") < max_layers)
    fold = md.group_kfold(kept, folds, seed)
    matrix = md.prepare_matrix(kept, names).drop("feature_names").join(layers, "ranker_id").join(fold, "ranker_id")
    matrix = md.stored_for_fits(matrix, raw.count())
    n_layers = matrix.agg(F.max("layer")).first()[0] + 1
    options = tables.offers_test(spark, data_dir)
    test = md.stored_for_fits(md.scoring_matrix(options, names), options.count())

    def fit(task):
        layer, f, kind = task
        part = matrix.where((F.col("layer") == layer) & (F.col("fold") != f))
        if kind == "a":
            return md.fit_tree_classifier(part, trees=50, depth=6, step=0.1, subsample=0.8, seed=seed + f)
        rows = part.count()
        part = part.coalesce(md.fit_tasks(rows, spark.sparkContext.defaultParallelism))
        return md.fit_forest_classifier(part, trees=100, depth=8, seed=seed + f, rows=rows)

    tasks = [(layer, f, kind) for layer in range(n_layers) for f in range(folds) for kind in ("a", "b")]
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fitted = list(pool.map(fit, tasks))
    kinds = {kind: [model for task, model in zip(tasks, fitted) if task[2] == kind] for kind in ("a", "b")}
    g = md.mean_probabilities(kinds, test)
    return g.select("Id", "ranker_id", (weights[0] * F.col("a") + weights[1] * F.col("b")).alias("blended"))


def cv_blend_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blended ranking of every distinct test option, validated and written as CSV in Id order."""
    blended = cv_blend_scores(spark, data_dir)
    ranked = rk.rank_sessions(blended, "blended")
    rows = rk.rank_fill_missing(tables.offers_test(spark, data_dir), ranked)
    rows = storage.checkpoint(rows.select("Id", "ranker_id", F.col("rank").cast("int").alias("selected")))
    rk.require_permutation(rows, "selected")
    out = out_dir or storage.new_run_dir(spark, "cv_blend")
    rows.orderBy("Id").write.option("header", True).csv(f"{out}/submission")
    return rows.orderBy("Id")


# ------------------------------------------------------------------ analysis run

def ranking_analysis_run(spark: SparkSession, data_dir: str, seed: int = 4201, trees: int = 100,
                         depth: int = 8) -> DataFrame:
    """Random-forest ranker on sessions with more than ten options: 80/20 session split, metrics, importances."""
    from pyspark.ml.feature import Imputer

    raw = tables.offers(spark, data_dir)
    names = md.feature_columns(raw)
    sizes = raw.groupBy("ranker_id").agg(F.count(F.lit(1)).alias("_n"),
                                         F.max((F.col("selected") == 1).cast("int")).alias("_c"))
    keep = sizes.where((F.col("_n") > 10) & (F.col("_c") == 1)).select("ranker_id")
    rows = raw.join(keep, "ranker_id", "left_semi")
    part = F.when(seeded_unit(F.col("ranker_id"), seed) < 0.2, "test").otherwise("train")
    cols = [F.col(n).cast("double").alias(n) for n in names]
    base = rows.select("Id", "ranker_id", F.col("selected").cast("int").alias("label"), part.alias("part"), *cols)
    base = base.select("Id", "ranker_id", "label", "part",
                       *[F.when(~F.isnan(F.col(n)), F.col(n)).alias(n) for n in names])
    imputer = Imputer(strategy="median", inputCols=names, outputCols=names).fit(base.where(F.col("part") == "train"))
    filled = storage.checkpoint(imputer.transform(base))
    matrix = filled.select("Id", "ranker_id", "label", "part",
                           F.array(*[F.col(n) for n in names]).cast("array<double>").alias("features"))
    model = md.fit_forest_classifier(matrix.where(F.col("part") == "train"), trees=trees, depth=depth, seed=seed)
    scored = md.probability_scores(model, matrix.where(F.col("part") == "test")).withColumnRenamed(
        "probability", "score")
    ranked = rk.rank_sessions(scored)
    labels = scored.select("Id", "ranker_id", F.col("label").alias("selected"))
    hr = rk.hitrate_at_k(ranked, labels, k=3, min_options=2).select(F.lit("hitrate_at_3").alias("metric"),
                                                                    F.col("hitrate").alias("value"))
    nd = rk.ndcg_at_k(ranked, labels, k=3).select(F.lit("ndcg_at_3").alias("metric"), F.col("ndcg").alias("value"))
    mr = rk.mrr(ranked, labels, k=3).select(F.lit("mrr").alias("metric"), F.col("mrr").alias("value"))
    bm = rk.binary_metrics(scored.withColumnRenamed("label", "_y"))
    bm = bm.select(F.expr("stack(4, 'auc', auc, 'f1', f1, 'precision', precision, 'recall', recall) "
                          "as (metric, value)"))
    imp = spark.createDataFrame([(f"importance:{n}", v) for n, v in md.normalised_importances(model, names)],
                                "metric string, value double")
    return hr.unionByName(nd).unionByName(mr).unionByName(bm).unionByName(imp)

