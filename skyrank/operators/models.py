"""Model matrices, session splits, sampling and MLlib rankers.

MLlib has no LambdaMART, so the boosted-tree ranker is a pointwise
``GBTClassifier`` of the choice flag (positives re-weighted for the 1-in-N
imbalance) ranked by probability, and the pairwise ranker is a linear
RankNet: logistic regression without intercept on feature differences of
chosen-versus-other pairs.  Splits and samples are functions of the session
key and a seed only (md5 based), so they never depend on row order or
partitioning, and every row of a session lands on the same side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.functions.expr import seeded_unit
from skyrank.sources.storage import checkpoint
from skyrank.sources.tables import ROWS_PER_TASK as TABLE_ROWS_PER_TASK
from skyrank.sources.tables import by_session

KEY = "ranker_id"
ID = "Id"
TARGET = "selected"
EXCLUDE = ("Id", "profileId", "companyID", "selected")
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.BooleanType)
MISSING = -1.0


def feature_columns(df: DataFrame, exclude: Sequence[str] = EXCLUDE) -> list[str]:
    """Numeric and boolean columns in table order, keys and target excluded."""
    skip = set(exclude) | {"segment_level", "group_category", "data_type", KEY}
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in skip]


def feature_value(df: DataFrame | None, name: str, present: set[str] | None = None) -> Column:
    """A feature as double; booleans 0/1; null, NaN or absent -> -1.

    ``present`` (the table's column names) saves a schema lookup per feature
    when many features are built at once.
    """
    if present is None and df is not None:
        present = set(df.columns)
    if present is not None and name not in present:
        return F.lit(MISSING)
    x = F.col(name).cast("double")
    return F.coalesce(F.when(~F.isnan(x), x), F.lit(MISSING))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def feature_array(df: DataFrame, names: Sequence[str]) -> Column:
    """The features as one ``array<double>`` in ``names`` order (rule of :func:`feature_value`).

    Written as one SQL expression: a model can use hundreds of features, and
    one parsed expression costs one call instead of several per feature.
    """
    present = set(df.columns)
    parts = [f"coalesce(nanvl(CAST({_quoted(n)} AS DOUBLE), CAST(NULL AS DOUBLE)), {MISSING!r}D)"
             if n in present else f"{MISSING!r}D" for n in names]
    return F.expr(f"CAST(array({', '.join(parts)}) AS array<double>)")


def single_choice_sessions(df: DataFrame, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Rows of sessions whose selected values sum to exactly one (every row counted)."""
    s = F.sum(F.coalesce(F.col(target), F.lit(0))).over(Window.partitionBy(key))
    return df.withColumn("_sel", s).where(F.col("_sel") == 1).drop("_sel")


def prepare_matrix(df: DataFrame, names: Sequence[str] | None = None, key: str = KEY,
                   target: str = TARGET) -> DataFrame:
    """Model matrix: sessions with exactly one choice, label, features array and feature names."""
    names = list(names) if names is not None else feature_columns(df)
    kept = single_choice_sessions(df, key, target)
    return kept.select(ID, key, F.col(target).cast("int").alias("label"), feature_array(kept, names)
                       .alias("features"), F.array(*[F.lit(n) for n in names]).alias("feature_names"))


def scoring_matrix(df: DataFrame, names: Sequence[str], key: str = KEY) -> DataFrame:
    """Distinct test options with the features a model was trained on (absent ones filled with -1)."""
    # placed by session first, so ranking the scores needs no second shuffle
    d = df.repartition(key).dropDuplicates([key, ID]) if ID in df.columns else df
    return d.select(ID, key, feature_array(d, names).alias("features"))


def group_split(df: DataFrame, valid_share: float = 0.15, seed: int = 4201, key: str = KEY) -> DataFrame:
    """One row per session with part 'valid' or 'train', a function of the key and seed only."""
    s = df.select(key).distinct()
    return s.select(key, F.when(seeded_unit(F.col(key), seed) < valid_share, "valid").otherwise("train")
                    .alias("part"))


def split_part(valid_share: float = 0.15, seed: int = 4201, key: str = KEY) -> Column:
    return F.when(seeded_unit(F.col(key), seed) < valid_share, "valid").otherwise("train")


def group_kfold(df: DataFrame, k: int = 3, seed: int = 4201, key: str = KEY) -> DataFrame:
    """One row per session with a fold in 0..k-1, dealt round-robin in the seeded order of keys.

    Fold sizes differ by at most one session.  The assignment depends on the
    session keys and the seed, never on row order or partitioning.
    """
    pos = seeded_positions(df, seed, key)
    return pos.select(key, (F.col("pos") % k).cast("int").alias("fold"))


def sample_sessions(df: DataFrame, max_sessions: int = 5000, fraction: float = 0.1, seed: int = 4201,
                    key: str = KEY) -> DataFrame:
    """All rows of m seeded sessions, m = min(max_sessions, max(1, n * fraction))."""
    sessions = df.select(key).distinct()
    n = sessions.count()
    m = min(max_sessions, max(1, int(n * fraction)))
    # the m chosen keys are bounded by max_sessions, so the semi join broadcasts a bounded side
    chosen = sessions.withColumn("_u", seeded_unit(F.col(key), seed)).orderBy("_u", key).limit(m).select(key)
    return df.join(F.broadcast(chosen), key, "left_semi")


def cap_session(df: DataFrame, k: int = 20, seed: int = 4201, key: str = KEY, target: str = TARGET) -> DataFrame:
    """At most k distinct options per session: chosen ones first, then others in seeded order."""
    d = df.dropDuplicates([key, ID])
    w = Window.partitionBy(key).orderBy(F.col(target).desc_nulls_last(), seeded_unit(F.col(ID), seed), F.col(ID))
    r = d.withColumn("_r", F.row_number().over(w))
    return r.where((F.col("_r") <= k) | (F.col(target) == 1)).drop("_r")


def option_matrix(df: DataFrame, names: Sequence[str], key: str = KEY, target: str = TARGET) -> DataFrame:
    """Distinct options (copies collapse) with their 0/1 label and feature array."""
    d = df.dropDuplicates([key, ID])
    return d.select(ID, key, F.coalesce(F.col(target), F.lit(0)).cast("int").alias("label"),
                    feature_array(d, names).alias("features"))


def pairs_from_matrix(matrix: DataFrame, cap: int = 20, max_pairs: int = 25, seed: int = 4201,
                      key: str = KEY, carried: Sequence[str] = ()) -> DataFrame:
    """Chosen-versus-other pairs from distinct options ``(Id, key, label, features)``.

    Only sessions with exactly one chosen option take part.  Each session is
    capped to ``cap`` options first (the chosen one always kept, the rest in
    seeded order of Id), so a session yields at most ``cap - 1`` pairs.
    Columns named in ``carried``, equal within a session, are kept.
    """
    w = Window.partitionBy(key)
    m = matrix.withColumn("_m", F.sum((F.col("label") == 1).cast("int")).over(w)).where(F.col("_m") == 1)
    order = Window.partitionBy(key).orderBy(F.col("label").desc(), seeded_unit(F.col(ID), seed), F.col(ID))
    capped = m.withColumn("_r", F.row_number().over(order)).where((F.col("_r") <= cap) | (F.col("label") == 1))
    # the chosen option comes from a window, so a session's options are shuffled and sorted once
    chosen = F.max(F.when(F.col("label") == 1, F.struct(F.col(ID).alias("id"), F.col("features").alias("x")))).over(w)
    others = capped.withColumn("_chosen", chosen).where((F.col("label") != 1) & F.col(key).isNotNull())
    w2 = Window.partitionBy(key).orderBy(seeded_unit(F.col(ID), seed), F.col(ID))
    pairs = others.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= max_pairs)
    return pairs.select(key, F.col("_chosen.id").alias("pos_id"), F.col(ID).alias("neg_id"),
                        F.zip_with("_chosen.x", "features", lambda a, b: a - b).alias("diff"), *carried)


def pairwise_pairs(df: DataFrame, names: Sequence[str] | None = None, cap: int = 20, max_pairs: int = 25,
                   seed: int = 4201, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Chosen-versus-other pairs per single-choice session with feature differences."""
    names = list(names) if names is not None else feature_columns(df)
    return pairs_from_matrix(option_matrix(df, names, key, target), cap, max_pairs, seed, key)


# ------------------------------------------------------------------ rankers

def _to_vector(col: str) -> Column:
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(F.col(col))


def standardizer(matrix: DataFrame, names: Sequence[str], eps: float = 1e-8) -> tuple[list[float], list[float]]:
    """Per-feature mean and population std (+eps) learned on training rows (2 numbers per feature).

    One MLlib summary of the feature vectors (a single aggregate with
    map-side combining), whatever the number of features.
    """
    import math

    from pyspark.ml.stat import Summarizer

    n = len(names)
    summary = matrix.select(Summarizer.metrics("mean", "variance", "count").summary(_to_vector("features"))
                            .alias("s")).first()["s"]
    rows = int(summary["count"] or 0)
    if rows == 0 or n == 0:
        return [0.0] * n, [eps] * n
    means = [float(v) for v in summary["mean"].toArray()]
    # the summary gives the sample variance; the population one scales it by (rows - 1) / rows
    stds = [math.sqrt(max(float(v), 0.0) * (rows - 1) / rows) + eps for v in summary["variance"].toArray()]
    return means, stds


def fit_linear_pairwise(pairs: DataFrame, stds: Sequence[float], max_iter: int = 100, reg: float = 0.0):
    """Linear RankNet: logistic loss on standardised pair differences, no intercept.

    Each pair appears as (diff, 1) and (-diff, 0) so both classes exist.
    Returns the weight vector on standardised features.
    """
    from pyspark.ml.classification import LogisticRegression

    inv = F.expr(f"array({', '.join(f'{1.0 / s!r}D' for s in stds)})") if stds else F.array().cast("array<double>")
    scaled = pairs.select(F.zip_with("diff", inv, lambda d, s: d * s).alias("_d"))
    both = scaled.select(F.col("_d").alias("x"), F.lit(1.0).alias("label")).unionByName(
        scaled.select(F.transform("_d", lambda v: -v).alias("x"), F.lit(0.0).alias("label")))
    data = both.select(_to_vector("x").alias("features"), "label")
    lr = LogisticRegression(fitIntercept=False, maxIter=max_iter, regParam=reg, standardization=False)
    model = lr.fit(data)
    return [float(v) for v in model.coefficients.toArray()]


def linear_scores(matrix: DataFrame, weights: Sequence[float], means: Sequence[float],
                  stds: Sequence[float]) -> Column:
    """Score = sum_i w_i * (x_i - mean_i) / std_i, as a column expression on the features array."""
    terms = [f"features[{i}] * ({w / s!r}D)" for i, (w, s) in enumerate(zip(weights, stds)) if w != 0.0]
    shift = sum(w * m / s for w, m, s in zip(weights, means, stds))
    # one parsed expression instead of one call per term
    return F.expr(f"({' + '.join(terms) or '0.0D'}) - ({shift!r}D)")


# rows that one task of a fit handles at least; a fit runs thousands of short jobs
ROWS_PER_TASK = 20_000
# rows that one task of a fit keeps in memory at most
MOST_ROWS_PER_TASK = 250_000


def fit_tasks(rows: int, at_once: int) -> int:
    """Tasks for each short job of a fit: no more than run at once, unless their rows would not fit in memory."""
    return max(1, min(-(-rows // ROWS_PER_TASK), max(at_once, -(-rows // MOST_ROWS_PER_TASK))))


def stored_for_fits(matrix: DataFrame, rows: int) -> DataFrame:
    """Store a model matrix in as many parts as tasks can run at once; ``rows`` is its size or a bound of it.

    A fit reads a stored matrix in the parts it has.  Left to itself, Spark merges
    the parts of a matrix that compresses well, and one task would fit all rows.
    """
    return checkpoint(by_session(matrix, KEY, rows=rows))


def fit_tree_classifier(matrix: DataFrame, trees: int = 200, depth: int = 8, step: float = 0.03,
                        subsample: float = 0.8, seed: int = 4201, validation: str | None = None, patience: int = 20,
                        choices_per_leaf: int | None = None):
    """Pointwise boosted-tree classifier of the choice, positives weighted by negatives/positives.

    Trees have the given ``depth``, unless ``choices_per_leaf`` asks for so many chosen options per leaf on average; few
    choices to learn from then make shallower trees.
    With ``validation``, a boolean column, the rows where it holds are not
    fitted on.  The model then keeps the rounds up to the lowest loss on those
    rows that is not improved within ``patience`` more rounds.  A quarter and a half of the
    rounds are tried first; all are fitted only if the loss still falls there.
    """
    from pyspark.ml.classification import GBTClassifier

    counts = matrix.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")) \
        .first()
    w_pos = float(counts["n"]) / float(counts["p"]) if counts["p"] else 1.0
    data = matrix.select(_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"),
                         F.when(F.col("label") == 1, w_pos).otherwise(1.0).alias("weight"),
                         *([F.col(validation)] if validation else []))
    data = data.coalesce(fit_tasks(counts["p"] + counts["n"], matrix.sparkSession.sparkContext.defaultParallelism))
    if choices_per_leaf:
        depth = min(depth, max(2, int(math.log2(max(1, counts["p"] / choices_per_leaf)))))
    gbt = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=step, subsamplingRate=subsample, seed=seed,
                        weightCol="weight", featureSubsetStrategy="all")
    if not validation:
        return gbt.fit(data)
    held_out, data = data.where(F.col(validation)), data.where(~F.col(validation))
    for rounds in sorted({max(1, trees // 4), max(1, trees // 2), trees}):
        model = gbt.setMaxIter(rounds).fit(data)
        losses = model.evaluateEachIteration(held_out)
        kept = rounds_to_keep(losses, patience)
        if kept + patience <= len(losses):
            break
    return first_trees(model, kept)


def rounds_to_keep(losses: Sequence[float], patience: int = 20) -> int:
    """Rounds up to the lowest loss before ``patience`` rounds in a row bring no gain."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def first_trees(model, n: int):
    """The boosted model made of the first ``n`` trees of another."""
    from pyspark import SparkContext
    from pyspark.ml.classification import GBTClassificationModel

    whole = model._java_obj
    gateway, ml = SparkContext._gateway, SparkContext._jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(gateway.jvm.double, n)
    for i, (tree, weight) in enumerate(zip(whole.trees(), whole.treeWeights())):
        if i < n:
            trees[i], weights[i] = tree, weight
    return GBTClassificationModel(ml.classification.GBTClassificationModel(
        whole.uid(), trees, weights, whole.numFeatures(), whole.numClasses()))


def in_bounded_tasks(matrix: DataFrame, rows: int | None = None) -> DataFrame:
    """A matrix of many rows, spread so that no task of a fit reads more of them as the table grows."""
    rows = matrix.count() if rows is None else rows
    few = TABLE_ROWS_PER_TASK * matrix.sparkSession.sparkContext.defaultParallelism
    return matrix if rows <= few else by_session(matrix, KEY, rows=rows)


def fit_forest_classifier(matrix: DataFrame, trees: int = 50, depth: int = 8, seed: int = 4201, rows: int | None = None):
    """Random-forest classifier of the choice (second tree ranker for blending).

    ``rows`` saves counting a matrix that is costly to compute.
    """
    from pyspark.ml.classification import RandomForestClassifier

    data = in_bounded_tasks(matrix.select(KEY, "features", "label"), rows).select(_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(data)


def probability_scores(model, matrix: DataFrame) -> DataFrame:
    """Apply a fitted classifier; returns the input columns plus ``probability`` of the positive class."""
    from pyspark.ml.functions import vector_to_array

    keep = [c for c in matrix.columns if c != "features"]
    scored = model.transform(matrix.withColumn("features", _to_vector("features")))
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("probability"))


def mean_probabilities(kinds: dict[str, Sequence], matrix: DataFrame) -> DataFrame:
    """Per kind of model, a column with the mean probability that its models give; the rows are read once for all of them."""
    from pyspark.ml.functions import vector_to_array

    keep = [c for c in matrix.columns if c != "features"]
    scored, means = matrix.withColumn("features", _to_vector("features")), []
    for kind, models in kinds.items():
        names = [f"_{kind}{i}" for i in range(len(models))]
        for name, model in zip(names, models):
            scored = model.copy().setRawPredictionCol("").setPredictionCol("").setProbabilityCol(name).transform(scored)
        means.append((sum(vector_to_array(F.col(n))[1] for n in names) / len(names)).alias(kind))
    return scored.select(*keep, *means)


def normalised_importances(model, names: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray()
    total = float(sum(imp))
    return [(n, float(v) / total if total > 0 else 0.0) for n, v in zip(names, imp)]


# ------------------------------------------------------------------ clustering

def kmeans_features(df: DataFrame, inputs: Sequence[Column], k: int = 5, seed: int = 4201, restarts: int = 3,
                    key: str = KEY) -> DataFrame:
    """Cluster on standardised inputs (nulls -> mean): cluster, distance to own centre, stability ratio."""
    from pyspark.ml.clustering import KMeans

    n = len(inputs)
    base = df.select(ID, key, *[c.cast("double").alias(f"_x{i}") for i, c in enumerate(inputs)])
    stats = base.agg(*[F.avg(f"_x{i}").alias(f"m{i}") for i in range(n)],
                     *[F.stddev_pop(f"_x{i}").alias(f"s{i}") for i in range(n)]).first()
    z = []
    for i in range(n):
        m, s = stats[f"m{i}"] or 0.0, stats[f"s{i}"] or 0.0
        filled = F.coalesce(F.col(f"_x{i}"), F.lit(m))
        z.append(((filled - m) / (s if s > 0 else 1.0)).alias(f"_z{i}"))
    # stored once, as every search for centres reads all rows many times
    scaled = checkpoint(base.select(ID, key, *z))
    vec = scaled.withColumn("features", _to_vector_from_cols([f"_z{i}" for i in range(n)]))
    best, best_cost = None, None
    for r in range(restarts):
        model = KMeans(k=k, seed=seed + r, maxIter=50, tol=1e-6).fit(vec)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    centres = [list(map(float, c)) for c in best.clusterCenters()]
    dists = [F.sqrt(sum((F.col(f"_z{i}") - c[i]) ** 2 for i in range(n))) for c in centres]
    arr = F.array(*dists)
    nearest = F.array_position(arr, F.array_min(arr)) - 1
    ordered = F.array_sort(arr)
    return scaled.select(ID, key, nearest.cast("int").alias("cluster"), F.array_min(arr).alias("distance"),
                         (ordered[1] / (ordered[0] + 0.001)).alias("stability"))


def _to_vector_from_cols(cols: Sequence[str]) -> Column:
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(F.array(*[F.col(c) for c in cols]))


# ------------------------------------------------------------------ layers

def seeded_positions(df: DataFrame, seed: int = 4201, key: str = KEY) -> DataFrame:
    """One row per session with ``pos`` = 0..n-1, its place in the seeded order of session keys.

    The order depends on the keys and the seed only, never on row order or
    partitioning.  The global position is computed without a single-partition
    window: sessions are range-sorted by their seeded number, each row gets
    its index inside its partition from ``monotonically_increasing_id``
    (partition id in the upper bits), and the per-partition counts -- one
    small row per partition -- give each partition's offset.
    """
    sessions = df.select(key).distinct().withColumn("_u", seeded_unit(F.col(key), seed))
    ordered = sessions.orderBy("_u", key).select(
        key, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    local = checkpoint(ordered.select(key, "_p", (F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33))
                                      .alias("_i")))
    counts = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_p", (F.sum("_c").over(Window.orderBy("_p")) - F.col("_c")).alias("_o"))
    # one row per partition of the sorted sessions: bounded by the partition count
    return local.join(F.broadcast(offsets), "_p").select(key, (F.col("_o") + F.col("_i")).alias("pos"))


def seeded_layers(df: DataFrame, size: int = 1000, seed: int = 4201, key: str = KEY) -> DataFrame:
    """One row per session with ``layer``: consecutive blocks of ``size`` sessions in seeded order.

    Every layer but the last holds exactly ``size`` sessions.
    """
    pos = seeded_positions(df, seed, key)
    return pos.select(key, F.floor(F.col("pos") / size).cast("int").alias("layer"))


def sample_rows(df: DataFrame, n: int, seed: int = 4201, id_col: str = ID) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the first in a seeded order of the row id (ties by id).

    A top-n of a fixed ``n``: each task keeps its own n best rows before the
    final merge, so no task sees more than n rows from another.
    """
    return df.orderBy(seeded_unit(F.col(id_col), seed), F.col(id_col)).limit(n)
