"""Encode raw option tables into model-ready integer columns.

Rules (missing is -1 after encoding):

* time columns (``requestDate``, ``legs*_departureAt``, ``legs*_arrivalAt``)
  -> epoch seconds of the wall-clock time; unparsable or null -> -1;
* duration columns (``*_duration``) -> seconds by :func:`parse_duration`;
* numeric codes (cabin class, seats, baggage, fare rules, tariff, ...) ->
  truncated integers;
* text codes (carriers, airports, flight numbers, aircraft, loyalty lists)
  -> 31-bit md5 hash, stable across runs;
* ``searchRoute`` -> ``is_round_trip`` (route contains ``/``);
* ``taxes`` and ``totalPrice`` -> equal-frequency decile codes
  ``taxes_bin`` and ``totalPrice_bin`` (duplicate edges merged);
* booleans stay booleans (nulls kept), keys ``Id``, ``profileId``,
  ``companyID`` and the session key stay as they are.

Column order: converted columns keep their place; ``searchRoute``, ``taxes``
and ``totalPrice`` leave their place and ``is_round_trip``, ``taxes_bin``,
``totalPrice_bin`` are appended in that order.

The decile edges are *fitted* (:func:`fit_encoder`) and can be reused, so
test options are binned with the edges learned on training options.  The
edges are 11 numbers per column; holding them on the driver is bounded.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.functions.expr import epoch_seconds, parse_duration, qcut_code, qcut_edges, stable_hash
from skyrank.operators.quantiles import exact_quantiles, usable, value_counts
from skyrank.sources.storage import bounded_broadcast, checkpoint

KEEP = ("Id", "ranker_id", "profileId", "companyID")
BIN_COLUMNS = ("taxes", "totalPrice")
ROUTE = "searchRoute"
TARGET = "selected"
MISSING = -1


def is_time_column(name: str) -> bool:
    return name == "requestDate" or name.endswith("_departureAt") or name.endswith("_arrivalAt")


def is_duration_column(name: str) -> bool:
    return name.endswith("_duration")


@dataclass
class EncoderModel:
    """Fitted state of the encoder: decile edges per money column."""

    edges: dict[str, list[float]] = field(default_factory=dict)
    bins: int = 10

    def to_json(self) -> str:
        return json.dumps({"edges": self.edges, "bins": self.bins})

    @staticmethod
    def from_json(text: str) -> "EncoderModel":
        d = json.loads(text)
        return EncoderModel(edges={k: list(v) for k, v in d["edges"].items()}, bins=int(d["bins"]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode(
            "errorifexists").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EncoderModel":
        return EncoderModel.from_json(spark.read.text(path).first()[0])


def fit_encoder(df: DataFrame, bins: int = 10, approx: bool = False) -> EncoderModel:
    """Learn the decile edges of ``taxes`` and ``totalPrice`` in one aggregate."""
    cols = [c for c in BIN_COLUMNS if c in df.columns]
    if not cols:
        return EncoderModel(bins=bins)
    row = df.agg(*[qcut_edges(F.col(c), bins, approx=approx).alias(c) for c in cols]).first()
    return EncoderModel(edges={c: [float(x) for x in (row[c] or [])] for c in cols}, bins=bins)


def _int_code(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return F.coalesce(c, F.lit(MISSING).cast("bigint"))
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast("int"), F.lit(MISSING))
    num = c.try_cast("double")
    return F.coalesce(F.when(~F.isnan(num), num).try_cast("int"), F.lit(MISSING))


def encode_column(name: str, dtype: T.DataType) -> Column | None:
    """Encoded expression of one raw column, or None when it is kept unchanged."""
    c = F.col(name)
    if name in KEEP:
        return None
    if name == TARGET:
        return F.coalesce(c.try_cast("int"), F.lit(MISSING)).alias(name)
    if is_time_column(name):
        return F.coalesce(epoch_seconds(c), F.lit(MISSING).cast("bigint")).alias(name)
    if is_duration_column(name):
        return parse_duration(c, MISSING).alias(name)
    if isinstance(dtype, T.BooleanType):
        return None
    if isinstance(dtype, T.StringType):
        return stable_hash(c, MISSING).alias(name)
    if isinstance(dtype, T.NumericType):
        return _int_code(c, dtype).alias(name)
    return None


def encode(df: DataFrame, model: EncoderModel | None = None) -> DataFrame:
    """Apply the encoding rules to a raw option table (one row out per row in)."""
    model = model or fit_encoder(df)
    out: list[Column] = []
    for f in df.schema.fields:
        if f.name == ROUTE or f.name in BIN_COLUMNS:
            continue
        e = encode_column(f.name, f.dataType)
        out.append(F.col(f.name) if e is None else e)
    if ROUTE in df.columns:
        out.append(F.coalesce(F.col(ROUTE).contains("/"), F.lit(False)).cast("int").alias("is_round_trip"))
    for c in BIN_COLUMNS:
        if c in df.columns:
            edges = F.array(*[F.lit(float(x)) for x in model.edges.get(c, [])]).cast("array<double>")
            v = F.col(c).cast("double")
            code = qcut_code(F.when(~F.isnan(v), v), edges)
            out.append(F.coalesce(code, F.lit(MISSING)).alias(f"{c}_bin"))
    return df.select(*out)


def numeric_candidates(df: DataFrame, exclude: tuple[str, ...] = ("Id", "profileId", "companyID", "selected")
                       ) -> list[str]:
    """Numeric (int, bigint, double) columns in table order, keys and target excluded."""
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


# ------------------------------------------------------------------ further encoders

def sorted_positions(values: DataFrame, *order: str) -> DataFrame:
    """``values`` with ``pos`` = 0..n-1, the place of each row in ascending ``order``.

    No single-partition window: the rows are range-sorted, each gets its index
    inside its partition from ``monotonically_increasing_id`` (partition id in
    the upper bits), and one small row per partition gives the offsets.  The
    sorted rows are checkpointed first so a recomputed task cannot move rows
    between partitions.
    """
    from pyspark.sql import Window

    ordered = values.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    local = checkpoint(ordered.select(*values.columns, "_p", (F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33))
                                      .alias("_i")))
    counts = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    # one row per partition of the sorted values: bounded by the partition count
    offsets = counts.select("_p", (F.sum("_c").over(Window.orderBy("_p")) - F.col("_c")).alias("_o"))
    return local.join(F.broadcast(offsets), "_p").select(*values.columns, (F.col("_o") + F.col("_i")).alias("pos"))


def label_encode(df: DataFrame, column: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Ordinal code of each distinct non-null value in ascending order (0..n-1), null -> -1.

    Returns the coded table and the fitted mapping ``(value, code)`` so the
    same codes can be applied to another table with :func:`apply_label_codes`.
    """
    mapping = sorted_positions(df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct(),
                               "value").select("value", F.col("pos").cast("int").alias("code"))
    return apply_label_codes(df, mapping, column, out), mapping


def apply_label_codes(df: DataFrame, mapping: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Join fitted label codes onto ``df``; unseen or null values -> -1."""
    name = out or f"{column}_code"
    coded = df.join(mapping.withColumnRenamed("value", "_value"), F.col(column) == F.col("_value"), "left")
    return coded.withColumn(name, F.coalesce(F.col("code"), F.lit(MISSING))).drop("_value", "code")


def one_hot(df: DataFrame, code: str, out: str | None = None) -> DataFrame:
    """One-hot vector of a non-negative integer code column; missing (-1) and unseen codes -> one extra last slot."""
    from pyspark.ml.feature import OneHotEncoder

    name = out or f"{code}_onehot"
    tmp = df.withColumn("_code", F.when(F.col(code) >= 0, F.col(code)).cast("double"))
    model = OneHotEncoder(inputCols=["_code"], outputCols=[name], dropLast=False, handleInvalid="keep").fit(
        tmp.where(F.col("_code").isNotNull()))
    return model.transform(tmp.fillna({"_code": -1.0}).withColumn(
        "_code", F.when(F.col("_code") >= 0, F.col("_code")).otherwise(F.lit(float(model.categorySizes[0]))))) \
        .drop("_code")


def privilege_code(vip: str = "isVip", access: str = "isAccess3D", loyalty: str = "frequentFlyer") -> Column:
    """Traveller flags packed into one integer: 4 x VIP + 2 x 3D access + has a loyalty programme."""
    def bit(c: Column) -> Column:
        return F.coalesce(c.cast("int"), F.lit(0))

    return bit(F.col(vip)) * 4 + bit(F.col(access)) * 2 + F.col(loyalty).isNotNull().cast("int")


def geo_grid_code(df: DataFrame, airports: DataFrame, airport: str, out: str, precision: int = 10000) -> DataFrame:
    """Grid integer ``int((lat * 100 + lon) * precision)`` of an airport; unknown airports use (0, 0).

    The airport table is a fixed-size dimension (one row per airport code), so
    it is broadcast.
    """
    geo = airports.select(F.col("iata").alias("_iata"), "latitude", "longitude")
    j = df.join(F.broadcast(geo), F.col(airport) == F.col("_iata"), "left")
    lat, lon = F.coalesce(F.col("latitude"), F.lit(0.0)), F.coalesce(F.col("longitude"), F.lit(0.0))
    return j.withColumn(out, ((lat * 100 + lon) * precision).cast("bigint")).drop("_iata", "latitude", "longitude")


def sha_bucket(c: str | Column, buckets: int = 1024) -> Column:
    """First 32 bits of the SHA-256 hex digest modulo ``buckets``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.conv(F.substring(F.sha2(c.cast("string"), 256), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def hashed_features(df: DataFrame, columns: list[str], out: str = "hashed", dims: int = 256) -> DataFrame:
    """Feature hashing of several columns into one sparse vector of ``dims`` slots."""
    from pyspark.ml.feature import FeatureHasher

    return FeatureHasher(inputCols=columns, outputCol=out, numFeatures=dims).transform(df)


# text forms read as 1 or 0 when most of a column is not numeric
BOOLEAN_WORDS = {"true": 1, "false": 0, "yes": 1, "no": 0, "y": 1, "n": 0, "1": 1, "0": 0}


def safe_numeric(df: DataFrame, column: str, default: float = 0.0, word_share: float = 0.5) -> DataFrame:
    """Text column to double: numbers as they are; when more than half fail, boolean words; else default."""
    if isinstance(df.schema[column].dataType, T.NumericType):
        return df
    num = F.col(column).try_cast("double")
    failed = df.agg(F.avg((num.isNull()).cast("double")).alias("_f"))
    words = F.create_map(*[x for k, v in BOOLEAN_WORDS.items() for x in (F.lit(k), F.lit(float(v)))])
    mapped = words[F.lower(F.col(column))]
    j = df.crossJoin(F.broadcast(failed))
    value = F.when(F.col("_f") > word_share, F.coalesce(num, mapped)).otherwise(num)
    return j.withColumn(column, F.coalesce(value, F.lit(default))).drop("_f")


def clean_numeric(df: DataFrame, columns: list[str], missing: float = -1.0) -> DataFrame:
    """Columns as doubles with NaN and infinities treated as missing, then filled with ``missing``."""
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            x = F.col(f.name).try_cast("double")
            bad = F.isnan(x) | (F.abs(x) == float("inf"))
            out.append(F.coalesce(F.when(~bad, x), F.lit(missing)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def median_impute(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """Fill nulls and NaN with the column median (one aggregate for all columns); infinities -> 0."""
    def x(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)

    med = F.percentile_approx if approx else F.percentile
    stats = df.agg(*[med(x(c), 0.5).alias(f"_m{i}") for i, c in enumerate(columns)])
    j = df.crossJoin(F.broadcast(stats))
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        j = j.withColumn(c, F.when(F.abs(v) == float("inf"), F.lit(0.0)).otherwise(F.coalesce(x(c), F.col(f"_m{i}"))))
    return j.drop(*[f"_m{i}" for i in range(len(columns))])


def percentile_clip(df: DataFrame, columns: list[str], lower: float = 0.01, upper: float = 0.99,
                    approx: bool = False) -> DataFrame:
    """Winsorise each column to its ``lower`` and ``upper`` quantiles (one aggregate for all columns)."""
    fr = F.array(F.lit(lower), F.lit(upper))
    q = F.percentile_approx if approx else F.percentile
    stats = df.agg(*[q(F.col(c).cast("double"), fr).alias(f"_q{i}") for i, c in enumerate(columns)])
    j = df.crossJoin(F.broadcast(stats))
    for i, c in enumerate(columns):
        lo, hi = F.col(f"_q{i}")[0], F.col(f"_q{i}")[1]
        j = j.withColumn(c, F.greatest(F.least(F.col(c).cast("double"), hi), lo))
    return j.drop(*[f"_q{i}" for i in range(len(columns))])


def bin_labels(spark: SparkSession, model: EncoderModel, column: str) -> DataFrame:
    """The range behind each decile code of a fitted money column: ``(code, lower, upper, label)``.

    Bins are right-closed with the lowest edge included, so code 0 reads
    ``[lo, hi]`` and later codes ``(lo, hi]``.  Join on the code to decode.
    """
    edges = model.edges.get(column, [])
    rows = [(i, float(edges[i]), float(edges[i + 1]),
             f"{'[' if i == 0 else '('}{edges[i]:g}, {edges[i + 1]:g}]") for i in range(len(edges) - 1)]
    return spark.createDataFrame(rows, "code int, lower double, upper double, label string")


def decode_bins(df: DataFrame, model: EncoderModel, column: str) -> DataFrame:
    """Add ``<column>_range`` (text) for the decile code ``<column>_bin``; missing code -> null."""
    labels = bin_labels(df.sparkSession, model, column).select(
        F.col("code").alias("_code"), F.col("label").alias(f"{column}_range"))
    # at most ``bins`` rows: the fitted edges of one column
    return df.join(F.broadcast(labels), F.col(f"{column}_bin") == F.col("_code"), "left").drop("_code")


def carrier_cabin_code(df: DataFrame, mapping: DataFrame, carrier: str = "legs0_segments0_marketingCarrier_code",
                       cabin: str = "legs0_segments0_cabinClass", out: str = "airline_cabin") -> DataFrame:
    """Carrier label code x 10 + cabin class, with carrier codes fitted by :func:`label_encode`.

    Unknown carriers take code -1 and a missing cabin class counts as -1, as
    in every encoded column.
    """
    # one row per carrier: broadcast after a measured size check
    codes, _ = bounded_broadcast(mapping)
    coded = apply_label_codes(df, codes, carrier, "_carrier_code")
    cab = F.coalesce(F.col(cabin).try_cast("int"), F.lit(MISSING))
    return coded.withColumn(out, (F.col("_carrier_code") * 10 + cab).cast("int")).drop("_carrier_code")


# ------------------------------------------------------------------ categories and bounds learnt on training options

CATEGORY = re.compile(r"frequentFlyer|.*_(aircraft_code|airport_iata|airport_city_iata|Carrier_code|flightNumber)")


def category_columns(df: DataFrame) -> list[str]:
    """Loyalty programmes and every aircraft, airport, city, carrier and flight-number column."""
    return [c for c in df.columns if CATEGORY.fullmatch(c)]


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n)`` of the non-null texts of each column."""
    return value_counts(df, columns, lambda c: F.col(c).cast("string"))


def fit_category_codes(train: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n, code)``: each column's values coded 0, 1, 2, ... in code-point order."""
    placed = sorted_positions(category_counts(train, columns), "column_name", "value")
    first = placed.groupBy("column_name").agg(F.min("pos").alias("_first"))
    return placed.join(F.broadcast(first), "column_name").select(
        "column_name", "value", "n", (F.col("pos") - F.col("_first")).cast("int").alias("code"))


# a column with more distinct values than this is coded by a join instead of a dictionary in every task
DICTIONARY_VALUES = 50_000


def apply_category_codes(df: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """The table with codes in place of texts; nulls and values without a code -> -1."""
    from pyspark.ml.feature import StringIndexerModel

    names = df.columns
    codes = codes.select("column_name", "value", "code")
    sizes = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}  # one row per column
    small = [c for c in columns if 0 < sizes.get(c, 0) <= DICTIONARY_VALUES]
    code_of = {c: F.lit(MISSING).alias(c) for c in columns}
    if small:
        labels: dict[str, list[str]] = {c: [] for c in small}
        for r in codes.where(F.col("column_name").isin(small)).orderBy("column_name", "code").toLocalIterator():
            labels[r["column_name"]].append(r["value"])
        coded = [f"_code_{c}" for c in small]
        df = StringIndexerModel.from_arrays_of_labels(list(labels.values()), small, coded, "keep").transform(df)
        for c in small:  # the place after the last label stands for nulls and unknown values
            code = F.col(f"_code_{c}").cast("int")
            code_of[c] = F.when(code < sizes[c], code).otherwise(MISSING).alias(c)
    for c in columns:
        if sizes.get(c, 0) > DICTIONARY_VALUES:
            own, _ = bounded_broadcast(codes.where(F.col("column_name") == c).select(
                F.col("value").alias(c), F.col("code").alias(f"_code_{c}")))
            df = df.join(own, c, "left")
            code_of[c] = F.coalesce(F.col(f"_code_{c}"), F.lit(MISSING)).alias(c)
    return df.select(*[code_of.get(c, F.col(c)) for c in names])


def numeric_bounds(train: DataFrame, columns: list[str], lower: float = 0.01, upper: float = 0.99
                   ) -> dict[str, tuple[float, float, float]]:
    """Median, lower and upper quantile of every column that has a usable value."""
    return {c: tuple(q) for c, q in exact_quantiles(train, columns, (0.5, lower, upper)).items()}


def fill_and_clip(df: DataFrame, bounds: dict[str, tuple[float, float, float]]) -> DataFrame:
    """Missing, NaN and infinite values become the median, values outside the bounds the nearer bound."""
    return df.withColumns({
        c: F.least(F.greatest(F.coalesce(usable(c), F.lit(median)), F.lit(low)), F.lit(high))
        for c, (median, low, high) in bounds.items() if c in df.columns})


def cells_to_change(df: DataFrame, bounds: dict[str, tuple[float, float, float]]) -> dict[str, tuple[int, int]]:
    """Per column, how many rows :func:`fill_and_clip` fills and how many it clips."""
    columns = [c for c in bounds if c in df.columns]
    if not columns:
        return {}
    row = df.agg(*[F.array(F.count_if(usable(c).isNull()), F.count_if((usable(c) < bounds[c][1]) | (usable(c) > bounds[c][2])))
                   .alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return {c: tuple(row[i]) for i, c in enumerate(columns)}
