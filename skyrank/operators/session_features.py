"""Within-session features: statistics of an option relative to its session.

A session (``ranker_id``) holds the options of one search, so every feature
here is a window over the session key or an aggregate grouped by it.  Windows
that share the key share one exchange; Catalyst merges all window
expressions with the same partitioning and ordering into one ``Window``
operator.  Sessions are bounded in size (at most a few thousand options), so
one session always fits one task.  Nothing here is partitioned by a skewed
attribute such as company or route; those statistics are in
:mod:`skyrank.operators.market_features`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.expr import (
    as_col, avg_rank, first_match, flag, parse_duration, pct_rank, qcut_code, qcut_edges, safe_corr, trunc_int,
)

KEY = "ranker_id"
ID = "Id"
PRICE = "totalPrice"
CARRIER0 = "legs0_segments0_marketingCarrier_code"


def session(key: str = KEY) -> Window:
    return Window.partitionBy(key)


def leg0_seconds(missing_as_null: bool = True) -> Column:
    """Leg-0 duration in seconds (encoding rule); -1 optionally read as null."""
    d = parse_duration(F.col("legs0_duration"))
    return F.when(d != -1, d) if missing_as_null else d


def leg0_flights() -> Column:
    """Number of leg-0 flight slots with a flight number."""
    return sum(F.col(f"legs0_segments{k}_flightNumber").isNotNull().cast("int") for k in range(4))


def _keys(df: DataFrame, key: str) -> list[str]:
    return [c for c in (ID, key) if c in df.columns]


# ------------------------------------------------------------------ ranks

def price_rank(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """Truncated average rank, percent rank and cheapest flag of the price; duration rank."""
    p = F.col(price)
    r = trunc_int(avg_rank(p, key))
    df = raw.withColumn("_dur", leg0_seconds(missing_as_null=False))
    return df.select(
        *_keys(df, key),
        r.alias("price_rank"),
        pct_rank(p, key).alias("price_pct_rank"),
        (r == 1).cast("int").alias("is_cheapest"),
        trunc_int(avg_rank(F.col("_dur"), key)).alias("duration_rank"),
    )


def price_stats_columns(price: str = PRICE, key: str = KEY) -> list[Column]:
    p = F.col(price)
    w = session(key)
    mean, std = F.avg(p).over(w), F.stddev_samp(p).over(w)
    lo, hi = F.min(p).over(w), F.max(p).over(w)
    n_rows = F.count(F.lit(1)).over(w)
    return [
        mean.alias("price_mean"),
        std.alias("price_std"),
        lo.alias("price_min"),
        hi.alias("price_max"),
        F.count(p).over(w).alias("price_n"),
        F.try_divide(p - lo, hi - lo + 1).alias("price_relative_position"),
        F.try_divide(std, mean + 1).alias("price_coefficient_variation"),
        (p == hi).cast("int").alias("is_price_anchor_high"),
        (p == lo).cast("int").alias("is_price_anchor_low"),
        (p - lo).alias("price_gap_from_min"),
        n_rows.alias("group_size"),
        F.log1p(n_rows.cast("double")).alias("group_size_log"),
    ]


def session_price_stats(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """Price mean, spread, extremes and count per session, with each option's position."""
    return raw.select(*_keys(raw, key), *price_stats_columns(price, key))


def price_from_median(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """(price - session median) / (session sample std + 1)."""
    p, w = F.col(price), session(key)
    value = F.try_divide(p - F.median(p).over(w), F.stddev_samp(p).over(w) + 1)
    return raw.select(*_keys(raw, key), value.alias("price_from_median"))


def direct_cheapest(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """Cheapest direct price of the session, whether the option is it, and the fewest-flights flag."""
    df = raw.withColumn("_n0", leg0_flights())
    direct = F.col("_n0") == 1
    w = session(key)
    cheapest = F.min(F.when(direct, F.col(price))).over(w)
    return df.select(
        *_keys(df, key),
        cheapest.alias("cheapest_direct_price"),
        flag(direct & (F.col(price) == cheapest)).alias("is_direct_cheapest"),
        flag(F.col("_n0") == F.min("_n0").over(w)).alias("is_min_segments"),
    )


def popular_carrier(raw: DataFrame, key: str = KEY, carrier: str = CARRIER0) -> DataFrame:
    """Most common first carrier of the session (smallest on ties) and whether the option uses it."""
    c = F.col(carrier)
    mode = F.mode(c, True).over(session(key))
    return raw.select(*_keys(raw, key), mode.alias("popular_carrier"),
                      flag(c == mode).alias("is_popular_carrier_choice"))


def competition_level(n: Column) -> Column:
    return first_match([(n >= 5, 3), (n >= 3, 2), (n >= 2, 1)], 0).cast("int")


def carrier_competition(raw: DataFrame, key: str = KEY, carrier: str = CARRIER0) -> DataFrame:
    """Distinct first carriers per session and a competition tier."""
    g = raw.groupBy(key).agg(F.count_distinct(F.col(carrier)).alias("carriers"))
    return g.select(key, "carriers", competition_level(F.col("carriers")).alias("competition_level"))


def price_sensitivity(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """Share of options at the session's minimum price and at its minimum leg-0 flight count."""
    w = session(key)
    df = raw.select(key, F.col(price).alias("_p"), leg0_flights().alias("_n0"))
    df = df.select(key, flag(F.col("_p") == F.min("_p").over(w)).alias("_at_p"),
                   flag(F.col("_n0") == F.min("_n0").over(w)).alias("_at_n"))
    g = df.groupBy(key).agg(F.avg("_at_p").alias("at_min_price_share"),
                            F.avg("_at_n").alias("at_min_segments_share"))
    s = F.col("at_min_price_share")
    return g.select(key, "at_min_price_share", "at_min_segments_share",
                    first_match([(s > 0.7, 2), (s > 0.3, 1)], 0).cast("int").alias("sensitivity_tier"))


def session_corr(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """Pearson correlation of price and leg-0 duration in each session; 0 when undefined."""
    d = leg0_seconds(missing_as_null=False)
    p = F.col(price)
    ok = p.isNotNull() & d.isNotNull() & (d >= 0)
    x, y = F.when(ok, p.cast("double")), F.when(ok, d.cast("double"))
    g = raw.groupBy(key).agg(F.count(x).alias("_n"), safe_corr(x, y).alias("_r"))
    return g.select(key, F.when(F.col("_n") <= 2, 0.0).otherwise(F.col("_r")).alias("price_duration_corr"))


def zscore_columns(x: Column, name: str, key: str = KEY, eps: float = 1e-6) -> list[Column]:
    w = session(key)
    mean, std = F.avg(x).over(w), F.stddev_samp(x).over(w)
    return [mean.alias(f"{name}_session_mean"), std.alias(f"{name}_session_std"),
            ((x - mean) / (std + eps)).alias(f"{name}_zscore")]


def session_zscore(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Within-session mean, sample std and z-score of price, leg-0 duration and seats."""
    return raw.select(
        *_keys(raw, key),
        *zscore_columns(F.col(PRICE), "price", key),
        *zscore_columns(leg0_seconds().cast("double"), "duration", key),
        *zscore_columns(F.col("legs0_segments0_seatsAvailable"), "seats", key),
    )


def choice_complexity(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """How hard the choice is: size, price and duration spread, overload and concentration."""
    p, d = F.col(price), leg0_seconds()
    g = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_options"),
        F.stddev_samp(p).alias("price_std"),
        F.max(p).alias("price_max"),
        F.min(p).alias("price_min"),
        F.stddev_samp(d).alias("duration_std"),
        F.avg(d).alias("duration_mean"),
    )
    n = F.col("n_options")
    return g.select(
        key, "n_options", "price_std", "price_max", "price_min", "duration_std", "duration_mean",
        first_match([(n >= 20, 3), (n >= 10, 2), (n >= 5, 1)], 0).cast("int").alias("choice_overload_score"),
        F.try_divide(F.lit(1.0), F.col("price_std") + 1).alias("choice_concentration"),
    )


def session_quartile(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """Quartile of the option's price within its session and its dense price rank."""
    p = F.col(price)
    q = F.percentile(p, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(session(key))
    code = first_match([(p <= q[0], 0), (p <= q[1], 1), (p <= q[2], 2)], 3)
    dense = F.dense_rank().over(Window.partitionBy(key).orderBy(p.asc_nulls_last()))
    return raw.select(*_keys(raw, key), F.when(p.isNotNull(), code).cast("int").alias("price_session_quartile"),
                      F.when(p.isNotNull(), dense).cast("int").alias("price_dense_rank"))


def competitiveness(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """Price and time competitiveness from session percent ranks and table-wide quartiles."""
    df = raw.select(*_keys(raw, key), pct_rank(F.col(price), key).alias("_p"),
                    pct_rank(leg0_seconds(missing_as_null=False), key).alias("_t"))
    edges = df.agg(qcut_edges(F.col("_p"), 4).alias("_edges"))
    df = df.crossJoin(F.broadcast(edges))
    pa = F.when(F.col("_p").isNotNull(), flag(F.col("_p") <= 0.25))
    ta = F.when(F.col("_t").isNotNull(), flag(F.col("_t") <= 0.3))
    return df.select(
        *_keys(raw, key),
        qcut_code(F.col("_p"), F.col("_edges")).alias("price_quartile"),
        pa.alias("price_competitive_advantage"),
        ta.alias("time_competitive_advantage"),
        (pa + ta).alias("overall_competitiveness"),
    )


# ------------------------------------------------------------------ generic session features

def rank_columns(x: Column, name: str, key: str = KEY) -> list[Column]:
    """Average rank, percent rank and hundredfold ratio to the session maximum + 1, each cut toward zero.

    Products come before the division, so quotients that are whole numbers stay exact.
    """
    w = session(key)
    ar = avg_rank(x, key)
    return [
        trunc_int(ar).alias(f"auto_rank_{name}"),
        F.floor(F.try_divide(100 * ar, F.count(x).over(w))).cast("int").alias(f"auto_pct_rank_{name}"),
        trunc_int(F.try_divide(100 * x.cast("double"), F.max(x).over(w) + 1)).alias(f"auto_vs_max_{name}"),
    ]


def group_agg_columns(x: Column, name: str, key: str = KEY) -> list[Column]:
    """Session mean, sample std, range and interquartile range of a column."""
    w = session(key)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).over(w)
    return [
        F.avg(x).over(w).alias(f"auto_group_mean_{name}"),
        F.stddev_samp(x).over(w).alias(f"auto_group_std_{name}"),
        (F.max(x).over(w) - F.min(x).over(w)).cast("double").alias(f"auto_group_range_{name}"),
        (q[1] - q[0]).alias(f"auto_group_q75_q25_{name}"),
    ]


def auto_rank(enc: DataFrame, cols: tuple[str, ...] = ("totalPrice_bin", "legs0_duration",
                                                        "legs0_segments0_seatsAvailable"),
              key: str = KEY) -> DataFrame:
    """Within-session rank features for the given numeric columns."""
    out = []
    for c in cols:
        out += rank_columns(as_col(c), c, key)
    return enc.select(*_keys(enc, key), *out)


def auto_group_agg(enc: DataFrame, cols: tuple[str, ...] = ("totalPrice_bin", "legs0_duration"),
                   key: str = KEY) -> DataFrame:
    """Within-session aggregate features for the given numeric columns."""
    out = []
    for c in cols:
        out += group_agg_columns(as_col(c), c, key)
    return enc.select(*_keys(enc, key), *out)


def price_deviation(raw: DataFrame, key: str = KEY, price: str = PRICE) -> DataFrame:
    """(price - session mean) / session sample std, without a guard: null where the std is null or 0."""
    w = session(key)
    p = F.col(price)
    return raw.select(*_keys(raw, key), F.try_divide(p - F.avg(p).over(w), F.stddev_samp(p).over(w))
                      .alias("price_deviation"))
