"""Market-level features: statistics over the whole table (or a scope).

These group by attributes that are heavily skewed -- one company holds a
tenth of all rows, one airport pair an eighth of all sessions.  They are
therefore never computed as windows partitioned by the attribute (a window
puts a whole group in one task).  Instead each statistic is a ``groupBy``
aggregate, which combines map-side before the shuffle, and the small result
is joined back.  The join side is an aggregate per attribute value; Spark's
adaptive execution broadcasts it when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join
whose skewed partitions it splits.  One-row statistics (quantile edges,
totals) are cross-joined as broadcasts: one row is a proven size bound.

``scope`` names columns (for example the segment partition columns) that
make a statistic local to each slice instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.functions.expr import first_match, flag, parse_duration, qcut_code, qcut_edges

KEY = "ranker_id"
ID = "Id"
PRICE = "totalPrice"
CARRIER0 = "legs0_segments0_marketingCarrier_code"
DEP0 = "legs0_segments0_departureFrom_airport_iata"
ARR0 = "legs0_segments0_arrivalTo_airport_iata"


def _keys(df: DataFrame) -> list[str]:
    return [c for c in (ID, KEY) if c in df.columns]


def route_of(dep: str = DEP0, arr: str = ARR0) -> Column:
    """First-flight route ``DEP_ARR``; null when either end is missing."""
    d, a = F.col(dep), F.col(arr)
    return F.when(d.isNotNull() & a.isNotNull(), F.concat_ws("_", d, a))


def _scope_window(scope: Sequence[str]) -> Window:
    return Window.partitionBy(*scope)


def carrier_market_share(raw: DataFrame, carrier: str = CARRIER0, scope: Sequence[str] = ()) -> DataFrame:
    """Rows and share per carrier, market position tier and leader flag."""
    c = F.col(carrier)
    g = raw.where(c.isNotNull()).groupBy(*scope, c.alias("carrier")).agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(_scope_window(scope))
    g = g.withColumn("market_share", share)
    s = F.col("market_share")
    return g.select(*scope, "carrier", "rows", "market_share",
                    first_match([(s > 0.3, 3), (s > 0.15, 2), (s > 0.05, 1)], 0).cast("int").alias("market_position"),
                    flag(s > 0.2).alias("is_market_leader"))


def market_hhi(raw: DataFrame, carrier: str = CARRIER0, scope: Sequence[str] = ()) -> DataFrame:
    """Herfindahl index of carrier concentration (sum of squared shares)."""
    shares = carrier_market_share(raw, carrier, scope)
    return shares.groupBy(*scope).agg(F.sum(F.col("market_share") * F.col("market_share")).alias("hhi"),
                                      F.count(F.lit(1)).alias("carriers"))


def carrier_network(raw: DataFrame, carrier: str = CARRIER0, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct first-flight routes per carrier and the quartile tier of that count."""
    c = F.col(carrier)
    g = raw.where(c.isNotNull()).groupBy(*scope, c.alias("carrier")).agg(
        F.count_distinct(route_of()).alias("routes"))
    edges = g.groupBy(*scope).agg(qcut_edges(F.col("routes"), 4).alias("_edges"))
    joined = g.join(F.broadcast(edges), list(scope)) if scope else g.crossJoin(F.broadcast(edges))
    return joined.select(*scope, "carrier", "routes", qcut_code(F.col("routes"), F.col("_edges")).alias("network_tier"))


def cabin_price_gap(raw: DataFrame, cabin: str = "legs0_segments0_cabinClass", price: str = PRICE,
                    scope: Sequence[str] = ()) -> DataFrame:
    """Mean price per cabin class and each option's gap to it."""
    means = raw.where(F.col(cabin).isNotNull()).groupBy(*scope, F.col(cabin).alias("_cabin")).agg(
        F.avg(price).alias("cabin_mean_price"))
    df = raw.select(*_keys(raw), *scope, F.col(cabin).alias("_cabin"), F.col(price).alias("_price"))
    out = df.join(means, [*scope, "_cabin"], "left")
    return out.select(*_keys(raw), *[c for c in scope if c not in _keys(raw)],
                      F.when(F.col("_price").isNotNull(), F.col("cabin_mean_price")).alias("cabin_mean_price"),
                      (F.col("_price") - F.col("cabin_mean_price")).alias("price_gap_to_cabin"))


def airport_centrality(raw: DataFrame, dep: str = DEP0, arr: str = ARR0) -> DataFrame:
    """Departures and arrivals per airport over first flights, activity, and a top-decile hub flag."""
    ends = raw.select(F.explode(F.array(
        F.struct(F.col(dep).alias("airport"), F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col(arr).alias("airport"), F.lit(0).alias("d"), F.lit(1).alias("a")),
    )).alias("e")).select("e.*").where(F.col("airport").isNotNull())
    g = ends.groupBy("airport").agg(F.sum("d").cast("bigint").alias("departures"),
                                    F.sum("a").cast("bigint").alias("arrivals"))
    g = g.withColumn("centrality", (F.col("departures") + F.col("arrivals")) / 2.0)
    p90 = g.agg(F.percentile("centrality", 0.9).alias("_p90"))
    return g.crossJoin(F.broadcast(p90)).select(
        "airport", "departures", "arrivals", "centrality", flag(F.col("centrality") > F.col("_p90")).alias("is_hub"))


def popular_route(raw: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Rows per first-flight route and a flag for routes above the 80th percentile of route counts."""
    g = raw.select(route_of().alias("route")).where(F.col("route").isNotNull()) \
        .groupBy("route").agg(F.count(F.lit(1)).alias("rows"))
    cut = g.agg(F.percentile("rows", quantile).alias("_cut"))
    return g.crossJoin(F.broadcast(cut)).select("route", "rows", flag(F.col("rows") > F.col("_cut"))
                                                .alias("is_popular_route"))


def top_codes(values: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent codes of a one-column frame (``code``), ties by code."""
    return values.where(F.col("code").isNotNull()).groupBy("code").count() \
        .orderBy(F.desc("count"), F.asc("code")).limit(k).select("code")


def major_carrier(raw: DataFrame, carrier: str = CARRIER0, dep: str = DEP0, arr: str = ARR0,
                  top_carriers: int = 5, top_airports: int = 20) -> DataFrame:
    """Flags for options on a top-5 carrier and on a route touching a top-20 airport."""
    carriers = top_codes(raw.select(F.col(carrier).alias("code")), top_carriers)
    ends = raw.select(F.col(dep).alias("code")).unionAll(raw.select(F.col(arr).alias("code")))
    hubs = top_codes(ends, top_airports)
    # both lists hold at most k rows, so broadcasting them is bounded
    df = raw.select(*_keys(raw), F.col(carrier).alias("_c"), F.col(dep).alias("_d"), F.col(arr).alias("_a"))
    df = df.join(F.broadcast(carriers.withColumn("_mc", F.lit(1))), df["_c"] == F.col("code"), "left").drop("code")
    h1 = hubs.select(F.col("code").alias("_h1"), F.lit(1).alias("_md"))
    h2 = hubs.select(F.col("code").alias("_h2"), F.lit(1).alias("_ma"))
    df = df.join(F.broadcast(h1), df["_d"] == F.col("_h1"), "left").join(F.broadcast(h2), df["_a"] == F.col("_h2"), "left")
    return df.select(*_keys(raw), F.coalesce(F.col("_mc"), F.lit(0)).alias("is_major_carrier"),
                     F.greatest(F.coalesce(F.col("_md"), F.lit(0)), F.coalesce(F.col("_ma"), F.lit(0)))
                     .alias("is_major_airport_route"))


def frequency_tier(raw: DataFrame, cols: Sequence[str] = ("profileId", "companyID", "searchRoute")) -> DataFrame:
    """Count, rarity and count-quartile tier encodings of high-cardinality columns."""
    from skyrank.sources.storage import bounded_broadcast

    df = raw.select(*_keys(raw), *cols)
    for c in cols:
        counts = raw.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"{c}_count"))
        # few companies or routes: broadcast, so the hot company's rows are not shuffled to one task;
        # a per-traveller table beyond the bound joins by shuffle on a key without hot values
        counts, _ = bounded_broadcast(counts)
        df = df.join(counts, c, "left")
    edges = df.agg(*[qcut_edges(F.col(f"{c}_count"), 4).alias(f"_e_{c}") for c in cols])
    df = df.crossJoin(F.broadcast(edges))
    out = []
    for c in cols:
        n = F.col(f"{c}_count")
        out += [n.alias(f"{c}_count"),
                F.floor(F.try_divide(F.lit(1000.0), n + 1)).cast("int").alias(f"{c}_rarity"),
                qcut_code(n, F.col(f"_e_{c}")).alias(f"{c}_tier")]
    return df.select(*_keys(raw), *out)


def fit_target_encoding(train: DataFrame, column: str, target: str = "selected", k: float = 100.0
                        ) -> tuple[DataFrame, DataFrame]:
    """Smoothed choice rate per value: (n*mean + k*prior)/(n + k), plus the prior on every row."""
    prior = train.agg(F.avg(F.col(target).cast("double")).alias("prior"))
    per_value = train.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col(target).cast("double")).alias("_m"))
    enc = per_value.crossJoin(F.broadcast(prior)).select(
        "_value", ((F.col("_n") * F.col("_m") + k * F.col("prior")) / (F.col("_n") + k)).alias("enc"))
    return enc, prior


def target_encoding(train: DataFrame, test: DataFrame, column: str = CARRIER0, target: str = "selected",
                    k: float = 100.0) -> DataFrame:
    """Apply a choice-rate encoding learned on training options to test options; unseen -> prior."""
    enc, prior = fit_target_encoding(train, column, target, k)
    df = test.select(*_keys(test), F.col(column).alias("_value"))
    out = df.join(enc, "_value", "left").crossJoin(F.broadcast(prior))
    return out.select(*_keys(test), F.coalesce(F.col("enc"), F.col("prior")).alias("enc"))


def anomaly_flags(raw: DataFrame, price: str = PRICE) -> DataFrame:
    """Price and duration outlier flags and a joint price-duration anomaly per option."""
    d = parse_duration(F.col("legs0_duration"))
    df = raw.select(*_keys(raw), F.col(price).cast("double").alias("_p"),
                    F.when(d != -1, d).cast("double").alias("_d"))
    fr = F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))
    stats = df.agg(F.percentile("_p", fr).alias("_pq"), F.percentile("_d", F.array(F.lit(0.1), F.lit(0.9)))
                   .alias("_dq"), F.avg("_d").alias("_dm"), F.stddev_samp("_d").alias("_ds"))
    df = df.crossJoin(F.broadcast(stats))
    p, dd = F.col("_p"), F.col("_d")
    p10, med, p90 = F.col("_pq")[0], F.col("_pq")[1], F.col("_pq")[2]
    d10, d90 = F.col("_dq")[0], F.col("_dq")[1]
    score = F.least(F.greatest(F.try_divide(p - med, p90 - p10), F.lit(0.0)), F.lit(5.0))
    return df.select(
        *_keys(raw),
        flag((p > p90) | (p < p10)).alias("price_outlier"),
        score.alias("price_outlier_score"),
        flag(F.abs(dd - F.col("_dm")) > 2 * F.col("_ds")).alias("duration_outlier"),
        flag(((p > p90) & (dd < d10)) | ((p < p10) & (dd > d90))).alias("price_duration_anomaly"),
    )
