"""The full per-option feature table, composed from the feature families.

Order of families: core, route, time, economic (row projections, including
the behavioral, operational, customer and temporal indicators), session
(windows over the session key, including the shares of options at the
session minimum and the supply/demand ratio), market (aggregates over the
segment scope joined back: carrier shares, cabin means, price quartiles,
duration bins, then the combination, completeness and second-order
interaction features that need them), auto (discovered session ranks and
aggregates).  Row families
are one ``select``; all session windows share one partitioning on the
session key, which the segment join already produced, so the session
families add no exchange of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.functions.expr import equal_width_code, first_match, flag, pct_rank, qcut_code, qcut_edges
from skyrank.operators import market_features as mf
from skyrank.operators import row_features as rf
from skyrank.operators import session_features as sf
from skyrank.sources import storage

KEY = "ranker_id"
PRICE_CODE = "totalPrice_bin"
DURATION = "legs0_duration"


def _add(df: DataFrame, cols: list[Column]) -> DataFrame:
    return df.select("*", *cols)


def add_core(enc: DataFrame) -> DataFrame:
    return _add(enc, rf.core_columns() + rf.passenger_columns() + rf.round_trip_columns())


def add_route(enc: DataFrame) -> DataFrame:
    return _add(enc, rf.route_columns())


def add_time(enc: DataFrame) -> DataFrame:
    return _add(enc, rf.time_columns() + rf.temporal_columns())


def add_economic(enc: DataFrame) -> DataFrame:
    return _add(enc, rf.economic_columns() + rf.interaction_columns() + rf.behavioral_columns()
                + rf.operational_columns() + rf.customer_columns())


def add_session(enc: DataFrame, key: str = KEY) -> DataFrame:
    """Session ranks and statistics of the price code and leg-0 duration (one window partitioning)."""
    from skyrank.functions.expr import avg_rank, trunc_int

    p, d = F.col(PRICE_CODE), F.col(DURATION)
    r = trunc_int(avg_rank(p, key))
    w = sf.session(key)
    cols = [
        r.alias("price_rank"),
        pct_rank(p, key).alias("price_pct_rank"),
        (r == 1).cast("int").alias("is_cheapest"),
        trunc_int(avg_rank(d, key)).alias("duration_rank"),
        ((p - F.median(p).over(w)) / (F.stddev_samp(p).over(w) + 1)).alias("price_from_median"),
        (F.col("n_segments_leg0") == F.min("n_segments_leg0").over(w)).cast("int").alias("is_min_segments")
        if "n_segments_leg0" in enc.columns else F.lit(None).cast("int").alias("is_min_segments"),
    ]
    renamed = [c for c in sf.price_stats_columns(PRICE_CODE, key)]
    df = enc.select("*", *cols, *renamed)
    carrier = "legs0_segments0_marketingCarrier_code"
    mode = F.mode(F.col(carrier), True).over(w)
    carriers = F.size(F.collect_set(F.col(carrier)).over(w))
    seats = F.col("legs0_segments0_seatsAvailable")
    supply = F.avg(seats).over(w) / (F.count(F.col("Id")).over(w) + 1)
    df = df.select("*", mode.alias("popular_carrier"),
                   (F.col(carrier) == mode).cast("int").alias("is_popular_carrier_choice"),
                   carriers.alias("session_carriers"),
                   first_match([(carriers >= 5, 3), (carriers >= 3, 2), (carriers >= 2, 1)], 0).cast("int")
                   .alias("competition_intensity"),
                   supply.alias("supply_demand_ratio"),
                   first_match([(supply < 0.5, 2), (supply < 1.5, 1)], 0).cast("int").alias("supply_demand_state"),
                   (F.col(PRICE_CODE) == F.min(PRICE_CODE).over(w)).cast("int").alias("_at_min_price"),
                   (F.col("total_segments") == F.min("total_segments").over(w)).cast("int").alias("_at_min_segments"))
    price_share, segment_share = F.avg("_at_min_price").over(w), F.avg("_at_min_segments").over(w)
    return df.select("*", price_share.alias("price_sensitive_ratio"),
                     first_match([(price_share > 0.7, 2), (price_share > 0.3, 1)], 0).cast("int")
                     .alias("price_sensitivity_segment"),
                     segment_share.alias("convenience_preference"),
                     first_match([(segment_share > 0.6, 2), (segment_share > 0.3, 1)], 0).cast("int")
                     .alias("convenience_segment"),
                     *comparison_columns(key)).drop("_at_min_price", "_at_min_segments")


def known(column: str) -> Column:
    """An encoded column with the code for missing values read as null."""
    return F.nullif(F.col(column), F.lit(-1))


def comparison_columns(key: str = KEY) -> list[Column]:
    """How an option compares with its session: z-scores, advantages, and whether price and duration go together."""
    w = sf.session(key)
    both = (F.col(PRICE_CODE) != -1) & (F.col(DURATION) != -1)
    x, y = (F.when(both, F.col(c).cast("double")) for c in (PRICE_CODE, DURATION))
    corr = F.try_divide(F.covar_pop(x, y).over(w), F.stddev_pop(x).over(w) * F.stddev_pop(y).over(w))
    cheap, fast = (flag(pct_rank(known(c), key) <= share) for c, share in ((PRICE_CODE, 0.25), (DURATION, 0.3)))
    scores = [c for column, name in ((PRICE_CODE, "price"), (DURATION, "duration"), ("legs0_segments0_seatsAvailable", "seats"))
              for c in sf.zscore_columns(known(column).cast("double"), name, key)]
    return [*scores, F.when(F.count(x).over(w) > 2, F.coalesce(corr, F.lit(0.0))).otherwise(0.0).alias("price_duration_corr"),
            cheap.alias("price_competitive_advantage"), fast.alias("time_competitive_advantage"),
            (cheap + fast).alias("overall_competitiveness")]


def add_popularity(enc: DataFrame) -> DataFrame:
    """Hub flags of the first flight's airports, route popularity, how frequent traveller and company are, and anomalies."""
    ends = enc.select(known(mf.DEP0).alias(mf.DEP0), known(mf.ARR0).alias(mf.ARR0))
    hubs, _ = storage.bounded_broadcast(mf.airport_centrality(ends).where("is_hub = 1").select("airport"))
    routes, _ = storage.bounded_broadcast(mf.popular_route(ends).where("is_popular_route = 1").select("route"))
    df = enc.withColumn("_route", F.concat_ws("_", mf.DEP0, mf.ARR0)).join(
        routes.select(F.col("route").alias("_route"), F.lit(1).alias("is_popular_route")), "_route", "left")
    for column, name in ((mf.DEP0, "is_hub_departure"), (mf.ARR0, "is_hub_arrival")):
        df = df.join(hubs.select(F.col("airport").alias(column), F.lit(1).alias(name)), column, "left")
    for column in ("profileId", "companyID"):
        counts = enc.groupBy(column).agg(F.count(F.lit(1)).alias(f"{column}_count"))
        edges = counts.agg(qcut_edges(F.col(f"{column}_count"), 4).alias("_edges"))  # one row
        n = F.col(f"{column}_count")
        tiers = counts.crossJoin(F.broadcast(edges)).select(column, n, F.floor(1000 / (n + 1)).cast("int").alias(f"{column}_rarity"),
                                                            qcut_code(n, F.col("_edges")).alias(f"{column}_tier"))
        df = df.join(storage.bounded_broadcast(tiers)[0], column, "left")
    price, time = known(PRICE_CODE), known(DURATION).cast("double")
    ends = F.array(F.lit(0.1), F.lit(0.9))
    stats = enc.agg(F.percentile(price, ends).alias("_p"), F.percentile(time, ends).alias("_t"), F.avg(time).alias("_mean"),
                    F.stddev_samp(time).alias("_std"))  # one row
    dear, cheap = price > F.col("_p")[1], price < F.col("_p")[0]
    df = df.crossJoin(F.broadcast(stats)).withColumns({
        "price_outlier": flag(dear | cheap), "duration_outlier": flag(F.abs(time - F.col("_mean")) > 2 * F.col("_std")),
        "price_duration_anomaly": flag(dear & (time < F.col("_t")[0]) | cheap & (time > F.col("_t")[1]))})
    return df.fillna(0, ["is_popular_route", "is_hub_departure", "is_hub_arrival"]).drop("_route", "_p", "_t", "_mean", "_std")


def add_market(enc: DataFrame, scope: tuple[str, ...] = ("segment_level", "group_category")) -> DataFrame:
    """Carrier market share and cabin price gap within the scope, joined back on (scope, value)."""
    scope = tuple(c for c in scope if c in enc.columns)
    carrier = "legs0_segments0_marketingCarrier_code"
    shares = mf.carrier_market_share(enc.where(F.col(carrier) != -1), carrier, scope).select(
        *scope, F.col("carrier").alias(carrier), "market_share", "market_position", "is_market_leader")
    # one row per (scope, carrier) and per (scope, cabin): broadcast after a measured size check, so
    # the hot carriers never meet in one shuffle partition of the option table
    shares, _ = storage.bounded_broadcast(shares)
    df = enc.join(shares, [*scope, carrier], "left")
    cabin = "legs0_segments0_cabinClass"
    means, _ = storage.bounded_broadcast(enc.groupBy(*scope, cabin).agg(F.avg(PRICE_CODE).alias("cabin_mean_price")))
    df = df.join(means, [*scope, cabin], "left")
    df = df.withColumn("price_gap_to_cabin", F.col(PRICE_CODE) - F.col("cabin_mean_price"))
    # price quartile edges and the duration range: one row per scope value, so the broadcast is bounded
    stats = enc.groupBy(*scope).agg(qcut_edges(F.col(PRICE_CODE), 4).alias("_price_edges"),
                                    F.min("total_duration").alias("_dmin"), F.max("total_duration").alias("_dmax"))
    df = df.join(F.broadcast(stats), list(scope)) if scope else df.crossJoin(F.broadcast(stats))
    df = df.select("*", qcut_code(F.col(PRICE_CODE), F.col("_price_edges")).alias("price_quartile"),
                   equal_width_code(F.col("total_duration"), F.col("_dmin"), F.col("_dmax"), 5).alias("duration_bin")) \
        .drop("_price_edges", "_dmin", "_dmax")
    return add_popularity(df.select("*", *(rf.combination_columns() + rf.meta_columns() + rf.deep_interaction_columns())))


def add_auto(enc: DataFrame, key: str = KEY) -> DataFrame:
    cols = []
    for c in (PRICE_CODE, DURATION, "legs0_segments0_seatsAvailable"):
        cols += sf.rank_columns(F.col(c), c, key)
    for c in (PRICE_CODE, DURATION):
        cols += sf.group_agg_columns(F.col(c), c, key)
    return _add(enc, cols)


FAMILIES: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("core", add_core), ("route", add_route), ("time", add_time), ("economic", add_economic),
    ("session", add_session), ("market", add_market), ("auto", add_auto),
]
# the steps that look at one row only
ROW_STEPS = ("core", "route", "time", "economic")


# families of one row's own columns, which can be had without the whole table
ROW_FAMILIES: dict[str, Callable[[], list[Column]]] = {
    "core": rf.core_columns, "route": rf.route_columns, "time": rf.time_columns, "economic": rf.economic_columns,
    "passenger": rf.passenger_columns, "interaction": rf.interaction_columns,
    "behavioral": lambda: [*rf.behavioral_columns(), F.col("is_popular_carrier_choice")],
    "operational": rf.operational_columns, "customer": rf.customer_columns, "temporal": rf.temporal_columns,
}


def chosen_families(enc: DataFrame, families: Sequence[str], key: str = KEY) -> DataFrame:
    """``Id``, the session key and the columns of the named families, in the order given.

    Families are those of single rows and the steps of the feature table, such as ``session``, ``market`` and ``auto``;
    the latter compare rows, so all of ``enc`` counts.  The behavioral family needs ``is_popular_carrier_choice`` in ``enc``.
    """
    steps = [name for name, _ in FAMILIES]
    unknown = set(families) - set(ROW_FAMILIES) - set(steps)
    if unknown:
        raise ValueError(f"unknown feature families {sorted(unknown)}; there are {sorted({*ROW_FAMILIES, *steps})}")
    compared = [steps.index(f) for f in families if f not in ROW_FAMILIES]
    out, added = enc, {}
    if compared:
        out = enc.drop("is_popular_carrier_choice")  # a column of the session family
        for name, step in FAMILIES[:max(compared) + 1]:
            before = set(out.columns)
            out = step(out)
            added[name] = [F.col(c) for c in out.columns if c not in before]
    return out.select("Id", key, *[c for f in families for c in (ROW_FAMILIES[f]() if f in ROW_FAMILIES else added[f])])


# columns of an option that the steps which compare options read
COMPARED = {"Id", KEY, "segment_level", "group_category", "profileId", "companyID", PRICE_CODE, DURATION, mf.DEP0, mf.ARR0, mf.CARRIER0,
            "legs0_segments0_seatsAvailable", "legs0_segments0_cabinClass", "n_segments_leg0", "total_segments", "total_duration",
            "is_direct_leg0", "legs0_departureAt_hour", "free_cancel", "booking_urgency", "business_traveler_score",
            "is_business_prime_time", "convenience_score"}


def feature_table(enc: DataFrame) -> DataFrame:
    """Encoded options (optionally with segment columns) plus every feature family.

    While options are compared, the columns that take no part travel as one:
    every window and join would otherwise write some 250 columns anew per row.
    """
    steps = dict(FAMILIES)
    out = enc
    for name in ROW_STEPS:
        out = steps.pop(name)(out)
    own = out.columns
    aside = [c for c in own if c not in COMPARED]
    out = out.select(*[c for c in own if c in COMPARED], F.struct(*aside).alias("_aside"))
    for step in steps.values():
        out = step(out)
    # joins put their keys in front; all other columns keep their order
    compared = [own.index(c) for c in out.columns if c in COMPARED]
    keys = [own[i] for k, i in enumerate(compared) if any(later < i for later in compared[k + 1:])]
    return out.select(*keys, *[F.col(f"_aside.{c}") if c in aside else F.col(c) for c in own if c not in keys],
                      *[c for c in out.columns if c not in COMPARED and c != "_aside"])


def feature_metadata(enc: DataFrame) -> DataFrame:
    """Which family added each output column, its Spark type and order of first appearance.

    Only schemas are inspected, except that the market step measures its
    small lookup tables to decide whether to broadcast them.
    """
    seen: dict[str, tuple[str, str, int]] = {}
    for f in enc.schema.fields:
        seen[f.name] = ("raw", f.dataType.simpleString(), len(seen) + 1)
    out = enc
    for family, step in FAMILIES:
        out = step(out)
        for f in out.schema.fields:
            if f.name not in seen:
                seen[f.name] = (family, f.dataType.simpleString(), len(seen) + 1)
    final = [f.name for f in out.schema.fields]
    rows = [(n, seen[n][0], seen[n][1], seen[n][2]) for n in final]
    return enc.sparkSession.createDataFrame(rows, "feature string, family string, dtype string, added_order int")
