"""What a traveller booked before, and how far an option flies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.operators.ranking import distinct_options
from skyrank.sources.storage import bounded_broadcast

KEY = "ranker_id"
ID = "Id"
CARRIER0 = "legs0_segments0_marketingCarrier_code"
DAY = 86_400_000_000
EARTH_RADIUS_KM = 6371.0


def booking_history(raw: DataFrame) -> DataFrame:
    """Per session, the same traveller's earlier sessions, choices, mean price paid and usual carrier.

    Only sessions with a strictly earlier search time count, so neither the
    session's own choice nor simultaneous or later ones leak into it.  A
    session without a traveller or a search time has no history.

    The usual carrier needs no list of past carriers: every choice carries how
    often its carrier had been chosen by then.  These counts only grow, so the
    largest one so far belongs to the most frequent carrier.
    """
    chosen = F.col("selected") == 1
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("requestDate").cast("timestamp_ntz"))
    options = distinct_options(raw.select(ID, KEY, "profileId", "requestDate", "totalPrice", "selected", CARRIER0))
    sessions = options.groupBy(KEY).agg(
        F.min_by(F.struct("profileId", time.alias("time")), ID).alias("s"), F.count_if(chosen).alias("choices"),
        F.sum(F.when(chosen, F.col("totalPrice"))).alias("paid"), F.count(F.when(chosen, F.col("totalPrice"))).alias("prices"),
        F.collect_list(F.when(chosen, F.col(CARRIER0))).alias("carriers"))
    # a session without traveller or time stands alone, so such sessions never gather in one window
    alone = F.when(F.col("s.profileId").isNull() | F.col("s.time").isNull(), F.col(KEY))
    sessions = sessions.select(KEY, "s.profileId", F.coalesce("s.time", F.lit(0)).alias("time"), alone.alias("alone"),
                               "choices", "paid", "prices", "carriers")

    traveller = Window.partitionBy("profileId", "alone")
    so_far = Window.partitionBy("profileId", "alone", "carrier").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    lead = (sessions.select(KEY, "profileId", "alone", "time", F.explode("carriers").alias("carrier"))
            .withColumn("times", F.count(F.lit(1)).over(so_far))
            .groupBy(KEY).agg(F.min(F.struct((-F.col("times")).alias("order"), "carrier")).alias("lead")))
    before = traveller.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("choices") > 0, F.col("time"))).over(before)
    return sessions.join(lead, KEY, "left").select(
        KEY, "profileId", F.count(F.lit(1)).over(before).alias("past_sessions"),
        F.coalesce(F.sum("choices").over(before), F.lit(0)).alias("past_choices"),
        F.try_divide(F.sum("paid").over(before), F.sum("prices").over(before)).alias("mean_price"),
        F.min("lead").over(before)["carrier"].alias("usual_carrier"),
        F.floor((F.col("time") - last) / DAY).cast("int").alias("days_since_choice"))


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two ``(latitude, longitude)`` structs on a sphere; null if either is unknown."""
    lat = [F.radians(p["latitude"]) for p in (a, b)]
    apart = F.radians(b["longitude"] - a["longitude"])
    half = F.pow(F.sin((lat[1] - lat[0]) / 2), 2) + F.cos(lat[0]) * F.cos(lat[1]) * F.pow(F.sin(apart / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def flight_detour(raw: DataFrame, airports: DataFrame, leg: int = 0, slots: int = 4) -> DataFrame:
    """Kilometres flown on a leg, the direct distance of its end points, and their ratio.

    A flight counts if either of its airports is given.  Kilometres are null if
    an airport they need is missing or unknown, the ratio also if the leg ends
    where it starts.
    """
    ends = [f"legs{leg}_segments{k}_{end}_airport_iata" for k in range(slots) for end in ("departureFrom", "arrivalTo")]
    known, _ = bounded_broadcast(airports.where(F.col("iata").isNotNull()).dropDuplicates(["iata"])
                                 .select("iata", F.struct("latitude", "longitude").alias("place")))
    df = raw.select(ID, KEY, *ends)
    for i, end in enumerate(ends):
        df = df.join(known.select(F.col("iata").alias(end), F.col("place").alias(f"p{i}")), end, "left")
    flights = F.filter(F.array(*[
        F.struct(F.col(ends[i]).alias("start"), F.col(ends[i + 1]).alias("end"), F.col(f"p{i}").alias("from"), F.col(f"p{i + 1}").alias("to"))
        for i in range(0, len(ends), 2)]), lambda f: f["start"].isNotNull() | f["end"].isNotNull())
    df = df.select(ID, KEY, flights.alias("f")).withColumn("n", F.size("f"))
    first, last = F.get("f", F.lit(0)), F.get("f", F.col("n") - 1)
    flown = F.aggregate("f", F.lit(0.0), lambda km, f: km + great_circle_km(f["from"], f["to"]))
    df = df.select(ID, KEY, F.col("n").alias("flights"), F.when(F.col("n") > 0, flown).alias("flown_km"),
                   great_circle_km(first["from"], last["to"]).alias("direct_km"), (first["start"] == last["end"]).alias("_round"))
    return df.withColumn("detour", F.when(~F.col("_round"), F.try_divide("flown_km", "direct_km"))).drop("_round")
