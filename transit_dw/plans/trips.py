"""Time joins over trips: trips that overlap, and the first trip after a moment.

Neither compares all trips of a driver, vehicle or address with each other. Time is cut into slots, so
that the busiest of them is spread over as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X

#: Trips of up to 12 hours are compared within slots of 12 hours, longer ones in slots 8, 64, ... times as long.
SLOT_MICROS = 12 * 3_600_000_000
SLOT_FACTOR = 8
SLOT_KINDS = 9  # the longest slots hold ten thousand years


def _slot(at: Column, length: Column) -> Column:
    """The number of the slot that holds a moment; rounds down before 1970 too."""
    return F.floor((at - F.pmod(at, length)) / length)


def overlapping_trips(route: DataFrame) -> DataFrame:
    """Pairs of trips that put one driver or one vehicle on two routes at the same time.

    Trips overlap if each starts before the other ends; a trip that takes no time overlaps nothing.
    ``route_id`` is the lower one of a pair, and ``overlap_minutes`` the time both are under way.

    A trip is listed in the slots that it touches, at most two of its own kind. It looks for partners in
    the slots of its own kind and of all longer kinds in use, and a pair is reported by the slot in which
    the later trip starts, hence once.
    """
    trips = (route.select("route_id", X.micros("starts_at").alias("start"), X.micros("ends_at").alias("stop"),
                          F.explode(F.create_map(F.lit("driver"), "driver_id", F.lit("vehicle"), "vehicle_id"))
                          .alias("resource", "resource_id"))
             .where("stop > start"))
    kind = F.lit(SLOT_KINDS - 1)
    for k in reversed(range(SLOT_KINDS - 1)):
        kind = F.when(F.col("stop") - F.col("start") <= SLOT_MICROS * SLOT_FACTOR**k, F.lit(k)).otherwise(kind)
    trips = trips.withColumn("kind", kind)
    in_use = sorted(r.kind for r in trips.select("kind").distinct().collect())  # at most one row per kind
    length = F.lit(SLOT_MICROS) * F.pow(F.lit(SLOT_FACTOR), F.col("slot_kind")).cast("long")

    def in_slots(rows: DataFrame) -> DataFrame:
        touched = F.sequence(_slot(F.col("start"), length), _slot(F.col("stop") - 1, length))
        return rows.withColumn("slot", F.explode(touched))

    listed = in_slots(trips.withColumn("slot_kind", F.col("kind"))).drop("kind")
    kinds = F.filter(F.array(*map(F.lit, in_use)), lambda k: k >= F.col("kind"))
    looking = in_slots(trips.withColumn("slot_kind", F.explode(kinds))).select(
        "resource", "resource_id", "slot_kind", "slot", F.col("route_id").alias("other"), F.col("start").alias("other_start"),
        F.col("stop").alias("other_stop"), "kind")
    later, sooner = F.greatest("start", "other_start"), F.least("stop", "other_stop")
    pairs = (listed.join(looking, ["resource", "resource_id", "slot_kind", "slot"])
             .where((later < sooner) & (F.col("slot") == _slot(later, length)))
             # Trips of one kind find each other twice.
             .where((F.col("route_id") < F.col("other")) | (F.col("kind") < F.col("slot_kind")) & (F.col("route_id") != F.col("other"))))
    return pairs.select("resource", "resource_id", F.least("route_id", "other").alias("route_id"),
                        F.greatest("route_id", "other").alias("other_route_id"),
                        ((sooner - later) / 60_000_000).alias("overlap_minutes"))


def suggestion_first_trips(route_suggestion: DataFrame, route: DataFrame) -> DataFrame:
    """Each suggestion with the first trip from or to its address that starts no earlier than it was made.

    Suggestions and trips are sorted together by address and time, a day of an address at a time, and the
    next trip is carried back to the suggestions before it. Where the day has no later trip, the address's
    first trip of a later day counts; that step sees one row per address and day. Of trips starting at once
    the lowest ``route_id`` is taken. Without such a trip, a time or a known direction both are null.
    """
    direction = F.lower(X.unicode_strip("direction"))
    suggestions = route_suggestion.select(
        "direction", "suggested_at", "passenger_id", "address_id",
        F.when(direction == "origem", F.lit("from")).when(direction == "destino", F.lit("to")).alias("end"))
    answerable = F.col("end").isNotNull() & F.col("suggested_at").isNotNull() & F.col("address_id").isNotNull()
    asked = suggestions.where(answerable).withColumn("at", F.col("suggested_at"))
    trips = (route.where("starts_at is not null")
             .select(F.struct(F.col("starts_at"), F.col("route_id")).alias("trip"), F.col("starts_at").alias("at"),
                     F.explode(F.create_map(F.lit("from"), "origin_id", F.lit("to"), "destination_id")).alias("end", "address_id")))
    both = asked.unionByName(trips, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    place_day = ["end", "address_id", "day"]
    # Backwards in time; at one moment trips come first, the lowest route last.
    back = (Window.partitionBy(*place_day).orderBy(F.desc("at"), F.col("trip").desc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = both.withColumn("next", F.last("trip", ignorenulls=True).over(back)).where("trip is null")
    days = both.groupBy(*place_day).agg(F.min("trip").alias("first"))
    later = (Window.partitionBy("end", "address_id").orderBy(F.desc("day"))
             .rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*place_day, F.last("first", ignorenulls=True).over(later).alias("later"))
    found = same_day.join(days, place_day, "left").withColumn("trip", F.coalesce("next", "later"))
    columns = ["direction", "suggested_at", "passenger_id", "address_id"]
    unanswered = suggestions.where(~answerable).select(
        *columns, F.lit(None).cast("long").alias("route_id"), F.lit(None).cast("timestamp_ntz").alias("starts_at"))
    return found.select(*columns, "trip.route_id", "trip.starts_at").unionByName(unanswered)


# Reference SQL (DuckDB) over the source tables.
OVERLAPPING_TRIPS_SQL = """
WITH r AS (
  SELECT 'driver' AS resource, driver_id AS resource_id, route_id, starts_at, ends_at FROM route WHERE ends_at > starts_at
  UNION ALL SELECT 'vehicle', vehicle_id, route_id, starts_at, ends_at FROM route WHERE ends_at > starts_at)
SELECT a.resource, a.resource_id, a.route_id, b.route_id AS other_route_id,
       epoch_us(least(a.ends_at, b.ends_at) - greatest(a.starts_at, b.starts_at)) / 60000000 AS overlap_minutes
FROM r a JOIN r b ON a.resource = b.resource AND a.resource_id = b.resource_id AND a.route_id < b.route_id
 AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at"""
SUGGESTION_FIRST_TRIPS_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS n, lower(trim(direction)) AS d FROM route_suggestion),
m AS (
  SELECT s.n, r.route_id, r.starts_at, row_number() OVER (PARTITION BY s.n ORDER BY r.starts_at, r.route_id) AS place
  FROM s JOIN route r ON r.starts_at >= s.suggested_at
   AND s.address_id = CASE s.d WHEN 'origem' THEN r.origin_id WHEN 'destino' THEN r.destination_id END)
SELECT s.direction, s.suggested_at, s.passenger_id, s.address_id, m.route_id, m.starts_at
FROM s LEFT JOIN m ON s.n = m.n AND m.place = 1"""
