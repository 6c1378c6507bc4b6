"""What trips add up to for a traveller: journeys of connecting trips, and the earliest way to each stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.plans.network import HUB_ADDRESS_ID
from transit_dw.session import materialize

#: The longest wait between two trips of one journey.
LONGEST_WAIT_MINUTES = 120
#: When a traveller leaves the central terminal.
DEPARTURE = dt.datetime(2025, 1, 1)


def passenger_journeys(ticket: DataFrame, route: DataFrame) -> DataFrame:
    """Each passenger's trips, joined into journeys where one goes on from where and when the last ended.

    A trip continues the journey of the passenger's trip just before it (by start, then ``route_id``) if it
    starts there within ``LONGEST_WAIT_MINUTES``. Counter sales put very many trips under one passenger, so
    trips are first joined into the journeys of one day. A day's first journey may go on from an earlier day and
    its last one into a later day; only these are sorted over all days of a passenger.
    """
    # Gathered by route, tickets lose their copies and meet their trips in one shuffle.
    bought = ticket.select("passenger_id", "route_id").dropna().repartition("route_id").distinct()
    trips = (bought.join(route.select("route_id", "starts_at", "ends_at", "origin_id", "destination_id").where("starts_at is not null"), "route_id")
             .withColumn("day", F.to_date("starts_at")))
    in_day = Window.partitionBy("passenger_id", "day").orderBy("starts_at", "route_id")

    def begins(order) -> Column:
        """Whether a row doesn't go on from the end of the row before it."""
        wait = X.micros("starts_at") - X.micros(F.lag("ends_at").over(order))
        continues = (F.col("origin_id") == F.lag("destination_id").over(order)) & wait.between(0, LONGEST_WAIT_MINUTES * 60_000_000)
        return ~F.coalesce(continues, F.lit(False))

    def joined(rows: DataFrame, group: list[str], trips_of_row: Column) -> DataFrame:
        """One row for each journey of a group; ``begun`` holds the route of the trip that began it."""
        first, last = F.struct("starts_at", "route_id", "origin_id"), F.struct("starts_at", "route_id", "destination_id", "ends_at")
        return (rows.groupBy(*group, "begun").agg(F.sum(trips_of_row).alias("trips"), F.min(first).alias("first"), F.max(last).alias("last"))
                .select(*group, "begun", "trips", "first.starts_at", "first.route_id", "first.origin_id", "last.destination_id", "last.ends_at"))

    # What a day begins with has no ``begun`` yet: whether it goes on from an earlier day is seen below.
    first_trip = F.row_number().over(in_day) == 1
    begun = trips.withColumn("begun", F.when(begins(in_day) & ~first_trip, F.col("route_id")))
    begun = begun.withColumn("begun", F.last("begun", ignorenulls=True).over(in_day))
    of_day = joined(begun, ["passenger_id", "day"], F.lit(1))
    # Journeys within a day stay with that day, the others of a passenger come together.
    outer = (F.lead("route_id").over(in_day).isNull()
             | (F.col("route_id") == F.first("route_id").over(in_day)))
    days = Window.partitionBy("passenger_id", "inner_day").orderBy("starts_at", "route_id", "begun")
    parts = of_day.withColumn("inner_day", F.when(~outer, F.col("day"))).drop("day")
    linked = parts.withColumn("begun", F.coalesce("begun", F.when(begins(days), F.col("route_id"))))
    linked = linked.withColumn("begun", F.last("begun", ignorenulls=True).over(days))
    return joined(linked, ["passenger_id", "inner_day"], F.col("trips")).select(
        "passenger_id", F.col("begun").alias("first_route_id"), "trips", "origin_id", "destination_id", "starts_at", "ends_at")


def earliest_arrivals(route: DataFrame, address: DataFrame, start: int = HUB_ADDRESS_ID, at: dt.datetime = DEPARTURE) -> DataFrame:
    """When a traveller who is at ``start`` at ``at`` can first reach each address, and by which trip.

    Trips between unknown addresses, and those that end no later than they start, can't be taken. Each round
    follows the trips that became reachable in the last one: those leaving an address after its new arrival
    and before its old one. So every trip is followed once, and rounds end when no arrival gets earlier.
    """
    ids = address.select("address_id").distinct()
    trips = materialize(route.where((F.col("ends_at") > F.col("starts_at")) & (F.col("starts_at") >= F.lit(at).cast("timestamp_ntz")))
                        .join(ids.withColumnRenamed("address_id", "origin_id"), "origin_id", "left_semi")
                        .join(ids.withColumnRenamed("address_id", "destination_id"), "destination_id", "left_semi")
                        .select("route_id", "origin_id", "destination_id", "starts_at", "ends_at"))
    never = F.lit(None).cast("timestamp_ntz")
    reached = materialize(ids.where(F.col("address_id") == start).select(
        "address_id", F.lit(at).cast("timestamp_ntz").alias("arrives_at"), never.alias("was")))
    news = reached
    while not news.isEmpty():
        taken = (trips.join(news.withColumnRenamed("address_id", "origin_id"), "origin_id")
                 .where("starts_at >= arrives_at and (was is null or starts_at < was)")
                 .groupBy(F.col("destination_id").alias("address_id")).agg(F.min("ends_at").alias("found")))
        # ``was`` is the arrival before this round, and equal to the new one where nothing changed.
        reached = materialize(reached.select("address_id", "arrives_at").join(taken, "address_id", "full").select(
            "address_id", F.least("arrives_at", "found").alias("arrives_at"), F.col("arrives_at").alias("was")))
        news = reached.where("was is null or arrives_at < was")
    arrivals = reached.select("address_id", "arrives_at")
    left = arrivals.select(F.col("address_id").alias("origin_id"), F.col("arrives_at").alias("there_at"))
    by = (trips.join(left, "origin_id").where("starts_at >= there_at")
          .groupBy(F.col("destination_id").alias("address_id"), F.col("ends_at").alias("arrives_at")).agg(F.min("route_id").alias("route_id")))
    return arrivals.join(by, ["address_id", "arrives_at"], "left").select(
        "address_id", "arrives_at", F.when(F.col("address_id") != start, F.col("route_id")).alias("route_id"))


# Reference SQL (DuckDB) over the source tables.
PASSENGER_JOURNEYS_SQL = """
WITH t AS (SELECT DISTINCT passenger_id, route_id FROM ticket),
r AS (SELECT t.passenger_id, r.*, lag(destination_id) OVER w AS place, lag(ends_at) OVER w AS ended
      FROM t JOIN route r USING (route_id) WINDOW w AS (PARTITION BY passenger_id ORDER BY starts_at, route_id)),
j AS (SELECT *, sum(CASE WHEN place = origin_id AND starts_at BETWEEN ended AND ended + INTERVAL 120 MINUTE THEN 0 ELSE 1 END)
      OVER (PARTITION BY passenger_id ORDER BY starts_at, route_id ROWS UNBOUNDED PRECEDING) AS n FROM r)
SELECT passenger_id, arg_min(route_id, (starts_at, route_id)) AS first_route_id, count(*) AS trips,
       arg_min(origin_id, (starts_at, route_id)) AS origin_id, arg_max(destination_id, (starts_at, route_id)) AS destination_id,
       min(starts_at) AS starts_at, arg_max(ends_at, (starts_at, route_id)) AS ends_at
FROM j GROUP BY passenger_id, n"""
