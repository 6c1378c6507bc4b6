"""Demand forecasts: tickets per destination city and day, four weeks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.operators.joins import broadcast_if_small
from transit_dw.session import materialize

FORECAST_DAYS = 28
WEEKS_BACK = 8


def _typical(demand: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` with ``usual``, the median demand of the city on the same weekday in the eight last weeks known.

    ``days`` has ``city``, ``state``, ``demand_date`` and ``ahead``, the days from the last known day. The median
    of many quiet days and a few busy ones is nearer to most days than their mean. Days without tickets count as 0.
    """
    # Days further than a week ahead look back to the same eight known days as the first of their weekday.
    first = F.date_sub("demand_date", F.floor((F.col("ahead") - 1) / 7).cast("int") * 7)
    past = days.select("*", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_BACK))).alias("week"), first.alias("first"))
    past = past.withColumn("past_date", F.date_sub("first", F.col("week") * 7))
    known = demand.select("city", "state", F.col("demand_date").alias("past_date"), "tickets")
    return (past.join(known, ["city", "state", "past_date"], "left").groupBy(*days.columns)
            .agg(F.median(F.coalesce("tickets", F.lit(0))).alias("usual")))


def forecast_city_demand(ticket: DataFrame, route: DataFrame, address: DataFrame, tourism_event: DataFrame) -> DataFrame:
    """Expected tickets per destination city for each of the last ``FORECAST_DAYS`` days that trips are planned for.

    Trips in those days, and their tickets, are not looked at. A day's forecast is what is usual on its weekday.
    On days with a tourism event in the city it is multiplied by how much such days differed from the usual. That
    factor is learnt on the last four weeks known, from the weeks before them, and used only if it would have
    brought the forecasts of those weeks closer to the tickets sold.
    """
    last = route.agg(F.to_date(F.max("starts_at")).alias("last")).first()[0]
    trip_day = F.to_date("starts_at")
    places = broadcast_if_small(address.select(F.col("address_id").alias("destination_id"), "city", "state"))
    trips = route.where(trip_day <= F.date_sub(F.lit(last), FORECAST_DAYS)).join(places, "destination_id").select(
        "route_id", "city", "state", trip_day.alias("demand_date"))
    # Tickets are counted per trip before they meet the trips.
    sold = ticket.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"))
    demand = materialize(trips.join(sold, "route_id").groupBy("city", "state", "demand_date").agg(F.sum("n").alias("tickets")))
    events = broadcast_if_small(materialize(tourism_event.select(
        "city", "state", F.expr("try_cast(event_date as date)").alias("demand_date"), F.lit(True).alias("event")).dropna().distinct()))

    def forecast(known: DataFrame, weeks_before: int) -> DataFrame:
        ahead = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))).alias("ahead")
        start = F.date_sub(F.lit(last), FORECAST_DAYS + 7 * weeks_before)
        days = known.select("city", "state").distinct().select("city", "state", ahead).withColumn(
            "demand_date", F.date_add(start, F.col("ahead")))
        return _typical(known, days).join(events, ["city", "state", "demand_date"], "left")

    tested = materialize(forecast(demand.where(F.col("demand_date") <= F.date_sub(F.lit(last), 2 * FORECAST_DAYS)), 4)
                         .where("event").join(demand, ["city", "state", "demand_date"], "left").select(
                             "usual", F.coalesce("tickets", F.lit(0)).alias("tickets")))
    factor = tested.agg((F.sum("tickets") / F.nullif(F.sum("usual"), F.lit(0.0))).alias("f")).first().f or 1.0
    better = tested.agg((F.sum(F.abs(F.col("usual") * factor - F.col("tickets"))) < F.sum(F.abs(F.col("usual") - F.col("tickets")))).alias("b")).first().b
    on_event_days = F.when(F.col("event"), F.lit(float(factor) if better else 1.0)).otherwise(F.lit(1.0))
    return forecast(demand, 0).select("city", "state", "demand_date", (F.col("usual") * on_event_days).alias("tickets"))


# Reference SQL (DuckDB): the tickets that were sold in the days of the forecast.
DEMAND_AND_PLAIN_FORECAST_SQL = """
WITH d AS (SELECT city, state, CAST(starts_at AS DATE) AS day, count(*) AS n FROM ticket JOIN route USING (route_id)
           JOIN address ON destination_id = address_id GROUP BY ALL),
l AS (SELECT CAST(max(starts_at) AS DATE) AS last FROM route),
g AS (SELECT DISTINCT city, state, last - 27 + CAST(i AS INT) AS day, last - 27 + CAST(i % 7 AS INT) AS first
      FROM d, l, range(28) r(i) WHERE d.day <= last - 28),
p AS (SELECT g.city, g.state, g.day, coalesce(sum(d.n), 0) / 8 AS plain FROM g LEFT JOIN d
      ON d.city = g.city AND d.state = g.state AND d.day < g.first AND d.day >= g.first - 56 AND (g.first - d.day) % 7 = 0 GROUP BY ALL)
SELECT p.city, p.state, p.day AS demand_date, plain, coalesce(d.n, 0) AS tickets
FROM p LEFT JOIN d ON d.city = p.city AND d.state = p.state AND d.day = p.day"""
