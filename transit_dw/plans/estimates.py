"""Approximate reports: distinct passengers, fare quantiles and busiest destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.operators.joins import broadcast_if_small
from transit_dw.operators.sketches import distinct_counts, heavy_hitters, quantiles

FARE_PROBABILITIES = (0.25, 0.5, 0.75, 0.95)


def approx_distinct_passengers_by_month(ticket: DataFrame) -> DataFrame:
    """Estimated distinct paying passengers per payment month (exact for small months)."""
    paid = (ticket.where(F.col("paid_at").isNotNull())
            .select(F.year("paid_at").alias("year"), F.month("paid_at").alias("month"), "passenger_id"))
    est = distinct_counts(paid, ["year", "month"], "passenger_id")
    return est.select("year", "month", F.col("estimate").alias("passengers"))


def approx_fare_quantiles_by_state(route: DataFrame, address: DataFrame) -> DataFrame:
    """Trips and fare quartiles plus 95th percentile per destination state."""
    dest = broadcast_if_small(address.select(F.col("address_id").alias("destination_id"), "state"))
    trips = route.where(F.col("fare").isNotNull()).select("destination_id", "fare").join(dest, "destination_id")
    q = quantiles(trips, ["state"], "fare", FARE_PROBABILITIES)
    return q.select("state", F.col("n").cast("long").alias("trips"), F.col("q0").alias("p25"),
                    F.col("q1").alias("p50"), F.col("q2").alias("p75"), F.col("q3").alias("p95"))


def approx_top_destinations(ticket: DataFrame, route: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Destinations receiving more than ``min_share`` of tickets, with estimated ticket counts."""
    rows = ticket.select("route_id").join(route.select("route_id", "destination_id"), "route_id")
    hh = heavy_hitters(rows, "destination_id", min_share)
    return hh.select(F.col("destination_id").cast("long"), F.col("estimate").alias("est_tickets"))
