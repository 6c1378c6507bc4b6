from pyspark.sql import functions as F

from conftest import data_dir
from transit_dw import jobs
from transit_dw.sources.operational import Sources


def test_distinct_passengers_within_two_percent_and_exact_when_small(spark):
    ticket = Sources(spark, data_dir("sf0.01")).ticket.where(F.col("paid_at").isNotNull())
    exact = {(r.y, r.m): r.n for r in ticket.groupBy(F.year("paid_at").alias("y"), F.month("paid_at").alias("m"))
             .agg(F.count_distinct("passenger_id").alias("n")).collect()}
    est = {(r.year, r.month): r.passengers for r in jobs.approx_distinct_passengers_by_month(spark, data_dir("sf0.01")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 1000:
            assert est[k] == n, k
        else:
            assert abs(est[k] - n) <= 0.02 * n, k


def test_fare_quantiles_rank_error_within_one_percent(spark):
    s = Sources(spark, data_dir("sf0.01"))
    trips = (s.route.where(F.col("fare").isNotNull())
             .join(s.address.select(F.col("address_id").alias("destination_id"), "state"), "destination_id")
             .select("state", F.col("fare").cast("double").alias("fare")))
    fares = {}
    for r in trips.collect():
        fares.setdefault(r.state, []).append(r.fare)
    for row in jobs.approx_fare_quantiles_by_state(spark, data_dir("sf0.01")).collect():
        values = sorted(fares[row.state])
        n = len(values)
        assert row.trips == n
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            below = sum(v < got for v in values)
            at_or_below = sum(v <= got for v in values)
            target = p * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (row.state, p)


def test_top_destinations_bounds(spark):
    s = Sources(spark, data_dir("sf0.01"))
    rows = s.ticket.select("route_id").join(s.route.select("route_id", "destination_id"), "route_id")
    total = rows.count()
    exact = {r.destination_id: r["count"] for r in rows.groupBy("destination_id").count().collect()}
    est = {r.destination_id: r.est_tickets for r in jobs.approx_top_destinations(spark, data_dir("sf0.01")).collect()}
    for d, n in exact.items():
        if n > 0.011 * total:
            assert d in est
        if n < 0.009 * total:
            assert d not in est
    for d, e in est.items():
        assert abs(e - exact[d]) <= 0.001 * total
