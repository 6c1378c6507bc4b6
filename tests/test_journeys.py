"""Journeys and earliest arrivals on hand-worked rows, and against a plain search."""

import datetime as dt
import heapq

import pytest

from conftest import data_dir
from tiny import tiny_sources
from transit_dw import jobs
from transit_dw.plans import journeys as JO
from transit_dw.sources.operational import Sources

DAY = dt.datetime(2025, 1, 1)


def trip(route_id, origin, destination, start, stop):
    """A route row that starts and ends so many hours after midnight."""
    return route_id, DAY + dt.timedelta(hours=start), DAY + dt.timedelta(hours=stop), None, 1, 1, destination, origin


def test_trips_join_into_journeys_across_days(spark):
    routes = [trip(1, 5, 6, 20, 23), trip(2, 6, 7, 25, 26), trip(3, 7, 8, 28, 29), trip(4, 9, 5, 29, 30), trip(5, 8, 9, 28.5, 29),
              trip(6, 5, 5, 80, 81), trip(7, 5, 9, 83.1, 84)]
    # Passenger 1 changes at midnight, waits two hours to the minute, and then starts elsewhere. One ticket is doubled, one unknown.
    tickets = [(None, 1, r) for r in (1, 2, 2, 3, 4, 99)] + [(DAY, 1, 1), (None, 2, 6), (None, 2, 7), (None, 3, 1), (None, 3, 3)]
    src = tiny_sources(spark, ticket=tickets, route=routes)
    got = {(r.passenger_id, r.first_route_id): (r.trips, r.origin_id, r.destination_id, r.starts_at, r.ends_at)
           for r in JO.passenger_journeys(src.ticket, src.route).collect()}
    at = {r[0]: r[1:3] for r in routes}
    assert got == {(1, 1): (3, 5, 8, at[1][0], at[3][1]), (1, 4): (1, 9, 5, *at[4]), (2, 6): (1, 5, 5, *at[6]), (2, 7): (1, 5, 9, *at[7]),
                   (3, 1): (1, 5, 6, *at[1]), (3, 3): (1, 7, 8, *at[3])}


def test_the_earliest_way_may_take_more_trips(spark):
    places = [(i, "24000000", "Niterói", 1, "RJ", "Rua A", "x") for i in (1, 2, 3, 4, 5)]
    routes = [trip(1, 1, 3, 1, 9), trip(2, 1, 2, 1, 2), trip(3, 2, 3, 2, 4), trip(9, 2, 3, 3, 4), trip(4, 3, 4, 5, 6), trip(5, 3, 5, 3, 4),
              trip(6, 3, 1, 7, 8), trip(7, 1, 5, 4, 4), trip(8, 1, 77, 1, 2), trip(10, 77, 5, 3, 4)]
    src = tiny_sources(spark, address=places, route=routes)
    got = {r.address_id: ((r.arrives_at - DAY).seconds // 3600, r.route_id) for r in JO.earliest_arrivals(src.route, src.address).collect()}
    assert got == {1: (0, None), 2: (2, 2), 3: (4, 3), 4: (6, 4)}
    assert JO.earliest_arrivals(src.route, src.address.where("address_id > 1")).count() == 0


def test_trips_of_one_day_join_those_of_other_days(spark):
    # Day 1 ends in a journey that goes on until day 3; day 2 has a journey of its own before one that starts late.
    routes = [trip(1, 5, 6, 8, 9), trip(2, 7, 8, 22, 23.5), trip(3, 8, 9, 24.5, 25), trip(4, 9, 8, 26, 27), trip(5, 1, 2, 30, 31),
              trip(6, 2, 3, 32, 33), trip(7, 4, 5, 47, 47.9), trip(8, 5, 6, 48, 49), trip(9, 1, 1, 100, 101)]
    src = tiny_sources(spark, ticket=[(None, 1, r[0]) for r in routes], route=routes)
    journeys = JO.passenger_journeys(src.ticket, src.route)
    got = sorted((r.first_route_id, r.trips, r.origin_id, r.destination_id) for r in journeys.collect())
    assert got == [(1, 1, 5, 6), (2, 3, 7, 8), (5, 2, 1, 3), (7, 2, 4, 6), (9, 1, 1, 1)]


def test_trips_are_shuffled_by_route_by_day_and_by_passenger_only(spark):
    plan = JO.passenger_journeys(*(tiny_sources(spark, ticket=[(None, 1, 1)], route=[trip(1, 5, 6, 8, 9)]).get(t) for t in ("ticket", "route")))
    exchanges = [l for l in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in l]
    assert len([l for l in exchanges if "passenger_id" in l.split("hashpartitioning")[1]]) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_earliest_arrivals_equal_a_plain_search(spark, scale):
    src = Sources(spark, data_dir(scale))
    known = {r.address_id for r in src.address.collect()}
    leaving: dict[int, list] = {}
    for r in src.route.collect():
        if r.origin_id in known and r.destination_id in known and r.ends_at > r.starts_at:
            leaving.setdefault(r.origin_id, []).append(r)
    want, open_places = {}, [(DAY, 0, 1)] if 1 in known else []
    while open_places:
        at, by, place = heapq.heappop(open_places)
        if place not in want:
            want[place] = (at, by or None)
            for r in leaving.get(place, []):
                if r.starts_at >= at:
                    heapq.heappush(open_places, (r.ends_at, r.route_id, r.destination_id))
    assert {r.address_id: (r.arrives_at, r.route_id) for r in jobs.earliest_arrivals(spark, data_dir(scale)).collect()} == want
