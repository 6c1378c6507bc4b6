"""Overlapping trips and first trips, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

from tiny import tiny_sources
from transit_dw.plans import trips as TR


def at(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute) + dt.timedelta(seconds=second)


def trip(route_id, start, end, driver=1, vehicle=1, destination=1, origin=2):
    return route_id, start, end, Decimal("1.00"), driver, vehicle, destination, origin


def overlaps(spark, *trips):
    found = TR.overlapping_trips(tiny_sources(spark, route=list(trips)).route).collect()
    assert len(found) == len({(r.resource, r.route_id, r.other_route_id) for r in found})
    return {(r.resource, r.resource_id, r.route_id, r.other_route_id): r.overlap_minutes for r in found}


def test_pairs_are_reported_once_wherever_the_trips_meet(spark):
    # Trips 1 and 2 cross noon and midnight, where slots end; trip 3 only touches trip 1's end.
    got = overlaps(spark, trip(2, at(1, 11), at(2, 0, 30), vehicle=8), trip(1, at(1, 10), at(2, 0, 0, 90), vehicle=9),
                   trip(3, at(2, 0, 0, 90), at(2, 0, 20), vehicle=9))
    assert got == {("driver", 1, 1, 2): 13 * 60 + 1.5, ("driver", 1, 2, 3): 18.5}


def test_very_long_trips_meet_short_ones(spark):
    # A trip of years, one of weeks and short ones: all slot lengths at once, also before 1970.
    got = overlaps(spark, trip(1, dt.datetime(1960, 1, 1), dt.datetime(2030, 1, 1)), trip(2, at(1), at(25), driver=2),
                   trip(3, at(5, 1), at(5, 2), driver=3), trip(4, dt.datetime(1965, 6, 1, 5), dt.datetime(1965, 6, 1, 5, 0, 0, 500_000), driver=4))
    assert {k[2:]: v for k, v in got.items()} == {(1, 2): 24 * 1440, (1, 3): 60, (2, 3): 60, (1, 4): 0.5 / 60}


def test_trips_without_duration_overlap_nothing_and_both_resources_count(spark):
    got = overlaps(spark, trip(1, at(1, 8), at(1, 10)), trip(2, at(1, 9), at(1, 9)), trip(3, at(1, 9), at(1, 7)),
                   trip(4, at(1, 9), at(1, 11)), trip(5, at(1, 9), at(1, 11), driver=2, vehicle=2))
    assert got == {("driver", 1, 1, 4): 60, ("vehicle", 1, 1, 4): 60}
    assert overlaps(spark) == {}


def test_a_busy_driver_is_compared_within_slots(spark):
    # 4,000 trips of one driver, each overlapping only the next one.
    trips = [trip(i, at(1) + dt.timedelta(hours=i), at(1, 1, 1) + dt.timedelta(hours=i), vehicle=i) for i in range(4000)]
    assert set(overlaps(spark, *trips).values()) == {1.0} and len(overlaps(spark, *trips)) == 3999


def test_first_trip_on_the_day_on_a_later_day_and_none(spark):
    routes = [trip(7, at(1, 9), at(1, 10), destination=1, origin=2), trip(6, at(1, 9), at(1, 10), destination=1, origin=2),
              trip(5, at(4, 6), at(4, 7), destination=1, origin=3), trip(4, at(9, 6), at(9, 7), destination=1, origin=2)]
    asked = [("Origem", at(1, 9), 1, 2), ("Origem", at(1, 9), 1, 2),      # at the very moment, sent twice: lowest of two trips
             (" origem\t", at(1, 9, 0, 1), 2, 2), ("DESTINO", at(1, 9, 0, 1), 3, 1),  # a later day
             ("Destino", at(9, 7), 4, 1), ("Destino", at(1), 5, 99),      # too late, unknown address
             ("Ida e volta", at(1), 6, 1), ("Origem", None, 7, 2), (None, at(1), 8, 2), ("Origem", at(1), 9, None)]
    src = tiny_sources(spark, route=routes, route_suggestion=asked)
    got = sorted((r.passenger_id, r.route_id, r.starts_at) for r in TR.suggestion_first_trips(src.route_suggestion, src.route).collect())
    assert got[:4] == [(1, 6, at(1, 9)), (1, 6, at(1, 9)), (2, 4, at(9, 6)), (3, 5, at(4, 6))]
    assert got[4:] == [(p, None, None) for p in range(4, 10)]


def test_a_busy_address_is_split_by_day(spark):
    src = tiny_sources(spark, route=[trip(1, at(1), at(1, 1))], route_suggestion=[("Destino", at(1), 1, 1)])
    plan = TR.suggestion_first_trips(src.route_suggestion, src.route)._jdf.queryExecution().executedPlan().toString()
    suggestions = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert any("address_id" in line and "day" in line for line in suggestions)
