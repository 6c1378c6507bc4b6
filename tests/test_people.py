"""Residents by city and merged registrations on hand-worked rows."""

import datetime as dt

from tiny import tiny_sources
from transit_dw.plans import people as PE
from transit_dw.sources.operational import Sources


def test_residents_count_once_per_city_and_bad_links_are_set_aside(spark):
    people = [(i, f"Pessoa {i}", f"{i:011d}", None) for i in range(1, 5)]
    places = [(i, "24000000", city, 1, "RJ", "Rua A", "x") for i, city in ((1, "Niterói"), (2, "Niterói"), (3, "NITERÓI"))]
    # Passenger 1 lives twice in Niterói, with one link repeated, and once in NITERÓI; 9 and address 8 are unknown.
    links = [(1, 1), (1, 1), (2, 1), (3, 1), (1, 2), (3, 3), (1, 9), (8, 1), (8, 9), (8, 9)]
    tickets = [(dt.datetime(2025, 1, 1), 1, 5), (None, 1, 6), (None, 3, 99), (None, 4, 5)]
    src = tiny_sources(spark, passenger=people, address=places, passenger_address=links, ticket=tickets)
    good, unknown = PE.checked_links(src.passenger_address, src.passenger, src.address)
    got = {(r.city, r.state): (r.residents, r.travellers) for r in PE.residents_by_city(good, src.ticket).collect()}
    assert got == {("Niterói", "RJ"): (2, 1), ("NITERÓI", "RJ"): (2, 2)}
    assert sorted((r.passenger_id, r.address_id, tuple(r.unknown)) for r in unknown.collect()) == [
        (1, 8, ("address",)), (9, 1, ("passenger",)), (9, 8, ("passenger", "address")), (9, 8, ("passenger", "address"))]


def test_merged_registrations_hand_over_their_rows(spark, scratch):
    # Made-up tax ids: 2 and 4 are one person, and so are 3, 5 and 6; empty ones join nobody.
    people = [(2, "Ana", "11122233344", None), (4, "ANA", "111.222.333-44", None), (3, "Rui", "1-2", None), (5, "Rui", "12", None), (6, "Rui", "1.2", None),
              (7, "Eva", "", None), (8, "Eva", "-", None)]
    tickets = [(None, 4, 1), (None, 4, 1), (None, 2, 1), (None, 6, 3), (None, 99, 3), (None, 8, 3)]
    src = tiny_sources(spark, passenger=people, ticket=tickets, passenger_address=[(1, 5)], route_suggestion=[("Origem", None, 4, 1)])
    got = {(r.passenger_id, r.kept_id, r.tickets, r.addresses, r.suggestions) for r in PE.merge_duplicate_passengers(src, scratch).collect()}
    assert got == {(4, 2, 2, 0, 1), (5, 3, 0, 1, 0), (6, 3, 1, 0, 0)}
    again = Sources(spark, scratch)
    assert sorted(r.passenger_id for r in again.passenger.collect()) == [2, 3, 7, 8]
    assert sorted(r.passenger_id for r in again.ticket.collect()) == [2, 2, 2, 3, 8, 99]
    assert PE.merge_duplicate_passengers(again, f"{scratch}/again").count() == 0
