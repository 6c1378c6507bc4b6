"""Jobs over passengers and what belongs to them: where they live, and registrations that are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.operators.joins import broadcast_if_small
from transit_dw.session import materialize, run_concurrently
from transit_dw.sources.operational import Sources


def checked_links(passenger_address: DataFrame, passenger: DataFrame, address: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Address links of known passengers to known addresses, with city and state, and the other links.

    The other links keep their repeats and name what is unknown in ``unknown``.
    """
    people = passenger.select("passenger_id", F.lit(True).alias("person")).distinct()
    places = broadcast_if_small(address.select("address_id", "city", "state", F.lit(True).alias("place")))
    links = materialize(passenger_address.join(places, "address_id", "left").join(people, "passenger_id", "left"))
    unknown = F.array_compact(F.array(F.when(F.col("person").isNull(), F.lit("passenger")),
                                      F.when(F.col("place").isNull(), F.lit("address"))))
    good = links.where("person and place").select("passenger_id", "address_id", "city", "state")
    return good, links.where("person is null or place is null").select("passenger_id", "address_id", unknown.alias("unknown"))


def residents_by_city(links: DataFrame, ticket: DataFrame) -> DataFrame:
    """Distinct passengers living in each city as spelt, and how many of them have a ticket.

    ``links`` has a passenger, city and state per row, repeats allowed. Tickets are reduced to one row per
    passenger before they are shuffled, and people are counted where that shuffle puts them.
    """
    travellers = ticket.select("passenger_id", F.lit(1).alias("travels")).distinct()
    people = links.select("passenger_id", "city", "state").distinct().join(travellers, "passenger_id", "left")
    return people.groupBy("city", "state").agg(F.count("*").alias("residents"), F.count("travels").alias("travellers"))


#: Tables that name passengers, and what the merge's result calls their rows.
NAMING_PASSENGERS = {"ticket": "tickets", "passenger_address": "addresses", "route_suggestion": "suggestions"}


def merge_duplicate_passengers(sources: Sources, folder: str) -> DataFrame:
    """Merges passengers registered more than once under one tax id into their lowest ``passenger_id``.

    Tax ids are compared without dots and hyphens; an empty one joins nobody. Writes ``passenger`` without the
    merged registrations to ``<folder>/passenger.parquet``, and the tables that name passengers beside it, with
    the ids that stay and otherwise unchanged rows. Returns a row for each registration that left, with the
    number of rows handed over. Over its own output the job finds nothing more to merge.
    """
    cpf = sources.passenger.select("passenger_id", X.normalize_cpf("cpf").alias("cpf")).where("cpf != ''")
    first = cpf.groupBy("cpf").agg(F.min("passenger_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    left = materialize(cpf.join(first, "cpf").where("passenger_id != kept_id").select("passenger_id", "kept_id"))
    lookup = broadcast_if_small(left)

    def hand_over(table: str) -> DataFrame:
        rows = sources.get(table)
        kept = F.coalesce("kept_id", "passenger_id").alias("passenger_id")
        rows.join(lookup, "passenger_id", "left").select(*[kept if c == "passenger_id" else c for c in rows.columns]).write.parquet(
            f"{folder}/{table}.parquet")
        return materialize(rows.join(lookup, "passenger_id", "left_semi").groupBy("passenger_id").agg(
            F.count(F.lit(1)).alias(NAMING_PASSENGERS[table])))

    jobs = {t: (lambda t=t: hand_over(t)) for t in NAMING_PASSENGERS}
    jobs["passenger"] = lambda: sources.passenger.join(lookup, "passenger_id", "left_anti").select(
        *sources.passenger.columns).write.parquet(f"{folder}/passenger.parquet")
    done = run_concurrently(jobs)
    for table in NAMING_PASSENGERS:
        left = left.join(done[table], "passenger_id", "left")
    return left.na.fill(0, list(NAMING_PASSENGERS.values()))


# Reference SQL (DuckDB) over the source tables.
MERGE_DUPLICATE_PASSENGERS_SQL = """
WITH p AS (SELECT passenger_id, replace(replace(cpf, '.', ''), '-', '') AS c FROM passenger),
m AS (SELECT passenger_id, min(passenger_id) OVER (PARTITION BY c) AS kept_id FROM p WHERE c <> '')
SELECT passenger_id, kept_id, (SELECT count(*) FROM ticket t WHERE t.passenger_id = m.passenger_id) AS tickets,
       (SELECT count(*) FROM passenger_address t WHERE t.passenger_id = m.passenger_id) AS addresses,
       (SELECT count(*) FROM route_suggestion t WHERE t.passenger_id = m.passenger_id) AS suggestions
FROM m WHERE passenger_id <> kept_id"""
RESIDENTS_BY_CITY_SQL = """
SELECT a.city, a.state, count(DISTINCT l.passenger_id) AS residents,
       count(DISTINCT l.passenger_id) FILTER (WHERE l.passenger_id IN (SELECT passenger_id FROM ticket)) AS travellers
FROM passenger_address l JOIN address a ON l.address_id = a.address_id
WHERE l.passenger_id IN (SELECT passenger_id FROM passenger) GROUP BY a.city, a.state"""
