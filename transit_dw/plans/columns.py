"""Column-level clean-up and lookup views over whole source tables.

Each job applies one operator of the library to every row of the table it belongs to, so the
operator can be inspected (and checked) on real data: dates and times of payments, money
rounded to cents, tax ids and plates normalised, event dates and categories typed and
defaulted, calendar keys looked up, dimension membership tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.operators.joins import broadcast_if_small
from transit_dw.operators.loading import first_per_key
from transit_dw.plans.dimensions import observed_dates


def payment_dates(ticket: DataFrame) -> DataFrame:
    """Each ticket with the calendar date of its payment."""
    return ticket.select("paid_at", "passenger_id", "route_id", X.timestamp_to_date("paid_at").alias("paid_on"))


def payment_times(ticket: DataFrame) -> DataFrame:
    """Each ticket with its payment time of day, microseconds kept (``HH:mm:ss.SSSSSS``)."""
    return ticket.select("paid_at", "passenger_id", "route_id", X.time_of_day("paid_at").alias("hora_compra"))


def money_to_cents(maintenance: DataFrame, payroll: DataFrame) -> DataFrame:
    """Maintenance costs and salary amounts rounded to cents as the expense fact stores them."""
    m = maintenance.select(F.lit("MANUTENCAO").alias("source"), F.col("maintenance_id").alias("source_id"),
                           F.col("cost").alias("amount"))
    p = payroll.select(F.lit("FUNCIONARIO").alias("source"), F.col("payment_id").alias("source_id"),
                       F.col("amount"))
    both = m.unionByName(p)
    return both.withColumn("rounded", X.round_money("amount"))


def event_categories(tourism_event: DataFrame) -> DataFrame:
    """Event records with the category the event dimension stores (default for null or empty)."""
    return tourism_event.withColumn("categoria_evento", X.default_category("category"))


def event_dates(tourism_event: DataFrame) -> DataFrame:
    """Event records with their ISO text date typed (null when not a valid day)."""
    return tourism_event.withColumn("data_evento", X.iso_date("event_date"))


def normalized_cpfs(passenger: DataFrame) -> DataFrame:
    return passenger.select("passenger_id", "cpf", X.normalize_cpf("cpf").alias("cpf_normalized"))


def normalized_plates(vehicle: DataFrame) -> DataFrame:
    return vehicle.select("vehicle_id", "plate", X.normalize_plate("plate").alias("plate_normalized"))


def card_dates_and_places(classified_cards: DataFrame) -> DataFrame:
    """Every extracted card with its parsed date and its place split into city and state."""
    return classified_cards.select("page_id", "card_no", "date_text", "event_date", "place", "city", "state")


def union_dates(maintenance: DataFrame, payroll: DataFrame, ticket: DataFrame, route: DataFrame) -> DataFrame:
    """The distinct observed dates that make the calendar."""
    return observed_dates(maintenance, payroll, ticket, route)


def distinct_tickets(ticket: DataFrame) -> DataFrame:
    """Ticket rows with exact copies removed."""
    return ticket.distinct()


def earliest_ticket_per_trip(ticket: DataFrame) -> DataFrame:
    """One ticket row per (passenger, trip): the earliest payment, a null payment last."""
    ordered = ticket.withColumn("_unpaid", F.col("paid_at").isNull())
    return first_per_key(ordered, ["passenger_id", "route_id"], ["_unpaid", "paid_at"]).drop("_unpaid")


def tickets_with_routes(ticket: DataFrame, route: DataFrame) -> DataFrame:
    """Ticket rows joined to their trip (inner), repeats kept."""
    return ticket.join(route, "route_id").select("paid_at", "passenger_id", "route_id", "starts_at",
                                                 "destination_id", "origin_id", "fare")


def tickets_with_date_keys(ticket: DataFrame, dim_calendario: DataFrame) -> DataFrame:
    """Paid tickets with the calendar key of their payment day."""
    cal = broadcast_if_small(dim_calendario.select("data_completa", "id_calendario"))
    paid = ticket.where(F.col("paid_at").isNotNull()).withColumn("data_completa", X.timestamp_to_date("paid_at"))
    return paid.join(cal, "data_completa").select("paid_at", "passenger_id", "route_id", "id_calendario")


def maintenance_of_known_vehicles(maintenance: DataFrame, dim_veiculo: DataFrame) -> DataFrame:
    """Maintenance rows whose vehicle is in the vehicle dimension (others are silently left out)."""
    ids = dim_veiculo.select(F.col("id_veiculo").alias("vehicle_id"))
    return maintenance.join(ids, "vehicle_id", "left_semi").select(*maintenance.columns)


def complete_events(tourism_event: DataFrame) -> DataFrame:
    """Event records with a name, city and state (an empty category is kept)."""
    return tourism_event.where((F.col("event_name") != "") & (F.col("city") != "") & (F.col("state") != ""))


def sorted_distinct_events(tourism_event: DataFrame) -> DataFrame:
    """Event records without exact copies, newest first (all columns descending)."""
    cols = tourism_event.columns
    return tourism_event.distinct().orderBy(*[F.col(c).desc() for c in cols])


# Reference SQL (DuckDB) over the source tables.
PAYMENT_DATES_SQL = "SELECT paid_at, passenger_id, route_id, CAST(paid_at AS DATE) AS paid_on FROM ticket"
PAYMENT_TIMES_SQL = "SELECT paid_at, passenger_id, route_id, strftime(paid_at, '%H:%M:%S.%f') AS hora_compra FROM ticket"
MONEY_TO_CENTS_SQL = """
SELECT 'MANUTENCAO' AS source, maintenance_id AS source_id, cost AS amount,
       TRY_CAST(printf('%.15g', cost) AS DECIMAL(20,2)) AS rounded FROM maintenance
UNION ALL
SELECT 'FUNCIONARIO', payment_id, amount, TRY_CAST(printf('%.15g', amount) AS DECIMAL(20,2)) FROM payroll"""
EVENT_CATEGORIES_SQL = """
SELECT *, CASE WHEN category IS NULL OR category = '' THEN 'Não informado' ELSE category END AS categoria_evento
FROM tourism_event"""
EVENT_DATES_SQL = """
SELECT *, CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(event_date AS DATE) END
         AS data_evento FROM tourism_event"""
NORMALIZED_CPFS_SQL = "SELECT passenger_id, cpf, replace(replace(cpf, '.', ''), '-', '') AS cpf_normalized FROM passenger"
NORMALIZED_PLATES_SQL = "SELECT vehicle_id, plate, substr(upper(replace(plate, '-', '')), 1, 7) AS plate_normalized FROM vehicle"
UNION_DATES_SQL = """
SELECT DISTINCT d AS data_completa FROM (
  SELECT serviced_on AS d FROM maintenance UNION ALL SELECT paid_on FROM payroll
  UNION ALL SELECT CAST(paid_at AS DATE) FROM ticket UNION ALL SELECT CAST(starts_at AS DATE) FROM route)
WHERE d IS NOT NULL"""
DISTINCT_TICKETS_SQL = "SELECT DISTINCT * FROM ticket"
EARLIEST_TICKET_PER_TRIP_SQL = """
SELECT DISTINCT ON (passenger_id, route_id) paid_at, passenger_id, route_id FROM ticket
ORDER BY passenger_id, route_id, paid_at NULLS LAST"""
TICKETS_WITH_ROUTES_SQL = """
SELECT t.paid_at, t.passenger_id, t.route_id, r.starts_at, r.destination_id, r.origin_id, r.fare
FROM ticket t JOIN route r ON t.route_id = r.route_id"""
TICKETS_WITH_DATE_KEYS_SQL = """
SELECT t.paid_at, t.passenger_id, t.route_id, c.id_calendario
FROM ticket t JOIN dim_calendario c ON CAST(t.paid_at AS DATE) = c.data_completa WHERE t.paid_at IS NOT NULL"""
MAINTENANCE_OF_KNOWN_VEHICLES_SQL = """
SELECT * FROM maintenance WHERE vehicle_id IN (SELECT id_veiculo FROM dim_veiculo)"""
COMPLETE_EVENTS_SQL = "SELECT * FROM tourism_event WHERE event_name <> '' AND city <> '' AND state <> ''"
SORTED_DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM tourism_event"


def trip_durations(route: DataFrame) -> DataFrame:
    """Each trip's whole minutes from start to end (negative when it ends before it starts)
    and the end derived back from start plus duration."""
    minutes = F.expr("timestampdiff(MINUTE, starts_at, ends_at)")
    return route.select("route_id", "starts_at", "ends_at", minutes.alias("duration_minutes"),
                        X.add_minutes("starts_at", minutes).alias("planned_end"))


TRIP_DURATIONS_SQL = """
SELECT route_id, starts_at, ends_at,
       CAST(trunc((epoch_us(ends_at) - epoch_us(starts_at)) / 60000000.0) AS BIGINT) AS duration_minutes,
       starts_at + to_minutes(CAST(trunc((epoch_us(ends_at) - epoch_us(starts_at)) / 60000000.0) AS BIGINT))
         AS planned_end
FROM route"""
