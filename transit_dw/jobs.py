"""Runnable jobs: each takes ``(spark, source_dir)`` and returns its result as a DataFrame.

``source_dir`` holds one Parquet dataset per source table (``vehicle.parquet``,
``ticket.parquet``, ...). Jobs that write (the warehouse build, exports, streams) write under
the session's shared working folder (``spark.checkpoint.dir``) and return a summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.operators.quality import ConstraintViolation
from transit_dw.plans import columns as CO
from transit_dw.plans import demand as DE
from transit_dw.plans import dumps as DU
from transit_dw.plans import estimates as ES
from transit_dw.plans import events as EV
from transit_dw.plans import facts as FX
from transit_dw.plans import imputation as IM
from transit_dw.plans import journeys as JO
from transit_dw.plans import network as NW
from transit_dw.plans import operational as OP
from transit_dw.plans import people as PE
from transit_dw.plans import reports as R
from transit_dw.plans import trips as TR
from transit_dw.plans import warehouse as WH
from transit_dw.plans.model import WarehouseModel
from transit_dw.plans.operational import CHECKED_TABLES
from transit_dw.session import configure_for_scale, materialize, run_concurrently, work_path
from transit_dw.sources.csv_io import write_events_csv
from transit_dw.sources.operational import Sources
from transit_dw.streaming import jobs as SJ
from transit_dw.streaming.jobs import StreamPaths
from transit_dw.tables import DIMENSIONS

REVENUE_DIMENSIONS = ("dim_calendario", "dim_passageiro", "dim_localidade", "dim_evento")
EXPENSE_DIMENSIONS = ("dim_calendario", "dim_funcionario", "dim_veiculo")


def _model(spark: SparkSession, source_dir: str, *prepare: str) -> WarehouseModel:
    """The warehouse model over ``source_dir``, with the named dimensions computed together."""
    configure_for_scale(spark)
    return WarehouseModel(Sources(spark, source_dir)).prepare(*prepare)


def _load(spark: SparkSession, source_dir: str, name: str, *prepare: str) -> DataFrame:
    """One warehouse table, written with its quarantine under the warehouse root and read back."""
    configure_for_scale(spark)
    return WH.load_table(Sources(spark, source_dir), name, warehouse_root(spark), prepare)


# ---------------------------------------------------------------- dimensions

def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension: one row per observed date with Portuguese weekday and date parts."""
    return _load(spark, source_dir, "dim_calendario")


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension: id, name and tax id."""
    return _load(spark, source_dir, "dim_funcionario")


def dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle dimension: id, type, plate and description as stored."""
    return _load(spark, source_dir, "dim_veiculo")


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-method dimension: the five fixed methods."""
    return _model(spark, source_dir).table("dim_forma_pagamento")


def dim_passenger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger dimension: id, name and tax id."""
    return _load(spark, source_dir, "dim_passageiro")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: id, postcode, city, state and street of each address."""
    return _load(spark, source_dir, "dim_localidade")


def dim_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event dimension: one keyed row per valid event record."""
    return _load(spark, source_dir, "dim_evento")


# ---------------------------------------------------------------- facts

def fact_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue fact: each ticket's fare, places, payment day and time, and trip-day event."""
    return _load(spark, source_dir, "fato_receita", *REVENUE_DIMENSIONS)


def fact_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense fact: maintenance and payroll expenses, maintenance winning a key clash."""
    return _load(spark, source_dir, "fato_despesa", *EXPENSE_DIMENSIONS)


def fact_expense_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance expenses: one row per vehicle per service day."""
    m = _model(spark, source_dir, *EXPENSE_DIMENSIONS)
    emp, _ = m.placeholder_values()
    s = m.sources
    return FX.fact_expense_maintenance(s.maintenance, m.table("dim_veiculo"), m.table("dim_calendario"), emp)


def fact_expense_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll expenses: one row per employee per pay day."""
    m = _model(spark, source_dir, *EXPENSE_DIMENSIONS)
    _, veh = m.placeholder_values()
    s = m.sources
    return FX.fact_expense_payroll(s.payroll, m.table("dim_funcionario"), m.table("dim_calendario"), veh)


def expense_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The placeholder employee and vehicle of the expense loads, with their sources."""
    return _model(spark, source_dir).placeholders()


def expense_skipped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance and payroll rows the expense fact drops, with the reason."""
    m = _model(spark, source_dir, *EXPENSE_DIMENSIONS)
    emp, veh = m.placeholder_values()
    s = m.sources
    return FX.expense_skipped_rows(s.maintenance, s.payroll, m.table("dim_veiculo"),
                                   m.table("dim_funcionario"), m.table("dim_calendario"), emp, veh)


def revenue_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets that the revenue load rejects, with every dimension or value that fails."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS)
    rejected = m.quarantine("fato_receita").select(
        "paid_at", F.col("id_passageiro").alias("passenger_id"), "route_id", F.col("id_origem").alias("origin_id"),
        F.col("id_destino").alias("destination_id"), F.col("valor_receita").alias("fare"), "failures")
    return materialize(rejected)


def revenue_skipped_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket rows the revenue fact does not store, with the reason."""
    return FX.revenue_skipped_tickets(**_model(spark, source_dir, *REVENUE_DIMENSIONS).revenue_inputs())


# ---------------------------------------------------------------- event pages and records

def _classified_cards(spark: SparkSession, source_dir: str):
    """The page table and its cards, classified and written once for several uses."""
    configure_for_scale(spark)
    pages = Sources(spark, source_dir).event_page
    return pages, materialize(EV.classify_cards(EV.extract_event_cards(pages)))


def extract_event_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record of raw text fields per event card on each fetched calendar page."""
    return EV.extract_event_cards(Sources(spark, source_dir).event_page)


def event_card_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event cards that cannot become event records, with the reason."""
    _, classified = _classified_cards(spark, source_dir)
    return EV.card_errors(classified)


def pages_to_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events from raw pages; writes them as the events CSV and error cards aside."""
    _, classified = _classified_cards(spark, source_dir)
    events = materialize(EV.clean_events(EV.card_events(classified)))
    out = work_path(spark, "pages_to_events")
    run_concurrently({"events": lambda: write_events_csv(events, f"{out}/events_csv"),
                      "errors": lambda: EV.card_errors(classified).write.parquet(f"{out}/error_cards")})
    return events


def events_per_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards and error cards per fetched page, zero for pages without cards."""
    pages, classified = _classified_cards(spark, source_dir)
    return EV.events_per_page(pages, classified)


def events_in_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events of valid cards inside their page's requested date window."""
    pages, classified = _classified_cards(spark, source_dir)
    return EV.events_in_windows(pages, EV.card_events(classified))


def scrape_events_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every valid card as a raw events CSV (errors aside); rows written per page."""
    pages, classified = _classified_cards(spark, source_dir)
    events = EV.card_events(classified)
    out = work_path(spark, "scrape_events")
    run_concurrently({"events": lambda: write_events_csv(events, f"{out}/events_csv"),
                      "errors": lambda: EV.card_errors(classified).write.parquet(f"{out}/error_cards")})
    return EV.rows_per_page(pages, events)


def duplicate_event_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event records that appear more than once, with their number of copies."""
    return EV.duplicate_event_records(Sources(spark, source_dir).tourism_event)


def event_place_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event places matching no address exactly but one after folding case and accents."""
    s = Sources(spark, source_dir)
    return EV.event_place_mismatches(s.tourism_event, s.address)


# ---------------------------------------------------------------- operational checks and lookups

def _ops_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:

    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return {t: s.get(t) for t in CHECKED_TABLES}


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per required column of the operational tables, zero included."""
    return OP.null_violations(_ops_tables(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary and unique key values of the operational tables."""
    return OP.duplicate_keys(_ops_tables(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and values per declared foreign key."""
    return OP.orphan_references(_ops_tables(spark, source_dir))


def type_limit_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text longer than its declared width and money overflowing its decimal type."""
    return OP.type_limit_violations(_ops_tables(spark, source_dir))


def validate_operational_tables(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Every declared constraint in one job; violating rows are quarantined per table.

    With ``strict`` the job raises ``ConstraintViolation`` when any constraint is broken.
    """
    out = work_path(spark, "quarantine")
    summary = materialize(OP.violation_summary(OP.quarantine_violations(_ops_tables(spark, source_dir), out)))
    if strict and not summary.isEmpty():
        raise ConstraintViolation(f"operational tables break constraints; rows quarantined under {out}")
    return summary


def validate_operational_tables_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every operational row that breaks a declared constraint, with all that it breaks."""
    return OP.violation_rows(OP.quarantine_violations(_ops_tables(spark, source_dir), work_path(spark, "quarantine")))


def next_free_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next free id of each operational table with a numeric key."""
    s = Sources(spark, source_dir)
    return OP.next_free_ids({t: s.get(t) for t in OP.NUMERIC_KEY_TABLES})


def sample_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable pseudo-random sample of 100 routes."""
    return OP.sample_routes(Sources(spark, source_dir).route)


def route_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each route's destination city, state and trip date."""
    s = Sources(spark, source_dir)
    return OP.route_destinations(s.route, s.address)


def event_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes flagged when their destination has an event on the trip day."""
    s = Sources(spark, source_dir)
    return OP.event_routes(s.route, s.address, s.tourism_event)


def duplicate_cpf_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers sharing one tax id once punctuation is removed."""
    return OP.duplicate_cpf_passengers(Sources(spark, source_dir).passenger)


def duplicate_plates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles sharing one normalised plate."""
    return OP.duplicate_plates(Sources(spark, source_dir).vehicle)


def ticket_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets repeating one passenger on one trip, and which row a load keeps."""
    return OP.ticket_key_conflicts(Sources(spark, source_dir).ticket)


def driver_assignment_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose driver is not a registered driver."""
    s = Sources(spark, source_dir)
    return OP.driver_assignment_errors(s.route, s.driver, s.admin_staff, s.employee)


def overlapping_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that put one driver or vehicle on two routes at the same time."""
    configure_for_scale(spark)
    return TR.overlapping_trips(Sources(spark, source_dir).route)


def suggestion_first_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each passenger's suggestion with the first trip that served it."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return TR.suggestion_first_trips(s.route_suggestion, s.route)


def residents_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers living in each city and how many travel; links to unknown ids go to quarantine."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    links, unknown = PE.checked_links(s.passenger_address, s.passenger, s.address)
    unknown.write.parquet(work_path(spark, "quarantine", "passenger_address"))
    return PE.residents_by_city(links, s.ticket)


# ---------------------------------------------------------------- reports

def vehicle_maintenance_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw maintenance spending per vehicle and year."""
    s = Sources(spark, source_dir)
    return R.vehicle_maintenance_cost(s.maintenance, s.vehicle)


def employee_pay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly pay and tax per employee."""
    s = Sources(spark, source_dir)
    return R.employee_pay_summary(s.payroll, s.employee)


def route_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, passengers and fare revenue per trip."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return R.route_occupancy(s.route, s.ticket)


def passenger_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 passengers with most trips, with their spending."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return R.passenger_trip_counts(s.ticket, s.route, s.passenger)


def advance_purchase_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long before departure tickets are paid, in buckets."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return R.advance_purchase_profile(s.ticket, s.route)


def driver_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and driving hours per driver per month."""
    s = Sources(spark, source_dir)
    return R.driver_workload(s.route, s.driver)


def origin_destination_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, tickets and fares between origin and destination cities."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return R.origin_destination_matrix(s.route, s.address, s.ticket)


def revenue_by_month_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket revenue and count per payment month and destination state."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS)
    return R.revenue_by_month_state(m.fact_plan("fato_receita"), m.table("dim_calendario"), m.table("dim_localidade"))


def event_revenue_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per destination city with and without an event on the trip day."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS)
    return R.event_revenue_uplift(m.fact_plan("fato_receita"), m.table("dim_localidade"))


def event_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue attached to events per category and state."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS)
    return R.event_category_revenue(m.fact_plan("fato_receita"), m.table("dim_evento"))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and tickets per weekday of payment."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS)
    return R.weekday_revenue(m.fact_plan("fato_receita"), m.table("dim_calendario"))


def top_destinations_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 destinations with most ticket revenue."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS)
    return R.top_destinations_by_revenue(m.fact_plan("fato_receita"), m.table("dim_localidade"))


def expense_by_month_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored expenses per month and type."""
    m = _model(spark, source_dir, *EXPENSE_DIMENSIONS)
    return R.expense_by_month_type(m.fact_plan("fato_despesa"), m.table("dim_calendario"))


def monthly_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, expense and margin per month."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS, *EXPENSE_DIMENSIONS[1:])
    return R.monthly_margin(m.fact_plan("fato_receita"), m.fact_plan("fato_despesa"), m.table("dim_calendario"))


# ---------------------------------------------------------------- warehouse runs

def warehouse_root(spark: SparkSession) -> str:
    """Where jobs keep their warehouse: ``transit_dw.warehouse.root`` if set, else a new folder
    under the shared working folder."""
    configured = spark.conf.get("transit_dw.warehouse.root", None)
    return configured or work_path(spark, "warehouse")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild of the warehouse, validated, published and exported as CSV."""
    configure_for_scale(spark)
    return WH.build_warehouse(Sources(spark, source_dir), warehouse_root(spark))


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared constraints of the built warehouse, zero violations included."""
    return WH.check_warehouse(_model(spark, source_dir, *DIMENSIONS).compute_all())


def export_warehouse_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse, exports every table as CSV and checks the read-back rows."""
    root = warehouse_root(spark)
    tables = _model(spark, source_dir, *DIMENSIONS).all_tables()
    return WH.export_round_trip(spark, tables, WH.new_export_folder(root))


# ---------------------------------------------------------------- streams

def _stream_paths(spark: SparkSession, name: str):

    return StreamPaths(work_path(spark, "streams", name))


def stream_ticket_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket stream de-duplicated to one row per passenger and trip (earliest payment)."""
    configure_for_scale(spark)
    paths = _stream_paths(spark, "ticket_dedup")
    tickets = SJ.read_stream(spark, f"{source_dir}/ticket.parque[t]", "ticket")
    SJ.run_until_caught_up(SJ.ticket_dedup_query(tickets, paths))
    return SJ.read_ticket_dedup(spark, paths)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and fare revenue per payment day from the ticket stream."""
    configure_for_scale(spark)
    paths = _stream_paths(spark, "daily_sales")
    tickets = SJ.read_stream(spark, f"{source_dir}/ticket.parque[t]", "ticket")
    SJ.run_until_caught_up(SJ.daily_sales_query(tickets, Sources(spark, source_dir).route, paths))
    return SJ.read_daily_sales(spark, paths)


def stream_revenue_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue fact maintained from the ticket stream by upsert on its key."""
    m = _model(spark, source_dir, *REVENUE_DIMENSIONS)
    paths = _stream_paths(spark, "revenue_fact")
    tickets = SJ.read_stream(spark, f"{source_dir}/ticket.parque[t]", "ticket")
    inputs = m.revenue_inputs()
    inputs.pop("ticket")
    SJ.run_until_caught_up(SJ.revenue_fact_query(tickets, paths=paths, **inputs))
    return SJ.read_revenue_fact(spark, paths)


def stream_pages_to_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events extracted from a stream of calendar pages, one copy each, errors aside."""
    configure_for_scale(spark)
    paths = _stream_paths(spark, "pages_to_events")
    pages = SJ.read_stream(spark, f"{source_dir}/event_page.parque[t]", "event_page")
    SJ.run_until_caught_up(*SJ.pages_to_events_queries(pages, paths))
    return SJ.read_stream_events(spark, paths)


# ---------------------------------------------------------------- estimates, network, imputation

def approx_distinct_passengers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct paying passengers per payment month."""
    configure_for_scale(spark)
    return ES.approx_distinct_passengers_by_month(Sources(spark, source_dir).ticket)


def approx_fare_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare quartiles and 95th percentile per destination state."""
    s = Sources(spark, source_dir)
    return ES.approx_fare_quantiles_by_state(s.route, s.address)


def approx_top_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destinations receiving over 1% of tickets, estimated with a frequent-items sketch."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return ES.approx_top_destinations(s.ticket, s.route)


def stop_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops grouped into networks connected by any route."""
    s = Sources(spark, source_dir)
    return NW.stop_network_components(s.route, s.address)


def hops_from_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest trips from the central terminal to each stop."""
    s = Sources(spark, source_dir)
    return NW.hops_from_hub(s.route, s.address)


def passenger_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each passenger's connecting trips as journeys, with where and when they began and ended."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return JO.passenger_journeys(s.ticket, s.route)


def earliest_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each stop can first be reached from the central terminal by the timetable."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return JO.earliest_arrivals(s.route, s.address)


def merge_duplicate_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers merged into their first registration; the merged tables are written to the working folder."""
    configure_for_scale(spark)
    return PE.merge_duplicate_passengers(Sources(spark, source_dir), work_path(spark, "merged_passengers"))


def forecast_city_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected tickets per destination city and day, four weeks ahead."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return DE.forecast_city_demand(s.ticket, s.route, s.address, s.tourism_event)


def import_operational_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the operational tables that their constraints reject; the others are written to the working folder."""
    configure_for_scale(spark)
    return DU.import_operational_dump(Sources(spark, source_dir), work_path(spark, "operational_dump"))


def standardize_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings replaced by one standard; the changed tables are written to the working folder."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return EV.standardize_places(s.tourism_event, s.address, work_path(spark, "standard_places"))


def impute_event_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted categories for event records that have none."""
    return IM.impute_event_category(Sources(spark, source_dir).tourism_event)


def ticket_event_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets with every event at their destination on the trip day, unmatched kept."""
    m = _model(spark, source_dir)
    s = m.sources
    return FX.ticket_event_matches(s.ticket, s.route, s.address, m.table("dim_evento"))


# ---------------------------------------------------------------- column operators on whole tables

def scan_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ticket table read with its declared schema."""
    return Sources(spark, source_dir).ticket


def payment_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets with the date of their payment."""
    return CO.payment_dates(Sources(spark, source_dir).ticket)


def payment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets with the time of day of their payment."""
    return CO.payment_times(Sources(spark, source_dir).ticket)


def money_to_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance costs and salaries rounded to cents."""
    s = Sources(spark, source_dir)
    return CO.money_to_cents(s.maintenance, s.payroll)


def event_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event records with their stored category."""
    return CO.event_categories(Sources(spark, source_dir).tourism_event)


def event_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event records with their date typed."""
    return CO.event_dates(Sources(spark, source_dir).tourism_event)


def normalized_cpfs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger tax ids without punctuation."""
    return CO.normalized_cpfs(Sources(spark, source_dir).passenger)


def normalized_plates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle plates normalised."""
    return CO.normalized_plates(Sources(spark, source_dir).vehicle)


def card_dates_and_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extracted cards with parsed dates and split places."""
    _, classified = _classified_cards(spark, source_dir)
    return CO.card_dates_and_places(classified)


def union_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct observed dates of services, salaries, payments and trip starts."""
    s = Sources(spark, source_dir)
    return CO.union_dates(s.maintenance, s.payroll, s.ticket, s.route)


def distinct_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket rows without exact copies."""
    return CO.distinct_tickets(Sources(spark, source_dir).ticket)


def earliest_ticket_per_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ticket per passenger and trip, the earliest payment first."""
    return CO.earliest_ticket_per_trip(Sources(spark, source_dir).ticket)


def tickets_with_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets joined to their trips."""
    configure_for_scale(spark)
    s = Sources(spark, source_dir)
    return CO.tickets_with_routes(s.ticket, s.route)


def tickets_with_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid tickets with the calendar key of their payment day."""
    m = _model(spark, source_dir)
    return CO.tickets_with_date_keys(m.sources.ticket, m.table("dim_calendario"))


def maintenance_of_known_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance rows whose vehicle is in the vehicle dimension."""
    m = _model(spark, source_dir)
    return CO.maintenance_of_known_vehicles(m.sources.maintenance, m.table("dim_veiculo"))


def complete_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event records with a name, city and state."""
    return CO.complete_events(Sources(spark, source_dir).tourism_event)


def sorted_distinct_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event records without copies, newest first."""
    return CO.sorted_distinct_events(Sources(spark, source_dir).tourism_event)


def trip_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip durations in minutes and the end derived from start plus duration."""
    return CO.trip_durations(Sources(spark, source_dir).route)


def list_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published warehouse tables by name with their row counts.

    Builds the warehouse first if none is published under ``transit_dw.warehouse.root``.
    """
    configure_for_scale(spark)
    store = WH.WarehouseStore(spark, warehouse_root(spark))
    if store.current() is None:
        WH.build_warehouse(Sources(spark, source_dir), store.root, export=False)
    tables = store.tables()
    return WH.row_counts({n: tables[n] for n in store.table_names()})


def warehouse_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each revenue row with its dimensions' attributes, from the warehouse tables by their names in SQL.

    Builds the warehouse first if none is published under ``transit_dw.warehouse.root``. The tables stay
    known to this session under their names, and to others in the database ``transit_dw``.
    """
    configure_for_scale(spark)
    store = WH.WarehouseStore(spark, warehouse_root(spark))
    if store.current() is None:
        WH.build_warehouse(Sources(spark, source_dir), store.root, export=False)
    store.register_views("transit_dw")
    return spark.sql(WH.REVENUE_DETAILS_SQL)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the warehouse published under ``transit_dw.warehouse.root`` with new source rows."""
    configure_for_scale(spark)
    root = spark.conf.get("transit_dw.warehouse.root", None)
    if not root:
        raise ValueError("set transit_dw.warehouse.root to the folder of a built warehouse")
    return WH.refresh_warehouse(Sources(spark, source_dir), root)
