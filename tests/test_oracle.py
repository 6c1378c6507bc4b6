"""Each job against its reference SQL run in DuckDB over the same tables."""

import pytest

from conftest import data_dir
from oracle_compare import compare, duckdb_over
from transit_dw import jobs
from transit_dw.plans import columns as CO
from transit_dw.plans import dimensions as D
from transit_dw.plans import events as EV
from transit_dw.plans import facts as FX
from transit_dw.plans import journeys as JO
from transit_dw.plans import operational as OP
from transit_dw.plans import people as PE
from transit_dw.plans import reports as R
from transit_dw.plans import trips as TR
from transit_dw.plans.model import warehouse_sql as W
from transit_dw.plans.warehouse import REVENUE_DETAILS_SQL

CASES = {
    "dim_calendar": (jobs.dim_calendar, W(D.DIM_CALENDAR_SQL)),
    "dim_employee": (jobs.dim_employee, W(D.DIM_EMPLOYEE_SQL)),
    "dim_vehicle": (jobs.dim_vehicle, W(D.DIM_VEHICLE_SQL)),
    "dim_payment_method": (jobs.dim_payment_method, W(D.DIM_PAYMENT_METHOD_SQL)),
    "dim_passenger": (jobs.dim_passenger, W(D.DIM_PASSENGER_SQL)),
    "dim_location": (jobs.dim_location, W(D.DIM_LOCATION_SQL)),
    "dim_event": (jobs.dim_event, W(D.DIM_EVENT_SQL)),
    "fact_revenue": (jobs.fact_revenue, W(FX.FACT_REVENUE_SQL)),
    "fact_expense": (jobs.fact_expense, W(FX.FACT_EXPENSE_SQL)),
    "fact_expense_maintenance": (jobs.fact_expense_maintenance, W(FX.FACT_EXPENSE_MAINTENANCE_SQL)),
    "fact_expense_payroll": (jobs.fact_expense_payroll, W(FX.FACT_EXPENSE_PAYROLL_SQL)),
    "expense_placeholders": (jobs.expense_placeholders, FX.EXPENSE_PLACEHOLDERS_SQL),
    "revenue_quarantine": (jobs.revenue_quarantine, W(FX.REVENUE_QUARANTINE_SQL)),
    "warehouse_star_view": (jobs.warehouse_star_view, W(REVENUE_DETAILS_SQL)),
    "overlapping_trips": (jobs.overlapping_trips, TR.OVERLAPPING_TRIPS_SQL),
    "suggestion_first_trips": (jobs.suggestion_first_trips, TR.SUGGESTION_FIRST_TRIPS_SQL),
    "residents_by_city": (jobs.residents_by_city, PE.RESIDENTS_BY_CITY_SQL),
    "passenger_journeys": (jobs.passenger_journeys, JO.PASSENGER_JOURNEYS_SQL),
    "merge_duplicate_passengers": (jobs.merge_duplicate_passengers, PE.MERGE_DUPLICATE_PASSENGERS_SQL),
    "standardize_places": (jobs.standardize_places, EV.STANDARDIZE_PLACES_SQL),
    "revenue_skipped_tickets": (jobs.revenue_skipped_tickets, W(FX.REVENUE_SKIPPED_TICKETS_SQL)),
    "expense_skipped_rows": (jobs.expense_skipped_rows, W(FX.EXPENSE_SKIPPED_ROWS_SQL)),
    "ticket_event_matches": (jobs.ticket_event_matches, W(FX.TICKET_EVENT_MATCHES_SQL)),
    "duplicate_event_records": (jobs.duplicate_event_records, EV.DUPLICATE_EVENT_RECORDS_SQL),
    "null_violations": (jobs.null_violations, OP.NULL_VIOLATIONS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, OP.DUPLICATE_KEYS_SQL),
    "orphan_references": (jobs.orphan_references, OP.ORPHAN_REFERENCES_SQL),
    "type_limit_violations": (jobs.type_limit_violations, OP.TYPE_LIMIT_VIOLATIONS_SQL),
    "next_free_ids": (jobs.next_free_ids, OP.NEXT_FREE_IDS_SQL),
    "sample_routes": (jobs.sample_routes, OP.SAMPLE_ROUTES_SQL),
    "route_destinations": (jobs.route_destinations, OP.ROUTE_DESTINATIONS_SQL),
    "event_routes": (jobs.event_routes, OP.EVENT_ROUTES_SQL),
    "duplicate_cpf_passengers": (jobs.duplicate_cpf_passengers, OP.DUPLICATE_CPF_PASSENGERS_SQL),
    "duplicate_plates": (jobs.duplicate_plates, OP.DUPLICATE_PLATES_SQL),
    "ticket_key_conflicts": (jobs.ticket_key_conflicts, OP.TICKET_KEY_CONFLICTS_SQL),
    "driver_assignment_errors": (jobs.driver_assignment_errors, OP.DRIVER_ASSIGNMENT_ERRORS_SQL),
    "vehicle_maintenance_cost": (jobs.vehicle_maintenance_cost, R.VEHICLE_MAINTENANCE_COST_SQL),
    "employee_pay_summary": (jobs.employee_pay_summary, R.EMPLOYEE_PAY_SUMMARY_SQL),
    "route_occupancy": (jobs.route_occupancy, R.ROUTE_OCCUPANCY_SQL),
    "passenger_trip_counts": (jobs.passenger_trip_counts, R.PASSENGER_TRIP_COUNTS_SQL),
    "advance_purchase_profile": (jobs.advance_purchase_profile, R.ADVANCE_PURCHASE_PROFILE_SQL),
    "driver_workload": (jobs.driver_workload, R.DRIVER_WORKLOAD_SQL),
    "origin_destination_matrix": (jobs.origin_destination_matrix, R.ORIGIN_DESTINATION_MATRIX_SQL),
    "revenue_by_month_state": (jobs.revenue_by_month_state, W(R.REVENUE_BY_MONTH_STATE_SQL)),
    "event_revenue_uplift": (jobs.event_revenue_uplift, W(R.EVENT_REVENUE_UPLIFT_SQL)),
    "event_category_revenue": (jobs.event_category_revenue, W(R.EVENT_CATEGORY_REVENUE_SQL)),
    "weekday_revenue": (jobs.weekday_revenue, W(R.WEEKDAY_REVENUE_SQL)),
    "top_destinations_by_revenue": (jobs.top_destinations_by_revenue, W(R.TOP_DESTINATIONS_BY_REVENUE_SQL)),
    "expense_by_month_type": (jobs.expense_by_month_type, W(R.EXPENSE_BY_MONTH_TYPE_SQL)),
    "monthly_margin": (jobs.monthly_margin, W(R.MONTHLY_MARGIN_SQL)),
    "stream_ticket_dedup": (jobs.stream_ticket_dedup, OP.STREAM_TICKET_DEDUP_SQL),
    "stream_daily_sales": (jobs.stream_daily_sales, R.STREAM_DAILY_SALES_SQL),
    "scan_tickets": (jobs.scan_tickets, "SELECT * FROM ticket"),
    "trip_durations": (jobs.trip_durations, CO.TRIP_DURATIONS_SQL),
    "payment_dates": (jobs.payment_dates, CO.PAYMENT_DATES_SQL),
    "payment_times": (jobs.payment_times, CO.PAYMENT_TIMES_SQL),
    "money_to_cents": (jobs.money_to_cents, CO.MONEY_TO_CENTS_SQL),
    "event_categories": (jobs.event_categories, CO.EVENT_CATEGORIES_SQL),
    "event_dates": (jobs.event_dates, CO.EVENT_DATES_SQL),
    "normalized_cpfs": (jobs.normalized_cpfs, CO.NORMALIZED_CPFS_SQL),
    "normalized_plates": (jobs.normalized_plates, CO.NORMALIZED_PLATES_SQL),
    "union_dates": (jobs.union_dates, CO.UNION_DATES_SQL),
    "distinct_tickets": (jobs.distinct_tickets, CO.DISTINCT_TICKETS_SQL),
    "earliest_ticket_per_trip": (jobs.earliest_ticket_per_trip, CO.EARLIEST_TICKET_PER_TRIP_SQL),
    "tickets_with_routes": (jobs.tickets_with_routes, CO.TICKETS_WITH_ROUTES_SQL),
    "tickets_with_date_keys": (jobs.tickets_with_date_keys, W(CO.TICKETS_WITH_DATE_KEYS_SQL)),
    "maintenance_of_known_vehicles": (jobs.maintenance_of_known_vehicles, W(CO.MAINTENANCE_OF_KNOWN_VEHICLES_SQL)),
    "complete_events": (jobs.complete_events, CO.COMPLETE_EVENTS_SQL),
    "sorted_distinct_events": (jobs.sorted_distinct_events, CO.SORTED_DISTINCT_EVENTS_SQL),
}

SCALES = ["sf0.001", "odd"]
_connections = {}


def connection(scale):
    if scale not in _connections:
        _connections[scale] = duckdb_over(data_dir(scale))
    return _connections[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    ok, message = compare(job(spark, data_dir(scale)), connection(scale), sql)
    assert ok, message
