"""Fact loads: revenue per ticket and expenses per service job or salary payment.

Plans are written in the order that keeps shuffles small: routes are enriched first (with
their destination, the event of their trip day and their dimension checks), then the large
ticket table is joined to them once. Events are reduced to the lowest key per city, state and
day before joining, which gives the same result as fanning a ticket out over several events
and collapsing it again under the fact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.operators.joins import broadcast_if_small, expand_multiplicity
from transit_dw.operators.loading import anti_join_existing, first_per_key
from transit_dw.session import materialize
from transit_dw.tables import (CASH_PAYMENT_ID, DEFAULT_VEHICLE_ID, EXPENSE_MAINTENANCE,
                               EXPENSE_PAYROLL, EXPENSE_TIME, PAYROLL_DESCRIPTION, WAREHOUSE)

REVENUE_COLUMNS = list(WAREHOUSE["fato_receita"].column_names)
REVENUE_KEY = list(WAREHOUSE["fato_receita"].primary_key)
#: Whether a route of ``enriched_routes`` has all that a revenue row needs.
ROUTE_OK = "origin_ok and destination_ok and fare is not null"
EXPENSE_COLUMNS = list(WAREHOUSE["fato_despesa"].column_names)
EXPENSE_KEY = list(WAREHOUSE["fato_despesa"].primary_key)


def calendar_keys(calendar: DataFrame) -> DataFrame:
    """``(data_completa, id_calendario)``; one row per observed day, so bounded and broadcast."""
    return broadcast_if_small(calendar.select("data_completa", "id_calendario"))


def events_per_place_day(dim_evento: DataFrame) -> DataFrame:
    """The lowest event key per (city, state, day): the event a revenue row keeps."""
    return (dim_evento.groupBy("cidade_evento", "estado_evento", "data_evento")
            .agg(F.min("id_evento").alias("id_evento")))


def enriched_routes(route: DataFrame, address: DataFrame, dim_localidade: DataFrame,
                    dim_evento: DataFrame) -> DataFrame:
    """Routes with a known destination, its city and state, the trip's event and checks.

    Columns: route_id, origin_id, destination_id, fare, trip_date, city, state, id_evento,
    origin_ok, destination_ok.
    """
    dest = broadcast_if_small(address.select(F.col("address_id").alias("destination_id"),
                                             "city", "state"))
    locations = broadcast_if_small(dim_localidade.select("id_localidade"), bounded_by=dim_localidade)
    events = broadcast_if_small(events_per_place_day(dim_evento), bounded_by=dim_evento)
    routes = (route.select("route_id", "origin_id", "destination_id", "fare",
                           X.timestamp_to_date("starts_at").alias("trip_date"))
              .join(dest, "destination_id"))
    with_event = routes.join(
        events, (routes.city == events.cidade_evento) & (routes.state == events.estado_evento)
        & (routes.trip_date == events.data_evento), "left").drop("cidade_evento", "estado_evento", "data_evento")
    origin_ok = locations.select(F.col("id_localidade").alias("origin_id"), F.lit(True).alias("origin_ok"))
    dest_ok = locations.select(F.col("id_localidade").alias("destination_id"),
                               F.lit(True).alias("destination_ok"))
    return (with_event.join(origin_ok, "origin_id", "left").join(dest_ok, "destination_id", "left")
            .select("route_id", "origin_id", "destination_id", "fare", "trip_date", "city", "state",
                    "id_evento", F.coalesce("origin_ok", F.lit(False)).alias("origin_ok"),
                    F.coalesce("destination_ok", F.lit(False)).alias("destination_ok")))


def revenue_candidates(ticket: DataFrame, route: DataFrame, address: DataFrame,
                       dim_calendario: DataFrame, dim_passageiro: DataFrame | None,
                       dim_localidade: DataFrame, dim_evento: DataFrame) -> DataFrame:
    """Every ticket with a payment time, a route and a known destination, as fact columns.

    Adds ``route_id``, ``paid_at``, ``route_ok`` (origin and destination in the location
    dimension and a fare present), ``valid`` (``route_ok`` and the passenger in its
    dimension) and ``failures``, the dimensions and values that fail. Without ``dim_passageiro`` the passenger is not checked here and ``valid``
    equals ``route_ok``.
    """
    tickets = ticket.where(F.col("paid_at").isNotNull())
    routes = enriched_routes(route, address, dim_localidade, dim_evento)
    joined = (tickets.join(routes, "route_id")
              .withColumn("pay_date", X.timestamp_to_date("paid_at")))
    route_ok = F.expr(ROUTE_OK)
    stranger = F.lit(False)
    if dim_passageiro is not None:
        passengers = dim_passageiro.select(F.col("id_passageiro").alias("passenger_id"),
                                           F.lit(True).alias("passenger_ok"))
        joined = joined.join(passengers, "passenger_id", "left")
        stranger = F.col("passenger_ok").isNull()
        valid = route_ok & ~stranger
    else:
        valid = route_ok
    cal = calendar_keys(dim_calendario)
    joined = joined.join(cal, joined.pay_date == cal.data_completa)
    failures = F.array_compact(F.array(
        F.when(stranger, F.lit("dim_passageiro")), F.when(~F.col("origin_ok"), F.lit("dim_localidade:origem")),
        F.when(~F.col("destination_ok"), F.lit("dim_localidade:destino")), F.when(F.col("fare").isNull(), F.lit("valor_receita"))))
    return joined.select(
        F.col("id_calendario"), F.lit(CASH_PAYMENT_ID).cast("long").alias("id_forma_pagamento"),
        F.col("passenger_id").alias("id_passageiro"), F.col("origin_id").alias("id_origem"),
        F.col("destination_id").alias("id_destino"), F.col("fare").alias("valor_receita"),
        X.time_of_day("paid_at").alias("hora_compra"), F.col("id_evento"),
        F.col("route_id"), F.col("paid_at"), route_ok.alias("route_ok"), valid.alias("valid"),
        failures.alias("failures"))


def revenue_winners(candidates: DataFrame) -> DataFrame:
    """One row per revenue key: the candidate with the lowest route id.

    Every other fact column is a function of the route (its origin, destination, fare and
    the lowest event of its destination and day) or part of the key, so the lowest route id
    also gives the lowest event key, and ``min_by`` over fixed-width columns keeps this a
    hash aggregation with map-side partial results (a key repeated many times is reduced
    before the shuffle).
    """
    kept = ("id_origem", "id_destino", "valor_receita", "id_evento")
    agg = (candidates.groupBy(*REVENUE_KEY)
           .agg(F.min("route_id").alias("route_id"), *(F.min_by(c, "route_id").alias(c) for c in kept)))
    return agg.withColumn("id_forma_pagamento", F.lit(CASH_PAYMENT_ID).cast("long"))


def with_payment_instant(revenue: DataFrame, dim_calendario: DataFrame) -> DataFrame:
    """Revenue rows with ``passenger_id`` and ``paid_at`` as tickets have them: a key half as wide as day and text."""
    instant = F.concat_ws(" ", F.col("data_completa").cast("string"), "hora_compra").cast("timestamp_ntz")
    return (revenue.join(calendar_keys(dim_calendario), "id_calendario").withColumn("passenger_id", F.col("id_passageiro"))
            .withColumn("paid_at", instant).drop("data_completa"))


def tickets_with_new_keys(ticket: DataFrame, dim_calendario: DataFrame, stored: DataFrame) -> DataFrame:
    """Tickets whose revenue key isn't stored yet; the key needs only the ticket and the calendar."""
    held = with_payment_instant(stored.select(*REVENUE_KEY), dim_calendario).select("passenger_id", "paid_at")
    days = calendar_keys(dim_calendario).select("data_completa")
    return (ticket.withColumn("data_completa", X.timestamp_to_date("paid_at")).join(days, "data_completa", "left_semi")
            .join(held, ["passenger_id", "paid_at"], "left_anti").select(*ticket.columns))


def loadable_routes(route: DataFrame, address: DataFrame, dim_localidade: DataFrame, dim_evento: DataFrame) -> DataFrame:
    """The routes whose tickets can become revenue rows, one row per ``route_id``, written once for several uses."""
    routes = enriched_routes(route, address, dim_localidade, dim_evento).where(ROUTE_OK)
    return materialize(first_per_key(routes.select("route_id", "origin_id", "destination_id", "fare", "id_evento"),
                                     ["route_id"], ["id_evento"]))


def unknown_passengers(ticket: DataFrame, dim_passageiro: DataFrame) -> DataFrame:
    """The passengers of tickets that are in no dimension: few or none, found from the distinct ids alone."""
    known = dim_passageiro.select(F.col("id_passageiro").alias("passenger_id"))
    return materialize(ticket.select("passenger_id").where("passenger_id is not null").distinct()
                       .join(known, "passenger_id", "left_anti"))


def revenue_rows(ticket: DataFrame, route: DataFrame, address: DataFrame, dim_calendario: DataFrame,
                 dim_passageiro: DataFrame, dim_localidade: DataFrame, dim_evento: DataFrame,
                 strangers: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """The revenue fact with the ``route_id`` of each row's ticket; see :func:`fact_revenue`. Keys in ``stored`` are left out."""
    routes = loadable_routes(route, address, dim_localidade, dim_evento)
    # Tickets of other routes are few, so they are taken out where the tickets are read.
    others = materialize(ticket.select("route_id").distinct().join(routes.select("route_id"), "route_id", "left_anti"))
    calendar = calendar_keys(dim_calendario)
    # The time of payment stays a timestamp, half as wide as its text, until the last step.
    keyed = (ticket.where("paid_at is not null and route_id is not null").join(broadcast_if_small(others), "route_id", "left_anti")
             .withColumn("data_completa", X.timestamp_to_date("paid_at")).join(calendar, "data_completa")
             .select("id_calendario", F.col("passenger_id").alias("id_passageiro"), F.col("paid_at").alias("hora_compra"), "route_id"))
    if stored is not None:  # the shuffle of this join serves the winners too
        held = with_payment_instant(stored.select(*REVENUE_KEY), dim_calendario)
        keyed = keyed.join(held.select("id_passageiro", F.col("paid_at").alias("hora_compra")), ["id_passageiro", "hora_compra"], "left_anti")
    winners = keyed.groupBy(*REVENUE_KEY).agg(F.min("route_id").alias("route_id"))
    if strangers is None:
        passengers = broadcast_if_small(dim_passageiro.select("id_passageiro"), bounded_by=dim_passageiro)
        winners = winners.join(passengers, "id_passageiro", "left_semi")
    else:
        unknown = strangers.select(F.col("passenger_id").alias("id_passageiro"))
        winners = winners.where("id_passageiro is not null").join(broadcast_if_small(unknown), "id_passageiro", "left_anti")
    # Rows get their calendar key anew after they were shuffled by route.
    placed = winners.drop("id_calendario").join(broadcast_if_small(routes), "route_id")
    return placed.withColumn("data_completa", X.timestamp_to_date("hora_compra")).join(calendar, "data_completa").select(
        "id_calendario", F.lit(CASH_PAYMENT_ID).cast("long").alias("id_forma_pagamento"), "id_passageiro",
        F.col("origin_id").alias("id_origem"), F.col("destination_id").alias("id_destino"), F.col("fare").alias("valor_receita"),
        X.time_of_day("hora_compra").alias("hora_compra"), "id_evento", "route_id")


def fact_revenue(ticket: DataFrame, route: DataFrame, address: DataFrame, dim_calendario: DataFrame,
                 dim_passageiro: DataFrame, dim_localidade: DataFrame, dim_evento: DataFrame,
                 strangers: DataFrame | None = None) -> DataFrame:
    """Revenue rows keyed by (payment day, passenger, payment time).

    Per key the candidate with the lowest route id, then lowest event key, wins; the others
    are skipped.

    Winners are chosen from ticket columns alone, and only they get the columns of their route,
    so no wide row is shuffled. The passenger is part of the key, so whether it is in its
    dimension is checked on the winners: against the ``unknown_passengers`` if they are given as
    ``strangers``, else in a join on one row per key, where adaptive execution may split a
    passenger holding a large share of the tickets.
    """
    return revenue_rows(ticket, route, address, dim_calendario, dim_passageiro, dim_localidade, dim_evento,
                        strangers).select(*REVENUE_COLUMNS)


def revenue_quarantine(ticket: DataFrame, route: DataFrame, address: DataFrame, dim_calendario: DataFrame,
                       dim_passageiro: DataFrame, dim_localidade: DataFrame, dim_evento: DataFrame,
                       strangers: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Revenue candidates without a fare, or whose passenger, origin or destination is in no dimension.

    The faulty routes and the unknown passengers (``strangers``, if already found) come first. Both are few, so only their
    tickets go through the candidate joins: on a refresh, those whose key isn't ``stored``.
    """
    routes = enriched_routes(route, address, dim_localidade, dim_evento)
    bad_routes = materialize(routes.where(f"not ({ROUTE_OK})").select("route_id").distinct())
    strangers = unknown_passengers(ticket, dim_passageiro) if strangers is None else strangers
    flagged = (ticket.join(broadcast_if_small(bad_routes.withColumn("_bad_route", F.lit(True))), "route_id", "left")
               .join(broadcast_if_small(strangers.withColumn("_stranger", F.lit(True))), "passenger_id", "left"))
    suspects = flagged.where("_bad_route or _stranger or passenger_id is null").select(*ticket.columns)
    if stored is not None:
        suspects = tickets_with_new_keys(suspects, dim_calendario, stored)
    return revenue_candidates(suspects, route, address, dim_calendario, dim_passageiro, dim_localidade,
                              dim_evento).where("not valid")


def revenue_skipped_tickets(ticket: DataFrame, route: DataFrame, address: DataFrame,
                            dim_calendario: DataFrame, dim_passageiro: DataFrame,
                            dim_localidade: DataFrame, dim_evento: DataFrame) -> DataFrame:
    """Every ticket row the revenue fact does not store, with the first reason that applies.

    Reasons: null_paid_at, unknown_route, unknown_destination, quarantined, key_clash. Each
    input row either is the stored winner of its key or appears here exactly once.

    Faulty routes, unknown passengers and keys with several tickets are found first. They are
    few, so tickets meet them where they are read and are never gathered by passenger.
    """
    found = (enriched_routes(route, address, dim_localidade, dim_evento)
             .groupBy("route_id").agg(F.max(F.expr(ROUTE_OK)).alias("route_ok")))
    fault = (F.when(F.col("known").isNull(), "unknown_route").when(F.col("route_ok").isNull(), "unknown_destination")
             .when(~F.col("route_ok"), "quarantined"))
    faults = materialize(ticket.select("route_id").distinct()
                         .join(route.select("route_id", F.lit(True).alias("known")).distinct(), "route_id", "left")
                         .join(found, "route_id", "left").select("route_id", fault.alias("fault")).where("fault is not null"))
    strangers = unknown_passengers(ticket, dim_passageiro).withColumn("stranger", F.lit(True))
    reason = (F.when(F.col("paid_at").isNull(), "null_paid_at").when(F.col("route_id").isNull(), "unknown_route")
              .when(F.col("fault").isNotNull(), F.col("fault")).when(F.col("stranger"), "quarantined")
              .when(F.col("passenger_id").isNull(), "key_clash"))
    judged = (ticket.join(broadcast_if_small(faults), "route_id", "left").join(broadcast_if_small(strangers), "passenger_id", "left")
              .select("paid_at", "passenger_id", "route_id", reason.alias("reason")))
    rejected, good = judged.where("reason is not null"), judged.where("reason is null").drop("reason")
    # A passenger and an instant stand for the fact's key: the instant gives its day and time.
    shared = materialize(good.groupBy("passenger_id", "paid_at").agg(F.min("route_id").alias("winner"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").drop("n"))
    lost = (good.join(broadcast_if_small(shared), ["passenger_id", "paid_at"])
            .groupBy("paid_at", "passenger_id", "route_id", "winner").agg(F.count(F.lit(1)).alias("n"))
            .select("paid_at", "passenger_id", "route_id", F.lit("key_clash").alias("reason"),
                    (F.col("n") - (F.col("route_id") == F.col("winner")).cast("long")).alias("n")).where("n > 0"))
    return rejected.unionByName(expand_multiplicity(lost, "n"))


# ---------------------------------------------------------------- expenses

def expense_placeholders(admin_staff: DataFrame, employee: DataFrame, vehicle: DataFrame) -> DataFrame:
    """One row: the employee and vehicle the expense loads attach to, and where each came from.

    Employee: lowest id in admin_staff, else lowest in employee, else null. Vehicle: lowest
    id in vehicle, else 1.
    """
    admin_min = admin_staff.agg(F.min("employee_id")).scalar()
    emp_min = employee.agg(F.min("employee_id")).scalar()
    veh_min = vehicle.agg(F.min("vehicle_id")).scalar()
    spark = admin_staff.sparkSession
    return spark.range(1).select(
        F.coalesce(admin_min, emp_min).alias("employee_id"),
        F.when(admin_min.isNotNull(), F.lit("admin_staff"))
         .when(emp_min.isNotNull(), F.lit("employee")).otherwise(F.lit("none")).alias("employee_source"),
        F.coalesce(veh_min, F.lit(DEFAULT_VEHICLE_ID).cast("long")).alias("vehicle_id"),
        F.when(veh_min.isNotNull(), F.lit("vehicle")).otherwise(F.lit("default")).alias("vehicle_source"))


def placeholder_values(placeholders: DataFrame) -> tuple[int | None, int]:
    """The two placeholder ids as plain values (one row, read once)."""
    row = placeholders.first()
    return row["employee_id"], row["vehicle_id"]


def _calendar_join(df: DataFrame, date_col: str, dim_calendario: DataFrame) -> DataFrame:
    cal = calendar_keys(dim_calendario)
    return df.join(cal, df[date_col] == cal.data_completa).drop("data_completa")


def maintenance_candidates(maintenance: DataFrame, dim_veiculo: DataFrame, dim_calendario: DataFrame,
                           employee_placeholder) -> DataFrame:
    """Maintenance rows with a service date and a known vehicle, as expense columns."""
    vehicles = dim_veiculo.select(F.col("id_veiculo").alias("vehicle_id"))
    rows = (maintenance.where(F.col("serviced_on").isNotNull())
            .join(vehicles, "vehicle_id", "left_semi"))
    rows = _calendar_join(rows, "serviced_on", dim_calendario)
    return rows.select(
        "id_calendario", F.lit(employee_placeholder).cast("long").alias("id_funcionario"),
        F.col("vehicle_id").alias("id_veiculo"), X.round_money("cost").alias("valor_despesa"),
        F.lit(EXPENSE_MAINTENANCE).alias("tipo_despesa"), F.col("description").alias("descricao"),
        F.lit(EXPENSE_TIME).alias("hora_compra"), F.col("maintenance_id").alias("source_id"))


def payroll_candidates(payroll: DataFrame, dim_funcionario: DataFrame, dim_calendario: DataFrame,
                       vehicle_placeholder) -> DataFrame:
    """Payroll rows with a pay date and a known employee, as expense columns (tax not counted)."""
    employees = dim_funcionario.select(F.col("id_funcionario").alias("employee_id"))
    rows = (payroll.where(F.col("paid_on").isNotNull())
            .join(employees, "employee_id", "left_semi"))
    rows = _calendar_join(rows, "paid_on", dim_calendario)
    return rows.select(
        "id_calendario", F.col("employee_id").alias("id_funcionario"),
        F.lit(vehicle_placeholder).cast("long").alias("id_veiculo"),
        X.round_money("amount").alias("valor_despesa"), F.lit(EXPENSE_PAYROLL).alias("tipo_despesa"),
        F.lit(PAYROLL_DESCRIPTION).alias("descricao"), F.lit(EXPENSE_TIME).alias("hora_compra"),
        F.col("payment_id").alias("source_id"))


def _expense_winners(cand: DataFrame, stored: DataFrame | None) -> DataFrame:
    if stored is not None:
        cand = anti_join_existing(cand, stored, EXPENSE_KEY)
    return first_per_key(cand, EXPENSE_KEY, ["source_id"])


def fact_expense_maintenance(maintenance, dim_veiculo, dim_calendario, employee_placeholder,
                             stored: DataFrame | None = None) -> DataFrame:
    """One expense row per vehicle per service day; the lowest maintenance id wins."""
    cand = maintenance_candidates(maintenance, dim_veiculo, dim_calendario, employee_placeholder)
    return _expense_winners(cand, stored).select(*EXPENSE_COLUMNS)


def fact_expense_payroll(payroll, dim_funcionario, dim_calendario, vehicle_placeholder,
                         stored: DataFrame | None = None) -> DataFrame:
    """One expense row per employee per pay day; the lowest payment id wins."""
    cand = payroll_candidates(payroll, dim_funcionario, dim_calendario, vehicle_placeholder)
    return _expense_winners(cand, stored).select(*EXPENSE_COLUMNS)


def fact_expense(maintenance_rows: DataFrame, payroll_rows: DataFrame) -> DataFrame:
    """Both expense loads in one table; a payroll row whose key a maintenance row holds is skipped."""
    payroll_free = anti_join_existing(payroll_rows, maintenance_rows, EXPENSE_KEY)
    return maintenance_rows.unionByName(payroll_free)


def expense_skipped_rows(maintenance, payroll, dim_veiculo, dim_funcionario, dim_calendario,
                         employee_placeholder, vehicle_placeholder) -> DataFrame:
    """Maintenance and payroll rows the expense fact drops, with the first reason that applies.

    Reasons: null_date, unknown_vehicle, unknown_employee, key_clash (another row of the same
    load won the key, repeats included) and clash_with_maintenance.
    """
    m_cand = maintenance_candidates(maintenance, dim_veiculo, dim_calendario, employee_placeholder)
    p_cand = payroll_candidates(payroll, dim_funcionario, dim_calendario, vehicle_placeholder)
    m_win = first_per_key(m_cand, EXPENSE_KEY, ["source_id"])
    p_win = first_per_key(p_cand, EXPENSE_KEY, ["source_id"])
    p_clash = p_win.join(m_win.select(*EXPENSE_KEY), EXPENSE_KEY, "left_semi")

    def side(src: DataFrame, id_col: str, amount_col: str, date_col: str, fk_col: str, dim_ids: DataFrame,
             unknown: str, tag: str, winners: DataFrame, clashing: DataFrame | None) -> DataFrame:
        counted = (src.groupBy(id_col, amount_col, date_col, fk_col).agg(F.count(F.lit(1)).alias("n")))
        known = dim_ids.withColumn("_known", F.lit(True))
        won = winners.select(F.col("source_id").alias(id_col), F.lit(1).alias("_won"))
        status = counted.join(known, fk_col, "left").join(won, id_col, "left")
        if clashing is not None:
            status = status.join(clashing.select(F.col("source_id").alias(id_col),
                                                 F.lit(True).alias("_clash")), id_col, "left")
        else:
            status = status.withColumn("_clash", F.lit(None).cast("boolean"))
        won_n = F.coalesce(F.col("_won"), F.lit(0))
        reason = (F.when(F.col(date_col).isNull(), F.lit("null_date"))
                  .when(F.col("_known").isNull(), F.lit(unknown))
                  .otherwise(F.lit("key_clash")))
        # The winning copy of a payroll row whose key maintenance holds is lost to that clash.
        clash_rows = status.where(F.col("_clash") & (won_n == 1)).select(
            F.lit(tag).alias("source"), F.col(id_col).alias("source_id"), F.col(amount_col).alias("amount"),
            F.lit("clash_with_maintenance").alias("reason"), F.lit(1).cast("long").alias("n"))
        other = status.select(F.lit(tag).alias("source"), F.col(id_col).alias("source_id"),
                              F.col(amount_col).alias("amount"), reason.alias("reason"),
                              (F.col("n") - won_n).alias("n"))
        return other.unionByName(clash_rows)

    m = side(maintenance, "maintenance_id", "cost", "serviced_on", "vehicle_id",
             dim_veiculo.select(F.col("id_veiculo").alias("vehicle_id")).distinct(), "unknown_vehicle",
             EXPENSE_MAINTENANCE, m_win, None)
    p = side(payroll, "payment_id", "amount", "paid_on", "employee_id",
             dim_funcionario.select(F.col("id_funcionario").alias("employee_id")).distinct(),
             "unknown_employee", EXPENSE_PAYROLL, p_win, p_clash)
    return expand_multiplicity(m.unionByName(p).where(F.col("n") > 0), "n")


# Reference SQL of each fact load (see ``model.WAREHOUSE_SQL_CTES``).
FACT_REVENUE_SQL = "SELECT * FROM fato_receita"
FACT_EXPENSE_SQL = "SELECT * FROM fato_despesa"
FACT_EXPENSE_MAINTENANCE_SQL = """
SELECT id_calendario, id_funcionario, id_veiculo, valor_despesa, tipo_despesa, descricao, hora_compra
FROM maint_win"""
FACT_EXPENSE_PAYROLL_SQL = """
SELECT id_calendario, id_funcionario, id_veiculo, valor_despesa, tipo_despesa, descricao, hora_compra
FROM pay_win"""
EXPENSE_PLACEHOLDERS_SQL = """
SELECT COALESCE((SELECT min(employee_id) FROM admin_staff), (SELECT min(employee_id) FROM employee))
         AS employee_id,
       CASE WHEN (SELECT count(*) FROM admin_staff) > 0 THEN 'admin_staff'
            WHEN (SELECT count(*) FROM employee) > 0 THEN 'employee' ELSE 'none' END AS employee_source,
       COALESCE((SELECT min(vehicle_id) FROM vehicle), 1) AS vehicle_id,
       CASE WHEN (SELECT count(*) FROM vehicle) > 0 THEN 'vehicle' ELSE 'default' END AS vehicle_source"""
REVENUE_SKIPPED_TICKETS_SQL = """
, numbered AS (
  SELECT t.*, row_number() OVER (PARTITION BY paid_at, passenger_id, route_id) AS copy_no
  FROM ticket t),
reasons AS (
  SELECT n.paid_at, n.passenger_id, n.route_id,
    CASE WHEN n.paid_at IS NULL THEN 'null_paid_at'
         WHEN r.route_id IS NULL THEN 'unknown_route'
         WHEN a.address_id IS NULL THEN 'unknown_destination'
         WHEN NOT ra.valid THEN 'quarantined'
         WHEN w.route_id IS NULL OR n.copy_no > 1 THEN 'key_clash' END AS reason
  FROM numbered n
  LEFT JOIN route r ON n.route_id = r.route_id
  LEFT JOIN address a ON r.destination_id = a.address_id
  LEFT JOIN (SELECT DISTINCT paid_at, passenger_id, route_id, valid FROM rev_all) ra
         ON n.paid_at = ra.paid_at AND n.passenger_id = ra.passenger_id AND n.route_id = ra.route_id
  LEFT JOIN fato_receita_w w
         ON n.paid_at = w.paid_at AND n.passenger_id = w.id_passageiro AND n.route_id = w.route_id)
SELECT paid_at, passenger_id, route_id, reason FROM reasons WHERE reason IS NOT NULL"""
REVENUE_QUARANTINE_SQL = """
, judged AS (
  SELECT t.paid_at, t.passenger_id, t.route_id, r.origin_id, r.destination_id, r.fare,
    [x FOR x IN [
      CASE WHEN t.passenger_id NOT IN (SELECT id_passageiro FROM dim_passageiro) THEN 'dim_passageiro' END,
      CASE WHEN r.origin_id NOT IN (SELECT id_localidade FROM dim_localidade) THEN 'dim_localidade:origem' END,
      CASE WHEN r.destination_id NOT IN (SELECT id_localidade FROM dim_localidade) THEN 'dim_localidade:destino' END,
      CASE WHEN r.fare IS NULL THEN 'valor_receita' END] IF x IS NOT NULL] AS failures
  FROM ticket t JOIN route r ON t.route_id = r.route_id JOIN address a ON r.destination_id = a.address_id
  WHERE t.paid_at IS NOT NULL)
SELECT * FROM judged WHERE len(failures) > 0"""
EXPENSE_SKIPPED_ROWS_SQL = """
, m_rows AS (
  SELECT m.*, row_number() OVER (PARTITION BY maintenance_id) AS copy_no FROM maintenance m),
p_rows AS (
  SELECT p.*, row_number() OVER (PARTITION BY payment_id) AS copy_no FROM payroll p),
m_reason AS (
  SELECT 'MANUTENCAO' AS source, maintenance_id AS source_id, cost AS amount,
    CASE WHEN serviced_on IS NULL THEN 'null_date'
         WHEN vehicle_id NOT IN (SELECT id_veiculo FROM dim_veiculo) THEN 'unknown_vehicle'
         WHEN maintenance_id NOT IN (SELECT source_id FROM maint_win) OR copy_no > 1 THEN 'key_clash'
    END AS reason
  FROM m_rows),
p_reason AS (
  SELECT 'FUNCIONARIO' AS source, payment_id AS source_id, amount,
    CASE WHEN paid_on IS NULL THEN 'null_date'
         WHEN employee_id NOT IN (SELECT id_funcionario FROM dim_funcionario) THEN 'unknown_employee'
         WHEN payment_id NOT IN (SELECT source_id FROM pay_win) OR copy_no > 1 THEN 'key_clash'
         WHEN payment_id IN (SELECT p.source_id FROM pay_win p JOIN maint_win m
                               ON m.id_calendario = p.id_calendario AND m.id_funcionario = p.id_funcionario
                              AND m.id_veiculo = p.id_veiculo AND m.hora_compra = p.hora_compra)
           THEN 'clash_with_maintenance'
    END AS reason
  FROM p_rows)
SELECT * FROM m_reason WHERE reason IS NOT NULL
UNION ALL SELECT * FROM p_reason WHERE reason IS NOT NULL"""


def ticket_event_matches(ticket: DataFrame, route: DataFrame, address: DataFrame,
                         dim_evento: DataFrame) -> DataFrame:
    """Every (ticket row, matching event) before the revenue key collapses them.

    Matches are found per route first (a route meets the events of its destination on its
    start day), so the large ticket table is joined once, on ``route_id``; tickets with no
    match keep one row with a null event. Repeated ticket rows stay repeated.
    """
    dest = broadcast_if_small(address.select(F.col("address_id").alias("destination_id"), "city", "state"))
    events = dim_evento.select(F.col("cidade_evento").alias("city"), F.col("estado_evento").alias("state"),
                               F.col("data_evento").alias("trip_date"), "id_evento")
    routes = (route.select("route_id", "destination_id", X.timestamp_to_date("starts_at").alias("trip_date"))
              .join(dest, "destination_id")
              .join(events, ["city", "state", "trip_date"], "left")
              .select("route_id", "destination_id", "trip_date", "id_evento"))
    return (ticket.where(F.col("paid_at").isNotNull()).select("paid_at", "passenger_id", "route_id")
            .join(routes, "route_id")
            .select("paid_at", "passenger_id", "route_id", "destination_id", "trip_date", "id_evento"))


TICKET_EVENT_MATCHES_SQL = """
SELECT t.paid_at, t.passenger_id, t.route_id, r.destination_id, CAST(r.starts_at AS DATE) AS trip_date,
       e.id_evento
FROM ticket t JOIN route r ON t.route_id = r.route_id JOIN address a ON r.destination_id = a.address_id
LEFT JOIN dim_evento e ON e.cidade_evento = a.city AND e.estado_evento = a.state
                      AND e.data_evento = CAST(r.starts_at AS DATE)
WHERE t.paid_at IS NOT NULL"""
