import datetime as dt
from decimal import Decimal


from tiny import tiny_sources
from transit_dw.plans import dimensions as D
from transit_dw.plans import facts as FX
from transit_dw.plans.model import WarehouseModel
from transit_dw.plans.warehouse import warehouse_constraints

D1 = dt.datetime(2025, 2, 1, 9, 30, 0, 123456)
TRIP = dt.datetime(2025, 2, 2, 8, 0)
ADDR = [(1, "24000000", "Niterói", 10, "RJ", "Rua A", "x"), (2, "20000000", "Rio de Janeiro", 5, "RJ", "Rua B", "y"),
        (3, "24000001", "Niteroi", 1, "RJ", "Rua C", "z")]
PASS = [(1, "PASSAGEIRO AVULSO", "00000000000", None), (2, "Ana", "12345678901", dt.date(1990, 1, 1))]


def revenue(spark, **tables):
    m = WarehouseModel(tiny_sources(spark, **tables))
    return m, m.table("fato_receita")


def route(rid, start, dest, origin, fare="10.00"):
    return (rid, start, start + dt.timedelta(hours=2), Decimal(fare) if fare else None, 2, 1, dest, origin)


def event(day, name, city, state, category="Cultural"):
    return (day, name, city, state, category)


def test_paid_day_before_trip_gets_payment_key_and_trip_event(spark):
    m, fact = revenue(spark, address=ADDR, passenger=PASS, route=[route(10, TRIP, 1, 2)],
                      ticket=[(D1, 2, 10)], tourism_event=[event("2025-02-02", "Festa", "Niterói", "RJ")])
    row = fact.first()
    cal = {r.id_calendario: r.data_completa for r in m.table("dim_calendario").collect()}
    assert cal[row.id_calendario] == dt.date(2025, 2, 1)
    assert row.id_evento == 1 and row.hora_compra == "09:30:00.123456"
    assert row.valor_receita == Decimal("10.00") and row.id_forma_pagamento == 1


def test_two_events_one_row_lower_event_key(spark):
    evs = [event("2025-02-02", "B Festa", "Niterói", "RJ"), event("2025-02-02", "A Feira", "Niterói", "RJ")]
    m, fact = revenue(spark, address=ADDR, passenger=PASS, route=[route(10, TRIP, 1, 2)],
                      ticket=[(D1, 2, 10)], tourism_event=evs)
    keys = {r.nome_evento: r.id_evento for r in m.table("dim_evento").collect()}
    rows = fact.collect()
    assert len(rows) == 1 and rows[0].id_evento == keys["A Feira"] == 1


def test_event_at_origin_or_unaccented_city_does_not_attach(spark):
    evs = [event("2025-02-02", "Festa", "Rio de Janeiro", "RJ"), event("2025-02-02", "Festa", "Niteroi", "RJ"),
           event("2025-02-02", "Festa", "niterói", "RJ")]
    _, fact = revenue(spark, address=ADDR, passenger=PASS, route=[route(10, TRIP, 1, 2)],
                      ticket=[(D1, 2, 10)], tourism_event=evs)
    assert fact.first().id_evento is None


def test_one_passenger_two_routes_one_instant_keeps_lower_route(spark):
    _, fact = revenue(spark, address=ADDR, passenger=PASS,
                      route=[route(11, TRIP, 1, 2, "30.00"), route(10, TRIP, 2, 1, "20.00")],
                      ticket=[(D1, 2, 11), (D1, 2, 10), (D1, 2, 10)])
    rows = fact.collect()
    assert len(rows) == 1 and rows[0].valor_receita == Decimal("20.00") and rows[0].id_destino == 2


def test_payments_one_microsecond_apart_are_two_rows(spark):
    later = D1 + dt.timedelta(microseconds=1)
    _, fact = revenue(spark, address=ADDR, passenger=PASS, route=[route(10, TRIP, 1, 2)],
                      ticket=[(D1, 2, 10), (later, 2, 10)])
    assert fact.count() == 2


def test_tickets_failing_dimensions_are_quarantined_and_skipped(spark):
    m = WarehouseModel(tiny_sources(
        spark, address=ADDR, passenger=PASS,
        route=[route(10, TRIP, 1, 2), route(11, TRIP, 1, 99), route(12, TRIP, 1, 2, None), route(13, TRIP, 98, 2)],
        ticket=[(D1, 2, 10), (D1, 77, 10), (D1, 1, 11), (None, 2, 10), (D1, 2, 55), (D1, 2, 12), (D1, 1, 13),
                (D1, 2, 10)]))
    assert m.table("fato_receita").count() == 1
    skipped = FX.revenue_skipped_tickets(**m.revenue_inputs())
    reasons = sorted((r.passenger_id, r.route_id, r.reason) for r in skipped.collect())
    assert reasons == [(1, 11, "quarantined"), (1, 13, "unknown_destination"), (2, 10, "key_clash"),
                       (2, 10, "null_paid_at"), (2, 12, "quarantined"), (2, 55, "unknown_route"),
                       (77, 10, "quarantined")]


def test_calendar_uses_observed_dates_only(spark):
    late = dt.datetime(2025, 2, 2, 23, 0)
    m = WarehouseModel(tiny_sources(spark, route=[(1, late, late + dt.timedelta(hours=3), None, 2, 1, 1, 1)],
                                    passenger=[(1, "A", "1", dt.date(1900, 1, 1))]))
    assert [r.data_completa for r in m.table("dim_calendario").collect()] == [dt.date(2025, 2, 2)]


MAINT = [(1, "Troca de óleo", dt.date(2025, 3, 1), 100.0, 7), (2, "Pneus", dt.date(2025, 3, 1), 50.0, 7),
         (2, "Pneus", dt.date(2025, 3, 1), 50.0, 7), (3, "Freio", None, 30.0, 7), (4, "Motor", dt.date(2025, 3, 2), 1.005, 99)]
VEH = [(7, "Ônibus", "ABC1234", None), (8, "Onibus", "ABC1235", "Urbano")]
EMP = [(5, "Bia", "11111111111", Decimal("3000.00")), (6, "Caio", "22222222222", Decimal("2500.00"))]


def test_expense_keeps_first_cost_per_vehicle_day(spark):
    m = WarehouseModel(tiny_sources(spark, maintenance=MAINT, vehicle=VEH, employee=EMP, admin_staff=[(6,)]))
    rows = m.table("fato_despesa").collect()
    assert [(r.id_veiculo, r.valor_despesa, r.id_funcionario, r.tipo_despesa, r.hora_compra) for r in rows] == [
        (7, Decimal("100.00"), 6, "MANUTENCAO", "12:00:00.000000")]
    emp, veh = m.placeholder_values()
    skipped = FX.expense_skipped_rows(m.sources.maintenance, m.sources.payroll, m.table("dim_veiculo"),
                                      m.table("dim_funcionario"), m.table("dim_calendario"), emp, veh)
    got = sorted((r.source_id, r.reason) for r in skipped.collect())
    assert got == [(2, "key_clash"), (2, "key_clash"), (3, "null_date"), (4, "unknown_vehicle")]


def test_payroll_clashing_with_maintenance_is_skipped(spark):
    pay = [(10, 1000.005, 10.0, dt.date(2025, 3, 1), 6), (11, 900.0, 9.0, dt.date(2025, 3, 1), 5)]
    m = WarehouseModel(tiny_sources(spark, maintenance=MAINT[:1], payroll=pay, vehicle=VEH, employee=EMP,
                                    admin_staff=[(6,)]))
    rows = sorted((r.tipo_despesa, r.id_funcionario, r.id_veiculo, r.valor_despesa) for r in m.table("fato_despesa").collect())
    # Placeholder vehicle 7 and employee 6 meet on 2025-03-01: only the maintenance row stays.
    assert rows == [("FUNCIONARIO", 5, 7, Decimal("900.00")), ("MANUTENCAO", 6, 7, Decimal("100.00"))]


def test_placeholders_without_admins_or_vehicles(spark):
    m = WarehouseModel(tiny_sources(spark, employee=EMP,
                                    payroll=[(10, 1.0, 0.1, dt.date(2025, 3, 1), 5)]))
    emp, veh = m.placeholder_values()
    assert (emp, veh) == (5, 1)
    summary = {(r.table_name, r.constraint): r.violations for r in warehouse_constraints(m.all_tables()).collect()}
    assert summary[("fato_despesa", "foreign_key:id_veiculo")] == 1
    assert summary[("fato_despesa", "foreign_key:id_funcionario")] == 0


def test_dimensions_copy_values_and_quarantine_over_long(spark):
    veh = VEH + [(9, "Van ", "ABCD12345", None)]
    load = D.dim_vehicle(spark.createDataFrame(veh, "vehicle_id long, vehicle_type string, plate string, description string"))
    assert sorted(r.tipo_veiculo for r in load.added.collect()) == ["Onibus", "Ônibus"]
    assert [r.reason for r in load.quarantine.collect()] == ["too_long:placa_veiculo"]


def test_dimension_repeated_id_smallest_row_wins(spark):
    emp = [(5, "Bia", "11111111111", Decimal("1")), (5, "Ana", "99999999999", Decimal("2"))]
    got = D.dim_employee(spark.createDataFrame(emp, "employee_id long, name string, cpf string, salary decimal(20,2)"))
    assert [(r.id_funcionario, r.nome_funcionario) for r in got.added.collect()] == [(5, "Ana")]


def test_event_dimension_defaults_and_keeps_repeats(spark):
    evs = [("2025-01-02", "Feira", "Rio", "RJ", None), ("2025-01-02", "Feira", "Rio", "RJ", None),
           ("2025-01-01", "Zeca", "Rio", "RJ", ""), ("2025-02-31", "Bad", "Rio", "RJ", "X"),
           ("2025-01-01", "Festa", "", "RJ", "Cultural")]
    load = D.dim_event(spark.createDataFrame(evs, "event_date string, event_name string, city string, state string, category string"))
    got = sorted((r.id_evento, r.nome_evento, r.cidade_evento, r.categoria_evento) for r in load.added.collect())
    assert got == [(1, "Festa", "", "Cultural"), (2, "Zeca", "Rio", "Não informado"),
                   (3, "Feira", "Rio", "Não informado"), (4, "Feira", "Rio", "Não informado")]
    assert [r.reason for r in load.quarantine.collect()] == ["bad_date"]


def test_refresh_never_changes_stored_rows(spark):
    s = tiny_sources(spark, employee=[(5, "Bia", "11111111111", Decimal("1"))])
    first = WarehouseModel(s)
    stored = {n: first.table(n) for n in ["dim_funcionario"]}
    renamed = tiny_sources(spark, employee=[(5, "Beatriz", "11111111111", Decimal("1")),
                                           (6, "Caio", "22222222222", Decimal("1"))])
    second = WarehouseModel(renamed, stored=stored)
    assert sorted((r.id_funcionario, r.nome_funcionario) for r in second.table("dim_funcionario").collect()) == [
        (5, "Bia"), (6, "Caio")]
    assert second.added("dim_funcionario").count() == 1


def test_payment_methods_fixed_order(spark):
    got = [(r.id_forma_pagamento, r.forma_pagamento) for r in D.dim_payment_method(spark).added.orderBy("id_forma_pagamento").collect()]
    assert got == [(1, "Dinheiro"), (2, "Cartão Débito"), (3, "Cartão Crédito"), (4, "PIX"), (5, "App Pagamento")]
