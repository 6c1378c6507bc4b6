"""Corrections of stored revenue rows, version differences and tables by name, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir
from oracle_compare import rows_of_spark
from tiny import tiny_sources
from transit_dw.plans import corrections as CR
from transit_dw.plans import warehouse as WH
from transit_dw.sources.operational import Sources
from transit_dw.tables import WAREHOUSE

NOON = dt.datetime(2025, 2, 1, 12)
EVENTS = [("2025-02-02", "Festa", "Niterói", "RJ", "Cultural"), ("2025-02-05", "Feira", "Rio", "RJ", None)]


def small(spark, events, payments=(), extra_tickets=()):
    """Trip 10 and 12 reach Niterói on the day of Festa, trip 11 reaches Rio a day before Feira."""
    def route(i, day, destination, fare):
        return i, dt.datetime(2025, 2, day, 8), dt.datetime(2025, 2, day, 9), Decimal(fare), 5, 7, destination, 1
    return tiny_sources(
        spark, employee=[(5, "Bia", "11111111111", Decimal("1"))], vehicle=[(7, "Van", "ABC1234", None)],
        address=[(1, "24000000", "Niterói", 1, "RJ", "Rua A", "x"), (2, "20000000", "Rio", 1, "RJ", "Rua B", "y")],
        passenger=[(2, "Ana", "12345678901", None), (3, "Rui", "12345678902", None)],
        route=[route(10, 2, 1, "10.00"), route(11, 4, 2, "11.00"), route(12, 2, 1, "12.00")],
        # Passenger 2 buys trips 11 and 12 at once: trip 11 holds the key, so the event of trip 12 doesn't count.
        ticket=[(NOON, 3, 10), (NOON, 2, 11), (NOON, 2, 12), (NOON + dt.timedelta(hours=1), 2, 12), *extra_tickets],
        tourism_event=list(events), ticket_payment=list(payments))


def content(store, name):
    return sorted(rows_of_spark(store.tables()[name], list(WAREHOUSE[name].column_names)), key=str)


def test_late_events_are_attached_once(spark, scratch):
    WH.build_warehouse(small(spark, EVENTS[1:]), f"{scratch}/late", export=False)
    WH.build_warehouse(small(spark, EVENTS), f"{scratch}/full", export=False)
    store, full = WH.WarehouseStore(spark, f"{scratch}/late"), WH.WarehouseStore(spark, f"{scratch}/full")
    changed = CR.backfill_revenue_events(small(spark, EVENTS), store.root)
    assert sorted((r.id_passageiro, r.hora_compra[:5], str(r.valor_receita), r.id_evento) for r in changed.collect()) == [
        (2, "13:00", "12.00", 2), (3, "12:00", "10.00", 2)]   # Feira was stored first, so Festa has key 2
    fact = [r[:-1] for r in content(full, "fato_receita")]
    assert [r[:-1] for r in content(store, "fato_receita")] == fact and len(fact) == 3
    version = store.current()[0]
    assert CR.backfill_revenue_events(small(spark, EVENTS), store.root).isEmpty() and store.current()[0] == version
    difference = WH.published_changes(store, version - 1, version).collect()
    assert sorted(r.table_name for r in difference) == ["dim_evento", "fato_receita", "fato_receita"]


def test_a_ticket_bought_later_does_not_lend_its_event(spark, scratch):
    WH.build_warehouse(small(spark, []), scratch, export=False)
    # Trip 10 would win the key of passenger 2 now, but the stored row is that of trip 11.
    later = small(spark, EVENTS, extra_tickets=[(NOON, 2, 10)])
    changed = CR.backfill_revenue_events(later, scratch).collect()
    assert sorted((r.id_passageiro, r.hora_compra[:5]) for r in changed) == [(2, "13:00"), (3, "12:00")]


def test_late_events_find_their_rows_without_the_tickets(spark, scratch):
    WH.build_warehouse(small(spark, []), scratch, export=False)
    full = small(spark, EVENTS)
    # The files of the fact name each row's trip, so a backfill needs no ticket, however few or many trips have an event.
    no_tickets = full.with_tables(ticket=full.ticket.limit(0))
    spark.conf.set("transit_dw.broadcast.maxRows", "0")
    try:
        changed = CR.backfill_revenue_events(no_tickets, scratch).collect()
        assert CR.backfill_revenue_events(no_tickets, scratch).isEmpty()
    finally:
        spark.conf.unset("transit_dw.broadcast.maxRows")
    assert sorted((r.id_passageiro, r.hora_compra[:5]) for r in changed) == [(2, "13:00"), (3, "12:00")]
    assert len(content(WH.WarehouseStore(spark, scratch), "fato_receita")) == 3


def test_a_stop_before_publishing_leaves_the_old_tables_and_a_rerun_ends_the_same(spark, scratch, monkeypatch):
    full = Sources(spark, data_dir("sf0.001"))
    early = full.with_tables(tourism_event=full.tourism_event.where("event_date < '2025-01-01'"))
    store = WH.WarehouseStore(spark, scratch)
    WH.build_warehouse(early, scratch, export=False)
    before = {n: content(store, n) for n in ("dim_evento", "fato_receita")}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(WH.WarehouseStore, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            CR.backfill_revenue_events(full, scratch)
    assert {n: content(store, n) for n in before} == before
    CR.backfill_revenue_events(full, scratch)
    WH.build_warehouse(full, f"{scratch}/fresh", export=False)
    fresh = WH.WarehouseStore(spark, f"{scratch}/fresh")
    for name in before:
        assert content(store, name) == content(fresh, name) != before[name]


def test_only_files_with_changed_rows_are_written_anew(spark, scratch):
    columns = WAREHOUSE["fato_receita"].schema
    rows = [(day, 1, 2, 1, 2, Decimal("5.00"), "12:00:00.000000", None) for day in range(1, 9)]
    spark.createDataFrame(rows, columns).repartitionByRange(4, "id_calendario").write.parquet(f"{scratch}/a")
    spark.createDataFrame([(9, *rows[0][1:])], columns).coalesce(1).write.parquet(f"{scratch}/b")
    store, paths = WH.WarehouseStore(spark, scratch), [f"{scratch}/a", f"{scratch}/b"]
    for day, number in ((3, 0), (4, 1)):  # the second change meets files named one by one
        change = spark.createDataFrame([(day, 2, "12:00:00.000000", 77)], "id_calendario long, id_passageiro long, hora_compra string, id_evento long")
        new = CR.rewrite_column(store, "fato_receita", paths, change, ["id_calendario", "id_passageiro", "hora_compra"], "id_evento", f"{scratch}/c{number}")
        assert f"{scratch}/b" in new and new[-1] == f"{scratch}/c{number}"
        paths = new
    assert spark.read.parquet(f"{scratch}/c0").count() < 8
    got = {r.id_calendario: r.id_evento for r in store.read("fato_receita", paths).collect()}
    assert got == {day: 77 if day in (3, 4) else None for day in range(1, 10)} and store.read("fato_receita", paths).count() == 9


def test_recorded_payment_methods_replace_cash(spark, scratch):
    payments = [(NOON, 3, " pix"), (NOON, 3, "App Pagamento"), (NOON, 3, " pix"),              # two methods: the lowest key
                (NOON, 2, "CARTAO DEBITO"), (NOON, 2, "Vale-transporte"),                       # one is unknown
                (NOON + dt.timedelta(hours=1), 2, "Dinheiro"), (NOON, 9, "PIX"), (None, 2, None)]  # cash stays; no such row
    src = small(spark, EVENTS, payments)
    WH.build_warehouse(src, scratch, export=False)
    store = WH.WarehouseStore(spark, scratch)
    before = content(store, "fato_receita")
    changed = CR.apply_payment_methods(src.ticket_payment, scratch)
    assert sorted((r.id_passageiro, str(r.valor_receita), r.id_forma_pagamento) for r in changed.collect()) == [(2, "11.00", 2), (3, "10.00", 4)]
    after = content(store, "fato_receita")
    assert sorted((r[0], *r[2:]) for r in after) == sorted((r[0], *r[2:]) for r in before)
    assert sorted(r[1] for r in after) == [1, 2, 4]
    rejected = spark.read.parquet(f"{scratch}/quarantine/*/ticket_payment").collect()
    assert sorted((r.passenger_id, r.reason) for r in rejected) == [(2, "no revenue row"), (2, "unknown method"), (9, "no revenue row")]
    assert CR.apply_payment_methods(src.ticket_payment, scratch).isEmpty()


def test_a_refresh_is_the_difference_of_two_versions(spark, scratch):
    full = Sources(spark, data_dir("sf0.001"))
    store = WH.WarehouseStore(spark, scratch)
    WH.build_warehouse(full.with_tables(ticket=full.ticket.where("paid_at < '2025-01-01'")), scratch, export=False)
    added = {r.table_name: r.rows_added for r in WH.refresh_warehouse(full, scratch).collect()}
    changes = WH.published_changes(store, 1, 2)
    assert {r.table_name: r["count"] for r in changes.groupBy("table_name").count().collect()} == {n: c for n, c in added.items() if c}
    one = changes.where("table_name = 'fato_receita'").first()
    assert one.row_key == "|".join([one.row_values[0], one.row_values[2], one.row_values[6]])
    WH.refresh_warehouse(full, scratch)
    assert WH.published_changes(store, 2, 3).isEmpty()


def test_tables_by_name_stay_at_one_version(spark, scratch):
    WH.build_warehouse(small(spark, EVENTS[:1]), scratch, export=False)
    store = WH.WarehouseStore(spark, scratch)
    assert store.register_views("test_transit") == sorted(WAREHOUSE)
    CR.backfill_revenue_events(small(spark, EVENTS), scratch)
    assert spark.sql("SELECT * FROM dim_evento").count() == spark.sql("SELECT * FROM test_transit.dim_evento").count() == 1
    shown = spark.sql("SELECT * FROM test_transit.receita_detalhada").collect()
    assert sorted(((r.nome_passageiro, r.destino_municipio, r.nome_evento, r.forma_pagamento) for r in shown), key=str) == [
        ("Ana", "Niterói", "Festa", "Dinheiro"), ("Ana", "Rio", None, "Dinheiro"), ("Rui", "Niterói", "Festa", "Dinheiro")]
    store.register_views("test_transit")
    assert spark.sql("SELECT * FROM test_transit.dim_evento").count() == 2


def test_revenue_rows_meet_passengers_before_they_get_texts(spark):
    for name, table in WAREHOUSE.items():
        empty = [(None,) * len(table.column_names)]
        spark.createDataFrame(empty, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)).createOrReplaceTempView(name)
    try:
        plan = spark.sql(WH.REVENUE_DETAILS_SQL)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for name in WAREHOUSE:
            spark.catalog.dropTempView(name)
    assert "id_passageiro" in [line for line in plan.splitlines() if "Join LeftOuter" in line][-1]   # the innermost join
