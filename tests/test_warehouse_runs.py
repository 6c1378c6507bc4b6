import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir
from oracle_compare import rows_of_spark
from tiny import tiny_sources
from transit_dw.operators.quality import ConstraintViolation
from transit_dw.plans import warehouse as WH
from transit_dw.plans.model import WarehouseModel
from transit_dw.sources.operational import Sources
from transit_dw.tables import WAREHOUSE, WAREHOUSE_ORDER


def snapshot(store):
    return {n: sorted(rows_of_spark(df, list(WAREHOUSE[n].column_names)))
            for n, df in store.tables().items() if n in WAREHOUSE}


def test_build_twice_gives_the_same_published_tables(spark, scratch):
    src = Sources(spark, data_dir("sf0.001"))
    counts = {r.table_name: r.row_count for r in WH.build_warehouse(src, f"{scratch}/a").collect()}
    assert set(counts) == set(WAREHOUSE_ORDER)
    WH.build_warehouse(src, f"{scratch}/b", export=False)
    a, b = WH.WarehouseStore(spark, f"{scratch}/a"), WH.WarehouseStore(spark, f"{scratch}/b")
    assert snapshot(a) == snapshot(b)
    assert {n: len(rows) for n, rows in snapshot(a).items()} == counts
    exported = spark.read.option("header", True).csv(f"{scratch}/a/exports/*/fato_receita")
    assert exported.columns == list(WAREHOUSE["fato_receita"].column_names)


def test_unpublished_run_is_invisible_and_strict_mode_blocks_publishing(spark, scratch):
    good = tiny_sources(spark, employee=[(5, "Bia", "11111111111", Decimal("1"))],
                        vehicle=[(7, "Van", "ABC1234", None)],
                        payroll=[(10, 1.0, 0.1, dt.date(2025, 3, 1), 5)])
    root = f"{scratch}/wh"
    WH.build_warehouse(good, root, export=False)
    store = WH.WarehouseStore(spark, root)
    version, _ = store.current()
    before = snapshot(store)
    # No vehicles: the payroll placeholder vehicle 1 breaks the expense foreign key.
    bad = tiny_sources(spark, employee=[(5, "Bia", "11111111111", Decimal("1"))],
                       payroll=[(11, 2.0, 0.2, dt.date(2025, 3, 2), 5)])
    with pytest.raises(ConstraintViolation):
        WH.build_warehouse(bad, root, strict=True, export=False)
    assert store.current()[0] == version and snapshot(store) == before


def test_refresh_adds_only_new_keys(spark, scratch):
    emp = [(5, "Bia", "11111111111", Decimal("1")), (6, "Caio", "22222222222", Decimal("1"))]
    veh = [(7, "Van", "ABC1234", None)]
    addr = [(1, "24000000", "Niterói", 1, "RJ", "Rua A", "x"), (2, "20000000", "Rio", 1, "RJ", "Rua B", "y")]
    pas = [(2, "Ana", "12345678901", None), (3, "Rui", "12345678902", None)]
    ev = [("2025-02-02", "Festa", "Niterói", "RJ", "Cultural")]
    r1 = (10, dt.datetime(2025, 2, 2, 8), dt.datetime(2025, 2, 2, 9), Decimal("10.00"), 5, 7, 1, 2)
    r2 = (11, dt.datetime(2025, 3, 5, 8), dt.datetime(2025, 3, 5, 9), Decimal("12.00"), 5, 7, 2, 1)
    t1 = (dt.datetime(2025, 2, 1, 10), 2, 10)
    t2 = (dt.datetime(2025, 3, 1, 10), 3, 11)
    m1 = (1, "Pneus", dt.date(2025, 2, 10), 100.0, 7)
    m2 = (2, "Freio", dt.date(2025, 1, 15), 50.0, 7)
    first = tiny_sources(spark, employee=emp, vehicle=veh, address=addr, passenger=pas, tourism_event=ev,
                         route=[r1], ticket=[t1], maintenance=[m1], admin_staff=[(6,)])
    root = f"{scratch}/wh"
    WH.build_warehouse(first, root, export=False)
    store = WH.WarehouseStore(spark, root)
    before = snapshot(store)
    # The second run sees more rows, a renamed employee and a new lowest admin id.
    emp2 = [(5, "Beatriz", "11111111111", Decimal("1"))] + emp[1:] + [(4, "Duda", "33333333333", Decimal("1"))]
    full = tiny_sources(spark, employee=emp2, vehicle=veh, address=addr, passenger=pas, tourism_event=ev,
                        route=[r1, r2], ticket=[t1, t2], maintenance=[m1, m2], admin_staff=[(6,), (4,)])
    out = {r.table_name: (r.row_count, r.rows_added) for r in WH.refresh_warehouse(full, root).collect()}
    after = snapshot(store)
    for name, rows in before.items():
        assert set(rows) <= set(after[name]), name
    assert out["dim_evento"] == (1, 0) and out["dim_funcionario"] == (3, 1)
    assert out["fato_receita"] == (2, 1) and out["fato_despesa"] == (2, 1)
    cal = dict((r.data_completa, r.id_calendario) for r in store.tables()["dim_calendario"].collect())
    old_max = max(k for k in cal.values() if (k,) in {(x[0],) for x in before["dim_calendario"]})
    new = sorted((d, k) for d, k in cal.items() if k > old_max)
    assert [k for _, k in new] == list(range(old_max + 1, old_max + 1 + len(new)))
    assert [d for d, _ in new] == sorted(d for d, _ in new)
    assert {r.id_funcionario for r in store.tables()["fato_despesa"].collect()} == {6}
    names = {r.id_funcionario: r.nome_funcionario for r in store.tables()["dim_funcionario"].collect()}
    assert names[5] == "Bia"
    again = {r.table_name: r.rows_added for r in WH.refresh_warehouse(full, root).collect()}
    assert set(again.values()) == {0}


def test_export_round_trip_is_exact(spark, scratch):
    tables = WarehouseModel(Sources(spark, data_dir("odd"))).all_tables()
    result = WH.export_round_trip(spark, tables, f"{scratch}/export")
    assert all(r.round_trip_equal for r in result.collect())
    assert {r.table_name for r in result.collect()} == set(WAREHOUSE_ORDER)


def test_refresh_job_uses_the_configured_root(spark, scratch):
    from transit_dw import jobs

    spark.conf.set("transit_dw.warehouse.root", f"{scratch}/wh")
    try:
        built = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, data_dir("sf0.001")).collect()}
        refreshed = {r.table_name: (r.row_count, r.rows_added)
                     for r in jobs.refresh_warehouse(spark, data_dir("sf0.001")).collect()}
        assert refreshed == {n: (c, 0) for n, c in built.items()}
    finally:
        spark.conf.unset("transit_dw.warehouse.root")


def test_one_table_is_written_with_its_quarantine(spark, scratch):
    at = dt.datetime(2025, 2, 2, 8)
    address = [(1, "24000000", "Niterói", 1, "RJ", "Rua A", "x")]
    route = [(10, at, at, Decimal("10.00"), 5, 7, 1, 1), (11, at, at, None, 5, 7, 1, 1)]
    # Passenger 2 is known, 9 isn't; route 11 has no fare, and route 12 doesn't exist.
    ticket = [(at, 2, 10), (at, 2, 11), (at, 9, 10), (at, 2, 12), (at, None, 10), (None, 9, 10)]
    src = tiny_sources(spark, address=address, route=route, ticket=ticket,
                       passenger=[(2, "Ana", "12345678901", None), (3, "Rui", "123456789012", None)])
    got = WH.load_table(src, "fato_receita", f"{scratch}/wh")
    written = spark.read.parquet(f"{scratch}/wh/loads/*/fato_receita")
    assert [(r.id_passageiro, r.valor_receita) for r in written.collect()] == [(2, Decimal("10.00"))]
    assert rows_of_spark(got, got.columns) == rows_of_spark(written, got.columns)
    rejected = spark.read.parquet(f"{scratch}/wh/quarantine/*/fato_receita").collect()
    assert sorted((r.id_passageiro or 0, r.route_id) for r in rejected) == [(0, 10), (2, 11), (9, 10)]
    WH.load_table(src, "dim_passageiro", f"{scratch}/people")
    assert spark.read.parquet(f"{scratch}/people/loads/*/dim_passageiro").count() == 1
    assert spark.read.parquet(f"{scratch}/people/quarantine/*/dim_passageiro").count() == 1


def test_a_repeated_key_blocks_publishing_and_a_missing_placeholder_does_not(spark, scratch):
    src = tiny_sources(spark, employee=[(5, "Bia", "11111111111", Decimal("1"))],
                       payroll=[(11, 2.0, 0.2, dt.date(2025, 3, 2), 5)])
    WH.build_warehouse(src, scratch, export=False)
    store = WH.WarehouseStore(spark, scratch)
    assert "fato_despesa" in store.register_views()
    assert spark.sql("SELECT id_veiculo FROM fato_despesa").first()[0] == 1
    version, paths = store.current()
    again = spark.createDataFrame(store.tables()["dim_funcionario"].collect())
    again.write.mode("append").parquet(paths["dim_funcionario"][0])
    with pytest.raises(ConstraintViolation, match="dim_funcionario unique"):
        WH.refresh_warehouse(src, scratch)
    assert store.current()[0] == version
