"""Loading a dump under its constraints, and history across dumps, on hand-worked rows and whole tables."""

import datetime as dt

import pytest

from conftest import data_dir
from tiny import tiny_sources
from transit_dw.operators.quality import constraint_summary
from transit_dw.plans import dumps as DU
from transit_dw.sources.operational import Sources
from transit_dw.tables import OPERATIONAL

DAY = dt.datetime(2025, 1, 1)


def test_rows_that_depend_on_rejected_rows_are_rejected(spark, scratch):
    # Made-up people: 2 repeats the tax id of 1, 3 has one that is too long, 4 has no birthday.
    born = dt.date(1990, 1, 1)
    people = [(1, "Ana", "111.222.333-44", born), (2, "Ana", "11122233344", born), (3, "Rui", "123456789012", born), (4, "Eva", "5", None), (5, "Leo", "6", born)]
    places = [(1, "24000000", "Niterói", 1, "RJ", "Rua A", "x")]
    wishes = [("Origem", DAY, 5, 1), ("Destino", DAY - dt.timedelta(1), 5, 1), ("Origem", None, 5, 1), ("Origem", DAY, 2, 1), ("Origem", DAY, 5, 9)]
    src = tiny_sources(spark, passenger=people, address=places, passenger_address=[(1, 1), (1, 1), (1, 1), (1, 2), (1, 3)], route_suggestion=wishes,
                       vehicle=[(1, "Van", "abc-1234567", None), (2, "Van", "abc1234", "x")])
    got = sorted(tuple(r) for r in DU.import_operational_dump(src, f"{scratch}/dump").collect())
    assert got == sorted([
        ("passenger", "2", "unique"), ("passenger", "3", "limit"), ("passenger", "4", "not_null"), ("vehicle", "2", "unique"),
        ("passenger_address", "1|1", "unique"), ("passenger_address", "1|1", "unique"), ("passenger_address", "2|1", "foreign_key"),
        ("passenger_address", "3|1", "foreign_key"), ("route_suggestion", "5|1", "unique"), ("route_suggestion", "5|1", "not_null"),
        ("route_suggestion", "2|1", "foreign_key"), ("route_suggestion", "5|9", "foreign_key")])
    assert [r.direction for r in Sources(spark, f"{scratch}/dump").route_suggestion.collect()] == ["Destino"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_loaded_dump_has_no_violations_and_loses_no_row(spark, scratch, scale):
    src, new = Sources(spark, data_dir(scale)), Sources(spark, f"{scratch}/dump")
    rejected = {r.table_name: r["count"] for r in DU.import_operational_dump(src, new.folder).groupBy("table_name").count().collect()}
    tables = {t: new.get(t) for t in OPERATIONAL}
    assert constraint_summary(tables, OPERATIONAL).where("violations > 0").count() == 0
    for table in OPERATIONAL:
        assert tables[table].count() + rejected.get(table, 0) == src.get(table).count()


def test_history_keeps_every_version(spark, scratch):
    def dump(*employees):
        return tiny_sources(spark, employee=[(i, name, "1", None) for i, name in employees], vehicle=[(7, "Van", "ABC1D23", None)])

    path = f"{scratch}/history"
    DU.create_history(spark, path)
    DU.record_dump(dump((1, "Ana"), (2, "Rui"), (3, None)), "2025-01-01", path)
    for _ in range(2):  # the second time adds nothing
        DU.record_dump(dump((1, "Ana Lima"), (3, None), (4, "Eva")), "2025-02-01", path)
    DU.record_dump(dump((1, "Ana Lima"), (2, "Rui"), (3, None)), "2025-03-01", path)
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    got = {(r.id, r.row_values[0], r.valid_from, r.valid_to) for r in DU.read_history(spark, path).collect()}
    assert got == {(1, "Ana", jan, feb), (1, "Ana Lima", feb, None), (2, "Rui", jan, feb), (2, "Rui", mar, None), (3, None, jan, None),
                   (4, "Eva", feb, mar), (7, "Van", jan, None)}
    assert DU.read_history(spark, path).count() == len(got)


def test_rows_of_a_dump_are_not_shuffled_to_the_tables_they_refer_to(spark, scratch, monkeypatch):
    plans = []
    written = DU.materialize
    monkeypatch.setattr(DU, "materialize", lambda df: plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())) or written(df))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("transit_dw.broadcast.maxRows", "100")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        DU.import_operational_dump(Sources(spark, data_dir("sf0.001")), f"{scratch}/dump")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("transit_dw.broadcast.maxRows")
    tickets = [plan for columns, plan in plans if columns == ["paid_at", "passenger_id", "route_id", "reason"]]
    assert len(tickets) == 1 and "hashpartitioning" not in tickets[0]
