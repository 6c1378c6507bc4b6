import datetime as dt
import json
from decimal import Decimal

from tiny import tiny_sources
from transit_dw.operators import quality as Q
from transit_dw.plans import operational as OP
from transit_dw.session import work_path
from transit_dw.tables import OPERATIONAL


def test_constraint_summary_finds_injected_violations(spark):
    veh = spark.createDataFrame([(1, "Van", "ABC1234", None), (1, "Van", "ABC12345", None), (2, None, "XYZ0000", "d")],
                                "vehicle_id long, vehicle_type string, plate string, description string")
    maint = spark.createDataFrame([(10, "x", None, 1.0, 1), (11, "y", None, 2.0, 99), (12, "z", None, 3.0, None)],
                                  "maintenance_id long, description string, serviced_on date, cost double, vehicle_id long")
    summary = Q.constraint_summary({"vehicle": veh, "maintenance": maint},
                                   {"vehicle": OPERATIONAL["vehicle"], "maintenance": OPERATIONAL["maintenance"]})
    got = {(r.table_name, r.constraint): r.violations for r in summary.collect()}
    assert got == {("vehicle", "not_null:vehicle_type"): 1, ("vehicle", "limit:plate"): 1,
                   ("vehicle", "unique:vehicle_id"): 2, ("maintenance", "not_null:serviced_on"): 3,
                   ("maintenance", "not_null:vehicle_id"): 1, ("maintenance", "foreign_key:vehicle_id"): 1}


def test_violating_rows_lists_broken_constraints(spark):
    emp = spark.createDataFrame([(1, "A" * 101, "111", Decimal("1")), (2, "B", "111", Decimal("1")), (3, "C", "333", None)],
                                "employee_id long, name string, cpf string, salary decimal(20,2)")
    rows = Q.violating_rows(emp, OPERATIONAL["employee"], {"employee": emp})
    got = sorted((r.employee_id, sorted(r.broken)) for r in rows.collect())
    assert got == [(1, ["limit:name", "unique:cpf"]), (2, ["unique:cpf"]), (3, ["not_null:salary"])]


def test_limit_and_orphan_counts(spark):
    addr = spark.createDataFrame([(1, "123456789", "RJ"), (2, "12345678", "rjx"), (3, "1", "SP")],
                                 "address_id long, postcode string, state string")
    lim = {(r.column_name, r.violating_rows, r.max_length)
           for r in Q.limit_violations(addr, OPERATIONAL["address"], ["postcode", "state"]).collect()}
    assert lim == {("postcode", 1, 9), ("state", 1, 3)}
    child = spark.createDataFrame([(1,), (5,), (5,), (None,), (6,)], "a long")
    parent = spark.createDataFrame([(1,)], "b long")
    row = Q.orphan_counts(child, "a", parent, "b").first()
    assert (row.orphan_rows, row.orphan_values) == (3, 2)


def test_shared_tax_ids_and_plates(spark):
    p = spark.createDataFrame([(1, "N", "012.345.678-90", None), (2, "M", "01234567890", None), (2, "M", "01234567890", None),
                               (3, "O", "99999999999", None)], "passenger_id long, name string, cpf string, born_on date")
    got = sorted(tuple(r) for r in OP.duplicate_cpf_passengers(p).collect())
    assert got == [(1, "01234567890", 1, 2), (2, "01234567890", 1, 2)]
    v = spark.createDataFrame([(5, "Van", "abc-1234", None), (6, "Van", "ABC1234X", None), (7, "Van", "ABD1234", None)],
                              "vehicle_id long, vehicle_type string, plate string, description string")
    assert sorted((r.vehicle_id, r.first_id) for r in OP.duplicate_plates(v).collect()) == [(5, 5), (6, 5)]


def test_violating_rows_keep_all_values_and_add_up_to_the_summary(spark):
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 678_901)
    src = tiny_sources(spark, ticket=[(at, 2, 10), (at, 2, 10), (None, 3, 11), (at, 9, 10)], route=[(10, at, at, None, 1, 1, 1, 1)],
                       passenger=[(2, "Ana", "1", None), (3, "Rui", "2", dt.date(1990, 1, 1))])
    violating = OP.quarantine_violations({t: src.get(t) for t in OP.CHECKED_TABLES}, work_path(spark, "quarantine"))
    rows = [r for r in OP.violation_rows(violating).collect() if r.table_name == "ticket"]
    assert sorted((r.row_key, *r.constraints) for r in rows) == [
        ("2|10", "unique:passenger_id,route_id"), ("2|10", "unique:passenger_id,route_id"),
        ("3|11", "foreign_key:route_id", "not_null:paid_at"), ("9|10", "foreign_key:passenger_id")]
    assert json.loads(next(r for r in rows if r.row_key == "9|10").row_values) == {
        "paid_at": "2025-01-02T03:04:05.678901", "passenger_id": 9, "route_id": 10}
    summary = {(r.table_name, r.constraint): r.violations for r in OP.violation_summary(violating).collect()}
    assert summary["ticket", "unique:passenger_id,route_id"] == 2 and summary["passenger", "not_null:born_on"] == 1
    assert summary["route", "not_null:fare"] == 1 and ("passenger", "unique:cpf") not in summary


def test_keys_of_several_columns_are_compared_only_where_hashes_repeat(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, "a"), (None, "a")], "k long, t string")
    assert sorted(map(tuple, Q.repeated_rows(rows.where("k is not null"), ["k", "t"]).collect())) == [(2, "a"), (2, "a")]
    assert [r.rows for r in Q.duplicate_keys(Q.repeated_rows(rows, ["k", "t"]), "x", ["k", "t"]).collect()] == [2]


def test_references_to_a_large_table_are_checked_by_their_values(spark):
    vehicles = spark.createDataFrame([(1,), (2,)], "vehicle_id long")
    jobs = spark.createDataFrame([(1, "a", None, 1.0, 1), (2, "b", None, 1.0, 9), (3, "c", None, 1.0, 9), (4, "d", None, 1.0, None)],
                                 "maintenance_id long, description string, serviced_on date, cost double, vehicle_id long")
    spark.conf.set("transit_dw.broadcast.maxRows", "0")
    try:
        summary = Q.constraint_summary({"vehicle": vehicles, "maintenance": jobs}, OPERATIONAL, targets=["maintenance"])
    finally:
        spark.conf.unset("transit_dw.broadcast.maxRows")
    assert "LeftOuter" not in summary._jdf.queryExecution().toString()
    assert {r.constraint: r.violations for r in summary.collect()}["foreign_key:vehicle_id"] == 2
