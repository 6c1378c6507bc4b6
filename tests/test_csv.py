import datetime as dt
from decimal import Decimal

from transit_dw.plans.warehouse import same_multiset
from transit_dw.sources.csv_io import read_csv, read_events_csv, write_csv, write_events_csv


def test_round_trip_keeps_null_empty_quotes_spaces_newlines(spark, scratch):
    # Made-up values chosen to stress the CSV dialect.
    rows = [(1, None, "00000000001", Decimal("1.50"), dt.date(2025, 1, 1)),
            (2, "", "a\"b,c", Decimal("-0.01"), None),
            (3, "  padded  ", "line\nbreak", None, dt.date(1969, 12, 31))]
    df = spark.createDataFrame(rows, "id long, a string, b string, m decimal(20,2), d date")
    write_csv(df, f"{scratch}/t")
    back = read_csv(spark, f"{scratch}/t", df.schema)
    assert same_multiset(df, back).first()["equal"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_events_csv_rejects_bad_dates_with_raw_line(spark, scratch):
    rows = [("2025-01-01", "Feira", "Rio", "RJ", None), ("2025-02-31", "Bad", "Rio", "RJ", ""),
            ("2025-1-5", "Short", "Rio", "RJ", "X"), ("2024-02-29", "", " Rio", "RJ", "")]
    df = spark.createDataFrame(rows, "event_date string, event_name string, city string, state string, category string")
    write_events_csv(df, f"{scratch}/ev")
    events, rejected = read_events_csv(spark, f"{scratch}/ev")
    assert sorted(tuple(r) for r in events.collect()) == [
        (dt.date(2024, 2, 29), "", " Rio", "RJ", ""), (dt.date(2025, 1, 1), "Feira", "Rio", "RJ", None)]
    assert sorted(r.raw_line for r in rejected.collect()) == ['2025-02-31,Bad,Rio,RJ,""', "2025-1-5,Short,Rio,RJ,X"]
    header = spark.read.text(f"{scratch}/ev").first()[0]
    assert header == "date,event,city,state,category"


def test_same_multiset_sees_repeat_counts_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k long, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k long, v string")
    c = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "k long, v string")
    assert not same_multiset(a, b).first()["equal"]
    assert same_multiset(a, c).first()["equal"]


def test_comparing_tables_shuffles_no_rows(spark):
    schema = "a string, b string, n int"
    rows = [(None, "x", 1), ("x", None, 1), ("", "x", 2), ("x", "y", 2)]
    a = spark.createDataFrame(rows, schema)
    equal = same_multiset(a, spark.createDataFrame(rows[::-1], schema))
    assert equal.first()["equal"] and "hashpartitioning" not in equal._jdf.queryExecution().executedPlan().toString()
    # A null in another column, values dealt otherwise to the rows, and other numbers of copies.
    for other in ([rows[0], rows[0], *rows[2:]], [*rows[:2], ("", "y", 2), ("x", "x", 2)], [*rows[:3], rows[2]], rows[:3]):
        assert not same_multiset(a, spark.createDataFrame(other, schema)).first()["equal"]
    assert same_multiset(a.limit(0), a.limit(0)).first()["equal"]
