import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from transit_dw.functions import expressions as X


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_weekday_and_parts(spark):
    df = spark.createDataFrame([(dt.date(2025, 5, 4),)], "d date")
    parts = X.date_parts("d")
    row = df.select(X.weekday_name_pt("d").alias("w"), *[parts[p].alias(p) for p in parts]).first()
    assert (row.w, row.dia, row.mes, row.trimestre, row.ano) == ("Domingo", 4, 5, 2, 2025)


def test_all_weekday_names(spark):
    days = [(dt.date(2025, 5, 4) + dt.timedelta(days=i),) for i in range(7)]
    names = [r[0] for r in spark.createDataFrame(days, "d date").select(X.weekday_name_pt("d")).collect()]
    assert names == ["Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
                     "Sexta-feira", "Sábado"]


def test_time_of_day_keeps_microseconds(spark):
    a = dt.datetime(2025, 2, 1, 7, 5, 9, 1)
    b = dt.datetime(2025, 2, 1, 7, 5, 9, 2)
    df = spark.createDataFrame([(a,), (b,)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(X.time_of_day("ts")).collect()]
    assert got == ["07:05:09.000001", "07:05:09.000002"]


def test_time_of_day_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),)], "ts timestamp_ntz")
        assert df.select(X.time_of_day("ts")).first()[0] == "02:30:00.000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_round_money_fifteen_digits_half_away_from_zero(spark):
    vals = [(1.005,), (0.285,), (-2.675,), (1.0049999999999997,), (None,), (12.0,)]
    df = spark.createDataFrame(vals, "x double")
    got = [r[0] for r in df.select(X.round_money("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.29"), Decimal("-2.68"), Decimal("1.01"), None, Decimal("12.00")]


def test_money_cents(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,)], "x double")
    assert [r[0] for r in df.select(X.money_cents("x")).collect()] == [101, -268]


def test_normalizers(spark):
    df = spark.createDataFrame([("012.345.678-90", "abc-1234x")], "cpf string, plate string")
    row = df.select(X.normalize_cpf("cpf").alias("c"), X.normalize_plate("plate").alias("p")).first()
    assert (row.c, row.p) == ("01234567890", "ABC1234")


def test_default_category(spark):
    df = spark.createDataFrame([(None,), ("",), ("Cultural",), (" ",)], "c string")
    got = [r[0] for r in df.select(X.default_category("c")).collect()]
    assert got == ["Não informado", "Não informado", "Cultural", " "]


def test_parse_pt_date_rules(spark):
    cases = [("05 fev 68", dt.date(2068, 2, 5)), ("05 FEV 69", dt.date(1969, 2, 5)),
             ("31 fev 25", None), ("5 Jun 25", dt.date(2025, 6, 5)), ("xx abr 25", None),
             ("05\tdez  24", dt.date(2024, 12, 5)), ("00 jan 25", None), ("05 feb 25", None),
             ("29 fev 24", dt.date(2024, 2, 29)), ("29 fev 23", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, want date")
    for row in df.select("t", "want", X.parse_pt_date("t").alias("got")).collect():
        assert row.got == row.want, row.t


def test_split_city_state(spark):
    cases = [(" Lagoa Taú  /\tPE ", "Lagoa Taú", "PE", True), ("Niterói/RJ", "Niterói", "RJ", True),
             ("A/B/C", None, None, False), ("A", None, None, False),
             (" Rio / SP", "Rio", "SP", True)]
    df = spark.createDataFrame([c[:1] for c in cases], "p string")
    city, state, ok = X.split_city_state("p")
    got = df.select(city.alias("c"), state.alias("s"), ok.alias("ok")).collect()
    assert [(r.c, r.s, r.ok) for r in got] == [c[1:] for c in cases]


def test_iso_and_dmy_dates(spark):
    df = spark.createDataFrame([("2025-02-31", "31/12/2024"), ("2025-1-5", "1/2/2024"),
                                ("2024-02-29", "30/02/2024")], "iso string, dmy string")
    got = df.select(X.iso_date("iso").alias("i"), X.dmy_date("dmy").alias("d")).collect()
    assert [(r.i, r.d) for r in got] == [(None, dt.date(2024, 12, 31)), (None, dt.date(2024, 2, 1)),
                                        (dt.date(2024, 2, 29), None)]


def test_char_length_counts_code_points(spark):
    df = spark.createDataFrame([("São",), ("São",), ("ab  ",)], "s string")
    assert [r[0] for r in df.select(X.char_length("s")).collect()] == [3, 4, 4]
