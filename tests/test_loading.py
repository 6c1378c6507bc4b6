import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_dw.operators import loading as L
from transit_dw.operators.joins import expand_multiplicity
from transit_dw.plans import dimensions as D


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_per_key_takes_smallest_in_order(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 9), (2, None, 1), (2, "z", 0), (1, "a", 3)],
                               "k int, name string, v int")
    got = L.first_per_key(df, ["k"], ["name", "v"])
    assert rows(got, "k", "name", "v") == [(1, "a", 3), (2, None, 1)]
    assert got.columns == ["k", "name", "v"]


def test_first_per_key_with_a_hot_key(spark):
    hot = spark.range(300_000).select(F.lit(7).alias("k"), (F.col("id") % 1000).alias("v"))
    cold = spark.range(1000).select((F.col("id") + 100).alias("k"), F.col("id").alias("v"))
    got = L.first_per_key(hot.unionByName(cold), ["k"], ["v"])
    assert got.count() == 1001
    assert got.where("k = 7").first()["v"] == 0


def test_insert_ignore_keeps_stored_rows(spark):
    stored = spark.createDataFrame([(1, "Ana")], "id int, name string")
    batch = spark.createDataFrame([(1, "Ana Maria"), (2, "Bia"), (2, "Ada")], "id int, name string")
    added = L.insert_ignore(batch, stored, ["id"], ["name"])
    assert rows(added, "id", "name") == [(2, "Ada")]
    again = L.insert_ignore(batch, stored.unionByName(added), ["id"], ["name"])
    assert again.count() == 0


def test_insert_ignore_any_key_skips_a_stored_tax_id(spark):
    stored = spark.createDataFrame([(1, "111")], "id int, cpf string")
    batch = spark.createDataFrame([(5, "111"), (6, "222"), (4, "222"), (7, "333")], "id int, cpf string")
    added = L.insert_ignore_any_key(batch, stored, [["id"], ["cpf"]], ["id"])
    assert rows(added, "id", "cpf") == [(4, "222"), (7, "333")]


def test_dense_keys_follow_order_after_start(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    keyed = L.assign_dense_keys(df.repartition(13), ["v"], "key", start=4, partitions=6)
    got = rows(keyed, "v", "key")
    assert got == [(v, v + 4) for v in range(5000)]


def test_dense_keys_with_ties_are_consecutive(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",)], "s string")
    keyed = L.assign_dense_keys(df, ["s"], "key", partitions=3)
    got = rows(keyed, "key", "s")
    assert [k for k, _ in got] == [1, 2, 3, 4, 5]
    assert [s for _, s in got] == ["a", "a", "b", "b", "c"]


def test_calendar_keys_continue_after_stored(spark):
    stored = spark.createDataFrame(
        [(1, dt.date(2025, 5, 4), "Domingo", 4, 5, 2, 2025), (2, dt.date(2025, 8, 28), "Quinta-feira", 28, 8, 3, 2025),
         (3, dt.date(2025, 11, 1), "Sábado", 1, 11, 4, 2025)],
        "id_calendario long, data_completa date, dia_semana string, dia int, mes int, trimestre int, ano int")
    m = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 5, 4),)], "serviced_on date")
    p = spark.createDataFrame([(dt.date(2025, 12, 1),)], "paid_on date")
    t = spark.createDataFrame([(None,)], "paid_at timestamp_ntz")
    r = spark.createDataFrame([(dt.datetime(2025, 12, 1, 23, 0), dt.datetime(2025, 12, 2, 1, 0))],
                              "starts_at timestamp_ntz, ends_at timestamp_ntz")
    added = D.dim_calendar(m, p, t, r, stored).added
    assert rows(added, "id_calendario", "data_completa") == [(4, dt.date(2025, 1, 1)), (5, dt.date(2025, 12, 1))]


def test_next_key_of_empty_and_filled(spark):
    empty = spark.createDataFrame([], "id long")
    filled = spark.createDataFrame([(3,), (9,), (9,)], "id long")
    got = spark.range(1).select(L.next_key(empty, "id").alias("a"), L.next_key(filled, "id").alias("b")).first()
    assert (got.a, got.b) == (1, 10)


def test_fallback_key(spark):
    admins = spark.createDataFrame([], "employee_id long")
    staff = spark.createDataFrame([(5,), (3,)], "employee_id long")
    vehicles = spark.createDataFrame([], "vehicle_id long")
    row = spark.range(1).select(L.fallback_key([(admins, "employee_id"), (staff, "employee_id")]).alias("e"),
                                L.fallback_key([(vehicles, "vehicle_id")], default=1).alias("v")).first()
    assert (row.e, row.v) == (3, 1)


def test_sample_rows_is_repeatable_and_seeded(spark):
    df = spark.range(1000).withColumnRenamed("id", "route_id")
    a = [r[0] for r in L.sample_rows(df, "route_id", 10, "transit").collect()]
    b = [r[0] for r in L.sample_rows(df.repartition(7), "route_id", 10, "transit").collect()]
    c = [r[0] for r in L.sample_rows(df, "route_id", 10, "other").collect()]
    assert a == b and len(a) == 10 and a != c
    assert L.sample_rows(df.limit(3), "route_id", 10, "transit").count() == 3


def test_expand_multiplicity(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 250_001)], "v string, n long")
    got = expand_multiplicity(df, "n", chunk=100_000)
    counts = {r.v: r["count"] for r in got.groupBy("v").count().collect()}
    assert counts == {"a": 3, "b": 1, "c": 250_001}


def test_append_refuses_a_key_clash(spark, scratch):
    schema = "id int, cpf string"
    spark.createDataFrame([(1, "111"), (2, None)], schema).write.parquet(f"{scratch}/t")
    for clash in ([(3, "333"), (1, "444")], [(3, "111")], [(3, "333"), (3, "444")]):
        with pytest.raises(L.KeyClash):
            L.append_rows(spark.createDataFrame(clash, schema), f"{scratch}/t", [["id"], ["cpf"]])
    assert spark.read.parquet(f"{scratch}/t").count() == 2
    L.append_rows(spark.createDataFrame([(3, "333"), (4, None)], schema), f"{scratch}/t", [["id"], ["cpf"]])
    assert rows(spark.read.parquet(f"{scratch}/t").where("id > 2"), "id") == [(3,), (4,)]


def test_a_batch_is_appended_whole_or_refused_whole(spark, scratch):
    schema = "id long, cpf string, name string"
    path, keys = f"{scratch}/people", [["id"], ["cpf"]]
    spark.createDataFrame([(1, "111", "Ana"), (2, None, "Bia")], schema).write.parquet(path)
    # Row 5 clashes by both keys and counts once; 7 repeats itself; null tax ids never clash.
    bad = spark.createDataFrame([(1, "111", "x"), (5, "111", "x"), (6, "666", "x"), (7, "777", "x"), (7, "777", "x"), (8, None, "x")], schema)
    assert L.append_or_refuse(bad, path, keys) == {"batch_rows": 6, "clashing_rows": 4, "appended_rows": 0, "stored_rows": 2}
    assert spark.read.parquet(path).count() == 2
    good = spark.createDataFrame([(6, "666", "x"), (8, None, "x"), (9, None, "y")], schema)
    assert L.append_or_refuse(good, path, keys) == {"batch_rows": 3, "clashing_rows": 0, "appended_rows": 3, "stored_rows": 5}
    assert L.append_or_refuse(good, path, keys) == {"batch_rows": 3, "clashing_rows": 3, "appended_rows": 0, "stored_rows": 5}
    nothing = spark.createDataFrame([], schema)
    assert L.append_or_refuse(nothing, path, keys) == {"batch_rows": 0, "clashing_rows": 0, "appended_rows": 0, "stored_rows": 5}
