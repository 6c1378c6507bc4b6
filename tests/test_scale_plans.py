"""Plan shapes that matter at scale, checked with broadcasts disabled as for large tables."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tiny import tiny_sources
from transit_dw.plans import facts as FX
from transit_dw.plans.model import WarehouseModel
from transit_dw.session import configure_for_scale
from transit_dw.sources.operational import Sources, read_table
from transit_dw.streaming import jobs as SJ
from transit_dw.tables import SOURCES


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("transit_dw.broadcast.maxRows", "100")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.unset("transit_dw.broadcast.maxRows")


def dealt_by_passenger(df):
    """The plan's exchanges by passenger alone, which put a passenger with very many tickets in one task."""
    return [l for l in plan_lines(df) if re.search(r"hashpartitioning\((passenger_id|id_passageiro)#\d+L?, \d+\)", l)]


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_tickets_are_not_partitioned_by_passenger_before_the_key_aggregation(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("transit_dw.broadcast.maxRows", "0")
    try:
        m = WarehouseModel(Sources(spark, data_dir("sf0.001")))
        df = FX.fact_revenue(**m.revenue_inputs())
        df.write.format("noop").mode("overwrite").save()
        lines = plan_lines(df)
        text = "\n".join(lines)
        # Ticket rows (column passenger_id) are never hash-partitioned by passenger alone ...
        assert not any("hashpartitioning(passenger_id" in l for l in lines), text
        # ... the key aggregation shuffles on the whole key, and the passenger check comes after it.
        key_exchange = next(i for i, l in enumerate(lines)
                            if "hashpartitioning(id_calendario" in l and "hora_compra" in l)
        semi = next(i for i, l in enumerate(lines) if "LeftSemi" in l)
        assert semi < key_exchange, text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("transit_dw.broadcast.maxRows")


def test_hot_passenger_with_a_third_of_tickets(spark):
    start = dt.datetime(2025, 2, 2, 8)
    routes = [(r, start + dt.timedelta(hours=r), start + dt.timedelta(hours=r + 1), Decimal("5.00"), 2, 1, 1, 1)
              for r in range(1, 31)]
    hot = [(dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i), 1, 1 + i % 30) for i in range(3000)]
    cold = [(dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i), 2 + i % 50, 1 + i % 30) for i in range(6000)]
    s = tiny_sources(spark, route=routes, ticket=hot + cold,
                     address=[(1, "1", "Rio", 1, "RJ", "Rua", "x")],
                     passenger=[(p, f"P{p}", f"{p:011d}", None) for p in range(1, 52)])
    fact = WarehouseModel(s).table("fato_receita")
    assert fact.count() == 9000
    assert fact.where("id_passageiro = 1").count() == 3000
    assert fact.agg(F.sum("valor_receita")).first()[0] == Decimal("45000.00")


def test_spreading_only_for_narrow_scans(spark, scratch):
    spark.range(20_000).selectExpr("id AS vehicle_id", "'Van' AS vehicle_type", "'ABC1234' AS plate",
                                   "CAST(NULL AS STRING) AS description").repartition(16).write.parquet(f"{scratch}/wide")
    spark.range(10).selectExpr("id AS vehicle_id", "'Van' AS vehicle_type", "'ABC1234' AS plate",
                               "CAST(NULL AS STRING) AS description").coalesce(1).write.parquet(f"{scratch}/narrow")
    wide = read_table(spark, f"{scratch}/wide", SOURCES["vehicle"], min_partitions=8)
    narrow = read_table(spark, f"{scratch}/narrow", SOURCES["vehicle"], min_partitions=8)
    assert not any("RoundRobinPartitioning" in l for l in plan_lines(wide))
    assert any("RoundRobinPartitioning(8)" in l for l in plan_lines(narrow))


def test_streamed_tickets_are_not_gathered_by_passenger(spark, scratch, large_tables, monkeypatch):
    inputs = WarehouseModel(Sources(spark, data_dir("sf0.001"))).revenue_inputs()
    inputs["ticket"].write.parquet(f"{scratch}/tickets")
    batches = []
    monkeypatch.setattr(SJ, "upsert_partitions", lambda rows, *_: batches.append(dealt_by_passenger(rows)))
    stream = SJ.read_stream(spark, f"{scratch}/tickets", "ticket")
    SJ.run_until_caught_up(SJ.revenue_fact_query(stream, paths=SJ.StreamPaths(f"{scratch}/s"), **{k: v for k, v in inputs.items() if k != "ticket"}))
    assert batches == [[]]


def test_skipped_tickets_are_not_gathered_by_passenger(spark, large_tables):
    skipped = FX.revenue_skipped_tickets(**WarehouseModel(Sources(spark, data_dir("sf0.001"))).revenue_inputs())
    assert skipped.count() > 0 and not dealt_by_passenger(skipped)


def test_revenue_load_shuffles_no_column_of_a_route(spark, large_tables):
    fact = FX.fact_revenue(**WarehouseModel(Sources(spark, data_dir("sf0.001"))).revenue_inputs())
    aggregates = [l for l in plan_lines(fact) if "HashAggregate" in l and "id_passageiro" in l]
    assert aggregates and not any(c in l for l in aggregates for c in ("fare", "valor_receita", "origin_id", "id_evento"))


def test_a_refresh_shuffles_tickets_by_key_once(spark, large_tables):
    inputs = WarehouseModel(Sources(spark, data_dir("sf0.001"))).revenue_inputs()
    stored = FX.fact_revenue(**inputs | {"ticket": inputs["ticket"].where("paid_at < '2025-01-01'")})
    added = FX.revenue_rows(**inputs, stored=stored)
    assert added.count() == FX.fact_revenue(**inputs).count() - stored.count() > 0
    spark.conf.set("transit_dw.broadcast.maxRows", "5000")   # days are few in large tables too
    lines = plan_lines(FX.revenue_rows(**inputs, stored=spark.createDataFrame(stored.limit(5).collect(), stored.schema)))
    anti = next(i for i, l in enumerate(lines) if "LeftAnti" in l and "hora_compra" in l)
    assert not any("Exchange" in l and "id_calendario" in l for l in lines[:anti])   # winners are chosen where the join left them


def test_small_shuffle_partitions_are_joined_to_small_tasks(spark):
    configure_for_scale(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_tasks_read_small_parts_of_large_tables(spark, scratch):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.range(400_000).coalesce(1).write.option("compression", "none").parquet(f"{scratch}/ids")   # 3.2 MB
    try:
        configure_for_scale(spark)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
        configure_for_scale(spark, file_read="100k")
        assert spark.read.parquet(f"{scratch}/ids").rdd.getNumPartitions() >= 16
        configure_for_scale(spark, file_read=None)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "100k"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
