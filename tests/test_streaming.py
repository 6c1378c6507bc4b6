"""Streams fed in shuffled file order and small batches, compared with the batch jobs."""

import random

from pyspark.sql import functions as F

from conftest import data_dir
from oracle_compare import rows_of_spark
from transit_dw.plans import events as EV
from transit_dw.plans import operational as OP
from transit_dw.plans.model import WarehouseModel
from transit_dw.sources.operational import Sources
from transit_dw.streaming import jobs as SJ


def split_into_files(df, folder, parts, seed):
    """Writes ``df`` as ``parts`` files in a random order (one file per write)."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, p in enumerate(order):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/f{i:03d}")
    return folder


def test_ticket_streams_match_batch_whatever_the_order(spark, scratch):
    src = Sources(spark, data_dir("sf0.001"))
    folder = split_into_files(src.ticket, f"{scratch}/tickets", 6, seed=3)
    paths = SJ.StreamPaths(f"{scratch}/dedup")
    stream = SJ.read_stream(spark, f"{folder}/*", "ticket", max_files_per_trigger=2)
    SJ.run_until_caught_up(SJ.ticket_dedup_query(stream, paths, buckets=4))
    got = SJ.read_ticket_dedup(spark, paths)
    want = src.ticket.groupBy("passenger_id", "route_id").agg(F.min("paid_at").alias("paid_at"))
    cols = ["passenger_id", "route_id", "paid_at"]
    assert sorted(rows_of_spark(got, cols)) == sorted(rows_of_spark(want, cols))

    sales_paths = SJ.StreamPaths(f"{scratch}/sales")
    stream = SJ.read_stream(spark, f"{folder}/*", "ticket", max_files_per_trigger=1)
    SJ.run_until_caught_up(SJ.daily_sales_query(stream, src.route, sales_paths))
    sales = SJ.read_daily_sales(spark, sales_paths)
    want = (src.ticket.where(F.col("paid_at").isNotNull()).join(src.route.select("route_id", "fare"), "route_id")
            .groupBy(F.to_date("paid_at").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("fare").cast("decimal(30,2)").alias("revenue")))
    cols = ["sale_date", "tickets", "revenue"]
    assert sorted(rows_of_spark(sales, cols)) == sorted(rows_of_spark(want, cols))


def test_revenue_stream_upserts_to_the_batch_fact_and_resumes(spark, scratch):
    src = Sources(spark, data_dir("sf0.001"))
    model = WarehouseModel(src)
    inputs = model.revenue_inputs()
    inputs.pop("ticket")
    staged = split_into_files(src.ticket, f"{scratch}/staged", 5, seed=11)
    arrivals = f"{scratch}/arrivals"
    paths = SJ.StreamPaths(f"{scratch}/revenue")

    def arrive(names):
        for n in names:
            spark.read.parquet(f"{staged}/{n}").coalesce(1).write.parquet(f"{arrivals}/{n}")

    def run():
        stream = SJ.read_stream(spark, f"{arrivals}/*", "ticket", max_files_per_trigger=1)
        SJ.run_until_caught_up(SJ.revenue_fact_query(stream, paths=paths, days_per_partition=8, **inputs))

    arrive(["f000", "f001", "f002"])
    run()
    arrive(["f003", "f004"])
    run()   # a restart from the same checkpoint takes only the new files
    run()   # and a run with nothing new changes nothing
    want = model.table("fato_receita")
    cols = want.columns
    assert sorted(rows_of_spark(SJ.read_revenue_fact(spark, paths), cols)) == sorted(rows_of_spark(want, cols))


def test_page_stream_matches_batch_and_restart_adds_nothing(spark, scratch):
    pages = Sources(spark, data_dir("sf0.01")).event_page
    folder = split_into_files(pages, f"{scratch}/pages", 4, seed=5)
    paths = SJ.StreamPaths(f"{scratch}/events")
    for _ in range(2):
        stream = SJ.read_stream(spark, f"{folder}/*", "event_page", max_files_per_trigger=1)
        SJ.run_until_caught_up(*SJ.pages_to_events_queries(stream, paths))
    got = SJ.read_stream_events(spark, paths)
    want, errors = EV.pages_to_events(pages)
    cols = EV.EVENT_COLUMNS
    assert sorted(rows_of_spark(got, cols)) == sorted(rows_of_spark(want, cols))
    side = spark.read.parquet(paths.side("error_cards"))
    assert side.count() == errors.count()


def test_register_passengers_twice_adds_nothing(spark, scratch):
    p = Sources(spark, data_dir("sf0.001")).passenger
    stored = p.where("passenger_id % 2 = 0")
    batch = p.where("passenger_id % 2 = 1")
    table = f"{scratch}/passengers"
    stored.write.parquet(table)
    added = OP.append_passengers(OP.register_passengers(batch, spark.read.parquet(table)), table)
    assert added.count() > 0
    again = OP.register_passengers(batch, spark.read.parquet(table))
    assert again.count() == 0
