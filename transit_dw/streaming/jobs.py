"""Streaming versions of the ticket and calendar-page jobs.

Each stream reads its source folder as new files arrive, keeps its progress in a checkpoint
folder (a restart resumes from the last committed batch) and writes to a table folder.
``run_until_caught_up`` processes everything present and returns, which is how a scheduled
job or a test drives them; ``start`` leaves the query running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transit_dw.plans import events as EV
from transit_dw.plans import facts as FX
from transit_dw.session import configure_for_scale
from transit_dw.streaming.upsert import read_table, upsert_partitions
from transit_dw.tables import SOURCES


@dataclass
class StreamPaths:
    """Folders of one stream: its output table, checkpoint and staging area."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def side(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one source table's rows, typed by its definition.

    ``folder`` is watched for new Parquet files. A pattern that matches one path, such as
    ``ticket.parque[t]``, serves for a table that is a single file as well as for one that is a folder.
    """
    definition = SOURCES[table]
    reader = spark.readStream.schema(definition.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*[F.col(c.name).cast(c.dtype) for c in definition.columns])


def run_until_caught_up(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---------------------------------------------------------------- ticket de-duplication

def ticket_dedup_query(tickets: DataFrame, paths: StreamPaths, buckets: int = 64,
                       available_now: bool = True) -> StreamingQuery:
    """One row per (passenger, trip) with the earliest non-null payment time seen so far.

    The running minimum lives in the streaming state (no event-time cut-off, so late rows
    still count); each micro-batch emits the keys whose minimum changed and upserts them.
    """
    agg = (tickets.groupBy("passenger_id", "route_id").agg(F.min("paid_at").alias("paid_at"))
           .withColumn("bucket", F.pmod(F.xxhash64("route_id"), F.lit(buckets)).cast("int")))

    def merge(stored, batch):
        if stored is None:
            return batch
        kept = stored.join(batch.select("passenger_id", "route_id"), ["passenger_id", "route_id"], "left_anti")
        return kept.unionByName(batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, batch_id, paths.table, "bucket", merge)

    writer = (agg.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", paths.checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _current(spark: SparkSession, paths: StreamPaths, schema: str) -> DataFrame:
    table = read_table(spark, paths.table)
    return table if table is not None else spark.createDataFrame([], schema)


def read_ticket_dedup(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _current(spark, paths, "passenger_id long, route_id long, paid_at timestamp_ntz").select(
        "passenger_id", "route_id", "paid_at")


# ---------------------------------------------------------------- daily sales

def daily_sales_query(tickets: DataFrame, route: DataFrame, paths: StreamPaths,
                      available_now: bool = True) -> StreamingQuery:
    """Tickets and fare revenue per payment day, with late tickets updating their day.

    The stream joins the static route table; the running totals per day live in the
    streaming state and each micro-batch replaces the rows of the days it changed.
    """
    sales = (tickets.where(F.col("paid_at").isNotNull())
             .join(route.select("route_id", "fare"), "route_id")
             .groupBy(F.to_date("paid_at").alias("sale_date"))
             .agg(F.count(F.lit(1)).alias("tickets"), F.sum("fare").cast("decimal(30,2)").alias("revenue")))

    def merge(stored, batch):
        if stored is None:
            return batch
        return stored.join(batch.select("sale_date"), "sale_date", "left_anti").unionByName(batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("month", F.date_format("sale_date", "yyyy-MM"))
        upsert_partitions(out, batch_id, paths.table, "month", merge)

    writer = (sales.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", paths.checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _current(spark, paths, "sale_date date, tickets long, revenue decimal(30,2)").select(
        "sale_date", F.col("tickets").cast("long"), "revenue")


# ---------------------------------------------------------------- revenue fact

def revenue_fact_query(tickets: DataFrame, route: DataFrame, address: DataFrame,
                       dim_calendario: DataFrame, dim_passageiro: DataFrame,
                       dim_localidade: DataFrame, dim_evento: DataFrame, paths: StreamPaths,
                       available_now: bool = True, days_per_partition: int = 32) -> StreamingQuery:
    """Maintains the revenue fact from a ticket stream, by upsert on the fact key.

    Each micro-batch turns its tickets into revenue rows against the static tables and keeps,
    per key, the lowest route id among the stored row and the new one, so the final table does not depend on arrival order. No ticket is dropped
    as late. The table is partitioned by blocks of ``days_per_partition`` consecutive calendar
    keys (calendar keys follow date order), so a batch of recent payments rewrites only the
    recent blocks. The route id of each stored winner is kept in ``route_id`` to decide later
    clashes.
    """
    part = (F.col("id_calendario") / days_per_partition).cast("long")

    def merge(stored, batch):
        return batch if stored is None else FX.revenue_winners(stored.unionByName(batch)).withColumn("_part", part)

    def sink(batch: DataFrame, batch_id: int) -> None:
        configure_for_scale(batch.sparkSession)  # a stream's own session starts without re-planning
        rows = FX.revenue_rows(batch, route, address, dim_calendario, dim_passageiro, dim_localidade, dim_evento,
                               FX.unknown_passengers(batch, dim_passageiro))
        upsert_partitions(rows.withColumn("_part", part), batch_id, paths.table, "_part", merge)

    writer = (tickets.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_revenue_fact(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    from transit_dw.tables import WAREHOUSE

    return _current(spark, paths, WAREHOUSE["fato_receita"].ddl).select(*FX.REVENUE_COLUMNS)


# ---------------------------------------------------------------- calendar pages

def pages_to_events_queries(pages: DataFrame, paths: StreamPaths,
                            available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Events from a stream of calendar pages, one copy of each event, errors aside.

    Cards are extracted per page as they arrive; the set of events already written is the
    de-duplication state, so a copy arriving in a later batch is not written again. The
    file sink and checkpoint make the output exactly-once across restarts.
    """
    classified = EV.classify_cards(EV.extract_event_cards(pages))
    events = (EV.card_events(classified)
              .where((F.col("event_name") != "") & (F.col("city") != "") & (F.col("state") != ""))
              .select(*EV.EVENT_COLUMNS).dropDuplicates(EV.EVENT_COLUMNS))
    errors = EV.card_errors(classified)

    def start(df: DataFrame, out: str, ck: str) -> StreamingQuery:
        w = (df.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", ck))
        return (w.trigger(availableNow=True) if available_now else w).start()

    return (start(events, paths.table, paths.checkpoint),
            start(errors, paths.side("error_cards"), paths.side("error_checkpoint")))


def read_stream_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table).select(*EV.EVENT_COLUMNS)
