"""Corrections of stored revenue rows: events that became known later, and how tickets were paid.

Loads never change a stored row; these jobs do, in one column each. They find the rows to change, write
the files that hold them anew, and publish those with the untouched files as the next version of the
warehouse. A run stopped before that leaves the old version, and a run with nothing to change publishes none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.functions.text import fold_udf
from transit_dw.operators.joins import broadcast_if_small
from transit_dw.plans import dimensions as D
from transit_dw.plans import facts as FX
from transit_dw.plans.model import TABLE_CODEC
from transit_dw.plans.warehouse import PLACEHOLDERS, WarehouseStore, new_run_id
from transit_dw.session import materialize
from transit_dw.sources.operational import Sources
from transit_dw.tables import WAREHOUSE


def _published(store: WarehouseStore) -> tuple[dict[str, list[str]], dict[str, DataFrame]]:
    current = store.current()
    if current is None:
        raise FileNotFoundError(f"no published warehouse under {store.root} to correct")
    paths = current[1]
    return paths, {n: store.read(n, p) for n, p in paths.items() if n != PLACEHOLDERS}


def _split_files(rows: DataFrame, paths: Sequence[str], few: DataFrame, key: Sequence[str]) -> tuple[list[str], list[str]]:
    """The files under ``paths`` in which one of ``rows`` has a key of ``few``, and the files or whole folders without any."""
    hits = (rows.select(*key, F.col("_metadata.file_name").alias("file"))
            .join(few, list(key), "left_semi").select("file").distinct().collect())
    touched = {r.file for r in hits}  # at most one row per file of the table
    old, kept = [], []
    for path in paths:
        files = [f.rsplit("/", 1)[-1] for f in rows.sparkSession.read.parquet(path).inputFiles()]
        if not touched.intersection(files):
            kept.append(path)
            continue
        for file in files:
            (old if file in touched else kept).append(path if path.endswith("/" + file) else f"{path}/{file}")
    return old, kept


def rewrite_column(store: WarehouseStore, name: str, paths: Sequence[str], changes: DataFrame, key: Sequence[str],
                   column: str, folder: str) -> list[str]:
    """New paths of a table in which ``column`` has the values of ``changes`` (one row per ``key``).

    Of few changes, files without a row to change stay as they are; the others' rows are written to ``folder``.
    """
    key = list(key)
    wanted = changes.select(*key)
    few = broadcast_if_small(wanted, bounded_by=changes)
    # Changes too many to be broadcast are in nearly every file, so all files are written then.
    old, kept = (list(paths), []) if few is wanted else _split_files(store.read(name, list(paths)), paths, few, key)
    new = broadcast_if_small(changes.select(*key, F.col(column).alias("_new")))
    held = store.read_files(name, old)
    rows = held.join(new, key, "left").withColumn(column, F.coalesce("_new", column))
    rows.select(*held.columns).write.mode("errorifexists").option("compression", TABLE_CODEC).parquet(folder)
    return [*kept, folder]


def attach_events(store: WarehouseStore, paths: Sequence[str], routes: DataFrame, folder: str) -> tuple[list[str], DataFrame | None]:
    """Gives revenue rows without an event that of their trip in ``routes``: new paths of the table, and the changed rows.

    Every row is written at most once, changed rows apart from the others, so they are read from there. If no row changes,
    the paths stay and there are no changed rows. Files without a row of such a trip stay, unless trips are too many to be broadcast.
    """
    events = routes.select("route_id", "origin_id", "destination_id", "fare", F.col("id_evento").alias("_new"))
    few = broadcast_if_small(events)
    bare, old, kept = "id_evento is null", list(paths), []
    if few is not events:
        old, kept = _split_files(store.read_files("fato_receita", old).where(bare), paths, few, ["route_id"])
    if not old:
        return list(paths), None
    held = store.read_files("fato_receita", old)
    # A trip that was changed since the load has no event for the rows that still hold its old places or fare.
    same_trip = F.expr("id_origem = origin_id and id_destino = destination_id and valor_receita = fare")
    found = held.where(bare).join(few, "route_id", "left").withColumn("id_evento", F.when(same_trip, F.col("_new"))).select(*held.columns)
    (found.withColumn("changed", F.col("id_evento").isNotNull()).unionByName(held.where(f"not ({bare})").withColumn("changed", F.lit(False)))
     .write.mode("errorifexists").option("compression", TABLE_CODEC).partitionBy("changed").parquet(folder))
    written = {r.changed for r in store.spark.read.schema("changed boolean").parquet(folder).distinct().collect()}
    if True not in written:
        return list(paths), None
    changed = f"{folder}/changed=true"
    return [*kept, *([f"{folder}/changed=false"] if False in written else []), changed], store.read("fato_receita", [changed])


def backfill_revenue_events(sources: Sources, root: str) -> DataFrame:
    """Adds new event records to the warehouse and attaches them to the stored revenue rows of their trips.

    A stored row without an event gets the one that a full load would give it. Returns the changed rows:
    the key, ``valor_receita`` and the new ``id_evento``. The files of the fact name the trip of each row,
    so no ticket is looked at.
    """
    store = WarehouseStore(sources.spark, root)
    paths, stored = _published(store)
    if not store.read_files("fato_receita", paths["fato_receita"]).where("route_id is null").isEmpty():
        raise ValueError(f"the revenue rows under {root} don't name their trips; build the warehouse anew")
    folder = f"{store.root}/changes/{new_run_id()}"
    events = materialize(D.dim_event(sources.tourism_event, stored["dim_evento"]).added)
    known = stored["dim_evento"].unionByName(events)
    routes = FX.loadable_routes(sources.route, sources.address, stored["dim_localidade"], known).where("id_evento is not null")
    new_paths = dict(paths)
    if not events.isEmpty():
        events.write.mode("errorifexists").parquet(f"{folder}/dim_evento")
        new_paths["dim_evento"] = [*paths["dim_evento"], f"{folder}/dim_evento"]
    new_paths["fato_receita"], changes = attach_events(store, paths["fato_receita"], routes, f"{folder}/fato_receita")
    if new_paths != paths:
        store.publish(new_paths)
    changes = stored["fato_receita"].limit(0) if changes is None else changes
    return changes.select(*FX.REVENUE_KEY, "valor_receita", "id_evento")


def apply_payment_methods(ticket_payment: DataFrame, root: str) -> DataFrame:
    """Gives stored revenue rows the payment method recorded for their tickets, in place of cash.

    A payment belongs to the row of its passenger and instant. Its method is matched without regard to case,
    accents and surrounding spaces; if a row's payments name several methods, the lowest key counts. Payments
    that name none or belong to no row are written to quarantine with the reason. Returns the changed rows:
    the key, ``valor_receita`` and the new ``id_forma_pagamento``.
    """
    store = WarehouseStore(ticket_payment.sparkSession, root)
    paths, stored = _published(store)
    folder, key = new_run_id(), FX.REVENUE_KEY
    # Few distinct spellings are folded, not every payment.
    spellings = materialize(ticket_payment.select("method").distinct())
    methods = stored["dim_forma_pagamento"].select("id_forma_pagamento", fold_udf("forma_pagamento").alias("folded"))
    named = (spellings.withColumn("folded", fold_udf("method")).join(F.broadcast(methods), "folded")
             .select("method", "id_forma_pagamento"))
    payments = ticket_payment.join(broadcast_if_small(named, bounded_by=spellings), "method", "left")
    ticket = ["passenger_id", "paid_at"]
    # Payments are reduced to one row for each ticket before they meet the revenue rows.
    paid = payments.groupBy(*ticket).agg(F.min("id_forma_pagamento").alias("id_forma_pagamento"),
                                         F.max(F.col("id_forma_pagamento").isNull()).alias("unnamed"))
    fact = (FX.with_payment_instant(stored["fato_receita"], stored["dim_calendario"])
            .select(*ticket, "valor_receita", F.col("id_forma_pagamento").alias("held")))
    matched = materialize(paid.join(fact, ticket, "left").where("held is null or unnamed or id_forma_pagamento != held"))
    odd = broadcast_if_small(matched.where("held is null or unnamed").select(
        F.col("passenger_id").alias("_who"), F.col("paid_at").alias("_when"), "held"))
    reason = F.when(F.col("held").isNull(), "no revenue row").when(F.col("id_forma_pagamento").isNull(), "unknown method")
    (payments.join(odd, F.col("passenger_id").eqNullSafe(F.col("_who")) & F.col("paid_at").eqNullSafe(F.col("_when")))
     .select(*ticket_payment.columns, reason.alias("reason")).where("reason is not null")
     .write.mode("errorifexists").parquet(f"{store.root}/quarantine/{folder}/ticket_payment"))
    days = FX.calendar_keys(stored["dim_calendario"])
    changes = (matched.where("id_forma_pagamento != held").withColumn("data_completa", X.timestamp_to_date("paid_at"))
               .join(days, "data_completa")
               .select("id_calendario", F.col("passenger_id").alias("id_passageiro"), X.time_of_day("paid_at").alias("hora_compra"),
                       "valor_receita", "id_forma_pagamento"))
    if not changes.isEmpty():
        fact_paths = rewrite_column(store, "fato_receita", paths["fato_receita"], changes, key, "id_forma_pagamento",
                                    f"{store.root}/changes/{folder}/fato_receita")
        store.publish({**paths, "fato_receita": fact_paths})
    return changes
