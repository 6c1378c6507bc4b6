"""Dimension loads.

Each load takes source DataFrames and, optionally, the stored dimension, and returns a
``Load``: the rows to add, the rows rejected for breaking the dimension's limits (quarantine,
with a reason), and the stored table is never changed. A fresh build passes no stored table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.operators.loading import anti_join_existing, assign_dense_keys, first_per_key, max_key
from transit_dw.tables import PAYMENT_METHODS, WAREHOUSE


@dataclass
class Load:
    """The result of one load: rows to add and rows rejected before keying."""

    added: DataFrame
    quarantine: DataFrame | None = None


# Warehouse tables with a one-column key, by that key.
WAREHOUSE_BY_COLUMN = {t.primary_key[0]: t for t in WAREHOUSE.values() if len(t.primary_key) == 1}


def _limit_reasons(df: DataFrame, limits: dict[str, int]):
    """A column naming the first broken text limit, null when all hold."""
    reason = F.lit(None).cast("string")
    for col, n in reversed(list(limits.items())):
        reason = F.when(X.char_length(col) > n, F.lit(f"too_long:{col}")).otherwise(reason)
    return reason


def _split_on_limits(df: DataFrame, limits: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_reason", _limit_reasons(df, limits))
    good = flagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def _copy_dimension(source: DataFrame, mapping: dict[str, str], key: str, order: list,
                    stored: DataFrame | None) -> Load:
    """Select-and-rename load keyed by a source id (employee, vehicle, passenger, location)."""
    target = WAREHOUSE_BY_COLUMN[key]
    projected = source.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])
    limits = {c: n for c, n in target.text_limits if c in mapping}
    good, bad = _split_on_limits(projected, limits)
    new = good if stored is None else anti_join_existing(good, stored, [key])
    return Load(first_per_key(new, [key], order).select(*target.column_names), bad)


def dim_employee(employee: DataFrame, stored: DataFrame | None = None) -> Load:
    """Id, name and tax id of each employee, copied exactly; salary is dropped."""
    return _copy_dimension(employee, {"id_funcionario": "employee_id", "nome_funcionario": "name",
                                      "cpf_funcionario": "cpf"},
                           "id_funcionario", ["nome_funcionario", "cpf_funcionario"], stored)


def dim_vehicle(vehicle: DataFrame, stored: DataFrame | None = None) -> Load:
    """Id, type, plate and optional description, with spellings kept as stored."""
    return _copy_dimension(vehicle, {"id_veiculo": "vehicle_id", "tipo_veiculo": "vehicle_type",
                                     "placa_veiculo": "plate", "descricao_veic": "description"},
                           "id_veiculo", ["tipo_veiculo", "placa_veiculo", "descricao_veic"], stored)


def dim_passenger(passenger: DataFrame, stored: DataFrame | None = None) -> Load:
    """Id, name and tax id of each passenger; birth date dropped, shared tax ids allowed."""
    return _copy_dimension(passenger, {"id_passageiro": "passenger_id", "nome_passageiro": "name",
                                       "cpf_passageiro": "cpf"},
                           "id_passageiro", ["nome_passageiro", "cpf_passageiro"], stored)


def dim_location(address: DataFrame, stored: DataFrame | None = None) -> Load:
    """Id, postcode, city, state and street of each address (house number, landmark dropped)."""
    return _copy_dimension(address, {"id_localidade": "address_id", "cep": "postcode",
                                     "municipio": "city", "uf": "state", "endereco": "street"},
                           "id_localidade", ["cep", "municipio", "uf", "endereco"], stored)


def observed_dates(maintenance: DataFrame, payroll: DataFrame, ticket: DataFrame,
                   route: DataFrame) -> DataFrame:
    """Distinct non-null dates of services, salary payments, ticket payments and trip starts."""
    parts = [maintenance.select(F.col("serviced_on").alias("data_completa")),
             payroll.select(F.col("paid_on").alias("data_completa")),
             ticket.select(X.timestamp_to_date("paid_at").alias("data_completa")),
             route.select(X.timestamp_to_date("starts_at").alias("data_completa"))]
    dates = reduce(DataFrame.unionByName, [p.where(F.col("data_completa").isNotNull()).distinct()
                                           for p in parts])
    return dates.distinct()


def number_small(df: DataFrame, order: list, key: str, start: int) -> DataFrame:
    """Dense keys for a table of bounded size (one row per calendar day or payment method)."""
    w = Window.orderBy(*order)
    return df.withColumn(key, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))


def dim_calendar(maintenance: DataFrame, payroll: DataFrame, ticket: DataFrame, route: DataFrame,
                 stored: DataFrame | None = None) -> Load:
    """One row per observed date, numbered after the stored keys in date order.

    The table has one row per calendar day seen, so its size is bounded by the span of the
    data, not by its volume; a single ordered window numbers it.
    """
    dates = observed_dates(maintenance, payroll, ticket, route)
    if stored is not None:
        dates = anti_join_existing(dates, stored, ["data_completa"])
    start = max_key(stored, "id_calendario") + 1
    parts = X.date_parts("data_completa")
    rows = (number_small(dates, ["data_completa"], "id_calendario", start)
            .select("id_calendario", "data_completa",
                    X.weekday_name_pt("data_completa").alias("dia_semana"),
                    *[parts[p].alias(p) for p in ("dia", "mes", "trimestre", "ano")]))
    return Load(rows)


def dim_payment_method(spark: SparkSession, stored: DataFrame | None = None) -> Load:
    """The five fixed payment methods, keyed 1-5 in listed order."""
    methods = spark.createDataFrame([(i, m) for i, m in enumerate(PAYMENT_METHODS)],
                                    "_pos int, forma_pagamento string")
    if stored is not None:
        methods = anti_join_existing(methods, stored, ["forma_pagamento"])
    start = max_key(stored, "id_forma_pagamento") + 1
    return Load(number_small(methods, ["_pos"], "id_forma_pagamento", start)
                .select("id_forma_pagamento", "forma_pagamento"))


EVENT_ORDER = ["data_evento", "nome_evento", "cidade_evento", "estado_evento", "categoria_evento"]


def typed_events(tourism_event: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Event records with a typed date and default category, and the rejected records.

    Rejected are records whose date is not a valid ``yyyy-MM-dd`` day or whose text exceeds
    the dimension's widths.
    """
    typed = tourism_event.select(
        X.iso_date("event_date").alias("data_evento"),
        F.col("event_name").alias("nome_evento"), F.col("city").alias("cidade_evento"),
        F.col("state").alias("estado_evento"),
        X.default_category("category").alias("categoria_evento"),
        F.col("event_date"), F.col("category"))
    limits = dict(WAREHOUSE["dim_evento"].text_limits)
    reason = F.when(F.col("data_evento").isNull(), F.lit("bad_date")).otherwise(_limit_reasons(typed, limits))
    flagged = typed.withColumn("_reason", reason)
    good = flagged.where(F.col("_reason").isNull()).select(*EVENT_ORDER)
    bad = (flagged.where(F.col("_reason").isNotNull())
           .select(F.col("event_date"), F.col("nome_evento").alias("event_name"),
                   F.col("cidade_evento").alias("city"), F.col("estado_evento").alias("state"),
                   F.col("category"), F.col("_reason").alias("reason")))
    return good, bad


def dim_event(tourism_event: DataFrame, stored: DataFrame | None = None) -> Load:
    """One keyed row per event record; repeated records are kept as separate rows.

    Keys are dense, after the stored maximum, in (date, name, city, state, category) order.
    On a refresh, records equal in all five attributes to a stored event are not added again.
    """
    good, bad = typed_events(tourism_event)
    if stored is not None:
        good = good.join(stored.select(*EVENT_ORDER).distinct(), EVENT_ORDER, "left_anti")
    start = max_key(stored, "id_evento") + 1
    keyed = assign_dense_keys(good, EVENT_ORDER, "id_evento", start)
    return Load(keyed.select(*WAREHOUSE["dim_evento"].column_names), bad)


# Reference SQL of each dimension (see ``model.WAREHOUSE_SQL_CTES``).
DIM_CALENDAR_SQL = "SELECT * FROM dim_calendario"
DIM_EMPLOYEE_SQL = "SELECT * FROM dim_funcionario"
DIM_VEHICLE_SQL = "SELECT * FROM dim_veiculo"
DIM_PAYMENT_METHOD_SQL = "SELECT * FROM dim_forma_pagamento"
DIM_PASSENGER_SQL = "SELECT * FROM dim_passageiro"
DIM_LOCATION_SQL = "SELECT * FROM dim_localidade"
DIM_EVENT_SQL = "SELECT * FROM dim_evento"
