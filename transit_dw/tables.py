"""Table definitions: column types, keys, foreign keys and text limits.

One definition serves table creation, typed reading, loading and constraint checks, so the
schema is declared once. Operational tables carry English names; warehouse tables keep the
Portuguese names of the exported interface.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(20, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableDef:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    description: str = ""
    column_names: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "column_names", tuple(c.name for c in self.columns))

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if not c.nullable)

    @property
    def keys(self) -> tuple[tuple[str, ...], ...]:
        """Primary key first, then the unique keys."""
        return ((self.primary_key,) if self.primary_key else ()) + self.unique

    @property
    def text_limits(self) -> tuple[tuple[str, int], ...]:
        return tuple((c.name, c.max_length) for c in self.columns if c.max_length)

    @property
    def money_columns(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if isinstance(c.dtype, T.DecimalType))


def _t(name, cols, pk=(), unique=(), fks=(), description=""):
    return TableDef(name, tuple(cols), tuple(pk), tuple(tuple(u) for u in unique),
                    tuple(ForeignKey(*f) for f in fks), description)


C = Column

# ---------------------------------------------------------------- operational tables
# Every column is required except vehicle.description, the only optional one.

OPERATIONAL: dict[str, TableDef] = {t.name: t for t in [
    _t("vehicle", [C("vehicle_id", LONG), C("vehicle_type", STRING), C("plate", STRING, max_length=7),
                   C("description", STRING, nullable=True)],
       pk=["vehicle_id"], unique=[["plate"]], description="Fleet"),
    _t("employee", [C("employee_id", LONG), C("name", STRING, max_length=100),
                    C("cpf", STRING, max_length=11), C("salary", MONEY)],
       pk=["employee_id"], unique=[["cpf"]], description="Staff"),
    _t("driver", [C("employee_id", LONG)], pk=["employee_id"],
       fks=[("employee_id", "employee", "employee_id")], description="Employees who drive"),
    _t("admin_staff", [C("employee_id", LONG)], pk=["employee_id"],
       fks=[("employee_id", "employee", "employee_id")], description="Administrative employees"),
    _t("maintenance", [C("maintenance_id", LONG), C("description", STRING), C("serviced_on", DATE),
                       C("cost", DOUBLE), C("vehicle_id", LONG)],
       pk=["maintenance_id"], fks=[("vehicle_id", "vehicle", "vehicle_id")],
       description="One service job on one vehicle"),
    _t("passenger", [C("passenger_id", LONG), C("name", STRING, max_length=100),
                     C("cpf", STRING, max_length=11), C("born_on", DATE)],
       pk=["passenger_id"], unique=[["cpf"]], description="Registered passengers"),
    _t("address", [C("address_id", LONG), C("postcode", STRING, max_length=8), C("city", STRING),
                   C("house_number", INT), C("state", STRING, max_length=2), C("street", STRING),
                   C("landmark", STRING)],
       pk=["address_id"], description="Stops and terminals"),
    _t("payroll", [C("payment_id", LONG), C("amount", DOUBLE), C("tax", DOUBLE), C("paid_on", DATE),
                   C("employee_id", LONG)],
       pk=["payment_id"], fks=[("employee_id", "employee", "employee_id")],
       description="One salary payment"),
    _t("route", [C("route_id", LONG), C("starts_at", TS), C("ends_at", TS), C("fare", MONEY),
                 C("driver_id", LONG), C("vehicle_id", LONG), C("destination_id", LONG),
                 C("origin_id", LONG)],
       pk=["route_id"],
       fks=[("driver_id", "driver", "employee_id"), ("vehicle_id", "vehicle", "vehicle_id"),
            ("destination_id", "address", "address_id"), ("origin_id", "address", "address_id")],
       description="One dated trip"),
    _t("ticket", [C("paid_at", TS), C("passenger_id", LONG), C("route_id", LONG)],
       pk=["passenger_id", "route_id"],
       fks=[("passenger_id", "passenger", "passenger_id"), ("route_id", "route", "route_id")],
       description="One passenger's ticket for one trip"),
    _t("passenger_address", [C("address_id", LONG), C("passenger_id", LONG)],
       pk=["passenger_id", "address_id"],
       fks=[("passenger_id", "passenger", "passenger_id"), ("address_id", "address", "address_id")],
       description="One passenger living at one address"),
    _t("route_suggestion", [C("direction", STRING), C("suggested_at", TS), C("passenger_id", LONG),
                            C("address_id", LONG)],
       pk=["passenger_id", "address_id"],
       fks=[("passenger_id", "passenger", "passenger_id"), ("address_id", "address", "address_id")],
       description="A passenger's wish for trips from or to an address"),
]}

# Raw inputs that are not part of the constrained operational schema.
RAW: dict[str, TableDef] = {t.name: t for t in [
    _t("event_page", [C("page_id", LONG), C("url", STRING), C("window_start", STRING),
                      C("window_end", STRING), C("fetched_at", TS), C("html", STRING)],
       pk=["page_id"], description="One fetched result page of the event calendar"),
    _t("tourism_event", [C("event_date", STRING), C("event_name", STRING), C("city", STRING),
                         C("state", STRING), C("category", STRING, nullable=True)],
       description="Event records as read from the events CSV, all text"),
    _t("ticket_payment", [C("paid_at", TS), C("passenger_id", LONG), C("method", STRING, nullable=True)],
       description="One recorded payment by one passenger, for the tickets bought at that instant"),
]}

SOURCES: dict[str, TableDef] = {**OPERATIONAL, **RAW}

# ---------------------------------------------------------------- warehouse tables

WAREHOUSE: dict[str, TableDef] = {t.name: t for t in [
    _t("dim_calendario", [C("id_calendario", LONG), C("data_completa", DATE),
                          C("dia_semana", STRING, max_length=20), C("dia", INT), C("mes", INT),
                          C("trimestre", INT), C("ano", INT)],
       pk=["id_calendario"], unique=[["data_completa"]]),
    _t("dim_funcionario", [C("id_funcionario", LONG), C("nome_funcionario", STRING, max_length=100),
                           C("cpf_funcionario", STRING, max_length=11)],
       pk=["id_funcionario"]),
    _t("dim_veiculo", [C("id_veiculo", LONG), C("tipo_veiculo", STRING),
                       C("placa_veiculo", STRING, max_length=7),
                       C("descricao_veic", STRING, nullable=True)],
       pk=["id_veiculo"]),
    _t("dim_forma_pagamento", [C("id_forma_pagamento", LONG),
                               C("forma_pagamento", STRING, max_length=50)],
       pk=["id_forma_pagamento"], unique=[["forma_pagamento"]]),
    _t("dim_passageiro", [C("id_passageiro", LONG), C("nome_passageiro", STRING, max_length=100),
                          C("cpf_passageiro", STRING, max_length=11)],
       pk=["id_passageiro"]),
    _t("dim_localidade", [C("id_localidade", LONG), C("cep", STRING, max_length=8),
                          C("municipio", STRING), C("uf", STRING, max_length=2), C("endereco", STRING)],
       pk=["id_localidade"]),
    _t("dim_evento", [C("id_evento", LONG), C("data_evento", DATE),
                      C("nome_evento", STRING, max_length=200),
                      C("cidade_evento", STRING, max_length=100),
                      C("estado_evento", STRING, max_length=2),
                      C("categoria_evento", STRING, max_length=100)],
       pk=["id_evento"]),
    _t("fato_receita", [C("id_calendario", LONG), C("id_forma_pagamento", LONG),
                        C("id_passageiro", LONG), C("id_origem", LONG), C("id_destino", LONG),
                        C("valor_receita", MONEY), C("hora_compra", STRING),
                        C("id_evento", LONG, nullable=True)],
       pk=["id_calendario", "id_passageiro", "hora_compra"],
       fks=[("id_calendario", "dim_calendario", "id_calendario"),
            ("id_forma_pagamento", "dim_forma_pagamento", "id_forma_pagamento"),
            ("id_passageiro", "dim_passageiro", "id_passageiro"),
            ("id_origem", "dim_localidade", "id_localidade"),
            ("id_destino", "dim_localidade", "id_localidade"),
            ("id_evento", "dim_evento", "id_evento")]),
    _t("fato_despesa", [C("id_calendario", LONG), C("id_funcionario", LONG), C("id_veiculo", LONG),
                        C("valor_despesa", MONEY), C("tipo_despesa", STRING, max_length=20),
                        C("descricao", STRING), C("hora_compra", STRING)],
       pk=["id_calendario", "id_funcionario", "id_veiculo", "hora_compra"],
       fks=[("id_calendario", "dim_calendario", "id_calendario"),
            ("id_funcionario", "dim_funcionario", "id_funcionario"),
            ("id_veiculo", "dim_veiculo", "id_veiculo")]),
]}

DIMENSIONS = ("dim_calendario", "dim_funcionario", "dim_veiculo", "dim_forma_pagamento",
              "dim_passageiro", "dim_localidade", "dim_evento")
FACTS = ("fato_receita", "fato_despesa")
WAREHOUSE_ORDER = DIMENSIONS + FACTS

# The five payment methods, keyed 1-5 in this order; the revenue load uses key 1 (cash).
PAYMENT_METHODS = ("Dinheiro", "Cartão Débito", "Cartão Crédito", "PIX", "App Pagamento")
CASH_PAYMENT_ID = 1

# Weekday names from Sunday to Saturday, as the calendar dimension stores them.
WEEKDAYS_PT = ("Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
               "Sexta-feira", "Sábado")

# Portuguese month abbreviations, January to December, as event cards print them.
MONTHS_PT = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")

# Expense tags, fixed descriptions and times.
EXPENSE_MAINTENANCE = "MANUTENCAO"
EXPENSE_PAYROLL = "FUNCIONARIO"
PAYROLL_DESCRIPTION = "Pagamento funcionário"
EXPENSE_TIME = "12:00:00.000000"
DEFAULT_CATEGORY = "Não informado"
DEFAULT_VEHICLE_ID = 1

# Class string that marks an event card on a calendar page.
CARD_CLASS = "col-xs-12 col-sm-12 col-md-6 col-lg-4 mt20 link"


def table(name: str) -> TableDef:
    for group in (OPERATIONAL, RAW, WAREHOUSE):
        if name in group:
            return group[name]
    raise KeyError(name)
