"""The warehouse as a set of lazily computed, materialised tables over one set of sources.

``WarehouseModel(sources)`` computes each dimension on first use and writes it once to the
shared working folder, so the facts and reports that read it do not recompute its plan and
their joins see a table of known size. With ``stored`` tables the model computes a refresh:
each table holds the stored rows plus the rows the refresh adds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from transit_dw.plans import dimensions as D
from transit_dw.plans import facts as FX
from transit_dw.session import materialize
from transit_dw.sources.operational import Sources
from transit_dw.tables import DIMENSIONS, FACTS, WAREHOUSE, WAREHOUSE_ORDER

#: Compression of warehouse tables. Their files are read often and hold many texts of digits, which it makes a third smaller than snappy.
TABLE_CODEC = "zstd"


class WarehouseModel:
    def __init__(self, sources: Sources, stored: dict[str, DataFrame] | None = None,
                 stored_placeholders: DataFrame | None = None,
                 persist: Callable[[str, DataFrame], DataFrame] | None = None):
        """``persist(name, df)`` writes a computed table and returns it read back; by default
        tables are written to the shared working folder."""
        self.sources = sources
        self._persist = persist or (lambda name, df: materialize(df, TABLE_CODEC))
        self.spark = sources.spark
        self.stored = stored or {}
        self._stored_placeholders = stored_placeholders
        self._added: dict[str, DataFrame] = {}
        self._full: dict[str, DataFrame] = {}
        self._quarantine: dict[str, DataFrame] = {}
        self._placeholders: DataFrame | None = None
        self._strangers: DataFrame | None = None

    # -------------------------------------------------------------- public access
    def table(self, name: str) -> DataFrame:
        """The table after the load: stored rows plus added rows."""
        if name not in self._full:
            added = self.added(name)
            stored = self.stored.get(name)
            self._full[name] = added if stored is None else stored.unionByName(added)
        return self._full[name]

    def added(self, name: str) -> DataFrame:
        if name not in self._added:
            self._compute(name)
        return self._added[name]

    def quarantine(self, name: str) -> DataFrame | None:
        """Source rows that the table's load rejects, or None for a load that rejects none."""
        if name == "fato_receita":
            return FX.revenue_quarantine(**self.revenue_inputs(), strangers=self.strangers(), stored=self.stored.get(name))
        self.added(name)
        return self._quarantine.get(name)

    def placeholders(self) -> DataFrame:
        """Placeholder employee and vehicle; a refresh reuses the stored ones."""
        if self._placeholders is None:
            if self._stored_placeholders is not None:
                self._placeholders = self._stored_placeholders
            else:
                s = self.sources
                self._placeholders = self._persist(
                    "_placeholders", FX.expense_placeholders(s.admin_staff, s.employee, s.vehicle))
        return self._placeholders

    def placeholder_values(self):
        return FX.placeholder_values(self.placeholders())

    def all_tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in WAREHOUSE_ORDER}

    def prepare(self, *names: str) -> "WarehouseModel":
        """Computes the named tables (dimensions) concurrently ahead of their first use."""
        from transit_dw.session import run_concurrently

        run_concurrently({n: (lambda n=n: self.added(n)) for n in names if n not in self._added})
        return self

    def compute_all(self) -> dict[str, DataFrame]:
        """Loads every table: the placeholders and dimensions together, then both facts."""
        from transit_dw.session import run_concurrently

        self.placeholders()
        run_concurrently({n: (lambda n=n: self.added(n)) for n in DIMENSIONS})
        run_concurrently({n: (lambda n=n: self.added(n)) for n in FACTS})
        return self.all_tables()

    # -------------------------------------------------------------- loads
    def _set(self, name: str, load) -> None:
        self._added[name] = self._persist(name, load.added.select(*WAREHOUSE[name].column_names))
        if getattr(load, "quarantine", None) is not None:
            self._quarantine[name] = load.quarantine

    def _compute(self, name: str) -> None:
        s = self.sources
        st = self.stored.get(name)
        if name == "dim_calendario":
            self._set(name, D.dim_calendar(s.maintenance, s.payroll, s.ticket, s.route, st))
        elif name == "dim_funcionario":
            self._set(name, D.dim_employee(s.employee, st))
        elif name == "dim_veiculo":
            self._set(name, D.dim_vehicle(s.vehicle, st))
        elif name == "dim_forma_pagamento":
            self._set(name, D.dim_payment_method(self.spark, st))
        elif name == "dim_passageiro":
            self._set(name, D.dim_passenger(s.passenger, st))
        elif name == "dim_localidade":
            self._set(name, D.dim_location(s.address, st))
        elif name == "dim_evento":
            self._set(name, D.dim_event(s.tourism_event, st))
        elif name == "fato_receita":
            rows = FX.revenue_rows(**self.revenue_inputs(), strangers=self.strangers(), stored=st)
            self._added[name] = self._persist(name, rows).select(*WAREHOUSE[name].column_names)
        elif name == "fato_despesa":
            emp, veh = self.placeholder_values()
            m = FX.fact_expense_maintenance(s.maintenance, self.table("dim_veiculo"),
                                            self.table("dim_calendario"), emp, st)
            p = FX.fact_expense_payroll(s.payroll, self.table("dim_funcionario"),
                                        self.table("dim_calendario"), veh, st)
            combined = FX.fact_expense(m, p)
            self._added[name] = self._persist(name, combined.select(*WAREHOUSE[name].column_names))
        else:
            raise KeyError(name)

    def fact_plan(self, name: str) -> DataFrame:
        """A fact's rows as a plan, not written: for a job that reads the fact once."""
        s = self.sources
        if name == "fato_receita":
            return FX.fact_revenue(**self.revenue_inputs())
        if name == "fato_despesa":
            emp, veh = self.placeholder_values()
            m = FX.fact_expense_maintenance(s.maintenance, self.table("dim_veiculo"),
                                            self.table("dim_calendario"), emp)
            p = FX.fact_expense_payroll(s.payroll, self.table("dim_funcionario"),
                                        self.table("dim_calendario"), veh)
            return FX.fact_expense(m, p).select(*WAREHOUSE[name].column_names)
        raise KeyError(name)

    def strangers(self) -> DataFrame:
        """Passengers of tickets that are in no dimension, found once for the revenue load and its quarantine."""
        if self._strangers is None:
            self._strangers = FX.unknown_passengers(self.sources.ticket, self.table("dim_passageiro"))
        return self._strangers

    def revenue_inputs(self) -> dict[str, DataFrame]:
        s = self.sources
        return dict(ticket=s.ticket, route=s.route, address=s.address,
                    dim_calendario=self.table("dim_calendario"),
                    dim_passageiro=self.table("dim_passageiro"),
                    dim_localidade=self.table("dim_localidade"), dim_evento=self.table("dim_evento"))


# Reference SQL of the warehouse tables, as common table expressions over the source tables
# (registered as views under their names). Each job's own reference SQL builds on it; tests
# run it in DuckDB and compare with the Spark job.
WAREHOUSE_SQL_CTES = """
WITH
cal_dates AS (
  SELECT DISTINCT d FROM (
    SELECT serviced_on AS d FROM maintenance
    UNION ALL SELECT paid_on FROM payroll
    UNION ALL SELECT CAST(paid_at AS DATE) FROM ticket
    UNION ALL SELECT CAST(starts_at AS DATE) FROM route) x
  WHERE d IS NOT NULL),
dim_calendario AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id_calendario, d AS data_completa,
         ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
          'Sexta-feira', 'Sábado'][dayofweek(d) + 1] AS dia_semana,
         CAST(day(d) AS INTEGER) AS dia, CAST(month(d) AS INTEGER) AS mes,
         CAST(quarter(d) AS INTEGER) AS trimestre, CAST(year(d) AS INTEGER) AS ano
  FROM cal_dates),
dim_funcionario AS (
  SELECT DISTINCT ON (employee_id) employee_id AS id_funcionario, name AS nome_funcionario,
         cpf AS cpf_funcionario
  FROM employee WHERE length(name) <= 100 AND length(cpf) <= 11
  ORDER BY employee_id, name, cpf),
dim_veiculo AS (
  SELECT DISTINCT ON (vehicle_id) vehicle_id AS id_veiculo, vehicle_type AS tipo_veiculo,
         plate AS placa_veiculo, description AS descricao_veic
  FROM vehicle WHERE length(plate) <= 7
  ORDER BY vehicle_id, vehicle_type, plate, description NULLS FIRST),
dim_forma_pagamento AS (
  SELECT * FROM (VALUES (1::BIGINT, 'Dinheiro'), (2, 'Cartão Débito'), (3, 'Cartão Crédito'),
                        (4, 'PIX'), (5, 'App Pagamento')) v(id_forma_pagamento, forma_pagamento)),
dim_passageiro AS (
  SELECT DISTINCT ON (passenger_id) passenger_id AS id_passageiro, name AS nome_passageiro,
         cpf AS cpf_passageiro
  FROM passenger WHERE length(name) <= 100 AND length(cpf) <= 11
  ORDER BY passenger_id, name, cpf),
dim_localidade AS (
  SELECT DISTINCT ON (address_id) address_id AS id_localidade, postcode AS cep, city AS municipio,
         state AS uf, street AS endereco
  FROM address WHERE length(postcode) <= 8 AND length(state) <= 2
  ORDER BY address_id, postcode, city, state, street),
ev_typed AS (
  SELECT CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(event_date AS DATE) END AS data_evento,
         event_name AS nome_evento, city AS cidade_evento, state AS estado_evento,
         CASE WHEN category IS NULL OR category = '' THEN 'Não informado' ELSE category END
           AS categoria_evento
  FROM tourism_event),
dim_evento AS (
  SELECT CAST(row_number() OVER (ORDER BY data_evento, nome_evento, cidade_evento, estado_evento,
                                          categoria_evento) AS BIGINT) AS id_evento, *
  FROM ev_typed
  WHERE data_evento IS NOT NULL AND length(nome_evento) <= 200 AND length(cidade_evento) <= 100
    AND length(estado_evento) <= 2 AND length(categoria_evento) <= 100),
ev_min AS (
  SELECT cidade_evento, estado_evento, data_evento, min(id_evento) AS id_evento
  FROM dim_evento GROUP BY cidade_evento, estado_evento, data_evento),
rev_all AS (
  SELECT t.paid_at, t.passenger_id, t.route_id, c.id_calendario, r.origin_id, r.destination_id,
         r.fare, strftime(t.paid_at, '%H:%M:%S.%f') AS hora_compra, e.id_evento,
         (t.passenger_id IN (SELECT id_passageiro FROM dim_passageiro)
          AND r.origin_id IN (SELECT id_localidade FROM dim_localidade)
          AND r.destination_id IN (SELECT id_localidade FROM dim_localidade)
          AND r.fare IS NOT NULL) AS valid
  FROM ticket t
  JOIN route r ON t.route_id = r.route_id
  JOIN address a ON r.destination_id = a.address_id
  JOIN dim_calendario c ON CAST(t.paid_at AS DATE) = c.data_completa
  LEFT JOIN ev_min e ON a.city = e.cidade_evento AND a.state = e.estado_evento
                    AND CAST(r.starts_at AS DATE) = e.data_evento
  WHERE t.paid_at IS NOT NULL),
fato_receita_w AS (
  SELECT DISTINCT ON (id_calendario, passenger_id, hora_compra)
         id_calendario, 1::BIGINT AS id_forma_pagamento, passenger_id AS id_passageiro,
         origin_id AS id_origem, destination_id AS id_destino, fare AS valor_receita, hora_compra,
         id_evento, route_id, paid_at
  FROM rev_all WHERE valid
  ORDER BY id_calendario, passenger_id, hora_compra, route_id, id_evento NULLS FIRST),
fato_receita AS (
  SELECT id_calendario, id_forma_pagamento, id_passageiro, id_origem, id_destino, valor_receita,
         hora_compra, id_evento FROM fato_receita_w),
placeholders AS (
  SELECT COALESCE((SELECT min(employee_id) FROM admin_staff),
                  (SELECT min(employee_id) FROM employee)) AS employee_id,
         COALESCE((SELECT min(vehicle_id) FROM vehicle), 1) AS vehicle_id),
maint_cand AS (
  SELECT c.id_calendario, (SELECT employee_id FROM placeholders) AS id_funcionario,
         m.vehicle_id AS id_veiculo,
         TRY_CAST(printf('%.15g', m.cost) AS DECIMAL(20,2)) AS valor_despesa,
         'MANUTENCAO' AS tipo_despesa, m.description AS descricao,
         '12:00:00.000000' AS hora_compra, m.maintenance_id AS source_id
  FROM maintenance m JOIN dim_calendario c ON m.serviced_on = c.data_completa
  WHERE m.vehicle_id IN (SELECT id_veiculo FROM dim_veiculo)),
pay_cand AS (
  SELECT c.id_calendario, p.employee_id AS id_funcionario,
         (SELECT vehicle_id FROM placeholders) AS id_veiculo,
         TRY_CAST(printf('%.15g', p.amount) AS DECIMAL(20,2)) AS valor_despesa,
         'FUNCIONARIO' AS tipo_despesa, 'Pagamento funcionário' AS descricao,
         '12:00:00.000000' AS hora_compra, p.payment_id AS source_id
  FROM payroll p JOIN dim_calendario c ON p.paid_on = c.data_completa
  WHERE p.employee_id IN (SELECT id_funcionario FROM dim_funcionario)),
maint_win AS (
  SELECT DISTINCT ON (id_calendario, id_funcionario, id_veiculo, hora_compra) *
  FROM maint_cand ORDER BY id_calendario, id_funcionario, id_veiculo, hora_compra, source_id),
pay_win AS (
  SELECT DISTINCT ON (id_calendario, id_funcionario, id_veiculo, hora_compra) *
  FROM pay_cand ORDER BY id_calendario, id_funcionario, id_veiculo, hora_compra, source_id),
fato_despesa AS (
  SELECT id_calendario, id_funcionario, id_veiculo, valor_despesa, tipo_despesa, descricao,
         hora_compra FROM maint_win
  UNION ALL
  SELECT id_calendario, id_funcionario, id_veiculo, valor_despesa, tipo_despesa, descricao,
         hora_compra FROM pay_win p
  WHERE NOT EXISTS (SELECT 1 FROM maint_win m WHERE m.id_calendario = p.id_calendario
                    AND m.id_funcionario = p.id_funcionario AND m.id_veiculo = p.id_veiculo
                    AND m.hora_compra = p.hora_compra))
"""


def warehouse_sql(select: str) -> str:
    """A full query: the warehouse expressions followed by ``select``."""
    return WAREHOUSE_SQL_CTES + select
