"""Building, refreshing, validating, publishing and exporting the warehouse.

Storage layout under a warehouse root folder (on shared storage):

- ``builds/<id>/<table>``   Parquet tables written by a full build
- ``deltas/<id>/<table>``   rows a refresh adds, appended as a new folder
- ``changes/<id>/<table>``  files with corrected rows, in place of those that held them before
- ``loads/<id>/<table>``    tables loaded on their own, outside the published warehouse
- ``quarantine/<id>/<table>`` rejected source rows of that run, with the reason
- ``manifest/v<version>``   one single-file Parquet listing, per table, the folders that make it
- ``exports/<id>/<table>``  headed CSV of each table; the newest run folder is the current export

A run writes only new folders, validates the resulting tables, and then publishes by writing
the next manifest version as one file, so a reader sees the previous warehouse or the new one,
never a mix. A run stopped at any point leaves no published trace; running it again starts
from the last published version. One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_dw.operators.quality import ConstraintViolation, constraint_summary, key_text, summary_concurrently
from transit_dw.plans.model import TABLE_CODEC, WarehouseModel
from transit_dw.session import run_concurrently
from transit_dw.sources.csv_io import read_csv, write_csv
from transit_dw.sources.operational import Sources
from transit_dw.tables import WAREHOUSE, WAREHOUSE_ORDER

# Each revenue row with the attributes of its dimensions, by the tables' names in SQL. Passengers, the one large
# dimension, come first: rows may be shuffled to them, and don't have the texts of the other dimensions yet.
REVENUE_DETAILS_SQL = """
SELECT c.data_completa, c.dia_semana, r.hora_compra, f.forma_pagamento, r.id_passageiro, p.nome_passageiro,
       o.municipio AS origem_municipio, o.uf AS origem_uf, d.municipio AS destino_municipio, d.uf AS destino_uf,
       r.valor_receita, e.nome_evento, e.categoria_evento
FROM fato_receita r
LEFT JOIN dim_passageiro p ON r.id_passageiro = p.id_passageiro
LEFT JOIN dim_calendario c ON r.id_calendario = c.id_calendario
LEFT JOIN dim_forma_pagamento f ON r.id_forma_pagamento = f.id_forma_pagamento
LEFT JOIN dim_localidade o ON r.id_origem = o.id_localidade
LEFT JOIN dim_localidade d ON r.id_destino = d.id_localidade
LEFT JOIN dim_evento e ON r.id_evento = e.id_evento"""

PLACEHOLDERS = "_placeholders"
#: Columns in the files of a table that aren't part of it: the trip of a revenue row, by which later events find the row.
FILE_COLUMNS = {"fato_receita": [T.StructField("route_id", T.LongType())]}
PLACEHOLDER_SCHEMA = "employee_id long, employee_source string, vehicle_id long, vehicle_source string"


def new_run_id() -> str:
    """A new name for a run; names sort by time."""
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class WarehouseStore:
    """The published warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---------------------------------------------------------- manifest
    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/manifest/v*")
        except Exception as exc:  # no published version yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
                return None
            raise

    def current(self) -> tuple[int, dict[str, list[str]]] | None:
        """The latest complete published version and its table folders."""
        manifest = self._manifest()
        if manifest is None:
            return None
        expected = len(WAREHOUSE_ORDER) + 1
        complete = (manifest.groupBy("version").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") == expected).agg(F.max("version")).first()[0])
        if complete is None:
            return None
        return int(complete), self.paths_at(complete)

    def paths_at(self, version: int) -> dict[str, list[str]]:
        """The folders or files of each table in one published version."""
        rows = self._manifest().where(F.col("version") == version).select("table_name", "paths").collect()
        return {r["table_name"]: list(r["paths"]) for r in rows}

    def publish(self, tables: dict[str, list[str]]) -> int:
        current = self.current()
        version = 1 if current is None else current[0] + 1
        rows = [(version, name, paths) for name, paths in tables.items()]
        df = self.spark.createDataFrame(rows, "version long, table_name string, paths array<string>")
        # A name of its own for each attempt: one that was stopped midway doesn't block the next.
        df.coalesce(1).write.parquet(f"{self.root}/manifest/v{version:012d}-{uuid.uuid4().hex}")
        return version

    # ---------------------------------------------------------- reading
    def read(self, name: str, paths: list[str]) -> DataFrame:
        schema = PLACEHOLDER_SCHEMA if name == PLACEHOLDERS else WAREHOUSE[name].schema
        return self.spark.read.schema(schema).parquet(*paths)

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """As :meth:`read`, with the further columns that files of the table hold."""
        schema = T.StructType([*WAREHOUSE[name].schema.fields, *FILE_COLUMNS.get(name, [])])
        return self.spark.read.schema(schema).parquet(*paths)

    def table_names(self) -> list[str]:
        """Names of the published tables, sorted (empty before the first publish)."""
        current = self.current()
        return [] if current is None else sorted(n for n in current[1] if n in WAREHOUSE)

    def tables(self) -> dict[str, DataFrame]:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no published warehouse under {self.root}")
        _, paths = current
        return {name: self.read(name, p) for name, p in paths.items()}

    def register_views(self, database: str | None = None) -> list[str]:
        """Makes the published tables known to SQL under their names, and returns the names.

        All views show the version that is current now, also after a later publish. The session sees them as
        temporary views. With ``database`` they are also written to the catalog, for other sessions, together
        with ``receita_detalhada``, which shows each revenue row with its dimensions' attributes.
        """
        _, paths = self.current() or (0, {})
        names = sorted(n for n in paths if n in WAREHOUSE)
        for name in names:
            self.read(name, paths[name]).createOrReplaceTempView(name)
        if database and names:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/catalog/{database}'")
            for name in names:
                columns = ", ".join(WAREHOUSE[name].column_names)
                parts = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in paths[name])
                self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {parts}")
            detailed = REVENUE_DETAILS_SQL
            for name in names:
                detailed = detailed.replace(f" {name} ", f" `{database}`.{name} ")
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.receita_detalhada AS {detailed}")
        return names


def _writer(spark: SparkSession, folder: str, written: dict[str, str]):
    """A persist callback: write a table under ``folder`` and continue from the written rows."""

    def persist(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").option("compression", TABLE_CODEC).parquet(path)
        written[name] = path
        schema = PLACEHOLDER_SCHEMA if name == PLACEHOLDERS else WAREHOUSE[name].schema
        return spark.read.schema(schema).parquet(path)

    return persist


def warehouse_constraints(tables: dict[str, DataFrame], targets=None) -> DataFrame:
    """Every declared warehouse constraint with its violations, zero included."""
    return constraint_summary(tables, {n: WAREHOUSE[n] for n in tables},
                              limits=lambda d: [c for c, _ in d.text_limits], include_zero=True,
                              targets=targets)


def check_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, constraint), zero included; the tables are checked concurrently
    and only the summary rows (one per constraint) come back."""
    return summary_concurrently(tables, {n: WAREHOUSE[n] for n in tables},
                                limits=lambda d: [c for c, _ in d.text_limits], include_zero=True)


def _validate(tables: dict[str, DataFrame], placeholders: DataFrame, strict: bool) -> DataFrame:
    """Checks every table and raises when a constraint is broken.

    The placeholder employee or vehicle of the expenses may be missing from its dimension;
    rows that hold it are reported, and stop the run only in strict mode.
    """
    summary = check_warehouse(tables)
    broken = [r for r in summary.collect() if r.violations > 0]
    if broken and not strict:
        held = placeholders.first()
        allowed = {"foreign_key:id_funcionario": ("id_funcionario", held.employee_id),
                   "foreign_key:id_veiculo": ("id_veiculo", held.vehicle_id)}

        def by_placeholder(r) -> bool:
            if r.table_name != "fato_despesa" or r.constraint not in allowed:
                return False
            column, value = allowed[r.constraint]
            return tables["fato_despesa"].where(F.col(column) == value).count() == r.violations

        broken = [r for r in broken if not by_placeholder(r)]
    if broken:
        found = [f"{r.table_name} {r.constraint}: {r.violations}" for r in broken]
        raise ConstraintViolation("warehouse not published; violations: " + "; ".join(found))
    return summary


def _write_quarantine(model: WarehouseModel, folder: str) -> None:
    writes = {}
    for name in WAREHOUSE_ORDER:
        q = model.quarantine(name)
        if q is not None:
            writes[name] = (lambda q=q, name=name: q.write.mode("errorifexists").parquet(f"{folder}/{name}"))
    run_concurrently(writes)


def build_warehouse(sources: Sources, root: str, strict: bool = False,
                    export: bool = True) -> DataFrame:
    """Full rebuild: events, dimensions, facts; validate; publish; export as CSV.

    Returns one row per warehouse table with its row count. A constraint violation stops the
    run before publishing; see :func:`_validate` for the one exception and ``strict``.
    """
    spark = sources.spark
    store = WarehouseStore(spark, root)
    run = new_run_id()
    written: dict[str, str] = {}
    model = WarehouseModel(sources, persist=_writer(spark, f"{store.root}/builds/{run}", written))
    model.compute_all()                # placeholders and dimensions (events among them), then facts
    _write_quarantine(model, f"{store.root}/quarantine/{run}")
    tables = {n: model.table(n) for n in WAREHOUSE_ORDER}
    _validate(tables, model.placeholders(), strict)
    store.publish({n: [written[n]] for n in [*WAREHOUSE_ORDER, PLACEHOLDERS]})
    if export:
        export_csv(tables, f"{store.root}/exports/{run}")
    return row_counts(tables)


def load_table(sources: Sources, name: str, root: str, prepare: tuple[str, ...] = ()) -> DataFrame:
    """Loads one table, with the dimensions it refers to, and returns it as written.

    Rows go to ``loads/<id>/<table>`` and rejected source rows to ``quarantine/<id>/<table>``
    under ``root``. The published warehouse doesn't change.
    """
    run, root = new_run_id(), root.rstrip("/")
    model = WarehouseModel(sources, persist=_writer(sources.spark, f"{root}/loads/{run}", {})).prepare(*prepare)
    table, rejected = model.table(name), model.quarantine(name)
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(f"{root}/quarantine/{run}/{name}")
    return table


def refresh_warehouse(sources: Sources, root: str, strict: bool = False) -> DataFrame:
    """Adds only new keys to the published warehouse; stored rows never change.

    Dimensions are loaded before facts; new calendar dates are keyed after the stored ones;
    stored events are not added again; the stored expense placeholders are reused. Returns
    ``(table_name, row_count, rows_added)``.
    """
    spark = sources.spark
    store = WarehouseStore(spark, root)
    current = store.current()
    if current is None:
        raise FileNotFoundError(f"no published warehouse under {root} to refresh")
    _, paths = current
    stored = {n: store.read(n, p) for n, p in paths.items() if n != PLACEHOLDERS}
    placeholders = store.read(PLACEHOLDERS, paths[PLACEHOLDERS])
    run = new_run_id()
    written: dict[str, str] = {}
    model = WarehouseModel(sources, stored=stored, stored_placeholders=placeholders,
                           persist=_writer(spark, f"{store.root}/deltas/{run}", written))
    model.compute_all()
    _write_quarantine(model, f"{store.root}/quarantine/{run}")
    tables = {n: model.table(n) for n in WAREHOUSE_ORDER}
    _validate(tables, placeholders, strict)
    new_paths = {n: paths[n] + ([written[n]] if n in written else []) for n in WAREHOUSE_ORDER}
    new_paths[PLACEHOLDERS] = paths[PLACEHOLDERS]
    store.publish(new_paths)
    counts = run_concurrently({n: (lambda n=n: (tables[n].count(), model.added(n).count()))
                               for n in WAREHOUSE_ORDER})
    return spark.createDataFrame([(n, *counts[n]) for n in WAREHOUSE_ORDER],
                                 "table_name string, row_count long, rows_added long")


def published_changes(store: WarehouseStore, before: int, after: int) -> DataFrame:
    """The rows that version ``after`` holds and ``before`` doesn't: ``table_name, row_key, row_values``.

    ``row_key`` joins the primary key with '|' and ``row_values`` has all columns as text. Only files that one of the versions
    lacks are read, so a refresh costs the rows that it added.
    """
    old, new = store.paths_at(before), store.paths_at(after)
    parts = [store.spark.createDataFrame([], "table_name string, row_key string, row_values array<string>")]
    for name in WAREHOUSE_ORDER:
        came, went = ([p for p in a[name] if p not in b[name]] for a, b in ((new, old), (old, new)))
        if not came:
            continue
        rows = store.read(name, came)
        if went:
            rows = rows.exceptAll(store.read(name, went))
        table = WAREHOUSE[name]
        parts.append(rows.select(F.lit(name).alias("table_name"), key_text(table.primary_key).alias("row_key"),
                                 F.array(*[F.col(c).cast("string") for c in table.column_names]).alias("row_values")))
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (one count per table, run together)."""
    spark = next(iter(tables.values())).sparkSession
    counts = run_concurrently({n: df.count for n, df in tables.items()})
    return spark.createDataFrame([(n, counts[n]) for n in tables], "table_name string, row_count long")


def new_export_folder(root: str) -> str:
    """A new export folder under ``root``; run ids sort by time, so the newest is current and
    older exports are superseded without being deleted."""
    return f"{root.rstrip('/')}/exports/{new_run_id()}"


def export_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Writes each table to ``<folder>/<table>`` (a new folder) as headed CSV."""
    out = {name: f"{folder}/{name}" for name in tables}
    run_concurrently({name: (lambda name=name: write_csv(tables[name].select(*WAREHOUSE[name].column_names),
                                                         out[name]))
                      for name in tables})
    return out


def same_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with ``equal``: whether ``a`` and ``b`` hold the same rows with the same counts.

    Each row gets two 64-bit hashes of all its values, and their sums are compared, so no row is shuffled.
    Different tables count as equal only if both sums happen to agree, a chance of about one in 2^128.
    """
    tagged = (a.select(*a.columns, F.lit(True).alias("_ours"))
              .unionByName(b.select(*a.columns, F.lit(False).alias("_ours"))))
    # A hash skips nulls, so where they stand is hashed too.
    values = [part for c in a.columns for part in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    sums = [F.coalesce(F.sum(F.when(F.col("_ours"), x).otherwise(-x)), F.lit(0)) == 0 for x in (F.lit(1), *hashes)]
    return tagged.agg(reduce(lambda x, y: x & y, sums).alias("equal"))


def export_round_trip(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Exports every table as CSV, reads each folder back, and compares as multisets.

    Each table gives two scalars (rows read back, equal or not); only those reach the driver.
    """
    paths = export_csv(tables, folder)

    def check(name: str):
        back = read_csv(spark, paths[name], WAREHOUSE[name].schema)
        equal = same_multiset(tables[name].select(*WAREHOUSE[name].column_names), back).first()["equal"]
        return name, back.count(), bool(equal)

    results = run_concurrently({n: (lambda n=n: check(n)) for n in tables})
    return spark.createDataFrame([results[n] for n in tables],
                                 "table_name string, row_count long, round_trip_equal boolean")
