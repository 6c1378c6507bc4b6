"""Dumps of the operational database: loading one under its constraints, and keeping history across several."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_dw.functions import expressions as X
from transit_dw.operators.joins import broadcast_if_small, expand_multiplicity
from transit_dw.operators.loading import insert_ignore_any_key
from transit_dw.operators.quality import key_text, limit_violation_expr
from transit_dw.session import materialize, run_concurrently
from transit_dw.sources.operational import Sources
from transit_dw.tables import OPERATIONAL, TableDef

#: How a dump's texts are cleaned before they are checked.
CLEANED = {"cpf": X.normalize_cpf, "plate": lambda c: F.substring(F.translate(c, "-", ""), 1, 7)}


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def accept_rows(rows: DataFrame, definition: TableDef, loaded: dict[str, DataFrame], path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the rows that keep all constraints of their table to ``path``; returns them and the others.

    ``loaded`` holds the tables that foreign keys point to, as loaded. A rejected row has the first reason that
    applies: ``not_null``, ``limit``, ``foreign_key`` or ``unique``. Of rows that share a key the lowest is loaded.
    """
    columns = list(definition.column_names)
    rows = rows.select(*[CLEANED[c](c).alias(c) if c in CLEANED else F.col(c) for c in columns])
    limits = [limit_violation_expr(definition, c) for c in (*(c for c, _ in definition.text_limits), *definition.money_columns)]
    unknown, typed = [], rows
    for i, fk in enumerate(definition.foreign_keys):
        # The ids that a parent lacks are few and found from the distinct ids, so whole rows aren't shuffled to it.
        parent = loaded[fk.parent]
        ids = parent.select(F.col(fk.parent_column).alias(fk.column))
        missing = materialize(typed.select(fk.column).dropna().distinct().join(broadcast_if_small(ids, bounded_by=parent), fk.column, "left_anti"))
        rows = rows.join(broadcast_if_small(missing.withColumn(f"_unknown{i}", F.lit(True))), fk.column, "left")
        unknown.append(F.col(f"_unknown{i}").isNotNull())
    reason = (F.when(_any([F.col(c).isNull() for c in definition.required]), F.lit("not_null"))
              .when(_any(limits), F.lit("limit")).when(_any(unknown), F.lit("foreign_key")))
    checked = materialize(rows.select(*columns, reason.alias("reason")))
    good = checked.where("reason is null").select(*columns)
    times = [c.name for c in definition.columns if c.dtype.typeName().startswith("timestamp")]
    insert_ignore_any_key(good, None, definition.keys, [*definition.primary_key, *times]).write.parquet(path)
    kept = rows.sparkSession.read.schema(good.schema).parquet(path)
    # What is left of the acceptable rows, copies included, gave way to a row with the same key.
    primary = list(definition.primary_key)
    if len(definition.keys) == 1:  # one row of each key was kept
        shared = good.groupBy(*primary).agg((F.count(F.lit(1)) - 1).alias("_lost"))
        surplus = expand_multiplicity(materialize(shared.where("_lost > 0")), "_lost")
    else:
        surplus = good.select(*primary).exceptAll(kept.select(*primary))
    bad = checked.where("reason is not null").select(*primary, "reason").unionByName(surplus.withColumn("reason", F.lit("unique")))
    return kept, bad.select(F.lit(definition.name).alias("table_name"), key_text(definition.primary_key).alias("row_key"), "reason")


def import_operational_dump(sources: Sources, folder: str) -> DataFrame:
    """Loads the dumped operational tables to ``<folder>/<table>.parquet`` and returns every rejected row.

    A table is loaded once all tables that it refers to are, those that wait for nothing together. So a row that
    depends on a rejected row is rejected too, and the loaded tables have no violations. The rejected rows are
    also written, to ``<folder>/rejected``.
    """
    loaded: dict[str, DataFrame] = {}
    rejected: list[DataFrame] = []
    while len(loaded) < len(OPERATIONAL):
        ready = [d for d in OPERATIONAL.values() if d.name not in loaded and all(fk.parent in loaded for fk in d.foreign_keys)]
        done = run_concurrently({d.name: (lambda d=d: accept_rows(sources.get(d.name), d, loaded, f"{folder}/{d.name}.parquet")) for d in ready})
        for name, (kept, bad) in done.items():
            loaded[name] = kept
            rejected.append(bad)
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{folder}/rejected")
    return sources.spark.read.parquet(f"{folder}/rejected")


#: The columns whose values have a history: those of the dimensions of employees, vehicles and passengers.
TRACKED = {"dim_funcionario": ("employee", "employee_id", ("name", "cpf")),
           "dim_veiculo": ("vehicle", "vehicle_id", ("vehicle_type", "plate", "description")),
           "dim_passageiro": ("passenger", "passenger_id", ("name", "cpf"))}
CHANGES = "table_name string, id long, row_values array<string>, since date"


def create_history(spark: SparkSession, path: str) -> None:
    """An empty history at ``path``, to be extended by dumps."""
    spark.createDataFrame([], CHANGES).write.parquet(path)


def record_dump(sources: Sources, on: str, path: str) -> None:
    """Appends to the history at ``path`` what the dump of the day ``on`` changed since the dump before.

    Only new or changed rows are written, and a row without values for each one that is missing. Nothing
    stored is rewritten, and recording the same dump again adds nothing. Dumps must come in order of time.
    """
    spark = sources.spark
    new = reduce(DataFrame.unionByName, [
        sources.get(table).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.array(*columns).alias("new_values"))
        for name, (table, key, columns) in TRACKED.items()])
    held = (spark.read.schema(CHANGES).parquet(path).groupBy("table_name", "id")
            .agg(F.max_by("row_values", "since").alias("row_values")))
    changed = held.join(new, ["table_name", "id"], "full").where(~F.col("row_values").eqNullSafe(F.col("new_values")))
    materialize(changed.select("table_name", "id", F.col("new_values").alias("row_values"), F.lit(on).cast("date").alias("since"))
                ).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every row, with the dumps that brought it and that ended it (null while current)."""
    versions = Window.partitionBy("table_name", "id").orderBy("since")
    return (spark.read.schema(CHANGES).parquet(path).withColumn("valid_to", F.lead("since").over(versions))
            .where("row_values is not null")
            .select("table_name", "id", "row_values", F.col("since").alias("valid_from"), "valid_to"))
