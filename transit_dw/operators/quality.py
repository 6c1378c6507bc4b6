"""Constraint checks as jobs returning the violations.

Parquet tables do not enforce keys, foreign keys, ``NOT NULL`` or text widths, so each
declared constraint becomes a query. In a constraint summary, the not-null, width and
foreign-key checks of one table share a single pass (the table meets each parent's key set,
broadcast when small) and one aggregate; key checks are partial aggregations on the key. The
orphan report counts child values first (map-side) and anti-joins the distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_dw.functions.expressions import char_length
from transit_dw.operators.joins import broadcast_if_small
from transit_dw.session import materialize, run_concurrently
from transit_dw.tables import TableDef

SUMMARY_SCHEMA = "table_name string, constraint string, violations long"

# Money must fit decimal(20,2): at most 18 digits before the point.
MONEY_LIMIT = 10 ** 18


def _union(frames: Iterable[DataFrame]) -> DataFrame | None:
    frames = list(frames)
    return reduce(DataFrame.unionByName, frames) if frames else None


def _long_to_rows(agg_row_df: DataFrame, pairs: list[tuple[str, str, str]], names: tuple[str, str, str]) -> DataFrame:
    """One aggregate row with one column per check, turned into one row per check."""
    a, b, c = names
    structs = [F.struct(F.lit(x).alias(a), F.lit(y).alias(b), F.col(col).cast("long").alias(c))
               for x, y, col in pairs]
    return agg_row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_counts(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for each column, zero included, in one pass."""
    columns = list(columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    return _long_to_rows(agg, [(table_name, c, f"_n{i}") for i, c in enumerate(columns)],
                         ("table_name", "column_name", "null_count"))


def key_text(cols: Iterable[str]) -> Column:
    """A key's columns joined by '|' as decimal or stored text."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, table_name: str, key: Iterable[str]) -> DataFrame:
    """Key values held by more than one row (exact repeats included); null parts left out."""
    key = list(key)
    not_null = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in key])
    return (df.where(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                    key_text(key).alias("key_value"), F.col("rows")))


def repeated_rows(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """The rows of ``df`` whose key another row may have too, with the key's columns alone.

    A key of several columns is first counted by its hash, so that the whole key of a row is shuffled only
    where a hash repeats: for rows with equal keys, and the rare others that share a hash.
    """
    key = list(key)
    keys = df.select(*key)
    if len(key) == 1:
        return keys
    hashed = keys.withColumn("_hash", F.xxhash64(*key))
    repeated = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash"))
    return hashed.join(broadcast_if_small(repeated), "_hash", "left_semi").select(*key)


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: child rows and distinct values whose non-null key is absent from the parent."""
    values = (child.where(F.col(child_col).isNotNull()).groupBy(child_col)
              .agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_col).alias(child_col)).distinct()
    missing = values.join(parents, child_col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).cast("long").alias("orphan_values"))


def limit_violation_expr(definition: TableDef, column: str) -> Column | None:
    c = definition.column(column)
    if c.max_length:
        return char_length(column) > c.max_length
    if column in definition.money_columns:
        return F.abs(F.col(column)) >= F.lit(MONEY_LIMIT)
    return None


def limit_violations(df: DataFrame, definition: TableDef, columns: Iterable[str] | None = None) -> DataFrame:
    """``(table_name, column_name, violating_rows, max_length)`` for columns with violations."""
    columns = list(columns if columns is not None else
                   [c for c, _ in definition.text_limits] + list(definition.money_columns))
    aggs = []
    for i, col in enumerate(columns):
        bad = limit_violation_expr(definition, col)
        aggs.append(F.count_if(bad).alias(f"_v{i}"))
        if definition.column(col).max_length:
            aggs.append(F.max(F.when(bad, char_length(col))).alias(f"_m{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"_m{i}"))
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, violating_rows long, max_length int")
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(definition.name).alias("table_name"), F.lit(col).alias("column_name"),
                        F.col(f"_v{i}").cast("long").alias("violating_rows"),
                        F.col(f"_m{i}").cast("int").alias("max_length"))
               for i, col in enumerate(columns)]
    return (agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
            .where(F.col("violating_rows") > 0))


def constraint_summary(tables: dict[str, DataFrame], definitions: dict[str, TableDef],
                       required: Callable[[TableDef], Iterable[str]] | None = None,
                       limits: Callable[[TableDef], Iterable[str]] | None = None,
                       include_zero: bool = False, targets: Iterable[str] | None = None) -> DataFrame:
    """``(table_name, constraint, violations)`` over every declared constraint of ``tables``.

    Constraint names: ``not_null:COL``, ``unique:COLS``, ``foreign_key:COL``, ``limit:COL``.
    For a unique key, violations counts the rows in repeated groups. With ``targets`` only
    those tables are checked; the others serve as parents of foreign keys.
    """
    required = required or (lambda d: d.required)
    limits = limits or (lambda d: [c for c, _ in d.text_limits] + list(d.money_columns))
    checked = list(targets) if targets is not None else list(tables)
    parts = []
    for name in checked:
        df = tables[name]
        d = definitions[name]
        checks = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in required(d)]
        checks += [(f"limit:{c}", F.count_if(limit_violation_expr(d, c))) for c in limits(d)]
        # Foreign keys share the same pass: the child meets each parent's key set.
        flagged = df
        for j, fk in enumerate(d.foreign_keys):
            if fk.parent not in tables:
                continue
            parent = tables[fk.parent]
            keys = parent.select(F.col(fk.parent_column).alias(f"_pk{j}")).distinct().withColumn(f"_ok{j}", F.lit(True))
            small = broadcast_if_small(keys, bounded_by=parent)
            if small is keys:  # whole rows would be shuffled to a large parent, so only the distinct values are
                parts.append(orphan_counts(df, fk.column, parent, fk.parent_column).select(
                    F.lit(name).alias("table_name"), F.lit(f"foreign_key:{fk.column}").alias("constraint"),
                    F.col("orphan_rows").alias("violations")))
                continue
            keys = small
            flagged = flagged.join(keys, F.col(fk.column) == F.col(f"_pk{j}"), "left")
            checks.append((f"foreign_key:{fk.column}",
                           F.count_if(F.col(fk.column).isNotNull() & F.col(f"_ok{j}").isNull())))
        if checks:
            agg = flagged.agg(*[e.alias(f"_c{i}") for i, (_, e) in enumerate(checks)])
            parts.append(_long_to_rows(agg, [(name, label, f"_c{i}") for i, (label, _) in enumerate(checks)],
                                       ("table_name", "constraint", "violations")))
        for key in d.keys:
            dup = duplicate_keys(repeated_rows(df, key), name, key)
            parts.append(dup.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))
                         .select(F.lit(name).alias("table_name"),
                                 F.lit("unique:" + ",".join(key)).alias("constraint"), "violations"))
    summary = _union(parts)
    return summary if include_zero else summary.where(F.col("violations") > 0)


def violating_rows(df: DataFrame, definition: TableDef, tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of one table that break any of its constraints, with the list ``broken`` in text order.

    Repeated keys and references to nothing are found first, from the key columns alone. Those values are few, so
    the table meets them in one pass without being shuffled, and not at all where a constraint holds.
    """
    labels = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in definition.required]
    labels += [F.when(limit_violation_expr(definition, c), F.lit(f"limit:{c}"))
               for c in [c for c, _ in definition.text_limits] + list(definition.money_columns)]
    suspects = {}
    for key in map(list, definition.keys):
        repeated = df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
        suspects["unique:" + ",".join(key)] = key, repeated.select(*key)
    for fk in definition.foreign_keys:
        if fk.parent in tables:
            parents = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            values = df.select(fk.column).dropna().distinct()
            suspects[f"foreign_key:{fk.column}"] = [fk.column], values.join(parents, fk.column, "left_anti")
    found = run_concurrently({label: (lambda bad=bad: materialize(bad)) for label, (_, bad) in suspects.items()})
    out = df
    for i, (label, bad) in enumerate(found.items()):
        if not bad.isEmpty():
            out = out.join(broadcast_if_small(bad.withColumn(f"_bad{i}", F.lit(True))), suspects[label][0], "left")
            labels.append(F.when(F.col(f"_bad{i}"), F.lit(label)))
    broken = F.array_sort(F.array_compact(F.array(*labels)))
    return out.select(*definition.column_names, broken.alias("broken")).where(F.size("broken") > 0)


class ConstraintViolation(Exception):
    """Raised by a strict load when its input breaks declared constraints."""


def summary_concurrently(tables: dict[str, DataFrame], definitions: dict[str, TableDef],
                         **options) -> DataFrame:
    """``constraint_summary`` computed table by table, the tables checked concurrently.

    Each table's checks are one job; only the summary rows (one per constraint) return.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [n for n in tables if n in definitions]
    results = run_concurrently({n: (lambda n=n: constraint_summary(tables, definitions, targets=[n],
                                                                   **options).collect())
                                for n in names})
    rows = [tuple(r) for n in names for r in results[n]]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
