"""Loading operators: first-row-wins inserts, dense surrogate keys, next ids and samples.

A warehouse table behaves like an ``INSERT ... ON CONFLICT DO NOTHING`` target: a batch row is
added only when its key is new to the target and it is the first row of its key in the batch,
in an explicit total order. Nothing already stored is updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_dw.operators.joins import broadcast_if_small
from transit_dw.session import materialize


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the smallest in ``order``, ties broken by the remaining columns.

    Done as a ``min`` of a struct, which Spark aggregates partially before the shuffle, so a
    key holding a large share of the rows is reduced on the map side instead of landing whole
    in one task. Struct ordering puts nulls first in every ``order`` column.
    """
    key = list(key)
    order_cols = _cols(order)
    rest = [c for c in df.columns if c not in key]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order_cols)]
    packed = F.struct(*ordering, *[F.col(c) for c in rest])
    return (df.groupBy(*key).agg(F.min(packed).alias("_w"))
            .select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest])
            .select(*df.columns))


def anti_join_existing(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not yet in ``target`` (null keys never match)."""
    key = list(key)
    return batch.join(target.select(*key).distinct(), key, "left_anti").select(*batch.columns)


def insert_ignore(batch: DataFrame, target: DataFrame | None, key: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """The rows an insert-ignore of ``batch`` adds to ``target``, for one unique key."""
    new = batch if target is None else anti_join_existing(batch, target, key)
    return first_per_key(new, key, order)


def insert_ignore_any_key(batch: DataFrame, target: DataFrame | None,
                          keys: Sequence[Sequence[str]], order: Sequence[str | Column]) -> DataFrame:
    """As ``insert_ignore``, over every unique key of the table.

    Rows clashing with the target on any key are dropped first, then the batch is reduced key
    by key, keeping the smallest row in ``order`` each time.
    """
    new = batch
    if target is not None:
        for k in keys:
            new = anti_join_existing(new, target, k)
    for k in keys:
        new = first_per_key(new, k, order)
    return new


def next_key(df: DataFrame, column: str) -> Column:
    """Scalar column: one more than the largest ``column``, 1 for an empty table."""
    return df.agg((F.coalesce(F.max(column), F.lit(0)) + 1).cast("long")).scalar()


def max_key(df: DataFrame | None, column: str) -> int:
    """The largest stored key, 0 for an empty or absent table (one aggregate row)."""
    if df is None:
        return 0
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def fallback_key(candidates: Sequence[tuple[DataFrame, str]], default=None) -> Column:
    """The lowest key of the first non-empty table, else ``default`` (a scalar column)."""
    parts = [df.agg(F.min(c)).scalar() for df, c in candidates]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def limit_one(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """The first row in ``order``, or no row for an empty table."""
    return df.orderBy(*_cols(order)).limit(1)


def sample_rows(df: DataFrame, key: str, k: int, seed: str) -> DataFrame:
    """A repeatable pseudo-random sample of ``k`` rows.

    Rows are ordered by the hex MD5 of ``'<seed>:<key>'``, then by key, and the first ``k``
    kept; Spark plans this as a distributed top-k. The same seed gives the same rows.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(h, F.col(key)).limit(k)


def assign_dense_keys(df: DataFrame, order: Sequence[str], key: str, start: int | Column = 1,
                      partitions: int | None = None) -> DataFrame:
    """Adds ``key`` numbering the rows ``start, start+1, ...`` in ``order``.

    Works at any size without a single-partition window: the rows are range-partitioned and
    sorted on ``order``, written once so that partition contents are fixed, counted per
    partition, and each row's key is its position plus the rows of all earlier partitions.
    Only one number per partition reaches the driver side of the plan.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    fixed = materialize(ordered)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = (fixed.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
                .withColumn(key, (base + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long")))
    return numbered.drop("_part", "_pos", "_first", "_offset")


def clashing_rows(batch: DataFrame, stored: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """The rows of ``batch`` with a key that ``stored`` or another row of the batch has, each row once.

    The clashing values of every key are found first. They are few or none, so the batch's other columns
    meet only those. Keys with a null never clash.
    """
    clashes, flagged = F.lit(False), batch
    for i, key in enumerate(map(list, keys)):
        values = materialize(batch.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")))
        known = stored.select(*key).join(broadcast_if_small(values.select(*key)), key, "left_semi")
        bad = materialize(values.where("_rows > 1").select(*key).union(known).distinct())
        if not bad.isEmpty():
            flagged = flagged.join(broadcast_if_small(bad.withColumn(f"_clash{i}", F.lit(True))), key, "left")
            clashes = clashes | F.col(f"_clash{i}").isNotNull()
    return flagged.where(clashes).select(*batch.columns)


def append_or_refuse(batch: DataFrame, path: str, keys: Sequence[Sequence[str]]) -> dict[str, int]:
    """Appends all of ``batch`` to the Parquet table at ``path``, or nothing if any of its rows clashes.

    Returns ``batch_rows``, ``clashing_rows``, ``appended_rows`` and ``stored_rows`` after the load. The
    batch may depend on the stored table: it is written aside before anything is appended. A batch sent
    again clashes with itself in the table and is refused.
    """
    rows = materialize(batch)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    held, sent, clashing = stored.count(), rows.count(), clashing_rows(rows, stored, keys).count()
    added = 0 if clashing else sent
    if added:
        rows.write.mode("append").parquet(path)
    return {"batch_rows": sent, "clashing_rows": clashing, "appended_rows": added, "stored_rows": held + added}


class KeyClash(ValueError):
    """Raised by an append whose rows repeat a key."""


def append_rows(batch: DataFrame, path: str, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Appends ``batch`` to the Parquet table at ``path`` and returns the appended rows.

    Raises :class:`KeyClash` and appends nothing if a row has a key that is stored already or
    that another row of the batch has. Keys with a null never clash. The batch may depend on
    the stored table: it is written aside before anything is appended.
    """
    rows = materialize(batch)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    for key in map(list, keys):
        new = rows.select(*key).dropna()
        repeated = new.groupBy(*key).count().where("count > 1")
        if not repeated.isEmpty() or not new.join(stored.select(*key), key, "left_semi").isEmpty():
            raise KeyClash(f"rows not appended; repeated key: {', '.join(key)}")
    rows.write.mode("append").parquet(path)
    return rows
