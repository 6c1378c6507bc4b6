"""Upserting micro-batches into a Parquet table, one partition version at a time.

Parquet has no ``MERGE``, and files are never removed here, so the table is versioned: each
micro-batch reads the current rows of the partitions it touches, merges them with the batch
by the caller's rule, writes the merged partitions to a new folder, and then commits a
manifest (one small file) that maps every partition to the folder holding its current rows.
Readers follow the latest manifest, so they see the table before or after a batch, never
half of one. Untouched partitions keep their folders.

The merge rules used here are idempotent: a batch replayed after a failure is merged again
from the last committed manifest and gives the same rows.

Choose the partition column so that a batch touches few partitions, for ticket facts blocks
of consecutive payment days, where new tickets are mostly recent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "batch_id long, part string, path string"
_FOLDER = "_partition"  # partition values must be plain (numbers, yyyy-MM), as they name folders


def _manifest(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Partition value -> folder of its current rows, from the latest committed manifest."""
    try:
        manifests = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table_path}/_manifest/[0-9]*")
        latest = manifests.agg(F.max("batch_id")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return {}
        raise
    if latest is None:
        return {}
    rows = manifests.where(F.col("batch_id") == latest).collect()
    chosen = {}
    for r in rows:
        chosen[r["part"]] = r["path"]
    return chosen


def read_table(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame | None:
    """The current rows of an upserted table, or ``None`` before its first batch."""
    current = _manifest(spark, table_path)
    if not current:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*sorted(current.values()))


def upsert_partitions(batch: DataFrame, batch_id: int, table_path: str, partition_col: str,
                      merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Merges ``batch`` into the table at ``table_path``, partition by partition.

    ``merge(stored_rows_of_touched_partitions, batch)`` returns the new content of those
    partitions. The touched partition values (one per partition, a small set) and the
    manifest (one row per partition) are the only things collected.
    """
    spark = batch.sparkSession
    current = _manifest(spark, table_path)
    # A first batch meets no stored rows, so it is written without a look at its partitions.
    touched = sorted({str(r[0]) for r in batch.select(partition_col).distinct().collect()}) if current else []
    if current and not touched:
        return
    present = [current[p] for p in touched if p in current]
    stored = spark.read.parquet(*present) if present else None
    merged = merge(stored, batch)
    version = f"{table_path}/data/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    # The folders are named by a copy of the partition value, so the rows keep the column.
    (merged.withColumn(_FOLDER, F.col(partition_col).cast("string")).write.mode("errorifexists")
     .partitionBy(_FOLDER).parquet(version))
    # A touched partition whose merged rows came out empty has no folder and is dropped.
    written = {r[0] for r in spark.read.schema(f"{_FOLDER} string").parquet(version).distinct().collect()}
    updated = {p: path for p, path in current.items() if p not in touched} | {p: f"{version}/{_FOLDER}={p}" for p in written}
    if not updated and not current:
        return
    rows = [(batch_id, p, path) for p, path in updated.items()]
    (spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists")
     .parquet(f"{table_path}/_manifest/{batch_id:012d}-{uuid.uuid4().hex[:8]}"))
