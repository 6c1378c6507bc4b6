"""Session helpers: the shared working folder and lineage cuts.

Intermediate tables are written under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage (HDFS, S3, ...) so that a lost executor never loses them. Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="transit-dw-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared working folder."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Writes ``df`` to a new table in the shared working folder and reads it from there.

    This cuts the lineage. Unlike ``checkpoint()``, which computes its input twice unless it is also
    cached, it runs ``df`` once, and later reads can skip columns.
    ``codec`` is the compression of its files, the session's by default.
    """
    path = work_path(df.sparkSession, "tables")
    (df.write.option("compression", codec) if codec else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def configure_for_scale(spark: SparkSession, task_read: str = "16m", file_read: str | None = "32m") -> None:
    """Runtime re-planning settings every job here relies on; small shuffle partitions are joined up to ``task_read``.

    A task reads at most ``file_read`` of its table's files, or what the session allows for None. Rows of ids and times take
    ten times as much memory as in their files when a task groups them, so tasks of large tables would spill to disk.
    """
    if file_read:
        spark.conf.set("spark.sql.files.maxPartitionBytes", file_read)
    for key, value in {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        # What a task reads from a shuffle is several times larger in memory, where rows are aggregated or sorted.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_read,
        # Calendar pages are large rows; keep Arrow batches to the card reader small.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    }.items():
        spark.conf.set(key, value)


def run_concurrently(tasks: dict, workers: int = 8) -> dict:
    """Runs independent Spark actions from a thread pool and returns their results by name.

    Small jobs each pay a fixed scheduling cost; submitted together they overlap on the
    cluster instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
