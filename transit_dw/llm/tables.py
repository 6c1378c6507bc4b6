"""Helpers that the text operators share: whole tables, ordered partitions and shared files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.session import configure_for_scale, work_path


def whole_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All rows of ``<source_dir>/<name>.parquet``, in Arrow batches small enough for long texts."""
    configure_for_scale(spark, task_read="64m", file_read=None)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def task_count(df: DataFrame) -> int:
    """Partitions for a shuffle of all of ``df``: as many as it is read in, or the session's setting if higher."""
    setting = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(setting, df.rdd.getNumPartitions())


def range_bounds(df: DataFrame, key: str, parts: int) -> list[int]:
    """At most ``parts - 1`` ascending values that cut the integer column ``key`` into even ranges.

    Only these bounds reach the driver.
    """
    at = [i / parts for i in range(1, parts)]
    found = df.select(F.percentile_approx(key, F.lit(at), F.lit(20 * parts)).alias("b")).first() if at else None
    return sorted(set(found.b or [])) if found else []


def range_of(key: str, bounds: list[int]) -> Column:
    """Number of the range that ``key`` falls in; null keys come first."""
    if not bounds:
        return F.lit(0)
    after = F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(key))
    return F.when(F.col(key).isNull(), F.lit(0)).otherwise(F.size(after))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each job when the job ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """URI of a new folder on the storage that all workers share."""
    path = work_path(spark, *parts)
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return path


def open_folder(uri: str):
    """The file system of a URI and the path in it, made if it isn't there."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path
