"""Typed reading of the operational and raw source tables.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Columns are selected and
cast to the declared definition, so a wider or reordered file still loads with the fixed
schema, and only the columns a job uses reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.tables import SOURCES, TableDef


def read_table(spark: SparkSession, path: str, definition: TableDef,
               min_partitions: int | None = None) -> DataFrame:
    """One source table with the declared columns and types.

    When the files give fewer scan partitions than ``min_partitions`` (a few large files
    or row groups on a wide cluster), the rows are spread round-robin so that the work
    before the first shuffle uses every core; with many files this never triggers.
    """
    raw = spark.read.parquet(path)
    present = set(raw.columns)
    cols = []
    for c in definition.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    typed = raw.select(*cols)
    if min_partitions and typed.rdd.getNumPartitions() < min_partitions:
        typed = typed.repartition(min_partitions)
    return typed


# A table read in fewer partitions than this (one or two large files) is spread over this
# many at most: enough to use a node's cores, never thousands of tiny tasks on a wide cluster.
MAX_SPREAD_PARTITIONS = 64


class Sources:
    """Lazy, typed access to the source tables of one folder.

    ``Sources(spark, folder).ticket`` is the ticket table; ``overrides`` replaces a table by a
    given DataFrame (a batch, a stream, a filtered copy) while the rest still come from disk.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None,
                 min_partitions: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        configured = spark.conf.get("transit_dw.sources.minPartitions", None)
        default = min(spark.sparkContext.defaultParallelism, MAX_SPREAD_PARTITIONS)
        self.min_partitions = (min_partitions if min_partitions is not None
                               else int(configured) if configured else default)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), SOURCES[name], self.min_partitions)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCES:
            raise AttributeError(name)
        return self.get(name)

    def with_tables(self, **tables: DataFrame) -> "Sources":
        merged = {**self._cache, **tables}
        return Sources(self.spark, self.folder, merged, self.min_partitions)
