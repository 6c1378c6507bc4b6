"""Join helpers: broadcast only what has a checked size, and multiplicity handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count hinted for broadcast (rows here are under ~200 bytes, so at most ~200 MB).
# Above it the join stays a shuffle join, which adaptive execution may still turn into a
# broadcast once it has measured the side. ``transit_dw.broadcast.maxRows`` overrides it.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       bounded_by: DataFrame | None = None) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    Call it on a scanned or materialised table: the count then reads file metadata or the
    written rows instead of recomputing a plan. ``bounded_by`` is a table with at least as
    many rows as ``df`` (the table ``df`` was projected or de-duplicated from), counted
    instead of ``df``.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get("transit_dw.broadcast.maxRows", str(BROADCAST_MAX_ROWS)))
    rows = (bounded_by if bounded_by is not None else df).count()
    return F.broadcast(df) if rows <= max_rows else df


def expand_multiplicity(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Turns rows carrying a multiplicity back into that many rows.

    Large multiplicities are cut into chunks that are spread over partitions before they are
    expanded, so a row standing for millions of copies does not expand inside one task.
    """
    chunks = F.sequence(F.lit(0), ((F.col(count_col) - 1) / chunk).cast("long"))
    spread = (df.withColumn("_chunk", F.explode(chunks))
              .withColumn("_len", F.least(F.lit(chunk).cast("long"), F.col(count_col) - F.col("_chunk") * chunk)))
    big = spread.where(F.col(count_col) > chunk).repartition("_chunk", *[c for c in df.columns if c != count_col])
    small = spread.where(F.col(count_col) <= chunk)
    both = small.unionByName(big)
    return (both.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_len").cast("long"))))
            .drop("_chunk", "_len", "_copy", count_col))
