"""Small hand-built source tables for rule tests."""

from __future__ import annotations

from pyspark.sql import types as T

from transit_dw.sources.operational import Sources
from transit_dw.tables import SOURCES


def tiny_sources(spark, **tables) -> Sources:
    """Sources made of the given rows (lists of tuples in declared column order); every
    other table is empty."""
    frames = {}
    for name, definition in SOURCES.items():
        rows = tables.get(name, [])
        # Source files may hold nulls anywhere, so the test rows may too.
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in definition.schema.fields])
        frames[name] = spark.createDataFrame(rows, schema)
    return Sources(spark, "/nonexistent", overrides=frames, min_partitions=0)
