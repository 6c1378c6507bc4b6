"""Approximate aggregates built on Spark's mergeable sketches.

Each sketch is built partially on the map side and merged after the shuffle, so its memory
per group is fixed whatever the number of rows, and a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_dw.operators.joins import broadcast_if_small
from transit_dw.session import materialize


def distinct_counts(df: DataFrame, group: Sequence[str], value: str, lg_k: int = 16,
                    exact_below: int = 1000) -> DataFrame:
    """Distinct ``value`` per group: a HyperLogLog sketch estimate, exact for small groups.

    The sketch (``hll_sketch_agg`` with 2^``lg_k`` buckets) has a relative standard error of
    about 1.04 / 2^(lg_k/2), 0.4% for ``lg_k`` 16, so 2% is five standard errors. Groups
    whose estimate could be under ``exact_below`` (with a 10% margin) are counted exactly in
    a second pass restricted to them; they hold at most about ``exact_below`` distinct values
    each, so that pass stays small.
    """
    group = list(group)
    sketch = F.expr(f"hll_sketch_estimate(hll_sketch_agg({value}, {lg_k}))")
    est = materialize(df.groupBy(*group).agg(sketch.alias("_est")))
    small = est.where(F.col("_est") < int(exact_below * 1.1)).select(*group)
    exact = (df.join(broadcast_if_small(small), group, "left_semi").select(*group, value).distinct()
             .groupBy(*group).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, group, "left")
            .select(*group, F.coalesce("_exact", "_est").cast("long").alias("estimate")))


def quantiles(df: DataFrame, group: Sequence[str], value: Column | str, probabilities: Sequence[float],
              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (rank error at most 1/``accuracy`` of the group), with
    the exact row count per group in ``n``."""
    v = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx(v.cast("double"), list(probabilities), accuracy).alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))])


def heavy_hitters(df: DataFrame, value: str, min_share: float, max_items: int = 100,
                  tracked: int = 10_000) -> DataFrame:
    """Values whose estimated share of rows exceeds ``min_share``, with estimated counts.

    Uses the frequent-items sketch behind ``approx_top_k``; its count error is about
    3.5 / ``tracked`` of all rows (0.035% for 10,000 tracked items), far below the share
    threshold's margins. The total row count is exact (a plain count).
    """
    items = df.select(F.expr(f"approx_top_k({value}, {max_items}, {tracked})").alias("_top"),
                      F.count(F.lit(1)).alias("_n"))
    exploded = items.select(F.explode("_top").alias("_t"), "_n")
    return (exploded.where(F.col("_t.count") > F.col("_n") * F.lit(min_share))
            .select(F.col("_t.item").alias(value), F.col("_t.count").cast("long").alias("estimate")))
