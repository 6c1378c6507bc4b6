"""Graph operators over edge tables, as iterated DataFrame joins.

Each round is one join of the edge table with the current node labels and one aggregation,
followed by a lineage cut (the labels are written to the shared working folder), so long
iterations neither grow the plan nor lose work when an executor goes away. Rounds continue
until nothing changes; no round limit cuts a result short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.session import materialize


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self loops and repeats removed."""
    both = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        edges.select(F.col(dst).alias("src"), F.col(src).alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the lowest node id reachable from each node, ignoring direction.

    Minimum-label propagation with pointer jumping: each round a node takes the lowest label
    among itself and its neighbours, then the label of that label, which at least halves the
    remaining distance on long chains.
    """
    links = materialize(undirected(edges))
    labels = materialize(nodes.select(F.col("node"), F.col("node").alias("label")).distinct())
    while True:
        from_neighbours = (links.join(labels, links.src == labels.node)
                           .select(F.col("dst").alias("node"), F.col("label")))
        proposed = (labels.unionByName(from_neighbours).groupBy("node")
                    .agg(F.min("label").alias("label")))
        hop = proposed.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = (proposed.join(hop, "label", "left")
                  .select("node", F.least("label", F.coalesce("jump", "label")).alias("label")))
        new = materialize(jumped)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def hops_from(start: int, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, hops)``: fewest directed edges from ``start`` to each reachable node.

    Breadth-first search by frontier: each round follows the edges out of the newly reached
    nodes and keeps the nodes not reached before.
    """
    links = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    reached = materialize(nodes.where(F.col("node") == start).select("node", F.lit(0).alias("hops")))
    frontier = reached
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        nxt = (links.join(frontier.select(F.col("node").alias("src")), "src")
               .select(F.col("dst").alias("node")).distinct()
               .join(reached.select("node"), "node", "left_anti")
               .select("node", F.lit(depth).alias("hops")))
        frontier = materialize(nxt)
        reached = materialize(reached.unionByName(frontier))
    return reached.select("node", F.col("hops").cast("int"))
