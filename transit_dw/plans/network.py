"""The stop network: addresses linked by routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_dw.operators.graph import connected_components, hops_from

HUB_ADDRESS_ID = 1  # the central terminal


def route_edges(route: DataFrame, address: DataFrame) -> DataFrame:
    """Distinct (origin, destination) pairs of routes whose two ends are known addresses."""
    ids = address.select("address_id").distinct()
    pairs = route.select(F.col("origin_id").alias("src"), F.col("destination_id").alias("dst")).distinct()
    return (pairs.join(ids.withColumnRenamed("address_id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("address_id", "dst"), "dst", "left_semi"))


def stop_network_components(route: DataFrame, address: DataFrame) -> DataFrame:
    """Each address with its network (lowest reachable address id) and the network's size."""
    nodes = address.select(F.col("address_id").alias("node")).distinct()
    comp = connected_components(nodes, route_edges(route, address))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("address_id"), "component", F.col("size").cast("long")))


def hops_from_hub(route: DataFrame, address: DataFrame, hub: int = HUB_ADDRESS_ID) -> DataFrame:
    """Fewest trips from the hub to each reachable address (the hub itself at 0)."""
    nodes = address.select(F.col("address_id").alias("node")).distinct()
    hops = hops_from(hub, nodes, route_edges(route, address))
    return hops.select(F.col("node").alias("address_id"), "hops")
