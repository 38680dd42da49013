"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.session import Scratch


def connected_components(edges: DataFrame, a: str = "u", b: str = "v") -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Alternates large-star steps (every larger neighbour of a node moves to the node's smallest
    neighbour) and small-star steps (the same for smaller neighbours) until each component is a
    star around its smallest node. The number of rounds grows with the logarithm of the
    component size, so long chains are cheap. Each round keeps at most as many edges as before.
    Loops and edges with a null end are ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    x, y = F.col(a), F.col(b)
    links = scratch.keep(
        edges.where(x != y).select(F.least(x, y).alias("low"), F.greatest(x, y).alias("high")).distinct()
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        arcs = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        least = arcs.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
        moved = (spread_join(arcs, least, "node").where("other > node")
                 .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        stars = spread_join(moved, least, "high").select(
            F.explode(F.array(F.struct("least", F.col("low").alias("high")), F.struct("least", "high"))).alias("e"))
        after = scratch.keep(stars.select(F.col("e.least").alias("low"), F.col("e.high").alias("high"))
                             .where("low < high").distinct())
        scratch.drop(links)
        links = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def component_sizes(edges: DataFrame) -> DataFrame:
    """``(node, component, size)`` for every node of canonical edges ``(u, v)``."""
    scratch = Scratch(edges.sparkSession, "component-sizes")
    members = scratch.keep(connected_components(edges))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return scratch.keep(spread_join(members, sizes, "component").select("node", "component", "size"))


def _state(links: DataFrame) -> tuple:
    """The number of links and two order-free sums over them, which stay the same once nothing moves."""
    mixed = F.xxhash64("low", "high")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed.bitwiseAND(0xFFFFFFFF)),
                           F.sum(F.shiftrightunsigned(mixed, 32))).first())
