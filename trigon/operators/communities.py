"""Triangle communities: clique percolation with k = 3.

Two triangles are linked when they share an edge; a community is the vertex set of a
connected group of linked triangles. Equivalently, edges that lie in a triangle are joined
through their triangles, and a community is a connected component of that edge-triangle
graph, whose nodes are edges, so a hub's many triangles spread over many tasks. The smallest
edge of a community is its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.components import connected_components
from trigon.operators.graph import simple_edges
from trigon.operators.triangles import triangles_of
from trigon.session import Scratch


def _edge(a: str, b: str) -> F.Column:
    return F.struct(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))


def edge_communities(edges: DataFrame) -> DataFrame:
    """``(edge, label)``: each edge in a triangle with its community's smallest edge.

    Edges are put in order and numbered, so that components are sought among plain numbers and the
    smallest number of a component stands for its smallest edge.
    """
    scratch = Scratch(edges.sparkSession, "communities")
    edges = scratch.keep(edges)
    numbers = scratch.keep(edges.orderBy("u", "v").select(F.struct("u", "v").alias("edge"), F.monotonically_increasing_id().alias("number")))
    sides = triangles_of(edges).select(_edge("apex", "x").alias("a"), _edge("apex", "y").alias("b"), _edge("x", "y").alias("c"))
    for side in ("a", "b", "c"):
        sides = spread_join(sides, numbers.select(F.col("edge").alias(side), F.col("number").alias(f"{side}_number")), side).drop(side)
    links = sides.select(F.inline(F.array(*[
        F.struct(F.col("a_number").alias("a"), F.col(f"{side}_number").alias("b")) for side in ("b", "c")])))
    found = scratch.keep(connected_components(links, "a", "b"))
    labels = spread_join(found, numbers.select(F.col("number").alias("component"), F.col("edge").alias("label")), "component")
    return spread_join(labels, numbers.withColumnRenamed("number", "node"), "node").select("edge", "label")


def communities_of(edges: DataFrame) -> DataFrame:
    """``(first_u, first_v, node, size)`` per community and member node."""
    lab = edge_communities(edges)
    members = lab.select("label", F.explode(F.array("edge.u", "edge.v")).alias("node")).distinct()
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return members.join(sizes, "label").select(
        F.col("label.u").alias("first_u"), F.col("label.v").alias("first_v"), "node", "size")


def triangle_communities(arcs: DataFrame) -> DataFrame:
    """Overlapping friend circles of the simple graph behind ``arcs`` (clique percolation, k = 3)."""
    return communities_of(simple_edges(arcs))
