"""k-truss and truss numbers from one list of triangles.

The k-truss is the largest edge set in which every edge lies in at least k - 2 triangles of
the set. For one k, edges with too few triangles are taken out until none is left to take. A round
takes up only the triangles of the edges that leave, and subtracts them from the other edges' counts.

For the truss numbers, every edge starts with its number of triangles as its level
and repeatedly takes the largest h such that h of its triangles have two other edges of level h
or more. The level where nothing changes any more is the truss number less 2. All levels settle
at the same time, so there is no loop over k, and a round takes up only the triangles of edges whose
level is too high. In both, each round's edges are written to the shared folder and the round before
is removed, so a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.graph import simple_edges
from trigon.operators.levels import FEW, groups_of, settled_levels
from trigon.operators.triangles import triangles_of
from trigon.session import Scratch

_SIDES = ("a", "b", "c")


def _edge(a: str, b: str) -> F.Column:
    return F.struct(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))


def _sides(edges: DataFrame) -> DataFrame:
    """``(a, b, c)``: the three edges of each triangle."""
    return triangles_of(edges).select(_edge("apex", "x").alias("a"), _edge("apex", "y").alias("b"), _edge("x", "y").alias("c"))


def _support(sides: DataFrame) -> DataFrame:
    """``(edge, support)`` of every edge in a triangle."""
    return sides.select(F.explode(F.array(*_SIDES)).alias("edge")).groupBy("edge").agg(F.count(F.lit(1)).alias("support"))


def k_truss(arcs: DataFrame, k: int = 4) -> DataFrame:
    """``(u, v, support)`` of the k-truss of the simple graph behind ``arcs``, support counted inside it."""
    scratch = Scratch(arcs.sparkSession, "truss")
    edges = scratch.keep(simple_edges(arcs))
    sides = scratch.keep(_sides(edges))
    inside = scratch.keep(_support(sides).withColumn("leaves", F.col("support") < k - 2))
    while count := inside.where("leaves").count():
        touched = sides if count > FEW else groups_of(inside.where("leaves").select(F.col("edge").alias("item")), sides, _SIDES)
        for side in _SIDES:  # triangles that lost an edge earlier drop out here
            touched = spread_join(touched, inside.select(F.col("edge").alias(side), F.col("leaves").alias(f"{side}_leaves")), side)
        lost = touched.where(F.greatest(*[f"{side}_leaves" for side in _SIDES])).select(F.inline(F.array(*[
            F.struct(F.col(side).alias("edge"), F.col(f"{side}_leaves").alias("gone")) for side in _SIDES]))).where(
            "NOT gone").groupBy("edge").agg(F.count(F.lit(1)).alias("lost"))
        support = F.col("support") - F.coalesce("lost", F.lit(0))
        after = scratch.keep(inside.where("NOT leaves").join(lost, "edge", "left").select(
            "edge", support.alias("support"), (support < k - 2).alias("leaves")))
        scratch.drop(inside)
        inside = after
    found = inside.select("edge.u", "edge.v", "support")
    if k > 2:
        return found
    return edges.join(found, ["u", "v"], "left").select("u", "v", F.coalesce("support", F.lit(0)).alias("support"))


def truss_numbers(arcs: DataFrame) -> DataFrame:
    """``(u, v, truss)`` for every edge of the simple graph behind ``arcs``, ``u < v`` by id.

    ``truss`` is the largest k >= 2 whose k-truss holds the edge.
    """
    scratch = Scratch(arcs.sparkSession, "truss")
    edges = scratch.keep(simple_edges(arcs))
    levels = settled_levels(scratch, scratch.keep(_sides(edges)), _SIDES).select("item.u", "item.v", "level")
    return edges.join(levels, ["u", "v"], "left").select(
        "u", "v", (F.coalesce("level", F.lit(0)) + 2).cast("int").alias("truss"))
