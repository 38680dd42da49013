"""Friendships whose loss would cut accounts off from the rest of their network.

A spanning tree is grown from the best-known account of each component. Every friendship outside
the tree gets a random label, which is noted at both of its ends. The labels in the part of a tree
below a branch cancel out, as each is found there twice, unless a friendship leads out of that
part. So a branch over nothing but cancelled labels is a bridge. Sums over all parts take a number
of rounds that grows with the logarithm of the tree's depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.functions.sampling import new_seed
from trigon.operators.components import connected_components
from trigon.operators.graph import both_directions, degrees_of, simple_edges
from trigon.session import Scratch


def spanning_forest(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, parent, component)`` of a breadth-first tree in each component; roots have no parent.

    The number of rounds is the greatest distance from a component's node of highest degree.
    """
    members = scratch.keep(connected_components(edges).join(degrees_of(edges), "node"))
    roots = members.groupBy("component").agg(F.max_by("node", F.struct("degree", "node")).alias("node"))
    tree = scratch.keep(roots.select("node", F.lit(None).cast("long").alias("parent"), F.lit(0).alias("level")))
    links, level = both_directions(edges), 0
    while True:
        edge_of_tree = tree.where(F.col("level") == level).select(F.col("node").alias("src"))
        found = spread_join(links, edge_of_tree, "src").groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("parent"))
        new = scratch.keep(found.join(tree, "node", "left_anti").withColumn("level", F.lit(level + 1)))
        if new.isEmpty():
            return tree.join(members.select("node", "component"), "node").select("node", "parent", "component")
        tree, level = tree.unionByName(new), level + 1


def bridge_friendships(arcs: DataFrame, seed: int | None = None) -> DataFrame:
    """``(u, v, cut_off)``: every bridge of G, and how many nodes the smaller side of it has.

    An edge on a cycle is taken for a bridge with a chance of 1 in 2**64.
    """
    scratch = Scratch(arcs.sparkSession, "bridges")
    edges = scratch.keep(simple_edges(arcs))
    tree = scratch.keep(spanning_forest(edges, scratch))
    branches = tree.where("parent IS NOT NULL").select(
        F.least("node", "parent").alias("u"), F.greatest("node", "parent").alias("v"))
    label = F.xxhash64(F.lit(seed or new_seed()), "u", "v")
    labels = edges.join(branches, ["u", "v"], "left_anti").select(F.explode(F.array("u", "v")).alias("node"), label.alias("label"))
    own = labels.groupBy("node").agg(F.bit_xor("label").alias("label"))
    # ``label`` and ``below`` cover what lies less than 2 ** round steps below; ``up`` is that many steps above.
    state = scratch.keep(tree.join(own, "node", "left").select(
        "node", F.col("parent").alias("up"), F.coalesce("label", F.lit(0).cast("long")).alias("label"), F.lit(1).cast("long").alias("below")))
    while not (lower := state.where("up IS NOT NULL")).isEmpty():
        sums = lower.select(F.col("up").alias("node"), "label", "below").unionByName(state.select("node", "label", "below"))
        sums = sums.groupBy("node").agg(F.bit_xor("label").alias("label"), F.sum("below").alias("below"))
        above = spread_join(state.select("node", F.col("up").alias("at")), state.select(F.col("node").alias("at"), "up"), "at", "left")
        after = scratch.keep(sums.join(above.select("node", "up"), "node"))
        scratch.drop(state)
        state = after
    sizes = tree.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    cut = tree.where("parent IS NOT NULL").join(state.where("label = 0").select("node", "below"), "node")
    return scratch.keep(spread_join(cut, sizes, "component").select(
        F.least("node", "parent").alias("u"), F.greatest("node", "parent").alias("v"),
        F.least("below", F.col("size") - F.col("below")).alias("cut_off")))
