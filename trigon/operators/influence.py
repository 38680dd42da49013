"""How central every account is in the whole network.

A score is a small share that everybody has, and what its neighbours pass on: each divides most of
its own score evenly among its neighbours. Plain repetition of that rule gains little with each
round. Friendship has no direction, so Chebyshev's recurrence applies, which mixes the last two
rounds and needs less than a third of them. It stops once the error of every single score is
proven to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.graph import both_directions, degrees_of, simple_edges
from trigon.session import Scratch


def member_influence(arcs: DataFrame, passed_on: float = 0.85, error: float = 0.01) -> DataFrame:
    """``(node, score)`` for every node of G, each score within the relative ``error``; they sum to 1.

    The proof: where one more application of the rule moves a score by at most ``e`` times
    ``(1 - passed_on) * (1 / n + degree / 2m)``, the score is within ``e * (score + degree / 2m)``
    of the solution, because scores in proportion to the degree reproduce themselves.
    """
    scratch = Scratch(arcs.sparkSession, "influence")
    edges = scratch.keep(simple_edges(arcs))
    nodes = degrees_of(edges)
    size = nodes.agg(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("ends")).first()
    if not size["n"]:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    share, own = 1 / size["n"], F.col("degree") / size["ends"]
    links = both_directions(edges)
    now = scratch.keep(nodes.select("node", "degree", own.alias("score"), own.alias("last")))
    weight = 1.0
    while True:
        given = spread_join(links, now.select(F.col("node").alias("src"), (F.col("score") / F.col("degree")).alias("part")), "src")
        sums = given.groupBy(F.col("dst").alias("node")).agg(F.sum("part").alias("received"))
        ruled = scratch.keep(now.join(sums, "node").select(
            "node", "degree", "score", "last", ((1 - passed_on) * share + passed_on * F.col("received")).alias("next")))
        moved = F.abs(F.col("next") - F.col("score")) / ((1 - passed_on) * (share + own))
        proof = ruled.agg(F.max(moved).alias("moved"), F.max(1 + own / F.col("score")).alias("spread"), F.min("score").alias("least")).first()
        scratch.drop(now)
        if proof["least"] > 0 and proof["moved"] * proof["spread"] < 0.9 * error:
            return ruled.select("node", "score")
        mixed = weight * (F.col("next") - F.col("last")) + F.col("last")
        now = scratch.keep(ruled.select("node", "degree", mixed.alias("score"), F.col("score").alias("last")))
        scratch.drop(ruled)
        weight = 1 / (1 - passed_on**2 / (2 if weight == 1.0 else 4 / weight))
