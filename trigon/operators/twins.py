"""Accounts with largely the same friends: a similarity join over friend lists that misses no pair.

Every friend list is taken in rank order, least popular friends first. Two lists that share at
least half of their friends share one near the beginning of both, so only those beginnings are
matched. The most popular accounts stand at the end of nearly every list, where they bring
nobody together. What is matched is then compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.graph import GRAPH_CTES, annotate_edges
from trigon.session import Scratch

#: A longer list is matched whole, so that no sort has to hold it. Only as long lists can match it.
LONG_LIST = 10_000


def friend_list_twins(arcs: DataFrame, min_common: int = 5, min_similarity: float = 0.5) -> DataFrame:
    """``(u, v, common, similarity)`` of every pair of nodes of G with nearly equal neighbours.

    ``u`` and ``v`` themselves are left out of both lists. ``similarity`` is the share of common
    neighbours among all neighbours of either; both limits must be reached.
    """
    t = min_similarity
    arcs = Scratch(arcs.sparkSession, "twins").keep(annotate_edges(arcs).where(F.col("src_degree") >= min_common))
    # A twin has at least this many of a list's members: one of them is among the first that remain.
    needed = F.greatest(F.lit(min_common), F.ceil(t * (F.col("src_degree") - 1)))
    in_order = Window.partitionBy("src").orderBy("dst_degree", "dst")
    first = arcs.where(F.col("src_degree") <= LONG_LIST).withColumn("place", F.row_number().over(in_order)).where(
        F.col("place") <= F.col("src_degree") - needed + 1)
    posts = first.unionByName(arcs.where(F.col("src_degree") > LONG_LIST).withColumn("place", F.lit(1))).select(
        F.col("dst").alias("friend"), F.col("src").alias("u"), F.col("src_degree").alias("du"),
        (F.col("src_degree") - F.col("place")).alias("rest_u"))
    others = posts.withColumnsRenamed({"u": "v", "du": "dv", "rest_u": "rest_v"})
    enough = F.greatest(F.lit(min_common), t / (1 + t) * (F.col("du") + F.col("dv") - 2))
    pairs = spread_join(posts, others, "friend").where(
        (F.col("u") < F.col("v")) & (1 + F.least("rest_u", "rest_v") >= enough)
        & (F.least("du", "dv") >= t * F.greatest("du", "dv"))).select("u", "v", "du", "dv").distinct()

    u_small = F.col("du") <= F.col("dv")
    probe = pairs.select("u", "v", "du", "dv", F.when(u_small, F.col("u")).otherwise(F.col("v")).alias("src"),
                         F.when(u_small, F.col("v")).otherwise(F.col("u")).alias("large"))
    either = spread_join(probe, arcs.select("src", F.col("dst").alias("friend")), "src")
    of_large = arcs.select(F.col("src").alias("large"), F.col("dst").alias("friend"), F.lit(1).alias("shared"))
    # A friend of the smaller list is the other account itself, a friend of both, or neither.
    counted = either.join(of_large, ["large", "friend"], "left").groupBy("u", "v", "du", "dv").agg(
        F.count("shared").alias("common"), F.max((F.col("friend") == F.col("large")).cast("int")).alias("friends"))
    similarity = F.col("common") / (F.col("du") + F.col("dv") - F.col("common") - 2 * F.col("friends"))
    return counted.select("u", "v", "common", similarity.alias("similarity")).where(
        (F.col("common") >= min_common) & (F.col("similarity") >= t))


# Reference SQL (DuckDB) over ``friendships``: all pairs with a common friend, counted.
FRIEND_LIST_TWINS_SQL = f"""WITH {GRAPH_CTES},
c AS (SELECT x.src AS u, y.src AS v, count(*) AS common FROM a x JOIN a y ON x.dst = y.dst AND x.src < y.src GROUP BY 1, 2),
s AS (SELECT c.u, c.v, common, common / (du.degree + dv.degree - common - CASE WHEN e.u IS NULL THEN 0 ELSE 2 END) AS similarity
      FROM c JOIN d du ON du.node = c.u JOIN d dv ON dv.node = c.v LEFT JOIN e ON e.u = c.u AND e.v = c.v WHERE common >= 5)
SELECT u, v, common::BIGINT AS common, similarity FROM s WHERE similarity >= 0.5"""
