"""Friend suggestions: non-friends who share the most friends.

Common friends are counted through go-betweens of bounded degree only: a very popular
account says little about whether two of its friends know each other, and it would add a
quadratic number of pairs. Each go-between's neighbour list is therefore at most
``max_degree`` long, so building it never gathers an unbounded group, and the pairs it
emits (at most max_degree² / 2) are counted with a map-side combined aggregate keyed by the
pair, which spreads evenly whatever the hub structure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.graph import GRAPH_CTES, both_directions, degrees_of, simple_edges


def common_friend_pairs(edges: DataFrame, max_degree: int) -> DataFrame:
    """``(x, y, common)`` with ``x < y``: common friends of degree <= max_degree, common >= 1."""
    arcs = both_directions(edges)
    small = degrees_of(edges).where(F.col("degree") <= max_degree).select(F.col("node").alias("src"))
    lists = spread_join(arcs, small, "src", "left_semi").groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("nb"))
    pe = lists.select("nb", F.posexplode("nb").alias("pos", "x"))
    pairs = pe.select("x", F.explode(F.slice("nb", F.col("pos") + 2, F.size("nb"))).alias("y"))
    return pairs.groupBy("x", "y").agg(F.count(F.lit(1)).cast("long").alias("common"))


def friend_of_friend_candidates(arcs: DataFrame, k: int = 10, max_degree: int = 1000) -> DataFrame:
    """Per node ``u``: the ``k`` non-adjacent nodes sharing the most friends (through
    go-betweens of degree <= max_degree), ties by smaller id: ``(u, position, v, common)``.

    The rank filter is planned as a per-partition top-k before the shuffle by ``u``, so a
    node with a huge candidate list sends only k rows per map task.
    """
    e = simple_edges(arcs)
    pairs = common_friend_pairs(e, max_degree)
    keys = e.select(F.col("u").alias("x"), F.col("v").alias("y"))
    open_pairs = pairs.join(keys, ["x", "y"], "left_anti")
    both = open_pairs.select(F.col("x").alias("u"), F.col("y").alias("v"), "common").unionByName(
        open_pairs.select(F.col("y").alias("u"), F.col("x").alias("v"), "common")
    )
    w = Window.partitionBy("u").orderBy(F.col("common").desc(), F.col("v").asc())
    ranked = both.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("u", F.col("position").cast("int").alias("position"), "v", "common")


# Reference SQL (DuckDB) over ``friendships``.
FRIEND_OF_FRIEND_CANDIDATES_SQL = f"""WITH {GRAPH_CTES},
lo AS (SELECT a.src, a.dst FROM a JOIN d ON d.node = a.src WHERE d.degree <= 1000),
c AS (SELECT x.dst AS u, y.dst AS v, count(*)::BIGINT AS common FROM lo x JOIN lo y ON x.src = y.src AND x.dst <> y.dst
      GROUP BY x.dst, y.dst),
o2 AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.src = c.u AND a.dst = c.v)),
r AS (SELECT u, row_number() OVER (PARTITION BY u ORDER BY common DESC, v) AS position, v, common FROM o2)
SELECT u, position::INTEGER AS position, v, common FROM r WHERE position <= 10"""
