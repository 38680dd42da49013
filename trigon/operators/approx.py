"""Estimators for graphs too large to count exactly.

- Triangle totals and per-node counts sample *forward edges* ``(apex, mid)`` of the rank
  order with probability ``p`` and count exactly the triangles whose first edge is sampled:
  every triangle has exactly one such edge, so ``sum / p`` is unbiased, contributions of
  different edges are independent, and the expensive intersection step shrinks by ``p``.
- Transitivity samples *forward wedges* (connected triples centred on their lowest-ranked
  vertex), a fixed number of them with replacement, and checks which of them close; the
  triple total W is exact and cheap.
- 4-cliques sample pairs of nodes that close a triangle over the same edge, and check which pairs
  are friends. The sample grows until enough of them are, so the error holds for sparse graphs too.
- Node counts use HyperLogLog and degree quantiles use Spark's approximate percentile, both
  merged map-side.

Every sample decision hashes a seed with the row key (see :mod:`trigon.functions.sampling`),
so each run is reproducible given its seed and survives task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.sampling import new_seed, uniform01
from trigon.operators.graph import adjacency, degrees_of, oriented, simple_edges
from trigon.operators.cliques import count_cliques
from trigon.operators.triangles import closures_of, extend, frontier
from trigon.session import Scratch


def approx_node_count(arcs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of nodes of G (ends of an edge), as ``nodes_estimate``.

    HyperLogLog++ over both ends of every usable row: no de-duplication pass is needed,
    because the sketch ignores repeats. ``rsd`` is the relative standard deviation.
    """
    ok = arcs.where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    ends = ok.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.agg(F.approx_count_distinct("node", rsd).cast("long").alias("nodes_estimate"))


def approx_degree_quantiles(arcs: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000) -> DataFrame:
    """``(q, degree)``: a degree whose rank is within 1/accuracy of q among all nodes of G."""
    d = degrees_of(simple_edges(arcs))
    pct = d.agg(F.percentile_approx("degree", [float(q) for q in qs], accuracy).alias("v"))
    return pct.select(F.posexplode("v").alias("i", "degree")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("degree").cast("long").alias("degree"),
    )


def sampled_closures(edges: DataFrame, p: float, seed: int) -> DataFrame:
    """``(apex, mid, common)`` for the forward edges ``(apex, mid)`` kept with probability p."""
    adj = adjacency(oriented(edges))
    rows = frontier(adj).where(uniform01(seed, "apex", "mid") < F.lit(p))
    return extend(rows, adj)


def approx_triangle_count(arcs: DataFrame, p: float = 0.1, seed: int | None = None, hits: int = 1_000) -> DataFrame:
    """Estimate of the triangle total from a sample of forward edges, a share ``p`` of them at first.

    Each triangle is found from its first edge (lowest- to middle-ranked vertex). The share doubles
    until the sample has at least ``hits`` triangles, so graphs with few triangles are counted
    exactly in the end.
    """
    seed = new_seed() if seed is None else seed
    while True:
        c = sampled_closures(simple_edges(arcs), p, seed)
        found = c.agg(F.coalesce(F.sum(F.size("common")), F.lit(0))).first()[0]
        if found >= hits or p >= 1:
            return arcs.sparkSession.createDataFrame([(found / p,)], "triangles_estimate double")
        p = min(1.0, 2 * p)


def approx_local_triangle_counts(arcs: DataFrame, p: float = 0.1, seed: int | None = None) -> DataFrame:
    """``(node, triangles_estimate)`` for every node of G: triangles containing it,
    estimated from the triangles found through a ``p`` sample of forward edges."""
    seed = new_seed() if seed is None else seed
    e = simple_edges(arcs)
    c = sampled_closures(e, p, seed).where(F.size("common") > 0)
    n = F.size("common")
    ends = c.select(F.inline(F.array(
        F.struct(F.col("apex").alias("node"), n.alias("t")),
        F.struct(F.col("mid").alias("node"), n.alias("t")),
    )))
    thirds = c.select(F.explode("common").alias("node"), F.lit(1).alias("t"))
    per = ends.unionByName(thirds).groupBy("node").agg((F.sum("t") / F.lit(float(p))).alias("est"))
    nodes = degrees_of(e).select("node")
    return nodes.join(per, "node", "left").select(
        "node", F.coalesce("est", F.lit(0.0)).alias("triangles_estimate")
    )


def approx_transitivity(arcs: DataFrame, draws: int = 400_000, seed: int | None = None) -> DataFrame:
    """Estimated global clustering coefficient 3T / W from a sample of connected triples.

    W = sum of d(d-1)/2 is exact. T is estimated from about ``draws`` forward wedges, drawn with
    replacement: each apex draws in proportion to its wedges, straight from its forward list, so
    no wedge is listed that is not drawn. Each triangle is exactly one closed forward wedge, so
    the closed share of the draws times the number of forward wedges estimates T. The sample is
    the same size for every graph.
    """
    seed = new_seed() if seed is None else seed
    e = simple_edges(arcs)
    o = oriented(e)
    lists = adjacency(o).where(F.size("nbrs") >= 2).withColumn("k", F.size("nbrs").cast("long"))
    total = lists.agg(F.sum(F.expr("k * (k - 1) div 2")).alias("total"))
    due = F.expr("k * (k - 1) div 2") * F.lit(float(draws)) / F.col("total")
    times = F.floor(due + uniform01(seed, "node")).cast("int")
    drawn = lists.crossJoin(F.broadcast(total)).withColumn("times", times).where("times > 0").select(
        "node", "nbrs", "k", "total", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("draw"))
    one = F.floor(uniform01(seed + 1, "node", "draw") * F.col("k")).cast("int")
    two = F.floor(uniform01(seed + 2, "node", "draw") * (F.col("k") - 1)).cast("int")
    two = two + (two >= one).cast("int")
    ends = drawn.select("total", F.get("nbrs", F.least(one, two)).alias("mid"), F.get("nbrs", F.greatest(one, two)).alias("y"))
    closing = o.select(F.col("src").alias("mid"), F.col("dst").alias("y"))
    t_est = ends.join(closing, ["mid", "y"], "left_semi").agg(
        (F.count(F.lit(1)) * F.max("total") / F.lit(float(draws))).alias("t"))
    w = degrees_of(e).agg(F.sum(F.expr("degree * (degree - 1) div 2")).cast("double").alias("w"))
    return w.crossJoin(t_est).select(
        F.when(F.coalesce(F.col("w"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise(3.0 * F.coalesce(F.col("t"), F.lit(0.0)) / F.col("w"))
        .alias("transitivity_estimate")
    )


def approx_four_clique_count(arcs: DataFrame, hits: int = 2_000, seed: int | None = None) -> DataFrame:
    """Estimated number of 4-cliques of G, as one row ``cliques_estimate``; 0 when there is none.

    Each 4-clique is one pair ``(x, y)`` of friends among the nodes that close a triangle over its
    lowest-ranked edge ``(apex, mid)``. Pairs are drawn with replacement, in proportion to how
    many each edge has. A sample with fewer than ``hits`` pairs of friends is replaced by one
    eight times as large, which keeps the relative standard deviation near ``1 / sqrt(hits)``
    whatever the share of friends. Once a sample would be as large as all pairs, they are counted.
    """
    seed = new_seed() if seed is None else seed
    spark, e = arcs.sparkSession, simple_edges(arcs)
    k = F.size("common").cast("long")
    rows = Scratch(spark, "four-cliques").keep(closures_of(e).where(k >= 2).select(
        "apex", "mid", "common", F.floor(k * (k - 1) / 2).alias("pairs")))
    total = rows.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    friends = e.select(F.struct("u", "v").alias("pair"))
    draws = 20 * hits
    while draws < total:
        seed += 3
        times = F.floor(F.col("pairs") * F.lit(draws / total) + uniform01(seed, "apex", "mid"))
        drawn = rows.withColumn("times", times).where("times > 0").select(
            F.explode(F.transform(F.sequence(F.lit(1).cast("long"), "times"), lambda i: _random_pair(seed, i))).alias("pair"))
        found = drawn.join(friends, "pair", "left_semi").count()
        if found >= hits:
            return spark.range(1).select(F.lit(found * total / draws).alias("cliques_estimate"))
        draws *= 8
    return count_cliques(e, 4).select(F.col("cliques").cast("double").alias("cliques_estimate"))


def _random_pair(seed: int, draw: F.Column) -> F.Column:
    """Two different members of ``common`` as a canonical pair ``(u, v)``."""
    size = F.size("common")
    one = F.floor(uniform01(seed + 1, "apex", "mid", draw) * size).cast("int")
    two = F.floor(uniform01(seed + 2, "apex", "mid", draw) * (size - 1)).cast("int")
    x, y = F.get("common", one), F.get("common", two + (two >= one).cast("int"))
    return F.struct(F.least(x, y).alias("u"), F.greatest(x, y).alias("v"))
