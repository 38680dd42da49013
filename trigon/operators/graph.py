"""Graph preparation: from a raw arc table to the degree-ranked, oriented graph.

Input arcs are ``(src, dst)`` rows as exported: possibly one-way, repeated, self-looped or
with a null end. The undirected simple graph G behind them has the edge ``{src, dst}`` for
every row with both ends present and ``src != dst``. Nodes are ranked by ``(degree, id)``;
orienting each edge from its lower- to its higher-ranked end gives an acyclic graph whose
out-degree is at most sqrt(2m), which is what keeps hub accounts from blowing up the
triangle jobs.

Column conventions: canonical undirected edges are ``(u, v)`` with ``u < v`` by id;
directed arcs are ``(src, dst)``; node tables are ``(node, degree)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.ids import rank_before
from trigon.functions.joins import spread_join


def simple_edges(arcs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Canonical undirected edges ``(u, v)``, ``u < v``: no nulls, loops, repeats or direction.

    The de-duplication is a hash aggregate on the pair, so it combines map-side before the
    shuffle and a hot node does not concentrate on one task (the key is the pair).
    """
    s, d = F.col(src), F.col(dst)
    return (
        arcs.where(s.isNotNull() & d.isNotNull() & (s != d))
        .select(F.least(s, d).alias("u"), F.greatest(s, d).alias("v"))
        .distinct()
    )


def both_directions(edges: DataFrame) -> DataFrame:
    """Arcs ``(src, dst)`` of canonical edges ``(u, v)``, each edge once in each direction."""
    return edges.select(F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        edges.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    )


def normalize_edges(arcs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """A simple symmetric arc list: every edge of G once in each direction, nothing else."""
    return both_directions(simple_edges(arcs, src, dst))


def degrees_of(edges: DataFrame) -> DataFrame:
    """``(node, degree)`` from canonical edges; the count is combined map-side, so hubs are cheap."""
    return (
        edges.select(F.explode(F.array("u", "v")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def node_degrees(arcs: DataFrame) -> DataFrame:
    """Degree (distinct neighbours) of every node of G; nodes only in bad rows are absent."""
    return degrees_of(simple_edges(arcs))


def degree_distribution(arcs: DataFrame) -> DataFrame:
    """How many nodes have each degree."""
    return node_degrees(arcs).groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


def with_degrees(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Canonical edges with both end degrees: ``(u, v, u_degree, v_degree)``.

    The degree table grows with the graph, so it is not forced into a broadcast. Both sides of
    each join are shuffled for it, which lets adaptive execution split the edges of a hub.
    """
    du = degrees.select(F.col("node").alias("u"), F.col("degree").alias("u_degree"))
    dv = degrees.select(F.col("node").alias("v"), F.col("degree").alias("v_degree"))
    return spread_join(spread_join(edges, du, "u"), dv, "v").select("u", "v", "u_degree", "v_degree")


def oriented(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Each canonical edge oriented by rank: ``(src, dst, src_degree, dst_degree)``, src first."""
    if degrees is None:
        degrees = degrees_of(edges)
    e = with_degrees(edges, degrees)
    u_first = rank_before("u_degree", "u", "v_degree", "v")
    return e.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
        F.when(u_first, F.col("u_degree")).otherwise(F.col("v_degree")).alias("src_degree"),
        F.when(u_first, F.col("v_degree")).otherwise(F.col("u_degree")).alias("dst_degree"),
    )


def annotate_edges(arcs: DataFrame) -> DataFrame:
    """Every arc of the symmetric edge list with both end degrees."""
    o = oriented(simple_edges(arcs))
    back = o.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"),
        F.col("dst_degree").alias("src_degree"), F.col("src_degree").alias("dst_degree"),
    )
    return o.unionByName(back)


def tag_edge_direction(arcs: DataFrame) -> DataFrame:
    """Every symmetric arc with its degrees and ``is_forward`` (src before dst in rank)."""
    o = oriented(simple_edges(arcs))
    back = o.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"),
        F.col("dst_degree").alias("src_degree"), F.col("src_degree").alias("dst_degree"),
        F.lit(False).alias("is_forward"),
    )
    return o.withColumn("is_forward", F.lit(True)).unionByName(back)


def orient_edges(arcs: DataFrame) -> DataFrame:
    """One row per edge of G, from its lower- to its higher-ranked end, with both degrees."""
    return oriented(simple_edges(arcs))


def adjacency(oriented_edges: DataFrame) -> DataFrame:
    """Forward neighbour lists ``(node, degree, nbrs)``, ``nbrs`` sorted by rank.

    A node's forward list holds only higher-ranked neighbours, so its length is bounded by
    sqrt(2m) however large the node's degree is; no hub list is ever built.
    """
    return oriented_edges.groupBy("src").agg(
        F.first("src_degree").alias("degree"),
        F.sort_array(F.collect_list(F.struct("dst_degree", "dst"))).alias("ranked"),
    ).select(
        F.col("src").alias("node"),
        "degree",
        F.transform("ranked", lambda x: x["dst"]).alias("nbrs"),
    )


def forward_adjacency(arcs: DataFrame, min_size: int = 2) -> DataFrame:
    """Forward neighbours of every node with at least ``min_size`` of them, sorted by rank."""
    adj = adjacency(orient_edges(arcs))
    return adj.where(F.size("nbrs") >= min_size).select("node", "degree", F.col("nbrs").alias("neighbors"))


# Reference SQL (DuckDB) over the table ``friendships``: the simple graph, its arcs and degrees.
GRAPH_CTES = """
e AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
      FROM friendships WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
a AS (SELECT u AS src, v AS dst FROM e UNION ALL SELECT v, u FROM e),
d AS (SELECT src AS node, count(*) AS degree FROM a GROUP BY src),
ad AS (SELECT a.src, a.dst, s.degree AS src_degree, t.degree AS dst_degree
       FROM a JOIN d s ON s.node = a.src JOIN d t ON t.node = a.dst),
o AS (SELECT * FROM ad WHERE (src_degree, src) < (dst_degree, dst))
"""

NORMALIZE_EDGES_SQL = f"WITH {GRAPH_CTES} SELECT src, dst FROM a"
NODE_DEGREES_SQL = f"WITH {GRAPH_CTES} SELECT node, degree FROM d"
DEGREE_DISTRIBUTION_SQL = f"WITH {GRAPH_CTES} SELECT degree, count(*) AS nodes FROM d GROUP BY degree"
ANNOTATE_EDGES_SQL = f"WITH {GRAPH_CTES} SELECT src, dst, src_degree, dst_degree FROM ad"
TAG_EDGE_DIRECTION_SQL = (
    f"WITH {GRAPH_CTES} SELECT src, dst, src_degree, dst_degree, "
    "(src_degree, src) < (dst_degree, dst) AS is_forward FROM ad"
)
ORIENT_EDGES_SQL = f"WITH {GRAPH_CTES} SELECT src, dst, src_degree, dst_degree FROM o"
FORWARD_ADJACENCY_SQL = f"""WITH {GRAPH_CTES}
SELECT src AS node, src_degree AS degree,
       list(dst ORDER BY dst_degree, dst) AS neighbors
FROM o GROUP BY src, src_degree HAVING count(*) >= 2"""
