"""Graph metrics built on degrees and triangle counts: clustering, transitivity, hubs, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.graph import GRAPH_CTES, degrees_of, simple_edges
from trigon.operators.triangles import (
    TRIANGLE_CTES,
    apex_counts_of,
    count_triangles,
    edge_support_of,
    node_counts_of,
)
from trigon.session import Scratch


def _clustering(d: F.Column, t: F.Column) -> F.Column:
    return F.when(d < 2, F.lit(0.0)).otherwise(2.0 * t / (d * (d - 1)))


def local_clustering_of(edges: DataFrame) -> DataFrame:
    nodes = degrees_of(edges).join(node_counts_of(edges), "node")
    return nodes.select("node", "degree", "triangles",
                        _clustering(F.col("degree"), F.col("triangles")).alias("clustering"))


def local_clustering(arcs: DataFrame) -> DataFrame:
    """Local clustering coefficient 2t / (d(d-1)) of every node (0.0 when d < 2)."""
    return local_clustering_of(simple_edges(arcs))


def average_clustering(arcs: DataFrame) -> DataFrame:
    """Number of nodes and their mean local clustering coefficient (null with no nodes)."""
    lc = local_clustering(arcs)
    return lc.agg(F.count(F.lit(1)).cast("long").alias("nodes"), F.avg("clustering").alias("average_clustering"))


def global_transitivity(arcs: DataFrame) -> DataFrame:
    """Triangles, connected triples and their ratio 3T / triples (0.0 with no triples)."""
    e = simple_edges(arcs)
    triples = degrees_of(e).agg(
        F.coalesce(F.sum(F.expr("degree * (degree - 1) div 2")), F.lit(0)).cast("long").alias("connected_triples")
    )
    t = count_triangles(e)
    return t.crossJoin(triples).select(
        "triangles", "connected_triples",
        F.when(F.col("connected_triples") == 0, F.lit(0.0))
        .otherwise(3.0 * F.col("triangles") / F.col("connected_triples")).alias("transitivity"),
    )


def edge_overlap(arcs: DataFrame) -> DataFrame:
    """Per edge: common neighbours and overlap = common / (|N(u) ∪ N(v)| - 2)."""
    e = simple_edges(arcs)
    deg = degrees_of(e)
    s = edge_support_of(e)
    du = deg.select(F.col("node").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("node").alias("v"), F.col("degree").alias("dv"))
    j = spread_join(spread_join(s, du, "u"), dv, "v")
    denom = F.col("du") + F.col("dv") - F.col("support") - 2
    return j.select("u", "v", F.col("support").alias("common"),
                    F.when(denom == 0, F.lit(0.0)).otherwise(F.col("support") / denom).alias("overlap"))


def top_apexes(arcs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apexes credited with most triangles (ties by smaller id), with positions.

    A global top-k: each partition keeps its best ``k`` before the final merge.
    """
    top = apex_counts_of(simple_edges(arcs)).orderBy(F.desc("triangles"), F.asc("apex")).limit(k)
    w = Window.orderBy(F.desc("triangles"), F.asc("apex"))
    return top.select(F.row_number().over(w).alias("position"), "apex", "degree", "triangles")


def hub_triangle_share(arcs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-degree nodes, their triangles and share of the triangle total."""
    e = simple_edges(arcs)
    hubs = degrees_of(e).orderBy(F.desc("degree"), F.asc("node")).limit(k)
    w = Window.orderBy(F.desc("degree"), F.asc("node"))
    ranked = hubs.select(F.row_number().over(w).alias("position"), "node", "degree")
    counts = node_counts_of(e)
    total = count_triangles(e)
    return (
        ranked.join(counts, "node").crossJoin(total.select(F.col("triangles").alias("total")))
        .select("position", "node", "degree", F.col("triangles"),
                F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("triangles") / F.col("total")).alias("share"))
    )


def triangle_outliers(arcs: DataFrame) -> DataFrame:
    """How many triangles each node has for its degree: ``(node, degree, triangles, ratio)``.

    What is usual follows from a least-squares line through ``ln(1 + triangles)`` over
    ``ln(degree)`` of all nodes. A ratio far below 1 marks an account whose friends don't know each
    other, one far above 1 an unusually closed circle.
    """
    e = simple_edges(arcs)
    nodes = Scratch(arcs.sparkSession, "outliers").keep(degrees_of(e).join(node_counts_of(e), "node"))
    x, y = F.log(F.col("degree").cast("double")), F.log1p("triangles")
    slope = F.when(F.min("degree") < F.max("degree"), F.covar_pop(x, y) / F.var_pop(x)).otherwise(0.0)
    line = nodes.agg(slope.alias("slope"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"))
    usual = F.exp(F.col("mean_y") + F.col("slope") * (x - F.col("mean_x")))
    return nodes.crossJoin(F.broadcast(line)).select("node", "degree", "triangles", ((1 + F.col("triangles")) / usual).alias("ratio"))


# Reference SQL (DuckDB) over ``friendships``.
_NODE_T = TRIANGLE_CTES + """,
tv AS (SELECT apex AS node FROM t UNION ALL SELECT x FROM t UNION ALL SELECT y FROM t),
nt AS (SELECT d.node, d.degree, count(tv.node) AS triangles FROM d LEFT JOIN tv ON tv.node = d.node GROUP BY d.node, d.degree),
lc AS (SELECT node, degree, triangles::BIGINT AS triangles,
       CASE WHEN degree < 2 THEN 0.0 ELSE 2.0 * triangles / (degree * (degree - 1)) END AS clustering FROM nt)
"""
LOCAL_CLUSTERING_SQL = f"WITH {_NODE_T} SELECT node, degree, triangles, clustering FROM lc"
AVERAGE_CLUSTERING_SQL = f"WITH {_NODE_T} SELECT count(*)::BIGINT AS nodes, avg(clustering) AS average_clustering FROM lc"
GLOBAL_TRANSITIVITY_SQL = f"""WITH {TRIANGLE_CTES},
x AS (SELECT (SELECT count(*) FROM t)::BIGINT AS triangles,
             coalesce((SELECT sum(degree * (degree - 1) / 2) FROM d), 0)::BIGINT AS connected_triples)
SELECT triangles, connected_triples,
       CASE WHEN connected_triples = 0 THEN 0.0 ELSE 3.0 * triangles / connected_triples END AS transitivity FROM x"""
EDGE_OVERLAP_SQL = f"""WITH {GRAPH_CTES},
c AS (SELECT e.u, e.v, (SELECT count(*) FROM a a1 JOIN a a2 ON a1.dst = a2.dst
                        WHERE a1.src = e.u AND a2.src = e.v) AS common FROM e)
SELECT c.u, c.v, c.common::BIGINT AS common,
       CASE WHEN du.degree + dv.degree - c.common - 2 = 0 THEN 0.0
            ELSE c.common / (du.degree + dv.degree - c.common - 2) END AS overlap
FROM c JOIN d du ON du.node = c.u JOIN d dv ON dv.node = c.v"""
TOP_APEXES_SQL = f"""WITH {TRIANGLE_CTES},
ac AS (SELECT apex, d.degree, count(*)::BIGINT AS triangles FROM t JOIN d ON d.node = t.apex GROUP BY apex, d.degree)
SELECT (row_number() OVER (ORDER BY triangles DESC, apex))::INTEGER AS position, apex, degree, triangles
FROM ac ORDER BY triangles DESC, apex LIMIT 10"""
HUB_TRIANGLE_SHARE_SQL = f"""WITH {_NODE_T},
h AS (SELECT node, degree, triangles FROM nt ORDER BY degree DESC, node LIMIT 3),
tot AS (SELECT count(*) AS total FROM t)
SELECT (row_number() OVER (ORDER BY degree DESC, node))::INTEGER AS position, node, degree, triangles::BIGINT AS triangles,
       CASE WHEN total = 0 THEN 0.0 ELSE triangles / total END AS share FROM h, tot"""

TRIANGLE_OUTLIERS_SQL = f"""WITH {_NODE_T},
l AS (SELECT CASE WHEN min(degree) < max(degree) THEN regr_slope(ln(1 + triangles), ln(degree)) ELSE 0 END AS slope,
             avg(ln(degree)) AS mean_x, avg(ln(1 + triangles)) AS mean_y FROM nt)
SELECT node, degree, triangles::BIGINT AS triangles,
       (1 + triangles) / exp(mean_y + slope * (ln(degree) - mean_x)) AS ratio FROM nt, l"""
