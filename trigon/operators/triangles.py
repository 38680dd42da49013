"""Triangle listing and counting by forward-adjacency intersection.

Each node ``a`` keeps its forward list Γ⁺(a) (higher-ranked neighbours, sorted by rank).
For every position of ``m`` in Γ⁺(a), the part of Γ⁺(a) after ``m`` is shipped to ``m`` and
intersected with Γ⁺(m): every ``w`` in the intersection is the triangle ``(a, m, w)`` with
``a`` its lowest-ranked vertex (the *apex*). The explode is local (no shuffle) and the one
shuffle join is keyed by ``m``; no wedge row is ever materialised, so the shuffle carries
packed id arrays, about half the wedge volume, instead of one row per wedge.

Counting needs only ``size`` of the intersections and is combined map-side. The wedge
operators (:func:`wedges`, :func:`wedge_pairs` ...) list wedges explicitly because wedges
are their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.graph import GRAPH_CTES, adjacency, degrees_of, oriented, simple_edges
from trigon.session import computed_once


def frontier(adj: DataFrame) -> DataFrame:
    """``(apex, apex_degree, mid, later)``: each forward neighbour ``mid`` of an apex with the
    apex's forward neighbours ranked after it. Rows with nothing after ``mid`` are dropped."""
    pe = adj.select("node", "degree", "nbrs", F.posexplode("nbrs").alias("pos", "mid"))
    n = F.size("nbrs")
    return pe.where(F.col("pos") < n - 1).select(
        F.col("node").alias("apex"),
        F.col("degree").alias("apex_degree"),
        "mid",
        F.slice("nbrs", F.col("pos") + 2, n - F.col("pos") - 1).alias("later"),
    )


def extend(rows: DataFrame, adj: DataFrame) -> DataFrame:
    """Join frontier rows to the forward list of ``mid``: ``common`` = later ∩ Γ⁺(mid).

    ``common`` keeps the rank order of ``later``, so it can itself be expanded again (used
    for larger cliques).
    """
    mid_adj = adj.select(F.col("node").alias("mid"), F.col("nbrs").alias("mid_nbrs"))
    return spread_join(rows, mid_adj, "mid").select(
        *[c for c in rows.columns if c != "later"],
        F.array_intersect("later", "mid_nbrs").alias("common"),
    )


def closures_of(edges: DataFrame) -> DataFrame:
    """``(apex, apex_degree, mid, common)`` for canonical edges ``(u, v)``: each row stands
    for the triangles ``(apex, mid, w)``, ``w`` in ``common`` (possibly none). Both sides of
    the intersection read the forward lists, so these are written once."""
    adj = computed_once(adjacency(oriented(edges)), "forward-lists")
    return extend(frontier(adj), adj)


def count_triangles(edges: DataFrame) -> DataFrame:
    """One row ``triangles``: the number of triangles of canonical edges ``(u, v)``; 0 if none."""
    c = closures_of(edges)
    return c.agg(F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("long").alias("triangles"))


def triangles_of(edges: DataFrame) -> DataFrame:
    """``(apex, x, y)`` per triangle of canonical edges, ``apex < x < y`` in rank."""
    c = closures_of(edges).where(F.size("common") > 0)
    return c.select("apex", F.col("mid").alias("x"), F.explode("common").alias("y"))


def apex_counts_of(edges: DataFrame) -> DataFrame:
    """``(apex, degree, triangles)`` for apexes with at least one triangle."""
    c = closures_of(edges)
    return (
        c.groupBy("apex")
        .agg(F.first("apex_degree").alias("degree"), F.sum(F.size("common")).cast("long").alias("triangles"))
        .where(F.col("triangles") > 0)
    )


def node_counts_of(edges: DataFrame) -> DataFrame:
    """``(node, triangles)`` for every node of canonical edges; counts each triangle at all
    three vertices. The sums combine map-side before the shuffle."""
    c = closures_of(edges).where(F.size("common") > 0)
    n = F.size("common")
    credits = c.select(F.inline(F.concat(
        F.array(F.struct(F.col("apex").alias("node"), n.alias("t")), F.struct(F.col("mid").alias("node"), n.alias("t"))),
        F.transform("common", lambda w: F.struct(w.alias("node"), F.lit(1).alias("t"))),
    )))
    per = credits.groupBy("node").agg(F.sum("t").cast("long").alias("triangles"))
    nodes = degrees_of(edges).select("node")
    return nodes.join(per, "node", "left").select("node", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def edge_support_of(edges: DataFrame) -> DataFrame:
    """``(u, v, support)`` for every canonical edge: the triangles containing it (0 allowed)."""
    c = closures_of(edges).where(F.size("common") > 0)
    n = F.size("common")
    sides = c.select(F.inline(F.concat(
        F.array(F.struct(F.col("apex").alias("p"), F.col("mid").alias("q"), n.alias("t"))),
        F.transform("common", lambda w: F.struct(F.col("apex").alias("p"), w.alias("q"), F.lit(1).alias("t"))),
        F.transform("common", lambda w: F.struct(F.col("mid").alias("p"), w.alias("q"), F.lit(1).alias("t"))),
    )))
    per = (
        sides
        .select(F.least("p", "q").alias("u"), F.greatest("p", "q").alias("v"), "t")
        .groupBy("u", "v")
        .agg(F.sum("t").cast("long").alias("support"))
    )
    return edges.join(per, ["u", "v"], "left").select("u", "v", F.coalesce("support", F.lit(0)).alias("support"))


def wedges_of(edges: DataFrame) -> DataFrame:
    """``(apex, x, y)`` for every wedge: two forward neighbours ``x < y`` (rank) of an apex."""
    f = frontier(adjacency(oriented(edges)))
    return f.select("apex", F.col("mid").alias("x"), F.explode("later").alias("y"))


def _pairs(edges: DataFrame) -> DataFrame:
    """``(x, y, apexes)``: pairs with their lower-ranked common neighbours, ids ascending."""
    return wedges_of(edges).groupBy("x", "y").agg(F.sort_array(F.collect_list("apex")).alias("apexes"))


def _edge_keys(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )


# Public operators over raw arcs (src, dst): G is the simple graph behind them.

def triangle_count(arcs: DataFrame) -> DataFrame:
    """Exact number of triangles of G, as one row ``triangles`` (0, not null, when none)."""
    return count_triangles(simple_edges(arcs))


def triangles(arcs: DataFrame) -> DataFrame:
    """Every triangle once as ``(apex, x, y)``, apex its lowest-ranked vertex, ``x < y`` in rank."""
    return triangles_of(simple_edges(arcs))


def triangle_list_canonical(arcs: DataFrame) -> DataFrame:
    """Every triangle once as ``(a, b, c)`` with ``a < b < c`` by id."""
    s = F.sort_array(F.array("apex", "x", "y"))
    return triangles(arcs).select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


def apex_subgraphs(arcs: DataFrame) -> DataFrame:
    """Per apex, the edges ``(x, y)`` that close its triangles, sorted by x then y.

    One row holds up to |Γ⁺(apex)|² / 2 pairs, bounded by the rank order (sqrt(2m) each way).
    """
    return triangles(arcs).groupBy("apex").agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("edges"))


def apex_triangle_counts(arcs: DataFrame) -> DataFrame:
    """Triangles credited to each node as their lowest-ranked vertex; nodes with none absent."""
    return apex_counts_of(simple_edges(arcs))


def node_triangle_counts(arcs: DataFrame) -> DataFrame:
    """Triangles containing each node of G (all three vertices of each triangle counted)."""
    return node_counts_of(simple_edges(arcs))


def edge_triangle_support(arcs: DataFrame) -> DataFrame:
    """For every edge ``(u, v)``, ``u < v`` by id: the number of triangles it lies in."""
    return edge_support_of(simple_edges(arcs))


def wedges(arcs: DataFrame) -> DataFrame:
    """Every wedge ``(apex, x, y)``, ``apex < x < y`` in rank, closed or not."""
    return wedges_of(simple_edges(arcs))


def wedge_pairs(arcs: DataFrame) -> DataFrame:
    """Each pair ``(x, y)``, ``x < y`` in rank, with the common neighbours ranked below both."""
    return _pairs(simple_edges(arcs))


def closed_pairs(arcs: DataFrame) -> DataFrame:
    """The wedge pairs that are edges of G, with their apexes."""
    e = simple_edges(arcs)
    return triangles_of(e).groupBy("x", "y").agg(F.sort_array(F.collect_list("apex")).alias("apexes"))


def open_wedge_pairs(arcs: DataFrame) -> DataFrame:
    """The wedge pairs that are not edges of G, with their apexes and how many there are."""
    e = simple_edges(arcs)
    return _pairs(e).join(_edge_keys(e), ["x", "y"], "left_anti").withColumn("n", F.size("apexes").cast("long"))


def wedge_count(arcs: DataFrame) -> DataFrame:
    """Wedges under the rank order, how many close (the triangle count), and how many apexes.

    Wedges are counted from forward degrees (d⁺ choose 2) without listing them.
    """
    e = simple_edges(arcs)
    o = oriented(e)
    fwd = o.groupBy("src").agg(F.count(F.lit(1)).alias("k"))
    w = fwd.agg(
        F.coalesce(F.sum(F.expr("k * (k - 1) div 2")), F.lit(0)).cast("long").alias("wedges"),
        F.count(F.when(F.col("k") >= 2, 1)).cast("long").alias("apexes"),
    )
    closed = count_triangles(e).select(F.col("triangles").alias("closed"))
    return w.crossJoin(closed).select("wedges", "closed", "apexes")


# Reference SQL (DuckDB) over ``friendships``: wedges and triangles by explicit self-join.
TRIANGLE_CTES = GRAPH_CTES + """,
w AS (SELECT a.src AS apex, a.dst AS x, b.dst AS y FROM o a JOIN o b ON a.src = b.src
      WHERE (a.dst_degree, a.dst) < (b.dst_degree, b.dst)),
t AS (SELECT w.apex, w.x, w.y FROM w JOIN o ON o.src = w.x AND o.dst = w.y),
wp AS (SELECT x, y, list(apex ORDER BY apex) AS apexes FROM w GROUP BY x, y)
"""

TRIANGLE_COUNT_SQL = f"WITH {TRIANGLE_CTES} SELECT count(*)::BIGINT AS triangles FROM t"
TRIANGLES_SQL = f"WITH {TRIANGLE_CTES} SELECT apex, x, y FROM t"
TRIANGLE_LIST_CANONICAL_SQL = f"""WITH {TRIANGLE_CTES}
SELECT least(apex, x, y) AS a, apex + x + y - least(apex, x, y) - greatest(apex, x, y) AS b,
       greatest(apex, x, y) AS c FROM t"""
APEX_SUBGRAPHS_SQL = f"""WITH {TRIANGLE_CTES}
SELECT apex, list({{'x': x, 'y': y}} ORDER BY x, y) AS edges FROM t GROUP BY apex"""
APEX_TRIANGLE_COUNTS_SQL = f"""WITH {TRIANGLE_CTES}
SELECT apex, d.degree, count(*)::BIGINT AS triangles FROM t JOIN d ON d.node = t.apex GROUP BY apex, d.degree"""
NODE_TRIANGLE_COUNTS_SQL = f"""WITH {TRIANGLE_CTES},
tv AS (SELECT apex AS node FROM t UNION ALL SELECT x FROM t UNION ALL SELECT y FROM t)
SELECT d.node, count(tv.node)::BIGINT AS triangles FROM d LEFT JOIN tv ON tv.node = d.node GROUP BY d.node"""
EDGE_TRIANGLE_SUPPORT_SQL = f"""WITH {TRIANGLE_CTES},
te AS (SELECT least(apex, x) AS u, greatest(apex, x) AS v FROM t
       UNION ALL SELECT least(apex, y), greatest(apex, y) FROM t
       UNION ALL SELECT least(x, y), greatest(x, y) FROM t)
SELECT e.u, e.v, count(te.u)::BIGINT AS support FROM e LEFT JOIN te ON te.u = e.u AND te.v = e.v GROUP BY e.u, e.v"""
WEDGES_SQL = f"WITH {TRIANGLE_CTES} SELECT apex, x, y FROM w"
WEDGE_PAIRS_SQL = f"WITH {TRIANGLE_CTES} SELECT x, y, apexes FROM wp"
CLOSED_PAIRS_SQL = f"WITH {TRIANGLE_CTES} SELECT x, y, apexes FROM wp WHERE EXISTS (SELECT 1 FROM e WHERE (e.u = x AND e.v = y) OR (e.u = y AND e.v = x))"
OPEN_WEDGE_PAIRS_SQL = f"""WITH {TRIANGLE_CTES}
SELECT x, y, apexes, len(apexes)::BIGINT AS n FROM wp
WHERE NOT EXISTS (SELECT 1 FROM e WHERE (e.u = x AND e.v = y) OR (e.u = y AND e.v = x))"""
WEDGE_COUNT_SQL = f"""WITH {TRIANGLE_CTES}
SELECT (SELECT count(*) FROM w)::BIGINT AS wedges, (SELECT count(*) FROM t)::BIGINT AS closed,
       (SELECT count(DISTINCT apex) FROM w)::BIGINT AS apexes"""
