"""Exact k-clique counting by repeated forward-adjacency intersection.

A k-clique is listed once, from its lowest-ranked vertex, as the rank-ordered chain
``c1 < c2 < ... < ck``. The triangle engine's rows ``(apex, mid, common)`` are the level-3
step: each element of ``common`` closes a triangle, and ``common`` keeps rank order. One
more level takes each element ``w`` of ``common`` with the part of ``common`` after it and
intersects that with Γ⁺(w); whatever remains extends the (k-1)-clique to a k-clique.

Every level is one posexplode (local) and one shuffle join keyed by the node whose forward
list is fetched. Forward lists are bounded by sqrt(2m), and a hub sits at the top of the
rank order, so rows keyed by a hub carry empty tails and are dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.graph import GRAPH_CTES, adjacency, oriented, simple_edges
from trigon.functions.joins import spread_join
from trigon.operators.triangles import extend, frontier
from trigon.session import computed_once


def _deepen(rows: DataFrame, adj: DataFrame, level: int) -> DataFrame:
    """From rows whose ``common`` closes (level)-cliques to rows closing (level+1)-cliques:
    each element ``c<level>`` of ``common`` joins the chain, and the part of ``common``
    after it is intersected with its forward list."""
    keep = [c for c in rows.columns if c != "common"]
    node = f"c{level}"
    pe = rows.select(*keep, "common", F.posexplode("common").alias("pos", node))
    n = F.size("common")
    step = pe.where(F.col("pos") < n - 1).select(
        *keep, node, F.slice("common", F.col("pos") + 2, n - F.col("pos") - 1).alias("later")
    )
    nbrs = adj.select(F.col("node").alias(node), F.col("nbrs").alias("node_nbrs"))
    return spread_join(step, nbrs, node).select(*keep, node, F.array_intersect("later", "node_nbrs").alias("common"))


def clique_rows(edges: DataFrame, k: int) -> DataFrame:
    """Rows ``(apex, apex_degree, mid, c3 .. c(k-1), common)`` of canonical edges ``(u, v)``:
    each element of ``common`` completes one k-clique with the row's chain. ``k >= 3``."""
    if k < 3:
        raise ValueError("k must be at least 3")
    adj = computed_once(adjacency(oriented(edges)), "forward-lists")
    rows = extend(frontier(adj), adj).where(F.size("common") > 0)
    for level in range(3, k):
        rows = _deepen(rows, adj, level).where(F.size("common") > 0)
    return rows


def count_cliques(edges: DataFrame, k: int) -> DataFrame:
    """One row ``cliques``: the number of k-cliques of canonical edges, 0 when none."""
    if k == 2:
        return edges.agg(F.count(F.lit(1)).cast("long").alias("cliques"))
    rows = clique_rows(edges, k)
    return rows.agg(F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("long").alias("cliques"))


def four_clique_count(arcs: DataFrame) -> DataFrame:
    """Exact number of 4-cliques of the simple graph behind ``arcs``, as one row ``cliques``."""
    return count_cliques(simple_edges(arcs), 4)


def k_clique_counts(arcs: DataFrame, sizes: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    """One row ``(k, cliques)`` per requested clique size."""
    e = simple_edges(arcs)
    parts = [count_cliques(e, k).select(F.lit(k).cast("int").alias("k"), "cliques") for k in sizes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apex_four_clique_counts(arcs: DataFrame) -> DataFrame:
    """4-cliques credited to their lowest-ranked vertex: ``(apex, degree, cliques)``, only
    apexes credited with at least one. Sums to the 4-clique total."""
    rows = clique_rows(simple_edges(arcs), 4)
    return rows.groupBy("apex").agg(
        F.first("apex_degree").alias("degree"),
        F.sum(F.size("common")).cast("long").alias("cliques"),
    )


# Reference SQL (DuckDB) over ``friendships``: cliques as rank-ordered chains c1 < c2 < ...,
# grown one vertex at a time from c1's forward arcs, each new vertex checked against the chain.
CLIQUE_CTES = GRAPH_CTES + """,
k3 AS (SELECT a.src AS c1, a.dst AS c2, b.dst AS c3, b.dst_degree AS r3
       FROM o a JOIN o b ON b.src = a.src AND (a.dst_degree, a.dst) < (b.dst_degree, b.dst)
       WHERE EXISTS (SELECT 1 FROM o x WHERE x.src = a.dst AND x.dst = b.dst)),
k4 AS (SELECT k3.c1, k3.c2, k3.c3, c.dst AS c4, c.dst_degree AS r4
       FROM k3 JOIN o c ON c.src = k3.c1 AND (k3.r3, k3.c3) < (c.dst_degree, c.dst)
       WHERE EXISTS (SELECT 1 FROM o x WHERE x.src = k3.c2 AND x.dst = c.dst)
         AND EXISTS (SELECT 1 FROM o x WHERE x.src = k3.c3 AND x.dst = c.dst)),
k5 AS (SELECT k4.c1, e.dst AS c5
       FROM k4 JOIN o e ON e.src = k4.c1 AND (k4.r4, k4.c4) < (e.dst_degree, e.dst)
       WHERE EXISTS (SELECT 1 FROM o x WHERE x.src = k4.c2 AND x.dst = e.dst)
         AND EXISTS (SELECT 1 FROM o x WHERE x.src = k4.c3 AND x.dst = e.dst)
         AND EXISTS (SELECT 1 FROM o x WHERE x.src = k4.c4 AND x.dst = e.dst))
"""
FOUR_CLIQUE_COUNT_SQL = f"WITH {CLIQUE_CTES} SELECT count(*)::BIGINT AS cliques FROM k4"
APEX_FOUR_CLIQUE_COUNTS_SQL = f"""WITH {CLIQUE_CTES}
SELECT c1 AS apex, d.degree, count(*)::BIGINT AS cliques FROM k4 JOIN d ON d.node = k4.c1 GROUP BY c1, d.degree"""
K_CLIQUE_COUNTS_SQL = f"""WITH {CLIQUE_CTES}
SELECT 3 AS k, (SELECT count(*) FROM k3)::BIGINT AS cliques
UNION ALL SELECT 4, (SELECT count(*) FROM k4)::BIGINT
UNION ALL SELECT 5, (SELECT count(*) FROM k5)::BIGINT"""
