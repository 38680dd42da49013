"""Property-graph export: node and relationship tables, and sampled triangle subgraphs.

Exports are distributed writes of DataFrames (Parquet or CSV), one table per call, that a
graph store can bulk-load. A table is never written over: Spark's error-if-exists mode makes
the job fail when its path is taken, so the full load and the sampled subgraphs cannot be
mixed up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.feed import FEED_CTES, current_edges
from trigon.operators.graph import GRAPH_CTES, both_directions, degrees_of, simple_edges
from trigon.operators.triangles import TRIANGLE_CTES, apex_counts_of, closures_of, triangles_of

FORMATS = ("parquet", "csv")


def write_table(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (failing if it exists) and return the table read back."""
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    w = df.write.mode("errorifexists")
    reader = df.sparkSession.read.schema(df.schema)
    if format == "csv":
        w.option("header", True).csv(path)
        return reader.option("header", True).csv(path)
    w.parquet(path)
    return reader.parquet(path)


def _maybe_write(df: DataFrame, path: str | None, format: str) -> DataFrame:
    return df if path is None else write_table(df, path, format)


def export_nodes(arcs: DataFrame, path: str | None = None, format: str = "parquet") -> DataFrame:
    """Node table: every node of G with its degree."""
    return _maybe_write(degrees_of(simple_edges(arcs)), path, format)


def export_relationships(arcs: DataFrame, path: str | None = None, format: str = "parquet",
                         rel_type: str = "FriendsWith") -> DataFrame:
    """Relationship table: one typed, directed row per arc of the symmetric edge list.

    Every arc of G joins two nodes of G by construction, so no endpoint check is needed.
    """
    rel = both_directions(simple_edges(arcs)).withColumn("rel_type", F.lit(rel_type))
    return _maybe_write(rel, path, format)


def property_graph_export(arcs: DataFrame, path: str, format: str = "parquet",
                          rel_type: str = "FriendsWith") -> DataFrame:
    """Write ``<path>/nodes`` and ``<path>/relationships``; return the relationship table."""
    e = simple_edges(arcs)
    write_table(degrees_of(e), os.path.join(path, "nodes"), format)
    rel = both_directions(e).withColumn("rel_type", F.lit(rel_type))
    return write_table(rel, os.path.join(path, "relationships"), format)


def property_graph_delta_export(arcs: DataFrame, events: DataFrame, path: str, format: str = "parquet",
                                rel_type: str = "FriendsWith") -> DataFrame:
    """Write what brings a store that holds the snapshot up to date; return the node changes.

    ``<path>/nodes`` has ``(node, change, degree)``: nodes to ``create``, to ``update`` with their
    new degree, and to ``delete``. ``<path>/relationships`` has ``(src, dst, rel_type, change)`` to
    ``create`` or ``delete``, in both directions. Changes state the outcome, not a difference, so
    they can be applied again after a stop (see :func:`apply_delta`).
    """
    before, after = simple_edges(arcs), current_edges(arcs, events)
    ends = [(after.join(before, ["u", "v"], "left_anti"), "create"), (before.join(after, ["u", "v"], "left_anti"), "delete")]
    made, gone = (both_directions(e).select("*", F.lit(rel_type).alias("rel_type"), F.lit(c).alias("change")) for e, c in ends)
    write_table(made.unionByName(gone), os.path.join(path, "relationships"), format)
    old = degrees_of(before).withColumnRenamed("degree", "old")
    change = F.when(F.col("old").isNull(), "create").when(F.col("degree").isNull(), "delete").when(
        F.col("old") != F.col("degree"), "update")
    nodes = degrees_of(after).join(old, "node", "full").select("node", change.alias("change"), "degree").where("change IS NOT NULL")
    return write_table(nodes, os.path.join(path, "nodes"), format)


def apply_delta(stored: DataFrame, changes: DataFrame, key: str | list[str]) -> DataFrame:
    """A stored node or relationship table after its changes; applying them twice changes nothing."""
    left = stored.join(changes, key, "left_anti")
    return left.unionByName(changes.where("change != 'delete'").select(*stored.columns))


def sampled_apexes(edges: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest apex ids having a triangle (a bounded top-n, merged per partition)."""
    return apex_counts_of(edges).select("apex").orderBy("apex").limit(n)


def _sampled_triangles(edges: DataFrame, n: int) -> DataFrame:
    keep = sampled_apexes(edges, n)
    c = closures_of(edges).join(keep, "apex", "left_semi").where(F.size("common") > 0)
    return c.select("apex", F.col("mid").alias("x"), F.explode("common").alias("y"))


def sample_apex_subgraphs(arcs: DataFrame, n: int = 1) -> DataFrame:
    """The apex subgraphs of the ``n`` smallest apex ids: edges closing their triangles."""
    t = _sampled_triangles(simple_edges(arcs), n)
    return t.groupBy("apex").agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("edges"))


def export_triangle_subgraphs(arcs: DataFrame, n: int = 1, path: str | None = None, format: str = "parquet",
                              rel_type: str = "FriendsWith") -> DataFrame:
    """Rim (``x→y`` per triangle) and spoke (``apex→v`` per vertex) rows of sampled apexes.

    Spokes are de-duplicated per apex. The result is its own table, apart from the full
    relationship export.
    """
    t = _sampled_triangles(simple_edges(arcs), n)
    rims = t.select("apex", F.col("x").alias("src"), F.col("y").alias("dst"), F.lit("rim").alias("kind"))
    spokes = (
        t.select("apex", F.explode(F.array("x", "y")).alias("dst"))
        .distinct()
        .select("apex", F.col("apex").alias("src"), "dst", F.lit("spoke").alias("kind"))
    )
    out = rims.unionByName(spokes).withColumn("rel_type", F.lit(rel_type))
    return _maybe_write(out, path, format)


def sampled_triangle_export(arcs: DataFrame, path: str, n: int = 1, format: str = "parquet",
                            rel_type: str = "FriendsWith") -> DataFrame:
    """Write the rim and spoke rows of the ``n`` lowest-id apexes as a table of their own."""
    return export_triangle_subgraphs(arcs, n, path, format, rel_type)


# Reference SQL (DuckDB) over ``friendships``.
EXPORT_NODES_SQL = f"WITH {GRAPH_CTES} SELECT node, degree FROM d"
EXPORT_RELATIONSHIPS_SQL = f"WITH {GRAPH_CTES} SELECT src, dst, 'FriendsWith' AS rel_type FROM a"
_SAMPLE = TRIANGLE_CTES + """,
sa AS (SELECT DISTINCT apex FROM t ORDER BY apex LIMIT {n}),
st AS (SELECT * FROM t WHERE apex IN (SELECT apex FROM sa))
"""
SAMPLE_APEX_SUBGRAPHS_SQL = "WITH " + _SAMPLE.format(n=1) + """
SELECT apex, list({'x': x, 'y': y} ORDER BY x, y) AS edges FROM st GROUP BY apex"""
_RIM_SPOKE = """
SELECT apex, x AS src, y AS dst, 'rim' AS kind, 'FriendsWith' AS rel_type FROM st
UNION ALL
SELECT apex, apex, v, 'spoke', 'FriendsWith' FROM (SELECT apex, x AS v FROM st UNION SELECT apex, y FROM st)"""
EXPORT_TRIANGLE_SUBGRAPHS_SQL = "WITH " + _SAMPLE.format(n=5) + _RIM_SPOKE
SAMPLED_TRIANGLE_EXPORT_SQL = "WITH " + _SAMPLE.format(n=1) + _RIM_SPOKE

PROPERTY_GRAPH_DELTA_EXPORT_SQL = f"""WITH {FEED_CTES},
dg AS (SELECT node, count(*) AS degree FROM (SELECT u AS node FROM g UNION ALL SELECT v FROM g) GROUP BY node),
dc AS (SELECT node, count(*) AS degree FROM (SELECT u AS node FROM c UNION ALL SELECT v FROM c) GROUP BY node)
SELECT coalesce(dg.node, dc.node) AS node,
       CASE WHEN dg.node IS NULL THEN 'create' WHEN dc.node IS NULL THEN 'delete' ELSE 'update' END AS change, dc.degree
FROM dg FULL JOIN dc ON dc.node = dg.node WHERE dg.degree IS DISTINCT FROM dc.degree"""
