"""Member-table jobs: de-duplication, handle conflicts, and member-aware triangle figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.functions.text import collapse_spaces, handle_key
from trigon.operators.graph import GRAPH_CTES, degrees_of, simple_edges
from trigon.operators.triangles import TRIANGLE_CTES, apex_counts_of, count_triangles
from trigon.session import computed_once


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per ``user_id`` (rows sharing an id are exact copies of each other)."""
    return members.dropDuplicates(["user_id"])


def member_dedupe(members: DataFrame, path: str | None = None, format: str = "parquet") -> DataFrame:
    """One clean row per account: handle key, tidied display name, area, join time, status.

    With ``path`` the table is written there (failing if it exists) and read back.
    """
    out = distinct_members(members).select(
        "user_id",
        handle_key("handle").alias("handle_key"),
        collapse_spaces("display_name").alias("display_name"),
        "area_id", "joined_at", "status",
    )
    return _written(out, path, format)


def handle_conflicts(members: DataFrame) -> DataFrame:
    """Handle keys held by two or more accounts, with the accounts' ids ascending."""
    keyed = distinct_members(members).select(handle_key("handle").alias("handle_key"), "user_id")
    return (
        keyed.groupBy("handle_key")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("accounts") >= 2)
    )


def export_member_nodes(members: DataFrame, arcs: DataFrame, path: str | None = None,
                        format: str = "parquet") -> DataFrame:
    """Node table for a property-graph load: each member with its properties and degree."""
    deg = degrees_of(simple_edges(arcs)).withColumnRenamed("node", "user_id")
    out = distinct_members(members).join(deg, "user_id", "left").select(
        "user_id", handle_key("handle").alias("handle"), "display_name", "area_id", "status",
        F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
    )
    return _written(out, path, format)


def area_triangle_counts(arcs: DataFrame, members: DataFrame, areas: DataFrame) -> DataFrame:
    """Per home area: its members and the triangles whose three vertices all live there.

    Only edges inside one area can be sides of such a triangle, so the graph is first cut
    to those edges; the triangles of what remains are then credited to their apex's area.
    """
    area_of = distinct_members(members).where(F.col("area_id").isNotNull()).select("user_id", "area_id")
    e = simple_edges(arcs)
    au = area_of.select(F.col("user_id").alias("u"), F.col("area_id").alias("au"))
    av = area_of.select(F.col("user_id").alias("v"), F.col("area_id").alias("av"))
    inside = computed_once(
        spread_join(spread_join(e, au, "u"), av, "v").where(F.col("au") == F.col("av")).select("u", "v"), "inside")
    per_apex = apex_counts_of(inside).join(area_of.withColumnRenamed("user_id", "apex"), "apex")
    tri = per_apex.groupBy("area_id").agg(F.sum("triangles").alias("triangles"))
    people = area_of.groupBy("area_id").agg(F.count(F.lit(1)).alias("members"))
    return (
        areas.select("area_id", "area_name")
        .join(people, "area_id", "left")
        .join(tri, "area_id", "left")
        .select("area_id", "area_name",
                F.coalesce("members", F.lit(0)).cast("long").alias("members"),
                F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
    )


def active_member_triangle_count(arcs: DataFrame, members: DataFrame) -> DataFrame:
    """Triangles among accounts whose status is exactly ``active``, and how many such nodes.

    The friendships among them are written once, as the count reads them several times.
    """
    active = computed_once(distinct_members(members).where(F.col("status") == "active").select("user_id"), "active")
    e = computed_once(simple_edges(arcs), "friendships")
    inside = computed_once(
        spread_join(spread_join(e, active.withColumnRenamed("user_id", "u"), "u", "left_semi"),
                    active.withColumnRenamed("user_id", "v"), "v", "left_semi").select("u", "v"), "inside")
    nodes = degrees_of(e).join(active.withColumnRenamed("user_id", "node"), "node", "left_semi")
    return count_triangles(inside).crossJoin(
        nodes.agg(F.count(F.lit(1)).cast("long").alias("active_nodes"))
    )


def _written(df: DataFrame, path: str | None, format: str) -> DataFrame:
    if path is None:
        return df
    df.write.format(format).mode("errorifexists").save(path)
    return df.sparkSession.read.format(format).schema(df.schema).load(path) if format != "csv" else (
        df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
    )


# Reference SQL (DuckDB).
_MEMBERS = "m AS (SELECT DISTINCT * FROM members)"
HANDLE_CONFLICTS_SQL = f"""WITH {_MEMBERS},
k AS (SELECT DISTINCT lower(trim(handle)) AS handle_key, user_id FROM m)
SELECT handle_key, count(*)::BIGINT AS accounts, list(user_id ORDER BY user_id) AS user_ids
FROM k GROUP BY handle_key HAVING count(*) >= 2"""
EXPORT_MEMBER_NODES_SQL = f"""WITH {GRAPH_CTES}, {_MEMBERS}
SELECT m.user_id, lower(trim(m.handle)) AS handle, m.display_name, m.area_id, m.status,
       coalesce(d.degree, 0)::BIGINT AS degree FROM m LEFT JOIN d ON d.node = m.user_id"""
AREA_TRIANGLE_COUNTS_SQL = f"""WITH {GRAPH_CTES}, {_MEMBERS},
ar AS (SELECT user_id, area_id FROM m WHERE area_id IS NOT NULL),
ie AS (SELECT e.u, e.v, x.area_id FROM e JOIN ar x ON x.user_id = e.u JOIN ar y ON y.user_id = e.v
       WHERE x.area_id = y.area_id),
tr AS (SELECT p.area_id, count(*) AS n FROM ie p JOIN ie q ON p.u = q.u AND p.v < q.v
       JOIN ie r ON r.u = p.v AND r.v = q.v GROUP BY p.area_id),
mc AS (SELECT area_id, count(*) AS n FROM ar GROUP BY area_id)
SELECT areas.area_id, areas.area_name, coalesce(mc.n, 0)::BIGINT AS members, coalesce(tr.n, 0)::BIGINT AS triangles
FROM areas LEFT JOIN mc ON mc.area_id = areas.area_id LEFT JOIN tr ON tr.area_id = areas.area_id"""
ACTIVE_MEMBER_TRIANGLE_COUNT_SQL = f"""WITH {GRAPH_CTES}, {_MEMBERS},
act AS (SELECT DISTINCT user_id FROM m WHERE status = 'active'),
ie AS (SELECT u, v FROM e WHERE u IN (SELECT user_id FROM act) AND v IN (SELECT user_id FROM act))
SELECT (SELECT count(*) FROM ie p JOIN ie q ON p.u = q.u AND p.v < q.v JOIN ie r ON r.u = p.v AND r.v = q.v)::BIGINT AS triangles,
       (SELECT count(*) FROM d WHERE node IN (SELECT user_id FROM act))::BIGINT AS active_nodes"""
