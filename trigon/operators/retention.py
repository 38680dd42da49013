"""How the number of common friends goes with friendships being kept, ended and made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.closure import pair_features
from trigon.operators.feed import FEED_CTES, current_edges
from trigon.operators.graph import simple_edges
from trigon.operators.triangles import edge_support_of


def friendship_change_by_common_friends(arcs: DataFrame, events: DataFrame) -> DataFrame:
    """``(common, kept, removed, added)``: friendships by their common friends in the snapshot.

    ``kept`` and ``removed`` are snapshot friendships that the change feed leaves or ends; ``added``
    are those that it makes. Common friends are those of the snapshot in all three cases.
    """
    before, after = simple_edges(arcs), current_edges(arcs, events)
    old = edge_support_of(before).join(after.withColumn("stays", F.lit(True)), ["u", "v"], "left").select(
        F.col("support").alias("common"), F.when(F.col("stays"), "kept").otherwise("removed").alias("change"))
    made = after.join(before, ["u", "v"], "left_anti")
    # Accounts without friends in the snapshot have no features, and nothing in common with anyone.
    new = made.join(pair_features(before, made).select("u", "v", "common"), ["u", "v"], "left").select(
        F.coalesce("common", F.lit(0)).alias("common"), F.lit("added").alias("change"))
    return old.unionByName(new).groupBy("common").agg(
        *[F.count(F.when(F.col("change") == change, 1)).alias(change) for change in ("kept", "removed", "added")])


# Reference SQL (DuckDB) over ``friendships`` and ``friend_events``.
FRIENDSHIP_CHANGE_BY_COMMON_FRIENDS_SQL = f"""WITH {FEED_CTES},
ga AS (SELECT u AS a, v AS b FROM g UNION ALL SELECT v, u FROM g),
p AS (SELECT u, v, bool_or(old) AS old, bool_or(NOT old) AS now
      FROM (SELECT u, v, true AS old FROM g UNION ALL SELECT u, v, false FROM c) GROUP BY u, v),
k AS (SELECT p.u, p.v, count(*) AS n FROM p JOIN ga x ON x.a = p.u JOIN ga y ON y.a = p.v AND y.b = x.b GROUP BY p.u, p.v)
SELECT coalesce(k.n, 0)::BIGINT AS common, count(*) FILTER (WHERE old AND now)::BIGINT AS kept,
       count(*) FILTER (WHERE old AND NOT now)::BIGINT AS removed, count(*) FILTER (WHERE NOT old)::BIGINT AS added
FROM p LEFT JOIN k ON k.u = p.u AND k.v = p.v GROUP BY 1"""
