"""Triangles whose three friendships all arose within a short time.

Newly formed circles look like this, and so do rings of fake accounts. Each friendship that the
feed makes has a span: from the event that made it to the one that ended it. An addition closes a
triangle with two other made friendships whose spans hold it and began recently enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.feed import friend_event_dedupe
from trigon.operators.graph import simple_edges
from trigon.operators.replay import changing_events, presence_intervals
from trigon.session import Scratch


def triangles_within(arcs: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """``(event_id, a, b, c, first_at, closed_at)``: one row for each addition and triangle it closes.

    ``arcs`` is the graph before the feed; its own friendships do not count, only those that valid
    ``events`` make. The other two friendships were made at most ``days`` before the closing one.
    Third members are sought from the end that made fewer friendships, so an account that
    everybody befriends is looked up pair by pair.
    """
    edges = simple_edges(arcs)
    spans = presence_intervals(edges, changing_events(edges, friend_event_dedupe(events))).where("start IS NOT NULL")
    made = Scratch(arcs.sparkSession, "new-circles").keep(spans)
    load = made.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    sizes = spread_join(made, load.select(F.col("node").alias("u"), F.col("n").alias("nu")), "u")
    sizes = spread_join(sizes, load.select(F.col("node").alias("v"), F.col("n").alias("nv")), "v")
    u_small = F.col("nu") <= F.col("nv")
    closing = sizes.select("u", "v", F.col("start").alias("key"), F.when(u_small, F.col("u")).otherwise(F.col("v")).alias("small"),
                           F.when(u_small, F.col("v")).otherwise(F.col("u")).alias("large"))
    earlier = made.select(F.inline(F.array(F.struct(F.col("u").alias("one"), F.col("v").alias("third")),
                                           F.struct(F.col("v").alias("one"), F.col("u").alias("third")))), "start", "stop")

    def held(rows: DataFrame) -> DataFrame:
        key, start = F.col("key"), F.col("start")
        recent = start["event_time"] >= key["event_time"] - F.make_dt_interval(F.lit(days))
        return rows.where((start < key) & (F.col("stop").isNull() | (key < F.col("stop"))) & recent)

    two = held(spread_join(closing, earlier.withColumnRenamed("one", "small"), "small")).select(
        "u", "v", "key", "large", "third", F.col("start.event_time").alias("first"))
    all_three = held(spread_join(two, earlier.withColumnRenamed("one", "large"), ["large", "third"]))
    s = F.sort_array(F.array("u", "v", "third"))
    return all_three.select(
        F.col("key.event_id").alias("event_id"), s[0].alias("a"), s[1].alias("b"), s[2].alias("c"),
        F.least("first", "start.event_time").alias("first_at"), F.col("key.event_time").alias("closed_at"))


# Reference SQL (DuckDB) over ``friendships`` and ``friend_events``: each pair's valid events in order,
# those that change something, and the additions among them until the next change.
TRIANGLES_WITHIN_A_WEEK_SQL = """WITH
cl AS (SELECT DISTINCT event_id, least(user_id, friend_id) AS u, greatest(user_id, friend_id) AS v,
              lower(trim(action)) AS action, event_time FROM friend_events
       WHERE friend_id <> user_id AND event_time IS NOT NULL AND lower(trim(action)) IN ('add', 'remove')),
g AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM friendships WHERE dst IS NOT NULL AND src <> dst),
st AS (SELECT cl.*, coalesce(lag(action) OVER (PARTITION BY u, v ORDER BY event_time, event_id) = 'add',
              EXISTS (SELECT 1 FROM g WHERE g.u = cl.u AND g.v = cl.v)) AS before FROM cl),
sp AS (SELECT *, lead(event_time) OVER p AS stop_time, lead(event_id) OVER p AS stop_id FROM st
       WHERE before <> (action = 'add') WINDOW p AS (PARTITION BY u, v ORDER BY event_time, event_id)),
m AS (SELECT * FROM sp WHERE action = 'add'),
b AS (SELECT u AS x, v AS y, * FROM m UNION ALL SELECT v AS x, u AS y, * FROM m)
SELECT k.event_id, list_sort([k.u, k.v, p.y])[1] AS a, list_sort([k.u, k.v, p.y])[2] AS b, list_sort([k.u, k.v, p.y])[3] AS c,
       least(p.event_time, q.event_time) AS first_at, k.event_time AS closed_at
FROM m k JOIN b p ON p.x = k.u JOIN b q ON q.x = k.v AND q.y = p.y
WHERE (p.event_time, p.event_id) < (k.event_time, k.event_id) AND (q.event_time, q.event_id) < (k.event_time, k.event_id)
  AND (p.stop_id IS NULL OR (k.event_time, k.event_id) < (p.stop_time, p.stop_id))
  AND (q.stop_id IS NULL OR (k.event_time, k.event_id) < (q.stop_time, q.stop_id))
  AND p.event_time >= k.event_time - INTERVAL 7 DAY AND q.event_time >= k.event_time - INTERVAL 7 DAY"""
