"""Replaying the change feed over the snapshot, event by event, without a sequential loop.

Valid events are ordered by ``(event_time, event_id)``. For each pair, the event before it
in that order (or the snapshot, for the pair's first event) gives the state the event
finds. An event *changes* the graph when it adds a non-edge or removes an edge, and it
creates or destroys as many triangles as its two ends then have common neighbours.

"Then" is resolved with presence intervals: every pair's history is cut into the key
ranges during which it is an edge (from the snapshot or an effective add, to the next
effective remove). A changing event on ``{a, b}`` at key ``k`` finds its common
neighbours as the nodes ``w`` with an interval of ``{a, w}`` and one of ``{b, w}`` both
covering ``k``. Expanding from the end with fewer intervals and checking the other end by
an equi-join on the pair keeps the work near the smaller end's history; no join is keyed
by a single busy node on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.functions.ids import utc_day
from trigon.functions.joins import spread_join
from trigon.operators.feed import friend_event_dedupe
from trigon.operators.graph import simple_edges
from trigon.operators.triangles import count_triangles
from trigon.session import computed_once


def changing_events(edges: DataFrame, valid: DataFrame) -> DataFrame:
    """Valid events with ``before`` / ``after`` (is the pair an edge just before / after)
    and ``key`` = ``struct(event_time, event_id)``; ``before != after`` marks a change."""
    snap = edges.select("u", "v", F.lit(True).alias("in_g"))
    ev = valid.select("u", "v", "action", "event_time", F.struct("event_time", "event_id").alias("key"))
    ev = ev.join(snap, ["u", "v"], "left")
    w = Window.partitionBy("u", "v").orderBy("key")
    prev = F.lag("action").over(w)
    return ev.select(
        "u", "v", "key", "event_time",
        F.when(prev.isNull(), F.coalesce(F.col("in_g"), F.lit(False))).otherwise(prev == "add").alias("before"),
        (F.col("action") == "add").alias("after"),
    )


def presence_intervals(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """``(u, v, start, stop)``: key ranges (exclusive ends, null = unbounded) during which
    the pair is an edge, over snapshot pairs and pairs the feed touches."""
    eff = changes.where(F.col("before") != F.col("after"))
    w = Window.partitionBy("u", "v").orderBy("key")
    adds = eff.select("u", "v", "key", "after", F.lead("key").over(w).alias("next")).where("after").select(
        "u", "v", F.col("key").alias("start"), F.col("next").alias("stop"))
    first = eff.groupBy("u", "v").agg(F.min("key").alias("first"))
    from_snapshot = edges.join(first, ["u", "v"], "left").select(
        "u", "v", F.lit(None).cast(adds.schema["start"].dataType).alias("start"), F.col("first").alias("stop"))
    return from_snapshot.unionByName(adds)


def _covers(start: str, stop: str, key: str) -> F.Column:
    return (F.col(start).isNull() | (F.col(start) < F.col(key))) & (F.col(stop).isNull() | (F.col(key) < F.col(stop)))


def event_triangle_changes(edges: DataFrame, valid: DataFrame) -> DataFrame:
    """``(key, event_time, created, destroyed)`` for every valid event (zeros when it
    changes nothing). The events and the intervals are written once, as they are read several times."""
    ch = computed_once(changing_events(edges, valid), "changes")
    iv = computed_once(presence_intervals(edges, ch), "intervals")
    both = iv.select("u", "v", "start", "stop").unionByName(
        iv.select(F.col("v").alias("u"), F.col("u").alias("v"), "start", "stop"))
    load = both.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    eff = ch.where(F.col("before") != F.col("after"))
    lu = load.select(F.col("u"), F.col("n").alias("nu"))
    lv = load.select(F.col("u").alias("v"), F.col("n").alias("nv"))
    eff = spread_join(spread_join(eff, lu, "u", "left"), lv, "v", "left")
    u_small = F.coalesce("nu", F.lit(0)) <= F.coalesce("nv", F.lit(0))
    probe = eff.select(
        "key", "after",
        F.when(u_small, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(u_small, F.col("v")).otherwise(F.col("u")).alias("b"),
    )
    side_a = both.select(F.col("u").alias("a"), F.col("v").alias("w"), F.col("start").alias("s1"), F.col("stop").alias("e1"))
    near = spread_join(probe, side_a, "a").where(_covers("s1", "e1", "key")).select("key", "after", "b", "w")
    side_b = both.select(F.col("u").alias("b"), F.col("v").alias("w"), F.col("start").alias("s2"), F.col("stop").alias("e2"))
    closed = near.join(side_b, ["b", "w"]).where(_covers("s2", "e2", "key"))
    per = closed.groupBy("key").agg(
        F.count(F.when(F.col("after"), 1)).cast("long").alias("created"),
        F.count(F.when(~F.col("after"), 1)).cast("long").alias("destroyed"),
    )
    return ch.select("key", "event_time").join(per, "key", "left").select(
        "key", "event_time",
        F.coalesce("created", F.lit(0)).cast("long").alias("created"),
        F.coalesce("destroyed", F.lit(0)).cast("long").alias("destroyed"),
    )


def triangles_closed_per_day(arcs: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day of event time with a valid event: triangles created and destroyed by
    that day's events, and the triangle total after the day's last event.

    The per-day table has one row per calendar day, so the running total is a window over
    a table whose size is bounded by the feed's time span, not by the data.
    """
    edges = computed_once(simple_edges(arcs), "snapshot")
    valid = friend_event_dedupe(events)
    per_event = event_triangle_changes(edges, valid)
    days = per_event.groupBy(utc_day("event_time").alias("day")).agg(
        F.sum("created").cast("long").alias("created"), F.sum("destroyed").cast("long").alias("destroyed"))
    start = count_triangles(edges).select(F.col("triangles").alias("t0"))
    running = F.sum(F.col("created") - F.col("destroyed")).over(Window.orderBy("day"))
    return days.crossJoin(start).select(
        "day", "created", "destroyed", (F.col("t0") + running).cast("long").alias("triangles"))


# Reference SQL (DuckDB) over ``friendships`` and ``friend_events``, by definition: a pair's
# state just before an event is its last valid event with a smaller (event_time, event_id),
# or the snapshot; a changing event counts the common neighbours found that way.
TRIANGLES_CLOSED_PER_DAY_SQL = """WITH
ev AS (SELECT DISTINCT * FROM friend_events),
cl AS (SELECT event_id, least(user_id, friend_id) AS u, greatest(user_id, friend_id) AS v,
              lower(trim(action)) AS action, event_time FROM ev
       WHERE friend_id IS NOT NULL AND friend_id <> user_id AND event_time IS NOT NULL
         AND lower(trim(action)) IN ('add', 'remove')),
g AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM friendships
      WHERE dst IS NOT NULL AND src <> dst),
st AS (SELECT cl.*, coalesce(lag(action) OVER (PARTITION BY u, v ORDER BY event_time, event_id) = 'add',
              EXISTS (SELECT 1 FROM g WHERE g.u = cl.u AND g.v = cl.v)) AS before FROM cl),
eff AS (SELECT * FROM st WHERE before <> (action = 'add')),
pairs AS (SELECT u, v FROM g UNION SELECT u, v FROM cl),
nb AS (SELECT u AS a, v AS b FROM pairs UNION ALL SELECT v, u FROM pairs),
cand AS (SELECT e.event_id, e.event_time, e.action, e.u, e.v, n1.b AS w
         FROM eff e JOIN nb n1 ON n1.a = e.u JOIN nb n2 ON n2.a = e.v AND n2.b = n1.b),
alive AS (SELECT c.*,
  coalesce((SELECT arg_max(x.action, (x.event_time, x.event_id)) FROM cl x
            WHERE x.u = least(c.u, c.w) AND x.v = greatest(c.u, c.w)
              AND (x.event_time, x.event_id) < (c.event_time, c.event_id)) = 'add',
           EXISTS (SELECT 1 FROM g WHERE g.u = least(c.u, c.w) AND g.v = greatest(c.u, c.w))) AS uw,
  coalesce((SELECT arg_max(x.action, (x.event_time, x.event_id)) FROM cl x
            WHERE x.u = least(c.v, c.w) AND x.v = greatest(c.v, c.w)
              AND (x.event_time, x.event_id) < (c.event_time, c.event_id)) = 'add',
           EXISTS (SELECT 1 FROM g WHERE g.u = least(c.v, c.w) AND g.v = greatest(c.v, c.w))) AS vw
  FROM cand c),
per AS (SELECT CAST(event_time AS DATE) AS day,
               count(*) FILTER (WHERE action = 'add' AND uw AND vw) AS created,
               count(*) FILTER (WHERE action = 'remove' AND uw AND vw) AS destroyed FROM alive GROUP BY 1),
days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM cl),
t0 AS (SELECT count(*) AS t FROM g a JOIN g b ON a.u = b.u AND a.v < b.v JOIN g c ON c.u = a.v AND c.v = b.v),
d AS (SELECT days.day, coalesce(per.created, 0) AS created, coalesce(per.destroyed, 0) AS destroyed
      FROM days LEFT JOIN per ON per.day = days.day)
SELECT day, created::BIGINT AS created, destroyed::BIGINT AS destroyed,
       ((SELECT t FROM t0) + sum(created - destroyed) OVER (ORDER BY day))::BIGINT AS triangles
FROM d"""
