"""The friendship change feed: validation, de-duplication and the current graph.

Events arrive at least once and out of order. An event is *valid* when it names another
account (``friend_id`` present and different), has an ``event_time``, and its action is
``add`` or ``remove`` once trimmed and lower-cased. Each valid event concerns the unordered
pair ``{user_id, friend_id}``; for each pair the last valid event by
``(event_time, event_id)`` decides whether the pair is a friendship now, and pairs without
events keep their snapshot state. Deciding by the event's own time (not arrival) makes the
result independent of late or repeated delivery: applying the same events twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.ids import micros_between, utc_day
from trigon.functions.text import normalized_action
from trigon.operators.graph import both_directions, degrees_of, simple_edges
from trigon.operators.triangles import count_triangles, node_counts_of
from trigon.session import computed_once

QUARANTINE_REASONS = ("no_friend", "self", "no_time", "bad_action")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (copies of an event are identical rows)."""
    return events.dropDuplicates(["event_id"])


def _reason() -> F.Column:
    return (
        F.when(F.col("friend_id").isNull(), "no_friend")
        .when(F.col("friend_id") == F.col("user_id"), "self")
        .when(F.col("event_time").isNull(), "no_time")
        .when(normalized_action("action").isNull(), "bad_action")
    )


def friend_event_quarantine(events: DataFrame, path: str | None = None) -> DataFrame:
    """Distinct events that cannot be applied, with the first reason that applies."""
    out = distinct_events(events).withColumn("reason", _reason()).where(F.col("reason").isNotNull()).select(
        "event_id", "user_id", "friend_id", "action", "reason"
    )
    if path is not None:
        out.write.mode("errorifexists").parquet(path)
        return events.sparkSession.read.parquet(path)
    return out


def clean_events(events: DataFrame) -> DataFrame:
    """Valid events (no copy twice) with ``u < v`` the pair, ``actor`` and normalised action.

    Works on batch and streaming DataFrames alike (the validity test is per row).
    """
    return (
        events.where(_reason().isNull())
        .select(
            "event_id",
            F.least("user_id", "friend_id").alias("u"),
            F.greatest("user_id", "friend_id").alias("v"),
            F.col("user_id").alias("actor"),
            normalized_action("action").alias("action"),
            "event_time",
            "received_at",
        )
    )


def friend_event_dedupe(events: DataFrame) -> DataFrame:
    """The clean change feed: each valid event once, action normalised, pair canonical."""
    return clean_events(distinct_events(events))


def last_pair_actions(valid: DataFrame) -> DataFrame:
    """``(u, v, action, event_time, event_id)``: the deciding event of each pair.

    ``max_by`` over ``(event_time, event_id)`` is an ordinary aggregate, combined map-side,
    so a pair with many events never gathers them in one place.
    """
    key = F.struct("event_time", "event_id")
    last = valid.groupBy("u", "v").agg(F.max_by(F.struct("action", "event_time", "event_id"), key).alias("last"))
    return last.select("u", "v", "last.action", "last.event_time", "last.event_id")


def apply_actions(edges: DataFrame, last: DataFrame) -> DataFrame:
    """Canonical edges after the deciding actions: snapshot pairs not removed, plus adds."""
    g = edges.select("u", "v", F.lit(True).alias("in_g"))
    j = g.join(last.select("u", "v", "action"), ["u", "v"], "full")
    keep = F.when(F.col("action").isNull(), F.col("in_g")).otherwise(F.col("action") == "add")
    return j.where(keep).select("u", "v")


def current_edges(arcs: DataFrame, events: DataFrame) -> DataFrame:
    """Canonical edges ``(u, v)`` of the current graph: the snapshot with the feed applied."""
    return apply_actions(simple_edges(arcs), last_pair_actions(friend_event_dedupe(events)))


def friendship_merge(arcs: DataFrame, events: DataFrame, path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Upsert the change feed into the snapshot: the current friendship table ``(u, v)``.

    With ``path`` the table is written there (and invalid events to ``quarantine_path``
    when given); the written table is returned.
    """
    cur = current_edges(arcs, events)
    if quarantine_path is not None:
        friend_event_quarantine(events, quarantine_path)
    if path is None:
        return cur
    cur.write.mode("errorifexists").parquet(path)
    return arcs.sparkSession.read.parquet(path)


def current_degrees(arcs: DataFrame, events: DataFrame) -> DataFrame:
    """Friend count of every node with at least one friendship in the current graph."""
    return degrees_of(current_edges(arcs, events))


def current_triangle_counts_batch(arcs: DataFrame, events: DataFrame) -> DataFrame:
    """Triangles containing each node of the current graph, for nodes with at least one."""
    return node_counts_of(current_edges(arcs, events)).where(F.col("triangles") > 0)


def friendship_diff(arcs: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs that are friends in exactly one of the snapshot and the current graph."""
    g = simple_edges(arcs).withColumn("in_g", F.lit(True))
    c = current_edges(arcs, events).withColumn("in_c", F.lit(True))
    j = g.join(c, ["u", "v"], "full")
    return j.where(F.col("in_g").isNull() | F.col("in_c").isNull()).select(
        "u", "v", F.when(F.col("in_g").isNull(), "added").otherwise("removed").alias("change")
    )


def triangle_count_delta(arcs: DataFrame, events: DataFrame) -> DataFrame:
    """Triangle totals before and after the feed, and triangles created and destroyed.

    A triangle in both graphs is a triangle of their intersection, so
    ``created = T(C) - T(G ∩ C)`` and ``destroyed = T(G) - T(G ∩ C)``: three exact counts
    and no join of triangle lists. Each graph is written once, as its count reads it several times.
    """
    g = computed_once(simple_edges(arcs), "snapshot")
    c = computed_once(apply_actions(g, last_pair_actions(friend_event_dedupe(events))), "current")
    both = computed_once(g.join(c, ["u", "v"], "left_semi"), "unchanged")
    tg = count_triangles(g).select(F.col("triangles").alias("before"))
    tc = count_triangles(c).select(F.col("triangles").alias("after"))
    tb = count_triangles(both).select(F.col("triangles").alias("kept"))
    return tg.crossJoin(tc).crossJoin(tb).select(
        "before", "after",
        (F.col("after") - F.col("kept")).alias("created"),
        (F.col("before") - F.col("kept")).alias("destroyed"),
    )


def member_friend_activity(events: DataFrame) -> DataFrame:
    """Per acting member: valid adds and removes made, first and last event time."""
    v = friend_event_dedupe(events)
    return v.groupBy(F.col("actor").alias("user_id")).agg(
        F.count(F.when(F.col("action") == "add", 1)).cast("long").alias("adds"),
        F.count(F.when(F.col("action") == "remove", 1)).cast("long").alias("removes"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Per UTC day of event time: events and how many arrived over 1 h or 1 day late, or early."""
    e = distinct_events(events).where(F.col("event_time").isNotNull())
    lag = micros_between("event_time", "received_at")
    hour = 3600 * 1_000_000
    return (
        e.select(utc_day("event_time").alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("events"),
            F.count(F.when(F.col("lag") > hour, 1)).cast("long").alias("late_1h"),
            F.count(F.when(F.col("lag") > 24 * hour, 1)).cast("long").alias("late_1d"),
            F.count(F.when(F.col("lag") < 0, 1)).cast("long").alias("early"),
            (F.max("lag") / 1_000_000.0).alias("max_lag_seconds"),
        )
    )


def daily_changes(valid: DataFrame, max_lateness_hours: int = 24) -> DataFrame:
    """Per UTC day of event time: adds and removes counted, and valid events left out for
    arriving more than ``max_lateness_hours`` after they happened. Rows only for days with a
    counted event. Works on batch and streaming DataFrames alike."""
    lag = micros_between("event_time", "received_at")
    counted = lag <= max_lateness_hours * 3600 * 1_000_000
    return (
        valid.groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count(F.when(counted & (F.col("action") == "add"), 1)).cast("long").alias("adds"),
            F.count(F.when(counted & (F.col("action") == "remove"), 1)).cast("long").alias("removes"),
            F.count(F.when(~counted, 1)).cast("long").alias("late_dropped"),
        )
    )


def daily_friendship_changes(events: DataFrame) -> DataFrame:
    """Daily adds and removes by event time, late arrivals beyond a day left out (batch)."""
    d = daily_changes(friend_event_dedupe(events))
    return d.where((F.col("adds") + F.col("removes")) > 0)


# Reference SQL (DuckDB) over ``friendships`` and ``friend_events``.
FEED_CTES = """
ev AS (SELECT DISTINCT * FROM friend_events),
cl AS (SELECT event_id, least(user_id, friend_id) AS u, greatest(user_id, friend_id) AS v, user_id AS actor,
              lower(trim(action)) AS action, event_time, received_at FROM ev
       WHERE friend_id IS NOT NULL AND friend_id <> user_id AND event_time IS NOT NULL
         AND lower(trim(action)) IN ('add', 'remove')),
lp AS (SELECT u, v, arg_max(action, (event_time, event_id)) AS action FROM cl GROUP BY u, v),
g AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM friendships
      WHERE dst IS NOT NULL AND src <> dst),
c AS (SELECT u, v FROM g WHERE NOT EXISTS (SELECT 1 FROM lp WHERE lp.u = g.u AND lp.v = g.v AND lp.action = 'remove')
      UNION SELECT u, v FROM lp WHERE action = 'add')
"""
FRIEND_EVENT_DEDUPE_SQL = f"WITH {FEED_CTES} SELECT event_id, u, v, actor, action, event_time, received_at FROM cl"
FRIEND_EVENT_QUARANTINE_SQL = """WITH ev AS (SELECT DISTINCT * FROM friend_events),
r AS (SELECT event_id, user_id, friend_id, action,
      CASE WHEN friend_id IS NULL THEN 'no_friend' WHEN friend_id = user_id THEN 'self'
           WHEN event_time IS NULL THEN 'no_time'
           WHEN action IS NULL OR lower(trim(action)) NOT IN ('add', 'remove') THEN 'bad_action' END AS reason FROM ev)
SELECT * FROM r WHERE reason IS NOT NULL"""
FRIENDSHIP_MERGE_SQL = f"WITH {FEED_CTES} SELECT u, v FROM c"
CURRENT_DEGREES_SQL = f"""WITH {FEED_CTES}, n AS (SELECT u AS node FROM c UNION ALL SELECT v FROM c)
SELECT node, count(*)::BIGINT AS degree FROM n GROUP BY node"""
FRIENDSHIP_DIFF_SQL = f"""WITH {FEED_CTES}
SELECT u, v, 'added' AS change FROM (SELECT u, v FROM c EXCEPT SELECT u, v FROM g)
UNION ALL SELECT u, v, 'removed' FROM (SELECT u, v FROM g EXCEPT SELECT u, v FROM c)"""
MEMBER_FRIEND_ACTIVITY_SQL = f"""WITH {FEED_CTES}
SELECT actor AS user_id, count(*) FILTER (WHERE action = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE action = 'remove')::BIGINT AS removes,
       min(event_time) AS first_event, max(event_time) AS last_event FROM cl GROUP BY actor"""
LATE_EVENT_REPORT_SQL = """WITH ev AS (SELECT DISTINCT * FROM friend_events WHERE event_time IS NOT NULL),
l AS (SELECT CAST(event_time AS DATE) AS day, epoch_us(received_at) - epoch_us(event_time) AS lag FROM ev)
SELECT day, count(*)::BIGINT AS events, count(*) FILTER (WHERE lag > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lag > 86400000000)::BIGINT AS late_1d, count(*) FILTER (WHERE lag < 0)::BIGINT AS early,
       max(lag) / 1e6 AS max_lag_seconds FROM l GROUP BY day"""
DAILY_FRIENDSHIP_CHANGES_SQL = f"""WITH {FEED_CTES},
l AS (SELECT CAST(event_time AS DATE) AS day, action,
             epoch_us(received_at) - epoch_us(event_time) <= 86400000000 AS counted FROM cl)
SELECT day, count(*) FILTER (WHERE counted AND action = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE counted AND action = 'remove')::BIGINT AS removes,
       count(*) FILTER (WHERE NOT counted)::BIGINT AS late_dropped
FROM l GROUP BY day HAVING count(*) FILTER (WHERE counted) > 0"""
_ID_ORDER_TRIANGLES = "SELECT count(*) FROM {e} a JOIN {e} b ON a.u = b.u AND a.v < b.v JOIN {e} x ON x.u = a.v AND x.v = b.v"
TRIANGLE_COUNT_DELTA_SQL = f"""WITH {FEED_CTES},
k AS (SELECT u, v FROM g INTERSECT SELECT u, v FROM c),
t AS (SELECT ({_ID_ORDER_TRIANGLES.format(e="g")}) AS before, ({_ID_ORDER_TRIANGLES.format(e="c")}) AS after,
             ({_ID_ORDER_TRIANGLES.format(e="k")}) AS kept)
SELECT before::BIGINT AS before, after::BIGINT AS after, (after - kept)::BIGINT AS created,
       (before - kept)::BIGINT AS destroyed FROM t"""
