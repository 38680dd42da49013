"""Triangles created and destroyed per day, kept right by a stream however late events arrive.

A pair's events cut its history into spans during which it is a friendship. A triangle exists
where the spans of its three pairs overlap: it is created when such an overlap begins and
destroyed when it ends. A late event changes spans of its own pair only, so a micro-batch takes
back what the triangles through its pairs had contributed before it and adds what they contribute
with it. Days that were reported earlier are corrected by the difference. A micro-batch that brings
a large part of all events so far has the whole feed replayed instead, and days are corrected by
what differs from the figures so far.

Layout under one folder in shared storage: ``snapshot/batch=-1`` holds the pairs at the start,
``log/batch=<id>`` each micro-batch's valid events, and ``days/batch=<id>`` its signed corrections
``(day, created, destroyed)``. A batch that is replayed after a failure writes the same folders
again, so no event is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.functions.ids import utc_day
from trigon.functions.joins import spread_join
from trigon.operators.feed import friend_event_dedupe
from trigon.operators.graph import simple_edges
from trigon.operators.replay import changing_events, event_triangle_changes, presence_intervals
from trigon.operators.triangles import count_triangles
from trigon.session import Scratch
from trigon.streaming.feed_stream import FeedTables, _write, _written

#: Events in a micro-batch, relative to all events so far, beyond which the whole feed is replayed.
REPLAY_SHARE = 0.1
LOG_SCHEMA = "u bigint, v bigint, action string, event_time timestamp_ntz, event_id bigint"


def _spans(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """``(u, v, start, stop)`` of the given snapshot pairs and events; null ends are open."""
    return presence_intervals(pairs, changing_events(pairs, log.distinct()))


def _overlap(rows: DataFrame, start: str, stop: str) -> DataFrame:
    """The common part of the spans ``(start, stop)`` and ``(start2, stop2)``, where there is one.

    ``greatest`` and ``least`` pass over nulls, which are open ends.
    """
    both = rows.withColumns({start: F.greatest(start, "start2"), stop: F.least(stop, "stop2")}).drop("start2", "stop2")
    return both.where(F.col(start).isNull() | F.col(stop).isNull() | (F.col(start) < F.col(stop)))


def triangle_spans(pairs: DataFrame, log: DataFrame, changed: DataFrame, scratch: Scratch) -> DataFrame:
    """``(a, b, c, start, stop)``: when the triangles through a ``changed`` pair existed, each span once.

    ``pairs`` are the snapshot's edges and ``log`` the events so far. Third members are sought from
    the end that has fewer pairs, and checked at the other end by pair, so the friends of a hub
    are never listed for a pair that the hub is part of.
    """
    known = pairs.select("u", "v").unionByName(log.select("u", "v"))
    ends = changed.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    load = spread_join(known.select(F.explode(F.array("u", "v")).alias("node")), ends, "node").groupBy("node").agg(
        F.count(F.lit(1)).alias("n"))
    sizes = spread_join(changed, load.select(F.col("node").alias("u"), F.col("n").alias("nu")), "u", "left")
    sizes = spread_join(sizes, load.select(F.col("node").alias("v"), F.col("n").alias("nv")), "v", "left")
    u_small = F.coalesce("nu", F.lit(0)) <= F.coalesce("nv", F.lit(0))
    probe = scratch.keep(sizes.select("u", "v", F.when(u_small, F.col("u")).otherwise(F.col("v")).alias("small"),
                                      F.when(u_small, F.col("v")).otherwise(F.col("u")).alias("large")))
    smalls = probe.select("small").distinct()

    def around(table: DataFrame) -> DataFrame:
        first, second = smalls.withColumnRenamed("small", "u"), smalls.withColumnRenamed("small", "v")
        return table.join(first, "u", "left_semi").unionByName(
            table.join(second, "v", "left_semi").join(first, "u", "left_anti"))

    near = scratch.keep(_spans(around(pairs), around(log)))
    arcs = near.select(F.col("u").alias("small"), F.col("v").alias("third"), F.col("start").alias("start2"), F.col("stop").alias("stop2"))
    arcs = arcs.unionByName(
        near.select(F.col("v").alias("small"), F.col("u").alias("third"), F.col("start").alias("start2"), F.col("stop").alias("stop2")))
    two = _overlap(spread_join(probe.join(near, ["u", "v"]), arcs, "small").where("third <> large"), "start", "stop")
    two = scratch.keep(two.select("u", "v", "third", F.least("large", "third").alias("x"), F.greatest("large", "third").alias("y"),
                                  "start", "stop"))
    closing = two.select(F.col("x").alias("u"), F.col("y").alias("v")).distinct()
    last = _spans(pairs.join(closing, ["u", "v"], "left_semi"), log.join(closing, ["u", "v"], "left_semi")).select(
        F.col("u").alias("x"), F.col("v").alias("y"), F.col("start").alias("start2"), F.col("stop").alias("stop2"))
    s = F.sort_array(F.array("u", "v", "third"))
    return _overlap(two.join(last, ["x", "y"]), "start", "stop").select(
        s[0].alias("a"), s[1].alias("b"), s[2].alias("c"), "start", "stop").distinct()


def _per_day(spans: DataFrame, sign: int) -> DataFrame:
    """``(day, created, destroyed)`` for each beginning and end of a triangle, times ``sign``."""
    one, none = F.lit(sign).cast("long"), F.lit(0).cast("long")
    return spans.select(F.inline(F.array(
        F.struct(F.col("start.event_time").alias("at"), one.alias("created"), none.alias("destroyed")),
        F.struct(F.col("stop.event_time").alias("at"), none.alias("created"), one.alias("destroyed")),
    ))).where("at IS NOT NULL").select(utc_day("at").alias("day"), "created", "destroyed")


def process_batch(spark: SparkSession, t: FeedTables, batch: DataFrame, batch_id: int) -> None:
    """Log one micro-batch of raw events and write what it changes about each day."""
    scratch = Scratch(spark, "triangle-days")
    _write(friend_event_dedupe(batch).select(
        "u", "v", "action", F.col("event_time").cast("timestamp_ntz").alias("event_time"), "event_id"), t.part("log", batch_id))
    new = spark.read.schema(LOG_SCHEMA).parquet(t.part("log", batch_id))
    pairs = spark.read.parquet(t.part("snapshot", -1))
    log = spark.read.parquet(t.part("log")).where(F.col("batch") <= batch_id)
    if new.count() > REPLAY_SHARE * log.count():
        earlier = spark.read.parquet(t.part("days")).where(F.col("batch") < batch_id).select(
            "day", (-F.col("created")).alias("created"), (-F.col("destroyed")).alias("destroyed"))
        changes = event_triangle_changes(pairs, log.drop("batch").distinct()).select(
            utc_day("event_time").alias("day"), "created", "destroyed").unionByName(earlier)
    else:
        changed = new.select("u", "v").distinct()
        before = triangle_spans(pairs, log.where(F.col("batch") < batch_id).drop("batch"), changed, scratch)
        after = triangle_spans(pairs, log.drop("batch"), changed, scratch)
        seen = new.select(utc_day("event_time").alias("day"), *[F.lit(0).cast("long").alias(c) for c in ("created", "destroyed")])
        changes = _per_day(before, -1).unionByName(_per_day(after, 1)).unionByName(seen)
    _write(changes.groupBy("day").agg(F.sum("created").alias("created"), F.sum("destroyed").alias("destroyed")), t.part("days", batch_id))
    scratch.close()


def run_triangle_days(spark: SparkSession, snapshot_arcs: DataFrame, events: DataFrame, root: str) -> FeedTables:
    """Run the stream over everything available now, going on from its checkpoint, and stop.

    ``events`` is a streaming DataFrame of raw change events, in any order; ``root`` holds the state.
    """
    t = FeedTables(root)
    if -1 not in _written(spark, t, "total"):  # the last table written here
        _write(simple_edges(snapshot_arcs), t.part("snapshot", -1))
        _write(spark.createDataFrame([], LOG_SCHEMA), t.part("log", -1))
        _write(spark.createDataFrame([], "day date, created bigint, destroyed bigint"), t.part("days", -1))
        _write(count_triangles(spark.read.parquet(t.part("snapshot", -1))), t.part("total", -1))
    query = (events.writeStream.foreachBatch(lambda df, i: process_batch(spark, t, df, i))
             .option("checkpointLocation", t.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return t


def triangles_per_day(spark: SparkSession, t: FeedTables) -> DataFrame:
    """``(day, created, destroyed, triangles)`` for every UTC day with a valid event so far.

    ``triangles`` is the total after the day's last event: a running sum over one row for each day.
    """
    days = spark.read.parquet(t.part("days")).groupBy("day").agg(
        F.sum("created").alias("created"), F.sum("destroyed").alias("destroyed"))
    start = spark.read.parquet(t.part("total", -1)).select(F.col("triangles").alias("before"))
    running = F.sum(F.col("created") - F.col("destroyed")).over(Window.orderBy("day"))
    return days.crossJoin(F.broadcast(start)).select(
        "day", "created", "destroyed", (F.col("before") + running).cast("long").alias("triangles"))
