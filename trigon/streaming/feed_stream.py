"""The change feed as a stream: the current friendship table and exact triangle figures.

Layout under one folder ``root`` in shared storage:

- ``current/batch=<id>``: the friendship table after that micro-batch: the deciding event
  ``(u, v, action, event_time, event_id)`` of every pair. Snapshot edges are additions without
  a time, so any event overrules them; removed pairs stay listed, for events that come late.
  ``batch=-1`` is the snapshot.
- ``decisions/batch=<id>``: the same columns for the pairs that one micro-batch touched.
- ``quarantine/batch=<id>``: the batch's invalid events with the reason.
- ``triangle_delta/batch=<id>`` and ``node_delta/batch=<id>``: the change in the triangle
  total and in per-node triangle counts the batch caused (``batch=-1`` holds the
  snapshot's own figures).
- ``_checkpoint``: the stream's offsets and commits.

A new version of ``current`` takes in the decisions since the version before, every
``FOLD_EVERY`` micro-batches and when a run ends. A pair's state is therefore found in the
newest version and the few decisions after it. Older versions stay as history and may be
removed by whoever owns the folder. Late, repeated and out-of-order events are resolved by
their own ``(event_time, event_id)``. Every output of batch ``n`` is written to its own
``batch=n`` folder in overwrite mode: when a batch is replayed after a failure it rewrites the
same folder, so nothing is lost or counted twice, and the stream checkpoint ensures every event
is seen.

Triangle maintenance is incremental: a batch changes a set of pairs; triangles destroyed
are those of the graph before the batch that hold a removed pair, triangles created those
of the graph after it that hold an added pair, each counted once (from its smallest
changed pair). Common neighbours are found from the lower-degree end of each changed pair
and checked at the other end by pair-key lookups, so a hub's friend list is never gathered.
A batch that touches a large part of the graph has all triangles counted anew instead, and the
difference to the figures so far is what it caused.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.feed import FEED_CTES, _reason, clean_events, last_pair_actions
from trigon.operators.graph import simple_edges
from trigon.operators.triangles import node_counts_of
from trigon.session import cut_lineage, matching_paths

DECISION_SCHEMA = "u bigint, v bigint, action string, event_time timestamp_ntz, event_id bigint"
#: Micro-batches between two versions of the current table.
FOLD_EVERY = 50
#: Size of the files that one micro-batch takes in.
BATCH_BYTES = 1 << 30
#: Pairs that a micro-batch touches, relative to all pairs, beyond which triangles are counted anew.
RECOUNT_SHARE = 0.02


class FeedTables(NamedTuple):
    """Paths of one stream's tables."""

    root: str

    def part(self, table: str, batch: int | None = None) -> str:
        p = os.path.join(self.root, table)
        return p if batch is None else os.path.join(p, f"batch={batch}")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def _written(spark: SparkSession, t: FeedTables, table: str) -> list[int]:
    """Ids of the micro-batches whose part of ``table`` is complete."""
    done = matching_paths(spark, os.path.join(t.part(table), "batch=*", "_SUCCESS"))
    return [int(path.split("batch=")[-1].split("/")[0]) for path in done]


def event_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The change feed at ``path`` (a Parquet file or a folder of them) read as a stream.

    A micro-batch takes the files that have arrived, up to ``batch_bytes`` and at least one. Each
    micro-batch looks up the state it changes, so their number should follow the size of the feed
    and not how many files it came in.
    """
    schema = spark.read.parquet(path).schema
    # A stream takes a plain path to be a folder; as a pattern it may also match a single file.
    pattern = re.sub(r"(.)/*$", r"[\1]", path)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def _pair_log(spark: SparkSession, t: FeedTables, upto: int) -> DataFrame:
    """The newest version of the current table up to batch ``upto``, and all decisions since."""
    version = max(b for b in _written(spark, t, "current") if b <= upto)
    since = spark.read.parquet(t.part("decisions")).where((F.col("batch") > version) & (F.col("batch") <= upto))
    return spark.read.parquet(t.part("current", version)).unionByName(since.drop("batch"))


def pair_state(spark: SparkSession, t: FeedTables, pairs: DataFrame, upto: int) -> DataFrame:
    """``(u, v, alive)`` for the given canonical pairs after batches ``<= upto``."""
    keys = pairs.select("u", "v").distinct()
    last = last_pair_actions(_pair_log(spark, t, upto).join(keys, ["u", "v"], "left_semi"))
    return keys.join(last, ["u", "v"], "left").select(
        "u", "v", F.coalesce(F.col("action") == "add", F.lit(False)).alias("alive"))


def fold(spark: SparkSession, t: FeedTables, upto: int) -> None:
    """Write the version of the current table after batch ``upto``, unless it exists."""
    if upto not in _written(spark, t, "current"):
        _write(last_pair_actions(_pair_log(spark, t, upto)), t.part("current", upto))


def _triangles_through(spark: SparkSession, t: FeedTables, changed: DataFrame, upto: int) -> DataFrame:
    """Sorted triples ``(a, b, c)`` of the graph after batches ``<= upto`` that contain a
    pair of ``changed`` (canonical ``(u, v)``, all alive in that graph), each once."""
    ends = changed.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    log = _pair_log(spark, t, upto)
    deg = (
        log.select(F.explode(F.array("u", "v")).alias("node"))
        .join(ends, "node", "left_semi")
        .groupBy("node").agg(F.count(F.lit(1)).alias("d"))
    )
    du = deg.select(F.col("node").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("node").alias("v"), F.col("d").alias("dv"))
    c = spread_join(spread_join(changed, du, "u", "left"), dv, "v", "left")
    u_small = F.coalesce("du", F.lit(0)) <= F.coalesce("dv", F.lit(0))
    probe = c.select("u", "v", F.when(u_small, F.col("u")).otherwise(F.col("v")).alias("s"),
                     F.when(u_small, F.col("v")).otherwise(F.col("u")).alias("b"))
    probe = cut_lineage(probe)
    smalls = probe.select("s").distinct()
    around = log.join(smalls.withColumnRenamed("s", "u"), "u", "left_semi").unionByName(
        log.join(smalls.withColumnRenamed("s", "v"), "v", "left_semi"))
    near = cut_lineage(last_pair_actions(around).where("action = 'add'").select("u", "v"))
    s_arcs = near.select(F.col("u").alias("s"), F.col("v").alias("w")).unionByName(
        near.select(F.col("v").alias("s"), F.col("u").alias("w")))
    cand = spread_join(probe, s_arcs, "s").where((F.col("w") != F.col("u")) & (F.col("w") != F.col("v")))
    cand = cand.select("u", "v", "w", F.least("b", "w").alias("pu"), F.greatest("b", "w").alias("pv"))
    closing = pair_state(spark, t, cand.select(F.col("pu").alias("u"), F.col("pv").alias("v")), upto)
    closing = closing.where("alive").select(F.col("u").alias("pu"), F.col("v").alias("pv"))
    tri = cut_lineage(cand.join(closing, ["pu", "pv"], "left_semi").select("u", "v", "w"))
    # Count each triangle once: at its smallest pair among the changed ones.
    ch = changed.select(F.struct("u", "v").alias("p"))
    uw = F.struct(F.least("u", "w").alias("u"), F.greatest("u", "w").alias("v"))
    vw = F.struct(F.least("v", "w").alias("u"), F.greatest("v", "w").alias("v"))
    flagged = (
        tri.select("u", "v", "w", uw.alias("uw"), vw.alias("vw"))
        .join(ch.withColumnRenamed("p", "uw").withColumn("uw_ch", F.lit(True)), "uw", "left")
        .join(ch.withColumnRenamed("p", "vw").withColumn("vw_ch", F.lit(True)), "vw", "left")
    )
    me = F.struct("u", "v")
    first = (F.col("uw_ch").isNull() | (me < F.col("uw"))) & (F.col("vw_ch").isNull() | (me < F.col("vw")))
    s = F.sort_array(F.array("u", "v", "w"))
    return flagged.where(first).select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _write_deltas(spark: SparkSession, t: FeedTables, per_node: DataFrame, batch_id: int) -> None:
    """Write the changes ``(node, delta)`` and the total's change: each triangle counts at three nodes."""
    _write(per_node, t.part("node_delta", batch_id))
    total = spark.read.schema("node long, delta long").parquet(t.part("node_delta", batch_id)).agg(
        F.expr("coalesce(sum(delta), 0) div 3").cast("long").alias("delta"))
    _write(total, t.part("triangle_delta", batch_id))


def _recount(spark: SparkSession, t: FeedTables, batch_id: int) -> None:
    """Write what batch ``batch_id`` changed, from all triangles of the graph after it."""
    fold(spark, t, batch_id)
    edges = spark.read.parquet(t.part("current", batch_id)).where("action = 'add'").select("u", "v")
    before = spark.read.parquet(t.part("node_delta")).where(F.col("batch") < batch_id).select("node", (-F.col("delta")).alias("delta"))
    after = node_counts_of(edges).select("node", F.col("triangles").alias("delta"))
    _write_deltas(spark, t, before.unionByName(after).groupBy("node").agg(F.sum("delta").alias("delta")).where("delta != 0"), batch_id)


def initialise(spark: SparkSession, snapshot_arcs: DataFrame, t: FeedTables, triangles: bool) -> None:
    """Write the snapshot tables once; a restarted stream finds them and goes on."""
    if -1 in _written(spark, t, "quarantine"):  # the last table written here
        return
    _write(spark.createDataFrame([], DECISION_SCHEMA), t.part("decisions", -1))
    _write(simple_edges(snapshot_arcs).select(
        "u", "v", F.lit("add").alias("action"), F.lit(None).cast("timestamp_ntz").alias("event_time"),
        F.lit(None).cast("long").alias("event_id")), t.part("current", -1))
    if triangles:
        edges = spark.read.parquet(t.part("current", -1)).select("u", "v")
        _write_deltas(spark, t, node_counts_of(edges).where("triangles > 0").select("node", F.col("triangles").alias("delta")), -1)
    _write(spark.createDataFrame([], "event_id bigint, user_id bigint, friend_id bigint, action string, reason string"),
           t.part("quarantine", -1))


def process_batch(spark: SparkSession, t: FeedTables, batch: DataFrame, batch_id: int, triangles: bool) -> None:
    """Apply one micro-batch of raw events: quarantine, decisions and triangle deltas."""
    if batch_id % FOLD_EVERY == 0:
        fold(spark, t, batch_id - 1)
    batch = batch.persist()
    try:
        bad = batch.dropDuplicates(["event_id"]).withColumn("reason", _reason()).where(F.col("reason").isNotNull())
        _write(bad.select("event_id", "user_id", "friend_id", "action", "reason"), t.part("quarantine", batch_id))
        dec = last_pair_actions(clean_events(batch)).select(
            "u", "v", "action", F.col("event_time").cast("timestamp_ntz").alias("event_time"), "event_id")
        _write(dec, t.part("decisions", batch_id))
        if triangles:
            touched = spark.read.schema(DECISION_SCHEMA).parquet(t.part("decisions", batch_id)).select("u", "v")
            if touched.count() > RECOUNT_SHARE * _pair_log(spark, t, batch_id - 1).count():
                _recount(spark, t, batch_id)
                return
            before = pair_state(spark, t, touched, batch_id - 1).withColumnRenamed("alive", "before")
            after = pair_state(spark, t, touched, batch_id).withColumnRenamed("alive", "after")
            flips = cut_lineage(before.join(after, ["u", "v"]).where(F.col("before") != F.col("after")))
            removed = flips.where(F.col("before") & ~F.col("after")).select("u", "v")
            added = flips.where(~F.col("before") & F.col("after")).select("u", "v")
            gone = _triangles_through(spark, t, removed, batch_id - 1).withColumn("sign", F.lit(-1))
            new = _triangles_through(spark, t, added, batch_id).withColumn("sign", F.lit(1))
            per_node = gone.unionByName(new).select(F.explode(F.array("a", "b", "c")).alias("node"), "sign").groupBy("node").agg(
                F.sum("sign").cast("long").alias("delta"))
            _write_deltas(spark, t, per_node.where("delta != 0"), batch_id)
    finally:
        batch.unpersist()


def run_feed_stream(spark: SparkSession, snapshot_arcs: DataFrame, events: DataFrame, root: str,
                    triangles: bool = False) -> FeedTables:
    """Run the stream over everything available now (resuming from its checkpoint) and stop.

    At the end the current friendship table takes in all that the run brought.

    ``events`` is a streaming DataFrame of raw change events. With ``triangles`` the exact
    triangle total and per-node counts are maintained as well.
    """
    t = FeedTables(root)
    initialise(spark, snapshot_arcs, t, triangles)
    q = (
        events.writeStream.foreachBatch(lambda df, i: process_batch(spark, t, df, i, triangles))
        .option("checkpointLocation", t.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    fold(spark, t, max(_written(spark, t, "decisions")))
    return t


def current_friendships(spark: SparkSession, t: FeedTables) -> DataFrame:
    """The current friendship table ``(u, v)`` as the last finished run left it."""
    newest = max(_written(spark, t, "current"))
    return spark.read.parquet(t.part("current", newest)).where("action = 'add'").select("u", "v")


def quarantined_events(spark: SparkSession, t: FeedTables) -> DataFrame:
    """Invalid events set aside by the stream, one row per event id."""
    return spark.read.parquet(t.part("quarantine")).drop("batch").dropDuplicates(["event_id"])


def triangle_total(spark: SparkSession, t: FeedTables) -> DataFrame:
    """One row ``triangles``: the exact triangle total of the current graph."""
    d = spark.read.parquet(t.part("triangle_delta"))
    return d.agg(F.coalesce(F.sum("delta"), F.lit(0)).cast("long").alias("triangles"))


def node_triangle_counts(spark: SparkSession, t: FeedTables) -> DataFrame:
    """``(node, triangles)`` for nodes of the current graph with at least one triangle."""
    d = spark.read.parquet(t.part("node_delta"))
    return d.groupBy("node").agg(F.sum("delta").cast("long").alias("triangles")).where("triangles > 0")


# Reference SQL (DuckDB) over ``friendships`` and ``friend_events``: the final state after the
# whole stream equals the snapshot merged with each pair's deciding event.
CURRENT_GRAPH_CTES = FEED_CTES + """,
ca AS (SELECT u AS src, v AS dst FROM c UNION ALL SELECT v, u FROM c),
cd AS (SELECT src AS node, count(*) AS degree FROM ca GROUP BY src),
co AS (SELECT ca.src, ca.dst, s.degree AS sd, t.degree AS td FROM ca JOIN cd s ON s.node = ca.src
       JOIN cd t ON t.node = ca.dst WHERE (s.degree, ca.src) < (t.degree, ca.dst)),
ct AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM co a JOIN co b ON b.src = a.src
       AND (a.td, a.dst) < (b.td, b.dst)
       WHERE EXISTS (SELECT 1 FROM co w WHERE w.src = a.dst AND w.dst = b.dst))
"""
STREAMING_FRIENDSHIP_UPSERT_SQL = f"WITH {FEED_CTES} SELECT u, v FROM c"
STREAMING_TRIANGLE_COUNT_SQL = f"WITH {CURRENT_GRAPH_CTES} SELECT count(*)::BIGINT AS triangles FROM ct"
CURRENT_TRIANGLE_COUNTS_SQL = f"""WITH {CURRENT_GRAPH_CTES},
tv AS (SELECT x AS node FROM ct UNION ALL SELECT y FROM ct UNION ALL SELECT z FROM ct)
SELECT node, count(*)::BIGINT AS triangles FROM tv GROUP BY node"""
