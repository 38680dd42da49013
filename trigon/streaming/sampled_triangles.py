"""A running estimate of the triangle total from a kept sample of friendships.

A pair of accounts is in the sample if a hash of it falls below the sample's share, or if both are
hubs: a friendship of two hubs can be part of very many triangles, and missing one would spoil the
estimate. Events about other pairs are passed over as they arrive. When a run ends, the error is
computed from the sample itself. If it is too large, the share grows and the sample is drawn again
from the snapshot and the events landed so far. In a small graph, or one with few triangles, that
ends with every pair in the sample and an exact count.

Layout under one folder in shared storage: ``plan``, ``hubs`` and ``kept`` with one part for each
micro-batch after which the sample was put in order, and ``news/batch=<id>`` for what each
micro-batch added since. A replayed micro-batch writes its own part again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.functions.sampling import new_seed, uniform01
from trigon.operators.feed import clean_events, last_pair_actions
from trigon.operators.graph import degrees_of, simple_edges
from trigon.operators.triangles import triangles_of
from trigon.session import Scratch
from trigon.streaming.feed_stream import DECISION_SCHEMA, FeedTables, _write, _written, event_stream

#: The estimate's standard error relative to the total. Twice that is the error in 95 % of runs.
STANDARD_ERROR = 0.045
#: How much of the squared error may come from friendships that the sample has not seen.
_UNSEEN = 0.3


class Plan(NamedTuple):
    """Which pairs are in the sample, and what it says."""

    seed: int
    share: float
    hub_degree: float
    triangles: float
    error: float


def _chosen(pairs: DataFrame, hubs: DataFrame, plan: Plan) -> DataFrame:
    if plan.share >= 1:
        return pairs
    for end in ("u", "v"):
        pairs = spread_join(pairs, hubs.select(F.col("node").alias(end), F.lit(True).alias(f"{end}_hub")), end, "left")
    both = F.coalesce(F.col("u_hub") & F.col("v_hub"), F.lit(False))
    return pairs.where((uniform01(plan.seed, "u", "v") < plan.share) | both).drop("u_hub", "v_hub")


def _measured(edges: DataFrame, hubs: DataFrame, plan: Plan) -> Plan:
    """``plan`` with the total and the error that the sampled friendships ``(u, v)`` suggest."""
    p = plan.share
    nodes = triangles_of(edges).select(F.array("apex", "x", "y").alias("t"))
    for i in range(3):
        nodes = spread_join(nodes.withColumn("node", F.col("t")[i]), hubs.select("node", F.lit(1).alias(f"h{i}")), "node", "left").drop("node")
    h = [F.coalesce(f"h{i}", F.lit(0)) for i in range(3)]
    sides = [(0, 1), (0, 2), (1, 2)]
    drawn = sum(1 - h[i] * h[j] for i, j in sides)  # sides that are in the sample by chance
    weighed = nodes.withColumn("weight", F.pow(F.lit(1 / p), drawn)).select("weight", F.array(*[
        F.struct(F.least(F.col("t")[i], F.col("t")[j]).alias("u"), F.greatest(F.col("t")[i], F.col("t")[j]).alias("v"),
                 (h[i] * h[j] == 0).alias("by_chance")) for i, j in sides]).alias("sides"))
    weighed = Scratch(edges.sparkSession, "sampled-triangles").keep(weighed)
    w = F.col("weight")
    total, alone = weighed.agg(F.coalesce(F.sum(w), F.lit(0.0)), F.coalesce(F.sum(w * (w - 1)), F.lit(0.0))).first()
    per_side = weighed.select("weight", F.inline("sides")).where("by_chance").groupBy("u", "v").agg(
        (F.sum(w) ** 2 - F.sum(w**2)).alias("together"))
    together = per_side.agg(F.coalesce(F.sum("together"), F.lit(0.0))).first()[0] * (1 - p)
    # No pair that is in by chance has more triangles than its less popular end has friends.
    widest = degrees_of(edges).join(hubs, "node", "left_anti").agg(F.coalesce(F.max("degree"), F.lit(0))).first()[0] / p
    if widest <= 3 * plan.hub_degree:  # otherwise somebody has become a hub since the sample was drawn
        widest = min(widest, plan.hub_degree)
    unseen = 3 * widest * (1 - p) / p
    error = 0.0 if p >= 1 else float("inf") if not total else ((alone + together) / total**2 + unseen / total) ** 0.5
    return plan._replace(triangles=float(total), error=error)


def draw_sample(log: DataFrame, least: int, seed: int, plan: Plan | None = None) -> tuple[DataFrame, DataFrame, Plan]:
    """The smallest sample of ``log`` that is good enough: its rows, the hubs, and its plan.

    ``log`` has the pairs' events ``(u, v, action, event_time, event_id)``. The share begins at about
    ``least`` pairs, or beyond that of a ``plan`` that was not good enough, and grows fourfold.
    """
    scratch = Scratch(log.sparkSession, "triangle-sample")
    log = scratch.keep(log)  # every attempt reads it
    pairs = scratch.keep(log.select("u", "v").distinct())
    degrees = scratch.keep(degrees_of(pairs))
    count = pairs.count()
    share = min(1.0, 4 * plan.share if plan else least / max(1, count))
    total = plan.triangles if plan else 0.0
    while True:
        # Fewer friends than this, and what was not seen stays within its part of the error.
        bound = _UNSEEN * STANDARD_ERROR**2 * total * share / 3 / max(1e-9, 1 - share) if total else float("inf")
        plan = Plan(seed, share, bound, 0.0, 0.0)
        hubs = scratch.keep(degrees.where(F.col("degree") > bound).select("node"))
        sample = scratch.keep(last_pair_actions(_chosen(log, hubs, plan)))
        if share < 1 and sample.count() > 4 * share * count:  # so many hubs cost more than a larger share
            share = min(1.0, 4 * share)
            continue
        plan = _measured(sample.where("action = 'add'").select("u", "v"), hubs, plan)
        if plan.error <= STANDARD_ERROR:
            return sample, hubs, plan
        if total or not plan.triangles:  # the first estimate only serves to tell who is a hub
            share = min(1.0, 4 * share)
        total = plan.triangles


def run_sampled_triangles(spark: SparkSession, snapshot_arcs: DataFrame, events_path: str, root: str,
                          least: int = 100_000, seed: int | None = None) -> Plan:
    """Read the change feed at ``events_path`` as a stream, going on from its checkpoint, and stop.

    Returns the plan with the estimate for the graph after all events so far. ``root`` holds the state.
    """
    t = FeedTables(root)

    def latest() -> tuple[Plan, DataFrame, int]:
        batch = max(_written(spark, t, "plan"))  # the last table written for each sample
        return Plan(*spark.read.parquet(t.part("plan", batch)).first()), spark.read.parquet(t.part("hubs", batch)), batch

    def store(batch: int, sample: DataFrame, hubs: DataFrame, plan: Plan) -> None:
        _write(sample, t.part("kept", batch))
        _write(hubs, t.part("hubs", batch))
        _write(spark.createDataFrame([plan], "seed long, share double, hub_degree double, triangles double, error double"),
               t.part("plan", batch))

    def decisions(events: DataFrame) -> DataFrame:
        return last_pair_actions(clean_events(events)).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))

    snapshot = simple_edges(snapshot_arcs).select(
        "u", "v", F.lit("add").alias("action"), F.lit(None).cast("timestamp_ntz").alias("event_time"), F.lit(None).cast("long").alias("event_id"))
    if not _written(spark, t, "plan"):
        _write(spark.createDataFrame([], DECISION_SCHEMA), t.part("news", -1))
        store(-1, *draw_sample(snapshot, least, seed or new_seed()))
    plan, hubs, since = latest()
    query = (event_stream(spark, events_path).writeStream
             .foreachBatch(lambda batch, i: _write(_chosen(decisions(batch), hubs, plan), t.part("news", i)))
             .option("checkpointLocation", t.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    last = max(_written(spark, t, "news"))
    if last > since:
        news = spark.read.parquet(t.part("news")).where(F.col("batch") > since).drop("batch")
        sample = Scratch(spark, "triangle-sample").keep(last_pair_actions(spark.read.parquet(t.part("kept", since)).unionByName(news)))
        plan = _measured(sample.where("action = 'add'").select("u", "v"), hubs, plan)
        if plan.error <= STANDARD_ERROR:
            store(last, sample, hubs, plan)
        else:
            landed = decisions(spark.read.parquet(events_path))
            store(last, *draw_sample(snapshot.unionByName(landed), least, plan.seed, plan))
    return latest()[0]


def triangle_estimate(spark: SparkSession, plan: Plan) -> DataFrame:
    """One row ``triangles_estimate``."""
    return spark.createDataFrame([(plan.triangles,)], "triangles_estimate double")
