"""The triangle estimate from a kept sample: its error on unlike graphs, and restarts."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from conftest import arcs_df, simple
from test_streaming import SCHEMA, made_up_feed, write_chunk
from trigon.operators import feed, graph, triangles
from trigon.streaming import sampled_triangles


def log_of(spark, pairs):
    return graph.simple_edges(arcs_df(spark, pairs)).select(
        "u", "v", F.lit("add").alias("action"), F.lit(None).cast("timestamp_ntz").alias("event_time"), F.lit(None).cast("long").alias("event_id"))


def graphs():
    rng = random.Random(9)
    yield "dense", [p for p in itertools.combinations(range(220), 2) if rng.random() < 0.6], True
    # One friendship is part of every triangle.
    yield "book", [(0, 1)] + [(hub, n) for hub in (0, 1) for n in range(2, 6000)], False
    yield "one triangle", [(i, i + 1) for i in range(3000)] + [(0, 2)], False


@pytest.mark.parametrize("name, pairs, sampled", list(graphs()), ids=lambda x: x if isinstance(x, str) else "")
def test_error_and_size_of_the_sample(spark, name, pairs, sampled):
    log = log_of(spark, pairs).cache()
    exact = triangles.triangle_count(arcs_df(spark, pairs)).first()[0]
    for seed in range(1, 5):
        sample, _, plan = sampled_triangles.draw_sample(log, 800, seed)
        assert abs(plan.triangles / exact - 1) < 0.1, (name, seed, plan)
        assert (sample.count() < len(simple(pairs))) == sampled


def test_restarts_and_changes(spark, tmp_path):
    snap, events = made_up_feed(seed=3, n=200)
    arcs, source = arcs_df(spark, snap), tmp_path / "feed"
    source.mkdir()
    for i in range(2):
        write_chunk(spark, events[i::2], source, f"part{i}")
        plan = sampled_triangles.run_sampled_triangles(spark, arcs, str(source), str(tmp_path / "state"), least=15)
    wanted = triangles.count_triangles(feed.current_edges(arcs, spark.createDataFrame(events, SCHEMA))).first()[0]
    assert abs(plan.triangles - wanted) <= 0.1 * wanted
    again = sampled_triangles.run_sampled_triangles(spark, arcs, str(source), str(tmp_path / "state"), least=15)
    assert again == plan


def test_the_log_is_read_once_however_often_the_sample_is_drawn(spark):
    rows = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(node):
        rows.add(1)
        return node

    pairs = list(itertools.combinations(range(1, 25), 2))
    log = log_of(spark, pairs).withColumn("u", counted.asNondeterministic()("u"))
    plan = sampled_triangles.draw_sample(log, least=20, seed=3)[2]
    assert plan.share > 20 / len(pairs)  # the first sample was too small
    assert rows.value == len(pairs)
