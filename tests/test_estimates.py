"""Estimators on real tables against exact figures and their stated error bounds."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import arcs_df
from trigon.operators import approx, cliques, graph, metrics, triangles


@pytest.fixture(scope="module")
def arcs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "friendships.parquet"))


def test_node_count_within_two_percent(arcs):
    exact = graph.node_degrees(arcs).count()
    est = approx.approx_node_count(arcs).first()["nodes_estimate"]
    assert abs(est - exact) <= 0.02 * exact


def test_degree_quantiles_hold_the_rank_bound(arcs):
    deg = graph.node_degrees(arcs).cache()
    n = deg.count()
    for r in approx.approx_degree_quantiles(arcs).collect():
        below = deg.where(F.col("degree") < r.degree).count()
        upto = deg.where(F.col("degree") <= r.degree).count()
        assert below <= (r.q + 0.01) * n and upto >= (r.q - 0.01) * n


def test_sampled_triangle_and_transitivity_estimates(arcs):
    t = triangles.triangle_count(arcs).first()[0]
    hits = sum(abs(approx.approx_triangle_count(arcs, p=0.1, seed=s).first()[0] - t) <= 0.1 * t for s in range(1, 6))
    assert hits == 5
    exact = metrics.global_transitivity(arcs).first()["transitivity"]
    est = approx.approx_transitivity(arcs, draws=20_000, seed=11).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_triangle_estimate_holds_its_bound_on_a_small_graph(spark, data_dir):
    small = spark.read.parquet(os.path.join(data_dir, "sf0.001", "friendships.parquet")).cache()
    t = triangles.triangle_count(small).first()[0]
    near = sum(abs(approx.approx_triangle_count(small, p=0.4, seed=s).first()[0] - t) <= 0.1 * t for s in range(40))
    assert near >= 38


def test_few_triangles_are_counted_exactly(spark):
    for extra, wanted in (([(0, 2)], 1), ([], 0)):
        arcs = arcs_df(spark, [(i, i + 1) for i in range(50)] + extra)
        assert approx.approx_triangle_count(arcs, p=0.4, seed=1).first()[0] == wanted


def test_four_clique_estimate(spark):
    rng = random.Random(6)
    dense = arcs_df(spark, [p for p in itertools.combinations(range(60), 2) if rng.random() < 0.5])
    exact = cliques.four_clique_count(dense).first()[0]
    got = [approx.approx_four_clique_count(dense, hits=200, seed=s).first()[0] for s in range(5)]
    assert all(abs(x - exact) <= 0.1 * exact for x in got) and len(set(got)) > 1
    four = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (4, 5)]
    assert approx.approx_four_clique_count(arcs_df(spark, four)).first()[0] == 1
    assert approx.approx_four_clique_count(arcs_df(spark, four[1:])).first()[0] == 0
