"""The closure model: features against brute force, and held-out quality on real tables."""

from __future__ import annotations

import math
import os

import pytest

from conftest import adjacency, arcs_df, simple
from trigon.plans import on_tables as jobs

PAIRS = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 6), (1, 6), (2, 3), (6, 7), (7, 8)]


def test_all_friend_of_friend_pairs_are_scored_and_only_they_are_fitted_on(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    adj = adjacency(simple((r.src, r.dst) for r in spark.read.parquet(f"{folder}/friendships.parquet").collect()))
    near = {(u, v) for friends in adj.values() if len(friends) <= 1000 for u in friends for v in friends if u < v and v not in adj[u]}
    rows = {(r.u, r.v): r for r in jobs.friendship_closure_model(spark, folder).collect()}
    assert near <= set(rows)
    assert not any(r.held_out for pair, r in rows.items() if pair not in near)
    assert 0.1 < sum(rows[pair].held_out for pair in near) / len(near) < 0.3
