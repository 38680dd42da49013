"""Maximal cliques against a check of every set of nodes, and around a hub."""

from __future__ import annotations

import itertools
import random

import pytest

from conftest import adjacency, arcs_df, simple
from trigon.operators import triangles
from trigon.operators.maximal import maximal_cliques, maximal_sets


def brute(edges):
    adj = adjacency(edges)
    cliques = [frozenset(c) for k in range(3, len(adj) + 1) for c in itertools.combinations(sorted(adj), k)
               if all(b in adj[a] for a, b in itertools.combinations(c, 2))]
    return sorted(tuple(sorted(c)) for c in cliques if not any(c < d for d in cliques))


def listed(arcs):
    rows = maximal_cliques(arcs).collect()
    assert all(r["size"] == len(r.members) for r in rows)
    return sorted(tuple(r.members) for r in rows)


@pytest.mark.parametrize("seed, nodes, share", [(1, 9, 0.4), (2, 11, 0.6), (3, 12, 0.8), (4, 12, 1.0), (5, 12, 0.15)])
def test_random_graphs(spark, seed, nodes, share):
    rng = random.Random(seed)
    ids = rng.sample(range(1 << 40), nodes)
    pairs = [p for p in itertools.combinations(ids, 2) if rng.random() < share]
    assert listed(arcs_df(spark, pairs)) == brute(simple(pairs))


def test_pivots_lose_no_clique():
    # Every node is adjacent to all but one other: 2 ** 6 maximal cliques.
    adjacent = [(1 << 12) - 1 & ~(1 << i) & ~(1 << (i ^ 1)) for i in range(12)]
    found = list(maximal_sets(adjacent))
    assert len(found) == len(set(found)) == 64 and {f.bit_count() for f in found} == {6}


def test_hubs_with_many_friends(spark):
    # Two hubs know each other and everybody in 300 circles of four.
    circles = [[10 + 4 * c + i for i in range(4)] for c in range(300)]
    pairs = [(1, 2)] + [(hub, n) for hub in (1, 2) for circle in circles for n in circle]
    pairs += [p for circle in circles for p in itertools.combinations(circle, 2)]
    assert listed(arcs_df(spark, pairs)) == sorted((1, 2, *circle) for circle in circles)


def test_no_triangle_no_clique(spark):
    assert listed(arcs_df(spark, [(1, 2), (2, 3), (3, 4), (4, 1)])) == []
    assert listed(arcs_df(spark, [])) == []


def test_every_triangle_of_the_table_lies_in_a_clique(spark, data_dir):
    arcs = spark.read.parquet(f"{data_dir}/sf0.001/friendships.parquet")
    cliques = [frozenset(c) for c in listed(arcs)]
    assert len(set(cliques)) == len(cliques)
    holding = {}
    for c in cliques:
        for n in c:
            holding.setdefault(n, set()).add(c)
    assert not any(c < d for c in cliques for d in set.intersection(*(holding[n] for n in c)))
    for t in triangles.triangles(arcs).collect():
        assert holding[t.apex] & holding[t.x] & holding[t.y]
