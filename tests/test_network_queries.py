"""Twins, new circles, influence and distances against plain computations on small graphs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from conftest import adjacency, arcs_df, simple
from trigon.operators import twins
from trigon.operators.bridges import bridge_friendships
from trigon.operators.influence import member_influence


def brute_twins(edges):
    adj, found = adjacency(edges), {}
    for u, v in itertools.combinations(sorted(adj), 2):
        a, b = adj[u] - {v}, adj[v] - {u}
        if len(a & b) >= 5 and len(a & b) >= 0.5 * len(a | b):
            found[u, v] = (len(a & b), round(len(a & b) / len(a | b), 9))
    return found


@pytest.mark.parametrize("long_list", [twins.LONG_LIST, 9])
def test_twins_are_all_found(spark, monkeypatch, long_list):
    monkeypatch.setattr(twins, "LONG_LIST", long_list)
    rng = random.Random(long_list)
    pairs = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(250)]
    for copy, of in ((70, 1), (71, 2), (72, 2), (1, 74)):  # accounts that take over most of another's friends
        pairs += [(copy, n) for n in adjacency(simple(pairs)).get(of, ()) if rng.random() < 0.9]
    pairs += [(100, n) for n in range(1, 70)] + [(101, n) for n in range(1, 66)] + [(100, 101)]  # known to all
    found = {(r.u, r.v): (r.common, round(r.similarity, 9)) for r in twins.friend_list_twins(arcs_df(spark, pairs)).collect()}
    assert found == brute_twins(simple(pairs)) and len(found) > 3 and (100, 101) in found


@pytest.mark.parametrize("kind", ["random", "chain", "star and pairs"])
def test_influence_solves_the_equations(spark, kind):
    rng = random.Random(7)
    pairs = {"random": [(rng.randint(1, 80), rng.randint(1, 80) ** 2 // 80 + 1) for _ in range(200)],
             "chain": [(i, i + 1) for i in range(60)], "star and pairs": [(0, i) for i in range(1, 300)] + [(1000, 1001), (1, 2)]}[kind]
    edges = simple(pairs)
    adj = adjacency(edges)
    at = {n: i for i, n in enumerate(adj)}
    rule = np.zeros((len(adj), len(adj)))
    for u, v in edges:
        rule[at[u], at[v]], rule[at[v], at[u]] = 1 / len(adj[v]), 1 / len(adj[u])
    exact = np.linalg.solve(np.eye(len(adj)) - 0.85 * rule, np.full(len(adj), 0.15 / len(adj)))
    found = {r.node: r.score for r in member_influence(arcs_df(spark, pairs)).collect()}
    assert found.keys() == adj.keys()
    assert all(abs(found[n] / exact[at[n]] - 1) < 0.01 for n in adj)


def test_no_edges_no_scores(spark):
    assert member_influence(arcs_df(spark, [])).count() == 0
    assert twins.friend_list_twins(arcs_df(spark, [])).count() == 0


def steps_from(adj, start):
    """How many nodes are at each distance from ``start``."""
    seen, layer, counts = {start}, {start}, []
    while layer := {n for m in layer for n in adj[m]} - seen:
        seen |= layer
        counts.append(len(layer))
    return counts


def exact_distances(edges):
    adj = adjacency(edges)
    per_node = [steps_from(adj, n) for n in adj]
    longest = max(map(len, per_node))
    return np.cumsum([sum(c[d] for c in per_node if d < len(c)) / 2 for d in range(longest)])


@pytest.mark.parametrize("seed", [1, 2])
def test_bridges_split_their_component(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(1, 40), rng.randint(1, 40)) for _ in range(38)] + [(i, i + 1) for i in range(100, 130)] + [(130, 126)]
    edges, wanted = simple(pairs), set()
    for u, v in edges:
        adj = adjacency(edges - {(u, v)})
        sides = [1 + sum(steps_from(adj | {n: adj.get(n, set())}, n)) for n in (u, v)]
        if sum(steps_from(adjacency(edges), u)) + 1 == sum(sides):
            wanted.add((u, v, min(sides)))
    assert {tuple(r) for r in bridge_friendships(arcs_df(spark, pairs)).collect()} == wanted and wanted


def test_no_edges_no_bridges(spark):
    assert bridge_friendships(arcs_df(spark, [])).count() == 0
