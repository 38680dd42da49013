"""Four-node shapes, densest sets, history and erasure against plain computations on small input."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from conftest import adjacency, arcs_df, simple
from trigon.operators.history import friendship_history, friendships_at
from trigon.operators.patterns import four_node_patterns
from trigon.plans.erasure import erase_deleted_accounts

SHAPES = {(1, 1, 1, 3): "star", (1, 1, 2, 2): "path", (2, 2, 2, 2): "cycle", (1, 2, 2, 3): "paw",
          (2, 2, 3, 3): "diamond", (3, 3, 3, 3): "clique"}


def brute_shapes(edges):
    adj = adjacency(edges)
    sets = (tuple(sorted(len(adj[n] & set(four)) for n in four)) for four in itertools.combinations(adj, 4))
    return {shape: 0 for shape in SHAPES.values()} | collections.Counter(SHAPES[s] for s in sets if s in SHAPES)


@pytest.mark.parametrize("nodes, share", [(0, 0.0), (12, 0.2), (14, 0.45), (9, 1.0)])
def test_shapes_of_four_nodes(spark, nodes, share):
    rng = random.Random(nodes)
    pairs = [p for p in itertools.combinations(range(1, nodes + 1), 2) if rng.random() < share] + [(1, 1)] * (nodes > 0)
    pairs += [(1, n) for n in range(20, 30)] * (nodes > 9)  # an account with many friends of its own
    found = {r["shape"]: int(r["sets"]) for r in four_node_patterns(arcs_df(spark, pairs)).collect()}
    assert found == brute_shapes(simple(pairs))


def greatest_density(edges):
    nodes = sorted({n for e in edges for n in e})
    bits = [(1 << nodes.index(u)) | (1 << nodes.index(v)) for u, v in edges]
    return max(sum(b & s == b for b in bits) / s.bit_count() for s in range(1, 1 << len(nodes)))


def test_history_gives_the_friendships_of_any_moment(spark):
    rng, start = random.Random(3), dt.datetime(2026, 1, 1)
    edges = {(1, 2), (2, 3)}
    events = [(i, *rng.sample(range(1, 5), 2), rng.choice(["add", " Remove"]), start + dt.timedelta(hours=rng.randint(1, 12)))
              for i in range(40)]
    feed = spark.createDataFrame([(*e, e[-1]) for e in events + events[:9]],
                                 "event_id long, user_id long, friend_id long, action string, event_time timestamp, received_at timestamp")
    history = friendship_history(arcs_df(spark, edges), feed).cache()
    for hour in range(14):
        now, friends = start + dt.timedelta(hours=hour), set(edges)
        for _, a, b, action, at in sorted(events, key=lambda e: (e[4], e[0])):
            if at <= now:
                (friends.add if action == "add" else friends.discard)((min(a, b), max(a, b)))
        assert {tuple(r) for r in friendships_at(history, now).collect()} == friends
    history.unpersist()


def test_erasure_leaves_other_rows_alone(spark, tmp_path):
    # All rows are made up for the test.
    tables = {
        "members": spark.createDataFrame([(7, "deleted"), (7, "deleted"), (8, "Deleted"), (9, None)], "user_id long, status string"),
        "friendships": spark.createDataFrame([(7, 8), (8, 9), (8, 9), (9, None), (9, 7)], "src long, dst long"),
        "friend_events": spark.createDataFrame([(1, 7, None), (2, 8, 7), (3, 9, None)], "event_id long, user_id long, friend_id long"),
        "edge_lines": spark.createDataFrame(
            [(i, "f", line) for i, line in enumerate(["7\t8", "x007y", "77\t8", "# 1,7", None, "", "9" * 30 + " 8", "٧"])],
            "line_id long, file_name string, line string"),
    }
    report = {r.table_name: (r.rows_before, r.rows_erased) for r in erase_deleted_accounts(tables, f"{tmp_path}/a").collect()}
    assert report == {"members": (4, 2), "friendships": (5, 2), "friend_events": (3, 2), "edge_lines": (8, 3)}
    after = {name: spark.read.parquet(f"{tmp_path}/a/{name}") for name in tables}
    assert sorted(map(tuple, after["friendships"].collect()), key=str) == [(8, 9), (8, 9), (9, None)]
    assert all(after[name].columns == tables[name].columns for name in tables)
    assert {r.rows_erased for r in erase_deleted_accounts(after, f"{tmp_path}/b").collect()} == {0}
