"""Tables that a plan uses in several places are computed once, and iterations pass over what is settled."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from conftest import arcs_df, simple
from trigon.operators import communities, feed, members, replay, truss


@pytest.mark.parametrize("name", ["delta", "active", "days"])
def test_the_input_is_read_before_triangles_are_counted(spark, tmp_path, name):
    at = dt.datetime(2026, 1, 1)  # all rows are made up for the test
    tables = {
        "arcs": arcs_df(spark, itertools.combinations(range(5), 2)),
        "events": spark.createDataFrame([(1, 0, 1, "remove", at, at), (2, 0, 9, "add", at, at)],
                                        "event_id long, user_id long, friend_id long, action string, event_time timestamp, received_at timestamp"),
        "members": spark.createDataFrame([(n, "active") for n in range(4)], "user_id long, status string"),
    }
    for table, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{table}")
    arcs, events, people = (spark.read.parquet(f"{tmp_path}/{table}") for table in tables)
    found, expected = {
        "delta": lambda: (feed.triangle_count_delta(arcs, events), (10, 7, 0, 3)),
        "active": lambda: (members.active_member_triangle_count(arcs, people), (4, 4)),
        "days": lambda: (replay.triangles_closed_per_day(arcs, events), (at.date(), 0, 3, 7)),
    }[name]()
    assert [tuple(row) for row in found.collect()] == [expected]
    assert not [file for file in found.inputFiles() if str(tmp_path) in file]


def test_communities_are_sought_among_numbers(spark, monkeypatch):
    kinds, components = [], communities.connected_components
    monkeypatch.setattr(communities, "connected_components", lambda links, a, b: kinds.extend(links.dtypes) or components(links, a, b))
    pairs = [(1, 2), (2, 3), (1, 3), (3, 4), (2, 4), (4, 5), (5, 6), (4, 6)]
    rows = {tuple(r) for r in communities.triangle_communities(arcs_df(spark, pairs)).collect()}
    assert rows == {(1, 2, n, 4) for n in (1, 2, 3, 4)} | {(4, 5, n, 3) for n in (4, 5, 6)}
    assert {kind for _, kind in kinds} == {"bigint"}


@pytest.mark.parametrize("few", [0, 1000])
def test_truss_with_few_and_many_leaving_at_once(spark, monkeypatch, few):
    monkeypatch.setattr(truss, "FEW", few)
    clique = list(itertools.combinations(range(5), 2))
    strip = [(n, n + step) for n in range(4, 10) for step in (1, 2)]  # triangles side by side, lost from the ends
    rows = {(r["u"], r["v"]): r["support"] for r in truss.k_truss(arcs_df(spark, clique + strip)).collect()}
    assert rows == {edge: 3 for edge in simple(clique)}
