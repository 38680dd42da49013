"""The seven-node golden graph: every stage's rows, in a rank order unlike the id order."""

from __future__ import annotations

import pytest

from conftest import arcs_df
from trigon.operators import graph, triangles
from trigon.plans import export

GOLDEN = [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 3), (2, 4), (2, 5), (3, 4), (3, 7), (5, 7)]


@pytest.fixture(scope="module")
def arcs(spark):
    return arcs_df(spark, GOLDEN)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_degrees(arcs):
    assert rows(graph.node_degrees(arcs)) == [(1, 5), (2, 4), (3, 4), (4, 3), (5, 3), (6, 1), (7, 2)]


def test_orientation(arcs):
    got = sorted((r.src, r.dst) for r in graph.orient_edges(arcs).collect())
    assert got == sorted([(2, 1), (2, 3), (3, 1), (4, 1), (4, 2), (4, 3), (5, 1), (5, 2), (6, 1), (7, 3), (7, 5)])
    assert graph.annotate_edges(arcs).count() == 22
    tagged = graph.tag_edge_direction(arcs)
    assert tagged.count() == 22 and tagged.where("is_forward").count() == 11


def test_forward_adjacency_in_rank_order(arcs):
    got = {r.node: list(r.neighbors) for r in graph.forward_adjacency(arcs).collect()}
    assert got == {2: [3, 1], 4: [2, 3, 1], 5: [2, 1], 7: [5, 3]}


def test_wedges_pairs_and_triangles(arcs):
    wedges = [(2, 3, 1), (4, 2, 1), (4, 2, 3), (4, 3, 1), (5, 2, 1), (7, 5, 3)]
    assert rows(triangles.wedges(arcs)) == sorted(wedges)
    pairs = {(r.x, r.y): list(r.apexes) for r in triangles.wedge_pairs(arcs).collect()}
    assert pairs == {(2, 1): [4, 5], (2, 3): [4], (3, 1): [2, 4], (5, 3): [7]}
    closed = {(r.x, r.y) for r in triangles.closed_pairs(arcs).collect()}
    assert closed == {(2, 1), (2, 3), (3, 1)}
    assert rows(triangles.triangles(arcs)) == sorted(w for w in wedges if w != (7, 5, 3))


def test_apex_figures(arcs):
    sub = {r.apex: [tuple(e) for e in r.edges] for r in triangles.apex_subgraphs(arcs).collect()}
    assert sub == {2: [(3, 1)], 4: [(2, 1), (2, 3), (3, 1)], 5: [(2, 1)]}
    assert rows(triangles.apex_triangle_counts(arcs)) == [(2, 4, 1), (4, 3, 3), (5, 3, 1)]
    assert triangles.triangle_count(arcs).first()["triangles"] == 5


def test_sampled_exports(arcs):
    sample = {r.apex for r in export.sample_apex_subgraphs(arcs, n=2).collect()}
    assert sample == {2, 4}
    got = {(r.apex, r.src, r.dst, r.kind) for r in export.export_triangle_subgraphs(arcs, n=2).collect()}
    assert got == {
        (2, 3, 1, "rim"), (2, 2, 1, "spoke"), (2, 2, 3, "spoke"),
        (4, 2, 1, "rim"), (4, 2, 3, "rim"), (4, 3, 1, "rim"),
        (4, 4, 1, "spoke"), (4, 4, 2, "spoke"), (4, 4, 3, "spoke"),
    }


def test_export_round_trip(spark, arcs, tmp_path):
    written = export.export_relationships(arcs, path=str(tmp_path / "rel"))
    back = spark.read.parquet(str(tmp_path / "rel"))
    assert rows(written) == rows(back)
    assert rows(back.select("src", "dst")) == rows(arcs)
    assert {r.rel_type for r in back.collect()} == {"FriendsWith"}
