"""Graphs with known totals, dirty input, and the as-given (raw) figures."""

from __future__ import annotations

import itertools

import pytest

from conftest import arcs_df
from trigon.operators import graph, raw, triangles


def total(df):
    return triangles.triangle_count(df).first()["triangles"]


def raw_total(df):
    return raw.triangle_count_raw(df).first()["triangles"]


def test_empty_graph_counts_zero(spark):
    empty = spark.createDataFrame([], "src bigint, dst bigint")
    assert total(empty) == 0
    assert raw_total(empty) == 0


def test_square_has_no_triangle(spark):
    assert total(arcs_df(spark, [(1, 2), (2, 3), (3, 4), (4, 1)])) == 0


def test_single_triangle_and_complete_graph(spark):
    assert total(arcs_df(spark, [(1, 2), (1, 3), (2, 3)])) == 1
    k6 = list(itertools.combinations(range(1, 7), 2))
    assert total(arcs_df(spark, k6)) == 20


def test_wheel_needs_the_degree_order(spark):
    n = 1000
    rim = [(i, i % n + 1) for i in range(1, n + 1)]
    spokes = [(0, i) for i in range(1, n + 1)]
    arcs = arcs_df(spark, rim + spokes)
    assert total(arcs) == n
    wc = triangles.wedge_count(arcs).first()
    assert (wc["wedges"], wc["closed"]) == (n + 1, n)


@pytest.mark.parametrize("rows, default, as_given", [
    ([(1, 2), (1, 3), (2, 3)], 1, 0),
    ([(1, 2), (2, 3), (3, 1)], 1, 0),
    ([(1, 2), (1, 3), (2, 3), (2, 1), (3, 1), (3, 2)] * 2, 1, 8),
    ([(1, 2), (1, 3), (2, 3), (2, 1), (3, 1), (3, 2), (1, 1)], 1, 1),
])
def test_one_way_repeated_and_looped_rows(spark, rows, default, as_given):
    arcs = arcs_df(spark, rows, both=False)
    assert total(arcs) == default
    assert raw_total(arcs) == as_given


def test_null_ends_and_loops_are_not_edges(spark):
    arcs = spark.createDataFrame([(1, 2), (2, None), (3, 3), (2, 1), (1, 2)], "src bigint, dst bigint")
    assert sorted(tuple(r) for r in graph.normalize_edges(arcs).collect()) == [(1, 2), (2, 1)]
    assert sorted(tuple(r) for r in graph.node_degrees(arcs).collect()) == [(1, 1), (2, 1)]


def test_ids_beyond_32_bits(spark):
    big = 1 << 40
    arcs = arcs_df(spark, [(big, big + 1), (big, big + 2), (big + 1, big + 2)])
    assert total(arcs) == 1
