"""Written tables: expected rows by hand, both formats, and refusal to write over a path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from conftest import arcs_df
from trigon.operators import feed, members, truss
from trigon.plans import export, jobs

PAIRS = [(1, 2), (2, 3), (1, 3), (3, 4)]


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_property_graph_export_writes_both_tables_once(spark, tmp_path, format):
    arcs, path = arcs_df(spark, PAIRS), str(tmp_path / "graph")
    got = export.property_graph_export(arcs, path, format)
    assert {tuple(r) for r in got.collect()} == {(a, b, "FriendsWith") for p in PAIRS for a, b in (p, p[::-1])}
    nodes = spark.read.format(format).option("header", True).load(f"{path}/nodes")
    assert {(int(r.node), int(r.degree)) for r in nodes.collect()} == {(1, 2), (2, 2), (3, 3), (4, 1)}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export.property_graph_export(arcs, path, format)


def test_member_dedupe_gives_one_clean_row_per_account(spark, tmp_path):
    joined = dt.datetime(2026, 1, 1)
    rows = [(1, " Ann_B ", "  Ann   B ", 3, joined, "active")] * 2 + [(2, "\u00c9MILE", None, None, joined, "closed")]
    table = spark.createDataFrame(rows, "user_id bigint, handle string, display_name string, area_id int, "
                                        "joined_at timestamp, status string")  # made-up accounts
    got = members.member_dedupe(table, path=str(tmp_path / "members"))
    assert sorted(map(tuple, got.collect())) == [
        (1, "ann_b", "Ann B", 3, joined, "active"), (2, "\u00e9mile", None, None, joined, "closed")]


def test_snapshot_triangle_count_on_a_small_graph(spark):
    assert jobs.snapshot_triangle_count(arcs_df(spark, PAIRS)).first()[0] == 1


def test_truss_support_counts_only_triangles_inside(spark):
    four = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]
    arcs = arcs_df(spark, four + [(1, 5), (2, 5), (5, 6)])  # edge 1-2 is in a third triangle, outside the 4-truss
    assert {tuple(r) for r in truss.k_truss(arcs, k=4).collect()} == {(u, v, 2) for u, v in four}
    every = {(r.u, r.v): r.support for r in truss.k_truss(arcs, k=2).collect()}
    assert len(every) == 9 and every[1, 2] == 3 and every[5, 6] == 0


def test_graph_delta_brings_a_store_up_to_date_and_can_be_repeated(spark, tmp_path, data_dir):
    table = f"{data_dir}/odd/{{}}.parquet".format
    arcs, events = spark.read.parquet(table("friendships")), spark.read.parquet(table("friend_events"))
    nodes = export.property_graph_delta_export(arcs, events, str(tmp_path / "delta"))
    changes = {"nodes": (nodes, "node"), "relationships": (spark.read.parquet(f"{tmp_path}/delta/relationships"), ["src", "dst"])}
    export.property_graph_export(arcs, str(tmp_path / "before"))
    export.property_graph_export(feed.current_edges(arcs, events).toDF("src", "dst"), str(tmp_path / "after"))
    for name, (delta, key) in changes.items():
        before, after = (spark.read.parquet(f"{tmp_path}/{at}/{name}") for at in ("before", "after"))
        once = export.apply_delta(before, delta, key)
        want = sorted(map(tuple, after.collect()))
        assert sorted(map(tuple, once.collect())) == want != sorted(map(tuple, before.collect()))
        assert sorted(map(tuple, export.apply_delta(once, delta, key).collect())) == want
