"""Every job as a function of ``(spark, folder)``: it reads the named Parquet tables in
``folder`` (``friendships``, ``members``, ``areas``, ``edge_lines``, ``friend_events``,
``lineitem``) and returns the job's result DataFrame. Jobs whose work includes writing
tables write them under a fresh folder in the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators import (
    approx,
    bridges,
    cliques,
    closure,
    communities,
    components,
    copurchase,
    cores,
    densest,
    distances,
    embeddings,
    feed,
    graph,
    history,
    influence,
    maximal,
    members,
    metrics,
    new_circles,
    patterns,
    quality,
    raw,
    replay,
    retention,
    suggest,
    truss,
    twins,
)
from trigon.operators import triangles as tri
from trigon.plans import erasure, export, ingest, jobs
from trigon.session import scratch_path
from trigon.streaming import daily, feed_stream, sampled_triangles, triangle_days
from trigon.sources.edge_text import bad_edge_lines, good_arcs
from trigon.sources.tables import read_table


def _arcs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friendships").select("src", "dst")


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "members")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_events")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_lines")


def _lineitem(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")


# Graph preparation
def normalize_edges(spark, folder): return graph.normalize_edges(_arcs(spark, folder))
def node_degrees(spark, folder): return graph.node_degrees(_arcs(spark, folder))
def degree_distribution(spark, folder): return graph.degree_distribution(_arcs(spark, folder))
def annotate_edges(spark, folder): return graph.annotate_edges(_arcs(spark, folder))
def tag_edge_direction(spark, folder): return graph.tag_edge_direction(_arcs(spark, folder))
def orient_edges(spark, folder): return graph.orient_edges(_arcs(spark, folder))
def forward_adjacency(spark, folder): return graph.forward_adjacency(_arcs(spark, folder), min_size=2)


# Triangles
def triangle_count(spark, folder): return tri.triangle_count(_arcs(spark, folder))
def triangles(spark, folder): return tri.triangles(_arcs(spark, folder))
def triangle_list_canonical(spark, folder): return tri.triangle_list_canonical(_arcs(spark, folder))
def apex_subgraphs(spark, folder): return tri.apex_subgraphs(_arcs(spark, folder))
def apex_triangle_counts(spark, folder): return tri.apex_triangle_counts(_arcs(spark, folder))
def node_triangle_counts(spark, folder): return tri.node_triangle_counts(_arcs(spark, folder))
def edge_triangle_support(spark, folder): return tri.edge_triangle_support(_arcs(spark, folder))
def wedges(spark, folder): return tri.wedges(_arcs(spark, folder))
def wedge_pairs(spark, folder): return tri.wedge_pairs(_arcs(spark, folder))
def closed_pairs(spark, folder): return tri.closed_pairs(_arcs(spark, folder))
def open_wedge_pairs(spark, folder): return tri.open_wedge_pairs(_arcs(spark, folder))
def wedge_count(spark, folder): return tri.wedge_count(_arcs(spark, folder))
def triangle_count_raw(spark, folder): return raw.triangle_count_raw(_arcs(spark, folder))
def apex_triangle_counts_raw(spark, folder): return raw.apex_triangle_counts_raw(_arcs(spark, folder))
def snapshot_triangle_count(spark, folder): return jobs.snapshot_triangle_count(_arcs(spark, folder))


# Metrics
def local_clustering(spark, folder): return metrics.local_clustering(_arcs(spark, folder))
def average_clustering(spark, folder): return metrics.average_clustering(_arcs(spark, folder))
def global_transitivity(spark, folder): return metrics.global_transitivity(_arcs(spark, folder))
def edge_overlap(spark, folder): return metrics.edge_overlap(_arcs(spark, folder))
def top_apexes(spark, folder): return metrics.top_apexes(_arcs(spark, folder), k=10)
def hub_triangle_share(spark, folder): return metrics.hub_triangle_share(_arcs(spark, folder), k=3)
def triangle_outliers(spark, folder): return metrics.triangle_outliers(_arcs(spark, folder))


def member_influence(spark, folder): return influence.member_influence(_arcs(spark, folder))
def member_embeddings(spark, folder): return embeddings.member_embeddings(_arcs(spark, folder))
def distance_distribution(spark, folder): return distances.distance_distribution(_arcs(spark, folder))
def bridge_friendships(spark, folder): return bridges.bridge_friendships(_arcs(spark, folder))
def friend_list_twins(spark, folder): return twins.friend_list_twins(_arcs(spark, folder))


def friend_of_friend_candidates(spark, folder):
    return suggest.friend_of_friend_candidates(_arcs(spark, folder), k=10, max_degree=1000)


# Cliques, trusses and communities
def four_clique_count(spark, folder): return cliques.four_clique_count(_arcs(spark, folder))
def k_clique_counts(spark, folder): return cliques.k_clique_counts(_arcs(spark, folder), sizes=(3, 4, 5))
def apex_four_clique_counts(spark, folder): return cliques.apex_four_clique_counts(_arcs(spark, folder))
def maximal_cliques(spark, folder): return maximal.maximal_cliques(_arcs(spark, folder))
def k_truss(spark, folder): return truss.k_truss(_arcs(spark, folder), k=4)
def truss_numbers(spark, folder): return truss.truss_numbers(_arcs(spark, folder))
def k_core_numbers(spark, folder): return cores.k_core_numbers(_arcs(spark, folder))
def triangle_communities(spark, folder): return communities.triangle_communities(_arcs(spark, folder))
def densest_circle(spark, folder): return densest.densest_circle(_arcs(spark, folder))
def four_node_patterns(spark, folder): return patterns.four_node_patterns(_arcs(spark, folder))


# Estimates
def approx_node_count(spark, folder): return approx.approx_node_count(_arcs(spark, folder))
def approx_degree_quantiles(spark, folder): return approx.approx_degree_quantiles(_arcs(spark, folder))
def approx_triangle_count(spark, folder): return approx.approx_triangle_count(_arcs(spark, folder), p=0.4)
def approx_transitivity(spark, folder): return approx.approx_transitivity(_arcs(spark, folder))
def approx_four_clique_count(spark, folder): return approx.approx_four_clique_count(_arcs(spark, folder))
def approx_local_triangle_counts(spark, folder):
    return approx.approx_local_triangle_counts(_arcs(spark, folder), p=0.1)


# Members
def member_dedupe(spark, folder):
    return members.member_dedupe(_members(spark, folder), path=scratch_path(spark, "member_dedupe"))


def handle_conflicts(spark, folder): return members.handle_conflicts(_members(spark, folder))


def export_member_nodes(spark, folder):
    return members.export_member_nodes(_members(spark, folder), _arcs(spark, folder),
                                       path=scratch_path(spark, "member_nodes"))


def area_triangle_counts(spark, folder):
    return members.area_triangle_counts(_arcs(spark, folder), _members(spark, folder),
                                        read_table(spark, folder, "areas"))


def active_member_triangle_count(spark, folder):
    return members.active_member_triangle_count(_arcs(spark, folder), _members(spark, folder))


def deleted_account_erasure(spark, folder):
    names = ("members", "friendships", "friend_events", "edge_lines")
    return erasure.erase_deleted_accounts({name: read_table(spark, folder, name) for name in names}, scratch_path(spark, "erasure"))


# Edge-list quality
def edge_quality_report(spark, folder): return quality.edge_quality_report(_arcs(spark, folder), _members(spark, folder))
def one_way_arcs(spark, folder): return quality.one_way_arcs(_arcs(spark, folder))
def dangling_arcs(spark, folder): return quality.dangling_arcs(_arcs(spark, folder), _members(spark, folder))


# Edge-list text
def read_edge_list(spark, folder): return good_arcs(_lines(spark, folder), "line", on_error="drop")
def edge_line_quarantine(spark, folder):
    return bad_edge_lines(_lines(spark, folder)).select("line_id", "file_name", "line")


def edge_file_triangle_count(spark, folder): return jobs.edge_file_triangle_count(_lines(spark, folder), report=True)


def edge_file_components(spark, folder):
    return components.component_sizes(graph.simple_edges(read_edge_list(spark, folder)))


def edge_file_ingest(spark, folder):
    out = scratch_path(spark, "edge_file_ingest")
    return ingest.edge_file_ingest(_lines(spark, folder), os.path.join(out, "arcs"), os.path.join(out, "quarantine"))


def incremental_edge_file_ingest(spark, folder):
    return ingest.incremental_edge_file_ingest(_lines(spark, folder), scratch_path(spark, "edge_files"))


# Co-purchase graph
def copurchase_arcs(spark, folder): return copurchase.copurchase_arcs(_lineitem(spark, folder))
def copurchase_triangle_count(spark, folder): return copurchase.copurchase_triangle_count(_lineitem(spark, folder))
def copurchase_apex_triangle_counts(spark, folder):
    return copurchase.copurchase_apex_triangle_counts(_lineitem(spark, folder))


# Exports
def export_nodes(spark, folder): return export.export_nodes(_arcs(spark, folder), path=scratch_path(spark, "nodes"))
def export_relationships(spark, folder):
    return export.export_relationships(_arcs(spark, folder), path=scratch_path(spark, "relationships"))
def property_graph_export(spark, folder):
    return export.property_graph_export(_arcs(spark, folder), scratch_path(spark, "property_graph"))
def property_graph_delta_export(spark, folder):
    return export.property_graph_delta_export(_arcs(spark, folder), _events(spark, folder),
                                              scratch_path(spark, "property_graph_delta"))
def sample_apex_subgraphs(spark, folder): return export.sample_apex_subgraphs(_arcs(spark, folder), n=1)
def export_triangle_subgraphs(spark, folder):
    return export.export_triangle_subgraphs(_arcs(spark, folder), n=5, path=scratch_path(spark, "triangle_subgraphs"))
def sampled_triangle_export(spark, folder):
    return export.sampled_triangle_export(_arcs(spark, folder), scratch_path(spark, "sampled_triangles"), n=1)


# Change feed (batch)
def friend_event_dedupe(spark, folder): return feed.friend_event_dedupe(_events(spark, folder))
def friend_event_quarantine(spark, folder):
    return feed.friend_event_quarantine(_events(spark, folder), path=scratch_path(spark, "event_quarantine"))
def friendship_merge(spark, folder):
    out = scratch_path(spark, "friendship_merge")
    return feed.friendship_merge(_arcs(spark, folder), _events(spark, folder), path=os.path.join(out, "current"),
                                 quarantine_path=os.path.join(out, "quarantine"))
def current_degrees(spark, folder): return feed.current_degrees(_arcs(spark, folder), _events(spark, folder))
def friendship_diff(spark, folder): return feed.friendship_diff(_arcs(spark, folder), _events(spark, folder))
def friendship_change_by_common_friends(spark, folder):
    return retention.friendship_change_by_common_friends(_arcs(spark, folder), _events(spark, folder))
def friendship_history(spark, folder):
    return history.friendship_history(_arcs(spark, folder), _events(spark, folder), path=scratch_path(spark, "friendship_history"))
def triangle_count_delta(spark, folder): return feed.triangle_count_delta(_arcs(spark, folder), _events(spark, folder))
def member_friend_activity(spark, folder): return feed.member_friend_activity(_events(spark, folder))
def late_event_report(spark, folder): return feed.late_event_report(_events(spark, folder))
def daily_friendship_changes(spark, folder):
    events = feed_stream.event_stream(spark, f"{folder}/friend_events.parquet")
    return daily.run_daily_changes(spark, events, scratch_path(spark, "daily_changes"))
def triangles_closed_per_day(spark, folder):
    return replay.triangles_closed_per_day(_arcs(spark, folder), _events(spark, folder))


def triangles_within_a_week(spark, folder):
    return new_circles.triangles_within(_arcs(spark, folder), _events(spark, folder), days=7)


# Change feed (stream): the feed table is read as a stream of its files.
def _feed_stream(spark, folder, triangles):
    events = feed_stream.event_stream(spark, f"{folder}/friend_events.parquet")
    return feed_stream.run_feed_stream(spark, _arcs(spark, folder), events, scratch_path(spark, "feed_stream"),
                                       triangles=triangles)


def streaming_friendship_upsert(spark, folder):
    return feed_stream.current_friendships(spark, _feed_stream(spark, folder, triangles=False))


def streaming_triangle_count(spark, folder):
    return feed_stream.triangle_total(spark, _feed_stream(spark, folder, triangles=True))


def current_triangle_counts(spark, folder):
    return feed_stream.node_triangle_counts(spark, _feed_stream(spark, folder, triangles=True))


def approx_streaming_triangle_count(spark, folder):
    plan = sampled_triangles.run_sampled_triangles(
        spark, _arcs(spark, folder), f"{folder}/friend_events.parquet", scratch_path(spark, "triangle_sample"))
    return sampled_triangles.triangle_estimate(spark, plan)


def streaming_triangles_closed_per_day(spark, folder):
    events = feed_stream.event_stream(spark, f"{folder}/friend_events.parquet")
    root = scratch_path(spark, "triangle_days")
    return triangle_days.triangles_per_day(spark, triangle_days.run_triangle_days(spark, _arcs(spark, folder), events, root))


def friendship_closure_model(spark, folder):
    """Judges all friend-of-friend pairs and the pairs that the feed names."""
    arcs, events = _arcs(spark, folder), _events(spark, folder)
    return closure.friendship_closure_model(arcs, events, feed.friend_event_dedupe(events).select("u", "v"))
