"""The change feed as a stream: results equal the batch jobs across stops, restarts and a
replayed micro-batch."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import arcs_df
from trigon.operators import feed, triangles
from trigon.streaming import feed_stream

SCHEMA = "event_id bigint, user_id bigint, friend_id bigint, action string, event_time timestamp, received_at timestamp"


def made_up_feed(seed=5, n=160):
    """Made-up snapshot and events over 12 accounts: repeats, late and invalid rows included."""
    rng = random.Random(seed)
    ids = list(range(1, 13))
    snap = [(a, b) for a in ids for b in ids if a < b and rng.random() < 0.35]
    t0 = dt.datetime(2026, 1, 1)
    events = []
    for i in range(n):
        a, b = rng.sample(ids, 2)
        when = t0 + dt.timedelta(minutes=rng.randrange(0, 5000))
        late = dt.timedelta(hours=rng.choice([0, 0, 0, 30]))
        action = rng.choice(["add", "remove", " Add ", "REMOVE", "block"])
        events.append((i, a, b if rng.random() > 0.03 else a, action, when, when + late))
    events += events[:10]
    events.sort(key=lambda e: e[5])
    return snap, events


@pytest.fixture(scope="module")
def feed_files():
    snap, events = made_up_feed()
    chunks = [events[i::3] for i in range(3)]
    return snap, events, chunks


def write_chunk(spark, rows, folder, name):
    """One Parquet file per arrival, as the feed lands in storage."""
    cols = list(zip(*rows))
    names = ["event_id", "user_id", "friend_id", "action", "event_time", "received_at"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.timestamp("us"), pa.timestamp("us")]
    table = pa.table([pa.array(c, t) for c, t in zip(cols, types)], names=names)
    pq.write_table(table, str(folder / f"{name}.parquet"))


@pytest.mark.parametrize("fold_every", [1, 50])
def test_stream_survives_restart_and_replay(spark, feed_files, tmp_path, monkeypatch, fold_every):
    monkeypatch.setattr(feed_stream, "FOLD_EVERY", fold_every)
    snap, events, chunks = feed_files
    src = tmp_path / "feed"
    src.mkdir()
    arcs = arcs_df(spark, snap)
    root = str(tmp_path / "state")
    write_chunk(spark, chunks[0], src, "part0")
    write_chunk(spark, chunks[1], src, "part1")
    stream = feed_stream.event_stream(spark, str(src))
    feed_stream.run_feed_stream(spark, arcs, stream, root, triangles=True)
    write_chunk(spark, chunks[2], src, "part2")
    stream = feed_stream.event_stream(spark, str(src))
    t = feed_stream.run_feed_stream(spark, arcs, stream, root, triangles=True)

    all_events = spark.createDataFrame(events, SCHEMA)
    want_edges = {tuple(r) for r in feed.current_edges(arcs, all_events).collect()}
    assert {tuple(r) for r in feed_stream.current_friendships(spark, t).collect()} == want_edges
    want_total = triangles.count_triangles(feed.current_edges(arcs, all_events)).first()[0]
    assert feed_stream.triangle_total(spark, t).first()[0] == want_total
    want_nodes = {tuple(r) for r in feed.current_triangle_counts_batch(arcs, all_events).collect()}
    assert {tuple(r) for r in feed_stream.node_triangle_counts(spark, t).collect()} == want_nodes
    bad = {r.event_id for r in feed_stream.quarantined_events(spark, t).collect()}
    assert bad == {r.event_id for r in feed.friend_event_quarantine(all_events).collect()}

    # A batch run again after a failure (same id, same rows) changes nothing.
    last = spark.read.parquet(t.part("decisions")).agg({"batch": "max"}).first()[0]
    feed_stream.process_batch(spark, t, spark.createDataFrame(chunks[2], SCHEMA), last, triangles=True)
    assert feed_stream.triangle_total(spark, t).first()[0] == want_total
    assert {tuple(r) for r in feed_stream.current_friendships(spark, t).collect()} == want_edges


def test_one_file_and_a_folder_of_parts_give_the_same_tables(spark, feed_files, tmp_path):
    snap, events, chunks = feed_files
    arcs, parts = arcs_df(spark, snap), tmp_path / "events.parquet"
    parts.mkdir()
    for i, chunk in enumerate(chunks):
        write_chunk(spark, chunk, parts, f"part{i}")
    whole = tmp_path / "whole"
    whole.mkdir()
    write_chunk(spark, events, whole, "events")
    got = []
    for path in (parts, whole / "events.parquet"):
        t = feed_stream.run_feed_stream(spark, arcs, feed_stream.event_stream(spark, str(path)),
                                        str(tmp_path / f"state{len(got)}"), triangles=False)
        got.append({tuple(r) for r in feed_stream.current_friendships(spark, t).collect()})
    assert got[0] == got[1]


@pytest.mark.parametrize("batch_bytes, batches", [(feed_stream.BATCH_BYTES, 1), (1, 3)])
def test_number_of_batches_follows_the_size_of_the_feed(spark, feed_files, tmp_path, batch_bytes, batches):
    snap, events, chunks = feed_files
    arcs, source = arcs_df(spark, snap), tmp_path / "feed"
    source.mkdir()
    for i, chunk in enumerate(chunks):
        write_chunk(spark, chunk, source, f"part{i}")
    stream = feed_stream.event_stream(spark, str(source), batch_bytes)
    t = feed_stream.run_feed_stream(spark, arcs, stream, str(tmp_path / "state"), triangles=True)
    assert sorted(feed_stream._written(spark, t, "node_delta")) == list(range(-1, batches))
    want = {tuple(r) for r in feed.current_triangle_counts_batch(arcs, spark.createDataFrame(events, SCHEMA)).collect()}
    assert {tuple(r) for r in feed_stream.node_triangle_counts(spark, t).collect()} == want


def test_triangles_counted_anew_or_by_changed_pairs_are_the_same(spark, feed_files, tmp_path, monkeypatch):
    recounts, recount = [], feed_stream._recount
    monkeypatch.setattr(feed_stream, "_recount", lambda *args: (recounts.append(args[-1]), recount(*args)))
    for name, share in (("anew", 0), ("by pair", float("inf"))):
        monkeypatch.setattr(feed_stream, "RECOUNT_SHARE", share)
        (tmp_path / name).mkdir()
        test_stream_survives_restart_and_replay(spark, feed_files, tmp_path / name, monkeypatch, 50)
        assert recounts == [0, 1, 1]
