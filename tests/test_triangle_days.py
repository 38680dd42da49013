"""Daily triangle figures from the stream equal a replay of all events, at every stop on the way."""

from __future__ import annotations

import random

from conftest import arcs_df
from test_streaming import SCHEMA, made_up_feed, write_chunk
from trigon.operators import replay
from trigon.streaming import feed_stream, triangle_days


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_late_events_correct_earlier_days(spark, tmp_path):
    snap, events = made_up_feed(seed=8, n=240)
    events = events[::-1]  # nearly every event is late
    arcs, source = arcs_df(spark, snap), tmp_path / "feed"
    source.mkdir()
    cuts = [0, 60, 200, len(events)]
    for i in range(3):
        write_chunk(spark, events[cuts[i]:cuts[i + 1]], source, f"part{i}")
        stream = feed_stream.event_stream(spark, str(source))
        t = triangle_days.run_triangle_days(spark, arcs, stream, str(tmp_path / "state"))
        so_far = spark.createDataFrame(events[:cuts[i + 1]], SCHEMA)
        assert rows(triangle_days.triangles_per_day(spark, t)) == rows(replay.triangles_closed_per_day(arcs, so_far))
    # A batch run again after a failure, and events delivered again, change nothing.
    wanted = rows(triangle_days.triangles_per_day(spark, t))
    triangle_days.process_batch(spark, t, spark.createDataFrame(events[200:], SCHEMA), 2)
    assert rows(triangle_days.triangles_per_day(spark, t)) == wanted
    write_chunk(spark, random.Random(1).sample(events, 80), source, "again")
    triangle_days.run_triangle_days(spark, arcs, feed_stream.event_stream(spark, str(source)), str(tmp_path / "state"))
    assert rows(triangle_days.triangles_per_day(spark, t)) == wanted


def test_small_batches_correct_days_without_a_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(triangle_days, "REPLAY_SHARE", float("inf"))
    test_late_events_correct_earlier_days(spark, tmp_path)


def test_a_large_batch_has_the_feed_replayed(spark, tmp_path, monkeypatch):
    def by_pair(*_):
        raise AssertionError("the triangles of each changed pair were listed")

    monkeypatch.setattr(triangle_days, "triangle_spans", by_pair)
    test_late_events_correct_earlier_days(spark, tmp_path)
