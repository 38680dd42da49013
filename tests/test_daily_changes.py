"""Daily changes from the stream count each event once, whichever micro-batches bring it."""

from __future__ import annotations

from test_streaming import SCHEMA, made_up_feed, write_chunk
from trigon.operators import feed
from trigon.streaming import daily, feed_stream


def test_events_that_come_again_count_once_without_state_in_memory(spark, tmp_path):
    _, events = made_up_feed(seed=4)
    source, root = tmp_path / "feed", tmp_path / "state"
    source.mkdir()
    for i, chunk in enumerate((events[:90], events[60:], events[::3])):
        write_chunk(spark, chunk, source, f"part{i}")
        found = daily.run_daily_changes(spark, feed_stream.event_stream(spark, str(source)), str(root))
        so_far = events[:90] if i == 0 else events
        assert set(map(tuple, found.collect())) == set(map(tuple, feed.daily_friendship_changes(spark.createDataFrame(so_far, SCHEMA)).collect()))
    assert not (root / "_checkpoint" / "state").exists()
