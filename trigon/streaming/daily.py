"""Daily friendship changes computed from the change feed read as a stream.

Layout under one folder in shared storage: ``seen/batch=<id>`` holds the ids of each micro-batch's
events, and ``days/batch=<id>`` what its new events add to each day. An event that an earlier
micro-batch brought is left out by a join with the ids seen before, so no executor holds the ids in
memory. A batch that is replayed after a failure writes the same folders again, so no event is lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators.feed import clean_events, daily_changes, distinct_events
from trigon.streaming.feed_stream import FeedTables, _write, _written

_COUNTS = ("adds", "removes", "late_dropped")


def process_batch(spark: SparkSession, t: FeedTables, batch: DataFrame, batch_id: int, max_lateness_hours: int) -> None:
    """Write what one micro-batch of raw events adds to each day, and the ids of its events."""
    seen = spark.read.parquet(t.part("seen")).where(F.col("batch") < batch_id).select("event_id")
    new = distinct_events(batch).join(seen, "event_id", "left_anti")
    _write(daily_changes(clean_events(new), max_lateness_hours), t.part("days", batch_id))
    _write(batch.select("event_id"), t.part("seen", batch_id))


def run_daily_changes(spark: SparkSession, events: DataFrame, root: str, max_lateness_hours: int = 24,
                      timeout_s: float | None = None) -> DataFrame:
    """Run the stream over everything available now (resuming from ``root``) and return
    ``(day, adds, removes, late_dropped)`` for days with a counted event."""
    t = FeedTables(root)
    if -1 not in _written(spark, t, "days"):  # the last table written here
        _write(spark.createDataFrame([], "event_id long"), t.part("seen", -1))
        _write(spark.createDataFrame([], "day date, adds long, removes long, late_dropped long"), t.part("days", -1))
    q = (
        events.writeStream.foreachBatch(lambda df, i: process_batch(spark, t, df, i, max_lateness_hours))
        .option("checkpointLocation", t.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    days = spark.read.parquet(t.part("days")).groupBy("day").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return days.where((F.col("adds") + F.col("removes")) > 0)
