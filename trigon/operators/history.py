"""When each friendship existed, from the snapshot and the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.operators.feed import FEED_CTES, friend_event_dedupe
from trigon.operators.graph import simple_edges


def friendship_history(arcs: DataFrame, events: DataFrame, path: str | None = None) -> DataFrame:
    """``(u, v, period, valid_from, valid_to)``: each pair's unbroken periods of friendship.

    A period starts at ``valid_from`` and ends just before ``valid_to``. Null means that it was
    there before the feed began, or that it has not ended. Of a pair's events at one moment, the one
    with the largest id counts. Arrival order and repeated delivery change nothing. With ``path``
    the table is written there and read back.
    """
    moments = friend_event_dedupe(events).groupBy("u", "v", F.col("event_time").alias("at")).agg(
        (F.max_by("action", "event_id") == "add").alias("friends"))
    start = simple_edges(arcs).select("u", "v", F.lit(None).cast(moments.schema["at"].dataType).alias("at"), F.lit(True).alias("friends"))
    order = Window.partitionBy("u", "v").orderBy(F.asc_nulls_first("at"))
    turns = (moments.unionByName(start).withColumn("before", F.lag("friends", 1, False).over(order))
             .where(F.col("friends") != F.col("before")).withColumn("valid_to", F.lead("at").over(order)))
    history = turns.where("friends").select("u", "v", F.row_number().over(order).alias("period"),
                                            F.col("at").alias("valid_from"), "valid_to")
    if path is None:
        return history
    history.write.mode("errorifexists").parquet(path)
    return arcs.sparkSession.read.parquet(path)


def friendships_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The friendships ``(u, v)`` of one moment; both comparisons are pushed down to the stored table."""
    at = F.lit(moment)
    begun, open_ = F.col("valid_from").isNull() | (F.col("valid_from") <= at), F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return history.where(begun & open_).select("u", "v")


# Reference SQL (DuckDB) over ``friendships`` and ``friend_events``: the state after each moment.
FRIENDSHIP_HISTORY_SQL = f"""WITH {FEED_CTES},
m AS (SELECT u, v, event_time AS t, arg_max(action, event_id) = 'add' AS f FROM cl GROUP BY u, v, event_time
      UNION ALL SELECT u, v, NULL, true FROM g),
b AS (SELECT *, coalesce(lag(f) OVER (PARTITION BY u, v ORDER BY t NULLS FIRST), false) AS was FROM m),
c2 AS (SELECT u, v, t, f, lead(t) OVER (PARTITION BY u, v ORDER BY t NULLS FIRST) AS until FROM b WHERE f <> was)
SELECT u, v, (row_number() OVER (PARTITION BY u, v ORDER BY t NULLS FIRST))::INTEGER AS period,
       t AS valid_from, until AS valid_to FROM c2 WHERE f"""
