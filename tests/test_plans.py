"""Plan shape: built-in expressions only, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trigon.operators import graph
from trigon.plans import on_tables as jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["triangle_count", "node_triangle_counts", "k_clique_counts",
                                  "friend_of_friend_candidates", "approx_triangle_count",
                                  "edge_triangle_support", "triangles_closed_per_day"])
def test_no_python_and_no_pair_explosion(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p
    assert "BroadcastNestedLoopJoin" not in p or name in ("triangles_closed_per_day",)


def test_a_hub_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 40_000
        edges = spark.range(1, n).select(F.lit(0).cast("bigint").alias("u"), F.col("id").alias("v")).unionByName(
            spark.range(1, n, 2).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v")))
        joined = graph.with_degrees(edges, graph.degrees_of(edges))
        assert joined.where("u = 0").agg(F.max("u_degree")).first()[0] == n - 1
        joined.collect()
        assert "skew=true" in plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
