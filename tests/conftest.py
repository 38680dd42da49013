"""Shared fixtures: one local Spark session for the whole run, and small graph helpers."""

from __future__ import annotations

import itertools
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[4]")
        .appName("trigon-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="trigon-test-ckpt-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def arcs_df(spark, pairs, both=True):
    """An arc table ``(src, dst)`` from pairs; with ``both`` each pair in both directions."""
    rows = list(pairs)
    if both:
        rows = rows + [(b, a) for a, b in rows]
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def simple(pairs):
    return {(min(a, b), max(a, b)) for a, b in pairs if a is not None and b is not None and a != b}


def adjacency(edges):
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    return adj


def brute_cliques(edges, k):
    """All k-cliques of a small edge set, as sorted tuples."""
    adj = adjacency(edges)
    out = []
    for c in itertools.combinations(sorted(adj), k):
        if all(b in adj[a] for a, b in itertools.combinations(c, 2)):
            out.append(c)
    return out
