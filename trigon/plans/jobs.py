"""Flagship jobs: exact triangle totals from an edge-list text source or a snapshot table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.operators.graph import simple_edges
from trigon.operators.triangles import count_triangles
from trigon.sources.edge_text import bad_edge_lines, good_arcs

log = logging.getLogger(__name__)


class EdgeFileCount(NamedTuple):
    """Result of counting an edge list: the one-row total and the one-row bad-line count."""

    triangles: DataFrame
    bad_lines: DataFrame


def count_edge_lines(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> EdgeFileCount:
    """Parse edge-list lines, keep bad lines out of the graph, and count triangles exactly."""
    arcs = good_arcs(lines, line_col, sep, on_error="drop")
    bad = bad_edge_lines(lines, line_col, sep).agg(F.count(F.lit(1)).cast("long").alias("bad_lines"))
    return EdgeFileCount(count_triangles(simple_edges(arcs)), bad)


def count_edge_file(spark: SparkSession, path: str, sep: str = "\t") -> EdgeFileCount:
    """The classic job on text files: read lines (fixed one-column schema), parse, count."""
    return count_edge_lines(spark.read.text(path), "value", sep)


def edge_file_triangle_count(lines: DataFrame, report: bool = False) -> DataFrame:
    """Triangle total of the graph in edge-list lines; with ``report`` the bad-line count is
    computed and logged as well (an extra job)."""
    result = count_edge_lines(lines)
    if report:
        log.info("edge lines left out of the graph: %d", result.bad_lines.first()["bad_lines"])
    return result.triangles


def snapshot_triangle_count(arcs: DataFrame) -> DataFrame:
    """Exact triangle total of a friendship snapshot table, whatever its dirt."""
    return count_triangles(simple_edges(arcs))
