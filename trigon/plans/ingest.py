"""Landing edge-list dump lines as clean arc tables, with bad lines quarantined.

:func:`edge_file_ingest` is a one-shot job: all lines in, a symmetric arc table and a
quarantine table out. :func:`incremental_edge_file_ingest` adds the dump files that are new to
an append-only table. Everything that one call lands lies in a folder of its own, and counts
only once a single commit row names that folder. A job stopped at any point leaves no trace in
the table, and the next call lands the same files again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.graph import normalize_edges
from trigon.session import matching_paths
from trigon.sources.edge_text import EDGE_LINE_CTES, bad_edge_lines, good_arcs, parse_edge_lines

#: Tables of a landing folder; ``load`` names the call that wrote a row.
SCHEMAS = {
    "lines": "line_id bigint, file_name string, line string, src bigint, dst bigint, load string, is_good boolean",
    "files": "file_name string, load string",
    "commits": "load string",
}


def edge_file_ingest(lines: DataFrame, arcs_path: str, quarantine_path: str, on_error: str = "drop") -> DataFrame:
    """Write the clean symmetric arc table and the bad lines; return the arc table.

    With ``on_error='fail'`` the job fails on the first bad line and nothing is written.
    """
    spark = lines.sparkSession
    arcs = normalize_edges(good_arcs(lines, "line", on_error=on_error))
    arcs.write.mode("errorifexists").parquet(arcs_path)
    bad_edge_lines(lines).select("line_id", "file_name", "line").write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(arcs_path)


def _read(spark: SparkSession, table_path: str, table: str) -> DataFrame:
    path = os.path.join(table_path, table)
    if not matching_paths(spark, path):
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _committed(spark: SparkSession, table_path: str, table: str) -> DataFrame:
    return _read(spark, table_path, table).join(_read(spark, table_path, "commits"), "load", "left_semi")


def committed_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The dump files already landed in the table at ``table_path``."""
    return _committed(spark, table_path, "files").select("file_name")


def landed_arcs(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table: ``(line_id, file_name, src, dst)`` per good line of committed files."""
    return _committed(spark, table_path, "lines").where("is_good").select("line_id", "file_name", "src", "dst")


def quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Bad lines of committed files: ``(line_id, file_name, line)``."""
    return _committed(spark, table_path, "lines").where("not is_good").select("line_id", "file_name", "line")


def incremental_edge_file_ingest(lines: DataFrame, table_path: str, max_files: int | None = None) -> DataFrame:
    """Land the dump files that are not committed yet, all in one pass; return the landed table.

    ``max_files`` lands only so many, in the order of their names; calling again goes on with
    the others. One call at a time may write to a table.
    """
    spark = lines.sparkSession
    new = spread_join(lines, committed_files(spark, table_path), "file_name", "left_anti")
    if max_files is not None:
        names = new.select("file_name").distinct().orderBy("file_name").limit(max_files)
        new = spread_join(new, names, "file_name", "left_semi")
    load = str(uuid.uuid4())
    landed = os.path.join(table_path, "lines", f"load={load}")
    parse_edge_lines(new).select(
        "line_id", "file_name", F.when(~F.col("is_good"), F.col("line")).alias("line"), "src", "dst", "is_good",
    ).write.partitionBy("is_good").parquet(landed)
    spark.read.schema("file_name string").parquet(landed).select("file_name").distinct().write.parquet(
        os.path.join(table_path, "files", f"load={load}"))
    _commit(spark, table_path, load)
    return landed_arcs(spark, table_path)


def _commit(spark: SparkSession, table_path: str, load: str) -> None:
    row = spark.createDataFrame([(load,)], SCHEMAS["commits"])
    row.coalesce(1).write.mode("append").parquet(os.path.join(table_path, "commits"))


# Reference SQL (DuckDB) over ``edge_lines``.
EDGE_FILE_INGEST_SQL = f"WITH {EDGE_LINE_CTES} SELECT u AS src, v AS dst FROM ge UNION ALL SELECT v, u FROM ge"
INCREMENTAL_EDGE_FILE_INGEST_SQL = f"WITH {EDGE_LINE_CTES} SELECT line_id, file_name, src, dst FROM good"
