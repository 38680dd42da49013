"""Edge lists as text: one arc per line, ``src<TAB>dst``, further fields ignored.

A line is good when, split at tabs, it has at least two fields and the first two are ids
(see :func:`trigon.functions.parse_id`). Bad lines are either dropped (and can be listed
with :func:`bad_edge_lines` for quarantine) or make the job fail, as the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.functions.ids import parse_id

ON_ERROR_MODES = ("drop", "fail")


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")


def parse_edge_lines(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Add ``src``, ``dst`` (bigint, null when unparsable) and ``is_good`` to a table of lines."""
    parts = F.split(F.col(line_col), _regex_literal(sep), -1)
    src = parse_id(F.get(parts, 0))
    dst = parse_id(F.get(parts, 1))
    return (
        lines.withColumn("src", src)
        .withColumn("dst", dst)
        .withColumn("is_good", F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def good_arcs(lines: DataFrame, line_col: str = "line", sep: str = "\t", on_error: str = "drop") -> DataFrame:
    """The ``(src, dst)`` arcs of the good lines, as parsed (no de-duplication).

    With ``on_error='fail'`` the job raises on the first bad line it meets instead of
    skipping it; the check sits in a filter so that column pruning cannot remove it.
    """
    _check_mode(on_error)
    parsed = parse_edge_lines(lines, line_col, sep)
    if on_error == "fail":
        guard = F.when(~F.col("is_good"), F.raise_error(F.concat(F.lit("bad edge line: "), F.col(line_col))))
        return parsed.where(F.coalesce(guard.cast("boolean"), F.lit(True))).select("src", "dst")
    return parsed.where("is_good").select("src", "dst")


def bad_edge_lines(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """The lines that are not arcs, with every other column of the input kept as stored."""
    return parse_edge_lines(lines, line_col, sep).where(~F.col("is_good")).drop("src", "dst", "is_good")


def read_edge_list(spark: SparkSession, path: str, sep: str = "\t", on_error: str = "fail") -> DataFrame:
    """Load a headerless text edge list (files or folders) as ``src bigint, dst bigint``.

    The text source has a fixed one-column schema, so nothing is inferred; each line is
    split at ``sep`` and its first two fields are parsed as ids.
    """
    _check_mode(on_error)
    return good_arcs(spark.read.text(path), "value", sep, on_error)


# Reference SQL (DuckDB) over ``edge_lines``: the same field rules (outer characters up to
# code point 32 trimmed, then an optional sign and ASCII digits that fit 64 bits).
EDGE_LINE_CTES = r"""
sp AS (SELECT line_id, file_name, line, string_split(line, chr(9)) AS p FROM edge_lines),
tr AS (SELECT *, regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
              regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2 FROM sp),
pl AS (SELECT line_id, file_name, line,
              CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS src,
              CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS dst FROM tr),
good AS (SELECT * FROM pl WHERE src IS NOT NULL AND dst IS NOT NULL),
ge AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM good WHERE src <> dst)
"""
READ_EDGE_LIST_SQL = f"WITH {EDGE_LINE_CTES} SELECT src, dst FROM good"
EDGE_LINE_QUARANTINE_SQL = f"WITH {EDGE_LINE_CTES} SELECT line_id, file_name, line FROM pl WHERE src IS NULL OR dst IS NULL"
EDGE_FILE_TRIANGLE_COUNT_SQL = f"""WITH {EDGE_LINE_CTES}
SELECT count(*)::BIGINT AS triangles FROM ge a JOIN ge b ON a.u = b.u AND a.v < b.v JOIN ge c ON c.u = a.v AND c.v = b.v"""
