"""Edge-list text parsing: good lines, ignored extra fields, and every kind of bad line."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from trigon.plans import on_tables
from trigon.sources.edge_text import bad_edge_lines, good_arcs, read_edge_list

GOOD = [("1\t2", (1, 2)), ("2\t1\textra", (2, 1)), ("+6\t-7", (6, -7)), (" 4\t5", (4, 5)),
        ("2147483648\t1", (2147483648, 1)), ("8\t9\r", (8, 9)), ("3\t4\t1700000000", (3, 4))]
# Made-up dump lines of the kinds a dirty export holds.
BAD = ["1,2", "3", "8\t", "# comment", "", "1\t\t2", "NULL\t3", "12a\t4", "１\t2",
       "99999999999999999999\t1", "\t5"]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "dump.tsv", s) for i, s in enumerate(lines)], "line_id bigint, file_name string, line string")


def test_good_lines_parse(spark):
    got = sorted(tuple(r) for r in good_arcs(lines_df(spark, [g for g, _ in GOOD] + BAD), "line").collect())
    assert got == sorted(w for _, w in GOOD)


def test_bad_lines_are_quarantined_with_their_origin(spark):
    bad = bad_edge_lines(lines_df(spark, [g for g, _ in GOOD] + BAD), "line")
    assert sorted(r.line for r in bad.collect()) == sorted(BAD)
    assert set(bad.columns) == {"line_id", "file_name", "line"}


def test_fail_mode_raises_on_a_bad_line(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        good_arcs(lines_df(spark, ["1\t2", "oops"]), "line", on_error="fail").count()


def test_read_text_files(spark, tmp_path):
    (tmp_path / "part-0.tsv").write_text("1\t2\n2\t3\textra\n3\t1\n")
    arcs = read_edge_list(spark, str(tmp_path), on_error="fail")
    assert sorted(tuple(r) for r in arcs.collect()) == [(1, 2), (2, 3), (3, 1)]
    assert arcs.schema.simpleString() == "struct<src:bigint,dst:bigint>"


def test_components_of_dump_lines_have_their_size(spark, tmp_path):
    lines = ["5\t3", "3\t9\t1700000000", "7\t7", "20\t-4", "bad\t3", "8\t9", "# 1\t2"]  # made-up dump lines
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(str(tmp_path / "edge_lines.parquet"))
    got = {tuple(r) for r in on_tables.edge_file_components(spark, str(tmp_path)).collect()}
    assert got == {(n, 3, 4) for n in (3, 5, 8, 9)} | {(n, -4, 2) for n in (-4, 20)}
