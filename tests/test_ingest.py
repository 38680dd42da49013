"""Landing dump lines: one-shot and incremental ingestion agree, across stops and restarts."""

from __future__ import annotations

import pytest

from trigon.plans import ingest
from trigon.sources.edge_text import parse_edge_lines

# Made-up dump lines from three files, with bad lines of several kinds.
FILES = {
    "a.tsv": ["# header", "1\t2", "2\t1", "1\t3\t1700000000", "oops"],
    "b.tsv": ["3\t1", "2\t3", "", "2,4"],
    "c.tsv": ["4\t2", "4\t2", "5\t\t6", " 5\t6 "],
}


def lines_df(spark):
    rows, i = [], 0
    for name, lines in sorted(FILES.items()):
        for line in lines:
            rows.append((i, name, line))
            i += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


def test_one_shot_ingest(spark, tmp_path):
    arcs = ingest.edge_file_ingest(lines_df(spark), str(tmp_path / "arcs"), str(tmp_path / "bad"))
    edges = {(r.src, r.dst) for r in arcs.collect()}
    assert edges == {(1, 2), (2, 1), (1, 3), (3, 1), (2, 3), (3, 2), (2, 4), (4, 2), (5, 6), (6, 5)}
    bad = {r.line for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {"# header", "oops", "", "2,4", "5\t\t6"}


def test_incremental_ingest_resumes_without_repeats(spark, tmp_path):
    table = str(tmp_path / "landed")
    lines = lines_df(spark)
    first = ingest.incremental_edge_file_ingest(lines, table, max_files=1)
    assert {r.file_name for r in first.collect()} == {"a.tsv"}
    ingest.incremental_edge_file_ingest(lines, table, max_files=1)
    done = ingest.incremental_edge_file_ingest(lines, table)
    got = sorted((r.line_id, r.src, r.dst) for r in done.collect())
    parsed = parse_edge_lines(lines).where("is_good")
    want = sorted((r.line_id, r.src, r.dst) for r in parsed.collect())
    assert got == want
    assert ingest.committed_files(spark, table).count() == 3
    assert ingest.quarantined_lines(spark, table).count() == 5


def test_a_stop_before_the_commit_neither_loses_nor_repeats_a_file(spark, tmp_path, monkeypatch):
    table, lines = str(tmp_path / "landed"), lines_df(spark)
    ingest.incremental_edge_file_ingest(lines, table, max_files=1)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ingest, "_commit", stop)
        ingest.incremental_edge_file_ingest(lines, table)
    assert [r.file_name for r in ingest.committed_files(spark, table).collect()] == ["a.tsv"]
    assert {r.file_name for r in ingest.landed_arcs(spark, table).collect()} == {"a.tsv"}
    for _ in range(2):  # the second call finds nothing new
        done = ingest.incremental_edge_file_ingest(lines, table)
        good = parse_edge_lines(lines).where("is_good")
        assert sorted(r.line_id for r in done.collect()) == sorted(r.line_id for r in good.collect())
    assert ingest.quarantined_lines(spark, table).count() == 5


def test_nothing_to_land_gives_an_empty_table(spark, tmp_path):
    assert ingest.incremental_edge_file_ingest(lines_df(spark).limit(0), str(tmp_path / "landed")).count() == 0
