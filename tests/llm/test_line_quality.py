"""The field over lines against sums over all labellings, and quality on held-out documents.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from trigon.llm import line_quality

SCHEMA = "doc_id long, text string, label string, place int, looks string"


def labellings(scores, to_bad, to_good):
    """Each labelling (True is bad) of a few lines with its log-weight."""
    for bad in itertools.product([False, True], repeat=len(scores)):
        changes = sum(to_bad if b > a else to_good if a > b else 0 for a, b in itertools.pairwise(bad))
        yield np.array(bad), sum(s for s, b in zip(scores, bad) if b) + changes


def test_chances_are_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    sizes = [3, 0, 1, 6, 4, 0]
    first = np.append(0, np.cumsum(sizes))
    scores = rng.normal(0, 2, first[-1])
    bad, _, total = line_quality.chances(first, scores, -1.5, -0.5)
    for row, (a, b) in enumerate(itertools.pairwise(first)):
        found = list(labellings(scores[a:b], -1.5, -0.5))
        weight = sum(np.exp(w) for _, w in found)
        assert np.isclose(total[row], np.log(weight))
        assert np.allclose(bad[a:b], sum(np.exp(w) * labels for labels, w in found) / weight)


def test_lines_and_neighbours():
    first, length, looks = line_quality.line_looks(pa.array(["one\nTWO\n\n", "", "\n", "a a a a b"]))
    assert first.tolist() == [0, 3, 3, 4, 5] and length.tolist() == [4, 4, 1, 1, 9]
    assert looks.shape == (5, line_quality.LOOKS)
    assert looks[4, -2] == 0.5  # two of four words after the first repeat the one before, with its space
    both = line_quality.with_neighbours(first, looks)
    n = line_quality.LOOKS
    assert not both[[0, 3, 4], n:2 * n].any() and not both[[2, 3, 4], 2 * n:].any()
    assert (both[1, n:2 * n] == looks[0]).all() and (both[1, 2 * n:] == looks[2]).all()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(200)]

    def line(good):
        said = " ".join(rng.choices(words, k=rng.randint(4, 12)))
        return said + "." if good else said.upper() + "!!" if rng.random() < 0.5 else said.replace(" ", " $$ ")

    rows = [(i, "\n".join(line(i % 4 or rng.random() < 0.2) for _ in range(rng.randint(2, 12))) + ("\nBUY NOW!!" * (i % 4 == 0)))
            for i in range(800)]
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)


def test_quality_is_recognised_in_held_out_documents(spark, corpus):
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(None, 1), (3, None), (5, 1)], "doc_id long, quality int")
    model = line_quality.fit(corpus, labels)
    scores = {r.doc_id: r.score for r in corpus.select("doc_id", line_quality.score(model).alias("score")).collect()}
    wrong = [i for i in range(600, 800) if (scores[i] >= 0.5) != (i % 4 > 0)]
    assert len(wrong) <= 4
    odd = spark.createDataFrame([(t,) for t in ["", None, "\n" * 50_000, "x" * 3_000_000, " \r\n"]], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(line_quality.score(model)).collect())


def test_without_labels_or_documents(spark, corpus):
    nobody = spark.createDataFrame([], "doc_id long, quality int")
    model = line_quality.fit(corpus, nobody)
    assert {r[0] for r in corpus.select(line_quality.score(model)).distinct().collect()} == {0.5}
    assert line_quality.fit(corpus.limit(0), nobody).base == 0
    assert corpus.limit(0).select(line_quality.score(model)).collect() == []
