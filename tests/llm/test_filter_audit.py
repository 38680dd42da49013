"""The audit of filter orders against filters that really run one after another.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

from trigon.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, mask string, digest int"


def by_running_filters(docs, labels):
    """The same table by applying the filters of every order to every document."""
    texts = {i: t or "" for i, t, *_ in docs}
    first = {}
    for i, t in texts.items():
        first[t] = min(first.get(t, i), i)
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}

    def fails(i):
        text = texts[i]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}

    parts = {}
    for i, _, source, *_ in docs:
        parts.setdefault(source or "", {})[i] = fails(i)
    out = []
    for part, members in parts.items():
        rows, total = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(members)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if members[i][letter]}
                left -= gone
                total[letter] += len(gone)
                failing = {i for i in members if members[i][letter]}
                only = {i for i in failing if sum(members[i].values()) == 1}
                rows.append((letter, (part, order, step, len(left), len(gone), len(failing) - len(gone), len(only),
                                      len(gone & good), len(gone & toxic))))
        out += [(*row, total[letter]) for letter, row in rows]
    return sorted(out)


def audit(spark, docs, labels):
    failures = filter_audit.document_failures(spark.createDataFrame(docs, SCHEMA),
                                              spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return sorted(map(tuple, filter_audit.removals_by_order(failures, filter_audit.FILTERS, marks=["good", "toxic"]).collect()))


def test_every_order_matches_filters_that_run(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = ["", None, " \t\r ", "A", "x" * 70_000, "tail \x0b\x0c", "é é " * 250, " ".join(words)]
    for _ in range(70):
        text = " ".join(rng.choices(words[:rng.choice([50, 400])], k=rng.choice([50, 220, 300])))
        texts.append(text.upper() if rng.random() < 0.3 else text + rng.choice(["", "", " #", "|"]))
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    docs = [(i, t, rng.choice(["a", "b", "", None]), "x", 1) for i, t in enumerate(texts)]
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    assert audit(spark, docs, labels) == by_running_filters(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert audit(spark, [], []) == []


def test_repeated_rows_keep_one_original(spark):
    rows = audit(spark, [(1, "same", "a", "x", 1)] * 3 + [(None, "same", "a", "x", 1)], [(1, 1, 0), (1, 0, 0)])
    first = next(r for r in rows if r[1:3] == ("EABCD", 1))
    assert first[3:5] == (1, 3)  # kept, removed


def test_intervals_cover_every_order_once():
    for mask in range(1, 32):
        ranks = [r for m, _, start, stop in filter_audit.removal_intervals(5) if m == mask for r in range(start, stop)]
        assert sorted(ranks) == list(range(120))
