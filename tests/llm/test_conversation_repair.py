"""Conversation repair against a search through all edits.

All messages here are made up and damaged for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from trigon.llm import conversation_repair
from trigon.llm.conversation_repair import Repair, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, place string, digest int"
SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(symbols):
    """Cost and letters of every way to edit a few messages into a sound conversation."""
    def rows(left, said, cost, letters, inserted):
        if not left:
            if SOUND.fullmatch(said):
                yield cost, letters
        else:
            symbol, rest = left[0], left[1:]
            yield from rows(rest, said, cost + 2, letters + "D", 0)
            if not symbol.isdigit():
                extra = 5 if symbol.isupper() else 0
                yield from rows(rest, said + symbol.lower(), cost + extra, letters + "K", 0)
                for role in "ua":
                    yield from rows(rest, said + role, cost + extra + 1, letters + "R", 0)
        if inserted < 2:
            for role in "ua":
                yield from rows(left, said + role, cost + 5, letters + "I", inserted + 1)

    return rows(symbols, "", 0, "", 0)


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(12)
    cases = ["", *"suaoSUAO1", "su", "suA", "uau", "aua", "ssua", "SUA", "uuuu"]
    cases += ["".join(rng.choices("suaUAo24", k=rng.randint(2, 4))) for _ in range(60)]
    for symbols in cases:
        assert cheapest_edits(symbols) == min(all_repairs(symbols)), symbols


def row_by_row(symbols):
    """The same search over states, one message after another."""
    ahead = [conversation_repair._AT_END]
    for symbol in reversed(symbols):
        ahead.append(conversation_repair._before(symbol, ahead[-1]))
    return ahead[-1][conversation_repair.START]


@pytest.mark.parametrize("symbols", ["s" + "u" * 1000 + "a" * 777, "ua" * 50 + "U" * 333 + "1" * 100_000, "o" * 65_537])
def test_long_runs_cost_the_same_as_single_messages(symbols):
    cost, edits = cheapest_edits(symbols)
    assert cost == row_by_row(symbols)
    assert len(edits.replace("I", "")) == len(symbols)


def expected(rows):
    """The audit of one conversation, message by message."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda m: (*m[:3], hashlib.sha256(m[3].encode()).hexdigest()))
    seen, symbols, faults = set(), "", []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        initial = role[0] if role[0] in "sua" else "o"
        symbols += ("1234"["suao".index(initial)] if fault in ("blank", "duplicate") else
                    initial.upper() if fault else initial)
    cost, audit = cheapest_edits(symbols)
    said, left = [], iter(rows)
    for edit in audit:
        message = next(left) if edit != "I" else (0, 0, "", "")
        if edit != "D":
            role = message[2] if edit == "K" else "assistant" if said and said[-1][0] == "user" else "user"
            said.append((role, message[3]))
    turns = {t for known, t, *_ in rows if known}
    pairs = [a[2][:1] + b[2][:1] for a, b in itertools.pairwise(rows)]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest()), said


def test_tables_of_odd_conversations(spark):
    rng = random.Random(4)
    texts = ["Fine.", "Really?", "cut off", "", None, " \t\n", "Yes!  ", "é。", "long " * 20_000 + "."]
    talks = {i: [(rng.choice([None, *range(8)]), rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool"]),
                  rng.choice(texts)) for _ in range(rng.randint(1, 9))] for i in range(60)}
    talks[100] = [(t, ("user", "assistant")[t % 2], f"Message {t}.") for t in range(3000)]
    talks[101] = [(1, "user", "Again.")] * 500
    rows = [(i, *row, "x", 1) for i, talk in talks.items() for row in talk]
    messages = spark.createDataFrame(rows, SCHEMA)
    found = conversation_repair.report(messages, spark.createDataFrame([(i,) for i in [*talks, 999]], "conv_id long")).collect()
    wanted = {i: expected(talk)[0] for i, talk in talks.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert {r[0]: tuple(r[1:]) for r in found} == wanted
    repaired = {}
    for r in Repair(messages).messages().orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {i: said for i, talk in talks.items() if (said := expected(talk)[1])}


def test_null_ids_and_no_rows(spark):
    one = spark.createDataFrame([(None, 1, "user", "Hello.", "x", 1), (None, 2, "assistant", "Hi.", "x", 1)], SCHEMA)
    assert [tuple(r) for r in Repair(one).audits.collect()] == [(None, 0, 0, 0, 0, 0, 0, "KK")]
    assert Repair(one.limit(0)).messages().count() == 0
