"""Licence sentences around names of any number, and SPDX expressions. All names are made up for the tests."""

from __future__ import annotations

import time

import pytest

from trigon.llm.licence_texts import RULES, SENTENCES
from trigon.llm.licences import SentenceRules

KNOWN = SentenceRules(SENTENCES, RULES)
BSD = ". ".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")) + ".\n"


def found(text):
    return [name for name, _, _ in KNOWN.licences(text)]


@pytest.mark.parametrize("names", [1, 40, 1000, 50_000])
def test_any_number_of_names_in_a_clause(names):
    people = ", ".join(f"Society No. {i}, Inc." for i in range(names))
    text = f"{BSD}Neither the name of {people} nor the names of its contributors may be used to endorse or promote products\n" \
           "derived from this software without specific prior written permission."
    assert found(text) == ["BSD-3-Clause"]


def test_a_gap_holds_no_other_sentence_and_begins_as_late_as_it_can():
    endorse = "The name of the author may not be used to endorse or promote products derived from this software without consent."
    assert found(f"The name says it all.\n{BSD}{endorse}") == ["BSD-3-Clause"]
    assert found(f"The name says it all.\n{BSD}Somebody may not be used to endorse or promote products derived from this "
                 "software without consent.") == ["BSD-2-Clause"]


def test_many_beginnings_and_ends_take_linear_time():
    start = time.monotonic()
    assert found("The name of\n" * 200_000) == []
    assert found("may not be used to endorse or promote products derived from this software without.\n" * 50_000) == []
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("expression, licences", [
    ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"]), ("(GPL-2.0-or-later AND MIT) OR BSD-3-Clause", ["GPL-2.0-or-later", "MIT", "BSD-3-Clause"]),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ["GPL-2.0-only"]), ("MIT", ["MIT"]), ("", []), ("Unknown OR MIT */", ["MIT"]),
])
def test_spdx_expressions_name_each_licence(expression, licences):
    assert found(f"/* Tool\n * SPDX-License-Identifier: {expression}\n * more */") == licences
