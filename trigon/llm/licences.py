"""Find licences in texts by their sentences.

Each text is cut into sentences, which are normalised and looked up among known licence
sentences. What remains of a text is a short sequence of sentence identifiers, in which ordered
rules are searched. All of it happens where the text is read, without a shuffle.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.licence_texts import RULES, SENTENCES

#: A sentence ends at these marks before white space or the text's end, or at an empty line.
_END = re.compile(r"(?<![.:;!?,])[.:;!?,]++(?=\s|$)|\n\s*\n")
_OTHER = re.compile(r"[^a-z0-9]+")
_GAP = re.compile(r"<[^<>]*>")
#: An SPDX line that combines licences, and what stands between them. What follows WITH is an exception.
_SPDX = re.compile(r"(SPDX-License-Identifier:[ \t]*)([^\n]*)")
_COMBINED = re.compile(r"\s+(?:AND|OR)\s+|[()]|\s+WITH\s+[\w.-]+")


def normalised(sentence: str) -> str:
    """Lower-case ASCII letters and digits, with one space for whatever is between them."""
    return _OTHER.sub(" ", sentence.lower()).strip()


class SentenceRules:
    """Known sentences and the rules over them, ready to search texts.

    A sentence that itself holds sentence marks is known by its parts as well as a whole: texts
    are cut at every mark, and a run of parts that spells a known sentence is recognised. A sentence
    with a gap ``<...>`` is known by the words before and after it, however much is between, but
    not another known sentence.
    """

    def __init__(self, sentences: Mapping[str, str | Sequence[str]], rules: Sequence[tuple[str, Sequence[str]]]):
        self._parts, self._gapped = {}, []
        for name, wordings in sentences.items():
            for sentence in [wordings] if isinstance(wordings, str) else wordings:
                if _GAP.search(sentence):
                    head, tail = map(normalised, _GAP.split(sentence, maxsplit=1))
                    self._gapped.append((head, tail, name))
                    continue
                parts = tuple(p for p in map(normalised, _END.split(sentence)) if p)
                self._parts.setdefault(parts[0], []).append((parts, name))
        self._longest = max(map(len, self._parts), default=0)
        for known in self._parts.values():
            known.sort(key=lambda x: -len(x[0]))
        self._rules = sorted(((licence, tuple(names)) for licence, names in rules), key=lambda x: -len(x[1]))
        # Every known sentence has a line start or mark before it, then one of these words.
        firsts = sorted({re.escape(p.split(" ")[0]) for p in [*self._parts, *(head for head, _, _ in self._gapped)]})
        self._may_start = re.compile(rf"(?:^|[.:;!?,\n])[^a-z0-9.:;!?,\n]*+(?:{'|'.join(firsts)})\b", re.IGNORECASE)

    def recognise(self, text: str) -> list[tuple[str, int]]:
        """Known sentences of ``text`` and where each begins, as a count of the parts before it."""
        if not self._may_start.search(text):
            return []
        if "SPDX-License-Identifier" in text:
            text = _SPDX.sub(_one_by_one, text)
        parts = [[p for p in map(normalised, piece.split("\n")) if p] for piece in _END.split(text)]
        flat = [line for lines in parts for line in lines]
        left = [i for lines in parts for i in range(len(lines), 0, -1)]  # lines up to the next mark
        found, at, gapped = [], 0, self._around_gaps(flat)
        while at < len(flat):
            name, used = self._known_at(flat, left, at)
            if not name and at in gapped:
                stop, wanted = gapped[at]
                if not any(self._known_at(flat, left, line)[0] for line in range(at + 1, stop)):
                    name, used = wanted, stop - at
            if name:
                found.append((name, at))
            at += used
        return found

    def _known_at(self, lines: list[str], left: list[int], at: int) -> tuple[str | None, int]:
        """The longest known sentence that begins with line ``at``, and how many lines it takes."""
        for end, first in _joined(lines, left, at, self._longest):  # a part may be wrapped over several lines
            for parts, name in self._parts.get(first, ()):
                stop = end
                for part in parts[1:]:
                    stop = next((e for e, words in _joined(lines, left, stop, len(part)) if words == part), None)
                    if stop is None:
                        break
                if stop is not None:
                    return name, stop - at
        return None, 1

    def _around_gaps(self, lines: list[str]) -> dict[int, tuple[int, str]]:
        """Sentences with a gap, by the line in which they begin: the line after their end, and their name.

        The words after a gap belong to the nearest words before one, so each stretch of the text
        is searched once for each sentence.
        """
        text, found = f" {' '.join(lines)} ", {}
        starts = list(itertools.accumulate((len(line) + 1 for line in lines), initial=0))
        for head, tail, name in self._gapped:
            after, end = 0, text.find(f" {tail} ")
            while end >= 0:
                begin = text.rfind(f" {head} ", after, end + 1)
                while begin >= 0 and starts[line := bisect_right(starts, begin) - 1] != begin:
                    begin = text.rfind(f" {head} ", after, begin + len(head) + 1)
                after = end + len(tail) + 1
                if begin >= 0:
                    found.setdefault(line, (bisect_left(starts, after), name))
                end = text.find(f" {tail} ", after)
        return found

    def licences(self, text: str) -> list[tuple[str, list[str], int]]:
        """Licences of ``text``: name, matched sentences, and where the first of them begins.

        The longest rule wins, and no sentence counts for two licences.
        """
        found = self.recognise(text)
        names = [name for name, _ in found]
        matches, at = [], 0
        while at < len(names):
            rule = next((r for r in self._rules if tuple(names[at:at + len(r[1])]) == r[1]), None)
            if rule:
                matches.append((rule[0], list(rule[1]), found[at][1]))
            at += len(rule[1]) if rule else 1
        return matches


def _one_by_one(line: re.Match) -> str:
    """An SPDX line for each licence of an expression."""
    return "\n".join(line[1] + licence for licence in _COMBINED.split(line[2]) if licence.strip())


def _joined(lines: list[str], left: list[int], at: int, longest: int) -> Iterator[tuple[int, str]]:
    """Line ``at``, then with the next one, and so on to the next mark, while no longer than ``longest``."""
    words = ""
    for end in range(at + 1, at + (left[at] if at < len(lines) else 0) + 1):
        words = f"{words} {lines[end - 1]}".lstrip()
        if len(words) > longest:
            return
        yield end, words


def find_licences(docs: DataFrame, sentences: Mapping[str, str | Sequence[str]] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, licence, sentences, part)``: one row for each licence found in each document.

    ``sentences`` are the identifiers that matched the rule, and ``part`` counts the pieces of
    text before the first of them. Texts without a licence, null and empty ones among them, have
    no row; ``licence_texts`` says which licences are known. Repeated rows and null ids are
    searched like any other; other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SentenceRules(sentences, rules)
        for batch in batches:
            rows, names, parts, places = [], [], [], []
            for row, value in enumerate(batch["text"]):
                for licence, matched, place in known.licences(value.as_py() or ""):
                    rows.append(row)
                    names.append(licence)
                    parts.append(matched)
                    places.append(place)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int32())), pa.array(names, pa.string()),
                 pa.array(parts, pa.list_(pa.string())), pa.array(places, pa.int32())],
                ["doc_id", "licence", "sentences", "part"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {kind}, licence string, sentences array<string>, part int")
