"""Repair damaged conversations with the cheapest edits.

A sound conversation has an optional system message, then user and assistant in turn, at least
once each; an empty one is sound too. Every message is one symbol: its role and its fault. The
cost of going from one state of the conversation to another over a message is a small min-plus
matrix, so a run of ``n`` equal symbols costs about ``log n`` cached matrix powers. Going back
over the runs gives the least cost that is still ahead at each of them, and going forward again
the edits themselves, also by halves of cached powers of two.

A conversation meets in one place only as one letter for each message. Its texts pass through
sorted and are never held together, so a very long conversation is no burden either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.session import Scratch

#: What was said last. A conversation may end where nothing was said or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What an inserted or re-attributed message becomes after each of these.
_FOLLOWS = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of each edit, and of keeping a truncated message.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: White space around texts.
_SPACE = " \t\n\x0b\x0c\r"
#: Messages of a conversation whose symbols are first put together.
_BLOCK_BITS = 16

Costs = tuple[float, ...]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost, next state)`` for one message, edits in the order of their letters.

    Symbols are the role's initial (``o`` for any other role): small if the message is sound,
    capital if it is truncated, and 1 to 4 instead of s, u, a and o if it must be deleted.
    """
    yield "D", DELETE, state
    if symbol.isdigit():
        return
    extra = TRUNCATED if symbol.isupper() else 0
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
    if role == _FOLLOWS[state] or (role == SYSTEM and state == START):
        yield "K", extra, role
    yield "R", REROLE + extra, _FOLLOWS[state]


def _with_inserts(costs: list[float]) -> Costs:
    for _ in range(3):  # more than three in a row only go round in a circle
        costs = [min(c, INSERT + costs[_FOLLOWS[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: Least cost of ending a conversation after each state.
_AT_END = _with_inserts([0, inf, inf, 0])


def _before(symbol: str, ahead: Costs) -> Costs:
    """Least cost still to come before a message, from that after it."""
    return _with_inserts([min(cost + ahead[after] for _, cost, after in _choices(symbol, s)) for s in range(4)])


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least cost from each state to each other over ``2 ** k`` equal messages."""
    if k == 0:
        ends = [_before(symbol, tuple(0 if s == end else inf for s in range(4))) for end in range(4)]
        return tuple(zip(*ends))
    half = _power(symbol, k - 1)
    return tuple(tuple(min(half[s][m] + half[m][e] for m in range(4)) for e in range(4)) for s in range(4))


def _over(symbol: str, k: int, ahead: Costs) -> Costs:
    return tuple(min(cost + rest for cost, rest in zip(row, ahead)) for row in _power(symbol, k))


@lru_cache(maxsize=4096)
def _unroll(symbol: str, k: int, state: int, ahead: Costs) -> tuple[str, int]:
    """The least letters of the cheapest edits over ``2 ** k`` equal messages, and the state after them."""
    if k:
        first, state = _unroll(symbol, k - 1, state, _relative(_over(symbol, k - 1, ahead)))
        second, state = _unroll(symbol, k - 1, state, ahead)
        return first + second, state
    here, letters = _before(symbol, ahead), ""
    while True:
        options = [(edit, cost + ahead[after], after) for edit, cost, after in _choices(symbol, state)]
        options.append(("I", INSERT + here[_FOLLOWS[state]], _FOLLOWS[state]))
        edit, _, state = min(option for option in options if option[1] == here[state])
        letters += edit
        if edit != "I":
            return letters, state


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=65_536)
def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and its edits, one letter each.

    K keeps a message, R gives it the role that is next, D deletes it and I inserts an empty one.
    Of equally cheap edits the first in ASCII order are taken.
    """
    pieces = [(symbol, k) for symbol, run in groupby(symbols) for n in [sum(1 for _ in run)]
              for k in reversed(range(n.bit_length())) if n >> k & 1]
    ahead = [_AT_END]
    for symbol, k in reversed(pieces):
        ahead.append(_over(symbol, k, ahead[-1]))
    cost, state, edits = ahead.pop()[START], START, []
    for symbol, k in pieces:
        letters, state = _unroll(symbol, k, state, _relative(ahead.pop()))
        edits.append(letters)
    while state not in (START, ASSISTANT):
        edits.append("I")
        state = _FOLLOWS[state]
    return int(cost), "".join(edits)


def _illegal_pairs(symbols: str) -> int:
    roles = symbols.translate(str.maketrans("1234", "suao")).lower()
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _solve(conversations: pa.Array) -> pa.Array:
    found = [(_illegal_pairs(s), *cheapest_edits(s)) for s in conversations.to_pylist()]
    return pa.array([dict(zip(("illegal", "cost", "audit"), row)) for row in found],
                    pa.struct({"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string()}))


class Repair:
    """The repair of a table of messages: ``audits`` for each conversation, and ``messages()``.

    Messages are taken by turn, null turns first, and of one turn by role and text. Only a role's
    first letter counts: s, u or a. A message is at fault if its text is blank; else if the
    conversation had the same role and text before; else if its last character other than white
    space is not ``.``, ``!`` or ``?``. Blank and repeated messages are deleted. Null roles and
    texts count as one space, a null conversation id as an id of its own. An empty table gives
    empty results, and other columns are ignored.

    ``audits`` has ``conv_id``, ``gaps`` (turn numbers that are missing), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles cannot follow each other), ``cost`` and
    ``audit``, the edits as letters.
    """

    def __init__(self, messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text"):
        self._scratch = Scratch(messages.sparkSession, "conversation-repair")
        given = messages.select(
            F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
            F.coalesce(text, F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"))
        # A sort over all messages spreads even one long conversation over many tasks.
        self._ordered = self._scratch.keep(
            given.withColumn("digest", F.sha2("text", 256))
            .orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "row")
            .drop("row").withColumn("place", F.monotonically_increasing_id()))
        self.audits = self._scratch.keep(self._audit())

    def _audit(self) -> DataFrame:
        rest = F.rtrim("text", F.lit(_SPACE))
        initial = F.substring("role", 1, 1)
        rows = self._ordered.select(
            "conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
            (rest == "").alias("blank"), (~F.right(rest, F.lit(1)).isin(".", "!", "?")).alias("cut"))
        first = self._ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select(
            "place", F.lit(True).alias("first"))
        rows = rows.join(first, "place", "left").withColumn("repeated", F.col("first").isNull())
        fault = F.when(F.col("blank"), "blank").when(F.col("repeated"), "duplicate").when(F.col("cut"), "truncated")
        symbol = (F.when(F.col("blank") | F.col("repeated"), F.translate("initial", "suao", "1234"))
                  .when(F.col("cut"), F.upper("initial")).otherwise(F.col("initial")))
        rows = rows.select("conv_id", "turn", "place", fault.alias("fault"), symbol.alias("symbol"))

        def joined(order: str, letters: str) -> F.Column:
            ordered = F.sort_array(F.collect_list(F.struct(order, letters)))
            return F.array_join(F.transform(ordered, lambda x: x[letters]), "")

        blocks = rows.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS).alias("block")).agg(
            joined("place", "symbol").alias("symbols"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
        turns = rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
        whole = blocks.groupBy("conv_id").agg(
            joined("block", "symbols").alias("symbols"),
            *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
        same = F.col("conv_id").eqNullSafe(F.col("id"))
        solve = F.arrow_udf(_solve, "struct<illegal: long, cost: long, audit: string>")
        return (whole.withColumn("solved", solve("symbols")).join(turns.withColumnRenamed("conv_id", "id"), same)
                .select("conv_id", "gaps", "blank", "duplicate", "truncated", "solved.*"))

    def _edited(self) -> DataFrame:
        """Each conversation's edits, then its messages in order, sorted within partitions."""
        edits = self.audits.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"),
                                   F.col("audit").alias("text"))
        return (edits.unionByName(self._ordered.select("conv_id", "place", "role", "text"))
                .repartition("conv_id").sortWithinPartitions("conv_id", "place"))

    def messages(self) -> DataFrame:
        """``(conv_id, position, edit, role, text)``: the repaired messages, numbered from 0."""
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for conv_id, messages in _repaired(batches):
                rows = []
                for position, message in enumerate(messages):
                    rows.append((position, *message))
                    if len(rows) == 1000:
                        yield _batch(conv_id, rows)
                        rows = []
                if rows:
                    yield _batch(conv_id, rows)

        def _batch(conv_id: pa.Scalar, rows: list[tuple]) -> pa.RecordBatch:
            position, edit, role, text = zip(*rows)
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.repeat(conv_id, len(rows)), "position": pa.array(position, pa.int64()),
                "edit": pa.array(edit), "role": pa.array(role), "text": pa.array(text)})

        return self._edited().mapInArrow(write, f"conv_id {self._id_type()}, position long, edit string, role string, text string")

    def digests(self) -> DataFrame:
        """``(conv_id, repaired_sha256)``: SHA-256 of the repaired messages as lines ``role:text``."""
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for conv_id, messages in _repaired(batches):
                digest = sha256()
                for position, (_, role, text) in enumerate(messages):
                    digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield pa.RecordBatch.from_pydict({"conv_id": pa.repeat(conv_id, 1),
                                                  "repaired_sha256": pa.array([digest.hexdigest()])})

        return self._edited().mapInArrow(write, f"conv_id {self._id_type()}, repaired_sha256 string")

    def _id_type(self) -> str:
        return self._ordered.schema["conv_id"].dataType.simpleString()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, Iterator[tuple[str, str, str]]]]:
    """Each conversation with its repaired messages ``(edit, role, text)``, made as they are read."""
    rows = (row for batch in batches for row in zip(batch["conv_id"], batch["role"], batch["text"]))
    for _, conversation in groupby(rows, lambda row: row[0].as_py()):
        conv_id, _, audit = next(conversation)
        yield conv_id, _apply(audit.as_py(), conversation)


def _apply(audit: str, messages: Iterator[tuple[pa.Scalar, pa.Scalar, pa.Scalar]]) -> Iterator[tuple[str, str, str]]:
    state = START
    for edit in audit:
        _, role, text = next(messages) if edit != "I" else (None, None, None)
        if edit == "K":
            role = role.as_py()
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield edit, role, text.as_py()
        elif edit != "D":
            state = _FOLLOWS[state]
            yield edit, _NAMES[state], text.as_py() if text else ""


def report(messages: DataFrame, conversations: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """The audit and the digest of every conversation that ``conversations`` names.

    A conversation without messages has zeros, no edits and the digest of an empty text.
    """
    repair = Repair(messages, conv_id)
    found = repair.audits.join(repair.digests(), "conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select(F.col(conv_id).alias("conv_id")).distinct().join(found, "conv_id", "left").fillna(0, counts).fillna(
        {"audit": "", "repaired_sha256": sha256().hexdigest()}).select("conv_id", *counts, "audit", "repaired_sha256")
