"""Rebuild conversations from messages that quote each other.

Quoted lines begin with one ``>`` for each level of quotation. The passages of every level are
normalised and hashed, and so is what each message says itself. Equal hashes link a quotation to
the last message before it that said the same. The links order the messages into conversations, and
the quoted lines can go, with the lines that introduce them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.session import Scratch

# Classes instead of repeated groups: those take a stack frame for each repetition.
_MARKS = r"^[ \t]*>[> \t]*"
_BETWEEN_PARAGRAPHS = r"\n[ \t]*\n[ \t\n]*"
#: How mail programs end the line that names whom they quote.
_INTRODUCES = r"(?i)\b(wrote|schrieb|a écrit|escribió|ha scritto)[ \u00a0]?:[ \t]*$"
#: A quoted sentence is looked for by itself if it has at least this many characters.
_SENTENCE = 20
#: What a passage is: the whole text of a level, a paragraph or a sentence.
_WHOLE, _PARAGRAPH, _PART = 2, 1, 0


def _lines(text: str) -> F.Column:
    """``(level, body)`` of each line; the level is the number of quotation marks before it."""
    def line(x: F.Column) -> F.Column:
        marks = F.when(F.contains(x, F.lit(">")), F.regexp_extract(x, _MARKS, 0)).otherwise("")
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.substr(x, F.length(marks) + 1).alias("body"))

    return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\r?\n"), line)


def _without_introductions(lines: str) -> F.Column:
    """Lines but those that say who wrote the quotation in the next line."""
    following = F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 1, F.lit(0)))
    paired = F.arrays_zip(F.col(lines).alias("line"), following.alias("next"))
    kept = F.filter(paired, lambda x: ~F.coalesce(
        (x["next"]["level"] > x["line"]["level"]) & x["line"]["body"].rlike(_INTRODUCES), F.lit(False)))
    return F.transform(kept, lambda x: x["line"])


def _at_level(lines: F.Column, level: F.Column) -> F.Column:
    """The text of one level; lines of other levels are left blank."""
    return F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["body"]).otherwise("")), "\n")


def _passages(text: F.Column) -> F.Column:
    """The paragraphs of a text, regardless of line breaks, spacing and letter case."""
    plain = F.transform(F.split(text, _BETWEEN_PARAGRAPHS),
                        lambda x: F.trim(F.regexp_replace(F.lower(x), r"\s+", " ")))
    return F.filter(plain, lambda x: x != "")


def _said_at(text: F.Column, level: F.Column) -> F.Column:
    """``(level, kind, passage)``: hashes of the sentences and paragraphs of a text, and of all of it."""
    def row(kind: int, passage: F.Column) -> F.Column:
        return F.struct(level.alias("level"), F.lit(kind).alias("kind"), passage.alias("passage"))

    def sentences(paragraph: F.Column) -> F.Column:
        return F.filter(F.split(paragraph, r"(?<=[.!?]) "), lambda x: F.length(x) >= _SENTENCE)

    some = F.filter(F.array(_passages(text)), lambda x: F.size(x) > 0)
    return F.flatten(F.transform(some, lambda x: F.concat(
        F.transform(x, lambda p: row(_PARAGRAPH, F.xxhash64(p))), F.array(row(_WHOLE, F.xxhash64(x))),
        F.transform(F.flatten(F.transform(x, sentences)), lambda s: row(_PART, F.xxhash64(s))))))


def link_quotations(messages: DataFrame, message_id: str = "message_id", sent: str = "sent", text: str = "text",
                    within: Sequence[str] = ()) -> DataFrame:
    """``(message_id, conversation_id, reply_to, depth, sent, text)`` for every message.

    A message replies to the latest message that it quotes at its outermost recognised level.
    A quotation belongs to the latest earlier message, in order of ``sent`` and id, that has
    the same paragraph among its own words, so turns that are said again and again keep their
    order. If an earlier message consists of just the paragraphs quoted at that level, it comes
    before those that share only some, and a shared paragraph before a shared sentence. With columns ``within`` (a mailbox or a list), only
    messages that agree in them are linked. Without them, a short turn such as "ok" that another
    conversation repeats in between is taken for the one quoted. ``conversation_id`` is the id of the message at the
    root, and ``depth`` the number of replies up to it. Ordered by depth and ``sent``, every
    message comes after the one it answers. ``text`` has the quoted lines taken out, and lines such as
    "On Monday, Ann wrote:" before them.

    Messages that quote nothing known begin a conversation. Null and empty texts are messages
    without words. Rows that repeat an id speak for one message and all stay; rows without an id
    have no conversation. Other columns are ignored.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    scope = [F.col(c).alias(f"within_{i}") for i, c in enumerate(within)]
    names = [f"within_{i}" for i in range(len(within))]
    parsed = messages.select(F.col(message_id).alias("message_id"), F.col(sent).alias("sent"), *scope,
                             _lines(text).alias("lines")).withColumn("lines", _without_introductions("lines")).withColumn("own", _at_level(F.col("lines"), F.lit(0)))
    levels = F.filter(F.array_distinct(F.transform("lines", lambda x: x["level"])), lambda x: x > 0)
    quoted = F.flatten(F.transform(levels, lambda level: _said_at(_at_level(F.col("lines"), level), level)))
    parsed = scratch.keep(parsed.select(
        "message_id", "sent", *names, F.btrim(F.regexp_replace("own", r"\n{3,}", "\n\n"), F.lit(" \t\n\x0b\f\r")).alias("text"),
        F.array_distinct(F.concat(_said_at(F.col("own"), F.lit(0)), quoted)).alias("passages")))

    known = parsed.where(F.col("message_id").isNotNull())
    first = known.groupBy("message_id").agg(F.min("sent").alias("first_sent"))
    known = spread_join(known, first, "message_id").withColumn("place", F.struct("first_sent", "message_id"))
    links = _latest_sayers(scratch, known, [*names, "kind", "passage"]).groupBy(
        F.col("place.message_id").alias("message_id")).agg(F.max(F.struct(-F.col("level"), "kind", "original")).alias("best")).select(
        "message_id", F.col("best.original.message_id").alias("reply_to"))
    threads = _roots(scratch, scratch.keep(links))
    return spread_join(parsed, threads, "message_id", "left").select(
        "message_id", F.coalesce("root", "message_id").alias("conversation_id"), "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "text")


def _latest_sayers(scratch: Scratch, known: DataFrame, passage: list[str]) -> DataFrame:
    """Quoted passages with their ``level``, ``place`` and ``original``, the last place before it that said the passage.

    Messages are cut into blocks in order of place. The last sayer is looked for in the same block, then
    among the last ones of earlier blocks, so no task has to read all uses of a frequent passage.
    """
    uses = scratch.keep(known.repartitionByRange("place").select(
        *[c for c in passage if c in known.columns], "place", F.spark_partition_id().alias("block"), F.inline("passages")))
    own = F.when(F.col("level") == 0, F.col("place"))
    # What a message quotes comes before what it says, so that no message is its own original.
    before = Window.partitionBy(*passage, "block").orderBy("place", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, -1)
    quoted = uses.withColumn("near", F.max(own).over(before)).where("level > 0")
    blocks = Window.partitionBy(*passage).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = uses.groupBy(*passage, "block").agg(F.max(own).alias("last")).select(
        *passage, "block", F.max("last").over(blocks).alias("far"))
    return spread_join(quoted, earlier, [*passage, "block"]).select(
        "level", "kind", "place", F.coalesce("near", "far").alias("original")).where("original is not null")


def _roots(scratch: Scratch, links: DataFrame) -> DataFrame:
    """``(message_id, reply_to, root, depth)``.

    Every round doubles how far up a message sees, and only messages that moved in the last one go on.
    """
    seen = links.select("message_id", "reply_to", F.col("reply_to").alias("root"), F.lit(1).alias("depth"),
                        F.lit(True).alias("moved"))
    while not seen.where("moved").isEmpty():
        above = seen.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        further = spread_join(seen.where("moved"), above, "root", "left").select(
            "message_id", "reply_to", F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved"))
        seen = scratch.keep(further.unionByName(seen.where("not moved")))
    return seen.drop("moved")
