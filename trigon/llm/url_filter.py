"""Judge page addresses by a list of sites and paths, through a blocked Bloom filter.

Every address is written as the few canonical prefixes that a listed entry could name: its host
and parent domains, each with the beginnings of its path. A Bloom filter of the listed entries
lets through only the prefixes that may be listed, without a shuffle. What passes meets the list
itself in an exact join, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> F.Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> F.Column:
    """From after the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bloom_words(entries: DataFrame, key: str, words: int) -> DataFrame:
    """A blocked Bloom filter of ``entries``: ``(block, bits)`` with one 64-bit word for each block.

    It has at most ``words`` rows however long the list is, so it can always be broadcast.
    """
    return entries.select(_block(key, words).alias("block"), _bits(key).alias("bits")).groupBy("block").agg(
        F.bit_or("bits").alias("bits"))


def _block(key: str, words: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: str) -> F.Column:
    """Four of 64 bits, chosen by a second hash."""
    mixed = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("bigint")
    for i in range(4):
        place = F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow", words: int = 1 << 17,
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    ``listed`` has the columns ``rule`` (a host, then a path that begins with ``/``) and
    ``verdict``. An entry covers its host and all subdomains where the page's path begins with
    the entry's. The longest entry wins, and of entries listed twice the smaller verdict. Pages
    that no entry covers get a null ``rule`` and the verdict ``default``; so do null addresses
    and those without ``://``, whose host and path are empty. Repeated and null page ids are
    judged row by row, and other columns are ignored.
    """
    entries = listed.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.min("verdict").alias("verdict"))
    shape = entries.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("path"),
    ).agg(F.max("labels").alias("labels"), F.collect_set("path").alias("paths")).first()
    rows = pages.select(F.col(page_id).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    addresses = rows.select("host", "path").where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"] or 1))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    starts = F.transform(F.filter(F.lit(shape["paths"]).cast("array<int>"), lambda n: n <= F.length("path")),
                         lambda n: F.substr("path", F.lit(1), n))
    named = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    prefixes = addresses.select("host", "path", F.explode(named).alias("rule"))
    filter_words = F.broadcast(bloom_words(entries, "rule", words))
    possible = (prefixes.withColumn("block", _block("rule", words)).join(filter_words, "block")
                .where(_bits("rule").bitwiseAND(F.col("bits")) == _bits("rule")).select("host", "path", "rule"))
    best = possible.join(entries, "rule").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return spread_join(rows, best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
