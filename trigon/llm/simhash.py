"""Near-duplicate groups by SimHash, joined through segment bit counts.

A 64-bit fingerprint is cut into 32 segments of two bits, and each segment is mapped to its
number of set bits. The Manhattan distance between two such vectors never exceeds the number of
differing bits, so it is a safe filter. The 32 counts are cut into groups of coordinates such
that two linked fingerprints are at most 1 apart in at least one group. That makes a grid join:
each group's counts name a cell, and a fingerprint looks in its own cell and in the cells one
step away. What meets there is verified on the fingerprints themselves.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.components import connected_components
from trigon.session import Scratch

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_SEGMENTS = 32
#: The low bit of every two-bit segment.
_LOW_BITS = 0x5555555555555555
#: Shingles whose bits are added up at once; bounds the memory that a very long text takes.
_BLOCK = 100_000


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Shorter texts are
    one shingle. A bit is set when more than half of the shingles' XXH64 hashes have it.
    """
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        stop = min(count, start + _BLOCK)
        runs = zip(*(words[start + i:stop + i] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle: int) -> F.Column:
    """The SimHash of a text column as a bigint column."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x.as_py(), shingle) for x in texts], pa.int64())

    return of(F.col(text))


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs ``(a, b)`` of distinct ``fp`` values that differ in 1 to ``max_distance`` bits.

    ``prints`` has one row for each distinct fingerprint.
    """
    groups = max_distance // 2 + 1  # one of them has a Manhattan distance of 1 at most
    low, high = F.col("fp").bitwiseAND(_LOW_BITS), F.shiftrightunsigned("fp", 1).bitwiseAND(_LOW_BITS)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells, steps = [], []
    for g in range(groups):
        first, last = g * _SEGMENTS // groups, (g + 1) * _SEGMENTS // groups
        mask = sum(3 << 2 * i for i in range(first, last))
        cell = F.col("counts").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        cells.append(F.struct(F.lit(g).alias("part"), cell.alias("cell")))
        # Two cells one step apart differ in the parity of their sum: only the even one looks around.
        around = F.flatten(F.transform(F.sequence(F.lit(2 * first), F.lit(2 * last - 2), F.lit(2)), lambda i: F.filter(
            F.array(F.when(_at(cell, i) < 2, cell.bitwiseXOR(_placed(1, i))),  # 0 to 1 or back
                    F.when(_at(cell, i) > 0, cell.bitwiseXOR(_placed(3, i)))),  # 1 to 2 or back
            lambda x: x.isNotNull())))
        odd = F.bit_count(cell.bitwiseAND(_LOW_BITS)) % 2 == 1
        reach = F.concat(F.array(cell), F.when(odd, F.array().cast("array<bigint>")).otherwise(around))
        steps.append(F.transform(reach, lambda x: F.struct(F.lit(g).alias("part"), x.alias("cell"))))
    base = prints.select("fp", counts.alias("counts"))
    home = base.select(F.col("fp").alias("b"), F.col("counts").alias("b_counts"), F.inline(F.array(*cells)))
    look = base.select(F.col("fp").alias("a"), F.col("counts").alias("a_counts"), F.inline(F.flatten(F.array(*steps))))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        look.join(home, ["part", "cell"])
        .where((F.col("a") != F.col("b")) & (_manhattan("a_counts", "b_counts") <= max_distance) & (apart <= max_distance))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def _placed(value: int, bit: F.Column) -> F.Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), bit)


def _at(cell: F.Column, bit: F.Column) -> F.Column:
    return F.call_function("shiftrightunsigned", cell, bit).bitwiseAND(F.lit(3).cast("bigint"))


def _manhattan(a: str, b: str) -> F.Column:
    """Sum of the differences of packed two-bit counts, each 0 to 2, without unpacking them."""
    differs = F.col(a).bitwiseXOR(F.col(b))
    low, high = differs.bitwiseAND(_LOW_BITS), F.shiftrightunsigned(differs, 1).bitwiseAND(_LOW_BITS)
    return F.bit_count(low) + 2 * F.bit_count(high) - 2 * F.bit_count(low.bitwiseAND(high))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group every row: ``(doc_id, fp, component_id)``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and so are equal ones;
    ``component_id`` is the smallest id that links reach. Texts without words have fingerprint 0
    and are linked like any other. Null ids are passed over when the smallest is chosen. An
    empty table gives an empty result. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.keep(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("fp")))
    return spread_join(rows, _groups(scratch, rows, max_distance), "fp").select("doc_id", "fp", "component_id")


def _groups(scratch: Scratch, rows: DataFrame, max_distance: int) -> DataFrame:
    """``(fp, component, component_id)`` for each distinct fingerprint; ``component`` is a fingerprint too."""
    prints = scratch.keep(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    members = scratch.keep(connected_components(fingerprint_links(prints, max_distance), "a", "b")
                           .withColumnRenamed("node", "fp"))
    labelled = prints.join(members, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = labelled.join(members.select("component").distinct(), "component", "left_semi").groupBy("component").agg(
        F.min("first_id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        "fp", "component", F.coalesce("component_id", "first_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    All columns are kept. Of rows that repeat the smallest id, or that all lack an id, one stays.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    content = F.xxhash64(text).alias("content")
    rows = scratch.keep(docs.select(F.col(doc_id).alias("doc_id"), content, fingerprint(text, shingle).alias("fp")))
    placed = spread_join(rows, _groups(scratch, rows, max_distance), "fp").where(
        F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Id and content together are the key of the documents' shuffle, so that no key is frequent.
    chosen = placed.groupBy("component").agg(F.min(F.struct("doc_id", "content")).alias("key")).select("key")
    whole = docs.select(F.struct(F.col(doc_id).alias("doc_id"), content).alias("key"), F.struct("*").alias("doc"))
    one = Window.partitionBy("key").orderBy(F.lit(0))
    return whole.join(chosen, "key").withColumn("place", F.row_number().over(one)).where("place = 1").select("doc.*")
