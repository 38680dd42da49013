"""What each document filter removes, for every order in which the filters can run.

A document is described by the set of filters that it fails. Whatever the order, the first
failed filter removes it. All orders that begin alike are neighbours in the lexicographic list of
orders (their Lehmer ranks form an interval), so a set of failed filters adds its count at the
beginning of a few intervals and takes it off at their ends. Running sums over the ranks then give
the removals of every order at once. No document is looked at more than once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.session import Scratch

#: A run of ASCII white space.
_SPACES = r"[ \t-\r]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The filters of ``document_failures``, by letter.
FILTERS = "ABCDE"


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """``(mask, step, start, stop)``: in the orders ranked from ``start`` to before ``stop``, the
    filter at ``step`` (from 1) removes what fails exactly the filters of ``mask``."""
    for step in range(1, filters + 1):
        for first in permutations(range(filters), step):
            start = sum((f - sum(g < f for g in first[:i])) * factorial(filters - 1 - i) for i, f in enumerate(first))
            later = [1 << f for f in range(filters) if f not in first]
            for chosen in range(1 << len(later)):
                mask = (1 << first[-1]) + sum(bit for i, bit in enumerate(later) if chosen >> i & 1)
                yield mask, step, start, start + factorial(filters - step)


def removals_by_order(failures: DataFrame, filters: str, part: str = "part", mask: str = "mask",
                      rows: str = "documents", marks: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step of that order.

    ``failures`` counts rows: ``part``, ``mask`` (bit ``i`` is set where the ``i``-th letter of
    ``filters`` is failed), ``rows`` and any further counts ``marks``. A mask may occur several
    times. The result has ``filter_order``, ``step`` and, within the part: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter, but were removed before), ``unique_fails``
    (fail no other filter), ``<mark>_lost`` for each mark and ``shapley``, what the step's filter
    removes in all orders together. An empty table gives an empty result.
    """
    spark, n = failures.sparkSession, len(filters)
    counted = failures.groupBy(F.col(part).alias("part"), F.col(mask).cast("int").alias("mask")).agg(
        F.sum(rows).alias("removed"), *[F.sum(m).alias(f"{m}_lost") for m in marks])
    counted = Scratch(spark, "filter-audit").keep(counted)
    sums = ["removed", *[f"{m}_lost" for m in marks]]

    intervals = spark.createDataFrame(list(removal_intervals(n)), "mask int, step int, start int, stop int")
    ends = counted.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(F.array(
        F.struct(F.col("start").alias("rank"), *sums),
        F.struct(F.col("stop").alias("rank"), *[(-F.col(s)).alias(s) for s in sums]))))
    orders = spark.createDataFrame(
        [(rank, step, filters.index(letter), "".join(order)) for rank, order in enumerate(permutations(filters))
         for step, letter in enumerate(order, 1)], "rank int, step int, filter int, filter_order string")
    each_step = counted.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    nothing = each_step.select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"),
        *[F.lit(0).cast("long").alias(s) for s in sums])
    along = Window.partitionBy("part", "step").orderBy("rank")
    steps = ends.unionByName(nothing).groupBy("part", "step", "rank").agg(*[F.sum(s).alias(s) for s in sums]).select(
        "part", "step", "rank", *[F.sum(s).over(along).alias(s) for s in sums])

    def total(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("removed"))), F.lit(0))

    totals = counted.groupBy("part").agg(
        F.sum("removed").alias("all"),
        F.array(*[total(F.col("mask").bitwiseAND(1 << f) > 0) for f in range(n)]).alias("failing"),
        F.array(*[total(F.col("mask") == 1 << f) for f in range(n)]).alias("only"))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return (steps.join(F.broadcast(orders), ["rank", "step"]).join(totals, "part").select(
        "part", "filter_order", "step",
        (F.col("all") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("failing")[F.col("filter")] - F.col("removed")).alias("redundant"),
        F.col("only")[F.col("filter")].alias("unique_fails"), *sums[1:],
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")))


def document_failures(docs: DataFrame, labels: DataFrame, part: str = "source", doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """How many documents of each part fail each set of the five filters: ``(part, mask, documents, good, toxic)``.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more than 2 % of the
    characters are A-Z. D: one of ``# $ % & * |`` occurs. E: the same text has a smaller id. Words
    are what ASCII white space separates. ``good`` and ``toxic`` count the documents with
    ``quality`` 1 and ``toxic`` 1 in ``labels``; a document that is labelled twice counts if either
    label says so.

    Null texts count as empty and a null part as an empty string. Of rows that repeat both id and
    text, all but one fail E, and a null id counts as larger than any other. Copies of a text are
    counted before they are shuffled, so a frequent text is no burden.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, _SPACES), "")
    seen = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(whole, 256).alias("digest"), words.alias("words"), F.length(whole).alias("length"),
        (F.length(whole) - F.length(F.translate(whole, _CAPITALS, ""))).alias("capitals"),
        whole.rlike(r"[#$%&*|]").alias("marked"))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    conditions = [n < 200, 100 * distinct < 50 * n, 100 * F.col("capitals").cast("long") > 2 * F.col("length"), F.col("marked")]
    mask = sum((c.cast("int") * (1 << i) for i, c in enumerate(conditions)), F.lit(0))
    named = labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = seen.select("doc_id", "part", "digest", mask.alias("mask")).join(named, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts differ in nothing but these columns, so one row stands for many copies.
    alike = rows.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"))
    oldest = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    original = (F.row_number().over(oldest) == 1).cast("long")
    split = alike.withColumn("original", original).select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", F.col("original").alias("documents")),
        F.struct((F.col("mask") + (1 << 4)).alias("mask"), (F.col("copies") - F.col("original")).alias("documents")))))
    return split.groupBy("part", "mask").agg(
        F.sum("documents").alias("documents"), F.sum(F.col("good") * F.col("documents")).alias("good"),
        F.sum(F.col("toxic") * F.col("documents")).alias("toxic"))
