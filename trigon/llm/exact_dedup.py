"""Exact de-duplication that takes very frequent texts out of the shuffle.

A Misra-Gries summary over text digests finds the few digests that may hold a large share of
all rows. Their exact winners are counted once, with map-side combining, and broadcast, so
copies of a frequent text are judged where they are read. Only the other digests are shuffled,
and none of those can fill a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.session import Scratch


def text_digest(text: str) -> F.Column:
    """SHA-256 of a text column in lower-case hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def misra_gries(parts: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Summarise one partition's ``digest`` values in at most ``counters`` lower-bound counts.

    A value seen ``f`` times among ``n`` rows keeps a count of at least ``f - n / counters``.
    """
    kept = pd.Series(dtype="int64")
    for part in parts:
        kept = kept.add(part["digest"].value_counts(), fill_value=0).astype("int64")
        if len(kept) > counters:
            kept = kept - kept.nlargest(counters + 1).iloc[-1]
            kept = kept[kept > 0]
    yield pd.DataFrame({"digest": kept.index.astype(str), "seen": kept.to_numpy()})


def frequent_winners(rows: DataFrame, order: list[str], share: float | None = None) -> DataFrame:
    """``(digest, keep, group_size)`` of every digest that holds at least ``share`` of ``rows``.

    By default that is half of an average shuffle partition, and never more than 1 in 500.

    ``keep`` is the struct of the ``order`` columns of the winning row. There are at most
    ``1 / share`` such digests, so the table is safe to broadcast at every input size.
    """
    share = share or 1 / max(500, 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    total = rows.count()
    counters = int(4 / share)
    candidates = (
        rows.select("digest")
        .mapInPandas(lambda parts: misra_gries(parts, counters), "digest string, seen long")
        .groupBy("digest").agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= total * share / 2)
        .select("digest")
    )
    return (
        rows.join(F.broadcast(candidates), "digest")
        .groupBy("digest").agg(F.max(F.struct(*order)).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= total * share)
    )


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every row: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Rows are duplicates when their texts are byte for byte the same. The row with the largest
    id stays; a null id loses to any other. Of rows that repeat the winning id as well, exactly
    one stays. Null texts count as empty, and all empty texts form one group. An empty table
    gives an empty result. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = scratch.keep(docs.select(
        F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    winners = scratch.keep(frequent_winners(rows, ["doc_id", "row"]))
    common = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "doc_id", "row", F.max(F.struct("doc_id", "row")).over(group).alias("keep"),
        F.count(F.lit(1)).over(group).alias("group_size"))
    return common.unionByName(rest).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without exact copies, with all its columns; the same rows stay as in ``mark_duplicates``.

    Copies of frequent texts are removed before the shuffle; the others meet their winner in a
    shuffle by digest.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"), F.struct("*").alias("doc"))
    winners = Scratch(docs.sparkSession, "exact-dedup").keep(
        frequent_winners(rows.select("doc_id", "digest"), ["doc_id"]))
    left = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep.doc_id")))
    best = Window.partitionBy("digest").orderBy(F.col("doc_id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(best)).where("place = 1").select("doc.*")


# Reference SQL (DuckDB) over ``documents``: the verdict on every row.
MARK_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
