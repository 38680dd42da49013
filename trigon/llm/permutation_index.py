"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots, in order. Vectors that see the pivots in a similar
order are close to each other. Each vector is posted in the inverted files of its pivots together
with the pivot's place in its order. A query reads the files of its own pivots, adds up the
differences of places (the footrule distance), and compares only the best-ranked vectors exactly.

The index is cut into parts of bounded size that are searched side by side; every query meets
every part, in blocks of queries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigon.session import Scratch


def usable(vector: str) -> F.Column:
    """True for vectors with a length above zero and only finite components."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """Up to ``pivots`` distinct vectors, drawn by a hash of the id from a sample four times as large."""
    drawn = vectors.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id").limit(4 * pivots).collect()
    distinct = list(dict.fromkeys(tuple(row["vector"]) for row in drawn))
    return np.array(distinct[:pivots], float)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The numbers of each vector's ``places`` nearest pivots, nearest first."""
    away = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(away, axis=1, kind="stable")[:, :places]


class InvertedFiles:
    """The postings of one part of the index: for each pivot, the vectors that have it among their nearest."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, places: int):
        self.vectors, self.pivots, self.places = vectors, pivots, min(places, len(pivots))
        near = nearest_pivots(vectors, pivots, self.places)
        order = np.argsort(near, axis=None, kind="stable")
        self._vector = (order // self.places).astype(np.int32)
        self._place = (order % self.places).astype(np.int16)
        self._ends = np.searchsorted(near.ravel()[order], np.arange(len(pivots) + 1))

    def candidates(self, query: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors with the smallest footrule distance to ``query``.

        A pivot that only one side has counts as if it stood just behind the other's last place.
        """
        saved = np.zeros(len(self.vectors))
        for place, pivot in enumerate(nearest_pivots(query[None], self.pivots, self.places)[0]):
            files = slice(self._ends[pivot], self._ends[pivot + 1])
            there = self._place[files]
            saved[self._vector[files]] += 2 * self.places - place - there - np.abs(place - there)
        return np.argsort(-saved, kind="stable")[:count]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 512, places: int = 128,
            rerank: float = 0.35, part_rows: int = 20_000, query_block: int = 2_000) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` and ``vector``. The score is the Euclidean distance in double
    precision; ties go to the smaller id, and a query's own id is no candidate. Vectors that are
    null, zero or not finite take no part, nor do those without an id. ``rerank`` is the share of distinct vectors that is
    compared exactly; equal vectors are compared once, and all their ids count, so frequent
    copies crowd out nothing. A vector whose id repeats is posted once for each row. Vectors with
    more or fewer components than most in ``vectors`` have no distance to those and take no part.
    """
    scratch = Scratch(vectors.sparkSession, "permutation-index")
    whole, asked = (scratch.keep(table.where(F.col("vec_id").isNotNull() & usable("vector")).select(
        "vec_id", F.col("vector").cast("array<double>").alias("vector"))) for table in (vectors, queries))
    components = F.size("vector")
    usual = whole.groupBy(components.alias("components")).count().orderBy(F.desc("count"), "components").first()
    width, rows = usual or (0, 0)
    whole, asked = whole.where(components == width), asked.where(components == width)
    basis = choose_pivots(whole, pivots)
    parts, blocks = rows // part_rows + 1, asked.count() // query_block + 1
    posted = whole.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))

    def search(index: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if index.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = index.sort_values("vec_id")
        ids = index["vec_id"].to_numpy()
        distinct, copies = np.unique(np.stack(index["vector"].to_numpy()), axis=0, return_inverse=True)
        grouped = np.argsort(copies.ravel(), kind="stable")
        ends = np.searchsorted(copies.ravel()[grouped], np.arange(len(distinct) + 1))
        files = InvertedFiles(distinct, basis, places)
        found = [_rerank(files, ids[grouped], ends, query, vector, k, max(k + 1, int(rerank * len(distinct))))
                 for query, vector in zip(block["vec_id"], block["vector"])]
        return pd.concat(found)

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = posted.groupBy("part", "block").cogroup(sent.groupBy("part", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _rerank(files: InvertedFiles, ids: np.ndarray, ends: np.ndarray, query: int, vector: Sequence[float],
            k: int, count: int) -> pd.DataFrame:
    """The ``k`` nearest ids to ``query`` among its candidates, by exact distance and id."""
    near = files.candidates(np.asarray(vector), count)
    away = np.sqrt(((files.vectors[near] - vector) ** 2).sum(axis=1))
    first = np.lexsort((ids[ends[near]], away))[:k + 1]
    rows = [(away[i], vec_id) for i in first for vec_id in ids[ends[near[i]]:ends[near[i] + 1]][:k + 1] if vec_id != query]
    rows = sorted(rows)[:k]
    return pd.DataFrame({"query_id": query, "vec_id": [v for _, v in rows], "score": [s for s, _ in rows]})
