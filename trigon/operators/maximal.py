"""Maximal cliques: the groups of mutual friends that nobody else could join.

Every clique is searched for from its lowest-ranked node, the apex, among the apex's forward
neighbours. Such a neighbourhood has at most sqrt(2m) nodes however popular the apex is, and a
backtracking search with pivots lists the cliques in it that no other forward neighbour extends.

A node that still extends one of them ranks below the apex. It has then all members among its own
forward neighbours, which the triangle engine has intersected already: for the extending node
``b`` and the apex ``a``, the list ``common`` of both holds all other members. Cliques and lists
meet by their two lowest-ranked members, and lists that say the same are sent once. So the many
friends of a hub never meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.operators.graph import simple_edges
from trigon.operators.triangles import closures_of
from trigon.session import Scratch


def maximal_sets(adjacent: list[int]) -> Iterator[int]:
    """Bit sets of the maximal cliques of a small graph, given each node's neighbours as a bit set."""
    open_sets = [(0, (1 << len(adjacent)) - 1, 0)]  # chosen, may still join, would extend but was tried before
    while open_sets:
        chosen, left, tried = open_sets.pop()
        if not left:
            if not tried:
                yield chosen
            continue
        pivot = max(_members(left | tried), key=lambda node: (adjacent[node] & left).bit_count())
        for node in _members(left & ~adjacent[pivot]):
            open_sets.append((chosen | 1 << node, left & adjacent[node], tried & adjacent[node]))
            left ^= 1 << node
            tried |= 1 << node


def _members(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _search(batches: Iterator[pa.RecordBatch], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """From each apex with its closed edges to rows ``(apex, low, others)``, one for each clique."""
    found = []
    for batch in batches:
        for apex, edges in zip(batch["apex"].to_pylist(), batch["edges"].to_pylist()):
            nodes = sorted({n for edge in edges for n in (edge["mid"], *edge["common"])})
            at = {node: i for i, node in enumerate(nodes)}
            higher, adjacent = [0] * len(nodes), [0] * len(nodes)
            for edge in edges:
                mid = at[edge["mid"]]
                for other in edge["common"]:
                    higher[mid] |= 1 << at[other]
                    adjacent[mid] |= 1 << at[other]
                    adjacent[at[other]] |= 1 << mid
            for members in maximal_sets(adjacent):
                low = next(i for i in _members(members) if members & ~higher[i] == 1 << i)
                found.append((apex, nodes[low], [nodes[i] for i in _members(members) if i != low]))
                if len(found) == rows:
                    yield _batch(found)
                    found = []
    if found:
        yield _batch(found)


def _batch(found: list[tuple[int, int, list[int]]]) -> pa.RecordBatch:
    apex, low, others = zip(*found)
    return pa.RecordBatch.from_arrays(
        [pa.array(apex, pa.int64()), pa.array(low, pa.int64()), pa.array(others, pa.list_(pa.int64()))], ["apex", "low", "others"])


def maximal_cliques(arcs: DataFrame) -> DataFrame:
    """``(members, size)`` of every maximal clique of three or more nodes of G, ids ascending.

    A graph can have exponentially many maximal cliques in the size of its densest part; they are
    written out as they are found.
    """
    edges = simple_edges(arcs)
    closures = Scratch(arcs.sparkSession, "maximal-cliques").keep(
        closures_of(edges).where(F.size("common") > 0).select("apex", "mid", "common"))
    candidates = closures.groupBy("apex").agg(F.collect_list(F.struct("mid", "common")).alias("edges")).mapInArrow(
        _search, "apex long, low long, others array<long>")
    lists = closures.select(F.col("mid").alias("apex"), "common", F.posexplode("common").alias("pos", "low"))
    n = F.size("common")
    extenders = lists.where(F.col("pos") < n - 1).select(
        F.col("apex").alias("a"), F.col("low").alias("l"),
        F.slice("common", F.col("pos") + 2, n - F.col("pos") - 1).alias("shared")).distinct()
    extended = ((F.col("apex") == F.col("a")) & (F.col("low") == F.col("l"))
                & (F.size(F.array_except("others", "shared")) == 0))
    members = F.sort_array(F.concat(F.array("apex", "low"), "others"))
    return candidates.join(extenders, extended, "left_anti").select(members.alias("members")).withColumn(
        "size", F.size("members"))
