"""How often each shape of four connected accounts occurs.

Four nodes form one of six connected shapes: star, path, cycle, paw (a triangle with a tail),
diamond (a clique less one edge) and clique. Only 4-cycles and 4-cliques are searched. The other
shapes follow from degrees and from the number of triangles at each edge: these give how often
a shape occurs anywhere, also as part of a denser one, and the denser ones are then subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join
from trigon.operators.cliques import count_cliques
from trigon.operators.graph import degrees_of, oriented, simple_edges, with_degrees
from trigon.operators.triangles import edge_support_of
from trigon.session import Scratch

_WIDE = "decimal(38,0)"


def _total(value: F.Column, name: str) -> F.Column:
    return F.coalesce(F.sum(value.cast(_WIDE)), F.lit(0)).cast(_WIDE).alias(name)


def four_cycles_of(edges: DataFrame) -> DataFrame:
    """One row ``cycles``: closed walks over four distinct nodes, chords allowed, each counted once.

    A cycle is found at its highest-ranked node ``top``: two of its lower-ranked neighbours lead to
    the same node across. A node with many neighbours has few that rank above it, so it
    gives few paths for each neighbour.
    """
    ranked = oriented(edges)
    up = ranked.select(F.col("src").alias("mid"), F.struct(F.col("dst_degree").alias("d"), F.col("dst").alias("n")).alias("top"))
    down = ranked.select(F.col("dst").alias("mid"), F.struct(F.col("src_degree").alias("d"), F.col("src").alias("n")).alias("top"))
    across = up.unionByName(down).withColumnRenamed("top", "across")
    paths = spread_join(across, up, "mid").where(F.col("across") < F.col("top"))
    pairs = paths.groupBy(F.col("top.n").alias("top"), F.col("across.n").alias("across")).agg(F.count(F.lit(1)).alias("mids"))
    return pairs.agg(_total(F.expr("mids * (mids - 1) div 2"), "cycles"))


def four_node_patterns(arcs: DataFrame) -> DataFrame:
    """``(shape, sets)``: how many sets of four nodes have each connected shape; always six rows.

    A set counts once, under the shape that all edges among its nodes form.
    """
    scratch = Scratch(arcs.sparkSession, "patterns")
    edges = scratch.keep(simple_edges(arcs))
    degrees = scratch.keep(degrees_of(edges))
    supported = with_degrees(edges, degrees).join(edge_support_of(edges), ["u", "v"])
    s, du, dv = F.col("support"), F.col("u_degree"), F.col("v_degree")
    by_edge = supported.agg(
        _total((du - 1).cast("decimal(19,0)") * (dv - 1).cast("decimal(19,0)") - s, "paths"),
        _total(s * (du + dv - 4), "tails"),
        _total(F.expr("support * (support - 1) div 2"), "diamonds"))
    triples = F.expr("degree * (degree - 1) div 2").cast("decimal(19,0)") * (F.col("degree") - 2).cast("decimal(19,0)")
    by_node = degrees.agg(_total(triples, "stars"))
    counts = by_edge.crossJoin(by_node).crossJoin(four_cycles_of(edges)).crossJoin(count_cliques(edges, 4))
    exact = (
        counts.withColumn("clique", F.col("cliques").cast(_WIDE))
        .withColumn("diamond", F.expr("diamonds - 6 * clique").cast(_WIDE))
        .withColumn("paw", F.expr("tails / 2 - 4 * diamond - 12 * clique").cast(_WIDE))
        .withColumn("cycle", F.expr("cycles - diamond - 3 * clique").cast(_WIDE))
        .withColumn("path", F.expr("paths - 4 * cycle - 2 * paw - 6 * diamond - 12 * clique").cast(_WIDE))
        .withColumn("star", F.expr("stars / 3 - paw - 2 * diamond - 4 * clique").cast(_WIDE))
    )
    shapes = ["star", "path", "cycle", "paw", "diamond", "clique"]
    return exact.select(F.inline(F.array(*[F.struct(F.lit(x).alias("shape"), F.col(x).alias("sets")) for x in shapes])))
