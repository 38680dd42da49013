"""Triangle figures on arcs exactly as given, multiplicities included.

These reproduce the classic three-round MapReduce job on an arc list that was assumed to be
clean: degree counts rows by source (loops and repeats included), arcs into a node that is
never a source are dropped, and backward arcs are dropped rather than flipped. Repeating
every row r times multiplies the total by r³; one-way input undercounts. Use them to
reconcile figures with that job; :mod:`trigon.operators.triangles` gives the true counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.ids import rank_before
from trigon.functions.joins import spread_join


def forward_multiset(arcs: DataFrame) -> DataFrame:
    """``(src, dst, src_degree, dst_degree, c)``: forward arcs with their row multiplicity."""
    rows = arcs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    deg = rows.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    counted = rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    ds = deg.select(F.col("src"), F.col("degree").alias("src_degree"))
    dd = deg.select(F.col("src").alias("dst"), F.col("degree").alias("dst_degree"))
    kept = spread_join(spread_join(counted, ds, "src"), dd, "dst")
    return kept.where(rank_before("src_degree", "src", "dst_degree", "dst")).select(
        "src", "dst", "src_degree", "dst_degree", "c"
    )


def _weighted_closures(arcs: DataFrame) -> DataFrame:
    f = forward_multiset(arcs)
    a = f.select(F.col("src").alias("apex"), F.col("src_degree").alias("degree"),
                 F.col("dst").alias("x"), F.col("dst_degree").alias("xd"), F.col("c").alias("cx"))
    b = f.select(F.col("src").alias("apex"), F.col("dst").alias("y"),
                 F.col("dst_degree").alias("yd"), F.col("c").alias("cy"))
    w = a.join(b, "apex").where(rank_before("xd", "x", "yd", "y"))
    close = f.select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("c").alias("cxy"))
    return w.join(close, ["x", "y"]).select("apex", "degree", (F.col("cx") * F.col("cy") * F.col("cxy")).alias("t"))


def triangle_count_raw(arcs: DataFrame) -> DataFrame:
    """The total as the classic job computes it on the rows exactly as given."""
    return _weighted_closures(arcs).agg(F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("triangles"))


def apex_triangle_counts_raw(arcs: DataFrame) -> DataFrame:
    """Per-apex figures as the classic job computes them, multiplicities included."""
    return (
        _weighted_closures(arcs)
        .groupBy("apex")
        .agg(F.first("degree").alias("degree"), F.sum("t").cast("long").alias("triangles"))
        .where(F.col("triangles") > 0)
    )


# Reference SQL (DuckDB) over ``friendships`` with the rows as given.
RAW_CTES = """
r AS (SELECT src, dst FROM friendships WHERE src IS NOT NULL AND dst IS NOT NULL),
dg AS (SELECT src AS node, count(*) AS degree FROM r GROUP BY src),
f AS (SELECT r.src, r.dst, s.degree AS sd, t.degree AS td FROM r JOIN dg s ON s.node = r.src
      JOIN dg t ON t.node = r.dst WHERE (s.degree, r.src) < (t.degree, r.dst)),
tw AS (SELECT a.src AS apex, a.sd AS degree, a.dst AS x, b.dst AS y FROM f a JOIN f b ON a.src = b.src
       WHERE (a.td, a.dst) < (b.td, b.dst)),
tt AS (SELECT tw.apex, tw.degree FROM tw JOIN f ON f.src = tw.x AND f.dst = tw.y)
"""
TRIANGLE_COUNT_RAW_SQL = f"WITH {RAW_CTES} SELECT count(*)::BIGINT AS triangles FROM tt"
APEX_TRIANGLE_COUNTS_RAW_SQL = f"WITH {RAW_CTES} SELECT apex, degree, count(*)::BIGINT AS triangles FROM tt GROUP BY apex, degree"
