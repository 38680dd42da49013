"""Data-quality views of the raw friendship edge list, before it is normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.functions.joins import spread_join


def _ids(members: DataFrame) -> DataFrame:
    return members.select("user_id").distinct()


def one_way_arcs(arcs: DataFrame) -> DataFrame:
    """Distinct arcs (no nulls or loops) whose reverse arc is absent."""
    a = arcs.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()
    rev = a.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return a.join(rev, ["src", "dst"], "left_anti")


def dangling_arcs(arcs: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct non-null arcs with an end that is no member, naming the unknown end(s)."""
    a = arcs.where(F.col("dst").isNotNull()).select("src", "dst").distinct()
    ids = _ids(members)
    ks = ids.select(F.col("user_id").alias("src"), F.lit(True).alias("src_known"))
    kd = ids.select(F.col("user_id").alias("dst"), F.lit(True).alias("dst_known"))
    j = spread_join(spread_join(a, ks, "src", "left"), kd, "dst", "left")
    s_missing = F.col("src_known").isNull()
    d_missing = F.col("dst_known").isNull()
    return j.where(s_missing | d_missing).select(
        "src", "dst",
        F.when(s_missing & d_missing, "both").when(s_missing, "src").otherwise("dst").alias("missing"),
    )


def edge_quality_report(arcs: DataFrame, members: DataFrame) -> DataFrame:
    """One row summarising the dirt: nulls, loops, repeats, one-way, dangling, and edges."""
    rows = arcs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dst").isNull(), 1)).alias("null_dst"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    distinct_rows = arcs.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    one_way = one_way_arcs(arcs).agg(F.count(F.lit(1)).alias("one_way"))
    dangling = dangling_arcs(arcs, members).agg(F.count(F.lit(1)).alias("dangling"))
    edges = (
        arcs.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return (
        rows.crossJoin(distinct_rows).crossJoin(one_way).crossJoin(dangling).crossJoin(edges)
        .select(
            F.col("rows").cast("long"), F.col("null_dst").cast("long"), F.col("self_loops").cast("long"),
            (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
            F.col("one_way").cast("long"), F.col("dangling").cast("long"), F.col("edges").cast("long"),
        )
    )


# Reference SQL (DuckDB).
ONE_WAY_ARCS_SQL = """WITH x AS (SELECT DISTINCT src, dst FROM friendships WHERE dst IS NOT NULL AND src <> dst)
SELECT src, dst FROM x WHERE NOT EXISTS (SELECT 1 FROM x y WHERE y.src = x.dst AND y.dst = x.src)"""
DANGLING_ARCS_SQL = """WITH x AS (SELECT DISTINCT src, dst FROM friendships WHERE dst IS NOT NULL),
ids AS (SELECT DISTINCT user_id FROM members),
j AS (SELECT src, dst, src IN (SELECT user_id FROM ids) AS sk, dst IN (SELECT user_id FROM ids) AS dk FROM x)
SELECT src, dst, CASE WHEN NOT sk AND NOT dk THEN 'both' WHEN NOT sk THEN 'src' ELSE 'dst' END AS missing
FROM j WHERE NOT sk OR NOT dk"""
EDGE_QUALITY_REPORT_SQL = f"""SELECT
 (SELECT count(*) FROM friendships)::BIGINT AS rows,
 (SELECT count(*) FROM friendships WHERE dst IS NULL)::BIGINT AS null_dst,
 (SELECT count(*) FROM friendships WHERE src = dst)::BIGINT AS self_loops,
 ((SELECT count(*) FROM friendships) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM friendships)))::BIGINT AS repeated,
 (SELECT count(*) FROM ({ONE_WAY_ARCS_SQL}))::BIGINT AS one_way,
 (SELECT count(*) FROM ({DANGLING_ARCS_SQL}))::BIGINT AS dangling,
 (SELECT count(*) FROM (SELECT DISTINCT least(src, dst), greatest(src, dst) FROM friendships
   WHERE dst IS NOT NULL AND src <> dst))::BIGINT AS edges"""
