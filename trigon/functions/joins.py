"""Joins that stay splittable when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns ``on`` in which both sides pass through a plain shuffle.

    A table that was just aggregated by the join key needs no further shuffle, and then
    adaptive execution cannot split a hot key on the other side. Joining on the key wrapped
    in a struct hides that partitioning, so each side is shuffled for the join itself and a
    skewed partition is split over several tasks. Null keys match each other. The result has
    the columns of ``left``, then those of ``right`` without the key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    other = right.select(*[F.col(k).alias(f"{k}__right") for k in keys],
                         *[c for c in right.columns if c not in keys])
    match = F.struct(*keys) == F.struct(*[F.col(f"{k}__right").alias(k) for k in keys])
    return left.join(other, match, how).drop(*[f"{k}__right" for k in keys])
