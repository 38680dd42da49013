"""Shards of near-equal size by sampled splitters.

Records are put in an order by a hash of their text, so equal texts stand together. Splitters
come from a sample in which a record's chance grows with its size, so the ranges between them
hold about equal numbers of bytes. Very frequent texts make their range overfull. They are taken
out and given to the emptiest shards, each as a whole if a shard can hold it. The exact sizes of
all ranges then give every other record its place in the whole order, and these records fill
the shards up to the same level.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trigon.session import Scratch


def shard_by_size(docs: DataFrame, shards: int = 8, ranges: int = 1024, oversample: int = 50,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row, with shards of near-equal bytes.

    The size is the text's UTF-8 length plus 1; a null text has size 1. Slots number a shard's
    records from 0 without gaps. Equal texts share a shard, unless they hold more bytes than an
    even shard; then they are spread over as few shards as can hold them. Repeated and null ids are records like any other, an empty
    table gives an empty result, and other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scratch = Scratch(docs.sparkSession, "sharding")
    rows = scratch.keep(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("key"), F.monotonically_increasing_id().alias("row")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    limits = _splitters(rows, total, ranges, oversample)
    ranged = rows.withColumn("range", _reached(limits, F.col("key")))
    even = 1.5 * total / ranges or 1.0
    parts = scratch.keep(ranged.groupBy("range").agg(F.greatest(F.ceil(F.sum("size") / even), F.lit(1)).alias("parts")))
    # A text with more than ``even`` bytes makes its range overfull, and there is room for few of them.
    frequent = ranged.join(F.broadcast(parts.where("parts > 1")), "range").groupBy("key").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records")).where(F.col("bytes") > even).collect()
    homes = json.dumps(_homes(frequent, total / shards, shards, even, ranges))
    homes = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(homes), "array<struct<key: bigint, first: int, homes: array<int>>>")))

    # Records of a frequent text have a ``home``; each of its cells is a range of its own after the others.
    spot = F.pmod(F.xxhash64("row"), F.size("homes")).cast("int")
    placed = ranged.join(F.broadcast(parts), "range").join(F.broadcast(homes), "key", "left").select(
        "doc_id", "size", "text_crc32", "key", "row", F.get("homes", spot).alias("home"),
        F.coalesce(F.col("first") + spot, "range").alias("range"),
        F.when(F.col("first").isNull(), F.pmod(F.xxhash64("key"), "parts")).otherwise(0).alias("part"))
    cells = scratch.keep(placed.groupBy("home", "range", "part").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records")))
    taken = dict(cells.where("home is not null").groupBy("home").agg(F.sum("bytes")).collect())
    bounds = _bounds([taken.get(shard, 0) for shard in range(shards)], total)
    earlier = Window.orderBy(F.col("home").asc_nulls_first(), "range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("range", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before"))
    cell = Window.partitionBy("range", "part").orderBy("key", "row")
    same = Window.partitionBy("range", "part", "key").orderBy("row")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sharded = scratch.keep(
        placed.join(F.broadcast(offsets), ["range", "part"])
        .withColumn("begins", F.col("bytes_before") + F.sum("size").over(cell.rowsBetween(
            Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("place", F.col("records_before") + F.row_number().over(cell))
        .withColumn("middle", F.first("begins").over(same) + F.floor(F.sum("size").over(every) / 2))
        .select("doc_id", "size", "text_crc32", "place", F.col("home").isNotNull().alias("frequent"),
                F.coalesce("home", _reached(bounds, F.col("middle"))).alias("shard")))
    # In each shard, frequent texts come after the others.
    heads = sharded.groupBy("shard", "frequent").agg(F.min("place").alias("head"), F.count(F.lit(1)).alias("records"))
    others = Window.partitionBy("shard").orderBy("frequent").rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select("shard", "frequent", (F.col("head") - F.coalesce(F.sum("records").over(others), F.lit(0))).alias("head"))
    return sharded.join(F.broadcast(heads), ["shard", "frequent"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("head")).alias("slot"))


def _homes(frequent: Iterable[Row], room: float, shards: int, even: float, first: int) -> list[dict]:
    """Shards for each frequent text, largest first: for each of its cells of about ``even`` bytes, the shard.

    Cells are numbered from ``first``. A text that one shard can hold has all its cells there.
    """
    homes, filled = [], [(0.0, shard) for shard in range(shards)]
    for text in sorted(frequent, key=lambda x: (-x.bytes, x.key)):
        pieces = min(-int(-text.bytes // room), text.records, shards)
        cells = -int(-text.bytes // (pieces * even))
        emptiest = [heapq.heappop(filled) for _ in range(pieces)]
        for used, shard in emptiest:
            heapq.heappush(filled, (used + text.bytes / pieces, shard))
        homes.append({"key": text.key, "first": first, "homes": [shard for _, shard in emptiest for _ in range(cells)]})
        first += pieces * cells
    return homes


def _bounds(taken: Sequence[int], total: int) -> list[int]:
    """Where each shard but the first begins among the other records, so that they fill all shards to one level."""
    rest, level = total - sum(taken), 0.0
    for count, used in enumerate(sorted(taken), 1):
        if count > 1 and used >= level:
            break
        level = (rest + sum(sorted(taken)[:count])) / count
    return [round(x) for x in accumulate(max(0.0, level - used) for used in taken)][:-1]


def _splitters(rows: DataFrame, total: int, ranges: int, oversample: int) -> list[int]:
    """``ranges - 1`` quantiles of the keys of about ``ranges * oversample`` records drawn by size."""
    chance = F.pmod(F.xxhash64("row", F.lit("splitters")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    times = F.floor(F.col("size") * (ranges * oversample / max(1, total)) + chance)
    drawn = rows.select("key", times.alias("times")).where("times > 0").select(
        "key", F.explode(F.sequence(F.lit(1).cast("bigint"), "times")))
    quantiles = [i / ranges for i in range(1, ranges)]
    return drawn.agg(F.percentile_approx("key", quantiles, 10 * ranges)).first()[0] or []


def _reached(limits: list[int], key: F.Column, step: int = 32) -> F.Column:
    """How many of the sorted ``limits`` are at most ``key``: first among every 32nd, then from there on."""
    every = F.split(F.lit(",".join(map(str, limits[::step]))), ",").cast("array<bigint>")
    whole = F.split(F.lit(",".join(map(str, limits))), ",").cast("array<bigint>")
    if not limits:
        return F.lit(0)
    skipped = F.greatest(F.size(F.filter(every, lambda x: x <= key)) - 1, F.lit(0)) * step
    return skipped + F.size(F.filter(F.slice(whole, skipped + 1, F.lit(step)), lambda x: x <= key))
