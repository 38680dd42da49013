"""Pack documents into training sequences of several permitted lengths.

Best-fit decreasing over all permitted lengths at once: an item goes into the open bin that it
fills best. If none has room, a new bin opens. Its size is the one with the least cost for each
token that it will hold, counting the items still to be placed that would fit beside this one. At
the end every bin is cut down to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.byte_bpe import token_ids
from trigon.session import Scratch


def token_count(text: str, ranks: bytes) -> F.Column:
    """How many tokens a text column has under a rank file's vocabulary; null texts have none."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([len(token_ids(x.as_py() or "", ranks)) for x in texts], pa.int64())

    return of(F.col(text))


def training_cost(size: int, width: int = 2048) -> float:
    """Relative cost of training on a sequence of ``size`` tokens.

    The layers cost the same for every token; attention adds to that in proportion to the
    sequence's length, by one part in six times the model's ``width``.
    """
    return size * (1 + size / (6 * width))


def best_fit(lengths: Sequence[int], sizes: Sequence[int], costs: Sequence[float]) -> list[tuple[int, int, int]]:
    """Place items of ``lengths``, longest first: ``(bin, offset, bin size)`` for each.

    ``sizes`` are the permitted bin sizes and ``costs`` what a bin of each costs. An item must
    fit the largest size. Ties go to the oldest bin with that much room, and to the larger size.
    """
    falling = [-length for length in lengths]

    def held(item: int, size: int) -> int:
        """Tokens in a bin opened for ``item`` after the longest later items that still fit."""
        used, at = lengths[item], item + 1
        while (at := bisect_left(falling, used - size, at)) < len(lengths):
            used += lengths[at]
            at += 1
        return used

    room: list[tuple[int, int]] = []  # (room left, bin), in order
    used, places = [], []
    for item, length in enumerate(lengths):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left = -min((cost / held(item, size), -size) for size, cost in zip(sizes, costs) if size >= length)[1]
            number = len(used)
            used.append(0)
        places.append((number, used[number]))
        used[number] += length
        if left > length:
            insort(room, (left - length, number))
    final = [min((cost, size) for size, cost in zip(sizes, costs) if size >= total)[1] for total in used]
    return [(number, offset, final[number]) for number, offset in places]


def pack_documents(docs: DataFrame, length: F.Column, sizes: Sequence[int] = (1024, 2048, 4096, 8192),
                   costs: Sequence[float] | None = None, group_items: int = 50_000,
                   doc_id: str = "doc_id") -> DataFrame:
    """Where every document's tokens go: ``(doc_id, start, length, bin_id, position, bin_size)``.

    ``length`` is a column expression for a document's number of tokens. One row stands for the
    tokens from ``start`` on that lie at ``position`` of bin ``bin_id``. A document longer than
    the largest size fills whole bins of that size first, and its rest is packed like any other.
    A bin of each size costs its ``training_cost`` if ``costs`` are not given. Documents without tokens (null or empty
    text) have one row of length 0 and no bin. Repeated rows are packed each for itself.

    The rests are packed in random groups of about ``group_items``, so that a task's work is
    bounded; a group leaves at most a few bins half empty. Other columns are ignored.
    """
    sizes = sorted(sizes)
    prices = list(costs or map(training_cost, sizes))
    largest = sizes[-1]
    items = Scratch(docs.sparkSession, "packing").keep(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(length, F.lit(0)).cast("long").alias("tokens"),
        F.monotonically_increasing_id().alias("row")))
    groups = items.count() // group_items + 1
    whole = F.floor(F.col("tokens") / largest)
    full = items.where(whole > 0).select("doc_id", "row", F.explode(F.sequence(F.lit(0), whole - 1)).alias("part")).select(
        "doc_id", (F.col("part") * largest).alias("start"), F.lit(largest).cast("long").alias("length"),
        F.concat_ws("-", F.lit("full"), "row", "part").alias("bin_id"), F.lit(0).cast("long").alias("position"),
        F.lit(largest).cast("long").alias("bin_size"))
    none = items.where("tokens = 0").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"),
        F.lit(None).cast("string").alias("bin_id"), F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("long").alias("bin_size"))
    rest = items.select("doc_id", (whole * largest).alias("start"), (F.col("tokens") % largest).alias("length"), "row",
                        F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")).where("length > 0")

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "row"], ascending=[False, True])
        places = best_fit(part["length"].tolist(), sizes, prices)
        bins, positions, chosen = zip(*places)
        group = part["group"].iloc[0]
        return part[["doc_id", "start", "length"]].assign(
            bin_id=[f"{group}-{b}" for b in bins], position=positions, bin_size=chosen)

    packed = rest.groupBy("group").applyInPandas(pack, full.schema)
    return packed.unionByName(full).unionByName(none)
