"""Toxicity scores from a logistic regression fitted by FTRL-proximal.

Features are hashed word n-grams: single words, the first letters of each word (so that unseen
endings are recognised), pairs of neighbours, and skip-grams that leave out one word between.
Each feature has its own learning rate, and the L1 penalty sets the weights of all but the
telling ones to exactly zero. What remains is small enough to send to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.pieces import cut, small_slices, text_bytes

#: Features are hashed to this many bits.
FEATURE_BITS = 20
#: Letters of a word that stand for its stem.
STEM = 4
#: Letters, digits and everything outside ASCII make words.
_IN_WORD = bytes(b >= 128 or chr(b).isalnum() for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashed features of all n-grams in ``texts``, repeats included."""
    data, rows = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    inside = np.frombuffer(data.tobytes().translate(_IN_WORD), np.uint8)
    starts = np.zeros(len(data), bool)
    starts[1:] = inside[1:] != inside[:-1]
    runs, first = cut(data, rows, starts)
    coded = runs.dictionary_encode()
    known = [w.as_py() for w in coded.dictionary]
    is_word = np.array([_IN_WORD[w[0]] for w in known], bool)
    whole = np.array([zlib.crc32(w) for w in known], np.uint64)
    stems = np.array([zlib.crc32(w.decode()[:STEM].encode()) for w in known], np.uint64)
    codes = np.asarray(coded.indices)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    if len(codes):
        keep = is_word[codes]
        codes, row = codes[keep], row[keep]
    word, stem = whole[codes], stems[codes]
    found = [(row, _hashed(word, 1)), (row, _hashed(stem, 2))]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        pair = word[:-gap] * np.uint64(0x100000001B3) + word[gap:]
        found.append((row[gap:][same], _hashed(pair[same], 2 + gap)))
    return np.concatenate([r for r, _ in found]), np.concatenate([f for _, f in found])


def _hashed(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def ftrl(examples: list[tuple[np.ndarray, int]], alpha: float, l1: float, epochs: int) -> ToxicityModel:
    """Fit binary features and a bias by FTRL-proximal, one example at a time."""
    beta, l2 = 1.0, 1.0
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    bias = 1 << FEATURE_BITS  # the last place; it is not pulled to zero

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == bias, 0.0, l1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - pull, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + np.where(at == bias, 0.0, l2))

    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    used = np.flatnonzero(np.abs(z[:bias]) > l1)
    return ToxicityModel(used, weights(used), float(weights(np.array([bias]))[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
        sample_rows: int = 20_000, alpha: float = 0.2, l1: float = 4.0, epochs: int = 4) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    FTRL learns from one example after another, so the fit is one task. ``sample_rows`` bounds
    what it reads: from more labelled rows than that, about so many are drawn by a hash of their
    id. Rows without an id or a label are passed over; an id that is labelled twice counts as
    toxic if either label says so. Without any labelled row, every score is close to 0.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 30)).alias("place")
    drawn = known.select("id", "label", place).where(F.col("place") < int(share * (1 << 30)))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").select(
        "place", "id", "label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in small_slices(pc.fill_null(batch["text"], "")):
                row, found = features(texts)
                pairs = np.unique(row << FEATURE_BITS | found)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) << FEATURE_BITS).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32))
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([part["place"], part["id"].cast(pa.string()), part["label"], lists],
                                                 ["place", "id", "label", "features"])

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(np.append(f, 1 << FEATURE_BITS).astype(np.int64), y)
                    for part in parts for f, y in zip(part["features"], part["label"])]
        if examples:
            model = ftrl(examples, alpha, l1, epochs)
            yield pd.DataFrame({"feature": np.append(model.features, -1), "weight": np.append(model.weights, model.bias)})

    weights = (rows.mapInArrow(extract, "place long, id string, label int, features array<int>")
               .repartition(1).sortWithinPartitions("place", "id")
               .mapInPandas(learn, "feature long, weight double").toPandas())
    if weights.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -35.0)
    is_bias = weights["feature"] == -1
    return ToxicityModel(weights["feature"][~is_bias].to_numpy(), weights["weight"][~is_bias].to_numpy(),
                         float(weights["weight"][is_bias].iloc[0]))


def score(model: ToxicityModel, text: str = "text") -> F.Column:
    """The probability, 0 to 1, that a text is toxic. Null and empty texts get the bias alone."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        sums = np.full(len(texts), model.bias)
        for start, part in small_slices(pc.fill_null(texts, "")):
            row, found = features(part)
            telling = weights[found] != 0
            pairs = np.unique(row[telling] << FEATURE_BITS | found[telling])
            sums[start:start + len(part)] += np.bincount(
                pairs >> FEATURE_BITS, weights[pairs & (1 << FEATURE_BITS) - 1], len(part))
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return of(F.col(text))
