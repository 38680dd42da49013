"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is the look of the line and of its neighbours,
and lines of one kind tend to follow each other. Only documents are labelled: a good document
has no bad line, a bad one has at least one, and nobody says which. The field is fitted to just
that: it makes "all lines are good" likely for good documents and unlikely for bad ones.
Forward-backward then gives each line's chance of being good, and a document's quality is the
average over its lines, weighted by their length and turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.pieces import cut, small_slices, text_bytes

#: Kinds of bytes that are counted in a line: lower case, capitals, digits, white space, marks of
#: ordinary sentences, marks of emphasis, other ASCII marks, control characters, anything else.
_KINDS = 9
_KIND = np.array([7 if b < 32 and b not in range(9, 14) else 8 if b >= 128 else 0 if chr(b).islower() else
                  1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if chr(b).isspace() else
                  4 if chr(b) in ".,;:'\"-()" else 5 if chr(b) in "!?" else 6 for b in range(256)], np.uint8)
#: Numbers that describe a line by itself.
LOOKS = _KINDS + 7


@dataclass(frozen=True)
class QualityModel:
    """Weights of a line being bad, log-weights of turning bad and good again, and the calibration."""

    weights: np.ndarray
    to_bad: float
    to_good: float
    slope: float
    base: float


def line_looks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of all rows: each row's first line (and the number of lines), their bytes, their looks."""
    data, rows = text_bytes(texts)
    starts = np.zeros(len(data), bool)
    starts[1:] = data[:-1] == 10
    lines, first = cut(data, rows, starts)
    if not len(lines):
        return first, np.zeros(0), np.zeros((0, LOOKS), np.float32)
    begin = np.asarray(pc.cast(pa.array(np.flatnonzero(starts)), pa.int64()))
    length = np.diff(np.append(begin, len(data)))
    kinds = np.bincount(np.repeat(np.arange(len(begin)), length) * _KINDS + _KIND[data],
                        minlength=len(begin) * _KINDS).reshape(-1, _KINDS)
    codes = np.asarray(lines.dictionary_encode().indices)
    looks = np.empty((len(begin), LOOKS), np.float32)
    looks[:, :_KINDS] = kinds / length[:, None]
    looks[:, _KINDS] = kinds[:, 1] / np.maximum(1, kinds[:, 0] + kinds[:, 1])
    looks[:, _KINDS + 1] = np.log1p(length) / 10
    looks[:, _KINDS + 2] = length < 30
    looks[:, _KINDS + 3] = np.minimum(1, length / np.maximum(1, kinds[:, 3]) / 20)
    looks[1:, _KINDS + 4] = codes[1:] == codes[:-1]
    looks[first[:-1][first[:-1] < len(begin)], _KINDS + 4] = 0
    looks[0, _KINDS + 4] = 0
    looks[:, _KINDS + 5] = _repeated_words(data, begin) / np.maximum(1, kinds[:, 3])
    looks[:, _KINDS + 6] = 1
    return first, length, looks


def _repeated_words(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """How many words of each line say the word before them again."""
    space = _KIND[data] == 3
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & ~space[:-1]
    words, _ = cut(data, np.zeros(1, np.int64), starts)
    codes = np.asarray(words.dictionary_encode().indices)
    again = np.flatnonzero(starts)[1:][codes[1:] == codes[:-1]]
    return np.bincount(np.searchsorted(begin, again, side="right") - 1, minlength=len(begin))


def with_neighbours(first: np.ndarray, looks: np.ndarray) -> np.ndarray:
    """The looks of each line, of the line before it and of the line after it (zeros at the ends)."""
    before, after = np.zeros_like(looks), np.zeros_like(looks)
    before[1:], after[:-1] = looks[:-1], looks[1:]
    inner = first[np.diff(first, append=first[-1]) > 0]
    before[inner] = 0
    after[inner[inner > 0] - 1] = 0
    return np.hstack([looks, before, after])


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def chances(first: np.ndarray, scores: np.ndarray, to_bad: float, to_good: float) -> tuple[np.ndarray, ...]:
    """Forward-backward over all rows at once.

    ``scores`` are the log-odds of each line being bad by itself. Returns each line's chance of
    being bad, its log-odds given only itself and what follows, and each row's log-weight of all
    labellings against "all good".
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), side="left")  # rows with more than i lines
    ahead, behind = np.array(scores, float), np.array(scores, float)
    for i in range(longest - 2, -1, -1):
        here = start[:live[i + 1]] + i
        after = ahead[here + 1]
        ahead[here] += np.logaddexp(to_good, after) - _softplus(to_bad + after)
    total = np.zeros(len(first) - 1)
    for i in range(1, longest):
        here = start[:live[i]] + i
        before = behind[here - 1]
        good = _softplus(to_good + before)
        behind[here] += np.logaddexp(to_bad, before) - good
        total[order[:live[i]]] += good
    some = np.diff(first) > 0
    total[some] += _softplus(behind[first[1:][some] - 1])
    return 1 / (1 + np.exp(-np.clip(behind + ahead - scores, -35, 35))), ahead, total


def fit_field(first: np.ndarray, x: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 0.1,
              decay: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Weights of the lines ``x`` and of both changes, from which rows are ``good``, by Adam steps."""
    at = np.zeros(x.shape[1] + 2)
    at[-2:] = -1
    mean, square = np.zeros_like(at), np.zeros_like(at)
    row = np.repeat(np.arange(len(good)), np.diff(first))
    follows = np.flatnonzero(row[1:] == row[:-1]) + 1
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    for step in range(1, rounds + 1):
        bad, ahead, total = chances(first, x @ at[:-2], *at[-2:])
        pull = weight * np.where(good, 1, -1 / np.expm1(np.clip(total, 1e-6, 500)))
        line = pull[row]
        before, after = bad[follows - 1], ahead[follows]
        turned_bad = (1 - before) / (1 + np.exp(-np.clip(at[-2] + after, -35, 35)))
        turned_good = before / (1 + np.exp(-np.clip(at[-1] - after, -35, 35)))
        slope = np.append((line * bad) @ x, [line[follows] @ turned_bad, line[follows] @ turned_good]) + decay * at
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at[:-2], float(at[-2]), float(at[-1])


def bad_share(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The share of each text, by length, that lies in bad lines; 0 for empty texts."""
    first, length, looks = line_looks(texts)
    bad, _, _ = chances(first, with_neighbours(first, looks) @ model.weights, model.to_bad, model.to_good)
    return _average(first, length, bad)


def _average(first: np.ndarray, length: np.ndarray, bad: np.ndarray) -> np.ndarray:
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    rows = len(first) - 1
    return np.bincount(row, bad * length, rows) / np.maximum(1, np.bincount(row, length, rows))


def _calibrate(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and base of the log-odds of being good, by the bad share: logistic regression by Newton steps."""
    x, at = np.column_stack([share, np.ones(len(share))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        at -= np.linalg.solve(bend, x.T @ (p - good) + 0.1 * at)
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
        sample_rows: int = 5_000) -> QualityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    Lines are described where they are read; the fit itself is one task. ``sample_rows`` bounds
    what it reads: from more labelled rows than that, about so many are drawn by a hash of their
    id. Rows without an id or a label are passed over; an id that is labelled twice counts as
    good only if both labels say so. Without any labelled row, every score is 0.5.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(doc_id).alias("id")).agg(F.min(label).cast("int").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("id", F.lit("lines")), F.lit(1 << 30)).alias("place")
    drawn = known.select("id", "label", place).where(F.col("place") < int(share * (1 << 30)))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").select(
        "place", "id", "label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in small_slices(pc.fill_null(batch["text"], "")):
                first, length, looks = line_looks(texts)
                part = batch.slice(start, len(texts))
                pieces = [looks[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["place"], part["id"].cast(pa.string()), part["label"],
                     pa.ListArray.from_arrays(first.astype(np.int32), pa.array(length, pa.int64())),
                     pa.array(pieces, pa.binary())], ["place", "id", "label", "lengths", "looks"])

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.concat(list(parts) or [pd.DataFrame({"label": []})])
        if len(seen):
            good = seen["label"].to_numpy() == 1
            first = np.append(0, np.cumsum(seen["lengths"].map(len)))
            length = np.concatenate(seen["lengths"].to_list())
            looks = np.frombuffer(b"".join(seen["looks"]), np.float32).reshape(-1, LOOKS)
            x = with_neighbours(first, looks)
            weights, to_bad, to_good = fit_field(first, x, good)
            bad, _, _ = chances(first, x @ weights, to_bad, to_good)
            numbers = [*weights, to_bad, to_good, *_calibrate(_average(first, length, bad), good)]
            yield pd.DataFrame({"place": range(len(numbers)), "number": numbers})

    fitted = (rows.mapInArrow(describe, "place long, id string, label int, lengths array<long>, looks binary")
              .repartition(1).sortWithinPartitions("place", "id")
              .mapInPandas(learn, "place int, number double").toPandas().sort_values("place")["number"].to_numpy())
    if not len(fitted):
        return QualityModel(np.zeros(3 * LOOKS), 0.0, 0.0, 0.0, 0.0)
    return QualityModel(fitted[:-4], *map(float, fitted[-4:]))


def score(model: QualityModel, text: str = "text") -> F.Column:
    """The probability, 0 to 1, that a text is good. Null and empty texts have no bad line."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        shares = [bad_share(model, part) for _, part in small_slices(pc.fill_null(texts, ""))]
        odds = model.slope * np.concatenate([np.zeros(0), *shares]) + model.base
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -35, 35))))

    return of(F.col(text))
