"""Cut Arrow text arrays into byte pieces without a Python object for each piece."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def small_slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of rows with about ``max_bytes`` of text each, and where each run begins.

    A row is never cut, so a longer text makes a run of its own.
    """
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row begins and the last one ends."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def cut(data: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Pieces of ``data`` from each true place of ``starts`` to the next, and each row's first piece.

    Rows begin pieces too. The pieces share the memory of ``data``. The second array has one
    more entry than there are rows: the number of pieces.
    """
    starts[rows[:-1][rows[:-1] < len(data)]] = True
    at = np.flatnonzero(starts)
    offsets = np.append(at, len(data)).astype(np.int64)
    whole = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return whole, np.searchsorted(at, rows)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
