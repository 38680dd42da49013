"""Byte-level BPE encoding through a global shuffle of distinct words, and decoding.

Every text is cut into words, each with the white space before it. A cut before white space
that follows another character never falls inside a match of the split pattern, so words can
be encoded one by one. Texts are taken in blocks: a block keeps its words' positions as numbers
into its own list of distinct words, and only that list is shuffled by word. Wherever a word
arrives from many blocks, it is encoded once. The ids return to their blocks, where they are
put back by position. Frequent words therefore travel once for each block, not once for each
use, and no word's uses meet in one task.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.pieces import cut, small_slices, text_bytes

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern means it, at least 1,000 characters of it: the pattern itself runs
#: out of stack on very long runs, so they are cut out first.
_LONG_SPACE = re.compile("(?<![{0}])[{0}]{{1000,}}".format("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
#: Bytes of text in a block; a longer text makes a block of its own.
BLOCK_BYTES = 12_000_000


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: lines of a base64 token and its id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def token_ids(text: str, ranks: bytes) -> list[int]:
    """The token ids of a text of any length, however long its runs of white space are.

    Of white space before a word, the pattern leaves the last character to what follows.
    """
    tokenizer, start, ids = encoding(ranks), 0, []
    if len(text) < 1000:
        return tokenizer.encode_ordinary(text)
    for run in _LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[start:run.start()])
        ids += encoding(ranks, r"[\s\S]+").encode_ordinary(text[run.start():stop])
        start = stop
    return ids + tokenizer.encode_ordinary(text[start:])


def read_ranks(path: str) -> bytes:
    """The content of a rank file on the driver; vocabularies are small and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words begin: at ASCII white space that follows a character which is no white space.

    After the last byte of a character that might be white space outside ASCII (those that begin
    with C2, or with E1 to E3 and have three bytes) there is no cut; the word is just longer.
    """
    space = (data == 32) | (data - np.uint8(9) < 5)
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, second, third = data[at - 1], data[at - 2], data[at - 3]  # before the first bytes these wrap, which only saves a cut
    doubtful = (last >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    starts = np.zeros(len(data), bool)
    starts[at[~doubtful]] = True
    return starts


class _Block(NamedTuple):
    """Documents with their words as numbers into ``words``, which are grouped by share.

    The name holds a checksum of the texts, so a block that comes out differently when its input
    is read again is noticed, not mixed up.
    """

    name: str
    doc_ids: pa.Array
    first: np.ndarray  # each document's first word, then the number of words
    codes: np.ndarray
    words: pa.Array
    ends: np.ndarray  # where each share begins in ``words``, then their number


def _blocks(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[_Block]:
    task, numbers = TaskContext.get().partitionId(), itertools.count()
    for batch in batches:
        for start, texts in small_slices(pc.fill_null(batch["text"], ""), BLOCK_BYTES):
            data, rows = text_bytes(texts)
            words, first = cut(data, rows, word_starts(data))
            coded = words.dictionary_encode()
            share = np.array([zlib.crc32(w) % shares for w in coded.dictionary.to_pylist()], np.int32)
            order = np.argsort(share, kind="stable")
            number = np.empty(len(order), np.int32)
            number[order] = np.arange(len(order))
            yield _Block(f"{task}-{next(numbers)}-{zlib.crc32(data)}", batch["doc_id"].slice(start, len(texts)), first,
                         number[np.asarray(coded.indices)], coded.dictionary.take(pa.array(order)),
                         np.searchsorted(share[order], np.arange(shares + 1)))


def _pack(columns: dict[str, pa.Array]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_pydict(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def encode(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text, without special tokens.

    A null or empty text has no ids. There is one row for each input row, repeated or null ids
    included; other columns are ignored. ``docs`` is read twice and must give the same rows in
    the same partitions both times, as a stored table does; otherwise the job fails.
    """
    return _encode(docs, ranks, doc_id, text, lambda batch: batch, "ids array<int>")


def digests(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: ``encode``, then ``decode``, and digests of both.

    The ids are hashed as little-endian unsigned 32-bit integers. Ids and decoded texts are
    hashed in the task that puts them together, so only the digests are passed on.
    """
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [sha256(np.asarray(x.values).astype("<u4").tobytes()).hexdigest() for x in batch["ids"]]
        texts = [sha256(x).hexdigest() for x in decoded(batch["ids"], ranks)]
        sizes = pc.list_value_length(batch["ids"]).cast(pa.int64())
        return pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                          ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _encode(docs, ranks, doc_id, text, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encode(docs: DataFrame, ranks: bytes, doc_id: str, text: str,
            finish: Callable[[pa.RecordBatch], pa.RecordBatch], columns: str) -> DataFrame:
    """``finish`` turns each batch of ``(doc_id, ids)`` into ``doc_id`` and ``columns``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shares):
            # Byte by byte, low bytes first: the high bytes are nearly all zero and compress away.
            planes = block.codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
            ids = pa.ListArray.from_arrays([0, len(block.doc_ids)], block.doc_ids)
            yield _rows(block.name, -1, _pack({"planes": pa.array([planes], pa.large_binary()),
                                               "first": pa.array([block.first]), "ids": ids}))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shares):
            for share in np.flatnonzero(np.diff(block.ends)):
                words = block.words[block.ends[share]:block.ends[share + 1]]
                yield _rows(block.name, int(share), _pack({"word": words.cast(pa.binary())}))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            for name, share, data in zip(batch["block"], batch["share"], batch["data"]):
                found = []
                for word in _unpack(data)["word"].to_pylist():
                    if (ids := known.get(word)) is None:
                        ids = known[word] = tuple(token_ids(word.decode(), ranks))
                    found.append(ids)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.fromiter(itertools.chain.from_iterable(found), np.int32, int(ends[-1]))
                yield _rows(name.as_py(), share.as_py(), _pack({"ids": pa.ListArray.from_arrays(ends, pa.array(flat))}))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["block"], batch["share"], batch["data"]))
        for name, parts in itertools.groupby(rows, lambda row: row[0].as_py()):
            _, share, head = next(parts)
            if share.as_py() != -1:
                raise RuntimeError(f"block {name} changed between two reads of the documents")
            yield from map(finish, _put_back(_unpack(head), [_unpack(data)["ids"] for _, _, data in parts]))

    schema = "block string, share int, data binary"
    words = texts.mapInArrow(distinct, schema).repartition("share").mapInArrow(encode_words, schema)
    return (texts.mapInArrow(positions, schema).unionByName(words)
            .repartition("block").sortWithinPartitions("block", "share")
            .mapInArrow(assemble, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {columns}"))


def _rows(block: str, share: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([share], pa.int32()), pa.array([data], pa.binary())], ["block", "share", "data"])


def _put_back(head: pa.RecordBatch, parts: list[pa.Array], words_at_once: int = 200_000) -> Iterator[pa.RecordBatch]:
    """The ids of a block's documents, from its positions and the ids of its words."""
    codes = np.frombuffer(head["planes"][0].as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
    first, doc_ids = np.asarray(head["first"][0].values), head["ids"][0].values
    words = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
    if len(codes) and codes.max() + 1 != len(words):
        raise RuntimeError("words of a block are missing: the documents changed between two reads")
    sizes = np.diff(np.asarray(words.offsets)) if len(words) else np.zeros(0, np.int32)
    start = 0
    while start < len(doc_ids):
        stop = max(start + 1, int(np.searchsorted(first, first[start] + words_at_once, side="right")) - 1)
        used = codes[first[start]:first[stop]]
        ends = np.append(0, np.cumsum(sizes[used]))[first[start:stop + 1] - first[start]].astype(np.int32)
        ids = words.take(pa.array(used)).flatten()
        yield pa.RecordBatch.from_arrays([doc_ids.slice(start, stop - start), pa.ListArray.from_arrays(ends, ids)],
                                         ["doc_id", "ids"])
        start = stop


def decoded(lists: pa.Array, ranks: bytes) -> Iterator[bytes | None]:
    """The bytes of each list of token ids, looked up in the table of all tokens."""
    table = _token_table(ranks)
    for part in _short_runs(lists):
        tokens = table.take(part.flatten())
        ends, data = np.frombuffer(tokens.buffers()[1], np.int64), memoryview(tokens.buffers()[2] or b"")
        first = np.cumsum([0, *pc.fill_null(pc.list_value_length(part), 0).to_pylist()])
        for row, (start, stop) in enumerate(zip(ends[first[:-1]], ends[first[1:]])):
            yield data[start:stop].tobytes() if part[row].is_valid else None


def decode(ids: str | F.Column, ranks: bytes) -> F.Column:
    """The bytes that a column of token ids stands for; null for null."""
    return F.arrow_udf(lambda lists: pa.array(decoded(lists, ranks), pa.binary()), "binary")(ids)


def _short_runs(lists: pa.Array, tokens: int = 1_000_000) -> Iterator[pa.Array]:
    """Consecutive rows with about ``tokens`` ids together, which bounds the memory that decoding takes."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))
    start = 0
    while start < len(lists):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + tokens, side="right")))
        yield lists.slice(start, stop - start)
        start = stop


@functools.lru_cache(maxsize=2)
def _token_table(ranks: bytes) -> pa.Array:
    tokens = encoding(ranks)
    return pa.array([tokens.decode_single_token_bytes(i) for i in range(tokens.n_vocab)], pa.large_binary())
