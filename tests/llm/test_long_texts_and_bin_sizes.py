"""Very long runs of one character in the tokenizer, and the cost of packing against the best there is.

All texts here are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from trigon.llm import byte_bpe, packing
from trigon.llm.queries import vocabulary

SPACES = [" ", "\n", "\t", "\x85", "\xa0", "\x1c", "　", " ", "\r"]


def test_long_white_space_gives_the_ids_of_the_whole_text():
    ranks, rng = vocabulary(), random.Random(1)
    whole = byte_bpe.encoding(ranks)
    pieces = ["a", "Zz", "5", "!?", "'s", "é", " ", "\n", "  "]
    for _ in range(200):
        text = "".join(rng.choice([*pieces, "".join(rng.choices(SPACES[:rng.choice([1, 2, 9])], k=rng.choice([999, 1000, 1500])))])
                       for _ in range(rng.randint(1, 9)))
        assert byte_bpe.token_ids(text, ranks) == whole.encode_ordinary(text)


def test_five_million_equal_characters(spark):
    ranks, n = vocabulary(), 5_000_000
    texts = [" " * n, "a" + "\n" * n + " b", "x" * n, "!" * n]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in byte_bpe.digests(docs, ranks).collect()}
    assert [rows[i].decoded_sha256 for i in range(4)] == [hashlib.sha256(t.encode()).hexdigest() for t in texts]
    packed = packing.pack_documents(docs, packing.token_count("text", ranks)).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, packed)) == {i: r.n_tokens for i, r in rows.items()}


def least_cost(lengths, sizes, costs):
    """The cost of the best packing, from the best packing of every subset."""
    def bin_cost(total):
        return min((c for s, c in zip(sizes, costs) if s >= total), default=None)

    @functools.cache
    def best(left):
        if not left:
            return 0
        first, rest, found = left[0], left[1:], []
        for chosen in range(1 << len(rest)):
            inside = [x for i, x in enumerate(rest) if chosen >> i & 1]
            if (cost := bin_cost(first + sum(inside))) is not None:
                found.append(cost + best(tuple(x for i, x in enumerate(rest) if not chosen >> i & 1)))
        return min(found)

    return best(tuple(lengths))


@pytest.mark.parametrize("longest", [30, 60, 100])
def test_cost_is_near_that_of_the_best_packing(longest):
    rng, sizes = random.Random(longest), [25, 50, 100]
    costs = [packing.training_cost(s, 20) for s in sizes]
    spent = best = 0
    for _ in range(80):
        lengths = sorted((rng.randint(1, longest) for _ in range(7)), reverse=True)
        bins = {number: size for number, _, size in packing.best_fit(lengths, sizes, costs)}
        spent += sum(costs[sizes.index(size)] for size in bins.values())
        best += least_cost(lengths, sizes, costs)
    assert best <= spent <= 1.08 * best


def test_every_size_is_used_where_it_is_cheapest():
    rng = random.Random(2)
    lengths = sorted((int(rng.paretovariate(0.8) * 60) % 8192 + 1 for _ in range(3000)), reverse=True)
    sizes = [1024, 2048, 4096, 8192]
    bins = {number: size for number, _, size in packing.best_fit(lengths, sizes, list(map(packing.training_cost, sizes)))}
    assert set(bins.values()) == set(sizes)
    assert sum(bins.values()) < 1.03 * sum(lengths)
