"""Addresses, fingerprints and nearest vectors against plain versions that look at one thing at a time.

All addresses, texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random

import xxhash

from trigon.llm import permutation_index, simhash, url_filter


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        site, start = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_addresses_are_judged_as_by_trying_every_rule(spark):
    rng = random.Random(8)
    names, parts = ["a", "b", "ab", "net", "É"], ["", "x", "x/", "xy", "x/y/", "?q=/x", "#/x", "/"]
    host = lambda: ".".join(rng.choices(names, k=rng.randint(1, 4)))
    rules = list({f"{host()}/{rng.choice(['', 'x', 'x/', 'x/y/'])}": rng.choice(["allow", "block"]) for _ in range(60)}.items())
    urls = [rng.choice(["http://", "HTTPS://", "://", "", "x://y://"]) + rng.choice([str, str.upper])(host())
            + rng.choice(["", "/", "?", "#", ":80/", "./"]) + rng.choice(parts) for _ in range(2500)] + [None, "", "://", "http:///x", "a\n://net/x"]
    pages = spark.createDataFrame([(i, u, "x", "y", "z") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, rule string, block string")
    for words in (1, 1 << 12):  # a full filter lets everything through to the exact join
        found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), words=words).collect()
        assert {r.page_id: tuple(r)[1:] for r in found} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert sum(r.rule is not None for r in found) > 100


def plain_fingerprint(text, shingle):
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    words = ["".join(c.lower() if c.isascii() else c for c in word) for word in text.split(" ") if word]
    runs = [words[i:i + shingle] for i in range(len(words) - shingle + 1)] or [words] * bool(words)
    hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2)


def test_fingerprints_count_every_bit(monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 7)  # texts longer than a block
    rng = random.Random(3)
    words = ["One", "two", "ÉTÉ", "中文", "a\u00a0b", "x\x1cy", "\u2003", "İ"]
    texts = ["", " \t\n", "one", "One TWO", "a b c"] + [
        "".join(rng.choice(words) + rng.choice([" ", "\n", " \r\n", "\v"]) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    for text in texts:
        assert simhash.simhash(text, 3) % (1 << 64) == plain_fingerprint(text, 3), text


def test_vectors_of_other_lengths_take_no_part(spark):
    rng = random.Random(6)
    vectors = {i: [float(rng.randint(-2, 2)) for _ in range(3)] for i in range(1, 41)}  # many equal distances
    vectors = {i: v for i, v in vectors.items() if any(v)}
    rows = [(i, v, 0, 0.0) for i, v in vectors.items()] + [(50, [1.0], 0, 0.0), (60, [1.0] * 4, 0, 0.0), (70, [], 0, 0.0), (80, [1.0, None, 2.0], 0, 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, rank int, score double")
    found = permutation_index.nearest(table, table.where("vec_id % 5 = 0"), k=6, rerank=1.0, part_rows=15, query_block=3).collect()
    expected = []
    for query in (i for i in vectors if i % 5 == 0):
        near = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)[:6]
        expected += [(query, rank, i, away) for rank, (away, i) in enumerate(near, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in found) == sorted((*e[:3], round(e[3], 9)) for e in expected)
