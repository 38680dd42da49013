"""The training-data operators against brute force, exact round trips and held-out labels.

All texts, addresses and messages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from trigon.llm import (byte_bpe, exact_dedup, licences, packing, permutation_index, quotations, sharding, simhash,
                        toxicity, url_filter)
from trigon.llm.licence_texts import SENTENCES
from trigon.llm.queries import LISTED, vocabulary

SCHEMA = "doc_id long, text string, digest string, fp long, row string"


def documents(spark, texts, start=1):
    """A documents table whose other columns have the names that operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts, start)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "中文", "eps.", " z", "don't"]
    texts = ["", None, " ", "one", "two words", "a  b\n\n  c \t", "tail   ", "x" * 30_000, "é x\u0085 w  q", "\x1c a\x1d b"]
    texts += [" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(60)]
    texts += [texts[20]] * 30 + [texts[21] + " more"] * 3
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, texts[20]), (5, texts[5]), (5, texts[5])]
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "documents.parquet")
    got = sorted(map(tuple, exact_dedup.mark_duplicates(spark.read.parquet(path)).collect()))
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        assert got == sorted(db.sql(exact_dedup.MARK_DUPLICATES_SQL).fetchall())


def test_exact_duplicates_keep_one_row_of_each_text(odd):
    texts = {r.text or "" for r in odd.collect()}
    marked = exact_dedup.mark_duplicates(odd).collect()
    assert len(marked) == odd.count()
    assert sum(r.kept for r in marked) == len(texts)
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(texts)


def test_misra_gries_keeps_every_frequent_digest():
    import pandas as pd

    rng = random.Random(1)
    values = ["hot"] * 400 + [f"v{i}" for i in range(1600)]
    rng.shuffle(values)
    parts = (pd.DataFrame({"digest": values[i:i + 100]}) for i in range(0, 2000, 100))
    (summary,) = exact_dedup.misra_gries(parts, 20)
    assert len(summary) <= 20
    assert dict(zip(summary.digest, summary.seen))["hot"] >= 400 - 2000 / 20


def test_near_duplicates_match_all_pairs(odd):
    rows = simhash.near_duplicates(odd, 3, 3).collect()
    prints = sorted({r.fp for r in rows})
    group = {p: p for p in prints}
    for _ in prints:  # spread the smallest label until nothing changes
        before = dict(group)
        for a, b in itertools.combinations(prints, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    least = {}
    for r in rows:
        if r.doc_id is not None:
            least[group[r.fp]] = min(least.get(group[r.fp], r.doc_id), r.doc_id)
    assert len(rows) == odd.count()
    assert all(r.component_id == least.get(group[r.fp]) for r in rows)
    left = simhash.drop_near_duplicates(odd, 3, 3)
    assert left.columns == odd.columns and left.count() == len(set(group.values()))


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_fingerprint_links_lose_no_pair(spark, distance):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(15)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(8)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    got = {tuple(r) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance).collect()}
    assert got == {(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}


def test_tokens_are_those_of_the_whole_text_and_decode_back(odd):
    ranks = vocabulary()
    tokenizer = byte_bpe.encoding(ranks)
    wanted = sorted((r.doc_id or -1, tokenizer.encode_ordinary(r.text or "")) for r in odd.collect())
    rows = byte_bpe.encode(odd, ranks).withColumn("back", byte_bpe.decode("ids", ranks)).collect()
    assert sorted((r.doc_id or -1, r.ids) for r in rows) == wanted
    assert sorted(bytes(r.back).decode() for r in rows) == sorted(r.text or "" for r in odd.collect())
    digests = {r.decoded_sha256 for r in byte_bpe.digests(odd, ranks).collect()}
    assert digests == {hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd.collect()}


def test_toxicity_is_recognised_in_held_out_documents(spark):
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(plain, k=40) + ([rng.choice(["nasty", "vile"]) + rng.choice(["ly", "er", ""])] * 2 if i % 5 == 0 else []))
             for i in range(1200)]
    docs = documents(spark, texts, 0)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.score(model).alias("score")).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(1000, 1200))
    untrained = toxicity.fit(docs, labels.where("false"))
    assert docs.where(toxicity.score(untrained) >= 0.3).isEmpty()


def test_packing_places_every_token_once(odd):
    length = packing.token_count("text", vocabulary())
    rows = packing.pack_documents(odd, length, (64, 256, 1024), group_items=20).collect()
    total = sum(r.n for r in odd.select(length.alias("n")).collect())
    bins = {}
    for r in rows:
        if r.length:
            bins.setdefault((r.bin_id, r.bin_size), []).append((r.position, r.length))
    assert sum(r.length for r in rows) == total
    assert len({b for b, _ in bins}) == len(bins)
    for (_, size), parts in bins.items():
        used = 0
        for position, part in sorted(parts):
            assert position == used
            used += part
        assert used <= size and all(smaller < used for smaller in (64, 256, 1024) if smaller < size)


def test_best_fit_takes_the_fullest_bin_and_cuts_it_down():
    places = packing.best_fit([7, 6, 3, 2], [4, 10], [4, 10])
    assert places == [(0, 0, 10), (1, 0, 10), (0, 7, 10), (1, 6, 10)]
    assert packing.best_fit([3], [4, 10], [4, 10]) == [(0, 0, 4)]


def test_shards_are_even_and_gapless(spark, odd):
    rng = random.Random(2)
    docs = documents(spark, ["x" * rng.randint(0, 300) + str(i) for i in range(4000)] + ["same"] * 2000)
    rows = sharding.shard_by_size(docs, 8).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 8
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.shard_by_size(odd, 8).count() == odd.count()


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    rng = random.Random(3)
    texts = [t for i in range(3000) for t in [f"{i} " + "y" * rng.randint(0, 200)] * rng.choice([1, 1, 2, 5])]
    texts += ["most frequent"] * 50_000 + ["one tenth"] * 18_000 + ["one hundredth"] * 1_400
    rows = sharding.shard_by_size(documents(spark, texts), 8).collect()
    homes, sizes = {}, [0] * 8
    for r in rows:
        homes.setdefault(texts[r.doc_id - 1], set()).add(r.shard)
        sizes[r.shard] += r["size"]
    assert len(rows) == len(texts) and len(homes.pop("most frequent")) < 8
    assert {len(shards) for shards in homes.values()} == {1}
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 8
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_url_verdicts(spark):
    expected = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.NET?q": ("a.net", "", None, "allow"), "http://A.net/x#y": ("a.net", "/x", "net/", "block"),
        "http://www.example.net/en/a?b": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)) + [(None, "http://net/")], "page_id long, url string")
    listed = spark.createDataFrame(LISTED, "rule string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, listed, words=1).collect()}
    assert got == dict(enumerate(expected.values())) | {None: ("net", "/", "net/", "block")}


def test_licences_by_ordered_sentences(spark):
    mit = [SENTENCES[s] for s in ("mit-grant", "mit-notice", "mit-warranty")]
    texts = ["Intro without end\n\n" + ".\n\n".join(mit).replace("software and", "SOFTWARE\n  and") + ".", ". ".join(mit[::-1]),
             "Some text.\nReleased under the MIT License.\nMore. Licensed under CC BY 4.0.", "", None]
    got = [(r.doc_id, r.licence) for r in licences.find_licences(documents(spark, texts)).collect()]
    assert sorted(got) == [(1, "MIT"), (3, "CC-BY-4.0"), (3, "MIT")]


APACHE_NOTICE = """Copyright 2020 Somebody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""


def test_apache_notice_as_published(spark):
    texts = [APACHE_NOTICE, APACHE_NOTICE.replace("http:", "https:"), "# " + APACHE_NOTICE.replace("\n", "\n# "),
             " ".join(APACHE_NOTICE.split())[24:]]
    got = [(r.doc_id, r.licence) for r in licences.find_licences(documents(spark, texts)).collect()]
    assert sorted(got) == [(i, "Apache-2.0") for i in (1, 2, 3, 4)]


def test_common_licences_and_wordings():
    known = licences.SentenceRules(SENTENCES, licences.RULES)
    fsf = "as published by\nthe Free Software Foundation"
    bsd = ". ".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    endorse = "may be used to endorse or promote products\nderived from this software without specific prior written permission."
    expected = {
        f"Tool is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License {fsf}; "
        "either version 2 of the License, or\n(at your option) any later version.": "GPL-2.0-or-later",
        f"you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 {fsf}.": "GPL-2.0-only",
        f"This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        f"License {fsf}; either\nversion 2.1 of the License, or (at your option) any later version.": "LGPL-2.1-or-later",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        f"License {fsf}, either version 3 of the License, or (at your option) any later version.": "AGPL-3.0-or-later",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        f"License {fsf}, either version 3 of the License, or (at your option) any later version.": "GPL-3.0-or-later",
        "To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This program and the accompanying materials\nare made available under the terms of the Eclipse Public License v1.0\n"
        "which accompanies this distribution": "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which "
        "is available at https://www.eclipse.org/legal/epl-2.0.": "EPL-2.0",
        SENTENCES["zlib-grant"] + ":": "Zlib", bsd + ".": "BSD-2-Clause",
        f"{bsd}.\n3. Neither the name of Some Company, Inc. nor the names of its\ncontributors {endorse}": "BSD-3-Clause",
        f"{bsd}.\n* The name of the author {endorse.replace('may', 'may not')}": "BSD-3-Clause",
        "Licensed under the GNU General Public License, version 2, or later.": "GPL-2.0-or-later",
        "Released under the GPLv3.": "GPL-3.0-only", "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1-only",
    }
    assert {text: [name for name, _, _ in known.licences(text)] for text in expected} == {k: [v] for k, v in expected.items()}


def test_licences_after_long_runs_of_marks(spark):
    runs = ["." * 300_000 + "x", "字字, " * 60_000, "\n \t" * 100_000]
    texts = [f"{run}\nReleased under the MIT License.\n{run}" for run in runs]
    got = [(r.doc_id, r.licence) for r in licences.find_licences(documents(spark, texts)).collect()]
    assert sorted(got) == [(1, "MIT"), (2, "MIT"), (3, "MIT")]


def test_conversations_follow_quotations(spark):
    messages = [
        ("a", 1, "Shall we meet?\n\nOn Monday."), ("b", 2, "> shall we  meet?\n\nYes."),
        ("c", 3, "> > Shall we meet?\n> Yes.\nFine."), ("d", 4, "> On Monday.\nNo, later."), ("e", 5, "> Unknown words\nHello"),
        ("f", 6, None), (None, 7, "> Yes.\nlost"),
    ]
    rows = quotations.link_quotations(spark.createDataFrame(messages, "message_id string, sent int, text string")).collect()
    got = {r.message_id: (r.conversation_id, r.reply_to, r.depth, r.text) for r in rows}
    assert got == {
        "a": ("a", None, 0, "Shall we meet?\n\nOn Monday."), "b": ("a", "a", 1, "Yes."), "c": ("a", "b", 2, "Fine."),
        "d": ("a", "a", 1, "No, later."), "e": ("e", None, 0, "Hello"), "f": ("f", None, 0, ""), None: (None, None, 0, "lost"),
    }


def test_repeated_turns_are_answered_in_order(spark):
    messages = [  # made up for the test
        ("a", 1, "Tell me a story.\n\nThanks."), ("b", 2, "> Tell me a story.\n>\n> Thanks.\n\nOnce there was a king."),
        ("c", 3, "> Once there was a king.\n\ncontinue"), ("d", 4, "> continue\n\nHe had a cat."),
        ("e", 5, "> He had a cat.\n\ncontinue"), ("f", 6, "> continue\n\nThe end."), ("g", 7, "New topic.\n\nThanks."),
        ("h", 8, "> Tell me a story.\n>\n> Thanks.\n\nAnother one."), ("i", 9, "> continue\n\ncontinue"),
    ]
    for partitions in (1, 9):
        table = spark.createDataFrame(messages, "message_id string, sent int, text string").repartition(partitions)
        got = {r.message_id: r.reply_to for r in quotations.link_quotations(table).collect()}
        assert got == {"a": None, "b": "a", "c": "b", "d": "c", "e": "d", "f": "e", "g": None, "h": "a", "i": "e"}


def test_quotations_are_linked_across_blocks(spark):
    messages = [(i, i, f"> turn {i % 7}\n\nturn {(i + 1) % 7}") for i in range(400)]  # made up for the test
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, sent int, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.message_id: r.reply_to for r in rows} == {i: i - 1 if i else None for i in range(400)}


def test_permutation_index_finds_the_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = permutation_index.nearest(table, table.where("vec_id % 50 = 0"), part_rows=400, pivots=128, places=64).collect()
    hits = 0
    for query in range(0, 1500, 50):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), away)) if i != query][:10]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 300 and hits >= 0.9 * 300


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    ranks = vocabulary()
    assert exact_dedup.mark_duplicates(docs).isEmpty() and exact_dedup.drop_duplicates(docs).isEmpty()
    assert simhash.near_duplicates(docs).isEmpty() and simhash.drop_near_duplicates(docs).isEmpty()
    assert byte_bpe.encode(docs, ranks).isEmpty() and sharding.shard_by_size(docs).isEmpty()
    assert packing.pack_documents(docs, packing.token_count("text", ranks)).isEmpty()
    assert licences.find_licences(docs).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert permutation_index.nearest(vectors, vectors).isEmpty()


def test_features_do_not_cross_rows():
    row, _ = toxicity.features(pa.array(["a b c", None, "", "d"]))
    assert np.bincount(row, minlength=4).tolist() == [3 + 3 + 2 + 1, 0, 0, 2]


def test_long_quotations_are_read_like_short_ones(spark):
    said = "\n".join(f"line {i}" for i in range(30_000))
    messages = [("a", 1, said), ("b", 2, "Top.\n" + "\n".join(f"> {x}" for x in said.split("\n")) + "\nBottom."), ("c", 3, ">" * 50_000)]
    rows = quotations.link_quotations(spark.createDataFrame(messages, "message_id string, sent int, text string")).collect()
    assert {r.message_id: (r.reply_to, r.text) for r in rows} == {"a": (None, said), "b": ("a", "Top.\n\nBottom."), "c": (None, "")}
