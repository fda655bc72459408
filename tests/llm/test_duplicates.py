"""Exact and near duplicates and repeated passages against brute force, on rows built for the test."""

import hashlib
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from cometlens.llm import repeats
from cometlens.llm.exact_dedup import exact_duplicates
from cometlens.llm.repeats import LENGTH, remove_repeats
from cometlens.llm.simhash import fingerprint, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_exact_groups_keep_the_longest_text(documents):
    docs = documents(["a b", "a  b", "ab", None, "", " \n", "c", "A b"])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got[0] == (1, 3, False) and got[1] == (1, 3, True) and got[2] == (1, 3, False)
    assert got[3] == got[4] == (5, 3, False) and got[5] == (5, 3, True)
    assert got[6] == (6, 1, True) and got[7] == (7, 1, True)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_a_hash_stay_apart(documents):
    docs = documents(["aa", "bb", "a a", "ccc"])
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs, content_hash=lambda c: F.length(c)).collect()}
    assert got == {0: (2, 2), 1: (1, 1), 2: (2, 2), 3: (3, 1)}


def expected_groups(codes, bits=4):
    root = {i: i for i in codes}
    find = lambda i: i if root[i] == i else find(root[i])
    for i, j in combinations(codes, 2):
        if (codes[i] ^ codes[j]).bit_count() <= bits:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in codes}


def test_near_groups_equal_brute_force(documents):
    texts = [None, "", "one", "ONE", prose(1, 3000)]
    for seed in range(40):
        words = prose(seed % 8, 300).split()
        words[seed * 7 % 300] = "changed"
        texts.append(" ".join(words))
    docs = documents(texts)
    want = expected_groups({i: fingerprint(t) for i, t in enumerate(texts)})
    for shard_rows in (8192, 4):  # the second cuts crowded shards by distance
        got = {r.doc_id: r.component_id for r in near_duplicates(docs, shard_rows=shard_rows).collect()}
        assert got == want
    assert len(set(want.values())) < len(texts)


def test_texts_that_share_an_id_are_told_apart(spark):
    a, other = prose(1, 300), prose(2, 300)
    near = a.replace(a.split()[150], "changed", 1)
    docs = spark.createDataFrame([(1, a), (2, near), (2, other), (2, other)], "doc_id long, text string")
    got = {(r.doc_id, r.fingerprint): (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    code = lambda t: f"{fingerprint(t):016x}"
    assert got == {(1, code(a)): (1, True), (2, code(near)): (1, False), (2, code(other)): (2, True)}
    spaced = spark.createDataFrame([(1, "a  b"), (2, "a b"), (2, "c"), (1, "ab")], "doc_id long, text string")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(spaced).collect()) == [(1, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False), (2, 2, 1, True)]


def passages():
    shared, long = prose(1, 250), prose(2, 900)
    return [
        None, "", "short", long, prose(3, 50) + shared + prose(4, 60), shared + prose(5, 40) + "é", "x" * 900,
        prose(6, 30) + long[500:1500] + prose(7, 30) + long[1400:2600], "ü" + shared[:LENGTH], "same " * 300, "same " * 100,
        prose(8, 400), prose(8, 400),
    ]


def assert_repeats_equal_brute_force(documents, texts):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = {}
    for b in data.values():
        for p in range(len(b) - LENGTH + 1):
            seen[b[p : p + LENGTH]] = seen.get(b[p : p + LENGTH], 0) + 1
    rows = {r.doc_id: r for r in remove_repeats(documents(texts)).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - LENGTH + 1):
            if seen[b[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(b), int(gone.sum()), spans), i
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeats_equal_brute_force(documents):
    assert_repeats_equal_brute_force(documents, passages())


def test_runs_around_a_common_passage_are_not_gathered(documents, monkeypatch):
    def nothing_to_compare(batches):
        for batch in batches:
            assert not len(batch)
        yield from ()

    monkeypatch.setattr(repeats, "CROWDED", 1)
    monkeypatch.setattr(repeats, "_compared", nothing_to_compare)
    common = prose(1, 130)
    copies = [prose(20 + i, 40 + i) + common[i % 7 * 9 : len(common) - i % 5 * 11] + prose(60 + i, 50) for i in range(30)]
    assert_repeats_equal_brute_force(documents, passages() + copies)
