"""Vector codes against an exhaustive search, on vectors built for the test."""

import hashlib

import numpy as np

from cometlens.llm.vector_codes import nearest_entries, vector_codes


def exhaustive(vectors):
    """Codes, errors and entries of vectors in id order, comparing every part with every entry."""
    grid = np.floor(np.array(vectors, float) * 1024).astype(np.int64)
    codes, errors, numbers = [], 0, []
    for part in np.split(grid, 4, axis=1):
        book = part[:256].copy()
        nearest = lambda: ((part[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(4):
            own = nearest().argmin(axis=1)
            for entry in set(own.tolist()):
                book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()
        codes.append(nearest().argmin(axis=1))
        errors = errors + nearest().min(axis=1)
        numbers += book.ravel().tolist()
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors.tolist(), hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_codes_equal_exhaustive_search(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((700, 24)) * 0.2
    vectors[100:140] = vectors[3]
    vectors[300:500] = np.round(vectors[300:500], 1)  # many ties
    rows = [(i, v.tolist(), i % 7 or None, "x") for i, v in enumerate(vectors)]
    odd = [None, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [], [1.0, 2.0]]
    rows += [(-1 - i, v, 1, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    got = {r.vec_id: r for r in vector_codes(table).collect()}
    codes, errors, books = exhaustive(vectors)
    assert [(got[i].code, got[i].error) for i in range(700)] == list(zip(codes, errors)) and len(got) == 700
    for label in range(7):
        assert got[label].label_error == sum(errors[label::7])
    assert {r.codebooks_sha256 for r in got.values()} == {books}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0] * 8, 1), (2, [1.0] * 8, 1), (None, [2e30] * 8, None)], "vec_id long, embedding array<float>, label int")
    rows = {r.vec_id: r for r in vector_codes(table).collect()}
    assert rows[2].code == "00000000" and rows[2].error == 0 and rows[None].error == rows[None].label_error == 0
    assert vector_codes(table.limit(0)).count() == 0


def test_nearest_entries_with_ties():
    draw = np.random.default_rng(6)
    for width, size in ((1, 3), (4, 6), (16, 1000)):
        rows, entries = (draw.integers(-size, size, (n, width)).astype(float) for n in (900, 256))
        apart = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = nearest_entries(rows, entries)
        assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
