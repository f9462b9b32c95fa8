"""Vector codes against a plain version of Lloyd's algorithm."""

import math

import numpy as np
import pytest

from tickerflow.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<float>, label int, position int, entry string, row long"


def _plain_codes(rows, parts, entries, rounds):
    """(key, label, code, error) of each usable row and the codebook, with loops over all pairs of part and entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0] or 0))
    cut = lambda v: np.array([math.floor(256 * x) for x in v]).reshape(parts, -1)
    vectors = [cut(r[1]) for r in kept]
    book = np.stack(vectors[:entries], 1)
    distance = lambda v, p, e: int(((v[p] - book[p, e]) ** 2).sum())
    nearest = lambda: [[min(range(book.shape[1]), key=lambda e: (distance(v, p, e), e)) for p in range(parts)] for v in vectors]
    for _ in range(rounds):
        codes, means = nearest(), book.copy()
        for p in range(parts):
            for e in range(book.shape[1]):
                members = [v[p] for v, c in zip(vectors, codes) if c[p] == e]
                if members:
                    means[p, e] = sum(members) // len(members)
        book = means
    codes = nearest()
    return sorted((str(r[0]), str(r[2]), bytes(c), sum(distance(v, p, e) for p, e in enumerate(c))) for r, v, c in zip(kept, vectors, codes)), book


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_codes_equal_plain_lloyd(spark, rounds):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0, 1, 12).tolist(), i % 3 or None) for i in range(150)]
    rows += [(i, rows[7][1], 1) for i in range(200, 280)]  # one vector as a third of all rows
    rows += [rows[3], (None, rows[4][1], 2), (300, None, 1), (301, [None] * 12, 1), (302, [math.nan] * 12, 1), (303, [math.inf] * 12, 1)]
    rows = [(a, None if v is None else [None if x is None else float(np.float32(x)) for x in v], c) for a, v, c in rows]
    vectors = spark.createDataFrame([(*r, 1, "clashing", 2) for r in rows], SCHEMA)
    codes, book = compress(vectors, parts=4, entries=8, rounds=rounds)
    want, plain = _plain_codes(rows, 4, 8, rounds)
    assert sorted((str(r.key), str(r.label), bytes(r.code), r.error) for r in codes.collect()) == want
    assert (book == plain).all()


def test_few_uneven_and_huge_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0]), (3, [3e38, -3e38, 0.0])]
    codes, book = compress(spark.createDataFrame([(*r, 0, 0, "", 0) for r in rows], SCHEMA), parts=2)
    assert {r.key: r.code.hex() for r in codes.collect()} == {1: "0000", 3: "0101"} and book.shape == (2, 2, 2)


def test_no_vectors(spark):
    codes, _ = compress(spark.createDataFrame([], SCHEMA))
    assert codes.columns == ["key", "label", "code", "error"] and codes.count() == 0
