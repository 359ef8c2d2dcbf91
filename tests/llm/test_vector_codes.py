"""Vector codes against a brute-force search over all entries, on made-up vectors with unreadable ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from tradelake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string, entries int"


def nearest_of_all(parts, entries):
    distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread", [3, 300, 1 << 27])
def test_search_equals_brute_force(spread):
    draw = np.random.default_rng(1)
    entries = draw.integers(-spread, spread, (256, 5))
    entries[200:] = entries[:56]  # equal entries: the lower index wins
    parts = np.concatenate([draw.integers(-spread, spread, (3000, 5)), entries[:20], np.full((2, 5), spread)])
    for found, want in zip(vector_codes.nearest(parts, entries), nearest_of_all(parts, entries)):
        assert np.array_equal(found, want)
    assert [len(x) for x in vector_codes.nearest(parts[:0], entries)] == [0, 0]


def learned(rows, count, rounds, scale):
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    numbers = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * scale).astype(int).reshape(len(rows), 4, -1)
    books = numbers[:count].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for part in range(4):
            own, _ = nearest_of_all(numbers[:, part], books[part])
            for entry in set(own.tolist()):
                books[part, entry] = numbers[own == entry, part].sum(axis=0) // (own == entry).sum()
    return books


def test_codebooks_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    good = [(i // 2, draw.normal(size=8).astype(np.float32).tolist(), i % 3 or None) for i in range(300)]
    good += [(None, good[0][1], 1), good[5], good[5]]
    bad = [(1, None), (2, []), (3, [1.0] * 4), (4, [1.0] * 7 + [None]), (5, [float("nan")] * 8), (6, [1.0] * 7 + [float("-inf")]), (7, [1.0] * 9)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in good] + [(*r, 1, "x", 1) for r in bad], SCHEMA).repartition(5)
    kept = vector_codes.readable_vectors(frame)
    books = vector_codes.fit_codebooks(kept, entries=16, rounds=3, scale=100)
    assert np.array_equal(books.entries, learned(good, 16, 3, 100))
    coded = vector_codes.encode_vectors(kept, books)
    assert coded.columns == ["vec_id", "label", "entries", "error"] and coded.count() == len(good)
    for row in vector_codes.decode_vectors(vector_codes.encode_vectors(kept.selectExpr("embedding AS original", "embedding"), books), books).collect():
        numbers = np.floor(np.array(row.original) * 100)
        assert ((numbers - np.floor(np.array(row.embedding) * 100)) ** 2).sum() == row.error


def test_empty_table_has_no_codes(spark):
    empty = vector_codes.readable_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
