"""Vector codes against plain rounds that always search every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from txnlake.llm.vector_codes import compress_vectors, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error int"


def expected(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of whole-number ``vectors`` in the order of their ids."""
    cut = [[tuple(v[i:i + len(v) // parts]) for v in vectors] for i in range(0, len(vectors[0]), len(vectors[0]) // parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes, errors, books = [], [0] * len(vectors), []
    for column in cut:
        book = list(column[:entries])
        nearest = lambda v: min(range(len(book)), key=lambda j: (distance(v, book[j]), j))
        for _ in range(rounds):
            at = [nearest(v) for v in column]
            for j in set(at):
                own = [v for v, i in zip(column, at) if i == j]
                book[j] = tuple(sum(x) // len(own) for x in zip(*own))
        codes.append([nearest(v) for v in column])
        errors = [e + distance(v, book[i]) for e, v, i in zip(errors, column, codes[-1])]
        books.append(book)
    return list(map(list, zip(*codes))), errors, books


@pytest.mark.parametrize("scale", [0.03, 3e4])  # coarse values tie often; large ones need exact whole numbers
def test_codes(spark, scale):
    draw = random.Random(2)
    rows = [(i, [draw.randint(-5, 5) * scale for _ in range(8)]) for i in range(400)] + [(400 + i, [scale] * 8) for i in range(200)]
    bad = [(-1, None), (-2, []), (-3, [1.0] * 7), (-4, [1.0] * 12), (-5, [None] * 8), (-6, [math.nan] * 8), (-7, [math.inf] * 8)]
    table = spark.createDataFrame([(i, v, None, "x", 1) for i, v in draw.sample(rows + bad, len(rows + bad))], SCHEMA).repartition(3)
    got, books = compress_vectors(table, parts=4, entries=16, rounds=3)
    whole = [[math.floor(256 * float(np.float32(x))) for x in v] for _, v in rows]
    codes, errors, want = expected(whole, 4, 16, 3)
    assert books.tolist() == [[list(entry) for entry in book] for book in want]
    assert {r.vec_id: (r.codes, r.error) for r in got.collect()} == {i: (c, e) for (i, _), c, e in zip(rows, codes, errors)}


def test_few_odd_and_no_vectors(spark):
    rows = [(None, [1e38] * 4), (7, [-1e38, 0.0, 0.5, 1.0]), (7, [-1e38, 0.0, 0.5, 1.0])]
    table = spark.createDataFrame([(i, v, 1, "x", 1) for i, v in rows], SCHEMA)
    got, books = compress_vectors(table, parts=2, entries=64)
    assert got.count() == 3 and books.shape == (2, 3, 2)
    assert got.agg({"error": "max"}).first()[0] == 0
    got, books = compress_vectors(table.limit(0))
    assert got.count() == 0 and books.size == 0


def test_only_moved_entries_are_compared():
    """An entry that did not move is not looked at again, even if it is wrongly nearer."""
    vectors, book = np.array([[10], [10]]), np.array([[0], [10], [8]])
    codes, distances = np.array([0, 2]), np.array([100, 900])
    reassign(vectors, book, np.array([False, False, True]), codes, distances)
    assert codes.tolist() == [2, 1] and distances.tolist() == [4, 0]
