"""The trie of shared conversation starts against a brute-force version, on made-up chat turns."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from txnlake.llm.parentheses import Parentheses
from txnlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def expected(rows, ids=()):
    turns = collections.defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    nodes = collections.defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv)
    children = collections.Counter(path[:-1] for path in nodes if path)
    below = collections.defaultdict(list)
    for path in nodes:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    return sorted((
        min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), children[path],
        sum(not children[p] for p in below[path]), sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below[path] if p),
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if paths[c] == path).encode()).hexdigest(),
    ) for path, convs in nodes.items())


def found(spark, rows, ids=None, **options):
    turns = spark.createDataFrame([(*row, 9, "x") for row in rows], SCHEMA).repartition(3)
    extra = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(tuple(row) for row in prefix_trie(turns, extra, **options).collect())


@pytest.mark.parametrize("shard_turns", [1 << 20, 20])
def test_shared_starts(spark, shard_turns):
    draw, rows = random.Random(5), []
    for conv in range(1500):  # few different texts, so that starts are shared at every depth and copies are many
        rows += [(conv, turn, draw.choice(["user", "bot"]), draw.choice(["ä", "bb", "", "𝄞𝄞𝄞"])) for turn in range(draw.randint(1, 6))]
    rows += [(2000 + i, turn, "user", "same") for i in range(700) for turn in range(3)]
    rows += [(3000, turn, "user", "long") for turn in range(400)]
    assert found(spark, rows, shard_turns=shard_turns) == expected(rows)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", None), (2, 0, "", ""), (2, 0, "", ""), (3, 5, "user", ""), (None, 0, "user", "a"),
            (-4, 0, "us", "er"), (4, 0, "user", ""), (5, 7, "user", "x" * 100_000)]
    assert found(spark, rows, [6, 7, 1]) == expected(rows, [6, 7])
    assert found(spark, [], [3]) == expected([], [3])
    assert found(spark, []) == []


def test_parentheses():
    draw = random.Random(1)
    depth, closing, opening = 0, [], []
    for _ in range(3000):
        closing.append(draw.randint(0, depth - 1) if depth > 1 else 0)
        opening.append(draw.randint(1, 90 if draw.random() < 0.02 else 3))
        depth += opening[-1] - closing[-1]
    tree = Parentheses(np.array(closing), np.array(opening))
    stack, parent, close = [], {}, {}
    bits = [bit for c, o in zip(closing, opening) for bit in [0] * c + [1] * o] + [0] * depth
    for place, bit in enumerate(bits):
        if bit:
            parent[place] = stack[-1] if stack else None
            stack.append(place)
        else:
            close[stack.pop()] = place
    opens = tree.opens.tolist()
    assert tree.closes.tolist() == [close[place] for place in opens]
    assert [opens[p] if p >= 0 else None for p in tree.parents().tolist()] == [parent[place] for place in opens]
    values = np.array([draw.randint(0, 99) for _ in opens])
    ranges = [values[i:i + size] for i, size in enumerate(tree.sizes)]
    assert tree.minima(values).tolist() == [min(r) for r in ranges]
    assert tree.sums(values).tolist() == [sum(r) for r in ranges]
