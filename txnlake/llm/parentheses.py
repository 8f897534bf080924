"""Trees as balanced parentheses: every node opens, holds its children and closes."""

from __future__ import annotations

import numpy as np

_BLOCK = 64
_FAR = np.iinfo(np.int64).max


class Parentheses:
    """A tree given by runs: before each path from the root, so many nodes close and so many open.

    Nodes are numbered in the order in which they open. ``opens`` and ``closes`` are their places,
    ``depth`` starts with 0 at the root and ``sizes`` counts the nodes of each subtree.
    """

    def __init__(self, closing: np.ndarray, opening: np.ndarray):
        bits = np.repeat(np.tile(np.array([0, 1], np.int8), len(closing)), np.stack([closing, opening], axis=1).ravel())
        bits = np.append(bits, np.zeros(2 * int(bits.sum()) - len(bits), np.int8))
        excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.opens = np.flatnonzero(bits)
        self.depth = excess[self.opens] - 1
        self.closes = self._find_close(excess)
        self.sizes = (self.closes - self.opens + 1) // 2
        self._pairs = np.append(0, np.cumsum((bits == 1) & (np.append(bits[1:], 1) == 0)))

    def _find_close(self, excess: np.ndarray) -> np.ndarray:
        """Where each node closes: the first later place with as little excess as before it opened.

        Blocks know their least excess, and so do groups of two, four and more blocks. The search
        leaves a node's block, climbs to the first group on the right that goes low enough and
        descends to that group's first such block.
        """
        blocks = np.pad(excess, (0, -len(excess) % _BLOCK), constant_values=_FAR).reshape(-1, _BLOCK)
        groups = [blocks.min(axis=1)]
        while len(groups[-1]) > 1:
            groups.append(np.pad(groups[-1], (0, len(groups[-1]) % 2), constant_values=_FAR).reshape(-1, 2).min(axis=1))
        close = np.zeros(len(self.opens), np.int64)
        block, place = np.divmod(self.opens, _BLOCK)
        near = np.arange(len(close))
        for step in range(1, _BLOCK):
            near = near[place[near] + step < _BLOCK]
            hit = blocks[block[near], place[near] + step] == self.depth[near]
            close[near[hit]] = self.opens[near[hit]] + step
            near = near[~hit]
        far = np.flatnonzero(close == 0)
        at, goal = block[far], self.depth[far]
        level = np.full(len(far), -1)
        for height, least in enumerate(groups):
            right = np.minimum(at + 1, len(least) - 1)
            found = (level < 0) & (at % 2 == 0) & (right > at) & (least[right] <= goal)
            level[found] = height
            at = np.where(found, right, np.where(level < 0, at // 2, at))
        for height in range(len(groups) - 1, 0, -1):
            down = level == height
            left = 2 * at[down]
            at[down] = np.where(groups[height - 1][left] <= goal[down], left, left + 1)
            level[down] -= 1
        for some in np.array_split(np.arange(len(far)), len(far) // 65536 + 1):
            close[far[some]] = at[some] * _BLOCK + (blocks[at[some]] <= goal[some, None]).argmax(axis=1)
        return close

    def leaves(self) -> np.ndarray:
        """How many nodes of each subtree close right after they open."""
        return self._pairs[self.closes] - self._pairs[self.opens]

    def parents(self) -> np.ndarray:
        """Each node's parent, the last node before it that is one level higher; -1 for the root."""
        keys = self.depth * (len(self.depth) + 1) + np.arange(len(self.depth))
        order = np.argsort(keys)
        above = np.searchsorted(keys[order], keys - len(keys) - 1) - 1
        return np.where(self.depth > 0, order[above], -1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the nodes' ``values`` in each subtree."""
        total, start = np.append(0, np.cumsum(values)), np.arange(len(values))
        return total[start + self.sizes] - total[start]

    def minima(self, values: np.ndarray) -> np.ndarray:
        """The least of the nodes' ``values`` in each subtree."""
        result, least, width = np.empty_like(values), values, 1
        while len(least):  # least[i] covers ``width`` nodes from i
            now = np.flatnonzero((self.sizes >= width) & (self.sizes < 2 * width))
            result[now] = np.minimum(least[now], least[now + self.sizes[now] - width])
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        return result
