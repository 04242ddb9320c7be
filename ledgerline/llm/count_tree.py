"""An R-tree over count vectors of token sets, and the similarity groups it finds.

Tokens are hashed into ``GROUPS`` groups; a set becomes the point of its group counts. Two sets
cannot share more tokens than the sum, over the groups, of the smaller count. Nodes keep the largest
count of each group and the smallest size below them, so the same sum bounds whole subtrees.
"""

from __future__ import annotations

import numpy as np

GROUPS = 32
FANOUT = 16


class CountTree:
    """Points packed bottom-up in order of size; each node covers ``FANOUT`` neighbours."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.percent, sizes = percent, counts.sum(axis=1)
        # Within similar sizes, points with similar first counts lie together.
        self.order = np.lexsort((counts[:, 1], counts[:, 0], np.log2(np.maximum(sizes, 1)).astype(int)))
        level = counts[self.order], sizes[self.order]
        self.levels = [level]
        while len(level[1]) > FANOUT:
            heads = np.arange(0, len(level[1]), FANOUT)
            level = np.maximum.reduceat(level[0], heads), np.minimum.reduceat(level[1], heads)
            self.levels.append(level)

    def search(self, point: np.ndarray) -> np.ndarray:
        """Points that may reach the wanted similarity with the given one, itself included."""
        size, nodes = point.sum(), None
        for i, (most, least) in enumerate(reversed(self.levels)):
            if nodes is None:
                nodes = np.arange(len(least))
            else:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(least)]
            # Jaccard >= p % means an overlap of at least p / (100 + p) of both sizes together.
            shared = np.minimum(most[nodes], point).sum(axis=1)
            nodes = nodes[(100 + self.percent) * shared >= self.percent * (size + least[nodes])]
        return self.order[nodes]


def linked_groups(tokens: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its connected group under "Jaccard similarity of at least ``percent``".

    Sets hold distinct 64-bit tokens. A set that is reached is compared only with those not reached
    yet, so a large group of similar sets takes few comparisons.
    """
    count = len(offsets) - 1
    group = np.full(count, -1)
    sizes = np.diff(offsets)
    of = np.repeat(np.arange(count), sizes)
    counts = np.bincount(of * GROUPS + (tokens >> np.uint64(59)).astype(np.int64), minlength=count * GROUPS).reshape(count, GROUPS)
    tree = CountTree(counts, percent)
    known, number = np.unique(tokens, return_inverse=True)
    mark = np.zeros(len(known), bool)
    for first in range(count):
        if group[first] >= 0:
            continue
        group[first], reached = first, [first]
        while reached:
            at = reached.pop()
            near = tree.search(counts[at])
            near = near[group[near] < 0]
            if not len(near):
                continue
            own = number[offsets[at]:offsets[at + 1]]
            mark[own] = True
            lengths = sizes[near]
            before = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            places = np.repeat(offsets[near] - before, lengths) + np.arange(lengths.sum())
            shared = np.add.reduceat(mark[number[places]], before, dtype=np.int64)
            mark[own] = False
            near = near[100 * shared >= percent * (lengths + len(own) - shared)]
            group[near] = first
            reached.extend(near.tolist())
    return group
