"""BK-trees over 64-bit codes, many trees at once in flat arrays.

A node's children are keyed by their Hamming distance to it. A search at radius
r that meets a node at distance d follows only the edges from d - r to d + r.
Trees are built and searched level by level, so numpy does the work for all
trees and queries of a level together.
"""

from __future__ import annotations

import numpy as np

PAIRS_AT_ONCE = 300_000


class Forest:
    """One BK-tree for each value of ``tree``; ``tree`` must be sorted and run from 0."""

    def __init__(self, codes: np.ndarray, tree: np.ndarray):
        n = len(codes)
        self.codes, self.tree = codes, tree
        self.root = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]]) if n else np.empty(0, np.int64)
        self.edge = np.zeros(n, np.int64)
        parent = np.full(n, -1, np.int64)
        above = self.root[tree] if n else tree
        rest = np.flatnonzero(above != np.arange(n))
        above = above[rest]
        while rest.size:
            gap = np.bitwise_count(codes[rest] ^ codes[above]).astype(np.int64)
            order = np.lexsort((rest, gap, above))
            rest, above, gap = rest[order], above[order], gap[order]
            first = np.r_[True, (above[1:] != above[:-1]) | (gap[1:] != gap[:-1])]
            child = rest[first]
            parent[child], self.edge[child] = above[first], gap[first]
            above = child[np.cumsum(first) - 1]
            rest, above = rest[~first], above[~first]
        self.children = np.argsort(parent, kind="stable")[len(self.root):]
        self.n_children = np.bincount(parent[parent >= 0], minlength=n)
        self.first_child = np.cumsum(self.n_children) - self.n_children

    def near(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of one tree at most ``radius`` bits apart; queries are positions."""
        found, node = [(queries[:0], queries[:0])], self.root[self.tree[queries]]
        while queries.size:
            gap = np.bitwise_count(self.codes[queries] ^ self.codes[node]).astype(np.int64)
            hit = (gap <= radius) & (queries != node)
            found.append((queries[hit], node[hit]))
            counts = self.n_children[node]
            step = np.repeat(np.arange(len(node)), counts)
            within = np.arange(len(step)) - np.repeat(np.cumsum(counts) - counts, counts)
            child = self.children[self.first_child[node][step] + within]
            follow = np.abs(self.edge[child] - gap[step]) <= radius
            queries, node = queries[step][follow], child[follow]
        return tuple(map(np.concatenate, zip(*found)))


def _settle(label: np.ndarray) -> None:
    """Point every entry straight at the smallest position of its group."""
    while not np.array_equal(up := label[label], label):
        label[:] = up


def linked_groups(codes: np.ndarray, tree: np.ndarray, radius: int) -> np.ndarray:
    """For each code the first position it is linked to within its tree, through
    any chain of codes at most ``radius`` bits apart.

    A link joins two groups, so it is found from either side. Once all codes
    outside a tree's largest group have been searched for, no link is missing:
    a dense group of near copies costs little more than its size.
    """
    forest, n = Forest(codes, tree), len(codes)
    label, todo = np.arange(n), np.ones(n, bool)
    cost = np.bincount(tree)[tree] if n else label
    while n:
        size = np.bincount(label, minlength=n)[label] * n + label
        largest = np.zeros(len(forest.root), np.int64)
        np.maximum.at(largest, tree, size)
        rest = np.flatnonzero(todo & (size != largest[tree]))
        if not rest.size:
            break
        batch = rest[: max(1, np.searchsorted(np.cumsum(cost[rest]), PAIRS_AT_ONCE))]
        todo[batch] = False
        a, b = forest.near(batch, radius)
        while a.size:
            a, b = label[a], label[b]
            a, b = a[a != b], b[a != b]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            _settle(label)
    return label
