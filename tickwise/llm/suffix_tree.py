"""Common extensions in a sequence of numbers, from Ukkonen's suffix tree and lowest common ancestors in it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _grow(symbols: Sequence[int]) -> tuple[dict[int, int], list[int], list[int], list[int], int]:
    """Ukkonen's tree of ``symbols``, whose last entry occurs nowhere else.

    Returns children (by node * width + first symbol), each node's first position, the end of its edge, its suffix
    (-1 for inner nodes), and the width. Node 0 is the root.
    """
    size = len(symbols)
    width = max(symbols) + 1
    children: dict[int, int] = {}
    first, end, link, suffix = [0], [0], [0], [-1]
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = at
            key = node * width + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(first)
                first.append(at)
                end.append(size)
                link.append(0)
                suffix.append(at - waiting + 1)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = first[child]
                span = end[child] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if symbols[begin + length] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                split = len(first)
                children[key] = split
                first += begin, at
                end += begin + length, size
                link += 0, 0
                suffix += -1, at - waiting + 1
                first[child] = begin + length
                children[split * width + symbols[begin + length]] = child
                children[split * width + symbol] = split + 1
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return children, first, end, suffix, width


class CommonPrefixes:
    """How long the suffixes from any two positions agree, in constant time each.

    ``rank`` is the place of each suffix among all suffixes in sorted order. A tour of the tree passes the leaves in that
    order; between two leaves, the shallowest node it meets is their lowest common ancestor, whose depth is the answer.
    A sparse table has the shallowest depth of every stretch whose length is a power of two.
    """

    def __init__(self, symbols: Sequence[int]):
        symbols = [*symbols, max(symbols, default=0) + 1]
        children, first, end, suffix, width = _grow(symbols)
        # Children in descending order, as the tour takes them from the end of its stack.
        keys = np.fromiter(children, np.int64, len(children))
        order = np.argsort(-keys)
        kids = np.fromiter(children.values(), np.int64, len(children))[order]
        owners = keys[order] // width
        bounds = np.searchsorted(-owners, -np.arange(len(first) + 1) + 0.5).tolist()
        parent = np.zeros(len(first), dtype=np.int64)
        parent[kids] = owners
        # Between the leaves of two children, the tour turns at their parent. It just goes down to a first child.
        turning = np.ones(len(first), dtype=bool)
        turning[kids[np.append(owners[1:] != owners[:-1], True)]] = False
        parent, turning, kids, length = parent.tolist(), turning.tolist(), kids.tolist(), len(symbols)
        depth = [0] * len(first)
        leaves, turns = [], []
        stack, turn = kids[bounds[1]:bounds[0]], 0
        while stack:
            node = stack.pop()
            above = depth[parent[node]]
            if turning[node]:
                turn = above
            if suffix[node] < 0:
                depth[node] = above + end[node] - first[node]
                stack += kids[bounds[node + 1]:bounds[node]]
            else:
                leaves.append(suffix[node])
                turns.append(turn)
        self.rank = np.empty(length, dtype=np.int64)
        self.rank[leaves] = np.arange(length)
        table = np.array(turns, dtype=np.int32)
        self._table = [table]
        while 2 << (len(self._table) - 1) <= length:
            step = 1 << (len(self._table) - 1)
            table = np.minimum(table[:-step], table[step:])
            self._table.append(table)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The common prefix of the suffixes from ``left`` and ``right``, which differ in every pair."""
        a, b = self.rank[left], self.rank[right]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self._table[k][low[here]], self._table[k][high[here] - (1 << int(k))])
        return found
