"""The cutting-stock problem over a histogram of lengths, by column generation."""

from __future__ import annotations

import numpy as np


class _Knapsack:
    """Finds the most valuable pattern within ``room`` (unbounded knapsack), again and again for new values.

    The best single length for every size is doubled: the best pattern of up to 2n lengths for a size is two
    patterns of up to n lengths for two parts of that size.
    """

    def __init__(self, lengths: np.ndarray, room: int):
        self._lengths, self._sizes = lengths, np.arange(room + 1)
        parts = np.arange(room // 2 + 1)
        self._rest = self._sizes[:, None] - parts
        self._out = np.where(self._rest < parts, -np.inf, 0.0)
        self._fits = np.searchsorted(lengths, self._sizes, side="right")

    def best(self, value: np.ndarray) -> np.ndarray:
        """How often to take each length."""
        tops = np.maximum.accumulate(np.append(0.0, value))
        most, splits = tops[self._fits], []
        while True:
            sums = most[:self._rest.shape[1]] + most[self._rest] + self._out
            split = sums.argmax(axis=1)
            doubled = sums[self._sizes, split]
            if not (doubled > most + 1e-12).any():
                break
            splits.append(split)
            most = doubled
        sizes = np.array([self._sizes[-1]])
        for split in reversed(splits):
            sizes = np.concatenate([split[sizes], sizes - split[sizes]])
        fits = self._fits[sizes]
        taken = [int(value[:n].argmax()) for n in fits.tolist() if n and value[:n].max() > 0]
        return np.bincount(taken, minlength=len(value)) if taken else np.zeros(len(value), dtype=np.int64)


def _start(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """As many patterns as lengths and how often to use each: the longest lengths left, until one of them runs out."""
    left = demand.copy()
    alive = np.ones(len(lengths), dtype=bool)
    patterns, uses = np.zeros((len(lengths),) * 2, dtype=np.int64), np.zeros(len(lengths))
    for at in range(len(lengths)):
        free = room
        for k in np.flatnonzero(alive)[::-1]:
            patterns[at, k], free = divmod(free, lengths[k])
        inside = np.flatnonzero(patterns[at])
        times = left[inside] / patterns[at, inside]
        uses[at] = times.min()
        alive[inside[times.argmin()]] = False
        left = np.maximum(left - uses[at] * patterns[at], 0)
    return patterns, uses


def _solve(lengths: np.ndarray, demand: np.ndarray, room: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often to use each, not in whole numbers; ``gap`` from the least number at most."""
    patterns, uses = _start(lengths, demand, room)
    inverse = np.linalg.inv(patterns.T)
    knapsack = _Knapsack(lengths, room)
    least = demand @ lengths / room
    while True:
        price = inverse.sum(axis=0)  # a length's price in sequences: each pattern in use costs one
        column = knapsack.best(price)
        # No way of cutting takes fewer sequences than these two bounds.
        least = max(least, uses.sum() / max(price @ column, 1))
        if uses.sum() <= (1 + gap) * least:
            return patterns, uses
        change = inverse @ column
        rising = change > 1e-9
        ratio = np.full(len(uses), np.inf)
        ratio[rising] = uses[rising] / change[rising]
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        patterns[out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def _fill(lengths: np.ndarray, demand: np.ndarray, room: int) -> list[np.ndarray]:
    """Patterns for what is left: the longest first, each to the fullest sequence that still has room."""
    free = np.empty(0, dtype=np.int64)
    found: list[np.ndarray] = []
    for k in range(len(lengths) - 1, -1, -1):
        for _ in range(demand[k]):
            fits = np.where(free >= lengths[k], free, room + 1)
            if not len(free) or fits.min() > room:
                free = np.append(free, room)
                found.append(np.zeros(len(lengths), dtype=np.int64))
                fits = np.where(free >= lengths[k], free, room + 1)
            at = int(fits.argmin())
            free[at] -= lengths[k]
            found[at][k] += 1
    return found


def cutting_patterns(lengths: np.ndarray, demand: np.ndarray, room: int,
                     gap: float = 5e-4) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) that use each of ``lengths`` exactly ``demand`` times in sequences of ``room``.

    ``lengths`` are distinct and ascending. The linear program's uses are rounded down; the few sequences that this
    leaves, fewer than there are lengths, are filled one by one.
    """
    if not len(lengths):
        return []
    patterns, uses = _solve(lengths, demand.astype(float), room, gap)
    whole = np.floor(uses + 1e-6).astype(np.int64)
    left = demand - whole @ patterns
    while (left < 0).any():  # rounding errors of the program
        whole[np.flatnonzero((patterns[:, left < 0] > 0).any(axis=1) & (whole > 0))[0]] -= 1
        left = demand - whole @ patterns
    return [(p, int(n)) for p, n in zip(patterns, whole) if n] + [(p, 1) for p in _fill(lengths, left, room)]
