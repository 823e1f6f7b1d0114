"""Cutting-stock patterns by column generation.

Given how many items there are of each whole size, find patterns (how many
items of each size share one bin) and how often to use each, with nearly as
few bins as possible. The linear program over patterns starts with one
pattern per size; a knapsack dynamic program over the dual prices proposes
the next pattern until none helps. Fractional uses are rounded down and the
few items left over are packed largest first. The work depends on the number
of sizes only, not on the number of items.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-9


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price that fits, and that price."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = sizes <= room
        gain = np.where(fits, value[np.where(fits, room - sizes, 0)] + prices, -1.0)
        best = int(gain.argmax())
        value[room], choice[room] = value[room - 1], -1
        if gain[best] > value[room] + TOLERANCE:
            value[room], choice[room] = gain[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def fractional_uses(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The optimal basis of the linear program: patterns (columns) and uses."""
    basis = np.diag((capacity // sizes).astype(float))
    uses = demand / np.diag(basis)
    for _ in range(40 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = best_pattern(np.maximum(prices, 0), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > TOLERANCE, uses / np.where(change > TOLERANCE, change, 1), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        uses = np.maximum(uses - step * change, 0)
        uses[leaves] = step
        basis[:, leaves] = column
    return basis, uses


def cut_patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({size: items}, bins)`` that use every item of ``counts``
    (size -> number of items) exactly once."""
    sizes = np.array(sorted((s for s, n in counts.items() if n > 0), reverse=True), int)
    if not len(sizes):
        return []
    demand = np.array([counts[int(s)] for s in sizes], float)
    basis, uses = fractional_uses(sizes, demand, capacity)
    left = np.array([counts[int(s)] for s in sizes])
    found: dict[tuple[int, ...], int] = {}
    for column, use in zip(basis.T.round().astype(int), uses, strict=True):
        # Rounding errors must not use more items than there are.
        most = min((left[i] // column[i] for i in np.flatnonzero(column)), default=0)
        bins = int(min(np.floor(use + 1e-6), most))
        if bins > 0:
            found[tuple(column)] = found.get(tuple(column), 0) + bins
            left = left - bins * column
    while left.any():
        column, room = np.zeros(len(sizes), int), capacity
        for i, size in enumerate(sizes):
            column[i] = min(left[i], room // size)
            room -= column[i] * size
        bins = int(min(left[i] // column[i] for i in np.flatnonzero(column)))
        found[tuple(column)] = found.get(tuple(column), 0) + bins
        left = left - bins * column
    return [({int(s): int(n) for s, n in zip(sizes, p, strict=True) if n}, bins) for p, bins in found.items()]
