"""Solve the cutting-stock problem on a histogram by column generation (Gilmore and Gomory, 1961).

Items have integer widths from 1 to the bin capacity. A pattern specifies how many items of each
width go into one bin, and the linear program determines how often to use each pattern. Its size
depends only on the capacity, not on the number of documents.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Widths of the items in one bin, in descending order.
Pattern = tuple[int, ...]

_RELATIVE_GAP = 1e-4
_PIVOTS_PER_WIDTH = 40
_EPSILON = 1e-9


def plan_patterns(demand: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of bins to fill with each pattern to meet the demand exactly.

    The fractional solution is rounded down, leaving less than one bin per pattern. The remaining
    items are packed with best-fit decreasing.
    """
    if not demand:
        return {}
    widths = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[width] for width in widths])
    plan: Counter[Pattern] = Counter()
    for counts, amount in zip(*solve_relaxation(widths, remaining, capacity)):
        used = counts > 0
        n_bins = min(int(amount + 1e-6), int((remaining[used] // counts[used]).min()))
        if n_bins > 0:
            plan[tuple(np.repeat(widths, counts).tolist())] += n_bins
            remaining = remaining - n_bins * counts
    plan.update(_best_fit_decreasing(np.repeat(widths, remaining).tolist(), capacity))
    return dict(sorted(plan.items(), reverse=True))


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LP relaxation's patterns (rows of counts per width) and fractional bin counts.

    The revised simplex method starts from single-width patterns. Each iteration prices the widths
    with the dual values and pivots the highest-value pattern into the basis, until a lower bound
    shows that the solution is within tolerance or the pivot limit is reached.
    """
    patterns = np.diag(capacity // widths)
    basis_inv = np.diag(1 / (capacity // widths))
    amounts = basis_inv @ demand
    lower_bound = widths @ demand / capacity
    for _ in range(_PIVOTS_PER_WIDTH * len(widths)):
        entering, value = solve_knapsack(widths, basis_inv.sum(axis=0), capacity)
        lower_bound = max(lower_bound, amounts.sum() / max(value, 1))
        if amounts.sum() <= lower_bound * (1 + _RELATIVE_GAP):
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(amounts[candidates] / direction[candidates])]

        step = amounts[leaving] / direction[leaving]
        row = basis_inv[leaving] / direction[leaving]
        amounts = np.maximum(amounts - step * direction, 0)
        basis_inv -= np.outer(direction, row)
        patterns[leaving], amounts[leaving], basis_inv[leaving] = entering, step, row
    return patterns, amounts


def solve_knapsack(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack and return the optimal counts per width and total price."""
    price_by_width = np.zeros(capacity + 1)
    price_by_width[widths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_width = np.zeros(capacity + 1, int)
    for size in range(1, capacity + 1):
        totals = best_value[:size] + price_by_width[size:0:-1]
        prev_size = totals.argmax()
        best_value[size], last_width[size] = totals[prev_size], size - prev_size

    counts = np.zeros(capacity + 1, int)
    size = capacity
    while size:
        counts[last_width[size]] += price_by_width[last_width[size]] > 0
        size -= last_width[size]
    return counts[widths], float(best_value[capacity])


def _best_fit_decreasing(descending_widths: list[int], capacity: int) -> list[Pattern]:
    bins: list[list[int]] = [[] for _ in descending_widths]
    free_space = np.full(len(bins), capacity)
    for width in descending_widths:
        best_bin = np.argmin(np.where(free_space >= width, free_space, capacity + 1))
        bins[best_bin].append(width)
        free_space[best_bin] -= width
    return [tuple(widths) for widths in bins if widths]
