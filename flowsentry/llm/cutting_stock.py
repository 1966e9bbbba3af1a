"""Column generation solver for the cutting-stock problem over a histogram of lengths.

A pattern specifies how many pieces of each size go into one bin. The linear program chooses the
pattern counts that pack every piece into the fewest bins. Its dual values are the prices in a
knapsack subproblem, which finds patterns with negative reduced cost (Gilmore and Gomory, 1961).
Runtime depends on the capacity and the number of sizes, not on the number of pieces.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 24


@dataclass(frozen=True)
class CuttingPlan:
    """``repeats[p]`` bins each hold ``patterns[p, s]`` pieces no longer than ``sizes[s]``."""

    sizes: np.ndarray
    patterns: np.ndarray
    repeats: np.ndarray

    @property
    def bins(self) -> int:
        return int(self.repeats.sum())


def plan_cutting(
    histogram: np.ndarray, max_sizes: int = 256, gap: float = 1e-3
) -> CuttingPlan:
    """Pack ``histogram[n]`` pieces of each length n into bins of capacity ``len(histogram) - 1``.

    Lengths are rounded up to at most ``max_sizes`` size classes. The linear program stops once its
    relative optimality gap is within ``gap``. Its pattern counts are rounded down, and the
    remaining pieces, less than one bin per size, are packed with first-fit decreasing.
    """
    capacity = len(histogram) - 1
    sizes, demand = _build_size_classes(histogram, max_sizes)
    if not len(sizes):
        return CuttingPlan(sizes, np.zeros((0, 0), np.int64), demand)
    patterns, usage = solve_relaxation(sizes, demand, capacity, gap)
    repeats = np.zeros(len(patterns), np.int64)
    remaining = demand.copy()
    for index, pattern in enumerate(patterns):
        used = pattern > 0
        repeats[index] = min(
            int(usage[index] + 1e-6), (remaining[used] // pattern[used]).min()
        )
        remaining -= repeats[index] * pattern
    extra_bins = _first_fit(sizes, remaining, capacity)
    patterns = np.vstack([patterns, extra_bins])
    repeats = np.append(repeats, np.ones(len(extra_bins), int))
    return CuttingPlan(sizes, patterns[repeats > 0], repeats[repeats > 0])


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float,
    max_pricings: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional counts, using revised simplex with column generation.

    Every intermediate basis is feasible. Convergence is very slow near the optimum, so the search
    also stops after ``max_pricings`` pricing rounds.
    """
    # Perturb the demand to break ties, which could make the simplex method cycle.
    perturbed = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = _Basis(sizes, perturbed, capacity)
    lower_bound = sizes @ perturbed / capacity
    for _ in range(max_pricings):
        columns = best_patterns(sizes, basis.prices(), capacity)
        lower_bound = max(
            lower_bound, basis.usage.sum() / (columns @ basis.prices()).max()
        )
        for _ in range(_PIVOTS_PER_PRICING):
            values = columns @ basis.prices()
            if values.max() <= 1 + _EPSILON:
                break
            basis.take_in(columns[values.argmax()])
        if basis.usage.sum() <= lower_bound * (1 + max(gap, _EPSILON)):
            break
    return basis.patterns, basis.usage


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded knapsack table."""
    value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= value[size]:
            continue
        while (
            size <= capacity
        ):  # Binary decomposition: 1, 2, 4, ... copies can form any count.
            candidate = value[:-size] + price
            last_piece[size:][candidate > value[size:]] = index
            np.maximum(value[size:], candidate, out=value[size:])
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_piece[free_space] >= 0)):
        pieces = last_piece[free_space[unfilled]]
        patterns[unfilled, pieces] += 1
        free_space[unfilled] -= sizes[pieces]
    return patterns


class _Basis:
    """Simplex basis with one pattern per size, whose ``usage`` counts meet the demand exactly."""

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int) -> None:
        """Start with one bin per piece, then pivot in greedy patterns, largest size first."""
        self.patterns = np.eye(len(sizes), dtype=np.int64)
        self.usage = demand.copy()
        self._inverse = np.eye(len(sizes))
        unplaced = list(range(len(sizes)))
        while unplaced:
            pattern = np.zeros_like(sizes)
            free_space = capacity
            for index in reversed(unplaced):
                pattern[index], free_space = divmod(free_space, sizes[index])
            unplaced.remove(self.take_in(pattern))

    def prices(self) -> np.ndarray:
        """Return the dual values: the marginal cost, in bins, of one more piece of each size."""
        return self._inverse.sum(axis=0)

    def take_in(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis and return the index of the leaving pattern."""
        nonzero = np.flatnonzero(pattern)
        direction = self._inverse[:, nonzero] @ pattern[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = int(
            candidates[(self.usage[candidates] / direction[candidates]).argmin()]
        )
        step = self.usage[leaving] / direction[leaving]
        row = self._inverse[leaving] / direction[leaving]
        self.usage = np.maximum(self.usage - step * direction, 0)
        self._inverse -= np.outer(direction, row)
        self.patterns[leaving], self.usage[leaving], self._inverse[leaving] = (
            pattern,
            step,
            row,
        )
        return leaving


def _build_size_classes(
    histogram: np.ndarray, max_sizes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily merge lengths into the next larger size, choosing the merge with the least waste."""
    sizes = np.flatnonzero(histogram)
    demand = histogram[sizes]
    while len(sizes) > max_sizes:
        merge_index = (demand[:-1] * np.diff(sizes)).argmin()
        demand[merge_index + 1] += demand[merge_index]
        sizes = np.delete(sizes, merge_index)
        demand = np.delete(demand, merge_index)
    return sizes, demand


def _first_fit(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    # First fit leaves at most one bin half empty, which bounds the number of bins needed.
    free_space = np.full(2 * int(sizes @ demand) // capacity + 1, capacity)
    patterns = np.zeros((len(free_space), len(sizes)), np.int64)
    for index in np.flatnonzero(demand)[::-1]:
        placed = np.minimum(np.cumsum(free_space // sizes[index]), demand[index])
        patterns[:, index] = np.diff(placed, prepend=0)
        free_space -= patterns[:, index] * sizes[index]
    return patterns[free_space < capacity]
