"""Plan sequence packing with linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from piece counts per length and represents sequences with the same layout as a
single range. Its size and cost therefore depend on the sequence length, not on the corpus size.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from formbook.llm.free_space import FreeSpaceTree

# Grouping schemes to try, as (number of groups, fraction of capacity above which a piece is large).
# Lower thresholds find configurations with more pieces, but waste more space on rounding.
SCHEMES = ((128, 1 / 3), (64, 1 / 4), (48, 1 / 5), (24, 1 / 8), (1, 1 / 2))

_TOLERANCE = 1e-9
_MAX_PIVOTS_PER_SIZE = 1_000


class Placement(NamedTuple):
    """Equal-length pieces, starting at ``first_rank``, assigned to consecutive sequences at one offset."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Plan:
    """A partial plan that tracks placements and the ranges of equally filled sequences with free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = counts
        self._waiting = Counter(counts)
        self._capacity = capacity
        self._space = FreeSpaceTree(capacity)
        self._opened = 0

    def substitute(self, slots: list[Counter], num_sequences: int) -> None:
        """Fill ``num_sequences`` new sequences, each with one actual piece from every slot's group."""
        ranges = [(self._capacity, self._open(num_sequences))]
        for group in slots:
            next_ranges = []
            for free_space, sequences in ranges:
                while sequences:
                    length = max(+group)
                    assigned = sequences[: group[length]]
                    sequences = sequences[group[length] :]
                    group[length] -= len(assigned)
                    next_ranges.append(
                        (self._place(length, 1, free_space, assigned), assigned)
                    )
            ranges = next_ranges
        for free_space, sequences in ranges:
            self._space.put(free_space, sequences)

    def best_fit_the_rest(self) -> None:
        """Place all remaining pieces using best-fit decreasing."""
        for length in sorted(self._waiting, reverse=True):
            while remaining := self._waiting[length]:
                num_sequences = -(-remaining // (self._capacity // length))
                free_space, sequences = self._space.take(length) or (
                    self._capacity,
                    self._open(num_sequences),
                )
                per_sequence = min(remaining, free_space // length)
                used = sequences[: remaining // per_sequence]
                unused = sequences[remaining // per_sequence :]
                self._space.put(
                    self._place(length, per_sequence, free_space, used), used
                )
                if unused:
                    self._space.put(free_space, unused)

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _place(
        self, length: int, per_sequence: int, free_space: int, sequences: range
    ) -> int:
        rank = self._counts[length] - self._waiting[length]
        num_pieces = per_sequence * len(sequences)
        offset = self._capacity - free_space
        self.placements.append(
            Placement(length, rank, num_pieces, sequences.start, per_sequence, offset)
        )
        self._waiting[length] -= num_pieces
        return free_space - per_sequence * length


def select_best_plan(
    counts: Mapping[int, int],
    capacity: int,
    schemes: Sequence[tuple[int, float]] = SCHEMES,
) -> list[Placement]:
    """Try each scheme and return the first plan with the fewest sequences, stopping at the lower bound."""
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    plans = {}
    for groups, large_threshold in schemes:
        plan = plan_sequences(counts, capacity, groups, large_threshold)
        num_sequences = max(
            (p.first_sequence + p.pieces // p.per_sequence for p in plan), default=0
        )
        plans.setdefault(num_sequences, plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def plan_sequences(
    counts: Mapping[int, int], capacity: int, groups: int, large_threshold: float
) -> list[Placement]:
    """Pack ``counts[length]`` pieces of each length, approximately minimizing the number of sequences.

    Pieces longer than ``large_threshold * capacity`` are split into ``groups`` equal-count groups and
    rounded up to the group's maximum length. Rounding is skipped if there are at most ``groups`` distinct
    lengths. The optimal mix of configurations for these sizes is then filled with the actual pieces.
    Small pieces, and large pieces left over from rounding, are placed by best fit.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Piece lengths must be from 1 to {capacity}.")
    large_counts = {
        length: n
        for length, n in counts.items()
        if large_threshold * capacity < length < capacity
    }
    exact_groups = [
        Counter({length: large_counts[length]})
        for length in sorted(large_counts, reverse=True)
    ]
    grouped = (
        linear_groups(large_counts, groups)
        if len(large_counts) > groups
        else exact_groups
    )
    plan = _Plan(counts, capacity)
    sizes = [max(group) for group in grouped]
    demand = [group.total() for group in grouped]
    for configuration, multiplicity in solve_configuration_lp(sizes, demand, capacity):
        num_sequences = min(
            int(multiplicity),
            *(grouped[idx].total() // n for idx, n in configuration.items()),
        )
        if num_sequences > 0:
            plan.substitute(
                [grouped[idx] for idx in sorted(configuration.elements())],
                num_sequences,
            )
    plan.best_fit_the_rest()
    return plan.placements


def linear_groups(counts: Mapping[int, int], groups: int) -> list[Counter]:
    """Split the length histogram into at most ``groups`` equal-count groups, longest pieces first."""
    group_size = -(-sum(counts.values()) // groups)
    grouped, free_slots = [], 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                grouped.append(Counter())
                free_slots = group_size
            grouped[-1][length] = assigned = min(remaining, free_slots)
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return grouped


def solve_configuration_lp(
    sizes: list[int], demand: list[int], capacity: int
) -> list[tuple[Counter, float]]:
    """Return the (configuration, multiplicity) pairs that meet the demand with the fewest sequences.

    Solves the LP relaxation by column generation (Gilmore and Gomory, 1961).
    """
    basis = [Counter([idx]) for idx in range(len(sizes))]
    basis_inv = np.eye(len(sizes))
    # Equal demands tie in the ratio test, so perturb them slightly to prevent simplex cycling.
    solution = np.array(demand) * (
        1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    )
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes) + 1):
        best_value, entering = _solve_knapsack(
            np.array(sizes), basis_inv.sum(axis=0), capacity
        )
        if best_value <= 1 + _TOLERANCE:
            return list(zip(basis, np.round(basis_inv @ demand, 6).tolist()))
        direction = basis_inv[:, entering].sum(axis=1)
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        basis_inv = basis_inv - np.outer(direction, pivot_row)
        solution = solution - step * direction
        basis_inv[leaving], solution[leaving], basis[leaving] = (
            pivot_row,
            step,
            Counter(entering),
        )
    raise RuntimeError(
        f"The search for configurations of {len(sizes)} sizes goes in circles."
    )


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, list[int]]:
    """Solve the unbounded knapsack for one sequence and return the maximum value and its item indices."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for idx in np.flatnonzero(prices > _TOLERANCE):
        size = sizes[idx]
        for start in range(size, capacity + 1, size):
            span = slice(start, min(start + size, capacity + 1))
            candidates = best_values[span.start - size : span.stop - size] + prices[idx]
            is_better = candidates > best_values[span] + _TOLERANCE
            best_values[span][is_better], last_item[span][is_better] = (
                candidates[is_better],
                idx,
            )
    selected, remaining = [], capacity
    while last_item[remaining] >= 0:
        selected.append(int(last_item[remaining]))
        remaining -= sizes[last_item[remaining]]
    return best_values[capacity], selected
