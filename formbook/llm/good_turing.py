"""Good-Turing discounting as formulated by Katz (1987)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5


@dataclass(frozen=True)
class Discounts:
    """Discount ratios for one n-gram order; ``ratios[r - 1]`` scales the count of an n-gram seen r times."""

    ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls, counts_of_counts: Mapping[int, int], max_count: int = MAX_DISCOUNTED_COUNT
    ) -> "Discounts":
        """Estimate discounts, where ``counts_of_counts[r]`` is the number of n-grams seen r times.

        The total discounted mass equals the number of singletons. A count is left unchanged if its
        estimate is undefined or outside (0, 1), as happens in tiny or heavily duplicated corpora.
        """

        def estimate_ratio(count: int) -> float:
            singletons = counts_of_counts.get(1, 0)
            cutoff_mass = (max_count + 1) * counts_of_counts.get(max_count + 1, 0)
            if singletons <= cutoff_mass or not counts_of_counts.get(count):
                return 1.0
            turing_ratio = (
                (count + 1)
                * counts_of_counts.get(count + 1, 0)
                / (count * counts_of_counts[count])
            )
            estimate = (turing_ratio * singletons - cutoff_mass) / (
                singletons - cutoff_mass
            )
            return estimate if 0 < estimate < 1 else 1.0

        return cls(tuple(map(estimate_ratio, range(1, max_count + 1))))

    def freed(self, counts: np.ndarray) -> np.ndarray:
        """Return the portion of each count that is reallocated to unseen n-grams."""
        freed_by_count = [
            count * (1 - ratio) for count, ratio in enumerate(self.ratios, 1)
        ]
        return np.array([0.0, *freed_by_count, 0.0]).take(counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - self.freed(counts)


def reserve_unseen_mass(
    total: np.ndarray, freed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each history's denominator and the probability mass reserved for unseen words.

    If none of a history's counts were discounted, add a pseudocount of one for unseen words.
    Otherwise a single unseen word would give the entire text zero probability.
    """
    pseudocount = freed == 0
    return total + pseudocount, (freed + pseudocount) / (total + pseudocount)
