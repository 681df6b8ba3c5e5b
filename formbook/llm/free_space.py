"""Free-space index for best-fit sequence packing."""

from collections import defaultdict
from typing import Any


class FreeSpaceTree:
    """An index of open sequences by free space, with O(log capacity) best-fit lookup.

    This is a segment tree with one leaf per free-space value rather than per sequence (Ding et al.,
    2024). Each node stores the maximum free space of any sequence in its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._open: dict[int, list] = defaultdict(list)

    def put(self, free_space: int, sequence: Any) -> None:
        """Add a sequence to the index unless it is full."""
        if free_space:
            self._open[free_space].append(sequence)
            self._refresh(free_space)

    def take(self, length: int) -> tuple[int, Any] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequence)``, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequence = self._open[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._open[free_space] else 0
        while node := node // 2:
            self._largest[node] = self._largest[2 * node + 1] or self._largest[2 * node]
