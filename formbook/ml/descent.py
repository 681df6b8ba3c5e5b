"""Vectorised traversal of many decision trees for a batch of rows.

Trees trained on binned features share a small set of split conditions. Each is evaluated once per batch
into a bitmask with one bit per row, so the upper levels of a tree route 64 rows per machine word.
"""

from collections.abc import Iterator

import numpy as np

# Deeper levels have so many nodes that per-row traversal is cheaper than a bitmask per node.
BITWISE_LEVELS = 8


class TreeTraversal:
    """Traverses the first ``depth`` levels below ``roots``. The other arrays have one entry per node.

    A row goes to the second of a node's ``children`` if its value for the split feature exceeds the
    node's threshold. Both child pointers of a leaf refer to the leaf itself.
    """

    def __init__(
        self,
        roots: np.ndarray,
        children: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        depth: int,
    ):
        self._upper = min(depth, BITWISE_LEVELS)
        self._lower = [(children, features, thresholds)] * (depth - self._upper)
        # Bit n of a node's position within its level encodes the branch taken at level n.
        levels = [roots[:, None]]
        for _ in range(self._upper):
            levels.append(np.hstack([side[levels[-1]] for side in children]))
        self._ends = levels[-1]
        split_nodes = np.hstack(levels)[:, : 2**self._upper - 1]
        values, value_indices = np.unique(thresholds, return_inverse=True)
        split_keys = (
            features[split_nodes].astype(np.int64) * len(values)
            + value_indices[split_nodes]
        )
        unique_keys, split_indices = np.unique(split_keys, return_inverse=True)
        self._questions = list(
            zip(unique_keys // len(values), values[unique_keys % len(values)])
        )
        self._asked = split_indices.reshape(split_nodes.shape).astype(np.int32)

    def nodes_reached(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's final node, one array per tree. ``columns`` has shape (features, rows)."""
        num_rows = columns.shape[1]
        num_words = -(-num_rows // 64)
        split_masks = np.zeros((len(self._questions), num_words), np.uint64)
        for mask, (feature, threshold) in zip(
            split_masks.view(np.uint8), self._questions
        ):
            mask[: -(-num_rows // 8)] = np.packbits(columns[feature] > threshold)
        node_masks = np.empty((2**self._upper, num_words), np.uint64)

        for split_indices, end_nodes in zip(self._asked, self._ends):
            node_masks[0], positions = ~np.uint64(0), np.zeros(num_rows, np.uint8)
            for level in range(self._upper):
                width = 1 << level
                left = node_masks[:width]
                right = node_masks[width : 2 * width]
                split_masks.take(
                    split_indices[width - 1 : 2 * width - 1],
                    axis=0,
                    out=right,
                    mode="wrap",
                )
                right &= left
                left ^= right
                branch_bits = np.bitwise_or.reduce(right).view(np.uint8)
                positions += np.unpackbits(branch_bits, count=num_rows) * np.uint8(
                    width
                )
            nodes = end_nodes.astype(np.intp).take(positions, mode="wrap")
            for children, features, thresholds in self._lower:
                goes_right = (
                    columns[features[nodes], np.arange(num_rows)] > thresholds[nodes]
                )
                nodes = children[goes_right.view(np.uint8), nodes]
            yield nodes
