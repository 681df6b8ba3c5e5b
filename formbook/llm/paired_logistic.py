"""Sparse logistic regression with a penalty on the score difference between paired examples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from formbook.llm.batches import lengths_to_offsets

MAX_SWEEPS = 20_000
# Convergence tolerance: fitting stops once every update in a sweep is smaller than this.
SETTLED = 0.01

_BATCH_ROWS = 2048


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_weights(
    examples: pa.Table,
    pairs: pa.Table,
    features: int,
    intercept: float,
    reg_param: float,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and non-negative weights by coordinate descent.

    Each row of ``examples`` has a 0/1 ``label``, its active ``features`` and a ``count``. Each row of
    ``pairs`` has the features ``lost`` and ``gained`` from one side to the other, and a ``weight``. The
    objective is the log loss, plus each pair's weight times its squared logit difference, plus an
    elastic net penalty. Raises ``RuntimeError`` if the fit does not converge.
    """
    labels = examples["label"].to_numpy()
    counts = examples["count"].to_numpy().astype(float)
    example_rows = _rows_by_feature(examples["features"], features)
    lost_rows, gained_rows = (
        _rows_by_feature(pairs[side], features) for side in ("lost", "gained")
    )
    penalties = 2 * pairs["weight"].to_numpy()
    weights, logits, logit_diffs = (
        np.zeros(features),
        np.full(len(labels), intercept),
        np.zeros(len(pairs)),
    )

    def compute_grad_hess(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = sigmoid(logits[rows])
        return (
            counts[rows] @ (probs - labels[rows]),
            counts[rows] @ (probs * (1 - probs)) + 1e-9,
        )

    def find_active_set() -> np.ndarray:
        """Return features with a positive weight or a negative gradient. A sweep skips all others."""
        residuals = counts * (sigmoid(logits) - labels)
        pair_grads = penalties * logit_diffs
        grads = reg_param + _sums_by_feature(examples["features"], residuals, features)
        lost, gained = (
            _sums_by_feature(pairs[side], pair_grads, features)
            for side in ("lost", "gained")
        )
        return np.flatnonzero((weights > 0) | (grads + lost - gained < 0))

    for _ in range(MAX_SWEEPS):
        largest_step = 0.0
        for idx in find_active_set():
            rows, lost, gained = example_rows[idx], lost_rows[idx], gained_rows[idx]
            grad, hess = compute_grad_hess(rows)
            grad = grad + reg_param * (1 + weights[idx])
            hess = hess + reg_param
            if len(lost) or len(gained):
                grad += (
                    penalties[lost] @ logit_diffs[lost]
                    - penalties[gained] @ logit_diffs[gained]
                )
                hess += penalties[lost].sum() + penalties[gained].sum()
            if step := max(-weights[idx], -1.0, min(1.0, -grad / hess)):
                weights[idx] += step
                logits[rows] += step
                logit_diffs[lost] += step
                logit_diffs[gained] -= step
                largest_step = max(largest_step, abs(step))
        grad, hess = compute_grad_hess(slice(None))
        step = float(np.clip(-grad / hess, -1, 1))
        intercept += step
        logits += step
        if max(largest_step, abs(step)) < SETTLED:
            return intercept, weights
    raise RuntimeError(
        f"The weights still move by {largest_step:.3g} after {MAX_SWEEPS} sweeps."
    )


def _sums_by_feature(
    feature_lists: pa.ChunkedArray, values: np.ndarray, features: int
) -> np.ndarray:
    batch_sums = (
        np.bincount(feature_ids, values[rows], features)
        for rows, feature_ids in _iter_entries(feature_lists)
    )
    return sum(batch_sums, np.zeros(features))


def _rows_by_feature(feature_lists: pa.ChunkedArray, features: int) -> list[np.ndarray]:
    offsets = lengths_to_offsets(
        _sums_by_feature(feature_lists, np.ones(len(feature_lists)), features).astype(
            np.int64
        )
    )
    packed_entries = np.empty(offsets[-1], np.int64)
    write_pos = 0
    for rows, feature_ids in _iter_entries(feature_lists):
        packed_entries[write_pos : write_pos + len(rows)] = (
            feature_ids.astype(np.int64) << 32 | rows
        )
        write_pos += len(rows)
    packed_entries.sort()
    packed_entries &= (1 << 32) - 1
    return np.split(packed_entries, offsets[1:])[:features]


def _iter_entries(
    feature_lists: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and feature IDs of all entries, one batch of rows at a time."""
    for start in range(0, len(feature_lists), _BATCH_ROWS):
        batch = feature_lists[start : start + _BATCH_ROWS].combine_chunks()
        rows = np.repeat(np.arange(start, start + len(batch)), batch.value_lengths())
        yield rows, batch.flatten().to_numpy()
