"""Banded alignment of shingle sequences, computed within a single task.

An alignment matches equal shingles in order and treats the rest as gaps. The similarity of two texts
is the fraction of positions in their optimal alignment that are matches. This equals the Jaccard
similarity of their shingles unless passages have been moved or repeated.
"""

import math

import numpy as np
import pyarrow as pa

from formbook.llm.batches import flatten_lists

# Prevents floating-point error from rejecting a pair that lies exactly on the threshold.
TOLERANCE = 1e-9

_NARROW_BAND = 32
_BITS_PER_SHINGLE = 8


def merge_similar_classes(
    shingles: pa.Array, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge classes containing similar texts and return the new labels, keeping the lowest per class.

    Pairs already in the same class are skipped. So are pairs whose parity bitmaps have a Hamming
    distance above the allowed number of gaps, since each gap flips a single bit.
    """
    flat, offsets = flatten_lists(shingles)
    hashes = flat.to_numpy()
    lengths = np.diff(offsets)
    labels = labels.copy()
    sequences = np.split(hashes, offsets[1:-1])
    bitmaps = _parity_bitmaps(hashes, lengths)
    max_gap_ratio = (1 - threshold) / (1 + threshold) + TOLERANCE
    for i, sequence in enumerate(sequences):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(axis=1)
        within_bound = distances <= max_gap_ratio * (lengths[candidates] + lengths[i])
        for j in candidates[within_bound][np.argsort(distances[within_bound])]:
            low, high = sorted((labels[i], labels[j]))
            if low != high and is_similar(sequence, sequences[j], threshold):
                labels[labels == high] = low
    return labels


def _parity_bitmaps(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one bitmap per text by toggling one bit for each of its shingles."""
    num_words = math.ceil(_BITS_PER_SHINGLE * lengths.mean() / 64)
    bitmaps = np.zeros((len(lengths), num_words), np.uint64)
    word_indices = (
        np.repeat(np.arange(len(lengths)) * num_words, lengths)
        + (hashes >> 6) % num_words
    )
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, 1 << (hashes.view(np.uint64) & 63))
    return bitmaps


def is_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity of two sequences is at least ``threshold``.

    Shingles found in only one sequence are removed first, then the common prefix and suffix. A narrow
    band resolves most remaining cases, and the full band covers every alignment with enough matches.
    """
    min_matches = math.ceil(threshold * (len(a) + len(b)) / (1 + threshold) - TOLERANCE)
    short, long = sorted((a[_occurs_in(a, b)], b[_occurs_in(b, a)]), key=len)
    for _ in ("common start", "common end"):
        prefix_len = np.append(short != long[: len(short)], True).argmax()
        short, long, min_matches = (
            short[prefix_len:][::-1],
            long[prefix_len:][::-1],
            min_matches - prefix_len,
        )
    if not 0 < min_matches <= len(short):
        return bool(min_matches <= 0)
    max_unmatched = len(short) - min_matches
    band_radii = sorted({min(_NARROW_BAND, max_unmatched), max_unmatched})
    return any(
        _count_banded_matches(short, long, radius) >= min_matches
        for radius in band_radii
    )


def _occurs_in(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    sorted_reference = np.sort(reference)
    return (
        sorted_reference.take(np.searchsorted(sorted_reference, values), mode="clip")
        == values
    )


def _count_banded_matches(short: np.ndarray, long: np.ndarray, radius: int) -> int:
    """Return the longest common subsequence length within ``radius`` of the start and end diagonals."""
    dp_row = np.zeros(len(long) + 1, np.int32)
    lookahead = len(long) - len(short) + radius
    for i, shingle in enumerate(short):
        low = max(0, i - radius)
        high = min(len(long), i + 1 + lookahead)
        cells = dp_row[low + 1 : high + 1]
        np.maximum.accumulate(
            np.maximum(dp_row[low:high] + (long[low:high] == shingle), cells), out=cells
        )
    return int(dp_row[-1])
