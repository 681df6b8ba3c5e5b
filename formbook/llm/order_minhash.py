"""Order MinHash (Marçais et al., 2019) of a text's word shingles.

Standard MinHash treats shingles as a set. Here each shingle is labelled with its occurrence number,
and a bucket id is the hash of several lowest-ranked shingles in text order. Texts therefore share
buckets only if they also agree in repetition and order, as alignment requires.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_words,
    text_slices,
)
from formbook.llm.expressions import SHINGLE_WORDS

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of ``vectors`` buckets, each a hash of the ``picks`` lowest-ranked shingles in text order.

    Texts are candidates if they share ``agreements`` buckets. At similarity s, a bucket is shared
    with probability of about s^picks. With the defaults, the false negative rate is one pair in
    30,000 at 0.8, and less than one in a billion at 0.9.
    """

    vectors: int = 32
    picks: int = 3
    agreements: int = 6
    shingle_words: int = SHINGLE_WORDS
    seed: int = 0

    def shingles(self, text: Column) -> Column:
        """Return the shingle hashes of a non-null text in order, ignoring case and whitespace."""

        @F.arrow_udf("array<long>")
        def word_shingles(texts: pa.Array) -> pa.Array:
            batches = map(self._shingle, text_slices(texts))
            return pa.concat_arrays(
                [_as_lists(hashes, offsets) for hashes, offsets in batches]
            )

        return word_shingles(text)

    def buckets(self, text: Column) -> Column:
        """Return the bucket ids of a non-null text, computed over its full length."""

        @F.arrow_udf("array<long>")
        def order_sketch(texts: pa.Array) -> pa.Array:
            bucket_ids = np.concatenate(
                [self._sketch(*self._shingle(batch)) for batch in text_slices(texts)]
            )
            return _as_lists(
                bucket_ids.ravel(), np.arange(len(texts) + 1) * self.vectors
            )

        return order_sketch(text)

    def _shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened shingle hashes and per-text offsets. A short text yields a single shingle."""
        words, indices, word_counts = dictionary_encode_words(texts, _tokenize)
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            indices
        ]
        shingle_counts = np.maximum(word_counts - self.shingle_words + 1, 1)
        offsets = lengths_to_offsets(shingle_counts)
        word_offsets = lengths_to_offsets(word_counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            word_offsets[:-1] - offsets[:-1], shingle_counts
        )
        remaining_words = np.repeat(word_offsets[1:], shingle_counts) - starts

        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.shingle_words):
            shingles = _mix(
                shingles
                + hashes.take(starts + step, mode="clip") * (step < remaining_words)
            )
        return shingles, offsets

    def _sketch(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = offsets[:-1]
        text_salts = np.repeat(_mix(starts.astype(np.uint64)), np.diff(offsets))
        labelled_hashes = (
            _mix(hashes + _occurrence_numbers(hashes ^ text_salts)) & _HIGH_32_BITS_MASK
        )
        positions = np.arange(len(hashes), dtype=np.uint64)
        multipliers = (
            _mix(
                np.arange(self.vectors, dtype=np.uint64) + self.seed * self.vectors + 1
            )
            | 1
        )

        selected = np.empty((len(starts), self.vectors, self.picks), np.int64)
        for vector, multiplier in enumerate(multipliers):
            # The high 32 bits hold a shingle's rank and the low 32 bits hold its position.
            ranked = labelled_hashes * multiplier
            ranked |= positions
            for pick in range(self.picks):
                selected[:, vector, pick] = min_positions = (
                    np.minimum.reduceat(ranked, starts) & ~_HIGH_32_BITS_MASK
                )
                ranked[min_positions] |= _HIGH_32_BITS_MASK

        bucket_ids = multipliers
        ordered_hashes = hashes[np.sort(selected)]
        for pick in range(self.picks):
            bucket_ids = _mix(bucket_ids + ordered_hashes[..., pick])
        return bucket_ids


def _tokenize(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))


def _as_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    ranks = np.arange(len(values))
    is_first = np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    occurrences = np.empty(len(values), np.uint64)
    occurrences[order] = ranks - np.maximum.accumulate(ranks * is_first)
    return occurrences
