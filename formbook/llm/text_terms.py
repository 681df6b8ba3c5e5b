"""Extract words and their stems from text as classifier features.

A stem is a word prefix, which lets a weight generalise to variants missing from the labelled data. It is
emitted as ``stem-``, and also as ``stem*`` if several distinct words in the text share it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_words,
    text_slices,
)

STEM_LENGTHS = (4, 6)


def term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each term type, yield the distinct terms and parallel arrays of row and term indices."""
    words, indices, counts = dictionary_encode_words(texts, _tokenize)
    rows, word_ids, _ = _distinct_pairs(
        np.repeat(np.arange(len(texts)), counts), indices
    )
    lengths = pc.utf8_length(words).to_numpy()[word_ids]
    yield words, rows[lengths > 0], word_ids[lengths > 0]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        stem_ids = stems.indices.to_numpy()[word_ids[lengths >= length]]
        stem_rows, term_ids, word_counts = _distinct_pairs(
            rows[lengths >= length], stem_ids
        )
        for suffix, mask in (("-", word_counts > 0), ("*", word_counts > 1)):
            yield pc.binary_join_element_wise(stems.dictionary, suffix, ""), stem_rows[
                mask
            ], term_ids[mask]


def known_term_indices(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return the sorted ``vocabulary`` indices of the terms in each text."""

    def index_chunk(chunk: pa.Array) -> pa.Array:
        matches = []
        for terms, rows, term_ids in term_occurrences(chunk):
            indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
            matches.append([rows[indices >= 0], indices[indices >= 0]])
        rows, indices, _ = _distinct_pairs(*np.concatenate(matches, axis=1))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(chunk))), indices
        )

    return pa.chunked_array(
        map(index_chunk, text_slices(texts)), pa.list_(pa.int32())
    ).combine_chunks()


def _tokenize(texts: pa.Array) -> pa.Array:
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+")


def _distinct_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts
