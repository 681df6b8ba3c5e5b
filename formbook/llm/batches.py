"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_SLICE_INDICES = 1 << 18


def bounded_slices(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive runs whose sizes exceed ``limit`` by one row at most."""
    ends = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit)) + 1
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts in runs of about a megabyte, which keeps the temporary arrays made from them small."""
    return (
        texts[rows] for rows in bounded_slices(pc.binary_length(texts), _SLICE_BYTES)
    )


def split_words(texts: pa.Array) -> pa.Array:
    """The runs of characters between ASCII white space in each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    ).fill_null([])


def dictionary_encode_words(
    texts: pa.Array, cut: Callable[[pa.Array], pa.Array]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words that ``cut`` finds, every word's index among them, and each text's count."""
    lists = pa.chunked_array(map(cut, text_slices(texts)))
    words = pc.list_flatten(lists).dictionary_encode().combine_chunks()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_value_length(lists).to_numpy(),
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists in one array, and the borders of each list in it."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_and_concat_lists(
    table: pa.Array, picks: np.ndarray, counts: np.ndarray
) -> Iterator[pa.Array]:
    """Look ``picks`` up in an array of lists and join each run of ``counts``, some runs at a time."""
    for runs in bounded_slices(pa.array(counts), _SLICE_INDICES):
        run_borders = lengths_to_offsets(counts[runs])
        used, picks = np.split(picks, run_borders[-1:])
        values, borders = flatten_lists(table.take(used))
        yield pa.ListArray.from_arrays(borders[run_borders], values)
