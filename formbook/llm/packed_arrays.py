"""Compact serialization of arrays exchanged between tasks, plus sorting and lookup of composite keys.

Keys are integer matrices with one row per component and one column per entry.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Header fields: NumPy type code, row count (0 for a 1-D array), entry count, bytes per integer, and
# number of distinct doubles.
_HEADER_FORMAT = "<cBIBI"


def compressor() -> zstandard.ZstdCompressor:
    """Create the codec for ``pack``. Match search is minimal, as the bytes are skewed but rarely repeat."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=6
    )
    return zstandard.ZstdCompressor(compression_params=params)


def pack(values: np.ndarray, codec: zstandard.ZstdCompressor) -> bytes:
    """Compress an array, splitting integers into byte planes with the least significant first.

    Doubles are dictionary-encoded.
    """
    num_rows = len(values) if values.ndim == 2 else 0
    num_entries = values.shape[-1]
    ints, dictionary = values, np.zeros(0)
    if values.dtype == float:
        encoded = pa.array(values).dictionary_encode()
        ints = encoded.indices.to_numpy()
        dictionary = encoded.dictionary.to_numpy()
    ints = np.ascontiguousarray(ints).view(f"<u{ints.itemsize}")
    width = (int(ints.max(initial=1)).bit_length() + 7) // 8
    byte_view = ints.view(np.uint8).reshape(num_rows or 1, num_entries, ints.itemsize)
    planes = [
        dictionary,
        *(row[:, byte].copy() for row in byte_view for byte in range(width)),
    ]
    header = struct.pack(
        _HEADER_FORMAT,
        values.dtype.char.encode(),
        num_rows,
        num_entries,
        width,
        len(dictionary),
    )
    return b"".join([header, *map(codec.compress, planes)])


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize an array written by ``pack``."""
    type_code, num_rows, num_entries, width, dict_size = struct.unpack_from(
        _HEADER_FORMAT, packed
    )
    frames = memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :]
    size = (num_rows or 1) * num_entries * width
    decompressed = pa.decompress(frames, 8 * dict_size + size, "zstd")
    planes = np.frombuffer(decompressed, np.uint8, size, 8 * dict_size).reshape(
        num_rows or 1, width, num_entries
    )
    ints = planes[:, -1].astype(np.intp if type_code == b"d" else type_code)
    for byte in reversed(range(width - 1)):
        ints <<= 8
        ints |= planes[:, byte]
    values = (
        np.frombuffer(decompressed, float, dict_size)[ints]
        if type_code == b"d"
        else ints
    )
    return values if num_rows else values[0]


def downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they fit, halving downstream memory use."""
    return values.astype(np.int32) if values.max(initial=0) < 1 << 31 else values


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Subtract the previous key from each key, up to and including the first differing component.

    Sorted keys produce small deltas.
    """
    deltas, prefix_matches = keys.copy(), True
    for component, delta in zip(keys, deltas):
        delta[1:] -= component[:-1] * prefix_matches
        prefix_matches = prefix_matches & (delta[1:] == 0)
    return deltas


def delta_decode(deltas: np.ndarray) -> np.ndarray:
    """Invert ``delta_encode`` in place."""
    prefix_matches = deltas[0, 1:] == 0
    np.cumsum(deltas[0], dtype=deltas.dtype, out=deltas[0])
    for delta in deltas[1:]:
        # Only entries that share the previous key's prefix need a cumulative sum, which resets for each run.
        run_indices = np.flatnonzero(prefix_matches) + 1
        prefix_matches &= delta[1:] == 0
        steps = delta[run_indices]
        run_starts = np.flatnonzero(np.diff(run_indices, prepend=-1) > 1)
        steps[run_starts] += delta[run_indices[run_starts] - 1]
        steps[run_starts[1:]] -= np.add.reduceat(steps, run_starts, dtype=steps.dtype)[
            :-1
        ]
        delta[run_indices] = np.cumsum(steps, dtype=steps.dtype)
    return deltas


def argsort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort keys as unsigned integers, and a mask of where each new key starts."""
    high_limb, *lower_limbs = _pack_key_bits(keys)
    order = (
        np.argsort(high_limb)
        if (high_limb[1:] < high_limb[:-1]).any()
        else np.arange(len(high_limb))
    )
    sorted_high = high_limb[order]
    is_new = np.ones(len(high_limb) + 1, bool)
    is_new[1:-1] = sorted_high[1:] != sorted_high[:-1]
    for limb in lower_limbs:
        tied = np.flatnonzero(~(is_new[:-1] & is_new[1:]))
        order[tied] = order[
            tied[np.lexsort([limb[order[tied]], np.cumsum(is_new[tied])])]
        ]
        is_new[tied[1:]] |= np.diff(limb[order[tied]]) != 0
    return order, is_new[:-1]


def _pack_key_bits(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Bit-pack each key's components into 64-bit limbs, yielding the most significant first."""
    limb = np.zeros(keys.shape[1], np.uint64)
    free_bits = 64
    for component in keys.view(f"u{keys.itemsize}"):
        width = int(component.max(initial=0)).bit_length()
        limb <<= min(width, free_bits)
        if width > free_bits:
            limb |= component >> width - free_bits
            yield limb
            limb = (component & (1 << width - free_bits) - 1).astype(np.uint64)
            free_bits = free_bits + 64
        else:
            limb |= component
        free_bits -= width
    yield limb


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and each input key's index among them."""
    order, is_new = argsort_keys(keys)
    return keys.take(order[is_new], axis=1), _inverse_indices(order, is_new)


def find_keys(sorted_keys: np.ndarray, queries: list[np.ndarray]) -> np.ndarray:
    """Return each query key's index in ``sorted_keys``, which must be distinct, or -1 if it is missing."""
    keys = np.hstack([sorted_keys, *queries])
    num_sorted = sorted_keys.shape[1]
    if not num_sorted:
        return np.full(keys.shape[1], -1)
    limbs = [np.split(limb, [num_sorted]) for limb in _pack_key_bits(keys)]
    indices = np.searchsorted(*limbs[0]).clip(max=num_sorted - 1)
    high_match, *lower_matches = [
        key_limb[indices] == query_limb for key_limb, query_limb in limbs
    ]
    indices[~high_match] = -1
    # The high 64 bits resolve nearly all keys. Sort the rest together with the keys that share that prefix.
    if len(unresolved := np.flatnonzero(high_match & ~np.all(lower_matches, axis=0))):
        candidates = np.flatnonzero(_mask_runs(limbs[0][0], indices[unresolved]))
        ranks = _inverse_indices(
            *argsort_keys(
                keys.take(np.append(candidates, num_sorted + unresolved), axis=1)
            )
        )
        index_by_rank = np.full(len(ranks), -1)
        index_by_rank[ranks[: len(candidates)]] = candidates
        indices[unresolved] = index_by_rank[ranks[len(candidates) :]]
    return indices


def _mask_runs(sorted_values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask covering the runs of equal values that begin at ``starts``."""
    starts = np.unique(starts)
    steps = np.zeros(len(sorted_values) + 1, np.int8)
    steps[starts] = 1
    steps[np.searchsorted(sorted_values, sorted_values[starts], "right")] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8) > 0


def _inverse_indices(order: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return inverse
