"""Test packed table aggregation and lookup against dicts, including multi-stage shuffles and a hot key."""

from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm import packed_tables
from formbook.llm.packed_arrays import (
    delta_encode,
    compressor,
    distinct_keys,
    find_keys,
    delta_decode,
    pack,
    unpack,
)
from formbook.llm.packed_tables import KEY, PackedTable, pack_parts

COMPONENTS = (
    st.integers(0, 3) | st.integers(2**32 - 2, 2**32) | st.integers(-(2**63), 2**63 - 1)
)
KEYS = st.lists(st.tuples(COMPONENTS, COMPONENTS, COMPONENTS), max_size=30)


def as_matrix(keys) -> np.ndarray:
    return np.array(keys, np.int64).reshape(-1, 3).T.copy()


def as_tuples(keys: np.ndarray) -> list[tuple]:
    return list(map(tuple, keys.T.tolist()))


def table_to_dict(table: PackedTable, array_name: str) -> dict:
    """Collect a packed table into a dict mapping each key to its value in the named array."""
    shards = [row.arrays for row in table.rows.collect()]
    pairs = [
        zip(as_tuples(delta_decode(unpack(shard[KEY]))), unpack(shard[array_name]))
        for shard in shards
    ]
    return {key: value for shard in pairs for key, value in shard}


@settings(deadline=None)
@given(KEYS, st.lists(st.floats(allow_nan=False)))
def test_pack_unpack_round_trip(keys, doubles):
    for matrix in (as_matrix(keys), as_matrix(keys).astype(np.int32)):
        assert np.array_equal(
            delta_decode(unpack(pack(delta_encode(matrix), compressor()))), matrix
        )
    for values in (np.array(doubles, float), np.array(doubles) > 0):
        assert np.array_equal(unpack(pack(values, compressor())), values)


@settings(deadline=None)
@given(KEYS, KEYS)
def test_keys_sort_and_match_like_tuples(keys, lookup_keys):
    unique_keys, inverse_indices = distinct_keys(as_matrix(keys))
    expected = sorted(
        set(keys), key=lambda key: [component % 2**64 for component in key]
    )
    assert (
        as_tuples(unique_keys) == expected
        and [expected[i] for i in inverse_indices] == keys
    )
    actual = find_keys(unique_keys, [as_matrix(lookup_keys), as_matrix(keys)]).tolist()
    assert actual == [
        expected.index(key) if key in expected else -1 for key in lookup_keys + keys
    ]


@pytest.mark.parametrize("fan_out", [512, 3])
def test_sums_and_lookups_match_dict_and_shards_are_balanced(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(packed_tables, "FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    key_batches = [
        rng.integers(0, 12, (3, size)) * rng.integers(0, 2, size)
        for size in [0, 1, *[400] * 8]
    ]
    parts = [{KEY: batch, "count": np.ones_like(batch[0])} for batch in key_batches]
    parts_df = spark.createDataFrame(
        pa.table({"part": range(len(parts)), "arrays": pack_parts(parts)})
    )
    input_table = PackedTable.of(parts_df, "given")

    summed = input_table.parts().sum_by_key(11).store("sums")
    expected = Counter(key for batch in key_batches for key in as_tuples(batch))
    assert table_to_dict(summed, "count") == expected
    shard_sizes = [len(unpack(row.arrays["count"])) for row in summed.rows.collect()]
    assert (
        sum(shard_sizes) == len(expected)
        and max(shard_sizes) < 1.5 * len(expected) / 11
    )

    shifted = input_table.map(lambda part: {KEY: part[KEY] + 1})
    actual = table_to_dict(
        shifted.look_up(summed, itemgetter(KEY), count=-1).store("found"), "count"
    )
    assert actual == {
        key: expected.get(key, -1)
        for batch in key_batches
        for key in as_tuples(batch + 1)
    }
