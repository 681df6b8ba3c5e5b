"""Packed storage for tables too large for one Spark row per entry, such as all n-grams of a corpus.

A table consists of parts, each a single row of compressed arrays with a bounded number of entries. A
table with a ``key`` has one part per hash shard. A part shuffles one message to each target shard and
sends each key at most once, so even a hot key that makes up a third of the corpus causes no skew. A
packed entry takes three to five bytes, compared with about forty as a row.

A part writes to at most ``FAN_OUT`` others. With more shards than that, messages pass through relays that
each merge the output of many parts for a range of shards, which avoids very small messages.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from formbook.llm.batches import lengths_to_offsets
from formbook.llm.packed_arrays import (
    delta_encode,
    compressor,
    distinct_keys,
    find_keys,
    delta_decode,
    argsort_keys,
    pack,
    unpack,
)
from formbook.sources.scratch import materialize_bucketed

KEY = "key"
FAN_OUT = 512
ARRAYS = "arrays map<string, binary>"

Part = dict[str, np.ndarray]
# Converts a part's ID and arrays to output rows.
Writer = Callable[[int, Part], pa.Table]

_MESSAGES_SCHEMA = f"part long, sender long, {ARRAYS}"
_PARTS_PER_BUCKET = 3
_MAX_BUCKETS = 100_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORKER_SETTINGS = {
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(192 << 20),
}
# 2 ** 64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15 - 2**64


def prepare_workers(spark: SparkSession) -> None:
    """Configure Python workers to reuse freed array memory, unless overridden by ``spark.executorEnv``.

    A part's arrays live for only milliseconds, and allocating fresh pages for each takes just as long.
    """
    for setting in _WORKER_SETTINGS.items():
        spark.sparkContext.environment.setdefault(*setting)


def pack_parts(parts: Iterable[Part]) -> pa.Array:
    """Serialize and compress parts into values for the ``arrays`` column."""
    codec = compressor()
    packed = [
        {n: pack(delta_encode(v) if n == KEY else v, codec) for n, v in part.items()}
        for part in parts
    ]
    return pa.array(packed, pa.map_(pa.string(), pa.binary()))


def _unpack_parts(rows: pa.Table | pa.RecordBatch) -> Iterator[Part]:
    for arrays in rows["arrays"]:
        yield {
            n: delta_decode(unpack(v)) if n == KEY else unpack(v)
            for n, v in arrays.as_py()
        }


@dataclass(frozen=True)
class Parts:
    """A lazy collection of at most ``count`` parts. ``to_rows`` takes a writer and its output schema."""

    to_rows: Callable[[Writer, str], DataFrame]
    count: int

    def map(self, func: Callable[[Part], Part]) -> "Parts":
        """Apply ``func`` to each part within the task that computes it."""
        return self.map_numbered(lambda _, part: func(part))

    def map_numbered(self, func: Callable[[int, Part], Part]) -> "Parts":
        """Like ``map``, but also pass the part ID to ``func``."""

        def to_rows(writer: Writer, schema: str) -> DataFrame:
            return self.to_rows(
                lambda part_id, part: writer(part_id, func(part_id, part)), schema
            )

        return Parts(to_rows, self.count)

    def sum_by_key(self, shards: int) -> "Parts":
        """Hash-partition all entries into ``shards`` shards and sum each value array by key."""
        parts = self.map(_sum_by_key)
        for stride in _strides(shards):
            parts = _gather(
                parts.to_rows(_make_sender(shards, stride), _MESSAGES_SCHEMA), shards
            )
        return parts

    def store(self, label: str) -> "PackedTable":
        """Materialize the parts to a scratch table."""

        def write_part(part_id: int, part: Part) -> pa.Table:
            return pa.table({"part": [part_id], "arrays": pack_parts([part])})

        return PackedTable.of(
            self.to_rows(write_part, f"part long, {ARRAYS}"), label, self.count
        )


@dataclass(frozen=True)
class PackedTable:
    """Materialized ``rows`` of ``part`` and ``arrays``, bucketed by part. ``view`` is applied on read."""

    rows: DataFrame
    count: int
    view: Callable[[Part], Part] = dict

    @classmethod
    def of(cls, rows: DataFrame, label: str, count: int | None = None) -> "PackedTable":
        """Materialize packed rows and clean up the shuffle files used to compute them."""
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_buckets = count and min(
            max(count // _PARTS_PER_BUCKET, 2 * parallelism), 2 * count, _MAX_BUCKETS
        )
        with _enable_shuffle_cleanup(rows.sparkSession):
            bucketed_df = materialize_bucketed(rows, "part", label, num_buckets)
        return cls(bucketed_df, count or bucketed_df.count())

    def map(self, func: Callable[[Part], Part]) -> "PackedTable":
        """Return a view that applies ``func`` to each part on every read."""
        view = self.view
        return replace(self, view=lambda part: func(view(part)))

    def parts(self) -> Parts:
        """Read the parts without a shuffle."""

        def to_rows(writer: Writer, schema: str) -> DataFrame:
            def read_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for part_id, part in zip(
                        batch["part"].to_pylist(), _unpack_parts(batch)
                    ):
                        yield from writer(part_id, part).to_batches()

            return self.rows.mapInArrow(read_batches, schema)

        return Parts(to_rows, self.count).map(self.view)

    def look_up(
        self, table: "PackedTable", key_func: Callable[[Part], np.ndarray], **defaults
    ) -> Parts:
        """Left-join each part to a sharded table by ``key_func``, adding the arrays named in ``defaults``.

        Unmatched keys get the default value. Only distinct keys and their values are shuffled.
        """
        return self._look_up(table, key_func, defaults, _strides(table.count))

    def _look_up(
        self, table: "PackedTable", key_func: Callable, defaults: dict, strides: list
    ) -> Parts:
        view = self.view
        shards = table.count
        stride = strides[0]
        lookup_keys = self.parts().map(lambda part: _sum_by_key({KEY: key_func(part)}))
        requests = lookup_keys.to_rows(_make_sender(shards, stride), _MESSAGES_SCHEMA)
        if stride > 1:
            relays = _gather(requests, shards).store("relayed-keys")
            table = relays._look_up(
                table, itemgetter(KEY), defaults, strides[1:]
            ).store("relays")
        responses = _group_by_part(table.rows).cogroup(_group_by_part(requests))
        responses = responses.applyInArrow(
            lambda shard, shard_requests: _answer_lookups(
                shard, shard_requests, defaults
            ),
            _MESSAGES_SCHEMA,
        )

        def to_rows(writer: Writer, schema: str) -> DataFrame:
            def merge_responses(
                part_rows: pa.Table, part_responses: pa.Table
            ) -> pa.Table:
                part_id = part_rows["part"][0].as_py()
                part = view(*_unpack_parts(part_rows))
                keys, indices = distinct_keys(key_func(part))
                send_positions = np.empty(keys.shape[1], np.int32)
                send_positions[_route(keys, part_id, shards, stride)[0]] = np.arange(
                    len(send_positions), dtype=np.int32
                )
                values = _joined(part_responses) or {
                    name: np.full(0, v) for name, v in defaults.items()
                }
                indices = send_positions[indices]
                return writer(
                    part_id, part | {name: values[name][indices] for name in defaults}
                )

            return (
                _group_by_part(self.rows)
                .cogroup(_group_by_part(responses))
                .applyInArrow(merge_responses, schema)
            )

        return Parts(to_rows, self.count)


def _strides(shards: int) -> list[int]:
    """Return the number of shards each recipient covers at each hop, from first to last."""
    strides = [1]
    while strides[0] * FAN_OUT < shards:
        strides.insert(0, strides[0] * FAN_OUT)
    return strides


def _route(
    keys: np.ndarray, sender: int, shards: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the send order of the keys, the recipient IDs and the key count per recipient."""
    range_ids = _hash(keys, shards) // stride
    min_range_id = range_ids.min(initial=shards)
    range_ids = (range_ids - min_range_id).astype(np.uint16)
    sizes = np.bincount(range_ids)
    recipients = (min_range_id + np.flatnonzero(sizes)) * stride + _hash(
        np.array([[sender]]), stride
    )
    return np.argsort(range_ids, kind="stable"), recipients, sizes[sizes > 0]


def _hash(keys: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(keys.shape[1], np.int64)
    for component in keys:
        hashes += component
        hashes *= _GOLDEN_RATIO_64
    unsigned_view = hashes.view(np.uint64)
    unsigned_view >>= 32
    unsigned_view *= size
    unsigned_view >>= 32
    return hashes


def _make_sender(shards: int, stride: int) -> Writer:
    def send_part(part_id: int, part: Part) -> pa.Table:
        order, recipients, sizes = _route(part[KEY], part_id, shards, stride)
        routed = {name: values.take(order, -1) for name, values in part.items()}
        spans = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(sizes))]
        payloads = (
            {name: values[..., span] for name, values in routed.items()}
            for span in spans
        )
        return _build_messages(part_id, recipients, payloads)

    return send_part


def _build_messages(
    sender: int, recipients: np.ndarray, payloads: Iterable[Part]
) -> pa.Table:
    senders = np.full(len(recipients), sender)
    return pa.table(
        {"part": recipients, "sender": senders, "arrays": pack_parts(payloads)}
    )


def _gather(messages: DataFrame, count: int) -> Parts:
    def to_rows(writer: Writer, schema: str) -> DataFrame:
        def merge_messages(part_messages: pa.Table) -> pa.Table:
            return writer(
                part_messages["part"][0].as_py(), _sum_by_key(_joined(part_messages))
            )

        return _group_by_part(messages).applyInArrow(merge_messages, schema)

    return Parts(to_rows, count)


def _answer_lookups(shard: pa.Table, requests: pa.Table, defaults: Mapping) -> pa.Table:
    if not len(requests):
        return requests
    requested_keys = [request[KEY] for request in _unpack_parts(requests)]
    empty_part = {KEY: requested_keys[0][:, :0]} | {
        name: np.full(0, value) for name, value in defaults.items()
    }
    shard_part = next(_unpack_parts(shard), empty_part)
    indices = find_keys(shard_part[KEY], requested_keys)
    values = {
        n: np.pad(shard_part[n], (0, 1), constant_values=value)[indices]
        for n, value in defaults.items()
    }
    bounds = pairwise(lengths_to_offsets([keys.shape[1] for keys in requested_keys]))
    payloads = (
        {name: array[start:stop] for name, array in values.items()}
        for start, stop in bounds
    )
    return _build_messages(
        requests["part"][0].as_py(), requests["sender"].to_numpy(), payloads
    )


def _joined(messages: pa.Table) -> Part:
    """Concatenate message payloads in sender order so floating-point sums are deterministic."""
    parts = list(_unpack_parts(messages.sort_by("sender")))
    return (
        {name: np.hstack([part[name] for part in parts]) for name in parts[0]}
        if parts
        else {}
    )


def _sum_by_key(part: Part) -> Part:
    order, is_first = argsort_keys(part[KEY])
    first_indices = order[is_first]
    duplicate_positions = np.flatnonzero(~is_first)
    sums = {KEY: part[KEY].take(first_indices, axis=1)}
    for name in part.keys() - {KEY}:
        sum_dtype = np.promote_types(part[name].dtype, np.int64)
        sums[name] = part[name][first_indices].astype(sum_dtype, copy=False)
        duplicate_values = part[name][order[duplicate_positions]].astype(
            sum_dtype, copy=False
        )
        np.add.at(
            sums[name],
            duplicate_positions - np.arange(1, len(duplicate_positions) + 1),
            duplicate_values,
        )
    return sums


def _group_by_part(rows: DataFrame) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when cogrouping a table with one derived from it.
    return rows.select([F.col(name).alias(name) for name in rows.columns]).groupBy(
        "part"
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
