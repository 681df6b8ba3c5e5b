"""Write a corpus as binary shards of packed token ids that a trainer can memory-map.

Pieces are hash-partitioned so that every task gets an even mix of sources and lengths. Each task packs
its pieces with best-fit decreasing and assigns the sequences to shards round-robin. A shard is a table row
of four arrays in NumPy's file format, which can also be exported as files named ``SHARD.PART.npy``:

- ``ids``: the matrix of token ids, one right-padded sequence per row;
- ``cu_seqlens``: the cumulative segment lengths in row-major order; padding counts as a segment;
- ``resets``: one bit per token, packed by row, set where the position resets to 0;
- ``segments``: each segment's ``doc_id``, ``start`` offset in the document, and ``kind``.
"""

import io
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_hexdigest

from formbook.llm.batches import bounded_slices
from formbook.llm.free_space import FreeSpaceTree
from formbook.llm.tokens import SEQUENCE_TOKENS, Vocabulary, ids_crc32, token_pieces
from formbook.sources import files
from formbook.sources.workspace import Workspace

# Number of tokens per packing batch, and number of shards each batch's sequences are spread across.
PACKED_TOKENS = 1 << 24
SHARDS_PER_PACKING = 8
PADDING, DOCUMENT, DOCUMENT_WITHOUT_ID = range(3)

_SEGMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("kind", "u1")])
_ARRAY_COLUMNS = ("ids", "cu_seqlens", "resets", "segments")
_SHARDS_SCHEMA = pa.schema(
    {"shard": pa.string(), "sequences": pa.int64(), "tokens": pa.int64()}
    | dict.fromkeys(_ARRAY_COLUMNS, pa.binary())
)
_MANIFEST_SCHEMA = pa.schema([*list(_SHARDS_SCHEMA)[:3], ("path", pa.string())])
_SEQUENCES_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "row": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
        "cu_seqlens": pa.list_(pa.int32()),
        "position_resets": pa.list_(pa.int32()),
        "ids_crc32": pa.int64(),
    }
)


@dataclass(frozen=True)
class Shard:
    """The four arrays of one shard."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    resets: np.ndarray
    segments: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> "Shard":
        """Deserialize a shard from a row of the ``shards`` table."""
        return cls(*[np.load(io.BytesIO(row[column])) for column in _ARRAY_COLUMNS])

    @classmethod
    def load(cls, path: str) -> "Shard":
        """Load an exported shard from a ``path`` listed in the manifest."""
        file_system, stem = _resolve_filesystem(path)
        row = {
            column: file_system.open_input_file(f"{stem}.{column}.npy").read()
            for column in _ARRAY_COLUMNS
        }
        return cls.from_row(row)

    def as_row(self) -> dict:
        """Serialize the shard to a table row, named by its content hash."""
        buffers = {column: io.BytesIO() for column in _ARRAY_COLUMNS}
        for column, stream in buffers.items():
            np.save(stream, getattr(self, column))
        row = {column: stream.getvalue() for column, stream in buffers.items()}
        n_tokens = np.diff(self.cu_seqlens)[self.segments["kind"] != PADDING].sum()
        name = xxh3_128_hexdigest(b"".join(row.values()))
        return row | {"shard": name, "sequences": len(self.ids), "tokens": n_tokens}

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment, with the same shape as ``ids``."""
        columns = np.arange(self.ids.shape[1], dtype=np.int32)
        starts = np.unpackbits(self.resets, axis=1, count=len(columns)) * columns
        return columns - np.maximum.accumulate(starts, axis=1)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    # Hadoop writes local paths as "file:/folder" without escaping them, and uses the "s3a" scheme for S3.
    return FileSystem.from_uri(path.removeprefix("file:").replace("s3a://", "s3://", 1))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack pieces and return their starts as ``row * capacity + offset``; ties keep input order."""
    free_space = FreeSpaceTree(capacity)
    n_rows = 0
    starts = np.empty(len(lengths), np.int64)
    for index in np.argsort(-lengths, kind="stable"):
        length = int(lengths[index])
        remaining, row = free_space.take(length) or (capacity, n_rows)
        n_rows = max(n_rows, row + 1)
        starts[index] = (row + 1) * capacity - remaining
        free_space.put(remaining - length, row)
    return starts


def _pack_shards(
    pieces: pa.Table, capacity: int, id_type: str, pad_id: int
) -> Iterator[Shard]:
    """Pack pieces into sequences, sharded round-robin because the first ones hold the longest pieces."""
    rows, offsets = np.divmod(
        best_fit_decreasing(pieces["length"].to_numpy(), capacity), capacity
    )
    rows, shard_ids = np.divmod(rows, SHARDS_PER_PACKING)
    for mask in (shard_ids == shard_id for shard_id in np.unique(shard_ids)):
        yield _build_shard(
            pieces.filter(mask),
            (rows * capacity + offsets)[mask],
            capacity,
            id_type,
            pad_id,
        )


def _build_shard(
    pieces: pa.Table, offsets: np.ndarray, capacity: int, id_type: str, pad_id: int
) -> Shard:
    lengths = pieces["length"].to_numpy()
    ids = np.full((offsets.max() // capacity + 1, capacity), pad_id, id_type)
    for offset, length, packed_ids in zip(offsets, lengths, pieces["ids"]):
        ids.ravel()[offset : offset + length] = np.frombuffer(
            packed_ids.as_buffer(), id_type
        )

    cu_seqlens = np.unique(np.concatenate([offsets, offsets + lengths, [ids.size]]))
    resets = np.zeros(ids.shape, bool)
    resets.ravel()[cu_seqlens[:-1]] = True
    segments = np.zeros(len(cu_seqlens) - 1, _SEGMENT_DTYPE)
    segment_indices = np.searchsorted(cu_seqlens, offsets)
    segments["doc_id"][segment_indices] = pieces["doc_id"].fill_null(0).to_numpy()
    segments["start"][segment_indices] = pieces["start"].to_numpy()
    segments["kind"][segment_indices] = np.where(
        pieces["doc_id"].is_null(), DOCUMENT_WITHOUT_ID, DOCUMENT
    )
    return Shard(ids, cu_seqlens, np.packbits(resets, axis=1), segments)


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], tokens_per_batch: int
) -> Iterator[pa.Table]:
    """Rebatch a partition of any size into tables of about ``tokens_per_batch`` tokens."""
    buffer, n_tokens = [], 0
    for batch in batches:
        for rows in bounded_slices(batch["length"], tokens_per_batch // 16 + 1):
            buffer.append(batch[rows])
            n_tokens += buffer[-1]["length"].to_numpy().sum()
            if n_tokens >= tokens_per_batch:
                yield pa.Table.from_batches(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    tokens_per_batch: int = PACKED_TOKENS,
    pad_id: int = 0,
) -> DataFrame:
    """Write all documents to the ``shards`` table in ``output_dir`` using Spark's native writer.

    Long documents are split, never truncated. A null or empty text yields only the end-of-document id,
    and a null ``doc_id`` is flagged in ``segments``. Duplicate rows are all written, other columns are
    ignored, and empty input produces no shards.
    """
    id_type = vocabulary.id_type

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _rebatch_by_tokens(batches, tokens_per_batch):
            for shard in _pack_shards(pieces, capacity, id_type, pad_id):
                yield pa.RecordBatch.from_pylist([shard.as_row()], _SHARDS_SCHEMA)

    # A token rarely covers fewer than two bytes, so most tasks need only one packing batch.
    estimated_tokens = (
        docs.select(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    )
    n_partitions = int(estimated_tokens // tokens_per_batch) + 1
    shuffle_key = F.xxhash64("doc_id", "piece", "ids_crc32")
    pieces = token_pieces(docs, vocabulary, capacity)
    shuffled = pieces.repartition(n_partitions, shuffle_key).sortWithinPartitions(
        shuffle_key
    )
    shards = shuffled.mapInArrow(pack_shards, from_arrow_schema(_SHARDS_SCHEMA))
    return Workspace(docs.sparkSession, output_dir).write("shards", shards)


def export_npy_files(shards: DataFrame, output_dir: str) -> DataFrame:
    """Export shards as files under ``npy`` in a directory accessible to PyArrow, and return the manifest.

    The ``manifest`` table is written last and is the authoritative list of shards. Task retries are
    idempotent: each file is atomically replaced with identical bytes.
    """
    workspace = Workspace(shards.sparkSession, output_dir)
    npy_dir = files.qualify_path(workspace.spark, workspace.path("npy"))

    def export(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(npy_dir)
        file_system.create_dir(root)
        for row in _iter_rows(batches):
            for column in _ARRAY_COLUMNS:
                temp_path = f"{root}/{uuid.uuid4().hex}.unfinished"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(row[column])
                file_system.move(temp_path, f"{root}/{row['shard']}.{column}.npy")
            yield pa.RecordBatch.from_pylist(
                [row | {"path": f"{npy_dir}/{row['shard']}"}], _MANIFEST_SCHEMA
            )

    return workspace.write(
        "manifest", shards.mapInArrow(export, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def describe_sequences(shards: DataFrame) -> DataFrame:
    """Return one metadata row for each sequence in the saved shards, excluding padding."""

    def describe_shard(name: str, shard: Shard) -> Iterator[tuple]:
        capacity = shard.ids.shape[1]
        segment_offsets = np.searchsorted(
            shard.cu_seqlens, np.arange(len(shard.ids) + 1) * capacity
        )
        for row, (first, stop) in enumerate(zip(segment_offsets, segment_offsets[1:])):
            segments = [
                segment
                for segment in shard.segments[first:stop].tolist()
                if segment[-1] != PADDING
            ]
            boundaries = (
                shard.cu_seqlens[first : first + len(segments) + 1] - row * capacity
            )
            doc_ids = [
                doc_id if kind == DOCUMENT else None for doc_id, _, kind in segments
            ]
            starts = [start for _, start, _ in segments]
            n_tokens = int(boundaries[-1])
            resets = np.flatnonzero(
                np.unpackbits(shard.resets[row], count=n_tokens)
            ).tolist()
            checksum = ids_crc32(shard.ids[row, :n_tokens])
            yield name, row, n_tokens, doc_ids, starts, boundaries.tolist(), resets, checksum

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            rows = describe_shard(row["shard"], Shard.from_row(row))
            yield pa.record_batch(list(zip(*rows)), schema=_SEQUENCES_SCHEMA)

    return shards.mapInArrow(read_shards, from_arrow_schema(_SEQUENCES_SCHEMA))
