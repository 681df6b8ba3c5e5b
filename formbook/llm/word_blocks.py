"""Dictionary-encode the words in blocks of documents, and decode the blocks to token ids."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formbook.llm.batches import (
    lengths_to_offsets,
    bounded_slices,
    dictionary_encode_words,
    flatten_lists,
    gather_and_concat_lists,
)
from formbook.llm.expressions import valid_utf8_text
from formbook.llm.piece_model import PieceModel, WordSplitter

SHARDS = 1024

_IDS_TYPE = pa.list_(pa.int32())
_BLOCKS_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "text_hashes": pa.list_(pa.int64()),
        "word_counts": pa.list_(pa.int32()),
        "indices": pa.binary(),
        "word_shards": pa.binary(),
        "words_by_shard": pa.list_(pa.string()),
    }
)
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "ids": _IDS_TYPE}
)


def index_words(docs: DataFrame, model: PieceModel, block_bytes: int) -> DataFrame:
    """Dictionary-encode documents into one row per ``block_bytes`` of text.

    ``words_by_shard`` holds the block's distinct words as one space-separated string per shard.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(model)
        for batch in batches:
            for rows in bounded_slices(pc.binary_length(batch["text"]), block_bytes):
                yield pa.RecordBatch.from_pylist(
                    [_build_block(batch[rows], splitter)], _BLOCKS_SCHEMA
                )

    text_df = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    hashed_df = text_df.withColumn("text_hash", F.xxhash64("text"))
    return hashed_df.mapInArrow(encode_batches, from_arrow_schema(_BLOCKS_SCHEMA))


def _build_block(docs: pa.RecordBatch, splitter: WordSplitter) -> dict:
    words, indices, word_counts = dictionary_encode_words(docs["text"], splitter.cut)
    # Assign the smallest indices to the most frequent words to improve compression.
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    ranks = np.argsort(frequency_order).astype(np.uint32)
    words = words.take(frequency_order)

    shards = (
        np.fromiter(map(zlib.crc32, words.cast(pa.binary()).to_numpy(False)), np.uint32)
        % SHARDS
    )
    offsets = lengths_to_offsets(np.bincount(shards, minlength=SHARDS))
    words_by_shard = pa.ListArray.from_arrays(
        offsets, words.take(np.argsort(shards, kind="stable"))
    )
    return {
        "doc_ids": docs["doc_id"].to_pylist(),
        "text_hashes": docs["text_hash"].to_pylist(),
        "word_counts": word_counts,
        "indices": _byte_shuffle(ranks[indices]),
        "word_shards": _byte_shuffle(shards),
        "words_by_shard": pc.binary_join(words_by_shard, " ").to_pylist(),
    }


def lookup_word_ids(word_lists: DataFrame, segmented_words: DataFrame) -> DataFrame:
    """Look up the ``packed`` token ids for the ``words`` of each ``block`` and ``shard``.

    ``segmented_words`` holds the ``ids`` of each shard's words, with ``word_no`` giving their order
    of first occurrence.
    """

    def lookup_shard(requests: pa.Table, lookup_table: pa.Table) -> pa.Table:
        requests = requests.sort_by("block")
        words, offsets = flatten_lists(
            pc.split_pattern(requests["words"].combine_chunks(), " ")
        )
        ids = (
            lookup_table.sort_by("word_no")["ids"]
            .combine_chunks()
            .take(words.dictionary_encode().indices)
        )
        packed = [_pack_ids(ids[start:stop]) for start, stop in pairwise(offsets)]
        return requests.select(["block", "shard"]).append_column(
            "packed", pa.array(packed)
        )

    # Alias the grouping key, since Spark rejects a cogroup of two DataFrames that share a column.
    lookup_df = segmented_words.select(
        F.col("shard").alias("in_shard"), "word_no", "ids"
    )
    cogrouped = word_lists.groupBy("shard").cogroup(lookup_df.groupBy("in_shard"))
    return cogrouped.applyInArrow(lookup_shard, "block long, shard long, packed binary")


def decode_blocks(blocks: DataFrame, packed_ids: DataFrame) -> DataFrame:
    """Decode blocks into one row per document, with ``doc_id``, ``text_hash`` and token ``ids``."""

    def decode_block(block_table: pa.Table, packed_table: pa.Table) -> pa.Table:
        [block] = block_table.to_pylist()
        word_ids = _unpack_ids(packed_table.sort_by("shard")["packed"].to_pylist())
        positions = np.argsort(
            np.argsort(_byte_unshuffle(block["word_shards"]), kind="stable")
        )
        indices = _byte_unshuffle(block["indices"])
        ids = gather_and_concat_lists(
            word_ids.take(positions), indices, np.array(block["word_counts"])
        )
        return pa.table(
            [block["doc_ids"], block["text_hashes"], pa.chunked_array(ids)],
            schema=_ENCODED_SCHEMA,
        )

    cogrouped = (
        blocks.drop("words_by_shard")
        .groupBy("block")
        .cogroup(packed_ids.groupBy("block"))
    )
    return cogrouped.applyInArrow(decode_block, from_arrow_schema(_ENCODED_SCHEMA))


def _pack_ids(word_ids: pa.Array) -> bytes:
    """Pack per-word token ids into bytes, adding a low bit that flags the first token of each word."""
    ids, offsets = flatten_lists(word_ids)
    flagged_ids = 2 * ids.to_numpy()
    flagged_ids[offsets[:-1]] += 1
    return _byte_shuffle(flagged_ids)


def _unpack_ids(chunks: list[bytes]) -> pa.Array:
    flagged_ids = np.concatenate(
        [_byte_unshuffle(chunk) for chunk in chunks or [b""]]
    ).view(np.int32)
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(flagged_ids & 1), len(flagged_ids)), flagged_ids >> 1
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group the bytes of 32-bit integers by significance, lowest first, to improve compression."""
    return values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()


def _byte_unshuffle(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.ravel().view("<u4")
