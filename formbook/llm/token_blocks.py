"""Tokenize documents into blocks of word tokens and extract their n-grams."""

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from formbook.llm.batches import (
    lengths_to_offsets,
    bounded_slices,
    dictionary_encode_words,
    split_words,
)
from formbook.llm.expressions import valid_utf8_text
from formbook.llm.packed_arrays import downcast_ints
from formbook.llm.packed_tables import (
    ARRAYS,
    PackedTable,
    Part,
    pack_parts,
    prepare_workers,
)

BLOCK_BYTES = 8 << 20

# Ids for out-of-vocabulary words, start-of-document padding, and the first real word.
UNKNOWN, START, FIRST_WORD = range(3)
# With ten billion distinct words, the probability of a digest collision is 1 in 24,000.
_DIGEST_BITS = 80


def build_token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> PackedTable:
    """Group whole documents into blocks of about ``block_bytes``, without a shuffle.

    A block stores the ``digest`` of each distinct word, its ``tokens`` as indices into that list, and
    each document's ``doc_id``, ``has_id``, ``is_learned`` and ``n_tokens``. Text is ASCII-lowercased and
    split on ASCII whitespace. The empty string is the end-of-document token.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(pc.binary_length(batch["text"]), block_bytes):
                yield pa.record_batch(
                    {"arrays": pack_parts([_build_block(batch[rows])])}
                )

    prepare_workers(docs.sparkSession)
    training_flag = is_training.eqNullSafe(True).alias("is_learned")
    texts = docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text"), training_flag
    )
    blocks = texts.mapInArrow(build_blocks, ARRAYS).withColumn(
        "part", F.monotonically_increasing_id()
    )
    return PackedTable.of(blocks, "token-blocks")


def _build_block(docs: pa.RecordBatch) -> Part:
    words, indices, lengths = dictionary_encode_words(
        docs["text"], lambda text: split_words(pc.ascii_lower(text))
    )
    digests = b"".join(
        map(xxh3_128_digest, [*words.cast(pa.binary()).to_numpy(False), b""])
    )
    return {
        "digest": np.frombuffer(digests, "<i8").reshape(-1, 2).T
        & (1 << _DIGEST_BITS // 2) - 1,
        "tokens": np.insert(indices, np.cumsum(lengths), len(words)),
        "doc_id": docs["doc_id"].fill_null(0).to_numpy(),
        "has_id": docs["doc_id"].is_valid().to_numpy(False),
        "is_learned": docs["is_learned"].to_numpy(False),
        "n_tokens": lengths + 1,
    }


def select_training_tokens(block: Part) -> Part:
    """Return the ``tokens`` and ``n_tokens`` of the block's training documents."""
    is_training = block["is_learned"]
    lengths = block["n_tokens"]
    return {
        "tokens": block["tokens"][np.repeat(is_training, lengths)],
        "n_tokens": lengths[is_training],
    }


def with_word_ids(blocks: PackedTable, vocabulary: PackedTable) -> PackedTable:
    """Replace each block's ``tokens`` with the vocabulary ``id`` of each word.

    Also derives two per-document values from each word's ``count``: ``n_known``, the number of known
    tokens, and ``log_counts``, the sum of log10(count + 1) over all tokens.
    """

    def assign_ids(block: Part) -> Part:
        tokens = block["tokens"]
        counts = block["count"]
        starts = lengths_to_offsets(block["n_tokens"])[:-1]
        return {
            name: block[name] for name in ("doc_id", "has_id", "is_learned", "n_tokens")
        } | {
            "tokens": downcast_ints(block["id"])[tokens],
            "n_known": np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + 1)[tokens], starts),
        }

    return (
        blocks.look_up(vocabulary, itemgetter("digest"), id=UNKNOWN, count=0)
        .map(assign_ids)
        .store("ids")
    )


def extract_ngrams(block: Part, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token, left-padding each document with ``START``."""
    tokens = block["tokens"]
    starts = lengths_to_offsets(block["n_tokens"])[:-1]
    ngrams = np.empty((order, len(tokens)), tokens.dtype)
    ngrams[-1] = tokens
    for position in reversed(range(order - 1)):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, starts] = START
    return ngrams
