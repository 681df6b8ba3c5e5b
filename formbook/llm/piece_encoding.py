"""Encode a corpus as SentencePiece token IDs, and decode token IDs back to text.

Most words in a corpus are duplicates, so the lattice is built for distinct words only:

1. Documents are dictionary-encoded in blocks, each stored as a distinct word list and indices into it.
2. The word lists are sharded by word, and each shard segments every word once.
3. Each block looks up the token IDs of its words and uses them to expand its documents.

Only word lists are shuffled. Even a word that appears in every document is sent only once per block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.expressions import constant_array
from formbook.llm.piece_lattice import segment_words
from formbook.llm.piece_model import SPACE, PieceModel
from formbook.llm.word_blocks import SHARDS, lookup_word_ids, decode_blocks, index_words
from formbook.sources.scratch import materialize_bucketed

BLOCK_BYTES = 16 << 20

# Each group of this many blocks gets its own shards, so shard size does not grow with the corpus.
_WAVE_BLOCKS = 512
_TASKS_PER_BLOCK = 2


def encode_documents(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's full text and return its ``doc_id``, the model's token ``ids`` and a ``text_hash``.

    Null or empty text yields no IDs. Null ``doc_id`` values and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows. Texts and words may be of any length. Ties are
    broken as in SentencePiece: by the leftmost merge, or by the longest last piece for equally likely paths.
    """
    indexed_df = index_words(docs, model, block_bytes).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks_df = materialize_bucketed(indexed_df, "block", "word-blocks")
    shards_df = _group_word_lists_by_shard(blocks_df)
    distinct_words = F.array_distinct(F.split(F.array_join("lists.words", " "), " "))
    # Lattice edges are grouped by sorting, which is fast when the first sort key alone identifies the group.
    word_key = (F.shiftleft("shard", 32) + F.col("no")).alias("word_no")
    words_df = shards_df.select(
        "shard", F.posexplode(distinct_words).alias("no", "word")
    )
    segmented_df = segment_words(words_df.select(word_key, "shard", "word"), model)
    return decode_blocks(
        blocks_df,
        lookup_word_ids(shards_df.select("shard", F.inline("lists")), segmented_df),
    )


def _group_word_lists_by_shard(blocks_df: DataFrame) -> DataFrame:
    """Return one row per ``shard`` with ``lists``, an array of (``block``, ``words``) structs."""
    block_count = blocks_df.count()
    block_group = F.pmod(F.xxhash64("block"), F.lit(block_count // _WAVE_BLOCKS + 1))
    num_partitions = max(
        _TASKS_PER_BLOCK * block_count,
        blocks_df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        blocks_df.select("block", F.posexplode("words_by_shard").alias("no", "words"))
        .filter(F.col("words") != "")
        .select("block", "words", (block_group * SHARDS + F.col("no")).alias("shard"))
        .repartition(num_partitions, "shard")
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list(F.struct("block", "words"))).alias("lists"))
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token IDs to text. A null or empty array decodes to an empty string.

    Null and out-of-vocabulary IDs are skipped, and invalid UTF-8 bytes become the replacement
    character. As in SentencePiece, a "▁" in the original text is decoded as a space.
    """
    hex_surfaces = constant_array(surface.hex() for surface in model.surfaces())
    decoded_bytes = F.unhex(
        F.concat_ws(
            "", F.transform(ids, lambda piece_id: F.get(hex_surfaces, piece_id))
        )
    )
    text = F.make_valid_utf8(decoded_bytes.cast("string"))
    adds_prefix_space = model.processor().normalize("a").startswith(SPACE)
    return F.regexp_replace(text, r"\A ", "") if adds_prefix_space else text
