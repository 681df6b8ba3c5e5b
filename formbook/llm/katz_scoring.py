"""Score full documents with a Katz backoff model, to rank or filter them by fluency.

Documents stay partitioned by block and the model by shard. Each block looks up its distinct n-grams.
Tokens with an unseen n-gram get their history's backoff weight and are retried at the next lower order.
"""

import math
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.good_turing import Discounts
from formbook.llm.katz_model import ORDER, SHARD_ENTRIES, KatzModel, train_on_subset
from formbook.llm.packed_tables import PackedTable, Part, Parts
from formbook.llm.token_blocks import (
    BLOCK_BYTES,
    extract_ngrams,
    build_token_blocks,
    with_word_ids,
)
from formbook.sources.scratch import RollingScratch

_SCORES_SCHEMA = (
    "doc_id long, n_tokens int, n_known long, log_counts double, score double"
)


def score_documents(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full ``text``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training), per-token ``perplexity``, and
    ``unigram_score``, a unigram baseline with add-one smoothing.

    Null or empty text is scored as a single end-of-text token. Scores are always finite, and identical
    texts get identical scores. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    scratch = RollingScratch(docs.sparkSession)
    with scratch.step():
        blocks = build_token_blocks(docs, F.lit(False), block_bytes)
    with scratch.step():
        blocks = with_word_ids(blocks, model.tables["vocabulary"])
    return _score_blocks(blocks, model, scratch)


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    shard_entries: int = SHARD_ENTRIES,
) -> tuple[KatzModel, DataFrame]:
    """Train on rows matching ``train_filter`` and score all rows, reading the texts only once."""
    model, blocks = train_on_subset(
        docs, train_filter, order, block_bytes, shard_entries
    )
    return model, _score_blocks(blocks, model, RollingScratch(docs.sparkSession))


def _score_blocks(
    blocks: PackedTable, model: KatzModel, scratch: RollingScratch
) -> DataFrame:
    scored = _score_pending_tokens(
        blocks.map(partial(_init_scoring_state, order=model.order)),
        model,
        model.order,
        scratch,
    )
    num_tokens = F.col("n_tokens").cast("long")
    add_one_total = model.train_tokens + model.distinct_tokens + 1
    return scored.to_rows(_document_rows, _SCORES_SCHEMA).select(
        "doc_id",
        num_tokens,
        "n_known",
        (F.col("log_counts") - num_tokens * math.log10(add_one_total)).alias(
            "unigram_score"
        ),
        "score",
        F.pow(10.0, -F.col("score") / num_tokens).alias("perplexity"),
    )


def _score_pending_tokens(
    blocks: PackedTable, model: KatzModel, order: int, scratch: RollingScratch
) -> Parts:
    """Score each block's pending (``open``) tokens at this order, backing off for unseen n-grams."""
    with_counts = blocks.look_up(
        model.tables[f"ngrams_{order}"], itemgetter("open"), count=0, denominator=1
    )
    unseen = with_counts.map(
        partial(_score_seen_ngrams, discounts=model.discounts[order - 1])
    )
    if order == 1:
        return unseen.map(
            partial(_score_unknown_tokens, probability=model.unknown_probability)
        )
    with scratch.step():
        blocks = unseen.store("unseen-ngrams")
    with scratch.step():
        histories = model.tables[f"histories_{order}"]
        with_backoff = blocks.look_up(
            histories, lambda block: block["open"][:-1], backoff=1.0
        )
        blocks = with_backoff.map(_apply_backoff).store("shorter-ngrams")
    return _score_pending_tokens(blocks, model, order - 1, scratch)


def _init_scoring_state(block: Part, order: int) -> Part:
    num_docs = len(block["n_tokens"])
    return _drop_arrays(block, "tokens") | {
        "open": extract_ngrams(block, order),
        "owner": np.repeat(np.arange(num_docs, dtype=np.int32), block["n_tokens"]),
        "score": np.zeros(num_docs),
    }


def _score_seen_ngrams(block: Part, discounts: Discounts) -> Part:
    is_unseen = block["count"] == 0
    probabilities = discounts.kept(block["count"]) / block["denominator"]
    block = _multiply_probabilities(
        _drop_arrays(block, "count", "denominator"),
        np.where(is_unseen, 1, probabilities),
    )
    return block | {
        name: block[name].compress(is_unseen, -1) for name in ("open", "owner")
    }


def _apply_backoff(block: Part) -> Part:
    return _multiply_probabilities(_drop_arrays(block, "backoff"), block["backoff"]) | {
        "open": block["open"][1:]
    }


def _score_unknown_tokens(block: Part, probability: float) -> Part:
    return _multiply_probabilities(block, np.full(len(block["owner"]), probability))


def _multiply_probabilities(block: Part, factors: np.ndarray) -> Part:
    """Multiply each document's probability by the factors of its pending tokens, in log space."""
    log_sums = np.bincount(block["owner"], np.log10(factors), len(block["score"]))
    return block | {"score": block["score"] + log_sums}


def _drop_arrays(block: Part, *names: str) -> Part:
    return {name: values for name, values in block.items() if name not in names}


def _document_rows(_: int, block: Part) -> pa.Table:
    metrics = {
        name: block[name] for name in ("n_tokens", "n_known", "log_counts", "score")
    }
    return pa.table(
        {"doc_id": pa.array(block["doc_id"], mask=block["has_id"] == 0), **metrics}
    )
