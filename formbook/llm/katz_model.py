"""A word n-gram language model with Katz backoff, estimated from every n-gram of a corpus.

A word observed after a history gets its Good-Turing discounted relative frequency. Any other word gets
its probability given the history minus its first word, multiplied by the history's backoff weight:

    weight = (probability mass reserved by discounting) / (1 - lower-order probability of the seen words)

The probabilities for each history therefore sum to one. The reserved unigram mass goes to the unknown
word. The model is not pruned, and only counts of counts for low frequencies are collected to the driver.
"""

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.good_turing import (
    MAX_DISCOUNTED_COUNT,
    Discounts,
    reserve_unseen_mass,
)
from formbook.llm.packed_arrays import downcast_ints
from formbook.llm.packed_tables import ARRAYS, KEY, PackedTable, Part, Parts
from formbook.llm.token_blocks import (
    BLOCK_BYTES,
    FIRST_WORD,
    select_training_tokens,
    extract_ngrams,
    build_token_blocks,
    with_word_ids,
)
from formbook.sources import files
from formbook.sources.scratch import RollingScratch

ORDER = 3
SHARD_ENTRIES = 1_500_000

_SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class KatzModel:
    """A trained model's hash-partitioned ``tables`` and training corpus statistics.

    ``vocabulary`` maps a word's digest to its ``id`` and ``count``. For each n up to the model order,
    ``ngrams_n`` maps n word ids to a ``count`` and ``denominator``, and ``discounts[n - 1]`` holds the
    discounts for those counts. For n >= 2, ``histories_n`` maps the first n - 1 ids to the same
    ``denominator`` and a ``backoff`` weight.
    """

    tables: dict[str, PackedTable]
    discounts: list[Discounts]
    train_tokens: int
    distinct_tokens: int
    unknown_probability: float

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    def save(self, path: str) -> None:
        """Write the model to a new directory. An unsaved model is only valid while its scratch tables exist."""
        for name, table in self.tables.items():
            table.rows.write.option("maxRecordsPerFile", 1).parquet(
                files.join(path, name)
            )
        summary = vars(self) | {
            "tables": {name: table.count for name, table in self.tables.items()},
            "discounts": [order_discounts.ratios for order_discounts in self.discounts],
        }
        files.write_text(
            table.rows.sparkSession,
            files.join(path, _SUMMARY_FILE),
            json.dumps(summary),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a saved model and partition its shards for lookups."""
        summary = json.loads(files.read_text(spark, files.join(path, _SUMMARY_FILE)))
        reader = spark.read.schema(f"part long, {ARRAYS}")
        tables = {
            name: PackedTable.of(
                reader.parquet(files.join(path, name)), name, num_shards
            )
            for name, num_shards in summary.pop("tables").items()
        }
        return cls(
            tables,
            [Discounts(tuple(ratios)) for ratios in summary.pop("discounts")],
            **summary,
        )


def train_katz_model(
    docs: DataFrame,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    shard_entries: int = SHARD_ENTRIES,
) -> KatzModel:
    """Train a model on the full ``text`` of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null or
    empty text yields only that token. Duplicate rows are each counted, ``doc_id`` may be null, and other
    columns are ignored. Empty input produces a model that treats every token as unknown.

    ``block_bytes`` and ``shard_entries`` only affect task sizing.
    """
    return train_on_subset(docs, F.lit(True), order, block_bytes, shard_entries)[0]


def train_on_subset(
    docs: DataFrame,
    train_filter: Column,
    order: int,
    block_bytes: int,
    shard_entries: int,
) -> tuple[KatzModel, PackedTable]:
    """Train on rows matching ``train_filter``; return the model and all rows as blocks of its word ids."""
    if order < 1:
        raise ValueError("The order of a model is at least 1.")
    spark = docs.sparkSession
    block_scratch = RollingScratch(spark)
    with block_scratch.step():
        blocks = build_token_blocks(docs, train_filter, block_bytes)
    num_word_entries, num_tokens = _count_entries_and_tokens(blocks)

    def get_num_shards(num_entries: int) -> int:
        parallelism = spark.sparkContext.defaultParallelism
        return max(num_entries // shard_entries + 1, min(blocks.count, parallelism))

    vocab_shards = get_num_shards(num_word_entries)
    vocabulary = blocks.parts().map(_word_counts).sum_by_key(vocab_shards)
    vocabulary = vocabulary.map_numbered(
        partial(_assign_word_ids, shards=vocab_shards)
    ).store("vocabulary")
    with block_scratch.step():
        blocks = with_word_ids(blocks, vocabulary)

    counts_of_counts = _counts_of_counts(vocabulary)
    counts_by_id = vocabulary.parts().map(_key_by_word_id).sum_by_key(vocab_shards)
    discounts = [Discounts.fit(counts_of_counts)]
    freed = discounts[0].freed(np.array([*counts_of_counts], int)) @ [
        *counts_of_counts.values()
    ]
    denominator, unknown_probability = reserve_unseen_mass(num_tokens, freed)
    unigrams = counts_by_id.map(
        lambda part: part | {"denominator": np.full_like(part["count"], denominator)}
    )
    tables = {"vocabulary": vocabulary, "ngrams_1": unigrams.store("unigrams")}

    for n in range(2, order + 1):
        count_scratch = RollingScratch(spark)
        with count_scratch.step():
            counts = blocks.parts().map(partial(_emit_ngram_counts, order=n))
            counts = (
                counts.sum_by_key(get_num_shards(num_tokens))
                .map(_downcast_counts)
                .store("counts")
            )
        discounts.append(Discounts.fit(_counts_of_counts(counts)))
        history_sums = _history_sums(
            counts, discounts[-1], tables[f"ngrams_{n - 1}"], discounts[-2]
        )
        histories = _compute_backoff_weights(
            spark, history_sums, tables.get(f"histories_{n - 1}", denominator)
        )
        with count_scratch.step():
            ngrams = counts.look_up(
                histories, lambda shard: shard[KEY][:-1], denominator=1
            )
            tables |= {
                f"histories_{n}": histories,
                f"ngrams_{n}": ngrams.store("ngrams"),
            }
    return (
        KatzModel(
            tables,
            discounts,
            num_tokens,
            sum(counts_of_counts.values()),
            float(unknown_probability),
        ),
        blocks,
    )


def _count_entries_and_tokens(blocks: PackedTable) -> tuple[int, int]:
    """Count the per-block vocabulary entries and the training tokens across all blocks."""

    def get_block_sizes(_: int, block: Part) -> pa.Table:
        num_tokens = block["n_tokens"][block["is_learned"]].sum()
        return pa.table({"words": [block["digest"].shape[1]], "tokens": [num_tokens]})

    sizes = blocks.parts().to_rows(get_block_sizes, "words long, tokens long")
    return tuple(sizes.groupBy().sum().na.fill(0).first())


def _word_counts(block: Part) -> Part:
    counts = np.bincount(select_training_tokens(block)["tokens"])
    return {
        KEY: block["digest"].take(np.flatnonzero(counts), axis=1),
        "count": counts[counts > 0],
    }


def _assign_word_ids(no: int, shard: Part, shards: int) -> Part:
    """Assign ids by descending frequency, interleaved across shards, so most tokens get small ids."""
    ranks = np.argsort(np.argsort(-shard["count"], kind="stable"))
    return shard | {"id": FIRST_WORD + ranks * shards + no}


def _key_by_word_id(shard: Part) -> Part:
    return {KEY: downcast_ints(shard["id"])[np.newaxis], "count": shard["count"]}


def _emit_ngram_counts(block: Part, order: int) -> Part:
    ngrams = extract_ngrams(select_training_tokens(block), order)
    return {KEY: ngrams, "count": np.ones(ngrams.shape[1], np.int8)}


def _downcast_counts(shard: Part) -> Part:
    return shard | {"count": downcast_ints(shard["count"])}


def _counts_of_counts(table: PackedTable) -> dict[int, int]:
    """Return the number of keys with each count. Counts too high to affect the discounts share one bin."""

    def build_histogram(_: int, shard: Part) -> pa.Table:
        histogram = np.bincount(shard["count"].clip(max=MAX_DISCOUNTED_COUNT + 2))
        return pa.table({"count": np.arange(len(histogram)), "keys": histogram})

    counts_only = table.rows.withColumn(
        "arrays", F.map_filter("arrays", lambda name, _: name == "count")
    )
    histograms = (
        PackedTable(counts_only, table.count)
        .parts()
        .to_rows(build_histogram, "count long, keys long")
    )
    return dict(sorted(histograms.groupBy("count").sum("keys").collect()))


def _history_sums(
    counts: PackedTable,
    discounts: Discounts,
    lower_order: PackedTable,
    lower_order_discounts: Discounts,
) -> Parts:
    """Aggregate each history's ``total`` count and the portion ``freed`` by discounting.

    ``covered`` is the sum of the discounted lower-order counts of the words observed after the history.
    """

    def key_by_history(shard: Part) -> Part:
        freed = discounts.freed(shard["total"])
        covered = lower_order_discounts.kept(shard["count"])
        return {
            KEY: shard[KEY][:-1],
            "total": shard["total"],
            "freed": freed,
            "covered": covered,
        }

    totals = counts.map(lambda shard: {KEY: shard[KEY], "total": shard["count"]})
    with_lower_order = totals.look_up(
        lower_order, lambda shard: shard[KEY][1:], count=0
    )
    return with_lower_order.map(key_by_history).sum_by_key(lower_order.count)


def _compute_backoff_weights(
    spark: SparkSession, history_sums: Parts, lower_order: PackedTable | int
) -> PackedTable:
    """Build the history table. ``lower_order`` is the previous history table or the unigram denominator."""

    def compute_weights(shard: Part) -> Part:
        denominator, unseen_mass = reserve_unseen_mass(shard["total"], shard["freed"])
        uncovered_mass = (shard["denominator"] - shard["covered"]) / shard[
            "denominator"
        ]
        return {
            KEY: shard[KEY],
            "denominator": downcast_ints(denominator),
            "backoff": unseen_mass / uncovered_mass,
        }

    if not isinstance(lower_order, PackedTable):
        return history_sums.map(
            lambda shard: compute_weights(shard | {"denominator": lower_order})
        ).store("histories")
    scratch = RollingScratch(spark)
    with scratch.step():
        stored_sums = history_sums.store("history-sums")
    with scratch.step():
        with_lower_order = stored_sums.look_up(
            lower_order, lambda shard: shard[KEY][1:], denominator=1
        )
        return with_lower_order.map(compute_weights).store("histories")
