"""Test that the partitioned Katz model matches an in-memory reference and its probabilities sum to one."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pytest
from pyspark.sql import functions as F

from formbook.llm.corpus import read_documents
from formbook.llm.good_turing import Discounts
from formbook.llm.katz_model import KatzModel, train_katz_model
from formbook.llm.katz_scoring import score_documents
from formbook.llm.queries import ADD_ONE_SCORES_SQL, language_model_scores
from formbook.llm.token_blocks import UNKNOWN
from tests.comparison import assert_same_table
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents, split_words
from tests.llm.test_packed_tables import table_to_dict

SMALL_TASK_OPTIONS = {"block_bytes": 3_000, "shard_entries": 700}
START, END = object(), object()


def ngrams(text, order: int) -> list[tuple]:
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    tokens = [*[START] * (order - 1), *words, END]
    return [tuple(tokens[i : i + order]) for i in range(len(words) + 1)]


def reference_katz(texts, order: int = 3):
    """Train an in-memory Katz backoff model and return a function mapping text to log10 probability."""
    next_word_counts = defaultdict(Counter)
    ratios = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, n))
        count_freqs = Counter(counts.values())
        for ngram, count in counts.items():
            next_word_counts[ngram[:-1]][ngram[-1]] = count
        for r in range(1, 6):
            if count_freqs[r] and 6 * count_freqs[6] < count_freqs[1]:
                correction = 6 * count_freqs[6] / count_freqs[1]
                ratio = (
                    (r + 1) * count_freqs[r + 1] / (r * count_freqs[r]) - correction
                ) / (1 - correction)
                ratios[n, r] = ratio if 0 < ratio < 1 else 1

    @cache
    def discounted_probs(history: tuple) -> dict:
        discounted = {
            word: r * ratios.get((len(history) + 1, r), 1)
            for word, r in next_word_counts[history].items()
        }
        total = next_word_counts[history].total() + (
            discounted == next_word_counts[history]
        )
        return {word: count / total for word, count in discounted.items()}

    @cache
    def backoff_weight(history: tuple) -> float:
        lower_order_mass = (
            sum(probability(history[1:], word) for word in discounted_probs(history))
            if history
            else 0
        )
        return (1 - sum(discounted_probs(history).values())) / (1 - lower_order_mass)

    def probability(history: tuple, word) -> float:
        if word in discounted_probs(history):
            return discounted_probs(history)[word]
        return backoff_weight(history) * (
            probability(history[1:], word) if history else 1
        )

    return lambda text: sum(
        log10(probability(ngram[:-1], ngram[-1])) for ngram in ngrams(text, order)
    )


def generate_markov_texts(seed: int, count: int) -> list[str]:
    """Generate texts in which each word has a few likely successors and a long tail of rare ones."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [0]
        for _ in range(rng.randrange(30)):
            words.append(words[-1] * 7 % 11 + int(rng.paretovariate(0.7)))
        texts.append(" ".join(f"{rng.choice('wW')}{word}" for word in words[1:]))
    return texts


TRAINING_TEXTS = generate_markov_texts(0, 300) + ["all rights reserved"] * 9
UNSEEN_TEXTS = [
    *generate_markov_texts(1, 60),
    "all rights w1",
    "É é",
    "<s> </s> <unk>",
    "",
]


@pytest.fixture(scope="module")
def model(stored):
    return train_katz_model(
        stored(make_documents(TRAINING_TEXTS)), **SMALL_TASK_OPTIONS
    )


def scores(stored, texts, model) -> list[float]:
    scored_df = score_documents(
        stored(make_documents(texts)), model, SMALL_TASK_OPTIONS["block_bytes"]
    )
    return [row.score for row in sorted(scored_df.collect())]


def test_total_discount_equals_singleton_count():
    count_freqs = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    ratios = Discounts.fit(count_freqs).ratios
    assert ratios[0] == pytest.approx((0.6 - 0.21) / 0.79)
    assert sum(
        count_freqs[r] * r * (1 - ratio) for r, ratio in enumerate(ratios, 1)
    ) == pytest.approx(1000)
    assert (
        Discounts.fit({})
        == Discounts.fit({1: 9})
        == Discounts.fit({2: 9})
        == Discounts((1.0,) * 5)
    )


def test_scores_match_reference_for_training_and_unseen_texts(stored, model):
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    assert model.tables["ngrams_3"].count > 5
    expected = list(map(reference_katz(TRAINING_TEXTS), texts))
    assert scores(stored, texts, model) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("order", [1, 4])
def test_other_ngram_orders_match_reference_after_save_and_load(
    spark, stored, tmp_path, order
):
    train_katz_model(stored(make_documents(TRAINING_TEXTS)), order).save(str(tmp_path))
    actual = scores(stored, UNSEEN_TEXTS, KatzModel.load(spark, str(tmp_path)))
    assert actual == pytest.approx(
        list(map(reference_katz(TRAINING_TEXTS, order), UNSEEN_TEXTS)), rel=1e-9
    )


def test_stored_probabilities_sum_to_one_for_every_history(model):
    ngram_probs, backoff_weights = {}, {}
    for n, discounts in enumerate(model.discounts, 1):
        table = model.tables[f"ngrams_{n}"]
        counts, totals = table_to_dict(table, "count"), table_to_dict(
            table, "denominator"
        )
        ngram_probs |= {
            ngram: discounts.kept(count) / totals[ngram]
            for ngram, count in counts.items()
        }
        backoff_weights |= (
            table_to_dict(model.tables[f"histories_{n}"], "backoff") if n > 1 else {}
        )
    ngram_probs[(UNKNOWN,)] = model.unknown_probability
    words = [ngram[0] for ngram in ngram_probs if len(ngram) == 1]

    def probability(ngram: tuple) -> float:
        return ngram_probs.get(ngram) or backoff_weights.get(
            ngram[:-1], 1
        ) * probability(ngram[1:])

    assert len(backoff_weights) > 1000 and min(backoff_weights.values()) > 0
    for history in [(), (UNKNOWN, UNKNOWN), *backoff_weights]:
        assert sum(probability((*history, word)) for word in words) == pytest.approx(
            1, abs=1e-12
        )


def test_held_out_texts_outscore_unigram_baseline_and_reversed_texts(stored, model):
    texts = generate_markov_texts(2, 100)
    reversed_texts = [" ".join(reversed(text.split())) for text in texts]
    scored_df = score_documents(stored(make_documents(texts + reversed_texts)), model)
    totals_df = scored_df.groupBy(F.col("doc_id") >= len(texts)).sum(
        "score", "unigram_score"
    )
    (_, forward_score, unigram_score), (_, reversed_score, _) = sorted(
        totals_df.collect()
    )
    assert forward_score > unigram_score > reversed_score


def test_trains_on_and_scores_every_edge_case_row(odd_docs):
    reference_score = reference_katz([row[1] for row in EDGE_CASE_DOCUMENTS])
    actual = score_documents(odd_docs, train_katz_model(odd_docs)).collect()
    expected = [
        (row[0], len(split_words(row[1])) + 1, round(reference_score(row[1]), 5))
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        (row.doc_id, row.n_known, round(row.score, 5)) for row in actual
    ) == Counter(expected)


def test_handles_empty_training_or_scoring_input(stored, no_docs, model):
    assert score_documents(no_docs, model).collect() == []
    empty_model = train_katz_model(no_docs, order=2)
    assert score_documents(stored(make_documents(["a b"])), empty_model).collect() == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_sample_data_scores_match_sql_and_reference(spark, small_data):
    docs = read_documents(spark, small_data).toArrow()
    actual = language_model_scores(spark, small_data).toArrow()
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(ADD_ONE_SCORES_SQL).to_arrow_table()
    assert_same_table(actual.select(expected.column_names), expected)

    texts = {row["doc_id"]: row["text"] for row in docs.to_pylist()}
    rows = actual.to_pylist()
    reference_score = reference_katz(
        [texts[row["doc_id"]] for row in rows if not row["held_out"]]
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [reference_score(texts[row["doc_id"]]) for row in rows]
    )
