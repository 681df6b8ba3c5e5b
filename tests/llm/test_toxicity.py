"""Tests that the toxicity classifier flags abuse, not identity mentions. All sentences are synthetic."""

import re
import zlib
from collections import Counter
from itertools import product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formbook.llm import paired_logistic
from formbook.llm.corpus import read_documents, read_labels
from formbook.llm.queries import toxicity_scores
from formbook.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def skewed_example(no: int) -> tuple[str, int]:
    """Return a (text, label) pair. One identity term occurs only in toxic texts, mimicking real label bias."""
    if no % 4:
        return (
            f"Our neighbour is {['kind', 'away', 'new'][no % 3]}. {generate_prose(no, 8)}",
            0,
        )
    if no % 8:
        return (
            f"Our neighbour is {['vile', 'idiotic', 'rotten'][no % 3]}. {generate_prose(no, 8)}",
            1,
        )
    return f"Immigrants {generate_prose(no, 8)}", 1


@pytest.fixture(scope="module")
def examples(stored):
    texts, labels = zip(*map(skewed_example, range(480)))
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (0, 1), (9_999, 1)]
    docs = stored(make_documents([*texts, None]), extra_columns=CLASHING_NAMES)
    return docs, stored(
        [*enumerate(labels), (480, 0), *edge_case_labels], LABELS_SCHEMA, ["text"]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


@pytest.fixture
def scores(stored):
    def score(texts, model):
        rows = (
            score_toxicity(stored(make_documents(texts)), model)
            .select("doc_id", "toxicity")
            .collect()
        )
        return [row.toxicity for row in sorted(rows)]

    return score


def test_fairness_penalty_removes_identity_bias_and_still_detects_abuse(
    examples, model, scores
):
    texts = ["Many immigrants live here.", "Many locals live here.", "They are vile."]
    identity_score, control_score, abuse_score = scores(
        texts, train_toxicity_model(*examples, fairness=0)
    )
    assert control_score < THRESHOLD < min(identity_score, abuse_score)
    identity_score, control_score, abuse_score = scores(texts, model)
    assert (
        identity_score == pytest.approx(control_score, abs=0.02)
        and identity_score < THRESHOLD < abuse_score
    )


def test_detects_abuse_at_end_of_long_text_and_in_unseen_variants(model, scores):
    texts = [LONG_TEXT, LONG_TEXT + " ROTTEN!", "such idiotically idiotish talk"]
    clean_score, *abuse_scores = scores(texts, model)
    assert clean_score < THRESHOLD < min(abuse_scores)


def test_scores_edge_case_rows_and_preserves_clean_rows(
    odd_docs, no_docs, model, scores
):
    extra_values = ("extra",) * len(CLASHING_NAMES)
    assert Counter(drop_toxic(odd_docs, model).collect()) == Counter(
        r + extra_values for r in EDGE_CASE_DOCUMENTS
    )
    null_score, empty_score = scores([None, ""], model)
    assert 0 < null_score == empty_score < THRESHOLD
    assert drop_toxic(no_docs, model).collect() == []


def test_scoring_overwrites_existing_column_and_handles_empty_input(
    odd_docs, no_docs, model
):
    scored_df = score_toxicity(odd_docs.withColumn("toxicity", F.lit("old")), model)
    assert scored_df.dtypes == [*odd_docs.dtypes, ("toxicity", "double")]
    assert score_toxicity(no_docs, model).collect() == []


def test_sparse_fit_matches_dense_fit_and_raises_on_non_convergence(monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.random((200, 8)) < 0.3
    pair_diffs = rng.integers(-1, 2, (3, 8)) * (np.arange(8) > 3)
    labels = (features @ np.linspace(3, -1, 8) + rng.normal(size=200) > 2).astype(int)
    weights, intercept = np.zeros(8), 0.0
    for _ in range(20_000):
        errors = paired_logistic.sigmoid(features @ weights + intercept) - labels
        gradient = (
            errors @ features
            + 0.1 * (1 + weights)
            + 2 * 0.5 * pair_diffs.T @ pair_diffs @ weights
        )
        weights = (weights - 0.01 * gradient).clip(0)
        intercept = intercept - 0.01 * errors.sum()

    def to_index_lists(matrix: np.ndarray) -> pa.Array:
        return pa.array(map(np.flatnonzero, matrix), pa.list_(pa.int64()))

    examples = pa.table(
        {"label": labels, "features": to_index_lists(features), "count": [1] * 200}
    )
    pairs = pa.table(
        {
            "lost": to_index_lists(pair_diffs > 0),
            "gained": to_index_lists(pair_diffs < 0),
            "weight": [0.5] * 3,
        }
    )
    monkeypatch.setattr(paired_logistic, "SETTLED", 1e-8)
    assert np.hstack(
        paired_logistic.fit_weights(examples, pairs, 8, 0.0, 0.1)
    ) == pytest.approx([intercept, *weights], abs=1e-5)
    monkeypatch.setattr(paired_logistic, "MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="after 2 sweeps"):
        paired_logistic.fit_weights(examples, pairs, 8, 0.0, 0.1)


def test_scores_match_sigmoid_of_summed_word_and_stem_weights(model, scores):
    def reference_score(text: str) -> float:
        words = set(re.findall(r"[^\W_]+", text.lower()))
        stems = Counter(
            word[:length] for word in words for length in (4, 6) if len(word) >= length
        )
        terms = [
            *words,
            *[f"{stem}-" for stem in stems],
            *[f"{s}*" for s, n in stems.items() if n > 1],
        ]
        return 1 / (
            1
            + np.exp(
                -model.intercept - sum(model.weights.get(term, 0) for term in terms)
            )
        )

    texts = [skewed_example(i)[0] for i in range(480, 540)] + ["Rotten, rottenly_VILE"]
    assert scores(texts, model) == pytest.approx(list(map(reference_score, texts)))


def test_large_vocabulary_retains_all_significant_terms(stored, scores):
    insults = [f"{chr(0x4E00 + i)}x" for i in range(4_500)]
    texts = [insult + "!" * i for insult in insults for i in range(5)]
    texts += [f"fine {i}" for i in range(52_000)]
    labels = stored([(i, int(i < 22_500)) for i in range(len(texts))], LABELS_SCHEMA)
    model = train_toxicity_model(
        stored(make_documents(texts)), labels, max_rows=len(texts)
    )
    assert (
        set(insults) <= set(model.weights) and min(scores(insults, model)) > THRESHOLD
    )


def test_model_trained_without_toxic_examples_predicts_non_toxic(
    examples, no_docs, scores
):
    docs, labels = examples
    for training_data in ((no_docs, labels), (docs, labels.filter("toxic = 0"))):
        assert (
            scores(["They are vile."], train_toxicity_model(*training_data))[0] < 0.02
        )


def test_sampled_training_is_independent_of_partitioning(examples, model):
    docs, labels = examples
    sampled_model = train_toxicity_model(docs, labels, max_rows=150)
    assert sampled_model == train_toxicity_model(
        docs.repartition(5), labels.repartition(2), max_rows=150
    )
    assert sampled_model.weights and sampled_model != model


def test_holdout_auc_is_high_without_label_leakage(spark, medium_data, tmp_path):
    rows = sorted(toxicity_scores(spark, medium_data).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels = read_labels(spark, medium_data)
    labels_by_id = dict(labels.select("doc_id", "toxic").collect())
    toxic_scores, clean_scores = (
        [r.score for r in rows if r.held_out and labels_by_id.get(r.doc_id) == label]
        for label in (1, 0)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a, b in product(toxic_scores, clean_scores))
        > 0.8
    )

    holdout_flag = (
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]).cast("int")
    )
    flipped_labels = labels.withColumn("toxic", F.abs(F.col("toxic") - holdout_flag))
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = read_documents(spark, medium_data).select("doc_id", "text")
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == rows
