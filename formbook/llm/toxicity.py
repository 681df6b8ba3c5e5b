"""A toxicity classifier that avoids flagging text just for mentioning an identity group.

The model is a sparse logistic regression over words and word stems. Labelled sentences that mention a
group are copied with other groups substituted, and training penalises any resulting change in the score
(counterfactual logit pairing; Garg et al., 2019).

Term extraction, feature selection, counterfactual generation and scoring run in Spark. Only the weights
are fitted on the driver, using the selected terms of a bounded number of labelled rows.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import bounded_slices, text_slices
from formbook.llm.expressions import valid_utf8_text
from formbook.llm.paired_logistic import fit_weights, sigmoid
from formbook.llm.text_terms import known_term_indices, term_occurrences
from formbook.sources.scratch import materialize

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender", "nonbinary"),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)

# Chi-squared critical value for independence of term and label at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_COUNTED_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression intercept and per-term weights, in log-odds."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. ``text`` must not be null."""
        vocabulary = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = known_term_indices(texts, vocabulary)
            sums = np.bincount(
                features.value_parent_indices(),
                weights.take(features.flatten()),
                len(texts),
            )
            return pa.array(sigmoid(self.intercept + sums))

        return toxicity(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column with a score from 0 to 1 for the full ``text``.

    Only the text is scored, and a null or empty text gets the model's lowest score. Rows are scored
    independently without a shuffle: duplicates are preserved, other columns may be null, and empty input
    produces empty output.
    """
    return docs.withColumn("toxicity", model.score(valid_utf8_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, with all columns. Empty input produces empty output."""
    return docs.filter(model.score(valid_utf8_text()) < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 5.0,
    reg_strength: float = 0.1,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents that ``labels`` marks as ``toxic`` (1) or not (0).

    At most ``max_rows`` labelled documents are sampled by a hash of their id. ``fairness`` scales the
    penalty on the squared change in log-odds when identity terms are swapped, and ``reg_strength`` the
    penalty on weight magnitude. Null ids and labels are dropped. Duplicate texts count once, as toxic if
    any copy is labelled toxic. With no toxic examples, every text scores about 0.
    """
    examples = materialize(
        _sample_labelled_documents(docs, labels, max_rows), "labelled-texts"
    )
    n_rows, n_toxic = examples.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    prior = math.log((n_toxic + 0.01) / (n_rows - n_toxic + 1))
    if n_toxic in (0, n_rows):
        return ToxicityModel(prior, {})

    vocabulary = _select_toxic_terms(examples, n_rows, n_toxic)
    extract_features = F.arrow_udf(
        lambda texts: known_term_indices(texts, vocabulary), "array<int>"
    )
    observed = examples.select("label", extract_features("text").alias("features"))
    term_diffs = _counterfactuals(examples, identity_terms, vocabulary).groupBy(
        "lost", "gained"
    )
    intercept, weights = fit_weights(
        _collect_sorted(observed.groupBy("label", "features").count()),
        _collect_sorted(term_diffs.agg((fairness * F.sum("share")).alias("weight"))),
        len(vocabulary),
        prior,
        reg_strength,
    )
    return ToxicityModel(
        intercept, {t: w for t, w in zip(vocabulary.tolist(), weights.tolist()) if w}
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, valid_labels.count())))
    # Prefilter to about 2 * max_rows rows to keep the exact sort and limit cheap.
    sampled = (
        valid_labels.filter(bucket < 2 * max_rows)
        .orderBy(bucket, "doc_id", "toxic")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("label"))
    )


def _select_toxic_terms(examples: DataFrame, n_rows: int, n_toxic: int) -> pa.Array:
    """Return the terms significantly more frequent in toxic examples, by descending chi-squared.

    Terms associated with non-toxic text get no weight; otherwise enough benign words could offset any insult.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(pc.binary_length(batch["text"]), _COUNTED_BYTES):
                is_toxic = batch["label"][rows].to_numpy() == 1
                for terms, row_indices, term_ids in term_occurrences(
                    batch["text"][rows]
                ):
                    doc_freq = np.bincount(term_ids, minlength=len(terms))
                    toxic_freq = np.bincount(
                        term_ids[is_toxic[row_indices]], minlength=len(terms)
                    )
                    yield pa.record_batch(
                        [terms, doc_freq, toxic_freq], ["term", "in_all", "in_toxic"]
                    )

    toxic_rate = n_toxic / n_rows
    doc_freq = F.col("in_all")
    residual = F.col("in_toxic") - toxic_rate * doc_freq
    chi_squared = F.try_divide(
        residual**2, doc_freq * (1 - doc_freq / n_rows) * toxic_rate * (1 - toxic_rate)
    )
    significant_terms = (
        examples.mapInArrow(count_terms, "term string, in_all long, in_toxic long")
        .groupBy("term")
        .agg(F.sum("in_all").alias("in_all"), F.sum("in_toxic").alias("in_toxic"))
        .filter(
            (F.col("in_toxic") > 1)
            & (residual > 0)
            & (chi_squared >= _CHI_SQUARED_THRESHOLD)
        )
        .orderBy(chi_squared.desc(), "term")
    )
    return pa.array([row.term for row in significant_terms.collect()], pa.string())


def _counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]], vocabulary: pa.Array
) -> DataFrame:
    """Return the terms ``lost`` and ``gained`` by each identity term swap in a sentence.

    The ``share`` values of a sentence's swaps sum to 1.
    """
    term_lookup = {
        term: (group, index)
        for group in identity_terms
        for index, term in enumerate(group)
    }
    identity_pattern = rf"\b(?:{'|'.join(map(re.escape, term_lookup))})\b"
    n_shifts = max(map(len, identity_terms), default=0)

    def swap_terms(sentence: str, shift: int) -> str:
        def replace_term(match: re.Match) -> str:
            group, index = term_lookup[match[0]]
            return group[(index + shift) % len(group)]

        return re.sub(identity_pattern, replace_term, sentence)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in text_slices(batch["text"])
        ):
            sentences = pc.split_pattern_regex(
                pc.utf8_lower(texts), r"[.!?\n]+"
            ).flatten()
            matched = sentences.filter(
                pc.match_substring_regex(sentences, identity_pattern)
            )
            before = known_term_indices(matched, vocabulary)
            for shift in range(n_shifts):
                swapped = pa.array(
                    [swap_terms(sentence, shift) for sentence in matched.tolist()],
                    pa.string(),
                )
                yield pa.record_batch(
                    {"before": before, "after": known_term_indices(swapped, vocabulary)}
                )

    return examples.mapInArrow(
        generate_pairs, "before array<int>, after array<int>"
    ).select(
        F.array_except("before", "after").alias("lost"),
        F.array_except("after", "before").alias("gained"),
        F.lit(1 / max(n_shifts, 1)).alias("share"),
    )


def _collect_sorted(sample: DataFrame) -> pa.Table:
    """Collect rows derived from the bounded sample, sorted so the fit is independent of partitioning."""
    return (
        sample.withColumn("order", F.xxhash64(*sample.columns[:2]))
        .toArrow()
        .sort_by("order")
    )
