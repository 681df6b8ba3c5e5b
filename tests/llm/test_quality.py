"""Test that text counts are exact and quality thresholds adapt to each language and source."""

import math
import random
import re
from collections import Counter
from statistics import mean, quantiles

import pytest
from pyspark.sql import functions as F

from formbook.llm.corpus import read_labels
from formbook.llm.quality import (
    RULES,
    SKETCH_ERROR,
    compute_adaptive_thresholds,
    assess_quality,
    drop_low_quality,
    sketch_measures,
    text_counts,
)
from formbook.llm.queries import quality_verdicts
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_symbol_heavy_text(seed: int) -> str:
    """Generate prose with a pipe character between words to mimic table borders."""
    return generate_prose(seed).replace(" ", "| ")


def assess_quality_by_doc_id(docs_df, **options) -> dict:
    return {
        row.document.doc_id: row for row in assess_quality(docs_df, **options).collect()
    }


def test_text_counts_match_reference(stored):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "#",
        "😀",
        "\u00a0",
        "\x0b",
        "\x1c",
        "\x85",
        "<>",
    ]
    random_texts = ["".join(rng.choices(parts[: 3 + i % 10], k=i)) for i in range(150)]
    rows = EDGE_CASE_DOCUMENTS + make_documents(random_texts)
    actual_df = assess_quality(stored(rows)).select(
        "document.doc_id", "counts.*", "base_failed"
    )
    expected = Counter((row[0], *reference_counts(row[1])) for row in rows)
    assert (
        Counter(actual_df.select("doc_id", *COUNT_COLUMNS, "base_failed").collect())
        == expected
    )


def test_word_count_and_repetition_thresholds_are_inclusive(stored):
    def make_repetitive_text(num_words: int) -> str:
        return f"so it goes on again {generate_prose(1, num_words - 10)} so it goes on again"

    results = assess_quality_by_doc_id(
        stored(
            make_documents(
                [
                    generate_prose(1, 9),
                    generate_prose(1, 10),
                    make_repetitive_text(49),
                    make_repetitive_text(50),
                ]
            )
        )
    )
    assert [results[doc_id].base_failed for doc_id in range(4)] == [
        True,
        False,
        True,
        False,
    ]
    assert [results[doc_id].kept for doc_id in range(4)] == [False, True, False, True]


def test_same_text_is_kept_or_rejected_by_language_and_source(stored):
    rows = [document(i, generate_prose(i), "en", "news") for i in range(200)]
    rows += [
        document(200 + i, generate_symbol_heavy_text(i), "en", "tables")
        for i in range(30)
    ]
    rows += [
        document(300 + i, generate_symbol_heavy_text(i), None, f"small{i}")
        for i in range(30)
    ]
    group_keys = [
        ("en", "tables"),
        (None, "new"),
        ("en", "news"),
        ("en", "new"),
        ("xx", "new"),
    ]
    rows += [
        document(1000 + i, generate_symbol_heavy_text(999), *group_key)
        for i, group_key in enumerate(group_keys)
    ]
    results = assess_quality_by_doc_id(stored(rows))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        1002,
        1003,
        1004,
    }
    assert "symbols" in results[1002].broken_rules


def test_merged_sketches_approximate_exact_quartiles(stored):
    rows = make_documents(generate_prose(i, 10 + i) for i in range(201))
    counts_df = stored(rows).withColumn("counts", text_counts(F.col("text")))
    first_sketch_df, second_sketch_df = (
        sketch_measures(counts_df.filter(predicate))
        for predicate in ("doc_id < 20", "doc_id >= 20")
    )
    [(_, thresholds)] = compute_adaptive_thresholds(
        first_sketch_df.union(second_sketch_df), RULES, reach=0, min_documents=1
    ).collect()
    q1, _, q3 = quantiles(
        (mean(map(len, split_words(row[1]))) for row in rows), method="inclusive"
    )
    assert tuple(thresholds.word_length) == pytest.approx((q1, q3), rel=SKETCH_ERROR)


def test_filtering_with_per_source_margins_matches_reference(stored):
    rng = random.Random(1)
    log_bin_width = 2 * math.log1p(SKETCH_ERROR)
    sigmas = {"uniform": 0.03, "varied": 0.1}
    sizes_by_source = {
        source: [
            round(200 * math.exp(sigma * rng.gauss() * (1 if i % 10 else 9)))
            for i in range(200)
        ]
        for source, sigma in sigmas.items()
    }
    rows, expected, margins = [], [], []
    for source, sizes in sizes_by_source.items():
        values = [
            math.exp(round(math.log((20 + size) / 20) / log_bin_width) * log_bin_width)
            for size in sizes
        ]
        p10, q1, q3 = (
            quantiles(values, n=20, method="inclusive")[i] for i in (1, 4, 14)
        )
        margins.append((q3 / p10) ** 4)
        expected += [q1 / margins[-1] <= value <= q3 * margins[-1] for value in values]
        texts = [" ".join("abcdefghijklmnopqrst") + "t" * size for size in sizes]
        rows += [
            document(len(rows) + i, text, "en", source) for i, text in enumerate(texts)
        ]
    results = assess_quality_by_doc_id(stored(rows))
    assert [results[doc_id].kept for doc_id in range(len(rows))] == expected
    assert (
        margins[1] > 1.5 * margins[0]
        and not all(expected[:200])
        and not all(expected[200:])
    )


def test_keeps_identical_documents_at_threshold_boundary(stored):
    assert (
        drop_low_quality(stored([document(1, generate_prose(1))] * 40), reach=0).count()
        == 40
    )


def test_edge_case_rows_are_kept_unchanged_or_dropped(odd_docs, no_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    extra_values = ("extra",) * len(CLASHING_NAMES)
    expected = [
        row + extra_values
        for row in EDGE_CASE_DOCUMENTS
        if len(split_words(row[1])) >= 10
    ]
    assert Counter(filtered_df.collect()) == Counter(expected)
    assert drop_low_quality(no_docs).collect() == []


def test_quality_filter_agrees_with_sample_data_labels(spark, medium_data):
    labeled_df = quality_verdicts(spark, medium_data).join(
        read_labels(spark, medium_data), "doc_id"
    )
    rows = labeled_df.filter("NOT base_failed").collect()
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(high_quality_kept) / len(high_quality_kept) == pytest.approx(1, abs=0.02)
    assert sum(low_quality_kept) / len(low_quality_kept) < 0.3
