"""Test that the suffix automaton finds the same periodic runs as a brute-force search over all periods."""

import random
from collections import Counter
from itertools import product
from math import log2

import pytest
from pyspark.sql import functions as F

from formbook.llm.periodic_runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    most_repeated_run,
)
from formbook.llm.suffix_automaton import SuffixAutomaton, maximal_repetitions
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_prose,
    split_words,
)
from tests.llm.plain_runs import reference_collapse_runs, reference_runs


def fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate nested repetitions over a small vocabulary, some truncated mid-period."""
    if not depth:
        return rng.choices(["a", "b", "A", "é😀"], k=rng.randint(1, 2))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 6)[: rng.randint(1, 6 * len(unit))]


def test_maximal_repetitions_match_reference_for_short_sequences():
    sequences = [
        *product("ab", repeat=12),
        *product("abc", repeat=7),
        fibonacci_word(400),
        "",
    ]
    for words in sequences:
        assert maximal_repetitions(words) == reference_runs(words, 2, 2)


def test_segments_report_previous_end_position_of_each_suffix():
    rng, automaton, text = random.Random(0), SuffixAutomaton(), ""
    for word in rng.choices("ab", k=300):
        text += word
        repeated_suffix_lengths = [
            n for n in range(1, len(text)) if text[-n:] in text[:-1]
        ]
        expected = {text[:-1].rfind(text[-n:]) + n: n for n in repeated_suffix_lengths}
        assert {
            end: length for length, end in automaton.append(word) if length
        } == expected


@pytest.mark.parametrize(
    "words", ["a" * 30_000, fibonacci_word(30_000)], ids=["one word", "fibonacci"]
)
def test_segment_count_is_below_n_log_n_for_repetitive_input(words):
    automaton = SuffixAutomaton()
    assert sum(len(automaton.append(word)) for word in words) < len(words) * log2(
        len(words)
    )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_finds_all_nested_and_overlapping_runs(stored, limits):
    rng = random.Random(1)
    sequences = [
        [word for _ in range(3) for word in nested_repeats(rng)] for _ in range(300)
    ]
    texts = [
        " " + "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in sequences
    ]
    for row in find_periodic_runs(stored(make_documents(texts)), *limits).collect():
        words = sequences[row.doc_id]
        assert row.runs == reference_runs(words, *limits)
        assert row.collapsed == reference_collapse_runs(words, row.runs)


def test_runs_stop_at_document_boundaries_and_ties_resolve_to_first_run(stored):
    texts = [
        "x x x x x",
        "x x x x x",
        "x " * 6,
        "a b " * 6 + "c " * 6,
        "a b " * 4 + "a c c c c c c",
    ]
    runs_df = find_periodic_runs(stored(make_documents(texts))).orderBy("doc_id")
    assert runs_df.select(most_repeated_run(F.col("runs")), "collapsed").collect() == [
        (None, texts[0]),
        (None, texts[1]),
        ((0, 6, 1), "x"),
        ((0, 12, 2), "a b c"),
        ((9, 6, 1), "a b c"),
    ]


def test_finds_repeated_pages_at_end_of_long_document(stored):
    prefix = generate_prose(1, 30_000) + " then"
    page = generate_prose(2, 9_000)
    [row] = find_periodic_runs(
        stored(make_documents([" ".join([prefix, *[page] * 5])]))
    ).collect()
    assert row.runs == [(30_001, 45_000, 9_000)]
    assert row.collapsed == " ".join(split_words(f"{prefix} {page}"))


def test_preserves_columns_and_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    runs_df = find_periodic_runs(
        odd_docs.withColumns({"runs": F.lit(1), "collapsed": F.lit(2)})
    )
    assert runs_df.columns == [*odd_docs.columns, "runs", "collapsed"]
    expected = Counter(
        (row[0], 0, " ".join(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter((row.doc_id, len(row.runs), row.collapsed) for row in runs_df.collect())
        == expected
    )
    assert find_periodic_runs(no_docs).collect() == []
    assert find_periodic_runs(odd_docs.filter("doc_id = 1")).first().collapsed == ""


def test_collapsing_changes_only_texts_with_runs(stored, odd_docs):
    assert Counter(collapse_periodic_runs(odd_docs).collect()) == Counter(
        odd_docs.collect()
    )
    repetitive_df = stored(make_documents(["Buy\n" + "now, cheap! " * 9 + "Bye"]))
    assert collapse_periodic_runs(repetitive_df).first().text == "Buy now, cheap! Bye"
