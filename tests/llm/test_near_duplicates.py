"""Test that near-duplicate clusters match a brute-force all-pairs alignment."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.llm import neighbourhoods
from formbook.llm.alignment import is_similar, merge_similar_classes
from formbook.llm.corpus import read_documents
from formbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from formbook.llm.order_minhash import OrderMinHash
from formbook.llm.queries import near_duplicate_classes
from formbook.llm.stray_groups import split_skewed_groups
from formbook.sources.scratch import materialize
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_prose,
    replace_random_words,
    get_shingles,
)

SEQUENCES = st.lists(st.integers(-4, 4), min_size=1, max_size=25)
THRESHOLDS = st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)])


def reference_similarity(a: list, b: list) -> Fraction:
    """Compute similarity with the bit-parallel longest common subsequence algorithm (Hyyrö, 2004)."""
    match_masks, row = Counter(), -1
    for i, value in enumerate(b):
        match_masks[value] += 1 << i
    for value in a:
        row = (row + (row & match_masks[value])) | (row & ~match_masks[value])
    lcs_length = (~row & (1 << len(b)) - 1).bit_count()
    return Fraction(lcs_length, len(a) + len(b) - lcs_length)


def reference_clusters(
    texts: dict[int, list], threshold=Fraction(4, 5)
) -> dict[int, int]:
    clusters, shingle_sets = {doc_id: doc_id for doc_id in texts}, {
        doc_id: set(text) for doc_id, text in texts.items()
    }
    for a, b in combinations(texts, 2):
        low, high = sorted((clusters[a], clusters[b]))
        if (
            low != high
            and shingle_sets[a] & shingle_sets[b]
            and reference_similarity(texts[a], texts[b]) >= threshold
        ):
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def assert_clusters_match_reference(actual_df, rows) -> Counter:
    expected = reference_clusters(
        {row[0]: list(map(hash, get_shingles(row[1]))) for row in rows}
    )
    sizes = Counter(expected.values())
    assert sorted(actual_df.collect()) == sorted(
        (doc_id, label, sizes[label]) for doc_id, label in expected.items()
    )
    return sizes


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, THRESHOLDS)
def test_banded_alignment_matches_full_alignment(a, b, threshold):
    assert is_similar(np.array(a), np.array(b), float(threshold)) == (
        reference_similarity(a, b) >= threshold
    )


def test_aligns_passage_shifted_beyond_narrow_band():
    text = np.arange(900)
    assert is_similar(text, np.roll(text, 100), 0.8) and not is_similar(
        text, np.roll(text, 101), 0.8
    )


@settings(deadline=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=12), THRESHOLDS)
def test_bitmap_filter_has_no_false_negatives(texts, threshold):
    labels = merge_similar_classes(
        pa.array(texts), np.arange(len(texts)), float(threshold)
    )
    assert dict(enumerate(labels)) == reference_clusters(
        dict(enumerate(texts)), threshold
    )


def test_buckets_are_sensitive_to_order_and_repetition_but_not_case(stored):
    parts = [generate_prose(seed, 150) for seed in range(8)]
    texts = [
        " ".join(parts),
        "\t".join(parts).upper(),
        " ".join(parts[::-1]),
        " ".join(parts * 3),
    ]
    sketches_df = stored(make_documents(texts)).select(
        "doc_id", OrderMinHash(vectors=200).buckets(F.col("text"))
    )
    original, *variants = [set(buckets) for _, buckets in sorted(sketches_df.collect())]
    uppercase_matches, reordered_matches, repeated_matches = (
        len(original & variant) for variant in variants
    )
    assert uppercase_matches == 200 and reordered_matches < 20 and repeated_matches < 20


def test_large_clusters_chains_and_borderline_pairs_match_reference(
    stored, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "BLOCK_WEIGHT", 8)
    monkeypatch.setattr(neighbourhoods, "STRAY_BLOCK_WEIGHT", 16)
    variants = [
        replace_random_words(generate_prose(0, 200), i % 7, i) for i in range(120)
    ]
    chain = [variants[6]]
    for i in range(30):
        chain.append(replace_random_words(chain[-1], 4, 1000 + i))
    shared_prefix_texts = [
        f"{generate_prose(1, 150)} {generate_prose(100 + i // 2, 50)} {i}"
        for i in range(40)
    ]
    pairs = [
        replace_random_words(generate_prose(200 + i // 2), i % 2 * (i % 5), i)
        for i in range(60)
    ]
    reordered = [
        f"{generate_prose(2)} {generate_prose(3)}",
        f"{generate_prose(3)} {generate_prose(2)}",
    ]
    short_texts = [
        "a b c",
        "A  b c ",
        "a b",
        "a b c d",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *pairs,
        *reordered,
        *short_texts,
        *[generate_prose(4)] * 150,
    ]
    rows = make_documents(random.Random(0).sample(texts, len(texts)))
    sizes = assert_clusters_match_reference(find_near_duplicates(stored(rows)), rows)
    assert sorted(sizes.values())[-2] > 80 and {1, 2, 150} < set(sizes.values())


def generate_template_pages(count: int) -> list[str]:
    """Generate 200-word pages with ten slots. Every fifth resamples only 1-5 slots of the previous page."""
    rng = random.Random(count)
    words = generate_prose(0, 200).split()
    pages = []
    for i in range(count):
        for slot in rng.sample(range(10), 10 if i % 5 < 4 else rng.randint(1, 5)):
            words[10 + 19 * slot] = f"value{rng.randrange(30)}"
        pages.append(" ".join(words))
    return pages


def test_candidate_rows_scale_linearly_with_template_pages(stored, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "STRAY_BLOCK_WEIGHT", 24)
    row_counts = []
    build_tiles = neighbourhoods._in_stray_tiles

    def build_tiles_spy(*args):
        tiles_df = materialize(build_tiles(*args), "tiles")
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(neighbourhoods, "_in_stray_tiles", build_tiles_spy)
    rows = make_documents(generate_template_pages(300))
    assert (
        2
        in assert_clusters_match_reference(
            find_near_duplicates(stored(rows)), rows
        ).values()
    )
    find_near_duplicates(stored(make_documents(generate_template_pages(600))))
    assert row_counts[0] < 6 * 300 and row_counts[1] < 2.3 * row_counts[0]


def test_repeated_group_splitting_preserves_similar_pairs(stored):
    rng = random.Random(5)
    texts = [[9 * slot + rng.randrange(9) for slot in range(10)] for _ in range(300)]
    texts += [
        [*text[:i], *text[i + 1 :], *[99] * (i % 2)]
        for i, text in zip(list(range(10)) * 6, texts)
    ]
    texts_df = stored(list(enumerate(texts)), "text_no long, shingles array<long>")
    skewed_group_df = texts_df.selectExpr(
        "0L AS hub", "text_no", "1D AS weight", "text_no % 7 > 0 AS is_stray"
    )
    groups = defaultdict(set)
    for member in split_skewed_groups(
        skewed_group_df, texts_df, 0.8, block_weight=1
    ).collect():
        groups[member.text_no].add(member.hub)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if len({*texts[a]} & {*texts[b]}) > 8
    ]
    assert len(similar_pairs) >= 60 and all(
        groups[a] & groups[b] for a, b in similar_pairs if a % 7 or b % 7
    )
    assert (
        max(
            Counter(
                group_id for group_ids in groups.values() for group_id in group_ids
            ).values()
        )
        < 10
    )


def test_large_group_with_shared_prefix_splits_into_near_duplicate_pairs(stored):
    shared_prefix_texts = [
        f"{generate_prose(1, 150)} {generate_prose(100 + i % 70, 50)} {i}"
        for i in range(90)
    ]
    shingles_df = stored(make_documents(shared_prefix_texts)).select(
        "doc_id", OrderMinHash().shingles(F.col("text"))
    )
    texts_df = materialize(shingles_df.toDF("text_no", "shingles"), "shingles")
    large_group_df = texts_df.select(
        F.lit(-1).alias("hub"), "text_no", F.lit(1.0).alias("typicality")
    )
    members_df = neighbourhoods.split_large_groups(
        large_group_df, texts_df, 0.8
    ).select("text_no", "hub")
    assert dict(members_df.collect()) == {
        i: i % 70 for i in [*range(20), *range(70, 90)]
    }


def test_deduplication_keeps_one_full_edge_case_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        row for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3, 9) and any(row)
    }
    extra_values = ("extra",) * len(CLASHING_NAMES)
    assert Counter(deduplicated_df.collect()) == Counter(
        row + extra_values for row in expected
    )


def test_clusters_every_edge_case_row_by_text(odd_docs):
    blank_docs = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    singletons = [
        (row[0], row[0], 1)
        for row in EDGE_CASE_DOCUMENTS
        if row[0] not in (1, 2, 3, 8, 9) and row[1]
    ]
    expected = [*blank_docs, (8, 8, 3), (8, 8, 3), (9, 8, 3), *singletons]
    assert Counter(find_near_duplicates(odd_docs).collect()) == Counter(expected)


def test_empty_input_returns_no_clusters(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_sample_data_clusters_match_all_pairs_reference(spark, small_data):
    rows = read_documents(spark, small_data).select("doc_id", "text").collect()
    assert len(
        assert_clusters_match_reference(near_duplicate_classes(spark, small_data), rows)
    ) < len(rows)


def test_exploded_buckets_are_not_broadcast_despite_small_source_file(
    stored, monkeypatch, capsys
):
    monkeypatch.setattr(neighbourhoods, "materialize", lambda table, label: table)
    sketches_df = stored(
        [(i, list(range(32))) for i in range(50)], "text_no long, buckets array<long>"
    )
    neighbourhoods.group_by_buckets(sketches_df, agreements=6).explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan and "Broadcast" not in plan
