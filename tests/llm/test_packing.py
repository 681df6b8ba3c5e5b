"""Test that packing preserves all tokens, leaves no gaps and uses no more sequences than best-fit decreasing."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm.corpus import read_documents
from formbook.llm.packing import assemble_sequences, pack_documents
from formbook.llm.packing_plan import SCHEMES, linear_groups, select_best_plan
from formbook.llm.queries import TRAINING_TOKENIZER, packed_pieces
from formbook.llm.tokens import Vocabulary, token_pieces, tokenizer_file
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents, generate_prose
from tests.llm.plain_tokens import reference_best_fit, reference_pieces


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Assert (sequence_id, offset, length) placements fill sequences 0..n-1 without gaps or overflow; return n."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def count_planned_sequences(counts, capacity: int, schemes=SCHEMES) -> int:
    ranks, placements = [], []
    for p in select_best_plan(counts, capacity, schemes):
        for piece_index in range(p.pieces):
            sequence_index, slot = divmod(piece_index, p.per_sequence)
            ranks.append((p.length, p.first_rank + piece_index))
            placements.append(
                (
                    p.first_sequence + sequence_index,
                    p.offset + slot * p.length,
                    p.length,
                )
            )
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in counts.items() for rank in range(n)
    )
    return validate_and_count_sequences(placements, capacity)


def assert_packing_complete_and_efficient(
    packed, rows, vocabulary, capacity: int
) -> None:
    expected = Counter(
        (
            doc_id,
            start // capacity,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, start, ids in reference_pieces(rows, vocabulary, capacity)
    )
    assert (
        Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed)
        == expected
    )
    num_sequences = validate_and_count_sequences(
        [(r.sequence_id, r.offset, r.length) for r in packed], capacity
    )
    assert num_sequences <= len(
        reference_best_fit([row.length for row in packed], capacity)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 60)),
    st.integers(1, 12),
    st.floats(0, 0.6),
)
def test_every_plan_places_each_piece_once(counts, num_groups, large_fraction):
    lengths = list(Counter(counts).elements())
    rounding_overhead = len(lengths) / num_groups + 1
    num_sequences = count_planned_sequences(counts, 40, [(num_groups, large_fraction)])
    assert num_sequences <= 2 * len(reference_best_fit(lengths, 40)) + rounding_overhead


@settings(max_examples=30, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60)))
def test_best_plan_uses_no_more_sequences_than_best_fit(counts):
    assert count_planned_sequences(counts, 40) <= len(
        reference_best_fit(Counter(counts).elements(), 40)
    )


def test_linear_grouping_splits_frequent_length_to_balance_groups():
    assert linear_groups({9: 1, 7: 6, 5: 1}, groups=3) == [
        {9: 1, 7: 2},
        {7: 3},
        {7: 1, 5: 1},
    ]


def test_configuration_plan_finds_optimum_missed_by_best_fit():
    counts = Counter({51: 60, 27: 60, 26: 60, 23: 120})
    assert len(reference_best_fit(counts.elements(), 100)) == 110
    assert (
        count_planned_sequences(counts, 100)
        == count_planned_sequences(counts, 100, [(5, 1 / 5)])
        == 90
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = {length: 10**11 // length for length in range(1, 4097)}
    plan = select_best_plan(counts, 4096)
    assert len(plan) < 8 * 4096 and sum(p.pieces for p in plan) == sum(counts.values())


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(stored, name):
    vocabulary = Vocabulary.from_file(tokenizer_file(name), end_id=1)
    rng = random.Random(0)
    parts = [*"aİΣß's.1😀語\n\x1c\x85\xa0́​Ω", "é", "가", "<|endoftext|>"]
    texts = ["".join(rng.choices([*parts, *" " * 6], k=25)) for _ in range(400)]
    rows = make_documents(
        [*texts, *[f"{c} {c}, x{c}.. {c}X" for c in map(chr, range(0x180))]]
    )
    pieces = token_pieces(stored(rows), vocabulary, capacity=16).collect()
    actual = [
        (p.doc_id, p.start, tuple(np.frombuffer(p.ids, vocabulary.id_type)))
        for p in pieces
    ]
    assert sorted(actual) == reference_pieces(rows, vocabulary, 16)


def test_edge_case_packing_is_complete_and_independent_of_partitioning(
    odd_docs, no_docs, vocabulary
):
    packed = pack_documents(odd_docs, vocabulary, capacity=512).collect()
    assert_packing_complete_and_efficient(packed, EDGE_CASE_DOCUMENTS, vocabulary, 512)
    packed_after_repartition = pack_documents(
        odd_docs.repartition(5), vocabulary, capacity=512
    ).collect()
    assert Counter(packed_after_repartition) == Counter(packed)
    assert pack_documents(no_docs, vocabulary).collect() == []


def test_assembled_sequences_contain_every_document_unsplit(stored, vocabulary):
    rows = make_documents(
        ["the " * 63, *[generate_prose(i, 1 + i % 9) for i in range(60)]]
    )
    packed_df = pack_documents(stored(rows), vocabulary, capacity=64, with_ids=True)
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, vocabulary.id_type), np.cumsum(sequence.lengths)
        )
        actual += [
            (doc_id, 0, tuple(ids)) for doc_id, ids in zip(sequence.doc_ids, parts)
        ]
    assert sorted(actual) == reference_pieces(rows, vocabulary, 64)


def test_sample_data_packing_is_complete_and_efficient(spark, medium_data, vocabulary):
    rows = read_documents(spark, medium_data).select("doc_id", "text").collect()
    assert_packing_complete_and_efficient(
        packed_pieces(spark, medium_data).collect(), rows, vocabulary, 4096
    )
