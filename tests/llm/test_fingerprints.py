"""Tests that fingerprints match a reference one-permutation MinHash and estimate Jaccard similarity."""

import math
import struct
from collections import Counter
from itertools import product
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from formbook.llm.fingerprints import (
    OnePermutationMinHash,
    as_hex,
    fingerprint_documents,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_prose,
    replace_random_words,
    get_shingles,
)


def spark_hash(*parts: bytes) -> int:
    """Reproduce Spark's signed ``xxhash64``, where each part's hash seeds the next."""
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value - (hash_value >> 63 << 64)


def reference_fingerprint(text: str | None, bins: int, bits: int) -> str:
    min_hashes = {}
    for shingle in get_shingles(text):
        hash_value = spark_hash(*map(str.encode, shingle))
        bin_idx = (hash_value + 2**63) * bins >> 64
        min_hashes[bin_idx] = min(hash_value, min_hashes.get(bin_idx, hash_value))

    def get_densified_hash(bin_idx: int) -> int:
        probes = product(range(1, math.ceil((16 * bins) ** 0.25) + 1), repeat=4)
        candidate_bins = (
            spark_hash(*[struct.pack("<i", n) for n in (bin_idx, *probe)]) % bins
            for probe in probes
        )
        return min_hashes[
            (
                bin_idx
                if bin_idx in min_hashes
                else next(idx for idx in candidate_bins if idx in min_hashes)
            )
        ]

    packed = 0
    for bin_idx in range(bins):
        low_bits = (
            spark_hash(
                struct.pack("<q", get_densified_hash(bin_idx)),
                struct.pack("<i", bin_idx),
            )
            % 2**bits
        )
        packed = packed << bits | low_bits
    return f"{packed:0{bins * bits // 4}x}"


def jaccard(left: str, right: str) -> float:
    a = set(get_shingles(left))
    b = set(get_shingles(right))
    return len(a & b) / len(a | b)


@pytest.fixture
def estimates(stored):
    def estimate_similarities(pairs, minhash=OnePermutationMinHash()):
        texts = stored(
            [(i, *pair) for i, pair in enumerate(pairs)], "no int, a string, b string"
        )
        fingerprints = texts.select(
            "no", *[minhash.fingerprint(F.col(side)).alias(side) for side in "ab"]
        )
        similarities = fingerprints.select(
            "no", minhash.similarity(F.col("a"), F.col("b"))
        )
        return [similarity for _, similarity in sorted(similarities.collect())]

    return estimate_similarities


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (64, 1), (32, 32)])
def test_edge_case_fingerprints_match_reference(odd_docs, bins, bits):
    result = fingerprint_documents(odd_docs, OnePermutationMinHash(bins, bits))
    assert result.columns == [*odd_docs.columns, "fingerprint"]
    expected = Counter(
        (row[0], reference_fingerprint(row[1], bins, bits))
        for row in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(result.select("doc_id", as_hex(F.col("fingerprint"))).collect())
        == expected
    )


def test_short_text_fingerprints_match_reference(stored):
    texts = [" ".join(f"w{length}x{i}" for i in range(length)) for length in range(12)]
    result = fingerprint_documents(stored(make_documents(texts))).select(
        "text", as_hex(F.col("fingerprint"))
    )
    assert dict(result.collect()) == {
        text: reference_fingerprint(text, 256, 4) for text in texts
    }


@pytest.mark.parametrize("words", [20, 2_000])
def test_similarity_is_accurate_and_unbiased_for_sparse_and_dense_bins(
    estimates, words
):
    texts = [generate_prose(seed, words) for seed in range(60)]
    pairs = [
        (text, replace_random_words(text, 1 + i * words // 500, i))
        for i, text in enumerate(texts)
    ]
    errors = [
        estimate - jaccard(*pair) for estimate, pair in zip(estimates(pairs), pairs)
    ]
    assert max(map(abs, errors)) < 0.2
    assert abs(mean(errors)) < 0.02


def test_similarity_corrects_for_random_one_bit_collisions(estimates):
    unrelated_pairs = [
        (generate_prose(seed), generate_prose(seed + 100)) for seed in range(40)
    ]
    assert (
        0
        <= mean(estimates(unrelated_pairs, OnePermutationMinHash(bins=512, bits=1)))
        < 0.04
    )


def test_similarity_ignores_case_and_whitespace_and_does_not_truncate_long_text(
    estimates,
):
    text = generate_prose(1)
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    *equivalent_scores, truncated_score = estimates(
        [(text, text.upper().replace(" ", "\t ")), (None, " "), (LONG_TEXT, first_half)]
    )
    assert equivalent_scores == [1, 1]
    assert truncated_score == pytest.approx(0.5, abs=0.12)


def test_overwrites_existing_fingerprint_and_handles_empty_input(stored, no_docs):
    docs = stored(make_documents(["a b"]), extra_columns=["fingerprint"])
    assert len(fingerprint_documents(docs).first().fingerprint) == 16
    assert fingerprint_documents(no_docs).collect() == []


@pytest.mark.parametrize(("bins", "bits"), [(100, 4), (256, 3), (8, 4)])
def test_rejects_parameters_that_cannot_be_bit_packed(bins, bits):
    with pytest.raises(ValueError):
        OnePermutationMinHash(bins, bits)
