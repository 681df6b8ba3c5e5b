"""Tests for pattern-based and entropy-based secret detection. All credentials here are fake."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from formbook.llm.corpus import read_documents
from formbook.llm.queries import secret_report
from formbook.llm.secret_scan import (
    ALLOW_LIST,
    CLASS_THRESHOLDS,
    PLACEHOLDERS,
    WINDOW,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents,
    generate_prose,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Secret kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
SAMPLE_SECRET = "q7Zp2LxV9mTr4KwB8nYc3HsD"


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_peak_entropy(text: str) -> float:
    window_counts = (
        Counter(text[start : start + WINDOW]) for start in range(len(text) - WINDOW + 1)
    )
    return max(
        -sum(n / WINDOW * math.log2(n / WINDOW) for n in counts.values())
        for counts in window_counts
    )


@pytest.fixture
def secrets_in(stored):
    def scan(texts, **options):
        scanned_df = find_secrets(stored(make_documents(texts)), **options)
        return [
            row.secrets
            for row in sorted(scanned_df.select("doc_id", "secrets").collect())
        ]

    return scan


def test_sliding_window_entropy_matches_reference(stored):
    rng = random.Random(0)
    alphabet = ascii_letters + digits + "+/_-"
    texts = [
        "".join(rng.choices(alphabet[: 1 + i % 66], k=WINDOW + i % 50))
        for i in range(200)
    ]
    entropy_df = stored(make_documents(texts)).select(
        "text", peak_entropy(F.col("text"))
    )
    assert dict(entropy_df.collect()) == pytest.approx(
        {t: reference_peak_entropy(t) for t in texts}, abs=1e-9
    )


def test_pattern_spans_match_reference(secrets_in):
    parts = [
        "password",
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "MADEUP12",
    ]
    parts += ["0a1b2c3d" * 2, " ", "😀", "\n", "x.y"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(200)]
    pattern_spans = [
        [span[:3] for span in spans if span.kind in SECRET_PATTERNS]
        for spans in secrets_in(texts)
    ]
    assert pattern_spans == [reference_spans(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == set(
        SECRET_PATTERNS
    )


@pytest.mark.parametrize(
    "alphabet",
    ["0123456789ABCDEF", ascii_uppercase + digits, ascii_letters + digits + "+/"],
)
def test_detects_nearly_all_random_keys_per_character_class(secrets_in, alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    spans_per_doc = secrets_in([f"😀 use {key} here" for key in keys])
    assert (
        sum(
            spans == [("entropy", 6, 46, key)]
            for spans, key in zip(spans_per_doc, keys)
        )
        >= 196
    )


def test_detects_secret_inside_low_entropy_string(secrets_in):
    [[span]] = secrets_in(["z" * 200 + SAMPLE_SECRET + "z" * 200])
    assert (span.kind, span.start, span.end) == ("entropy", 0, 424)


def test_ignores_natural_language_and_public_identifiers(secrets_in):
    texts = [
        generate_prose(1, 2_000),
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean",
        "3f2b8c1e-9d47-4a60-b5e3-7c0d1a9f6e84",
        "/usr/lib/python3/dist-packages/quickbrownfox",
        f"sha256-{SAMPLE_SECRET}",
        "31415926535897932384626433",
    ]
    assert secrets_in(texts) == [[]] * len(texts)


def test_placeholder_suppresses_only_overlapping_windows(secrets_in):
    texts = [
        f"/services/{SAMPLE_SECRET}",
        f"/example/{SAMPLE_SECRET}",
        f"{SAMPLE_SECRET[:12]}EXAMPLE{SAMPLE_SECRET[12:]}",
    ]
    texts.append(ascii_letters + digits)
    assert [len(spans) for spans in secrets_in(texts)] == [1, 1, 0, 0]


def test_entropy_spans_match_reference(secrets_in):
    def is_allowed(text: str) -> bool:
        return any(
            re.search(pattern.replace(r"\p{XDigit}", "[0-9A-Fa-f]"), text)
            for pattern in ALLOW_LIST
        )

    def is_high_entropy(part: str) -> bool:
        threshold = next(
            (
                bits
                for chars, bits in CLASS_THRESHOLDS.items()
                if re.search(chars, part)
            ),
            9,
        )
        return (
            len(part) >= WINDOW
            and not is_allowed(part)
            and reference_peak_entropy(part) >= threshold
        )

    def reference_entropy_spans(text: str) -> list[tuple]:
        candidates = [
            match
            for match in re.finditer(r"[A-Za-z0-9+/_-]{20,}={0,2}", text)
            if not is_allowed(match[0])
        ]
        return [
            match.span()
            for match in candidates
            if any(map(is_high_entropy, re.split(PLACEHOLDERS, match[0])))
        ]

    rng = random.Random(3)
    alphabets = [
        ascii_letters + digits,
        "0123456789ABCDEF",
        "ghi9",
        ascii_letters,
        "/_-gh",
    ]
    parts = ["".join(rng.choices(alphabets[i % 5], k=4 + i % 30)) for i in range(90)]
    texts = [
        "".join(rng.choices(parts + [" ", " ", "é", "=", "example"] * 20, k=20))
        for _ in range(150)
    ]
    expected = list(map(reference_entropy_spans, texts))
    assert [
        [span[1:3] for span in spans] for spans in secrets_in(texts)
    ] == expected and any(expected)


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(secrets_in):
    texts = [f"pub_{SAMPLE_SECRET}", f"token=pub_{SAMPLE_SECRET}"]
    for allow_list, expected in ((ALLOW_LIST, ["entropy"]), (["^pub_"], [])):
        spans_per_doc = secrets_in(texts, allow_list=allow_list)
        assert [[span.kind for span in spans] for spans in spans_per_doc] == [
            expected,
            ["assign"],
        ]


def test_offsets_are_correct_for_thousands_of_secrets_in_one_document(secrets_in):
    text = "".join(f"é token={i:08d}\n" for i in range(5_000))
    assert [span[:3] for span in secrets_in([text])[0]] == reference_spans(text)


def test_redaction_removes_all_secrets_and_preserves_key_names(stored):
    texts = [
        f"😀 api_key = '{'0a1b' * 8}' and {SAMPLE_SECRET}.",
        f"AKIA{'MADEUP12' * 2}",
    ]
    redacted_df = redact_secrets(stored(make_documents(texts)))
    assert sorted(redacted_df.collect()) == make_documents(
        ["😀 api_key = '[SECRET]' and [SECRET].", "[SECRET]"]
    )
    assert find_secrets(redacted_df).filter(F.size("secrets") > 0).isEmpty()


def test_edge_case_rows_are_unchanged_except_for_secrets(odd_docs, no_docs):
    redacted_row = document(7, LONG_TEXT.replace("at/the/very/end", "[SECRET]"))
    extra_values = ("extra",) * len(CLASHING_NAMES)
    expected = [
        (redacted_row if row[0] == 7 else row) + extra_values
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(redact_secrets(odd_docs).collect()) == Counter(expected)
    assert redact_secrets(no_docs).collect() == find_secrets(no_docs).collect() == []
    scanned_df = find_secrets(odd_docs.withColumn("secrets", F.lit("old")))
    assert scanned_df.columns == [*odd_docs.columns, "secrets"]
    assert scanned_df.filter(F.size("secrets") > 0).count() == 1


def test_secret_report_matches_reference_on_sample_data(spark, medium_data):
    texts = dict(read_documents(spark, medium_data).select("doc_id", "text").collect())
    report = secret_report(spark, medium_data).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = reference_spans(texts[row.doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert Counter({kind: row[f"n_{kind}"] for kind in SECRET_PATTERNS}) == Counter(
            s[0] for s in spans
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
