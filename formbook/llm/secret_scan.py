"""Detect credentials in text using known patterns and Shannon entropy.

A candidate is a long run of characters used in keys. A sliding window tracks per-character counts,
so each step updates only two terms of the entropy. A candidate is reported as a secret if any
window reaches the threshold for its character class and it does not match the allow list.
The whole scan is a single column expression, so it needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.expressions import (
    bind,
    find_matches,
    text_or_empty,
    index_range,
    prefix_scan,
)
from formbook.llm.spans import mask_documents

ENTROPY = "entropy"
WINDOW = 20

_ALPHABET = ascii_letters + digits + "+/_-="
# A window's character counts are bit-packed into a few longs, which are cheap to copy at each step.
_COUNT_BITS, _COUNT_WORDS = 5, 6
_CANDIDATE = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose match ends in a secret, captured by ``group``, of at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# Entropy thresholds (bits per character) by character class, narrowest first. Nearly all random
# strings in a class reach its threshold. Strings of only digits or single-case letters match no class.
CLASS_THRESHOLDS = {
    r"^(?=.*[0-9])(?=.*[A-Za-z])[0-9A-Fa-f]+$": 3.0,
    r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9A-Z]+|[0-9a-z]+)=*$": 3.5,
    r"^(?=.*[0-9])(?=.*[A-Za-z])": 3.75,
    r"^(?>.*?[a-z][A-Z]{2}){2}": 3.75,
}

# High-entropy strings that are not secrets: UUIDs, content digests, and paths or names made of plain
# words and short numbers.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(md5|sha1|sha256|sha384|sha512)-",
    r"^[/_-]*+(([A-Z]?[a-z]{2,}+)*+[A-Za-z]?[0-9]{0,8}+([/_-]++|$))++$",
)
# Placeholders and sequential characters suppress only the windows that overlap them.
PLACEHOLDERS = r"(?i)example|placeholder|changeme|dummy|x{6}|abcdefgh|01234567|12345678"


def peak_entropy(candidate: Column) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a candidate's full windows.

    A window's entropy is ``log2(WINDOW) - sum(c * log2(c)) / WINDOW`` over its counts ``c``, so the
    accumulator tracks the counts, that sum and its running minimum.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(WINDOW + 1)]
    deltas = F.lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def bit_offset(code: Column) -> Column:
        return (code / _COUNT_WORDS).cast("int") * _COUNT_BITS

    def get_count(counts: Column, code: Column) -> Column:
        shifted = F.call_function(
            "shiftright", counts[code % _COUNT_WORDS], bit_offset(code)
        )
        return shifted.bitwiseAND((1 << _COUNT_BITS) - 1)

    def get_increment(code: Column, word_index: Column) -> Column:
        increment = F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_offset(code)
        )
        return F.when(code % _COUNT_WORDS == word_index, increment).otherwise(0)

    def find_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, pos: Column) -> Column:
            incoming = codes[pos]
            outgoing = F.when(pos >= WINDOW, codes[pos - WINDOW]).otherwise(-1)
            decrease = F.when(
                outgoing >= 0, deltas[get_count(acc.counts, outgoing) - 1]
            ).otherwise(0.0)
            total = acc.total + deltas[get_count(acc.counts, incoming)] - decrease
            counts = F.transform(
                acc.counts,
                lambda n, i: n
                + get_increment(incoming, i)
                - get_increment(outgoing, i),
            )
            min_total = F.when(pos >= WINDOW, F.least(acc.lowest, total)).otherwise(
                total
            )
            return F.when(incoming == outgoing, acc).otherwise(
                make_state(counts, total, min_total)
            )

        initial = make_state(
            F.array_repeat(F.lit(0).cast("long"), _COUNT_WORDS), F.lit(0.0), F.lit(0.0)
        )
        return F.aggregate(
            index_range(F.lit(0), F.size(codes)), initial, slide_window
        ).lowest

    codes = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(_ALPHABET)) - 1
    )
    return math.log2(WINDOW) - bind(codes, find_min_total) / WINDOW


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    """Find the spans matching a pattern. Offsets are cumulative sums of the match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), build_span)

    def build_span(match: Column, end: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            secret.alias("secret"),
        )

    spans = bind(
        find_matches(text, rule.pattern),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)).otherwise(
            F.array()
        ),
    )
    return F.filter(spans, lambda span: F.length(span.secret) >= rule.min_length)


def secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return each finding's ``kind``, ``start``, ``end`` and ``secret``, ordered by start, then kind.

    Known patterns are always reported. A high-entropy string is reported with the kind ``entropy``
    unless it contains a match for ``allow_list`` or a known pattern has already detected it.
    """
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    kinds = F.lit([*[rule.kind for rule in SECRET_PATTERNS], ENTROPY])

    def has_high_entropy_window(part: Column) -> Column:
        thresholds = [
            F.when(part.rlike(pattern), bits)
            for pattern, bits in CLASS_THRESHOLDS.items()
        ]
        is_excluded = (F.length(part) < WINDOW) | part.rlike(allow_pattern)
        return F.when(~is_excluded, F.coalesce(*thresholds) <= peak_entropy(part))

    def is_high_entropy_secret(span: Column) -> Column:
        parts = F.split(span.secret, PLACEHOLDERS)
        return ~span.secret.rlike(allow_pattern) & F.exists(
            parts, has_high_entropy_window
        )

    def sort_key(span: Column) -> Column:
        rank = F.array_position(kinds, span.kind)
        return F.struct(
            span.start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    def deduplicate_spans(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span.kind != ENTROPY)
                | (i == 0)
                | (F.get(sorted_spans, i - 1).end < span.end)
            )

        return F.filter(sorted_spans, should_keep)

    entropy_spans = F.filter(
        _find_pattern_spans(text, SecretPattern(ENTROPY, _CANDIDATE)),
        is_high_entropy_secret,
    )
    all_spans = F.concat(
        *[_find_pattern_spans(text, rule) for rule in SECRET_PATTERNS], entropy_spans
    )
    return bind(F.sort_array(F.transform(all_spans, sort_key)).span, deduplicate_spans)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add or replace a ``secrets`` column with the findings from each row's full ``text``.

    Null or empty text has no findings. Rows are processed independently: duplicates are preserved,
    other columns may be null, and empty input gives empty output.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty("text"), allow_list))


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask`` and recompute ``n_chars``.

    In an assignment, only the value is masked. Null text stays null, and no columns are added.
    """
    value_spans = F.transform(
        secret_spans(text_or_empty("text"), allow_list),
        lambda s: F.struct(
            (s.end - F.length(s.secret)).alias("start"), s.end.alias("end")
        ),
    )
    return mask_documents(docs, value_spans, mask)
