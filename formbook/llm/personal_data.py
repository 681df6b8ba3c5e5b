"""Detect PII (email and IP addresses, card and phone numbers), including obfuscated forms.

A chain of transducers normalizes homoglyphs, spelled-out digits and "at"/"dot" obfuscations. Each
transducer records the source offsets of its edits. Detectors run on both the original and the
normalized text, and matches in the normalized text are mapped back to source offsets.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from formbook.llm.expressions import valid_utf8_text
from formbook.llm.spans import mask_documents

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII look-alikes.
_HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‒–—−。",
    "aeopcyxijsdhlABEKMHOPCTXIJS" "aikvopuABEZHIKMNOPTYX" "-----.",
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Digit names that are also common words. These are converted only when next to another digit name.
_AMBIGUOUS = {"null", "un", "uno", "dos"}

_DIGIT = f"(?:{'|'.join(_DIGITS)})\\b"
# Maps the word for "@" in several languages to the corresponding words for ".".
_SIGN_NAMES = {"at": "dot|punkt", "arroba": "punto", "arobase": "point"}
_AT = "|".join(_SIGN_NAMES)
_DOT = "|".join(_SIGN_NAMES.values())
# Common top-level domains that are not ordinary words, plus those reserved for examples.
_TOP_LEVEL_DOMAIN = r"(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|nl|ch|ca|au|ru|cn|jp|br|example|invalid)\b"


def _bracketed_pattern(word: str, sign: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}|{sign}) ?[\])}}>] ?"


_LABEL = "[a-z0-9-]{1,63}+"
_BRACKETED_DOT = _bracketed_pattern(_DOT, r"\.")
_BARE_DOT = rf" (?:{_DOT}|\.) "
_LABELS = rf"(?:{_LABEL}(?:\.|{_BRACKETED_DOT}|{_BARE_DOT})){{0,8}}"


def _bare_at_pattern(at: str, dot: str) -> str:
    """Build a regex for ``at`` before a domain with a bracketed dot, or a spelled-out dot and known TLD."""
    spelled_dot = rf" (?:{dot}|\.) "
    domain_suffix = rf"(?:{_LABEL}(?:\.|{spelled_dot})){{0,8}}{_TOP_LEVEL_DOMAIN}"
    return rf" {at} (?=(?:{_LABEL}\.){{0,8}}{_LABEL}(?:{_BRACKETED_DOT}[a-z]|{spelled_dot}{domain_suffix}))"


@dataclass(frozen=True)
class RewrittenText:
    """Rewritten text with the (start, end, source start, source end) offsets of each edit."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text back to source offsets."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        idx = bisect_right(self.edits, offset, key=lambda edit: edit[0])
        _, end, source_start, source_end = self.edits[idx - 1] if idx else (0, 0, 0, 0)
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites every match of a pattern and keeps track of the offsets."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> RewrittenText:
        """Return the rewritten text. Its edit list is empty if nothing changed."""
        parts, edits, read_pos, write_pos = [], [], 0, 0
        for match in self.pattern.finditer(text):
            if (replacement := self.rewrite(match[0])) != match[0]:
                start = write_pos + match.start() - read_pos
                parts += text[read_pos : match.start()], replacement
                read_pos = match.end()
                write_pos = start + len(replacement)
                edits.append((start, write_pos, *match.span()))
        return RewrittenText("".join([*parts, text[read_pos:]]), edits)


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else character


def _number_words_to_digits(names: str) -> str:
    if names.lower() in _AMBIGUOUS:
        return names
    return "".join(
        _DIGITS.get(name, name) for name in re.findall(r"\w+", names.lower())
    )


TRANSDUCERS = (
    # Characters other than ASCII and accented Latin letters may be mapped to ASCII or removed.
    Transducer(re.compile("[^\x00-\x7f\xc0-ž]"), _normalize_character),
    Transducer(
        re.compile(rf"(?i)\b{_DIGIT}(?:[ ,-]{{1,2}}{_DIGIT})*+"),
        _number_words_to_digits,
    ),
    Transducer(re.compile(r"(?i)plus(?<!\wplus) ?(?=[0-9])"), lambda _: "+"),
    # Treat a bare "at" as prose unless it is uppercase or the domain is also obfuscated.
    Transducer(
        re.compile(
            rf"(?i)(?=[ \[({{<])(?:{_bracketed_pattern(_AT, '@')}| (?:@|(?-i:AT)) "
            rf"|{'|'.join(_bare_at_pattern(*names) for names in _SIGN_NAMES.items())})"
        ),
        lambda _: "@",
    ),
    # Treat a bare "dot" as prose unless followed by a digit, or by labels ending in "@" or a known TLD.
    Transducer(
        re.compile(
            rf"(?i)(?=[ \[({{<])(?:{_BRACKETED_DOT}(?=[a-z0-9])"
            rf"|{_BARE_DOT}(?=[0-9]|{_LABELS}(?:{_LABEL}@|{_TOP_LEVEL_DOMAIN})))"
        ),
        lambda _: ".",
    ),
)


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << idx % 2, 10)) for idx, digit in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


# Maps each PII kind to a regex and a match validator. The first two patterns are written to scan a
# long run of letters or digits only once, rather than restarting at every character.
DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
KINDS = tuple(DETECTORS)


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    if re.search("[0-9@]", text):
        for kind, (pattern, is_valid) in DETECTORS.items():
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _detect_obfuscated(text: str) -> Iterator[tuple[str, int, int]]:
    rewrites = []
    for transducer in TRANSDUCERS:
        if (rewritten := transducer.apply(text)).edits:
            rewrites.append(rewritten)
            text = rewritten.text
    for kind, *span in _detect(text) if rewrites else ():
        for rewritten in reversed(rewrites):
            span = rewritten.source_span(*span)
        yield kind, *span


def find_identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the kind, start, end and obfuscation flag of each identifier, sorted by kind and start."""
    raw_spans = set(_detect(text))
    all_spans = sorted(
        raw_spans.union(_detect_obfuscated(text)),
        key=lambda span: (KINDS.index(span[0]), span[1:]),
    )
    return [(*span, span not in raw_spans) for span in all_spans]


def personal_data_spans(text: Column) -> Column:
    """Return the PII spans (``kind``, ``start``, ``end``, ``disguised``) of a non-null text column."""

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_for_identifiers(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_identifiers(value.as_py()) for value in texts], _SPANS_TYPE
        )

    return scan_for_identifiers(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace the ``personal_data`` column with the PII spans found in the full ``text``.

    Matches in the original text are always reported; deobfuscation only adds spans. Null or empty
    text has no spans. Rows are processed independently without a shuffle: duplicates are preserved,
    other columns may be null, and empty input returns no rows.
    """
    return docs.withColumn("personal_data", personal_data_spans(valid_utf8_text()))


def redact_personal_data(docs: DataFrame, mask: str = "[PERSONAL]") -> DataFrame:
    """Replace each identifier in ``text`` with ``mask``. Null text stays null."""
    return mask_documents(docs, personal_data_spans(valid_utf8_text()), mask)
