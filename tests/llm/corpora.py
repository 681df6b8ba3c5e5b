"""Texts and rows for the corpus tests. All data is synthetic, including addresses and credentials."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "base_failed bits block broken_rules bucket buckets class class_id company copies count counts "
    "document fences fit group host ids key kept length level listed offset page path piece place plan "
    "possible_hit rank row rule score shard shingles start terms text_hash text_key text_no tie toxic "
    "verdict word words _place _slice a.b c`d"
).split()

_SYLLABLES = "an be da el fo gi ha in jo ka le mi no or pu ra se ti ul vo".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, a few per line. Different seeds share no passages."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        parts.append((word if i % 12 else word.capitalize()) + separator)
    return "".join(parts).rstrip()


def replace_random_words(text: str, num_replacements: int, seed: int = 0) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> list[tuple[str, ...]]:
    """Return the lowercase five-word shingles. A shorter text yields a single shingle."""
    words = split_words((text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))]


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
):
    """Build a row matching ``DOCUMENTS_SCHEMA``."""
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts) -> list[tuple]:
    """Build document rows with sequential IDs starting at 0."""
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


LONG_TEXT = (
    generate_prose(7, 40_000)
    + " write to last.page@example.org with password=at/the/very/end"
)

EDGE_CASE_DOCUMENTS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\r\n\x0b\x0c "),
    document(4, "one"),
    document(5, "Ünïcödé 😀 𝒳 日本語\u00a0joined \u2028 \x00 " + generate_prose(5)),
    document(6, generate_prose(6), lang=None, source=None),
    document(7, LONG_TEXT),
    document(8, generate_prose(8)),
    document(8, generate_prose(8)),
    document(9, generate_prose(8)),
    document(10, generate_prose(10)),
    document(10, generate_prose(11)),
    document(11, "x" * 30_000),
    document(None, generate_prose(12)),
    (None, None, None, None, None),
    (-(2**63), generate_prose(13), "en", "web", None),
    document(2**63 - 1, generate_prose(14)),
]
