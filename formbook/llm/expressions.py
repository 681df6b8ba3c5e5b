"""String and array column expressions shared across corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced.

    Without this, an expression inside a higher-order function is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def text_or_empty(col_name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8, which Python cannot decode."""
    return F.make_valid_utf8(text_or_empty(col_name))


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or one capture group from each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def constant_array(values: Iterable[object]) -> Column:
    """Build a string array from values without spaces; ``lit`` would make one JVM call per value."""
    return F.split(F.lit(" ".join(map(str, values))), " ")


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def window_hashes(words: Column, size: int) -> Column:
    """Hash each sliding window of ``size`` words to 64 bits. Shorter or empty input is one window."""
    return bind(
        words,
        lambda bound_words: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(bound_words) - size, F.lit(0))),
            lambda start: F.xxhash64(
                *[F.get(bound_words, start + offset) for offset in range(size)]
            ),
        ),
    )


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Return the hashes of a text's word shingles in order, ignoring case and spacing."""
    return window_hashes(find_matches(F.lower(text), WORD), size)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, e.g. a cumulative sum.

    Appending to an array copies it, so a plain fold is quadratic. This takes log n passes instead.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        num_levels = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(index_range(F.lit(0), num_levels), array, scan_step)

    return bind(values, scan)
