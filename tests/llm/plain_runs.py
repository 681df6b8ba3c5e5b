"""Brute-force reference for periodic run detection that checks every period at every position."""

from itertools import groupby


def reference_runs(
    words, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, sorted by start and then period."""
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        [(*span, period) for span, period in min_periods.items()],
        key=lambda run: run[::2],
    )


def reference_collapse_runs(words, runs) -> str:
    """Collapse each run to its first period and join the remaining words."""
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
