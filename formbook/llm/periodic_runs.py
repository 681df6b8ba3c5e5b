"""Detect and collapse periodic runs: spans of words that repeat with a fixed period.

Looping text generators, scraped menus and spam produce such runs, with periods from one word to whole
pages. Runs are detected with a suffix automaton that restarts at any bigram too rare in the text to be
part of a run, so ordinary prose is cheap to process and the automata stay small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from formbook.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    split_words,
    text_slices,
)
from formbook.llm.expressions import valid_utf8_text
from formbook.llm.suffix_automaton import maximal_repetitions

MIN_WORDS = 6
MIN_REPEATS = 4

_RUNS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
)
_PERIODICITY_TYPE = pa.struct({"runs": _RUNS_TYPE, "collapsed": pa.string()})


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add or replace the ``runs`` and ``collapsed`` columns, computed from the full ``text``.

    Each run has a ``start``, ``length`` and minimal ``period``, measured in words. It spans at least
    ``min_words`` words and ``min_repeats`` periods, and cannot be extended in either direction. Runs may
    overlap or nest, and are sorted by start, then period. ``collapsed`` drops each run's words after its
    first period and joins the rest with spaces. Words are split on ASCII whitespace and compared exactly.

    Null or empty text has no runs and collapses to an empty string. Rows are processed independently
    without a shuffle: duplicates are preserved, other columns may be null, and empty input returns no rows.
    """
    result = _periodicity(valid_utf8_text(), min_words, min_repeats)
    return docs.withColumns({"runs": result["runs"], "collapsed": result["collapsed"]})


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse periodic runs in ``text``. Nulls and text without runs are left unchanged."""
    result = _periodicity(valid_utf8_text(), min_words, min_repeats)
    text = F.when(F.size(result["runs"]) > 0, result["collapsed"]).otherwise(
        F.col("text")
    )
    return docs.withColumn("text", text)


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _periodicity(text: Column, min_words: int, min_repeats: int) -> Column:
    if min_repeats < 2:
        raise ValueError("A run has at least two periods.")

    @F.arrow_udf(from_arrow_type(_PERIODICITY_TYPE))
    def detect_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _detect_and_collapse_runs(batch, min_words, min_repeats)
                for batch in text_slices(texts)
            ]
        )

    return detect_runs(text)


def _detect_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.Array:
    words, offsets = flatten_lists(split_words(texts))
    word_ids = words.dictionary_encode().indices.to_numpy()
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    runs = [[] for _ in texts]
    keep_mask = np.ones(len(words), bool)
    for span_start, span_end in _find_candidate_spans(
        word_ids, doc_indices, min_words, min_repeats
    ):
        doc_idx = doc_indices[span_start]
        for start, length, period in maximal_repetitions(
            word_ids[span_start:span_end].tolist()
        ):
            if length >= max(min_words, min_repeats * period):
                runs[doc_idx].append(
                    (span_start - offsets[doc_idx] + start, length, period)
                )
                keep_mask[span_start + start + period : span_start + start + length] = (
                    False
                )
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    collapsed = pc.binary_join(retained_words, " ")
    return pa.StructArray.from_arrays(
        [pa.array(runs, _RUNS_TYPE), collapsed], type=_PERIODICITY_TYPE
    )


def _find_candidate_spans(
    word_ids: np.ndarray, doc_indices: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Return spans covering all runs: each bigram in a run of r periods occurs at least r - 1 times."""
    bigram_keys = (doc_indices[1:] * len(word_ids) + word_ids[:-1]) * len(
        word_ids
    ) + word_ids[1:]
    _, bigram_ids, counts = np.unique(
        bigram_keys, return_inverse=True, return_counts=True
    )
    is_candidate = (counts[bigram_ids] >= min_repeats - 1) & (
        doc_indices[:-1] == doc_indices[1:]
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_long_enough = ends - starts + 1 >= min_words
    return zip(starts[is_long_enough].tolist(), (ends[is_long_enough] + 1).tolist())
