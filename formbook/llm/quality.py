"""Quality rules whose thresholds adapt to each language and source.

Text metrics are computed in a single pass. Quantile sketches of the metrics are built per task and
merged per language and source. Each group's thresholds are derived from its quantiles and joined back
to the documents. The thresholds reject only outliers: unlike a percentile cutoff, they drop nothing
from a clean group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import quoted
from formbook.llm.expressions import (
    WORD,
    bind,
    find_matches,
    text_or_empty,
    window_hashes,
)
from formbook.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Relative error of the sketch's quantile estimates.
SKETCH_ERROR = 0.005

_LOG_STEP = 2 * math.log1p(SKETCH_ERROR)


@dataclass(frozen=True)
class Rule:
    """An outlier check on a ratio of two text counts; upper bound only unless ``two_sided``.

    Two minimums handle groups with little spread: ``min_factor`` covers groups of duplicates, and
    ``min_spread`` covers groups where the count is zero for many documents.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    min_factor: float = 1.15
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio from ``counts``, rounded to its sketch bucket; 0 if either count is zero."""
        ratio = F.try_divide(f"counts.{self.part}", f"counts.{self.whole}")
        return F.when(
            ratio > 0, F.exp(F.rint(F.log(ratio) / _LOG_STEP) * _LOG_STEP)
        ).otherwise(0.0)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, min_factor=1.03, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.06),
    Rule("non_letters", "n_non_letters", "word_chars", 0.06),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, computed over the full text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any five-word window that occurs more than once.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind(
                window_hashes(words, REPEAT_WINDOW), _count_repeated_words
            ),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        find_matches(text, WORD),
        lambda words: bind(content_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, i - 1).hash, F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda value, pos: F.struct(value.alias("hash"), pos.alias("start"))
    )
    n_repeat_words = bind(
        bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        n_repeat_words
    )


def sketch_measures(counts_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per rule, ``lang`` and ``source`` from rows with ``counts``.

    A sketch is the document ``count`` in each logarithmic bucket, ``step`` (DDSketch; Masson, Rim and
    Lee, 2019). Sketches merge by addition, so they are independent of row order and of how rows are
    partitioned across tasks or crawls. A group of any size needs only a few hundred buckets.
    """
    buckets = [
        F.struct(F.lit(rule.name).alias("rule"), rule.value().alias("value"))
        for rule in rules
    ]
    bucketed_df = counts_df.select(
        "lang", "source", F.explode(F.array(*buckets)).alias("step")
    )
    return bucketed_df.groupBy(bucketed_df.columns).count()


def compute_adaptive_thresholds(
    sketches: DataFrame, rules: Sequence[Rule], reach: float, min_documents: int
) -> DataFrame:
    """Compute each rule's ``low`` and ``high`` bounds per ``group`` (a struct of language and source).

    A group's spread is the ratio p75 / p10 of its merged ``sketches``, which excludes the upper tail
    where low-quality documents fall. Thresholds lie a factor of ``spread ** reach`` outside the
    quartiles. If p10 is 0 the ratio is undefined, so ``reach`` interquartile ranges are used instead.

    Groups smaller than ``min_documents`` fall back to language-level, then corpus-level, thresholds.
    """

    def compute_quantiles(rule: Rule) -> Column:
        value = F.when(F.col("step.rule") == rule.name, F.col("step.value"))
        return F.percentile(value, [0.1, 0.25, 0.75], F.col("count")).alias(rule.name)

    doc_count = (F.sum("count") / len(rules)).alias("documents")
    rollup_df = materialize(
        sketches.rollup("step", "lang", "source")
        .agg(F.grouping_id().alias("level"), F.sum("count").alias("count"))
        .groupBy("level", "lang", "source")
        .agg(doc_count, F.struct(*map(compute_quantiles, rules)).alias("quantiles")),
        "quantiles",
    )
    reliable_quantiles = F.when(F.col("documents") >= min_documents, F.col("quantiles"))
    # Struct join keys are null-safe, so a null language is treated as a separate language.
    lang_key = F.struct("lang").alias("language")
    group_key = F.struct("lang", "source").alias("group")
    groups_df = rollup_df.filter("level = 0").select(
        group_key, lang_key, reliable_quantiles.alias("own")
    )
    languages_df = rollup_df.filter("level = 1").select(
        lang_key, reliable_quantiles.alias("wider")
    )
    corpus_quantiles = rollup_df.filter("level = 3").select("quantiles").scalar()

    def compute_bounds(rule: Rule) -> Column:
        p10, p25, p75 = (F.col("quantiles")[rule.name][i] for i in range(3))
        factor = F.when(p10 > 0, F.greatest(p75 / p10, F.lit(rule.min_factor)) ** reach)
        margin = reach * F.greatest(p75 - p25, F.lit(rule.min_spread))
        low = F.coalesce(p25 / factor, p25 - margin) if rule.two_sided else F.lit(0.0)
        high = F.coalesce(p75 * factor, p75 + margin)
        return F.struct(low.alias("low"), high.alias("high")).alias(rule.name)

    return (
        groups_df.join(languages_df, "language")
        .select(
            "group", F.coalesce("own", "wider", corpus_quantiles).alias("quantiles")
        )
        .select("group", F.struct(*map(compute_bounds, rules)).alias("fences"))
    )


def assess_quality(
    docs: DataFrame,
    passthrough_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
    reach: float = 4.0,
    min_documents: int = 30,
) -> DataFrame:
    """Evaluate each row's ``text`` against other rows with the same ``lang`` and ``source``.

    Returns ``document`` (a struct of ``passthrough_columns``, to avoid name collisions),
    ``counts``, ``base_failed`` (fewer than ten words, or over 20% of words in repeated windows),
    ``broken_rules`` and ``kept``. Null text is treated as empty and fails. A null language or source
    forms its own group. Duplicate rows are each counted and evaluated. Thresholds are inclusive.
    """
    counts_df = materialize(
        docs.select(
            F.struct(*map(quoted, passthrough_columns)).alias("document"),
            F.struct("lang", "source").alias("group"),
            text_counts(text_or_empty("text")).alias("counts"),
        ),
        "text-counts",
        compression="zstd",
    )
    sketches = sketch_measures(counts_df.select("group.*", "counts"), rules)
    # Materialize so Spark knows the table's size and can broadcast it or split skewed partitions.
    thresholds_df = materialize(
        compute_adaptive_thresholds(sketches, rules, reach, min_documents), "fences"
    )

    def flag_violation(rule: Rule) -> Column:
        bounds = F.col("fences")[rule.name]
        return F.when(~rule.value().between(bounds.low, bounds.high), rule.name)

    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    return (
        counts_df.join(thresholds_df, "group", "left")
        .select(
            "document",
            "counts",
            (
                (n_words < MIN_WORDS)
                | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
            ).alias("base_failed"),
            F.array_compact(F.array(*map(flag_violation, rules))).alias("broken_rules"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns. Empty input gives empty output."""
    return (
        assess_quality(docs, docs.columns, **options)
        .filter("kept")
        .select("document.*")
    )
