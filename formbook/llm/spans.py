"""Helpers for arrays of text spans: ``kind``, ``start`` and ``end`` (in code points, end exclusive)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.expressions import bind, text_or_empty, index_range, prefix_scan


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span with ``mask``. Spans may be unsorted; overlapping spans share one mask."""

    def replace_spans(
        sorted_spans: Column, running_max_ends: Column, chars: Column
    ) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return F.array_join(
                F.transform(index_range(start, stop), lambda pos: chars[pos]), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(mask)),
            )

        suffix = slice_text(F.element_at(running_max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_mask(sorted_spans: Column) -> Column:
        masked_text = bind(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda ends: bind(
                F.split(text, ""),
                lambda chars: replace_spans(sorted_spans, ends, chars),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    bounds = F.transform(
        spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))
    )
    return bind(F.sort_array(bounds), apply_mask)


def mask_documents(docs: DataFrame, spans: Column, mask: str) -> DataFrame:
    """Mask the spans in ``text`` and recompute ``n_chars`` where it is present and non-null."""
    masked_df = docs.withColumn("text", mask_spans(F.col("text"), spans, mask))
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.length(text_or_empty("text")).cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))
