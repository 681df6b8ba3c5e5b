"""Bin-pack the token pieces of a corpus into as few training sequences as possible.

Spark counts the pieces of each length. A packing plan built from those counts maps each length and
rank to a position in a sequence. Spark then ranks the pieces within each length and joins the plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from formbook.llm.packing_plan import SCHEMES, Placement, select_best_plan
from formbook.llm.tokens import SEQUENCE_TOKENS, Vocabulary, token_pieces
from formbook.operators.slices import sliced_window
from formbook.sources.literal import literal_table
from formbook.sources.scratch import materialize

_PLACEMENTS_SCHEMA = StructType(
    [StructField(name, LongType()) for name in Placement._fields]
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    schemes: Sequence[tuple[int, float]] = SCHEMES,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each row of ``token_pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled without gaps. ``schemes`` are the grouping schemes that
    ``select_best_plan`` tries. Equal-length pieces are placed in ``doc_id`` order, nulls first, so the
    result is independent of input order and partitioning. Null or empty text takes one token,
    duplicate rows are packed separately, and empty input returns no rows.
    """
    pieces_df = materialize(
        token_pieces(docs, vocabulary, capacity, with_ids), "token-pieces", "zstd"
    )
    # Safe to collect: one row per length, so at most ``capacity`` rows.
    counts = dict(pieces_df.groupBy("length").count().collect())
    placements = select_best_plan(counts, capacity, schemes)
    plan_df = literal_table(docs.sparkSession, placements, _PLACEMENTS_SCHEMA).select(
        F.struct("*").alias("plan")
    )

    order_cols = [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")]
    length_window = sliced_window(
        pieces_df, ["length"], order_cols, rows=sum(counts.values()), min_rows=200
    )
    relative_rank = F.col("rank") - 1 - F.col("plan.first_rank")
    join_condition = (F.col("length") == F.col("plan.length")) & relative_rank.between(
        0, F.col("plan.pieces") - 1
    )
    per_sequence = F.col("plan.per_sequence")
    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of the piece count.
    return (
        length_window.row_number(pieces_df, "rank")
        .join(F.broadcast(plan_df), join_condition)
        .select(
            *pieces_df.columns,
            (
                F.col("plan.first_sequence")
                + F.call_function("div", relative_rank, per_sequence)
            ).alias("sequence_id"),
            (
                F.col("plan.offset") + relative_rank % per_sequence * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces packed ``with_ids`` into ``doc_ids``, ``lengths`` and ``ids`` per sequence."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
