"""Keep-last deduplication, unions and upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_NO = "batch_no"


def get_last_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "_place",
) -> DataFrame:
    """Return the last ``n`` rows per key, with ``rank_col`` 1 for the latest. Nulls sort as oldest.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per
    input task.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(c) for c in order_by]
    )
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row that sorts last by ``order_by``.

    Key columns missing from ``df`` are ignored. If none are present, ``df`` is returned unchanged.
    """
    existing_keys = [key for key in keys if key in df.columns]
    return (
        get_last_n_rows(df, existing_keys, order_by, 1).drop("_place")
        if existing_keys
        else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches, recording their arrival order in a zero-based ``batch_no`` column."""
    return union_by_name(
        batch.withColumn(BATCH_NO, F.lit(i)) for i, batch in enumerate(batches)
    )


def upsert_games(
    master: DataFrame, updates: DataFrame, order_by: Sequence[str], key: str = "game_id"
) -> DataFrame:
    """Upsert ``updates`` into ``master``, keeping the entire latest row per key in the master's columns.

    ``order_by`` defines the arrival order. A master row with no ordering values is replaced by any
    matching update.
    """
    merged = dedup_keep_last(
        union_batches([master, updates]), [key], [*order_by, BATCH_NO]
    )
    return merged.select(master.columns)


def merge_with_actions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``target`` by key, setting ``action`` to kept, replaced or inserted.

    Keys must be unique on each side. Unchanged rows are not shuffled as long as the batch is small.
    """
    keys = list(keys)
    unchanged = target.join(batch, keys, "left_anti").withColumn(
        "action", F.lit("kept")
    )
    matched = target.join(batch, keys, "left_semi").select(
        *keys, F.lit("replaced").alias("action")
    )
    upserted = batch.join(matched, keys, "left").na.fill({"action": "inserted"})
    return unchanged.unionByName(upserted).select(*target.columns, "action")
