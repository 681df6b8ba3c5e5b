"""Group potentially similar texts into neighbourhoods, and find the similarity edges within each.

Member tables have ``hub`` (the neighbourhood id), ``text_no`` and the text's ``typicality``. Text tables
have ``text_no`` and ``shingles``. Most neighbourhoods fit in one block and are clustered by one task.
Large groups span multiple blocks; they are never truncated or collected into a single task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.alignment import TOLERANCE, merge_similar_classes
from formbook.llm.expressions import index_range
from formbook.llm.stray_groups import block_counts, split_skewed_groups
from formbook.operators.clubs import connected_components
from formbook.operators.joins import lookup, hint_shuffle_join
from formbook.sources.scratch import materialize

# Target block weights for the first and second pass. Long texts have a weight greater than 1.
BLOCK_WEIGHT = 64
STRAY_BLOCK_WEIGHT = 1024
_SHINGLES_PER_WEIGHT = 1024
# Label of the pivot's class. It is lower than every text id, so it is preserved when classes merge.
_MAIN = -1


def group_by_buckets(sketches: DataFrame, agreements: int) -> DataFrame:
    """Group texts so that any two with ``agreements`` ``buckets`` in common share a neighbourhood.

    Each bucket is assigned as a whole to the largest bucket of any of its members. A set of duplicates
    thus forms one neighbourhood instead of one per bucket, and chains of overlapping buckets stay short.
    """
    prefix_keys = _prefix_filter_keys(sketches, F.col("buckets"), F.lit(agreements))
    hubs = prefix_keys.groupBy("key").agg(F.max("commonest").key.alias("hub"))
    return (
        lookup(hint_shuffle_join(prefix_keys), hubs, ["key"])
        .select("hub", "text_no", "typicality")
        .distinct()
    )


def split_large_groups(
    members: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Regroup members of large groups by their rarest shingles, without separating any similar pair.

    Documents that only share a quoted passage are filtered out or grouped with just their own duplicates.
    """
    sized_members = materialize(_add_block_metadata(members, texts), "sized-members")
    large_group_texts = hint_shuffle_join(texts).join(
        sized_members.filter(F.col("blocks") > 1), "text_no", "left_semi"
    )
    prefix_keys = _prefix_filter_keys(
        large_group_texts,
        F.col("shingles"),
        F.ceil(similarity * F.size("shingles") - TOLERANCE),
    )
    min_text_ids = prefix_keys.groupBy("key").agg(F.min("text_no").alias("first"))
    roots = connected_components(
        lookup(hint_shuffle_join(prefix_keys), min_text_ids, ["key"]).select(
            "text_no", "first"
        )
    )
    regrouped = (
        prefix_keys.select("text_no", "typicality")
        .distinct()
        .join(roots.toDF("text_no", "root"), "text_no", "left")
        .select(F.coalesce("root", "text_no").alias("hub"), "text_no", "typicality")
    )
    return (
        sized_members.filter(F.col("blocks") == 1)
        .select(regrouped.columns)
        .union(regrouped)
    )


def _prefix_filter_keys(
    texts: DataFrame, keys: Column, agreements: Column
) -> DataFrame:
    """Return each text's shared keys, excluding the ``agreements - 1`` most frequent.

    Two texts that share ``agreements`` keys both retain the rarest of them (prefix filtering).
    """
    entries = texts.select(
        "text_no", agreements.alias("agreements"), F.explode(keys).alias("key")
    )
    shared_keys = entries.groupBy("key").count().filter(F.col("count") > 1)
    text_window = Window.partitionBy("text_no")
    key_frequency = F.struct("count", "key")
    prefix_keys = (
        lookup(hint_shuffle_join(entries), shared_keys, ["key"])
        .withColumn(
            "place",
            F.row_number().over(text_window.orderBy(F.desc("count"), F.desc("key"))),
        )
        .withColumn(
            "typicality", F.sum("count").over(text_window) / F.sqrt("agreements")
        )
        .filter(F.col("place") >= F.col("agreements"))
        .select(
            "key",
            "text_no",
            "typicality",
            F.max(key_frequency).over(text_window).alias("commonest"),
        )
    )
    return materialize(prefix_keys, "telling-keys")


def find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return a sparse edge list of text ids that connects all transitively similar members.

    The first pass clusters each block with the pivot, the most typical member, which connects a large
    group of near duplicates in linear time. The second pass compares only the members outside the
    pivot's class against the rest of their group or subgroup, block by block.
    """
    first_pass = materialize(
        _cluster_within_tiles(_assign_tiles(members, texts), similarity),
        "settled-blocks",
    )
    second_pass = _cluster_within_tiles(
        _in_stray_tiles(first_pass, texts, similarity), similarity
    )
    label = (
        F.when(F.col("class") == _MAIN, F.col("pivot"))
        .otherwise(F.col("class"))
        .alias("label")
    )
    return first_pass.select("text_no", label).union(
        second_pass.select("text_no", label)
    )


def _add_block_metadata(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member's ``weight`` and its group's ``blocks`` and ``pivot``, dropping singleton groups."""
    weight = F.greatest(F.size("shingles") / _SHINGLES_PER_WEIGHT, F.lit(1)).alias(
        "weight"
    )
    weights = hint_shuffle_join(texts.select("text_no", weight))
    weighted_members = materialize(members.join(weights, "text_no"), "weighed-members")
    hubs = weighted_members.groupBy("hub").agg(
        F.when(F.count("*") > 1, F.ceil(F.sum("weight") / BLOCK_WEIGHT)).alias(
            "blocks"
        ),
        F.max(F.struct("typicality", "text_no")).text_no.alias("pivot"),
    )
    return lookup(weighted_members, hubs.dropna(), ["hub"])


def _assign_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Hash each member to one ``tile`` of its neighbourhood, and replicate the pivot to every tile."""
    tile = F.pmod(F.xxhash64("text_no"), "blocks")
    tiled_members = materialize(
        _add_block_metadata(members, texts).withColumn("tile", tile), "placed-members"
    )
    is_pivot = F.col("text_no") == F.col("pivot")
    in_large_group = F.col("blocks") > 1
    with_shingles = tiled_members.join(hint_shuffle_join(texts), "text_no")
    tiles = tiled_members.filter(in_large_group).select("hub", "tile").distinct()
    replicated_pivots = (
        with_shingles.filter(is_pivot & in_large_group).drop("tile").join(tiles, "hub")
    )
    rows = with_shingles.filter(~(is_pivot & in_large_group)).unionByName(
        replicated_pivots
    )
    return rows.withColumn("class", F.when(is_pivot, _MAIN).otherwise(F.col("text_no")))


def _in_stray_tiles(
    settled: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Assign members of large groups to one ``tile`` per block pair that includes unmatched members."""
    large_groups = settled.filter(F.col("blocks") > 1).dropDuplicates(
        ["hub", "text_no"]
    )
    large_groups = large_groups.withColumn("is_stray", F.col("class") != _MAIN)
    groups = split_skewed_groups(large_groups, texts, similarity, STRAY_BLOCK_WEIGHT)
    is_unmatched = F.col("is_stray")
    id_hash = F.xxhash64("text_no")
    # Blocks of unmatched members are numbered from 0 up, and blocks of the pivot's class from -1 down.
    block_id = F.when(is_unmatched, F.pmod(id_hash, "stray_blocks")).otherwise(
        -1 - F.pmod(id_hash, "main_blocks")
    )
    other_blocks = index_range(
        F.when(is_unmatched, -F.col("main_blocks")).otherwise(0), F.col("stray_blocks")
    )
    other_blocks = F.when(
        F.size(other_blocks) > 1, F.array_remove(other_blocks, block_id)
    ).otherwise(other_blocks)
    return (
        lookup(groups, block_counts(groups, STRAY_BLOCK_WEIGHT), ["hub"])
        .join(hint_shuffle_join(texts), "text_no")
        .withColumn("other", F.explode(other_blocks))
        .withColumn(
            "tile",
            F.xxhash64(F.least(block_id, "other"), F.greatest(block_id, "other")),
        )
        .select("hub", "tile", "text_no", "pivot", "shingles", "class")
    )


def _cluster_within_tiles(tiled_members: DataFrame, similarity: float) -> DataFrame:
    """Cluster the similar texts in each tile, updating ``class`` and dropping ``shingles``."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        classes = merge_similar_classes(
            tile["shingles"].combine_chunks(), tile["class"].to_numpy(), similarity
        )
        return tile.drop_columns(["shingles", "class"]).append_column(
            "class", pa.array(classes)
        )

    return tiled_members.groupBy("hub", "tile").applyInArrow(
        cluster_tile, tiled_members.drop("shingles").schema
    )
