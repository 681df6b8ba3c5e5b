"""Split candidate groups with many outliers, such as templated pages, without losing similar pairs.

Comparing every outlier block with every other block in its group is quadratic. But if a group's shingles
are in a fixed order, rarest first, a text can skip only a bounded number before the first it shares with
a similar text. So a group is split by the first shared shingle, each subgroup by the second, and so on
(prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). A text is replicated to several subgroups, so a
group is split only if that reduces the number of texts sent for comparison.

Member tables have the group key ``hub``, a ``text_no``, its ``weight`` and the outlier flag ``is_stray``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.alignment import TOLERANCE
from formbook.operators.joins import lookup, hint_shuffle_join
from formbook.sources.scratch import materialize

# A split replicates each text to about this many subgroups, so it cannot help with fewer outlier blocks.
_SMALL_GROUP_BLOCKS = 4


def block_counts(
    members: DataFrame, block_weight: int, *group_columns: str
) -> DataFrame:
    """Count outlier blocks, main blocks and rows ``sent`` per group with an outlier and another member."""
    is_outlier = F.col("is_stray")
    weight = F.col("weight")
    outlier_blocks, main_blocks = (
        F.ceil(F.sum(F.when(is_outlier == flag, weight).otherwise(0)) / block_weight)
        for flag in (True, False)
    )
    outlier_fanout = F.greatest(outlier_blocks + main_blocks - 1, F.lit(1))
    rows_sent = (
        F.count_if(is_outlier) * outlier_fanout
        + F.count_if(~is_outlier) * outlier_blocks
    )
    counts = [
        outlier_blocks.alias("stray_blocks"),
        main_blocks.alias("main_blocks"),
        rows_sent.alias("sent"),
    ]
    return members.groupBy(*group_columns, "hub").agg(*counts).filter(F.col("sent") > 1)


def split_skewed_groups(
    members: DataFrame, texts: DataFrame, similarity: float, block_weight: int
) -> DataFrame:
    """Split large groups so that each outlier still shares a subgroup with every similar member."""
    columns = members.columns
    result_df = members.limit(0)
    marks_df = None
    members = members.withColumns({"passed": F.lit(0), "common": F.lit(0)})
    while True:
        skewed_df = block_counts(members, block_weight).filter(
            F.col("stray_blocks") > _SMALL_GROUP_BLOCKS
        )
        if skewed_df.isEmpty():
            return result_df.union(members.select(columns))
        skewed_df = materialize(skewed_df.select("hub", "sent"), "large-groups")
        skewed_members = members.join(skewed_df, "hub", "left_semi")
        if marks_df is None:
            marks_df = materialize(
                _build_shingle_marks(skewed_members, texts, similarity), "shingle-marks"
            )
        subgroups_df = materialize(
            _explode_by_next_common_mark(skewed_members, marks_df), "group-parts"
        )
        costs_df = materialize(
            block_counts(subgroups_df, block_weight, "parent"), "part-costs"
        )
        split_costs_df = costs_df.groupBy(F.col("parent").alias("hub")).agg(
            F.sum("sent").alias("if_split")
        )
        to_split_df = skewed_df.join(split_costs_df, "hub", "left").filter(
            F.zeroifnull("if_split") < F.col("sent")
        )
        to_split_df = materialize(to_split_df.select("hub"), "split-groups")
        result_df = result_df.union(
            members.join(to_split_df, "hub", "left_anti").select(columns)
        )
        next_groups_df = costs_df.join(
            to_split_df.toDF("parent"), "parent", "left_semi"
        )
        members = materialize(
            subgroups_df.join(next_groups_df, "hub", "left_semi").drop("parent"),
            "group-members",
        )


def _build_shingle_marks(
    members: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return each text's ordered shingles as ``marks``, and how many may go unmatched as ``spare``.

    Shingles that occur in the same set of texts form one mark, covering positions ``start`` to ``stop``.
    """
    shingles_df = (
        members.select("hub", "text_no")
        .join(hint_shuffle_join(texts), "text_no")
        .withColumn("size", F.size("shingles"))
    )
    min_sizes_df = shingles_df.groupBy("hub").agg(F.min("size").alias("shortest"))
    size = F.col("size")
    min_overlap = similarity * F.greatest(
        size, (size + F.col("shortest")) / (1 + similarity)
    )
    max_unmatched = (size - F.ceil(min_overlap - TOLERANCE)).alias("spare")
    shingle = F.explode(F.array_distinct("shingles")).alias("shingle")
    postings_df = lookup(shingles_df, min_sizes_df, ["hub"]).select(
        "text_no", max_unmatched, shingle
    )
    postings_df = postings_df.groupBy("text_no", "shingle").agg(
        F.max("spare").alias("spare")
    )
    doc_freq_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("text_no")).alias("name")
    )
    stop = F.sum("width").over(Window.partitionBy("text_no").orderBy("holders", "name"))
    mark = F.struct("name", (stop - F.col("width")).alias("start"), stop.alias("stop"))
    return (
        lookup(hint_shuffle_join(postings_df), doc_freq_df, ["shingle"])
        .groupBy("text_no", "spare", "holders", "name")
        .agg(F.count("*").alias("width"))
        .withColumn("mark", mark)
        .groupBy("text_no", "spare")
        .agg(F.collect_list("mark").alias("marks"), F.max("mark.stop").alias("end"))
    )


def _explode_by_next_common_mark(members: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Explode each member into one row per mark that could be the next it shares with a similar text.

    ``passed`` counts the shingles consumed so far, and ``common`` those shared with the whole group. The
    end of a text acts as a sentinel mark, for similar texts that have no further mark in common.
    """

    def is_in_prefix(mark: Column) -> Column:
        return (mark.start >= F.col("passed")) & (
            mark.start - F.col("common") <= F.col("spare")
        )

    sentinel = F.struct(
        F.lit(0).cast("long").alias("name"),
        F.col("end").alias("start"),
        F.col("end").alias("stop"),
    )
    mark = F.col("mark")
    updated_counts = {
        "passed": mark.stop,
        "common": F.col("common") + mark.stop - mark.start,
    }
    return (
        members.join(hint_shuffle_join(marks_df), "text_no")
        .withColumn(
            "mark", F.explode(F.filter(F.array_append("marks", sentinel), is_in_prefix))
        )
        .withColumns(
            {
                "parent": F.col("hub"),
                "hub": F.xxhash64("hub", mark["name"]),
                **updated_counts,
            }
        )
        .select(*members.columns, "parent")
    )
