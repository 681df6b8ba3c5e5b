"""Group documents that are exact or near duplicates of each other.

1. Deduplicate identical texts, so a group of exact duplicates costs the same as a single document.
2. Use Order MinHash to group potentially similar distinct texts into neighbourhoods.
3. Use banded alignment to find similarity edges within each; their connected components are the classes.

Most documents have no duplicates. A Bloom filter lets them bypass the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.bloom import BlockedBloomFilter
from formbook.llm.expressions import text_or_empty, valid_utf8_text
from formbook.llm.neighbourhoods import (
    split_large_groups,
    group_by_buckets,
    find_similarity_edges,
)
from formbook.llm.order_minhash import OrderMinHash
from formbook.operators.clubs import connected_components
from formbook.operators.joins import lookup, salted_join, hint_shuffle_join
from formbook.sources.scratch import materialize, materialize_bucketed

SIMILARITY = 0.8


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    minhash: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its class) and ``class_size``.

    A class is a connected component of similar texts, ignoring case and whitespace. Null, empty and
    blank texts are duplicates of each other, and a text shorter than a shingle matches only equal texts.
    Rows are grouped by text alone, so null or duplicate ids never create a match. Duplicate rows are
    all returned and counted, other columns are ignored, and empty input returns no rows.
    """
    rows, classes = _assign_duplicate_classes(docs, similarity, minhash)
    class_id = F.col("keeper.doc_id").alias("class_id")
    with_class = salted_join(
        rows, classes, "key", spread_by=F.col("row.doc_id"), strategy="merge"
    )
    return with_class.select("row.doc_id", class_id, "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    minhash: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per class found by ``find_near_duplicates``.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties between rows with the same id
    and text are broken by a hash of the other columns.
    """
    _, classes = _assign_duplicate_classes(docs, similarity, minhash)
    duplicate_classes = classes.filter(F.col("class_size") > 1)
    probed = BlockedBloomFilter.of(duplicate_classes).probe(
        _add_dedup_keys(docs, F.struct("*").alias("document"))
    )
    tiebreaker = F.xxhash64(F.to_json(F.col("document").dropFields("text")))
    deduplicated = (
        probed.filter("possible_hit")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("key").orderBy("row", tiebreaker)),
        )
        .filter(F.col("place") == 1)
        .join(hint_shuffle_join(duplicate_classes), "key", "left")
        .filter(F.col("keeper").isNull() | (F.col("keeper") == F.col("row")))
    )
    return (
        probed.filter(~F.col("possible_hit"))
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )


def _add_dedup_keys(docs: DataFrame, payload: Column) -> DataFrame:
    """Select the text hash ``key``, a ``row`` identifier that sorts preferred rows first, and ``payload``."""
    key = F.unhex(F.substring(F.sha2(text_or_empty("text"), 256), 1, 32)).alias("key")
    row_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key).alias(
        "row"
    )
    return docs.select(key, row_id, payload)


def _assign_duplicate_classes(
    docs: DataFrame, similarity: float, minhash: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key`` of each ``row``, and the ``keeper`` and ``class_size`` of each distinct key."""
    rows = materialize(
        _add_dedup_keys(docs, minhash.buckets(valid_utf8_text()).alias("buckets")),
        "sketches",
    )
    exact_groups = rows.groupBy("key").agg(
        F.min("row").alias("row"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    # Materialize to keep the generated ids stable. They are internal and never appear in the output.
    distinct_texts = materialize(
        exact_groups.withColumn("text_no", F.monotonically_increasing_id()), "distinct"
    )

    members = materialize(
        group_by_buckets(distinct_texts, minhash.agreements), "neighbourhoods"
    )
    texts = _load_candidate_shingles(
        docs,
        distinct_texts.join(hint_shuffle_join(members), "text_no", "left_semi"),
        minhash,
    )
    edges = find_similarity_edges(
        split_large_groups(members, texts, similarity), texts, similarity
    )
    with_root = distinct_texts.join(
        connected_components(edges).toDF("text_no", "root"), "text_no", "left"
    )
    with_class = with_root.withColumn("class", F.coalesce("root", "text_no"))
    class_stats = with_class.groupBy("class").agg(
        F.min("row").alias("keeper"), F.sum("copies").alias("class_size")
    )
    classes = lookup(with_class, class_stats, ["class"]).select(
        "key", "keeper", "class_size"
    )
    return rows, materialize(classes, "classes")


def _load_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Rescan the documents to compute ``shingles`` for each candidate ``text_no``."""
    candidate_keys = materialize(candidates.select("key", "text_no"), "candidates")
    probed = BlockedBloomFilter.of(candidate_keys).probe(
        _add_dedup_keys(docs, F.col("text"))
    )
    matched = (
        probed.filter("possible_hit")
        .dropDuplicates(["key"])
        .join(hint_shuffle_join(candidate_keys), "key")
    )
    shingles = minhash.shingles(valid_utf8_text()).alias("shingles")
    texts = matched.repartition("text_no").select("text_no", shingles)
    return materialize_bucketed(texts, "text_no", "shingles")
