"""Join helpers for skewed keys.

Neither side is forced into a broadcast. Spark broadcasts a side if its measured size is small enough
and shuffles otherwise. ``lookup`` relies on adaptive query execution (AQE) to split hot keys, while
``salted_join`` salts them explicitly, regardless of the session configuration.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.dedup import union_by_name
from formbook.sources.scratch import materialize, materialize_bucketed

ROWS_PER_SALT = 250_000
# Maximum number of keys to salt and broadcast. Any key beyond it holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# A task can sort this many rows of about 50 columns in roughly 250 MB of memory.
WIDE_ROWS_PER_TASK = 500_000
MIN_BUCKET_ROWS = 25_000
# Each task writes one file per bucket, so cap the buckets unless the session has more shuffle partitions.
MAX_BUCKETS = 1_000
# Maximum size of a key bitmap, in 64-bit words. A million keys set 6% of the bits.
BITMAP_WORDS = 1 << 18

_HOT_KEY = "_hot_key"
_WAYS = "_ways"
_SALT = "_salt"


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that was just aggregated by the join keys.

    AQE splits a hot key only if both sides come directly from a shuffle, which is not the case when
    one side reuses the partitioning of its aggregation. The rebalance hint restores that shuffle.
    """
    return rows.join(lookup_df.hint("rebalance"), list(on), how)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast, regardless of its estimated size.

    Spark estimates size from the compressed files and counts an array as one element even after it is
    exploded. A table that it would broadcast through the driver can be 100 times the estimate.
    """
    return df.hint("merge")


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the session's shuffle partition count, raised if needed so each task can sort in memory."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / WIDE_ROWS_PER_TASK),
    )


def repartition_if_needed(df: DataFrame, on: Sequence[str], rows: int) -> DataFrame:
    """Repartition ``df`` if the session has too few partitions for a join or window of about ``rows`` rows.

    Otherwise the shuffle is left to Spark, so AQE can still split hot join keys.
    """
    tasks = estimate_partition_count(df.sparkSession, rows)
    return (
        df.repartition(tasks, *on)
        if on and tasks > estimate_partition_count(df.sparkSession, 0)
        else df
    )


def bucket_by_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Materialize a bucketed scratch copy of a wide stored table so joins on ``on`` do not shuffle it.

    A shuffle writes eight bytes per value, about four times the size of the Parquet columns.
    Tables with the same row count get the same bucket count. A hot key stays in a single bucket.
    """
    row_count = max(df.count(), 1)
    buckets = estimate_bucket_count(df.sparkSession, row_count)
    # The writer sorts by bucket, so spread an input split across tasks if it is too large once decompressed.
    num_shards = min(
        buckets,
        math.ceil(row_count / max(df.rdd.getNumPartitions(), 1) / WIDE_ROWS_PER_TASK),
    )
    shard_id = F.pmod(F.hash(*on), F.lit(buckets)) % num_shards
    sharded = union_by_name(df.filter(shard_id == i) for i in range(num_shards))
    return materialize_bucketed(sharded, list(on), "buckets", buckets)


def estimate_bucket_count(spark: SparkSession, rows: int) -> int:
    """Estimate the bucket count for a wide table of about ``rows`` rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_BUCKET_ROWS)
    )
    buckets_for_sort = min(
        math.ceil(rows / WIDE_ROWS_PER_TASK), max(shuffle_partitions, MAX_BUCKETS)
    )
    return max(min(max(2, parallelism), shuffle_partitions), buckets_for_sort)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread_by: Column,
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting hot keys into groups of about ``ROWS_PER_SALT`` rows.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. ``spread_by`` should
    distinguish rows that share a key. Matching ``lookup_df`` rows are replicated for each salt value.
    ``rows`` is scanned one extra time to count its keys, including null. ``strategy`` is a join hint
    for ``lookup_df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied rows of the table.")
    num_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias(_WAYS)
    salt_counts = (
        rows.groupBy(F.col(on).alias(_HOT_KEY)).agg(num_salts).filter(F.col(_WAYS) > 1)
    )
    hot_keys = materialize(
        salt_counts.orderBy(F.desc(_WAYS)).limit(MAX_HOT_KEYS), "hot-keys"
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.col(on).eqNullSafe(F.col(_HOT_KEY)), "left"
        )
        return joined.withColumn(_SALT, salt).drop(_HOT_KEY, _WAYS)

    join_keys = [on]
    if not hot_keys.isEmpty():
        row_salt = F.when(
            F.col(_WAYS).isNotNull(), F.pmod(F.xxhash64(spread_by), _WAYS)
        ).otherwise(0)
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(_WAYS, F.lit(1)) - 1))
        rows = add_salt(rows, row_salt)
        lookup_df = add_salt(lookup_df, all_salts)
        join_keys = [on, _SALT]
    return rows.join(
        lookup_df.hint(strategy) if strategy else lookup_df, join_keys, how
    ).drop(_SALT)


def materialize_distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Materialize the distinct values of ``columns`` so that the query planner knows their size.

    Without size statistics, Spark shuffles the large side of a join before finding that the key set
    is small.
    """
    return materialize(df.select(*columns).distinct(), "keys")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a semi join on all columns of ``keys``."""
    return rows.join(keys, keys.columns, "left_semi").select(rows.columns)


def prefilter_by_key_bitmap(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a single-hash Bloom filter of ``keys``.

    Matching is null-safe and may return false positives. ``rows`` is not shuffled: only a bitmap of
    key hashes is broadcast, regardless of the number of keys.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")
