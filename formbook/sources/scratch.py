"""Intermediate tables in the cluster's shared checkpoint directory."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.sources import files
from formbook.sources.literal import empty_table

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str]] = ContextVar(
    "scratch paths made in the current scope"
)
_cleanup_scope_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing else uses, in this application's part of ``spark.checkpoint.dir``."""
    app_dir = f"formbook-{spark.sparkContext.applicationId}"
    path = files.join(
        _get_checkpoint_dir(spark), app_dir, f"{label}-{uuid.uuid4().hex}"
    )
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    DataFrames built in the block may read those directories, so save or collect them before it exits.
    """
    created_paths = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        _delete_paths(spark, created_paths)


class RollingScratch:
    """Scratch space for iterative jobs where each step depends only on the previous step's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: list[str] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Delete the previous step's scratch directories once this step succeeds."""
        created_paths = []
        token = _scoped_paths.set(created_paths)
        try:
            yield
        finally:
            _scoped_paths.reset(token)
            _scoped_paths.get([]).extend(created_paths)
        _delete_paths(self._spark, self._previous)
        self._previous = created_paths


def _delete_paths(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query built in the block as soon as it finishes.

    Otherwise they remain until the driver runs garbage collection, so a multi-step job accumulates
    shuffle files from every step. An explicit session setting is left unchanged.
    """
    with _cleanup_lock:
        owns_conf = (
            spark in _cleanup_scope_counts
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _cleanup_scope_counts[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _cleanup_lock:
                _cleanup_scope_counts[spark] -= 1
                if not _cleanup_scope_counts[spark]:
                    del _cleanup_scope_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a cache or an RDD
    checkpoint, the result supports column pruning and gives Spark accurate size statistics.
    """
    path = scratch_path(df.sparkSession, label)
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType, label: str
) -> DataFrame:
    """Materialize the union of any number of DataFrames by appending them one at a time."""
    path = scratch_path(spark, label)
    for df in dfs:
        with releasing_shuffles(spark):
            df.select(schema.names).write.mode("append").parquet(path)
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str | Sequence[str], label: str, num_buckets: int | None = None
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins on that key do not shuffle it.

    The bucket count defaults to the number of shuffle partitions. Each task writes one file per
    bucket for which it has rows.
    """
    spark = df.sparkSession
    name = f"formbook_{uuid.uuid4().hex}"
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, label)
    with releasing_shuffles(spark):
        df.write.bucketBy(num_buckets, key).saveAsTable(
            name, "parquet", path=path, compression="zstd"
        )
    bucketed_df = spark.table(name)
    # The DataFrame already has the bucket spec from the catalog, and dropping the table keeps its files.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so MLlib can truncate lineage between iterations."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formbook-"))
    return sc.getCheckpointDir()
