"""Helpers for reading a landed table as a stream and processing the available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formbook.schemas import LANDED_TABLES
from formbook.sources import files
from formbook.sources.landed import (
    RESPONSE_READ_OPTIONS,
    responses_to_snapshots,
    find_responses_folder,
    table_path,
)
from formbook.sources.scratch import scratch_scope
from formbook.sources.workspace import Workspace

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landed table as a stream with its declared schema, in any layout that batch jobs support."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table_name == "schedule_snapshots" and (
        responses_dir := find_responses_folder(spark, data_dir)
    ):
        return responses_to_snapshots(
            reader.load(
                responses_dir,
                "binaryFile",
                _BINARY_FILE_SCHEMA,
                **RESPONSE_READ_OPTIONS,
            )
        )

    path = table_path(data_dir, table_name)
    schema = LANDED_TABLES[table_name]
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No landed table at {path}")
    # The streaming file source only accepts a single file if its path is a glob pattern.
    source_path = (
        path
        if files.is_folder(spark, path)
        else table_path(data_dir, f"{{{table_name}}}")
    )
    return reader.schema(schema).parquet(source_path).select(schema.names)


def process_available_batches(
    stream: DataFrame,
    workspace: Workspace,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID since the job's checkpoint, then stop.

    The last batch can be replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            process_batch(batch_df, batch_id)

    query = (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", workspace.path(job_name, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
