"""The output directory where jobs share tables, models and reports."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.sources import files, versioned, versions
from formbook.sources.publishing import publishing
from formbook.sources.scratch import scratch_path
from formbook.sources.versioned import VersionedTable

log = logging.getLogger("formbook")


class Workspace:
    """Named outputs under one root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark, "output")

    def path(self, *parts: str) -> str:
        """Return the path of an output under the workspace root."""
        return files.join(self.root, *parts)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: Mapping | None = None,
    ) -> DataFrame:
        """Save a table for downstream jobs and return the saved rows.

        The previous version is replaced only after the write completes.
        """
        versioned.save_table(df, self.path(name), partition_by, note)
        return self.read(name)

    def export(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage and publish a plain Parquet directory, intended for external consumers only."""
        path = self.path(name)
        with publishing(self.spark, path) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def has(self, name: str) -> bool:
        """Return whether a table has a committed version."""
        return self.revision(name) is not None

    def revision(self, name: str) -> str | None:
        """Return the name of a table's current version, if any."""
        return versions.revision(self.spark, self.path(name))

    def note(self, name: str) -> dict:
        """Return the metadata note saved with the current version of a table or model."""
        return versions.read_current_note(self.spark, self.path(name))

    def read(self, name: str, as_of: str | None = None) -> DataFrame:
        """Read a saved table at its current revision or ``as_of`` an earlier one."""
        return versioned.read_saved(self.spark, self.path(name), as_of)

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
        lookup: Sequence[str] = (),
    ) -> VersionedTable:
        """Open or define an incrementally updated table. An existing keyed table keeps its layout."""
        path = self.path(name)
        if self.has(name) and versioned.supports_merge(self.spark, path):
            return VersionedTable.open(self.spark, path)
        return self.new_table(name, schema, key=key, order=order, lookup=lookup)

    def new_table(
        self, name: str, schema: StructType, **layout: Sequence[str]
    ) -> VersionedTable:
        """Define a table that is about to be overwritten, ignoring any stored schema and layout."""
        buckets = int(
            self.spark.conf.get(
                versioned.BUCKETS_SETTING, str(versioned.DEFAULT_BUCKETS)
            )
        )
        return VersionedTable(
            self.spark, self.path(name), schema, buckets=buckets, **layout
        )

    def updatable(
        self, name: str, key: Sequence[str], lookup: Sequence[str]
    ) -> VersionedTable:
        """Open a table for merges. The first call after a full build rewrites it in a keyed layout."""
        if versioned.supports_merge(self.spark, self.path(name)):
            return VersionedTable.open(self.spark, self.path(name))
        table = self.table(name, self.read(name).schema, key, lookup=lookup)
        table.rewrite()
        return table

    def report(self, job: str, **metrics) -> None:
        """Log a job's metrics and write them to ``reports/JOB.json``."""
        metrics_json = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", job, metrics_json)
        files.write_text(
            self.spark, self.path("reports", f"{job}.json"), metrics_json + "\n"
        )
