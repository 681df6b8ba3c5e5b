"""SparkSession setup and configuration tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from formbook.sources.skipping import IN_FILTER_THRESHOLD, IN_FILTER_THRESHOLD_SETTING

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Push down every lookup key for Parquet page skipping, not just the min/max range.
    IN_FILTER_THRESHOLD_SETTING: str(IN_FILTER_THRESHOLD),
    # The JVM does not JIT-compile larger methods, which codegen can produce for wide feature rows.
    METHOD_LIMIT_SETTING: "8000",
    # A row can hold a whole document, so the default of 4,096 rows can take a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Iterative and streaming jobs reuse more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no session-scoped JARs, and looking them up slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the explain output after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, never results."""
    builder = SparkSession.builder.appName("formbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_codegen_method_limit(spark: SparkSession) -> None:
    """Set the codegen method size limit on an externally created session, unless already configured.

    Whole-stage codegen processes a wide feature row in one method that is too large to JIT-compile.
    The limit stays set because plans are evaluated lazily, when the caller triggers an action.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, SETTINGS[METHOD_LIMIT_SETTING])
