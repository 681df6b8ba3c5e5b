"""Readers for landed feeds. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook import defaults, schemas
from formbook.functions.dates import parse_utc_date
from formbook.functions.values import evaluate_once
from formbook.operators.columns import (
    lowercase_columns,
    require_columns,
    statistic_columns,
)
from formbook.sources import files
from formbook.sources.csv_tables import scan_csv
from formbook.sources.literal import empty_table

RESPONSE_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}
_RESPONSE_PATH_PATTERN = (
    r"/league_id=(-?\d+)/(\d+)_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\.json$"
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a landed table in the data directory."""
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(schemas.LANDED_TABLES[table]).parquet(
        table_path(data_dir, table)
    )


def list_landed_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the path, size and modification time of a landed table's files without opening them."""
    files_df = spark.read.load(
        table_path(data_dir, table), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        [f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")]
    )


def read_team_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed team logs with their declared schema.

    Column names are case-insensitive. Undeclared numeric columns are included as extra statistics.
    A missing required column raises an error instead of being filled with nulls.
    """
    path = table_path(data_dir, "team_logs")
    raw_df = lowercase_columns(spark.read.parquet(path))
    declared = schemas.TEAM_LOGS.names
    require_columns(
        raw_df, [c for c in declared if c not in schemas.OPTIONAL_LOG_COLUMNS]
    )
    extra_schema = StructType(
        [raw_df.schema[c] for c in statistic_columns(raw_df) if c not in declared]
    )
    return spark.read.schema(
        schemas.build_schema(schemas.TEAM_LOGS, extra_schema)
    ).parquet(path)


def scan_game_logs(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[str],
    date_from: date,
    date_to: date,
    season_type: str = defaults.REGULAR_SEASON,
) -> DataFrame:
    """Read team logs for the given seasons and inclusive date range, parsing ``game_date``.

    The season filters are pushed down to the scan, so logs partitioned by season are pruned.
    """
    return (
        read_team_logs(spark, data_dir)
        .filter(
            F.col("season").isin(list(seasons)) & (F.col("season_type") == season_type)
        )
        .withColumn("game_date", evaluate_once(parse_utc_date(F.col("game_date"))))
        .filter(F.col("game_date").between(date_from, date_to))
    )


def scan_schedule_json(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of saved responses as schedule snapshots."""
    return responses_to_snapshots(scan_response_files(spark, directory))


def scan_response_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per response file. A file is opened only if its ``content`` is used."""
    return spark.read.load(str(directory), "binaryFile", **RESPONSE_READ_OPTIONS)


def responses_to_snapshots(responses: DataFrame) -> DataFrame:
    """Convert files named ``league_id=LEAGUE/SNAPSHOT_ID_yyyyMMddTHHmmssZ.json`` to schedule snapshots.

    The fetch time determines which games count as played, so it is parsed from the file name, which
    survives copying. A name that does not match raises an error. Spark applies filters on any column
    except ``body`` during file listing, so excluded files are never opened.
    """
    path = F.col("_metadata.file_path")
    error_msg = F.concat(
        F.lit("Expected league_id=LEAGUE/SNAPSHOT_ID_yyyyMMddTHHmmssZ.json: "), path
    )
    valid_path = F.when(path.rlike(_RESPONSE_PATH_PATTERN), path).otherwise(
        F.raise_error(error_msg)
    )
    league, snapshot, *time = [
        F.regexp_extract(valid_path, _RESPONSE_PATH_PATTERN, i) for i in range(1, 9)
    ]
    return responses.select(
        snapshot.cast("bigint").alias("snapshot_id"),
        league.cast("bigint").alias("league_id"),
        F.make_timestamp_ntz(*[part.cast("int") for part in time]).alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def find_responses_folder(spark: SparkSession, data_dir: str) -> str | None:
    """Return the responses directory if snapshots landed as raw response files, otherwise None."""
    directory = files.join(data_dir, "schedule_snapshots")
    if not files.exists(spark, directory):
        return None
    if files.exists(spark, table := table_path(data_dir, "schedule_snapshots")):
        raise ValueError(
            f"Snapshots have landed both in {directory} and in {table}; keep one of them."
        )
    return directory


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed schedule snapshots from their table or from a directory of saved responses."""
    if responses_dir := find_responses_folder(spark, data_dir):
        return scan_schedule_json(spark, responses_dir)
    return repartition_documents(read_table(spark, data_dir, "schedule_snapshots"))


def repartition_documents(df: DataFrame) -> DataFrame:
    """Repartition documents so parsing uses all cores. Skip the shuffle if there are enough splits.

    Documents compress so well that a single input split can hold a large amount of parsing work.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def scan_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``PATH.parquet``, falling back to ``PATH.csv`` and then to an empty DataFrame."""
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    if files.exists(spark, f"{path}.csv"):
        return scan_csv(spark, f"{path}.csv", schema, line_end=None)
    return empty_table(spark, schema)


def read_games_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the games master, dropping null game IDs and parsing dates. Empty if the table is missing."""
    return (
        _optional_table(spark, data_dir, "games_master")
        .filter(F.col("game_id").isNotNull())
        .withColumn("game_date", parse_utc_date(F.col("game_date")))
    )


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained team aliases. Empty if the table is missing."""
    return _optional_table(spark, data_dir, "team_aliases")


def _optional_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # Don't treat a mistyped directory as a first run: the empty result would overwrite valid output.
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(f"No data folder at {data_dir}")
    return scan_or_empty(
        spark, files.join(data_dir, table), schemas.LANDED_TABLES[table]
    )
