"""Jobs that profile and validate the raw team logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults
from formbook.operators import summaries
from formbook.operators.audits import find_pairing_problems
from formbook.operators.joins import filter_by_keys
from formbook.operators.logs import (
    clean_logs,
    describe_dates,
    validate_logs,
    add_side_and_win_flags,
    get_latest_lines,
)
from formbook.operators.ordering import first_n
from formbook.schemas import LOG_KEY
from formbook.sources.landed import read_team_logs
from formbook.sources.workspace import Workspace


def normalize_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date string into a UTC timestamp, date, request-format date and season."""
    return describe_dates(read_team_logs(spark, data_dir))


def validate_team_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every data quality issue that would break feature building or corrupt its output.

    A single pass writes invalid rows and their issues to ``checked_logs/verdict=quarantine`` and
    valid rows to ``checked_logs/verdict=sound``.
    """
    verdict = F.when(F.size("problems") > 0, "quarantine").otherwise("sound")
    validated = validate_logs(read_team_logs(spark, data_dir)).withColumn(
        "verdict", verdict
    )
    saved = Workspace(spark, output_dir).export("checked_logs", validated, ["verdict"])
    return saved.filter(F.col("verdict") == "quarantine").select(
        "log_id", F.explode("problems").alias("problem"), *LOG_KEY
    )


def log_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the logs in one row: counts before and after deduplication, dates and team names."""
    return summaries.dataset_summary(read_team_logs(spark, data_dir))


def rows_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows delivered for each requested season and season type."""
    return summaries.rows_per_season(read_team_logs(spark, data_dir))


def team_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all known team names alphabetically and report when and how often each was used."""
    return summaries.name_directory(clean_logs(read_team_logs(spark, data_dir)))


def first_logs_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the earliest team games.

    Rows are selected using only keys and dates, so only the selected rows are shuffled in full.
    """
    logs = read_team_logs(spark, data_dir)
    order_by = ["game_date", *LOG_KEY]
    earliest_ids = first_n(get_latest_lines(logs), order_by, rows).select("log_id")
    return first_n(clean_logs(filter_by_keys(logs, earliest_ids)), order_by, rows)


def replay_ingest_windows(
    spark: SparkSession, data_dir: str, days: int = defaults.HISTORY_DAYS
) -> DataFrame:
    """Report what an ingestion run would have requested and received on each past landing date."""
    return summaries.replay_windows(read_team_logs(spark, data_dir), days)


def approx_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct games, teams and names per season and overall without shuffling rows."""
    return summaries.approx_distinct_counts(read_team_logs(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each statistic's quantiles per season to detect outliers and drift before training."""
    return summaries.statistic_quantiles(
        get_latest_lines(read_team_logs(spark, data_dir))
    )


def unpaired_games_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games that joining home and away rows would drop, duplicate or mislabel."""
    return find_pairing_problems(
        add_side_and_win_flags(clean_logs(read_team_logs(spark, data_dir)))
    )
