"""Jobs that ingest landed logs and CSV exports into clean datasets."""

from datetime import date, timedelta
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults
from formbook.functions.dates import seasons_in_window
from formbook.operators.dedup import merge_with_actions
from formbook.operators.filters import filter_by_cutoff, filter_trailing_window
from formbook.operators.log_files import (
    get_accepted_lines,
    parse_log_files,
    get_rejected_lines,
    summarize_files,
)
from formbook.operators.logs import clean_logs, normalize_values, merge_log_history
from formbook.operators.ordering import number_rows
from formbook.operators.summaries import clean_summary
from formbook.schemas import LOG_KEY
from formbook.sources.csv_tables import scan_csv, write_csv
from formbook.sources.landed import read_table, read_team_logs, scan_game_logs
from formbook.sources.scratch import materialize
from formbook.sources.workspace import Workspace

CleanDataset = Literal["clean_logs", "log_dataset", "log_history"]
CLEAN_LOGS, LOG_DATASET, LOG_HISTORY = get_args(CleanDataset)


def ingest_recent_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    days: int = defaults.HISTORY_DAYS,
) -> DataFrame:
    """Clean the last ``days`` days of regular-season logs and save them as CSV in ``clean_logs``.

    Deduplication keeps the latest record per team and game, considering only records in the date window.
    """
    workspace = Workspace(spark, output_dir)
    raw_logs = _read_window_lines(spark, data_dir, run_date, days)
    cleaned = clean_logs(raw_logs)
    write_csv(cleaned, workspace.path(CLEAN_LOGS))
    saved = scan_csv(spark, workspace.path(CLEAN_LOGS), cleaned.schema)

    season_counts = dict(sorted(raw_logs.groupBy("season").count().collect()))
    workspace.report(
        "ingest_recent_logs",
        outcome=(
            "saved" if season_counts else "nothing found; check the run date and window"
        ),
        rows_per_season=season_counts,
        rows_before=sum(season_counts.values()),
        **clean_summary(saved).first().asDict(),
    )
    return saved


def read_clean_dataset(
    workspace: Workspace, data_dir: str, name: CleanDataset
) -> DataFrame:
    """Read the clean logs saved by the ingest, append or backfill job."""
    if name != CLEAN_LOGS:
        return workspace.read(name).drop("season", "season_type", "origin")
    schema = clean_logs(read_team_logs(workspace.spark, data_dir)).schema
    return materialize(
        scan_csv(workspace.spark, workspace.path(name), schema), "clean-logs"
    )


def append_recent_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    days: int = defaults.RECENT_DAYS,
    first_run_lag_days: int = 16,
) -> DataFrame:
    """Upsert the last ``days`` days of clean logs into ``log_dataset``.

    A missing dataset is initialized with a full ingest as of ``first_run_lag_days`` before the run date.
    Returns the merged dataset with an ``action`` column: kept, replaced or inserted.
    """
    batch = materialize(
        clean_logs(_read_window_lines(spark, data_dir, run_date, days)), "recent-logs"
    )
    dataset = Workspace(spark, output_dir).table(LOG_DATASET, batch.schema, LOG_KEY)
    if not dataset.exists():
        first_run_date = run_date - timedelta(first_run_lag_days)
        history = _read_window_lines(
            spark, data_dir, first_run_date, defaults.HISTORY_DAYS
        )
        initial_logs = filter_by_cutoff(
            history, first_run_date + timedelta(1), "past", "landed_at"
        )
        dataset.replace(clean_logs(initial_logs))
    existing = dataset.read()
    if not batch.isEmpty():
        dataset.merge(batch)
    return merge_with_actions(existing, batch, LOG_KEY)


def _read_window_lines(
    spark: SparkSession, data_dir: str, run_date: date, days: int
) -> DataFrame:
    start_date = run_date - timedelta(days)
    logs = scan_game_logs(
        spark, data_dir, seasons_in_window(start_date, run_date), start_date, run_date
    )
    return filter_trailing_window(logs, run_date, days)


def load_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into the typed table ``file_logs`` and quarantine invalid files and lines.

    Rejected records are written to ``quarantine/log_files`` with their file, line number and reason.
    """
    workspace = Workspace(spark, output_dir)
    parsed = _read_parsed_files(spark, data_dir).drop("header")
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = materialize(parsed.withColumn("line", rejected_line), "parsed-lines")
    workspace.export("quarantine/log_files", get_rejected_lines(parsed))
    return workspace.export(
        "file_logs", get_accepted_lines(parsed).drop("season", "season_type")
    )


def log_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each CSV export's header differs from the schema and how many lines are rejected."""
    return summarize_files(_read_parsed_files(spark, data_dir))


def backfill_log_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge CSV exports and landed logs into ``log_history``, partitioned by season and season type."""
    file_logs = get_accepted_lines(_read_parsed_files(spark, data_dir))
    history = merge_log_history(file_logs, read_team_logs(spark, data_dir))
    partition_cols = ["season", "season_type"]
    saved = Workspace(spark, output_dir).write(LOG_HISTORY, history, partition_cols)
    # Partition paths cannot represent empty strings, so those values are read back as null.
    return saved.na.fill("", partition_cols)


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_files(read_table(spark, data_dir, "log_files"))


def export_sorted_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all clean logs to ``sorted_logs`` as CSV, sorted by team and date, and read them back.

    Reading the files in filename order yields the rows in ``row_no`` order.
    """
    logs = read_team_logs(spark, data_dir)
    sort_cols = ["team_id", "game_date", "game_id"]
    numbered = number_rows(
        clean_logs(logs), sort_cols, "row_no", like=normalize_values(logs)
    )
    path = Workspace(spark, output_dir).path("sorted_logs")
    write_csv(numbered, path)
    return scan_csv(spark, path, numbered.schema, empty_as_null=True)
