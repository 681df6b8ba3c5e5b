"""Streaming jobs for the team logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import schemas
from formbook.functions.dates import parse_utc_date
from formbook.operators.form import compute_current_form
from formbook.operators.joins import materialize_distinct_keys
from formbook.operators.logs import add_side_and_win_flags, get_latest_lines
from formbook.operators.matchups import (
    add_matchup_label,
    pair_matchups,
    add_stat_differentials,
)
from formbook.schemas import LOG_KEY, PAIR_KEY
from formbook.sources.literal import empty_table
from formbook.sources.scratch import materialize
from formbook.sources.versioned import VersionedTable
from formbook.sources.workspace import Workspace
from formbook.streaming.runner import read_stream, process_available_batches

STORED_LINES_SCHEMA = schemas.build_schema(schemas.CLEAN_LOGS, log_id=schemas.LONG)
LATE_AFTER_DAYS = 2


def _get_log_lines_table(
    workspace: Workspace, job_name: str, *lookup_cols: str
) -> VersionedTable:
    return workspace.table(
        f"{job_name}/lines", STORED_LINES_SCHEMA, LOG_KEY, ["log_id"], lookup_cols
    )


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert cleaned log lines and corrections into ``log_ingest``, one row per team and game."""
    workspace = Workspace(spark, output_dir)
    lines_table = _get_log_lines_table(workspace, "log_ingest")
    stream = read_stream(spark, data_dir, "team_logs", files_per_batch)
    process_available_batches(
        stream,
        workspace,
        "log_ingest",
        lambda batch_df, _: lines_table.merge(get_latest_lines(batch_df)),
    )
    return lines_table.read()


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each team's current form, including its latest game, in ``team_form``.

    A date correction can move any old game into the last-ten window, so the teams affected by
    a batch are recomputed from their stored log lines.
    """
    workspace = Workspace(spark, output_dir)
    lines_table = _get_log_lines_table(workspace, "team_form", "team_id")
    schema = compute_current_form(
        add_side_and_win_flags(empty_table(spark, STORED_LINES_SCHEMA))
    ).schema
    form_table = workspace.table(
        "team_form/form", schema, ["team_id"], lookup=["team_id"]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lines_table.merge(get_latest_lines(batch_df))
        affected_teams = materialize_distinct_keys(batch_df, "team_id")
        form_table.merge(
            compute_current_form(
                add_side_and_win_flags(lines_table.read_matching(affected_teams))
            ),
            replacing=affected_teams,
        )

    stream = read_stream(spark, data_dir, "team_logs", files_per_batch)
    process_available_batches(stream, workspace, "team_form", process_batch)
    return form_table.read()


def stream_matchup_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pair each game's home and away log lines in ``matchup_pairing``, regardless of arrival delay.

    Corrections replace or retract earlier pairs, which a stream-stream join cannot do.
    """
    workspace = Workspace(spark, output_dir)
    lines_table = _get_log_lines_table(workspace, "matchup_pairing", "game_id")
    schema = _build_game_results(empty_table(spark, STORED_LINES_SCHEMA)).schema
    pairs_table = workspace.table(
        "matchup_pairing/pairs", schema, PAIR_KEY, lookup=["game_id"]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lines_table.merge(get_latest_lines(batch_df))
        affected_games = materialize_distinct_keys(batch_df, "game_id")
        affected_lines = lines_table.read_matching(affected_games).select(
            *LOG_KEY, "game_date", "matchup", "wl", "pts"
        )
        pairs_table.merge(
            _build_game_results(materialize(affected_lines, "touched-games")),
            replacing=affected_games,
        )

    stream = read_stream(spark, data_dir, "team_logs", files_per_batch)
    process_available_batches(stream, workspace, "matchup_pairing", process_batch)
    return pairs_table.read()


def _build_game_results(log_lines: DataFrame) -> DataFrame:
    pairs = add_stat_differentials(
        add_matchup_label(pair_matchups(add_side_and_win_flags(log_lines))), ["pts"]
    )
    return pairs.withColumnsRenamed(
        {"home_game_id": "game_id", "home_game_date": "game_date"}
    ).select(*PAIR_KEY, "game_date", "home_pts", "away_pts", "diff_pts", "home_win")


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count duplicate, late, undated and unfinished log lines per landing date in ``feed_health``.

    Delivery counts are keyed by batch ID, so a replay overwrites them instead of double
    counting. The landing dates affected by the batch are then re-aggregated.
    """
    workspace = Workspace(spark, output_dir)
    empty_counts = _count_deliveries(empty_table(spark, schemas.TEAM_LOGS), 0)
    counts_key = ["landing_date", "log_id", "batch_no"]
    counts_table = workspace.table(
        "feed_health/tallies", empty_counts.schema, counts_key, lookup=["landing_date"]
    )
    daily_health_table = workspace.table(
        "feed_health/days",
        _aggregate_daily_health(empty_counts).schema,
        ["landing_date"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.merge(_count_deliveries(batch_df, batch_id))
        affected_dates = materialize_distinct_keys(
            batch_df.select(_landing_date()), "landing_date"
        )
        daily_health_table.merge(
            _aggregate_daily_health(counts_table.read_matching(affected_dates))
        )

    stream = read_stream(spark, data_dir, "team_logs", files_per_batch)
    process_available_batches(stream, workspace, "feed_health", process_batch)
    return daily_health_table.read()


def _landing_date() -> Column:
    return F.to_date("landed_at").alias("landing_date")


def _count_deliveries(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Return one row per distinct log line in the batch, with its delivery count and delay in days."""
    return (
        batch_df.groupBy(
            _landing_date(),
            "log_id",
            "game_date",
            F.col("wl").isNull().alias("unfinished"),
        )
        .agg(F.count("*").alias("deliveries"))
        .withColumn(
            "delay", F.datediff("landing_date", parse_utc_date(F.col("game_date")))
        )
        .withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        .drop("game_date")
    )


def _aggregate_daily_health(delivery_counts: DataFrame) -> DataFrame:
    delay = F.col("delay")
    return (
        delivery_counts.groupBy("landing_date", "log_id", "delay", "unfinished")
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy("landing_date")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("log_lines"),
            F.count_if(delay.isNull()).alias("undated_lines"),
            F.count_if(delay > LATE_AFTER_DAYS).alias("late_lines"),
            F.count_if("unfinished").alias("unfinished_lines"),
            F.max(delay).alias("max_delay_days"),
        )
    )
