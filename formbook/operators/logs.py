"""Clean and deduplicate raw log lines into one row per team and game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from formbook import schemas
from formbook.functions.dates import (
    parse_dates,
    request_date,
    season_label,
    parse_utc_date,
)
from formbook.functions.games import home_away_flag, team_win
from formbook.functions.values import is_blank, nan_to_null
from formbook.operators.columns import drop_columns, require_columns, statistic_columns
from formbook.operators.dedup import BATCH_NO, dedup_keep_last, union_batches
from formbook.schemas import LOG_KEY


def normalize_values(logs: DataFrame) -> DataFrame:
    """Parse date strings as UTC dates and replace NaN with null. Already parsed values are unchanged."""
    normalized_columns = {
        field.name: nan_to_null(F.col(field.name))
        for field in logs.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    if isinstance(logs.schema["game_date"].dataType, StringType):
        normalized_columns["game_date"] = parse_utc_date(F.col("game_date"))
    return logs.withColumns(normalized_columns)


def get_latest_lines(logs: DataFrame) -> DataFrame:
    """Return the latest log line per team and game, with normalized values."""
    return normalize_values(dedup_keep_last(logs, LOG_KEY, ["log_id"]))


def newest_per_game(lines: DataFrame, team: Sequence[str]) -> DataFrame:
    """Deduplicate on ``game_id`` and the ``team`` columns, keeping the latest log line."""
    return dedup_keep_last(lines, ["game_id", *team], ["log_id"])


def clean_logs(logs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return the latest log lines, dropping delivery metadata columns except ``keep_columns``."""
    return drop_columns(
        get_latest_lines(logs), set(schemas.DELIVERY_METADATA.names) - set(keep_columns)
    )


def add_side_and_win_flags(lines: DataFrame) -> DataFrame:
    """Replace the feed's descriptive text columns with ``home_away_flag`` and ``team_win``."""
    flags = {
        "home_away_flag": home_away_flag(F.col("matchup")),
        "team_win": team_win(F.col("wl")),
    }
    return drop_columns(
        lines.withColumns(flags), ["matchup", "wl", *schemas.OPTIONAL_LOG_COLUMNS]
    )


def describe_dates(logs: DataFrame) -> DataFrame:
    """Derive the UTC timestamp, date, request-format date and season from each line's date string."""
    game_date = F.col("game_time").cast("date")
    return (
        logs.select("log_id", "game_date")
        .distinct()
        .select("log_id", parse_dates(F.col("game_date")).alias("game_time"))
        .withColumns(
            {
                "game_date": game_date,
                "us_date": request_date(game_date),
                "season_label": season_label(game_date),
            }
        )
    )


def validate_logs(logs: DataFrame) -> DataFrame:
    """Return each distinct raw line with a ``problems`` array of failed checks, empty if valid."""
    require_columns(
        logs,
        [c for c in schemas.TEAM_LOGS.names if c not in schemas.OPTIONAL_LOG_COLUMNS],
    )
    game_date = F.col("_day")
    matchup = F.lower("matchup")
    result = F.col("wl")
    missing_flags = F.array(
        *[F.isnull(name) | F.isnan(name) for name in statistic_columns(logs)]
    )
    checks = {
        "bad_date": game_date.isNull(),
        "wrong_season": season_label(game_date) != F.col("season"),
        "no_side": matchup.isNull()
        | ~(matchup.contains("vs.") | matchup.contains("@")),
        "bad_result": result.isNull() | ~result.isin("W", "L"),
        "no_name": is_blank(F.col("team_name")),
        "missing_stat": F.array_contains(missing_flags, True),
    }
    problems = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return (
        logs.distinct()
        .withColumn("_day", parse_utc_date(F.col("game_date")))
        .select(*logs.columns, problems.alias("problems"))
    )


def merge_log_history(file_lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Merge file exports and the live feed into one row per team and game; the feed takes precedence."""
    batches = [file_lines.withColumn("origin", F.lit("file"))]
    batches.append(normalize_values(logs).withColumn("origin", F.lit("feed")))
    order_by = [BATCH_NO, "log_id", "file_id", "line_no"]
    data_columns = drop_columns(logs, schemas.DELIVERY_METADATA.names).columns
    return dedup_keep_last(union_batches(batches), LOG_KEY, order_by).select(
        *data_columns, "season", "season_type", "origin"
    )
