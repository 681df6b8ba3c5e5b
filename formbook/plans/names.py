"""Jobs that resolve schedule team names against the historical logs and audit the matches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults
from formbook.functions.values import is_blank
from formbook.operators.audits import (
    audit_aliases,
    find_ambiguous_matches,
    find_unreliable_form,
)
from formbook.operators.joins import materialize_distinct_keys
from formbook.operators.names import get_schedule_names, resolve_names
from formbook.operators.scoring import SCHEDULE_NAME_COLUMNS, unpivot_listing_sides
from formbook.plans.features import latest_team_features, read_team_lines
from formbook.plans.schedule import (
    read_all_listings,
    materialize_known_teams,
    upcoming_with_teams,
)
from formbook.schemas import LISTING_KEY
from formbook.sources.landed import read_aliases
from formbook.sources.scratch import materialize


def resolve_schedule_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every schedule team name against the logs by exact, alias or substring match."""
    return _resolve_schedule_names(read_team_lines(spark, data_dir), data_dir)


def _resolve_schedule_names(team_logs: DataFrame, data_dir: str) -> DataFrame:
    spark = team_logs.sparkSession
    names = get_schedule_names(
        read_all_listings(spark, data_dir), "team_name_home", "team_name_away"
    )
    return resolve_names(
        names, materialize_known_teams(team_logs), read_aliases(spark, data_dir)
    )


def ambiguous_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schedule names that match multiple teams by substring.

    Their games may be scored for the wrong team, so each needs an alias.
    """
    name_id_pairs = materialize_distinct_keys(
        read_team_lines(spark, data_dir), "team_name", "team_id"
    )
    return find_ambiguous_matches(
        materialize(_resolve_schedule_names(name_id_pairs, data_dir), "resolved"),
        name_id_pairs,
    )


def audit_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manually maintained alias takes effect and which team it resolves to."""
    aliases = read_aliases(spark, data_dir)
    teams = materialize_known_teams(read_team_lines(spark, data_dir))
    resolved = materialize(
        resolve_names(get_schedule_names(aliases, "alias"), teams, aliases), "resolved"
    )
    return audit_aliases(aliases, teams, resolved)


def skipped_games_report(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """List the upcoming games that get no prediction and which team name is blank or unresolved."""

    def build_skip_reason(side: str, name_column: str) -> Column:
        is_unresolved = F.col(f"{side}_team").isNull()
        reason = F.when(is_blank(F.col(name_column)), "no_name").when(
            is_unresolved, "unknown_name"
        )
        return reason.alias(f"{name_column}_problem")

    skip_reasons = [
        build_skip_reason(side, name_column)
        for side, name_column in SCHEDULE_NAME_COLUMNS.items()
    ]
    return (
        upcoming_with_teams(
            materialize_known_teams(read_team_lines(spark, data_dir)),
            data_dir,
            run_date,
        )
        .filter(F.col("home_team").isNull() | F.col("away_team").isNull())
        .select(*LISTING_KEY, "game_date", "home", "visitor", *skip_reasons)
    )


def doubtful_form_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    max_age_days: int = defaults.RECENT_DAYS,
) -> DataFrame:
    """List the teams whose upcoming games are scored on stale, misdated or incomplete features."""
    latest_features = materialize(
        latest_team_features(spark, data_dir), "latest-team-games"
    )
    sides = unpivot_listing_sides(
        upcoming_with_teams(latest_features.select("team_name"), data_dir, run_date)
    )
    return find_unreliable_form(sides, latest_features, run_date, max_age_days)
