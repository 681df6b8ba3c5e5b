"""Jobs that read schedule snapshots and join them to team histories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formbook import defaults
from formbook.ml.features import get_feature_columns
from formbook.operators.filters import filter_by_cutoff
from formbook.operators.form import latest_per_team_from_stored
from formbook.operators.master import build_revision_history
from formbook.operators.point_in_time import attach_form_as_of, attach_planned_rest
from formbook.operators.schedule import (
    flatten_results,
    flatten_schedule,
    build_ingestion_report,
    get_latest_usable_snapshots,
    parse_snapshots,
    get_upcoming_listings,
)
from formbook.operators.scoring import (
    attach_team_names,
    unpivot_listing_sides,
    build_scoring_rows,
)
from formbook.operators.summaries import distinct_teams
from formbook.plans.features import latest_team_features, read_team_lines
from formbook.schemas import LISTING_KEY
from formbook.sources.landed import read_aliases, read_snapshots
from formbook.sources.scratch import materialize
from formbook.sources.workspace import Workspace


def read_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the game listings from all snapshots, with their fetch timestamps."""
    return flatten_results(parse_snapshots(read_snapshots(spark, data_dir)))


def flatten_schedule_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested schedule documents into one row per listed game."""
    return read_all_listings(spark, data_dir).drop("fetched_at")


def snapshot_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each schedule snapshot is usable and summarize its contents."""
    return build_ingestion_report(read_snapshots(spark, data_dir))


def game_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each game's version history as ``game_versions`` to track reschedules and corrections."""
    versions = build_revision_history(read_all_listings(spark, data_dir))
    return Workspace(spark, output_dir).export("game_versions", versions)


def upcoming_schedule(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """List the upcoming games in each league's latest usable snapshot."""
    return get_upcoming_listings(
        get_latest_usable_snapshots(read_snapshots(spark, data_dir)), run_date
    )


def materialize_known_teams(team_logs: DataFrame) -> DataFrame:
    """Materialize the distinct team names, since name resolution reads them several times."""
    return materialize(distinct_teams(team_logs), "known-teams")


def upcoming_with_teams(teams: DataFrame, data_dir: str, run_date: date) -> DataFrame:
    """Return the upcoming listings with ``home_team`` and ``away_team``, null where unresolved."""
    spark = teams.sparkSession
    schedule = materialize(upcoming_schedule(spark, data_dir, run_date), "upcoming")
    return attach_team_names(schedule, teams, read_aliases(spark, data_dir))


def build_upcoming_matchups(
    team_games: DataFrame,
    data_dir: str,
    run_date: date,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Join upcoming listings to both teams' latest rows, dropping listings with an unresolved team.

    The schedule comes from ``snapshots``, which defaults to all raw snapshots. ``team_games`` is read
    twice, so pass a materialized table.
    """
    spark = team_games.sparkSession
    latest_snapshots = get_latest_usable_snapshots(
        read_snapshots(spark, data_dir) if snapshots is None else snapshots
    )
    schedule = materialize(
        get_upcoming_listings(latest_snapshots, run_date), "upcoming"
    )
    latest_features = materialize(
        latest_per_team_from_stored(team_games), "latest-team-games"
    )
    return build_scoring_rows(schedule, latest_features, read_aliases(spark, data_dir))


def upcoming_game_features(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return the pre-game scoring features for every upcoming game with both teams resolved."""
    latest_features = materialize(latest_team_features(spark, data_dir), "latest-form")
    matchups = build_upcoming_matchups(latest_features, data_dir, run_date)
    name_columns = ["home", "visitor", "home_team", "away_team"]
    return matchups.select(
        *LISTING_KEY, "game_date", *name_columns, *get_feature_columns(matchups)
    )


def fresh_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' point-in-time form and rest days as of each currently listed game's date.

    Unlike a team's latest feature row, this includes its last game and the actual rest days since.
    """
    team_logs = materialize(read_team_lines(spark, data_dir), "team-lines")
    listings = materialize(
        flatten_schedule(get_latest_usable_snapshots(read_snapshots(spark, data_dir))),
        "listed",
    )
    resolved = attach_team_names(
        listings, materialize_known_teams(team_logs), read_aliases(spark, data_dir)
    )
    return attach_form_as_of(unpivot_listing_sides(resolved), team_logs)


def planned_rest_days(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compute both teams' rest days before each upcoming game, assuming no schedule changes."""
    team_dates = materialize(
        read_team_lines(spark, data_dir).select("team_name", "game_date"), "team-days"
    )
    sides = unpivot_listing_sides(
        upcoming_with_teams(materialize_known_teams(team_dates), data_dir, run_date)
    )
    return attach_planned_rest(sides, filter_by_cutoff(team_dates, run_date, "past"))
