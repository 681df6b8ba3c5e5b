"""Jobs that compute team statistics and ratings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults
from formbook.functions.dates import season_label
from formbook.operators import standings
from formbook.operators.clubs import group_clubs
from formbook.operators.dedup import dedup_keep_last
from formbook.operators.form import (
    previous_game_date,
    rest_days,
    rest_flags,
    build_team_window,
)
from formbook.operators.logs import (
    add_side_and_win_flags,
    get_latest_lines,
    normalize_values,
)
from formbook.operators.matchups import add_matchup_label, pair_matchups
from formbook.operators.ratings import fit_adjusted_ratings, fit_bradley_terry
from formbook.operators.records import home_record_by_situation, compute_season_splits
from formbook.operators.schedule import flatten_results, get_latest_usable_snapshots
from formbook.plans.features import team_games_from, read_team_lines
from formbook.schemas import LISTING_KEY
from formbook.sources.landed import read_snapshots, read_team_logs
from formbook.sources.scratch import materialize
from formbook.sources.versioned import read_saved


def team_season_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's record and scoring per season, split by home, away and back-to-back."""
    logs = read_team_logs(spark, data_dir)
    games = previous_game_date(
        add_side_and_win_flags(get_latest_lines(logs)),
        build_team_window(normalize_values(logs)),
    )
    return compute_season_splits(rest_flags(rest_days(games)))


def win_rate_by_rest_and_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win rate grouped by each side's rest and recent wins."""
    team_games = team_games_from(read_team_logs(spark, data_dir))
    return home_record_by_situation(add_matchup_label(pair_matchups(team_games)))


def opponent_adjusted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit opponent-adjusted offensive and defensive ratings per team and season."""
    return fit_adjusted_ratings(pair_matchups(read_team_lines(spark, data_dir)))


def team_win_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's Bradley-Terry strength per season from game outcomes."""
    return fit_bradley_terry(
        add_matchup_label(pair_matchups(read_team_lines(spark, data_dir)))
    )


def season_finish_chances(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    predictions: str | None = None,
    seasons: int = standings.SIMULATED_SEASONS,
) -> DataFrame:
    """Simulate every league's remaining schedule and return each team's final rank probabilities.

    Win probabilities come from team strengths in the run date's season. ``predictions`` is the path of a
    saved table, such as the forest's ``OUTPUT/predictions``, that overrides them for the games it contains.
    """
    listings = flatten_results(
        get_latest_usable_snapshots(read_snapshots(spark, data_dir))
    )
    matchups = add_matchup_label(pair_matchups(read_team_lines(spark, data_dir)))
    season_matchups = matchups.filter(
        season_label(F.col("home_game_date")) == season_label(F.lit(run_date))
    )
    strengths = materialize(
        fit_bradley_terry(season_matchups, max_error=standings.ODDS_PRECISION),
        "strengths",
    )
    games = standings.with_strength_odds(
        standings.league_games(listings, run_date), strengths
    )
    if predictions:
        overrides = read_saved(spark, predictions).dropna(subset=["game_id"])
        games = standings.with_odds_overrides(
            games, dedup_keep_last(overrides, ["game_id"], LISTING_KEY)
        )
    return standings.simulate_standings(games, seasons)


def team_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each club's team ids across renames, since form is keyed by id but scoring joins on name."""
    return group_clubs(read_team_lines(spark, data_dir))
