"""Reshape between one row per team and game and one row per game."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.defaults import MEAN_WINDOWS
from formbook.functions.games import score_value
from formbook.functions.values import flag
from formbook.operators.columns import fill_missing, prefix_columns, require_columns
from formbook.operators.joins import repartition_if_needed
from formbook.schemas import SIDES
from formbook.session import ensure_codegen_method_limit


def select_side_rows(team_games: DataFrame, side: str) -> DataFrame:
    """Filter to one side's rows and prefix every column with ``home_`` or ``away_``."""
    return prefix_columns(
        team_games.filter(F.col("home_away_flag") == side), f"{side}_"
    )


def pair_matchups(team_games: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Join each game's home row to its away row.

    Games missing a side are dropped, and games with multiple teams on a side yield one row per pairing.
    If given, ``estimated_rows`` is used to choose a partition count that keeps each join task small.
    """
    home, away = (
        repartition_if_needed(
            select_side_rows(team_games, side), [f"{side}_game_id"], estimated_rows
        )
        for side in SIDES
    )
    return home.join(away, F.col("home_game_id") == F.col("away_game_id"))


def add_matchup_label(matchups: DataFrame) -> DataFrame:
    """Add the ``home_win`` label."""
    require_columns(matchups, ["home_team_win"])
    return matchups.withColumn("home_win", F.col("home_team_win").cast("int"))


def add_stat_differentials(matchups: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Add ``diff_X`` (home minus away) for each statistic, or 0 if either side's column is missing."""
    existing_columns = set(matchups.columns)

    def compute_differential(name: str) -> Column:
        home, away = f"home_{name}", f"away_{name}"
        if {home, away} <= existing_columns:
            return F.col(home).cast("double") - F.col(away).cast("double")
        return F.lit(0.0)

    return matchups.withColumns(
        {f"diff_{name}": compute_differential(name) for name in statistics}
    )


def build_model_rows(team_games: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Build one labelled row per matchup, with both sides' columns and their stat differentials.

    Missing numeric values are filled with 0 last, so a team's first games are kept and differentials
    never use imputed values. See ``pair_matchups`` for ``estimated_rows``.
    """
    ensure_codegen_method_limit(team_games.sparkSession)
    labelled = add_matchup_label(pair_matchups(team_games, estimated_rows))
    return fill_missing(add_stat_differentials(labelled, rolled_statistics(team_games)))


def rolled_statistics(team_games: DataFrame) -> list[str]:
    """Return the names of the raw statistic columns that already have rolling means."""
    columns = team_games.columns
    return [name for name in columns if f"{name}_roll_{MEAN_WINDOWS[0]}" in columns]


def home_win_from_scores(games: DataFrame) -> DataFrame:
    """Parse both scores as numbers and add ``home_win``, which is 0 for ties and invalid scores."""
    scores = {f"pts_{side}": score_value(F.col(f"pts_{side}")) for side in SIDES}
    return games.withColumns(scores).withColumn(
        "home_win", flag(F.col("pts_home") > F.col("pts_away"))
    )


def project_side(games: DataFrame, side: str) -> DataFrame:
    """Project labelled games to one side's team rows, renaming ``X_home`` or ``X_away`` to ``stat_X``."""
    columns = _side_columns(games, side)
    return games.select(*[columns[name].alias(name) for name in sorted(columns)])


def unpivot_sides(games: DataFrame) -> DataFrame:
    """Unpivot each labelled game into two team rows in one scan, keeping columns common to both sides."""
    home, away = (_side_columns(games, side) for side in SIDES)
    common_columns = sorted(home.keys() & away.keys())
    side_structs = [
        F.struct(*[side[name].alias(name) for name in common_columns])
        for side in (home, away)
    ]
    return games.select(F.inline(F.array(*side_structs)))


def _side_columns(games: DataFrame, side: str) -> dict[str, Column]:
    home_win = F.col("home_win")
    columns = {
        "game_id": F.col("game_id"),
        "game_date": F.col("game_date"),
        "home_away_flag": F.lit(side),
        "team_win": home_win if side == "home" else 1 - home_win,
    }
    for name in games.columns:
        base_name = name.removesuffix(f"_{side}")
        if base_name != name:
            columns[
                (
                    base_name
                    if base_name in ("team_id", "team_name")
                    else f"stat_{base_name}"
                )
            ] = F.col(name)
    return columns
