"""Tests for team form features, using hand-computed examples and data leakage checks."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from formbook.ml.features import get_feature_columns
from formbook.operators import form
from formbook.operators.columns import prefix_columns
from formbook.plans.features import read_team_lines

LINES_SCHEMA = "team_id bigint, game_id string, game_date date, pts int, team_win int"


def day(day_of_year):
    return date(2025, 1, 1) + timedelta(day_of_year - 1)


# Each input row with its expected pts_roll_3, win_streak_1, win_streak_3, rest_days, is_b2b and rest_3plus.
WORKED_EXAMPLE = [
    ((1, "g1", day(1), 100, 1), (None, None, None, None, 0, 0)),
    ((1, "g2", day(2), 110, 0), (None, 1, None, 1, 1, 0)),
    ((1, "g3", day(4), 90, 1), (None, 0, None, 2, 0, 0)),
    ((1, "g4", day(7), 130, 1), (100.0, 1, 2, 3, 0, 1)),
    ((2, "g1", day(1), 95, 0), (None, None, None, None, 0, 0)),
    ((2, "g5", day(3), None, 0), (None, 0, None, 2, 0, 0)),
    ((2, "g6", day(3), 105, 1), (None, 0, None, 0, 1, 0)),
    ((2, "g7", day(9), 99, 0), (None, 1, 1, 6, 0, 1)),
]


def test_add_form_and_chained_transforms_match_worked_example(table):
    team_games = table(LINES_SCHEMA, [row for row, _ in reversed(WORKED_EXAMPLE)])
    chained_df = (
        team_games.transform(form.rolling_means, ["pts"])
        .transform(form.rolling_wins)
        .transform(form.previous_game_date)
        .transform(form.rest_days)
        .transform(form.rest_flags)
    )
    feature_columns = [
        "pts_roll_3",
        "win_streak_1",
        "win_streak_3",
        "rest_days",
        "is_b2b",
        "rest_3plus",
    ]
    for result_df in (form.add_form(team_games), chained_df):
        actual = sorted(
            result_df.select(*team_games.columns, *feature_columns).collect()
        )
        assert actual == [row + features for row, features in WORKED_EXAMPLE]


def test_game_result_affects_only_later_games_of_same_team(spark, awkward_data):
    team_games = read_team_lines(spark, awkward_data)
    game_keys = team_games.filter("team_id = 1 AND game_date IS NOT NULL").select(
        "game_date", "game_id"
    )
    target_key = F.struct(*map(F.lit, sorted(game_keys.collect())[15])).cast(
        game_keys.schema
    )
    sort_key = F.struct("game_date", "game_id")
    is_target = (F.col("team_id") == 1) & (sort_key == target_key)
    is_later = (F.col("team_id") == 1) & (
        F.col("game_date").isNull() | (sort_key > target_key)
    )
    overrides = {"pts": F.lit(999), "team_win": 1 - F.col("team_win")}
    modified_games = team_games.withColumns(
        {n: F.when(is_target, v).otherwise(F.col(n)) for n, v in overrides.items()}
    )

    def build_features(df):
        games = prefix_columns(form.add_form(df).withColumn("later", is_later), "home_")
        return games.select(
            "home_later", "home_game_id", "home_team_id", *get_feature_columns(games)
        )

    changed_rows = (
        build_features(modified_games).exceptAll(build_features(team_games)).collect()
    )
    assert len(changed_rows) == form.LONGEST_WINDOW
    assert all(game.home_later for game in changed_rows)


def test_streak_can_span_multiple_slices(table):
    results = [1] * 150 + [0] * 49 + [1]
    team_games = table(
        LINES_SCHEMA, [(1, f"{i:03d}", None, 0, won) for i, won in enumerate(results)]
    )
    streaks = [
        streak
        for _, streak in sorted(
            form.add_result_streaks(team_games)
            .select("game_id", "run_before")
            .collect()
        )
    ]
    assert streaks == [*range(151), *range(-1, -50, -1)]
