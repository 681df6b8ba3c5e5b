"""Tests that preselecting the latest row per team name matches computing form over the full history."""

import random
from datetime import date, timedelta

from formbook.operators import latest
from formbook.operators.form import add_form, latest_per_team
from formbook.plans.features import latest_team_features

LINES_SCHEMA = "game_id string, team_id long, team_name string, game_date date, pts int, team_win int"


def test_computes_form_on_at_most_eleven_rows_per_team_name(
    spark, small_data, monkeypatch
):
    input_counts = []
    monkeypatch.setattr(
        latest, "add_form", lambda df: input_counts.append(df.count()) or add_form(df)
    )
    name_count = latest_team_features(spark, small_data).count()
    assert name_count < input_counts[0] <= 11 * name_count


def test_latest_form_handles_renames_shared_names_and_many_names_per_team(table):
    rng = random.Random(3)

    def make_team_name(team_id: int, game_index: int) -> str | None:
        if team_id == 0:
            return f"Guests {game_index // 4 if game_index < 200 else game_index // 30}"
        return rng.choice(
            [f"Club {team_id} of {game_index // 70}"] * 30
            + ["Shared", f"Typo {game_index}", None]
        )

    def make_game_date(game_index: int) -> date | None:
        return rng.choice([date(2024, 1, 1) + timedelta(game_index // 2)] * 20 + [None])

    rows = [
        (
            f"{i}",
            team_id,
            make_team_name(team_id, i),
            make_game_date(i),
            rng.randrange(99),
            rng.randrange(2),
        )
        for team_id, game_count in enumerate([400, 150, 150, 5])
        for i in range(game_count)
    ]
    team_games = table(LINES_SCHEMA, [*rows, ("x", 1, "Only undated", None, 1, 1)])
    expected = latest_per_team(add_form(team_games)).collect()
    assert len(expected) > 3 * latest.LISTED_PER_TEAM
    assert set(latest.latest_form(team_games).collect()) == set(expected)
