"""Simulated standings probabilities match an exhaustive enumeration of the remaining games' outcomes."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import product
from math import prod

import pytest

from formbook.operators import standings
from formbook.plans.teams import season_finish_chances, team_win_strengths
from formbook.sources.workspace import Workspace
from tests.comparison import assert_same_table, run_reference_sql
from tests.feeds import generate_league_feeds, make_schedule_body, write_feeds

GAMES_SCHEMA = "league_id long, game_id string, team_id_home long, team_id_away long, remains boolean,"
GAMES_SCHEMA += " winner long, p_home double"


def generate_league_games(
    league_id: int, num_teams: int, num_played: int, num_remaining: int
) -> list[tuple]:
    rng, games = random.Random(league_id), []
    for i in range(num_played + num_remaining):
        team_ids = rng.sample(range(num_teams), 2)
        is_remaining = i >= num_played
        p_home = rng.choice([0.0, 1.0, *[rng.random()] * 6])
        winner = None if is_remaining else rng.choice([*team_ids, None])
        games.append((league_id, str(i), *team_ids, is_remaining, winner, p_home))
    return games


def exact_chances(games: list[tuple]) -> Counter:
    teams = {team for game in games for team in game[2:4]}
    probabilities = Counter()
    remaining_games = [
        (home, away, p_home)
        for _, _, home, away, is_remaining, _, p_home in games
        if is_remaining
    ]
    for outcomes in product([True, False], repeat=len(remaining_games)):
        results = list(zip(remaining_games, outcomes))
        likelihood = prod(
            p_home if home_won else 1 - p_home for (_, _, p_home), home_won in results
        )
        wins = Counter(winner for *_, winner, _ in games)
        wins.update(home if home_won else away for (home, away, _), home_won in results)
        for team in teams:
            num_ahead = sum(wins[other] > wins[team] for other in teams)
            num_tied = sum(wins[other] == wins[team] for other in teams)
            for place in range(num_ahead + 1, num_ahead + num_tied + 1):
                probabilities[games[0][0], team, place] += likelihood / num_tied
    return probabilities


def assert_probabilities_sum_to_one(probabilities_pdf) -> None:
    for group_col in ("team_id", "place"):
        assert list(
            probabilities_pdf.groupby(["league_id", group_col]).chance.sum()
        ) == pytest.approx(
            [1] * len(probabilities_pdf.groupby(["league_id", "team_id"]))
        )


@pytest.mark.parametrize(
    "draws_per_task", [standings.DRAWS_PER_TASK, 70_000], ids=["whole", "shared out"]
)
def test_simulation_matches_exact_probabilities_for_any_partitioning(
    table, monkeypatch, draws_per_task
):
    monkeypatch.setattr(standings, "DRAWS_PER_TASK", draws_per_task)
    leagues = [
        generate_league_games(-1, 5, 20, 10),
        generate_league_games(2**40, 4, 6, 0),
        generate_league_games(3, 2, 0, 3),
    ]
    games = table(GAMES_SCHEMA, [game for league in leagues for game in league])
    actual_pdf = standings.simulate_standings(games).toPandas()
    exact_probabilities = sum(map(exact_chances, leagues), Counter())
    for league_id, team_id, place, _, _, probability in actual_pdf.itertuples(
        index=False
    ):
        expected = exact_probabilities.pop((league_id, team_id, place), 0)
        assert probability == pytest.approx(expected, abs=0.02 if expected else 0)
    assert not exact_probabilities
    assert_probabilities_sum_to_one(actual_pdf)
    repartitioned_rows = standings.simulate_standings(games.repartition(5)).collect()
    assert sorted(repartitioned_rows) == sorted(actual_pdf.itertuples(False, None))


@pytest.mark.parametrize("feeds", ["awkward_data", "small_data"])
def test_teams_places_and_records_match_reference_sql(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    actual = season_finish_chances(spark, data_dir).toArrow()
    assert_same_table(
        actual.drop_columns("chance"), run_reference_sql(data_dir, "league_places")
    )
    assert_probabilities_sum_to_one(actual.to_pandas())


def test_uses_saved_predictions_and_falls_back_to_team_strength(spark, table, tmp_path):
    def make_final_game_snapshot(league_id: int, home: int, away: int) -> dict:
        game = {
            "gameId": str(league_id),
            "homeTeam": {"teamId": home},
            "awayTeam": {"teamId": away},
        }
        response = {
            "fetched_at": datetime(2025, 11, 1),
            "body": make_schedule_body(("2025-11-20", [game])),
        }
        return {"snapshot_id": league_id, "league_id": league_id, **response}

    snapshots = [
        make_final_game_snapshot(1, 123, 100),
        make_final_game_snapshot(2, 100, 999),
        make_final_game_snapshot(3, 123, 100),
    ]
    data_dir = write_feeds(
        tmp_path, **generate_league_feeds() | {"schedule_snapshots": snapshots}
    )
    prediction_schema = (
        "snapshot_id long, date_pos int, game_pos int, game_id string, p_home double"
    )
    predictions = [
        (1, 0, 0, "3", 1.0),
        (2, 0, 0, "3", 0.1),
        (2, 0, 1, "1", float("nan")),
    ]
    Workspace(spark, tmp_path).write(
        "predictions", table(prediction_schema, predictions)
    )

    probabilities_df = season_finish_chances(
        spark, data_dir, date(2025, 11, 20), f"{tmp_path}/predictions"
    )
    p_first = {
        row[:2]: row.chance for row in probabilities_df.where("place = 1").collect()
    }
    strengths_df = team_win_strengths(spark, data_dir).where("season = '2025-26'")
    strength = dict(strengths_df.select("team_id", "strength").collect())
    expected = (
        strength[123] / (strength[123] + strength[100]),
        strength[100] / (strength[100] + 1),
        0.1,
    )
    assert (p_first[1, 123], p_first[2, 100], p_first[3, 123]) == pytest.approx(
        expected, abs=0.02
    )
