"""Tests for schedule parsing and team name resolution. All documents are synthetic."""

import json
import random
import shutil
from datetime import date, datetime

import pytest

from formbook.operators import names as name_tiers
from formbook.operators.names import resolve_names, resolve_substring
from formbook.operators.schedule import flatten_results, parse_snapshots
from formbook.plans.master import upsert_games_master
from formbook.plans.schedule import read_all_listings
from tests.feeds import write_snapshot_files, make_schedule_body, write_feeds

GAME = {
    "gameId": "007",
    "homeTeam": {"teamId": 1, "teamName": "Owls", "score": 101},
    "awayTeam": None,
}
BODY = make_schedule_body(("2025-12-01", [GAME]))


def parse_bodies(table, bodies):
    rows = [
        (snapshot_id, 1, datetime(2025, 12, 2), body)
        for snapshot_id, body in enumerate(bodies)
    ]
    schema = (
        "snapshot_id bigint, league_id bigint, fetched_at timestamp_ntz, body string"
    )
    return parse_snapshots(table(schema, rows))


def test_entire_body_must_be_valid_json(table):
    bodies_by_status = {
        "no_body": [None, ""],
        "not_json": [
            " ",
            BODY[:-1],
            BODY + "x",
            BODY + "}",
            BODY * 2,
            f"{BODY},{BODY}",
            "{'a': 1}",
        ],
        "no_schedule": [
            "{}",
            "5",
            "null",
            '"text"',
            f"[{BODY}]",
            '{"leagueSchedule":{"gameDates":{}}}',
        ],
        "ok": [
            BODY,
            f"\n {BODY}\n",
            make_schedule_body(),
            '{"leagueSchedule": {"gameDates": [5]}}',
        ],
    }
    bodies = [body for group in bodies_by_status.values() for body in group]
    actual = [
        snapshot.status
        for snapshot in parse_bodies(table, bodies).orderBy("snapshot_id").collect()
    ]
    assert actual == [
        status for status, group in bodies_by_status.items() for _ in group
    ]


def test_malformed_elements_do_not_affect_valid_data(table):
    mistyped_game = {
        "gameId": 8,
        "homeTeam": {"teamId": 1.5, "score": "PPD"},
        "awayTeam": [],
    }
    game_days = [("2025-12-01", None), ("TBD", [GAME]), ("2025-12-02", "none")]
    game_days.append(("2025-12-03", [5, mistyped_game, GAME]))
    listings_df = flatten_results(parse_bodies(table, [make_schedule_body(*game_days)]))
    actual_df = listings_df.select(
        "date_pos", "game_pos", "game_id", "team_id_home", "pts_home", "pts_away"
    )
    assert sorted(actual_df.collect()) == [
        (3, 0, None, None, None, None),
        (3, 1, "8", None, "PPD", None),
        (3, 2, "007", 1, "101", None),
    ]


@pytest.mark.parametrize(
    "ending",
    ['],"x":[0', '],"end":true}<html>', ',{"seal":"0"}]}', f'],"values":[0,{BODY}'],
)
def test_body_cannot_escape_json_wrapper(table, ending):
    (snapshot,) = parse_bodies(table, [BODY + ending]).collect()
    assert (snapshot.status, snapshot.dates) == ("not_json", None)


def test_double_encoded_json_is_not_parsed_as_object(table):
    encoded_day = json.dumps({"gameDate": "2025-12-01", "games": [GAME]})
    game_day = {
        "gameDate": "2025-12-02",
        "games": [json.dumps(GAME), GAME | {"gameId": 'a"\\'}],
    }
    body = json.dumps({"leagueSchedule": {"gameDates": [encoded_day, game_day]}})
    actual_df = flatten_results(parse_bodies(table, [body])).select(
        "date_pos", "game_pos", "game_id"
    )
    assert sorted(actual_df.collect()) == [(1, 0, None), (1, 1, 'a"\\')]


def make_snapshot(snapshot_id, body):
    fetched_at = datetime(2025, 12, 2, 6)
    return {
        "snapshot_id": snapshot_id,
        "league_id": 3,
        "fetched_at": fetched_at,
        "body": body,
    }


def test_reads_response_files_as_snapshots(spark, tmp_path):
    write_snapshot_files(tmp_path, [make_snapshot(12, BODY.replace(", ", ",\n"))])
    (game,) = read_all_listings(spark, str(tmp_path)).collect()
    assert (game.snapshot_id, game.league_id, game.game_date) == (
        12,
        3,
        date(2025, 12, 1),
    )
    assert game.fetched_at == datetime(2025, 12, 2, 6)


def test_copying_responses_does_not_turn_placeholders_into_results(spark, tmp_path):
    def make_game(game_id):
        return {"gameId": game_id, "homeTeam": {"score": 0}, "awayTeam": {"score": 0}}

    body = make_schedule_body(
        ("2025-12-01", [make_game("played")]), ("2025-12-03", [make_game("unplayed")])
    )
    write_snapshot_files(tmp_path / "first", [make_snapshot(1, body)])
    shutil.copytree(
        tmp_path / "first", tmp_path / "copy", copy_function=shutil.copyfile
    )
    for dir_name in ("first", "copy"):
        master_df = upsert_games_master(spark, str(tmp_path / dir_name))
        assert [row.game_id for row in master_df.collect()] == ["played"]


def test_raises_on_missing_fetch_timestamp_or_conflicting_sources(spark, tmp_path):
    write_snapshot_files(tmp_path, [make_snapshot(1, BODY)])
    (tmp_path / "schedule_snapshots/league_id=3/2.json").write_text(BODY)
    with pytest.raises(Exception, match="Expected league_id=LEAGUE"):
        read_all_listings(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="keep one of them"):
        read_all_listings(spark, write_feeds(tmp_path))


def test_substring_search_runs_only_on_unmatched_names(table, monkeypatch):
    searched_names = []
    original_name_pieces = name_tiers.name_pieces
    monkeypatch.setattr(
        name_tiers,
        "name_pieces",
        lambda df, teams: searched_names.extend(df.collect())
        or original_name_pieces(df, teams),
    )
    names_df = table(
        "schedule_name string", [("North Owls",), ("N",), ("Owls",), (" ",)]
    )
    aliases_df = table(
        "alias string, team_name string, priority int", [("N", "North Owls", 1)]
    )
    resolve_names(names_df, table("team_name string", [("North Owls",)]), aliases_df)
    assert searched_names == [("Owls",)]


def test_name_resolution_uses_first_matching_tier(table):
    teams_df = table(
        "team_name string",
        [("North Owls",), ("North Foxes",), ("South Fowls",), (" ",)],
    )
    aliases = [
        ("N", "N. Owls", 1),
        ("N", "North Owls", 2),
        ("North Owls", "South Fowls", 1),
    ]
    expected = [
        (" ", "blank", None),
        ("Bears", "unresolved", None),
        ("N", "alias", "North Owls"),
        ("North", "substring", "North Foxes"),
        ("North Owls", "exact", "North Owls"),
        ("Owls", "substring", "North Owls"),
        ("owls", "substring", "South Fowls"),
    ]
    names_df = table("schedule_name string", [row[:1] for row in expected])
    aliases = table("alias string, team_name string, priority int", aliases)
    assert sorted(resolve_names(names_df, teams_df, aliases).collect()) == expected


def test_substring_matches_equal_brute_force_results(table):
    rng = random.Random(3)
    teams = {"".join(rng.choices("aab 🏀", k=rng.randrange(40))) for _ in range(80)}
    teams.add("b" * 500 + "end")
    names = {"".join(rng.choices("aab 🏀", k=rng.randrange(1, 9))) for _ in range(200)}
    names |= {
        team[rng.randrange(5) :][: rng.randrange(1, 30)] for team in sorted(teams)
    } - {""}
    names |= {"b" * 400 + "end", "b" * 501}

    matches_by_name = {name: [team for team in teams if name in team] for name in names}
    expected = {
        name: min(matches) for name, matches in matches_by_name.items() if matches
    }
    names_df = table("schedule_name string", zip(names))
    teams_df = table("team_name string", zip(teams))
    actual_df = resolve_substring(names_df, teams_df)
    assert dict(actual_df.collect()) == expected
