"""Tests for reports on small synthetic datasets with hand-computed expected values."""

from collections import Counter
from datetime import date, datetime

import pytest

from formbook.catalog import JOBS
from tests.feeds import make_schedule_body, write_feeds

CSV_COLUMNS = (
    "ast,fg_pct,fga,fgm,game_date,game_id,matchup,plus_minus,pts,reb,season_id,"
    "team_abbreviation,team_city,team_id,team_name,tov,wl"
)


def nov(day: int) -> date:
    return date(2025, 11, day)


def dec(day: int) -> date:
    return date(2025, 12, day)


def noon(day: int) -> datetime:
    return datetime(2025, 11, day, 12)


def make_log_line(
    game_id: str, team_id: int, game_date=nov(1), side: str | None = "home", **values
) -> dict:
    return {
        "landed_at": noon(20),
        "season": "2025-26",
        "season_type": "Regular Season",
        "game_id": game_id,
        "team_id": team_id,
        "game_date": str(game_date),
        "matchup": {"home": "A vs. B", "away": "B @ A", None: None}[side],
        **values,
    }


def make_game_lines(
    game_id: str, game_date=nov(1), team_ids=(1, 2), points=(100, 90)
) -> list[dict]:
    """Return the home and away log rows for a game, in that order."""
    margins = points[0] - points[1], points[1] - points[0]
    return [
        make_log_line(
            game_id,
            team_id,
            game_date,
            side,
            wl="W" if margin > 0 else "L",
            pts=pts,
            plus_minus=margin,
        )
        for team_id, side, pts, margin in zip(
            team_ids, ("home", "away"), points, margins
        )
    ]


def make_lines_for_teams(*team_names: str) -> list[dict]:
    return [
        make_log_line(f"g{i}", i, team_name=name) for i, name in enumerate(team_names)
    ]


def result(
    game_id: str | None, game_date=nov(1), team_ids=(1, 2), points=("100", "90")
) -> dict:
    columns = (
        "game_id",
        "game_date",
        "team_id_home",
        "team_id_away",
        "pts_home",
        "pts_away",
    )
    return dict(zip(columns, (game_id, str(game_date), *team_ids, *points)))


def make_snapshot(snapshot_id: int, *game_days: tuple[date, list]) -> dict:
    body = make_schedule_body(
        *[(str(game_date), games) for game_date, games in game_days]
    )
    return {
        "snapshot_id": snapshot_id,
        "league_id": 1,
        "fetched_at": noon(snapshot_id),
        "body": body,
    }


def make_scheduled_game(home: str | None, visitor: str | None) -> dict:
    return {"homeTeam": {"teamName": home}, "awayTeam": {"teamName": visitor}}


def make_forecast(
    forecast_id: int,
    model_name: str,
    game_id: str | None,
    p_home: float | None,
    **values,
) -> dict:
    fields = {
        "forecast_id": forecast_id,
        "model_name": model_name,
        "game_id": game_id,
        "p_home": p_home,
    }
    return {"issued_at": noon(1), **fields, **values}


@pytest.fixture
def expect(spark, tmp_path):
    """Assert a job's output on the given tables, ignoring row order. Log IDs follow input order."""

    def count_rounded_rows(rows) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )

    def assert_job_output(
        job: str, expected: list[tuple], team_logs=(), **tables
    ) -> None:
        logs = [row | {"log_id": log_id} for log_id, row in enumerate(team_logs)]
        data_dir = write_feeds(tmp_path / job, team_logs=logs, **tables)
        assert count_rounded_rows(
            JOBS[job](spark, data_dir).collect()
        ) == count_rounded_rows(expected)

    return assert_job_output


def test_log_file_report(expect):
    csv_texts = [
        "",
        "game_id,team_id,GAME_ID\n1,2,3\n",
        "game_id, team_id\n1,2",
        "TEAM_ID,game_id,pts,Zone,arena\r\n2,1,9,a,b\r\n\r\n2,1,9,a,b\r\n2,1,ten,a,b\r\n2,,9,a,b\r\n2,1",
    ]
    columns_without_game_id = CSV_COLUMNS.replace("game_id,", "")
    non_key_columns = columns_without_game_id.replace("team_id,", "")
    expected = [
        (0, "empty", CSV_COLUMNS, "", 0, 0, 0),
        (1, "repeated_name", non_key_columns, "", 1, 0, 1),
        (2, "missing_key", columns_without_game_id, " team_id", 1, 0, 1),
        (3, "ok", non_key_columns.replace("pts,", ""), "arena,zone", 5, 2, 3),
    ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    expect("log_file_report", expected, log_files=files)


def test_rows_per_season(expect):
    logs = [
        *make_game_lines("a"),
        make_log_line("a", 1),
        make_log_line("b", 1, "1999-01-01"),
        make_log_line("a", 1, season_type="Playoffs"),
    ]
    expected = [
        ("2025-26", "Regular Season", 4, 3, 2, 2),
        ("2025-26", "Playoffs", 1, 1, 1, 1),
    ]
    expect("rows_per_season", expected, logs)


def test_team_name_directory(expect):
    logs = make_lines_for_teams("Misspelt", "Owls", "", None)
    logs += [
        make_log_line("g0", 0, nov(5), team_name="Owls"),
        make_log_line("x", 9, "TBD", team_name="ants"),
    ]
    expected = [
        ("", 1, 1, 1, nov(1), nov(1)),
        ("Owls", 2, 2, 2, nov(1), nov(5)),
        ("ants", 3, 1, 1, None, None),
    ]
    expect("team_name_directory", expected, logs)


def test_replay_ingest_windows(expect):
    logs = [
        make_log_line(
            "leaves the window", 1, "2025-05-04", season="2024-25", landed_at=noon(1)
        ),
        make_log_line("lands twice", 1, landed_at=noon(1)),
        make_log_line("lands twice", 1, landed_at=noon(2)),
        make_log_line("lands early", 1, nov(2), landed_at=noon(1)),
        make_log_line("not regular", 1, season_type="Playoffs", landed_at=noon(1)),
    ]
    expected = [
        (nov(1), "2024-25", "05/03/2025", "11/01/2025", 1, 1),
        (nov(1), "2025-26", "05/03/2025", "11/01/2025", 1, 1),
        (nov(2), "2024-25", "05/04/2025", "11/02/2025", 0, 0),
        (nov(2), "2025-26", "05/04/2025", "11/02/2025", 3, 2),
    ]
    expect("replay_ingest_windows", expected, logs)


def test_unpaired_games_audit(expect):
    logs = [
        *make_game_lines("sound"),
        make_log_line("alone", 1, wl="W"),
        *make_game_lines("tie", points=(90, 90)),
    ]
    logs += [
        *make_game_lines("three"),
        make_log_line("three", 3, side="away"),
        *make_game_lines("odd"),
        make_log_line("odd", 3, side=None),
    ]
    expected = [
        ("alone", "lost", 1, 0, 0, 1, 0),
        ("three", "multiplied", 1, 2, 0, 1, 2),
        ("odd", "stray_row", 1, 1, 1, 1, 1),
        ("tie", "bad_result", 1, 1, 0, 0, 1),
    ]
    expect("unpaired_games_audit", expected, logs)


def test_game_revision_history(expect):
    def make_score_snapshot(snapshot_id: int, *scores: int | None) -> dict:
        games = [
            {"gameId": "g", "homeTeam": {"teamId": 1, "score": score}}
            for score in scores
        ]
        return make_snapshot(snapshot_id, (nov(2), games))

    snapshots = [
        make_score_snapshot(1, None),
        make_score_snapshot(2, 50, None),
        make_score_snapshot(3, 99),
        make_score_snapshot(4),
        make_score_snapshot(5, None),
    ]
    expected = [
        ("g", 1, 1, noon(1), noon(3), nov(2), 1, None, None, None),
        ("g", 2, 3, noon(3), noon(5), nov(2), 1, None, "99", None),
        ("g", 3, 5, noon(5), None, nov(2), 1, None, None, None),
    ]
    expect("game_revision_history", expected, schedule_snapshots=snapshots)


def test_skipped_games_report(expect):
    upcoming = [
        make_scheduled_game("Owls", "Foxes"),
        *[make_scheduled_game("Owls", "Bears")] * 2,
        make_scheduled_game(" ", None),
    ]
    snapshots = [
        make_snapshot(
            1, (nov(30), [make_scheduled_game("Bears", "Owls")]), (dec(2), upcoming)
        )
    ]
    expected = [
        (1, 1, 1, dec(2), "Owls", "Bears", None, "unknown_name"),
        (1, 1, 2, dec(2), "Owls", "Bears", None, "unknown_name"),
        (1, 1, 3, dec(2), " ", None, "no_name", "no_name"),
    ]
    expect(
        "skipped_games_report",
        expected,
        make_lines_for_teams("North Owls", "Foxes"),
        schedule_snapshots=snapshots,
    )


def test_repair_master_ids(expect):
    master = [result(game_id) for game_id in ("7", "07", " 7", "", "0", "00", None)]
    master.append(result("007", "TBD", points=(None, "1")))
    default_values = nov(1), 1, None, 2, None, "100", "90"
    expected = [
        ("007", None, 1, None, 2, None, None, "1", 3),
        (" 7", *default_values, 1),
        ("", *default_values, 1),
        ("00", *default_values, 2),
    ]
    expect("repair_master_ids", expected, games_master=master)


def test_merged_team_form(expect):
    logs = [
        make_log_line("a", 1, nov(1), wl="W", pts=100),
        make_log_line("c", 1, nov(5), wl="L", pts=80),
    ]
    master = [
        result("a", nov(3), (1, None), ("5", "6")),
        result("b", nov(2), (None, 1), ("70", "90")),
        result("d", nov(9), (1, 1), ("60", "65")),
    ]
    expected = [
        ("a", 1, "logs", nov(1), 1, 100.0, None, None, None, None),
        ("b", 1, "master", nov(2), 1, 90.0, None, None, None, 1),
        ("c", 1, "logs", nov(5), 0, 80.0, None, None, None, 3),
        ("d", 1, "master", nov(9), 0, 60.0, 90.0, None, None, 4),
    ]
    expect("merged_team_form", expected, logs, games_master=master)


def test_reconcile_logs_with_master(expect):
    logs = [
        row
        for game_id in ("01", "teams", "date", "score", "same")
        for row in make_game_lines(game_id)
    ]
    master = [
        result("1"),
        result("half"),
        result("teams", nov(2), (2, 1)),
        result("date", "TBD"),
        result("score", points=("100", "PPD")),
        result("same", points=("100.0", "90")),
    ]
    expected = [
        ("1", 0, "master_only"),
        ("01", 2, "logs_only"),
        ("half", 1, "unpaired"),
        ("teams", 2, "teams_differ"),
        ("date", 2, "date_differs"),
        ("score", 2, "score_differs"),
        ("same", 2, "match"),
    ]
    expect(
        "reconcile_logs_with_master",
        expected,
        [*logs, make_log_line("half", 1)],
        games_master=master,
    )


def test_forecast_grading_calibration_and_comparison(expect):
    tables = {
        "games_master": [
            result("won"),
            result("also won"),
            result("tied", points=("90", "90")),
        ],
        "forecast_archive": [
            make_forecast(1, "a", "won", 0.1),
            *[make_forecast(2, "a", "won", 1.0)] * 2,
            make_forecast(3, "a", "won", 65.0),
            make_forecast(4, "a", "tied", 0.9),
            make_forecast(5, "a", "also won", 0.25),
            make_forecast(6, "B", "won", 0.5),
            make_forecast(7, "B", "tied", 0.2),
            make_forecast(8, "B", "also won", float("nan")),
            make_forecast(9, "B", "never played", 0.7),
        ],
    }
    expected_grades = [
        ("a", "won", 2, nov(1), 1.0, 1, 1, 1),
        ("a", "tied", 4, nov(1), 0.9, 1, 0, 0),
        ("a", "also won", 5, nov(1), 0.25, 0, 1, 0),
        ("B", "won", 6, nov(1), 0.5, 0, 1, 0),
        ("B", "tied", 7, nov(1), 0.2, 0, 0, 1),
    ]
    expect("grade_forecasts", expected_grades, **tables)
    expected_buckets = [
        ("a", 9, 2, 0.95, 0.5, 0.405),
        ("a", 2, 1, 0.25, 1.0, 0.5625),
        ("B", 5, 1, 0.5, 1.0, 0.25),
        ("B", 2, 1, 0.2, 0.0, 0.04),
    ]
    expect("forecast_calibration", expected_buckets, **tables)
    expect(
        "compare_forecast_models", [("B", "a", 2, 0, 1, 1, 0, 0.145, 0.405)], **tables
    )


def test_visitor_blindness_audit(expect):
    forecasts = [
        (1, "Owls", "Ants", 0.6, 1),
        (1, "Owls", "Ants", 0.6, 1),
        (2, "Owls", "Bees", 0.6, 1),
        (3, "Owls", "Ants", 0.5, 2),
        (4, "Owls", "Bees", 0.7, 2),
        (5, "Foxes", "Ants", 0.4, 1),
        (6, "Foxes", None, 0.4, 1),
        (7, "Foxes", "Bees", 40.0, 1),
    ]
    archive = [
        make_forecast(
            forecast_id,
            "m",
            None,
            p_home,
            home_name=home,
            visitor_name=visitor,
            issued_at=noon(day),
        )
        for forecast_id, home, visitor, p_home, day in forecasts
    ]
    archive.append(make_forecast(8, "new", None, 0.9, home_name="", visitor_name=""))
    expected = [("m", 5, 3, 2, 1, 0.5), ("new", 1, 1, 0, 0, None)]
    expect("visitor_blindness_audit", expected, forecast_archive=archive)


def test_team_season_splits(expect):
    logs = [
        *make_game_lines("a"),
        *make_game_lines("b", nov(2), (2, 1), (84, 80)),
        make_log_line("c", 1, "TBD", None, wl="W"),
    ]
    logs.append(make_log_line("d", 1, nov(3), season_type="Playoffs"))
    expected = [
        ("2025-26", "Regular Season", 1, 3, 2, 1, 1, 1, 0, 1, 0, 90.0, 3.0),
        ("2025-26", "Regular Season", 2, 2, 1, 1, 1, 1, 0, 1, 1, 87.0, -3.0),
        ("2025-26", "Playoffs", 1, 1, 0, 1, 0, 0, 0, 1, 0, None, None),
    ]
    expect("team_season_splits", expected, logs)


def test_win_rate_by_rest_and_form(expect):
    logs = [row for day in range(1, 11) for row in make_game_lines(f"{day}", nov(day))]
    logs += make_game_lines("12", nov(12), points=(80, 84)) + make_game_lines(
        "14", nov(14)
    )
    logs += make_game_lines("17", nov(17), (2, 1))
    expected = [
        ("unknown", "unknown", "unknown", 1, 1, 1.0, 10.0),
        ("b2b", "b2b", "unknown", 9, 9, 1.0, 10.0),
        ("normal", "normal", "home", 2, 1, 0.5, 3.0),
        ("rested", "rested", "away", 1, 1, 1.0, 10.0),
    ]
    expect("win_rate_by_rest_and_form", expected, logs)


def test_head_to_head_form(expect):
    logs = (
        make_game_lines("a")
        + make_game_lines("b", nov(2), (2, 1), (84, 80))
        + make_game_lines("c", nov(3), (1, 3))
    )
    expected = [
        ("a", 1, 2, nov(1), 0, 0, None),
        ("b", 2, 1, nov(2), 1, 0, -10.0),
        ("c", 1, 3, nov(3), 0, 0, None),
        ("d", 1, 2, nov(4), 2, 1, 3.0),
    ]
    expect("head_to_head_form", expected, make_game_lines("d", nov(4)) + logs)


def test_planned_rest_days(expect):
    logs = [
        make_log_line("a", 1, nov(30), team_name="Owls"),
        make_log_line("b", 2, "2052-11-30", team_name="Foxes"),
    ]
    snapshots = [
        make_snapshot(
            1,
            (dec(1), [make_scheduled_game("Owls", "Foxes")]),
            (dec(4), [make_scheduled_game("Bears", "Owls")]),
        )
    ]
    expected = [
        (1, 0, 0, "home", "Owls", dec(1), nov(30), 1, 1, 0),
        (1, 0, 0, "away", "Foxes", dec(1), None, None, 0, 0),
        (1, 1, 0, "away", "Owls", dec(4), dec(1), 3, 0, 1),
    ]
    expect("planned_rest_days", expected, logs, schedule_snapshots=snapshots)


def test_ambiguous_name_matches(expect):
    logs = make_lines_for_teams(
        "South Owls", "North Owls", "Red Foxes", "Ants", "Army Ants"
    )
    logs += [
        make_log_line("x", 0, team_name="West Owls"),
        make_log_line("x", 2, team_name="Grey Foxes"),
    ]
    snapshots = [
        make_snapshot(
            1,
            (
                dec(1),
                [
                    make_scheduled_game("Owls", "Foxes"),
                    make_scheduled_game("Ants", "Bears"),
                ],
            ),
        )
    ]
    expect(
        "ambiguous_name_matches",
        [("Owls", "North Owls", 3, 2)],
        logs,
        schedule_snapshots=snapshots,
    )


def test_audit_team_aliases(expect):
    expected = [
        ("Birds", "Gone Owls", 1, "unknown_target", "Owls"),
        ("Birds", "Owls", 2, "chosen", "Owls"),
        ("Birds", "Hens", 3, "outranked", "Owls"),
        ("Hens", "Owls", 1, "never_asked", "Hens"),
    ]
    aliases = [
        dict(zip(("alias", "team_name", "priority"), row)) for row in expected * 2
    ]
    expect(
        "audit_team_aliases",
        expected,
        make_lines_for_teams("Owls", "Hens"),
        team_aliases=aliases,
    )


def test_doubtful_form_report(expect):
    box_score = dict.fromkeys(
        ["pts", "fgm", "fga", "fg_pct", "reb", "ast", "tov", "plus_minus"], 1
    )
    dates_by_team = {
        "Sound": [nov(day) for day in range(1, 12)],
        "Short": [nov(1)] * 4,
        "Stale": ["2025-10-31"],
        "Early": [dec(2)],
        "Vague": ["TBD"],
        "Unlisted": ["TBD"],
    }
    logs = [
        make_log_line(f"g{i}", team_id, game_date, team_name=name, **box_score)
        for team_id, name in enumerate(dates_by_team)
        for i, game_date in enumerate(dates_by_team[name])
    ]
    games = [
        make_scheduled_game("Sound", "Short"),
        make_scheduled_game("Short", "Stale"),
        make_scheduled_game("Early", "Vague"),
    ]
    expected = [
        ("Short", "gaps", nov(1), 16, 2),
        ("Stale", "stale", date(2025, 10, 31), 24, 1),
        ("Early", "future_date", dec(2), 24, 1),
        ("Vague", "undated", None, 24, 1),
    ]
    expect(
        "doubtful_form_report",
        expected,
        logs,
        schedule_snapshots=[make_snapshot(1, (dec(3), games))],
    )
