"""Small landed tables for tests. All rows, including the corrupted ones, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formbook.functions.dates import seasons_in_window
from formbook.schemas import LANDED_TABLES

HOT_TEAM_ID = 2**40
TEAM_NAMES = {
    HOT_TEAM_ID: ["Touring Guests"],
    1: ["North Owls", "North Owls", "NORTH OWLS"],
    2: ["North Foxes", "North Foxes", " North Foxes "],
    3: ["South Fowls", "South Fowls", "", None],
    4: ['Île "Verte", Ants', "Line\r\nBreak 🏀 Ants"],
    5: ["North Foxes", "East 100%_Hares"],
    -6: ["East 100%_Hares", " \t"],
}
SCHEDULE_NAMES = [
    *(
        "Guests",
        "Guests",
        "Guests",
        "Owls",
        "Foxes",
        "North",
        "Fowls",
        "North Owls",
        "N",
        "owls",
    ),
    *("Ants", "🏀", "0%_H", "1__%", "Bears", "Old Owls", "Île", "", " ", None),
]
BAD_DATES = [
    None,
    "",
    "TBD",
    "2025-02-30",
    "2025-1-5",
    " 2025-11-01",
    "2025-11-01 24:00:00",
]
SCORES = [
    101,
    99,
    99,
    87,
    0,
    "95",
    " 90 ",
    "1e2",
    "88.0",
    "PPD",
    "NaN",
    "Infinity",
    "",
    None,
]
MIN_BOX_SCORE_STATS = {
    "pts": 95,
    "fgm": 35,
    "fga": 80,
    "reb": 40,
    "ast": 20,
    "tov": 10,
    "plus_minus": -5,
}
FIRST_DAY = date(2025, 5, 10)
NUM_GAMES = 150


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a landed table to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(LANDED_TABLES[table_name])), path
    )


def write_feeds(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write the landed tables to ``data_dir``. Omitted tables are empty; tables passed as None are skipped."""
    for table_name in LANDED_TABLES:
        if (rows := tables.get(table_name, [])) is not None:
            write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def read_feeds(data_dir: str) -> dict[str, list[dict]]:
    """Read the rows of every landed table in ``data_dir``."""
    return {
        table_name: pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
        for table_name in LANDED_TABLES
    }


def copy_feeds_with_logs(data_dir: str, clean_lines, target_dir: Path) -> str:
    """Copy the feeds to ``target_dir``, replacing the team logs with a pandas DataFrame of clean log lines."""
    lines = pa.Table.from_pandas(clean_lines.astype({"game_date": str})).to_pylist()
    logs = [line | {"log_id": log_id} for log_id, line in enumerate(lines)]
    return write_feeds(target_dir, **read_feeds(data_dir) | {"team_logs": logs})


def append_landing_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a landed table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    write_rows(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


def write_snapshot_files(data_dir: Path, snapshots: list[dict]) -> None:
    """Write each schedule snapshot to its own JSON file."""
    for snapshot in snapshots:
        relative_path = "league_id={league_id}/{snapshot_id}_{fetched_at:%Y%m%dT%H%M%S}Z.json".format(
            **snapshot
        )
        path = data_dir / "schedule_snapshots" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((snapshot["body"] or "").encode())


def make_schedule_body(*game_days: tuple[str | None, list | None]) -> str:
    """Build a schedule JSON document from (date string, games) pairs."""
    game_dates = [
        {"gameDate": date_str, "games": games} for date_str, games in game_days
    ]
    return json.dumps(
        {"meta": {"version": 1}, "leagueSchedule": {"gameDates": game_dates}}
    )


def generate_dirty_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all landed tables, far dirtier than real feeds and skewed so one team plays most games."""
    rng = random.Random(seed)
    game_dates = [
        FIRST_DAY + timedelta(min(205, rng.randrange(230))) for _ in range(NUM_GAMES)
    ]
    return {
        "team_logs": _make_team_logs(rng, game_dates),
        "log_files": _make_log_files(),
        "schedule_snapshots": _make_snapshots(rng),
        "games_master": _make_master_rows(rng, game_dates),
        "team_aliases": _make_aliases(),
        "forecast_archive": _make_forecasts(rng, game_dates),
    }


def generate_league_feeds(
    num_teams: int = 24, num_games: int = 3_000, seed: int = 11
) -> dict[str, list[dict]]:
    """Generate the dirty feeds plus three seasons of a league whose teams differ in strength.

    The dirty log lines keep all their defects, but their random stats are mapped to realistic ranges.
    """
    rng = random.Random(seed)
    feeds = generate_dirty_feeds()
    feeds["team_logs"] = [
        row
        | {
            stat: min_value + row[stat] % 10
            for stat, min_value in MIN_BOX_SCORE_STATS.items()
            if row[stat] is not None
        }
        for row in feeds["team_logs"]
    ]
    for game_idx in range(num_games):
        game_date = date(2023, 8, 1) + timedelta(game_idx * 850 // num_games)
        home, away = rng.sample(range(num_teams), 2)
        points = {team: round(rng.gauss(90 + 0.9 * team, 9)) for team in (home, away)}
        points[home] += 2
        for team, opponent, matchup in ((home, away, "A vs. B"), (away, home, "B @ A")):
            line = {
                "log_id": 10_000 + len(feeds["team_logs"]),
                "landed_at": datetime.combine(game_date, datetime.max.time()),
                "season": seasons_in_window(game_date, game_date)[0],
                "season_type": "Regular Season",
                "game_id": f"9{game_idx:05d}",
                "team_id": 100 + team,
                "team_name": f"League Club {team:02d}",
                "game_date": _random_date_string(rng, game_date),
                "matchup": matchup,
                "wl": "W" if points[team] > points[opponent] else "L",
                **{
                    stat: min_value + rng.randrange(10)
                    for stat, min_value in MIN_BOX_SCORE_STATS.items()
                },
                "fg_pct": rng.uniform(0.4, 0.5),
                "pts": points[team],
                "plus_minus": points[team] - points[opponent],
            }
            feeds["team_logs"].append(line)
        master_row = {"game_id": line["game_id"], "game_date": str(game_date)}
        for side, team in (("home", home), ("away", away)):
            master_row |= {
                f"team_id_{side}": 100 + team,
                f"pts_{side}": str(points[team]),
            }
        feeds["games_master"].append(master_row)

    teams = [{"teamName": f"Club {team:02d}"} for team in range(num_teams)]
    scheduled_games = [
        {"homeTeam": home, "awayTeam": away} for home, away in permutations(teams, 2)
    ]
    response = {
        "fetched_at": datetime(2025, 12, 1),
        "body": make_schedule_body(("2025-12-02", scheduled_games)),
    }
    feeds["schedule_snapshots"].append(
        {"snapshot_id": 100, "league_id": 100, **response}
    )
    return feeds


def _random_date_string(rng: random.Random, day: date) -> str | None:
    variants = [f"{day}"] * 8 + [
        f"{day} 23:59:59",
        f"{day:%m/%d/%Y} 00:00:00",
        f"{day}T19:30:00Z",
    ]
    variants += [
        f"{day}T22:00:00-05:00",
        f"{day}T00:15:00+00:30",
        rng.choice(BAD_DATES),
    ]
    return rng.choice(variants)


def _make_team_logs(rng: random.Random, game_dates: list[date]) -> list[dict]:
    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    log_ids = iter(rng.sample(range(10_000), 10_000))
    rows = []
    for game_idx, game_date in enumerate(game_dates):
        team_ids = rng.sample(
            sorted(set(TEAM_NAMES) - {HOT_TEAM_ID}), rng.choice([1, 2, 2, 2, 2, 3])
        )
        if rng.random() < 0.7:
            team_ids[rng.randrange(len(team_ids))] = HOT_TEAM_ID
        for team_idx, team_id in enumerate(team_ids):
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                reported_date = game_date + timedelta(
                    rng.choice([0] * 12 + [-30, -2, 3, 365])
                )
                delay = timedelta(
                    hours=rng.choice([0, 5, 24, 30, 30, 30, 100, 900, -60])
                )
                matchup = "A vs. B" if team_idx == 0 else "B @ A"
                row = {
                    "log_id": next(log_ids),
                    "landed_at": datetime.combine(game_date, datetime.min.time())
                    + delay,
                    "season": rng.choice(
                        ["2025-26" if game_date.month >= 8 else "2024-25"] * 20
                        + ["007"]
                    ),
                    "season_type": rng.choice(
                        ["Regular Season"] * 12 + ["Playoffs", "a/b=c", ""]
                    ),
                    "season_id": maybe_null("22025"),
                    "game_id": f"{game_idx:03d}" if game_idx % 9 else str(game_idx),
                    "team_id": team_id,
                    "team_name": rng.choice(TEAM_NAMES[team_id]),
                    "team_abbreviation": rng.choice(["AAA", "", None]),
                    "game_date": _random_date_string(rng, reported_date),
                    "matchup": rng.choice([matchup] * 12 + ["A VS. B", "A vs B", None]),
                    "wl": rng.choice(["W"] * 7 + ["L"] * 5 + ["w", None]),
                    "fg_pct": maybe_null(
                        rng.choice([rng.random()] * 40 + [float("nan")])
                    ),
                    **{
                        stat: maybe_null(rng.randrange(-20, 130))
                        for stat in MIN_BOX_SCORE_STATS
                    },
                }
                rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _make_log_files() -> list[dict]:
    csv_texts = [
        "",
        "game_id,team_id\n",
        "GAME_ID,Team_Id,PTS,pts\n900,1,2,3\n",
        "game_id, team_id,Extra\n900,1,2\n",
        "\ngame_id,team_id\n900,1",
        "\r\n".join(
            [
                'pts,"Team_Id",GAME_ID,team_name,fg_pct,note,game_date',
                '101,1,900,"Owls, ""North""",0.5,x,2022-04-01',
                "",
                '-3,2,"900", padded ,1,,04/31/2022 00:00:00',
                '007,3,0900,"",-0.25,"a,b",04/30/2022 00:00:00',
                ",1,001,loses to the feed,,,",
                "1,1,901,too short",
                "1,1,902,too long,,,,",
                '1,1,903,open quote,,,"2022-04-01',
                "1,,904,no team,,,",
                '1,1,"",no game,,,',
                "1.0,1,905,decimal points,,,",
                "2147483648,1,906,too many points,,,",
                "+1,1,907,signed points,,,",
                " 1,1,908,padded points,,,",
                "1,1,909,word for a share,NaN,,",
                "1,1,910,bare point,.5,,",
                "1,9223372036854775808,911,huge team,,,",
                "pts,team_id,game_id,team_name,fg_pct,note,game_date",
                "102,1,900,later line,,,",
                "",
            ]
        ),
        "team_id,game_id,wl\n2,900,W\n2,900,W\n\n\n",
        "game_id,team_id,pts\n" + "".join(f"long,1,{pts}\n" for pts in range(4_500)),
    ]
    metadata = {
        "landed_at": datetime(2022, 5, 1),
        "season": "2021-22",
        "season_type": "Playoffs",
    }
    return [
        {"file_id": file_id, "csv_text": text, **metadata}
        for file_id, text in enumerate(csv_texts)
    ]


def _make_snapshots(rng: random.Random) -> list[dict]:
    def make_team():
        fields = {
            "teamId": rng.choice(
                [*TEAM_NAMES, HOT_TEAM_ID, HOT_TEAM_ID, None, 1.5, "x"]
            ),
            "teamName": rng.choice(SCHEDULE_NAMES),
            "score": rng.choice(SCORES + [100] * 20),
        }
        return rng.choice([fields] * 20 + [None, {}])

    def make_game():
        game_id = rng.choice(
            [f"{rng.randrange(NUM_GAMES + 20):03d}"] * 6 + ["010", "010", None]
        )
        return {"gameId": game_id, "homeTeam": make_team(), "awayTeam": make_team()}

    def make_day():
        date_str = _random_date_string(
            rng, date(2025, 11, 25) + timedelta(rng.randrange(-20, 20))
        )
        return date_str, rng.choice(
            [[make_game() for _ in range(4)]] * 8 + [[], None, [None, 7, make_game()]]
        )

    invalid_bodies = [
        None,
        "",
        " ",
        "<html>503</html>",
        "{}",
        "[1]",
        "null",
        make_schedule_body(),
    ]
    invalid_bodies += [
        make_schedule_body(make_day())[:-2],
        make_schedule_body(make_day()) + "}",
        make_schedule_body(("TBD", [make_game()])),
    ]
    responses = []
    for league_id in range(4):
        shared_days = [make_day() for _ in range(5)]
        bodies = [
            make_schedule_body(*shared_days, *[make_day() for _ in range(4)])
            for _ in range(3)
        ]
        responses += [(league_id, body) for body in [*bodies, bodies[0]]]
    rng.shuffle(responses)
    responses += [(rng.choice([0, 1, 9]), body) for body in invalid_bodies]
    return [
        {
            "snapshot_id": snapshot_id,
            "league_id": league_id,
            "fetched_at": datetime(2025, 11, 20) + timedelta(hours=12 * snapshot_id),
            "body": body,
        }
        for snapshot_id, (league_id, body) in enumerate(responses)
    ]


def _make_master_rows(rng: random.Random, game_dates: list[date]) -> list[dict]:
    game_ids = [f"{i:03d}" for i in range(NUM_GAMES - 20)] + [
        "7",
        "07",
        "0",
        "",
        "0x",
        "x",
        " 7",
        None,
    ]
    rows = []
    for game_id, game_date in zip(game_ids, game_dates):
        row = {"game_id": game_id, "game_date": _random_date_string(rng, game_date)}
        for side in ("home", "away"):
            score = rng.choice(SCORES + list(range(80, 120)))
            row[f"team_id_{side}"] = rng.choice(
                [*TEAM_NAMES, HOT_TEAM_ID, HOT_TEAM_ID, None]
            )
            row[f"team_name_{side}"] = rng.choice(SCHEDULE_NAMES)
            row[f"pts_{side}"] = None if score is None else str(score)
        rows.append(row)
    return rows


def _make_aliases() -> list[dict]:
    rows = [
        ("N", "N. Owls", 1),
        ("N", "North Owls", 2),
        ("N", "North Owls", 2),
        ("Old Owls", "South Fowls", 1),
        ("Old Owls", "North Owls", 1),
        ("North Owls", "South Fowls", 0),
        ("Bears", "Unknown Bears", 1),
        (" ", "North Owls", 1),
    ]
    return [dict(zip(("alias", "team_name", "priority"), row)) for row in rows]


def _make_forecasts(rng: random.Random, game_dates: list[date]) -> list[dict]:
    rows = []
    for forecast_id in range(500):
        game_idx = rng.randrange(NUM_GAMES)
        edge_case_prob = rng.choice(
            [None, float("nan"), 55.0, -0.1, 0.0, 0.5, 0.5625, 1.0]
        )
        row = {
            "forecast_id": forecast_id,
            "issued_at": datetime(2025, 5, rng.randrange(1, 9)),
            "model_name": rng.choice(["coarse", "fine", "fine", "Ünusual/name"]),
            "game_id": rng.choice([f"{game_idx:03d}"] * 30 + [None]),
            "game_date": rng.choice([game_dates[game_idx]] * 9 + [None]),
            "home_name": rng.choice(SCHEDULE_NAMES),
            "visitor_name": rng.choice(SCHEDULE_NAMES),
            "p_home": rng.choice([rng.random(), rng.randrange(5) / 4, edge_case_prob]),
        }
        rows += [row] * rng.choice([1] * 9 + [2])
    single_game_forecast = {
        "forecast_id": 500,
        "model_name": "one game",
        "game_id": "001",
        "p_home": 0.7,
    }
    rows.append(rows[0] | single_game_forecast)
    rng.shuffle(rows)
    return rows
