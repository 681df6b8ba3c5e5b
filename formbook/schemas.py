"""Schemas and key columns for the raw feeds and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()

LOG_KEY = ["game_id", "team_id"]
PAIR_KEY = ["game_id", "home_team_id", "away_team_id"]
LISTING_KEY = ["snapshot_id", "date_pos", "game_pos"]
SIDES = ("home", "away")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns; a repeated name keeps its position and takes the last type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


DELIVERY_METADATA = build_schema(
    log_id=LONG, landed_at=UTC_TIME, season=TEXT, season_type=TEXT
)

BOX_SCORE = build_schema(
    game_id=TEXT,
    team_id=LONG,
    season_id=TEXT,
    team_name=TEXT,
    team_abbreviation=TEXT,
    team_city=TEXT,
    game_date=TEXT,
    matchup=TEXT,
    wl=TEXT,
    pts=INT,
    fgm=INT,
    fga=INT,
    fg_pct=DOUBLE,
    reb=INT,
    ast=INT,
    tov=INT,
    plus_minus=INT,
)
OPTIONAL_LOG_COLUMNS = ("team_abbreviation", "team_city")

TEAM_LOGS = build_schema(DELIVERY_METADATA, BOX_SCORE)
CLEAN_LOGS = build_schema(BOX_SCORE, game_date=DATE)

LOG_FILES = build_schema(
    file_id=LONG, landed_at=UTC_TIME, season=TEXT, season_type=TEXT, csv_text=TEXT
)

SCHEDULE_SNAPSHOTS = build_schema(
    snapshot_id=LONG, league_id=LONG, fetched_at=UTC_TIME, body=TEXT
)

# Scores are strings so non-numeric values such as "PPD" reach the labelling step instead of becoming null.
SCHEDULE_TEAM = build_schema(teamId=LONG, teamName=TEXT, score=TEXT)
SCHEDULE_GAME = build_schema(
    gameId=TEXT, homeTeam=SCHEDULE_TEAM, awayTeam=SCHEDULE_TEAM
)
SCHEDULE_DATE = build_schema(gameDate=TEXT, games=ArrayType(SCHEDULE_GAME))
SCHEDULE_DOCUMENT = build_schema(
    leagueSchedule=build_schema(gameDates=ArrayType(SCHEDULE_DATE))
)

GAMES_MASTER = build_schema(
    game_id=TEXT,
    game_date=TEXT,
    team_id_home=LONG,
    team_name_home=TEXT,
    team_id_away=LONG,
    team_name_away=TEXT,
    pts_home=TEXT,
    pts_away=TEXT,
)
STORED_MASTER = build_schema(GAMES_MASTER, game_date=DATE, snapshot_id=LONG)

TEAM_ALIASES = build_schema(alias=TEXT, team_name=TEXT, priority=INT)

FORECAST_ARCHIVE = build_schema(
    forecast_id=LONG,
    issued_at=UTC_TIME,
    model_name=TEXT,
    game_id=TEXT,
    game_date=DATE,
    home_name=TEXT,
    visitor_name=TEXT,
    p_home=DOUBLE,
)

LANDED_TABLES = {
    "team_logs": TEAM_LOGS,
    "log_files": LOG_FILES,
    "schedule_snapshots": SCHEDULE_SNAPSHOTS,
    "games_master": GAMES_MASTER,
    "team_aliases": TEAM_ALIASES,
    "forecast_archive": FORECAST_ARCHIVE,
}
