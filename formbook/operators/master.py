"""Merge results into the games master, label its games and track their revision history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.columns import numeric_columns
from formbook.operators.dedup import BATCH_NO, dedup_keep_last, union_batches
from formbook.operators.filters import filter_completed
from formbook.operators.form import rolling_means, build_team_window
from formbook.operators.matchups import home_win_from_scores, unpivot_sides
from formbook.operators.slices import sliced_window
from formbook.schemas import GAMES_MASTER, LOG_KEY
from formbook.sources.scratch import materialize

# A game gets a new version when one of these changes.
TRACKED_COLUMNS = ("game_date", "team_id_home", "team_id_away", "pts_home", "pts_away")
# The key includes home_away_flag because a team can be listed against itself.
SIDE_KEY = ["team_id", "game_id", "home_away_flag"]


def label_games(master: DataFrame) -> DataFrame:
    """Return completed games with numeric scores and the ``home_win`` label."""
    return home_win_from_scores(filter_completed(master).select(GAMES_MASTER.names))


def build_rolling_team_rows(clean_games: DataFrame) -> DataFrame:
    """Unpivot each labelled game into two team rows with pre-game rolling means."""
    return add_side_rolling_means(unpivot_sides(clean_games))


def add_side_rolling_means(team_games: DataFrame) -> DataFrame:
    """Add the rolling means of every ``stat_`` column to per-team game rows."""
    team_window = build_team_window(team_games, tie_breakers=SIDE_KEY[1:])
    return rolling_means(
        team_games, numeric_columns(team_games, prefix="stat_"), timeline=team_window
    )


def fill_gaps_from_master(lines: DataFrame, clean_games: DataFrame) -> DataFrame:
    """Return one row per team and game, preferring the logs and falling back to the games master."""
    master_rows = (
        unpivot_sides(clean_games)
        .filter(F.col("team_id").isNotNull())
        .withColumns({"origin": F.lit("master"), "pts": F.col("stat_pts")})
    )
    log_rows = lines.withColumns(
        {"origin": F.lit("logs"), "pts": F.col("pts").cast("double")}
    )
    # For a team listed against itself, the home row is kept because "home" sorts after "away".
    order_by = [BATCH_NO, "home_away_flag"]
    return dedup_keep_last(
        union_batches([master_rows, log_rows]), LOG_KEY, order_by
    ).select(*LOG_KEY, "origin", "game_date", "team_win", "pts")


def find_duplicate_ids(master: DataFrame) -> DataFrame:
    """Add each game's canonical id (``kept_id``) and row count (``stored_rows``) to its rows.

    All-digit ids that differ only in leading zeros identify the same game; the longest is canonical.
    """
    game_id = F.col("game_id")
    normalized = master.withColumn(
        "_game", F.regexp_replace(game_id, r"\A(?=\d++\z)0+(?=\d)", "")
    )
    duplicates = (
        normalized.groupBy("_game")
        .agg(
            F.max(F.length(game_id)).alias("_longest"),
            F.count("*").alias("stored_rows"),
        )
        .filter(F.col("stored_rows") > 1)
    )
    return normalized.join(materialize(duplicates, "id-twins"), "_game", "left").select(
        *master.columns,
        F.coalesce("stored_rows", F.lit(1)).alias("stored_rows"),
        F.coalesce(F.lpad("_game", F.col("_longest"), "0"), game_id).alias("kept_id"),
    )


def build_revision_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of listed games, using fetch times as the validity bounds."""
    listings_with_id = listings.filter(F.col("game_id").isNotNull())
    game_snapshots = dedup_keep_last(
        listings_with_id, ["game_id", "snapshot_id"], ["date_pos", "game_pos"]
    )
    game_snapshots = materialize(
        game_snapshots.select("game_id", "snapshot_id", "fetched_at", *TRACKED_COLUMNS),
        "sightings",
    )
    game_window = sliced_window(game_snapshots, ["game_id"], [F.col("snapshot_id")])
    state = F.struct(*TRACKED_COLUMNS)
    changes = game_window.with_neighbours(
        game_snapshots,
        lambda window: {"changed": ~state.eqNullSafe(F.lag(state).over(window))},
        before=1,
    ).filter("changed")
    if game_window.cuts:
        changes = materialize(changes, "game-changes")
    versions = game_window.with_neighbours(
        changes, lambda window: {"valid_to": F.lead("fetched_at").over(window)}, after=1
    )
    return game_window.row_number(versions, "version_no").select(
        "game_id",
        F.col("version_no").cast("int"),
        "snapshot_id",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        *TRACKED_COLUMNS,
    )
