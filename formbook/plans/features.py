"""Jobs that build team form and matchup features from the logs."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.ml.features import build_feature_matrix, materialize_feature_matrix
from formbook.operators.columns import drop_columns
from formbook.operators.form import add_form, add_result_streaks, build_team_window
from formbook.operators.joins import (
    estimate_bucket_count,
    bucket_by_keys,
    materialize_distinct_keys,
)
from formbook.operators.latest import latest_form
from formbook.operators.logs import (
    clean_logs,
    add_side_and_win_flags,
    newest_per_game,
    normalize_values,
)
from formbook.operators.matchups import (
    add_matchup_label,
    build_model_rows,
    pair_matchups,
    rolled_statistics,
)
from formbook.operators.point_in_time import form_from_known_lines
from formbook.operators.records import compute_prior_meetings
from formbook.operators.revisions import MATCHUP_KEY, involving
from formbook.plans.ingest import CleanDataset, read_clean_dataset
from formbook.schemas import DELIVERY_METADATA, LOG_KEY
from formbook.sources.landed import read_team_logs
from formbook.sources.scratch import (
    RollingScratch,
    materialize,
    materialize_bucketed,
    scratch_scope,
)
from formbook.sources.versioned import supports_merge
from formbook.sources.workspace import Workspace

LogSource = Literal["feed", CleanDataset]

TEAM_GAMES = "team_games"
MODEL_DATA = "model_data"
TEAM_GAMES_LAYOUT = {"key": LOG_KEY, "lookup": ["team_id"]}
MODEL_DATA_LAYOUT = {"key": MATCHUP_KEY, "lookup": ["home_game_id"]}


def read_team_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest landed record per team and game, with side and win flags but no form features."""
    return add_side_and_win_flags(clean_logs(read_team_logs(spark, data_dir)))


def team_games_from(logs: DataFrame, *keep_cols: str) -> DataFrame:
    """Build team games with form features from raw logs, retaining the delivery metadata in ``keep_cols``."""
    normalized = normalize_values(logs)
    team_games = add_form(
        add_side_and_win_flags(normalized),
        build_team_window(normalized),
        dedup=newest_per_game,
    )
    return drop_columns(team_games, set(DELIVERY_METADATA.names) - set(keep_cols))


def save_team_games(workspace: Workspace, logs: DataFrame) -> DataFrame:
    """Build and save team games from raw logs, storing ``log_id`` for updates to compare against."""
    return workspace.write(TEAM_GAMES, team_games_from(logs, "log_id")).drop("log_id")


def build_team_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: LogSource = "feed",
) -> DataFrame:
    """Compute pregame form and rest features per team and game, and save them as ``team_games``.

    ``source`` is the landed feed or a clean dataset that an ingest job saved in the output directory.
    """
    workspace = Workspace(spark, output_dir)
    if source == "feed":
        return save_team_games(workspace, read_team_logs(spark, data_dir))
    team_games = add_form(
        add_side_and_win_flags(read_clean_dataset(workspace, data_dir, source))
    )
    saved = workspace.write(
        TEAM_GAMES, team_games.withColumn("log_id", F.lit(None).cast("bigint"))
    )
    return saved.drop("log_id")


def build_model_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: LogSource = "feed",
) -> DataFrame:
    """Build ``team_games``, join each game's home and away rows and save them as ``model_data``."""
    workspace = Workspace(spark, output_dir)
    build_team_games(spark, data_dir, workspace.root, source)
    return load_feature_table(workspace, data_dir, MODEL_DATA)


def load_feature_table(workspace: Workspace, data_dir: str, table: str) -> DataFrame:
    """Read ``team_games`` or ``model_data``.

    ``team_games`` is built from the feed if missing. ``model_data`` is refreshed unless it was built
    from the current revision of ``team_games``, so that training sees every update.
    """
    if not workspace.has(TEAM_GAMES):
        build_team_games(workspace.spark, data_dir, workspace.root)
    if table == TEAM_GAMES:
        return workspace.read(TEAM_GAMES).drop("log_id")
    if workspace.note(MODEL_DATA).get(TEAM_GAMES) != workspace.revision(TEAM_GAMES):
        refresh_model_data(workspace)
    return workspace.read(MODEL_DATA)


def refresh_model_data(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Sync ``model_data`` with ``team_games`` and return the affected matchups, before and after.

    The table's metadata records its source revision of ``team_games``. If every write since then was a
    merge, only the matchups for the changed keys are rebuilt. Otherwise this runs a full refresh.
    """
    stored_metadata = workspace.note(MODEL_DATA)
    metadata = {TEAM_GAMES: workspace.revision(TEAM_GAMES)}
    if stored_metadata == metadata:
        return (workspace.read(MODEL_DATA).limit(0),) * 2
    is_mergeable = supports_merge(workspace.spark, workspace.path(TEAM_GAMES))
    if stored_metadata and is_mergeable:
        team_games = workspace.updatable(TEAM_GAMES, **TEAM_GAMES_LAYOUT)
        changed_keys = team_games.changed_since(stored_metadata[TEAM_GAMES])
        if changed_keys is not None:
            return _rebuild_changed_matchups(
                workspace, materialize(changed_keys, "changed-lines"), metadata
            )

    before = workspace.read(MODEL_DATA) if stored_metadata else None
    with scratch_scope(workspace.spark):
        matchups = build_model_rows(
            bucket_by_keys(workspace.read(TEAM_GAMES).drop("log_id"), ["game_id"])
        )
        if is_mergeable:
            table = workspace.new_table(
                MODEL_DATA, matchups.schema, **MODEL_DATA_LAYOUT
            )
            table.replace(matchups, metadata, grouped=True)
        else:
            workspace.write(MODEL_DATA, matchups, note=metadata)
    after = workspace.read(MODEL_DATA)
    return after.limit(0) if before is None else before, after


def _rebuild_changed_matchups(
    workspace: Workspace, changed_keys: DataFrame, metadata: dict
) -> tuple[DataFrame, DataFrame]:
    team_games = workspace.updatable(TEAM_GAMES, **TEAM_GAMES_LAYOUT)
    model_data = workspace.updatable(MODEL_DATA, **MODEL_DATA_LAYOUT)
    game_ids = materialize_distinct_keys(changed_keys, "game_id")
    # The table is clustered by team, so scan only the key columns to find the teams in these games.
    team_game_keys = materialize(
        team_games.read_matching(game_ids).select(LOG_KEY), "game-sides"
    )
    rows = materialize(
        team_games.read_matching(team_game_keys).drop("log_id"), "game-rows"
    )
    after = materialize(involving(build_model_rows(rows), changed_keys), "new-pairs")
    existing = model_data.read_matching(game_ids.toDF("home_game_id"))
    before = materialize(involving(existing, changed_keys), "old-pairs")
    deleted_keys = before.select(MATCHUP_KEY).join(after, MATCHUP_KEY, "left_anti")
    model_data.merge(after, replacing=deleted_keys, note=metadata)
    return before, after


def build_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of ``model_data`` without saving them.

    Both sides of the self-join share one shuffle, and only the columns that a job uses are computed.
    """
    logs = read_team_logs(spark, data_dir)
    return build_model_rows(team_games_from(logs), logs.count())


def materialize_pregame_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rows of ``pregame_feature_matrix`` as a scratch table, keeping disk usage low.

    Rolling form is computed once and written directly to buckets by game, which are deleted after the join.
    """
    logs = read_team_logs(spark, data_dir)
    scratch = RollingScratch(spark)
    team_games = team_games_from(logs)
    form = team_games.drop(
        *rolled_statistics(team_games), "team_name", "game_date", "prev_game_date"
    )
    with scratch.step():
        form = materialize_bucketed(
            form, "game_id", "buckets", estimate_bucket_count(spark, logs.count())
        )
    with scratch.step():
        return materialize_feature_matrix(build_model_rows(form))


def pregame_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matchup's label and only the features that were known before the game."""
    return build_feature_matrix(build_matchups(spark, data_dir))


def latest_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest team game for each team name, used as the input to scoring."""
    return latest_form(read_team_lines(spark, data_dir))


def form_as_known_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time form from records landed before game day, to avoid leakage in backtests."""
    return form_from_known_lines(read_team_logs(spark, data_dir))


def consecutive_result_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's winning or losing streak before each game."""
    results = read_team_lines(spark, data_dir).select(*LOG_KEY, "game_date", "team_win")
    return add_result_streaks(
        results, build_team_window(normalize_values(read_team_logs(spark, data_dir)))
    )


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two teams' head-to-head record before each matchup."""
    matchups = add_matchup_label(pair_matchups(read_team_lines(spark, data_dir)))
    return compute_prior_meetings(matchups)
