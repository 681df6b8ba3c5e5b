"""Streaming jobs for the schedule snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults
from formbook.ml.features import materialize_feature_matrix
from formbook.ml.models import has_model, load_model, persist_model, score, train_forest
from formbook.operators.form import latest_per_team
from formbook.operators.joins import bucket_by_keys
from formbook.operators.matchups import build_model_rows
from formbook.operators.schedule import (
    flatten_results,
    get_latest_usable_snapshots,
    parse_snapshots,
    get_upcoming_listings,
)
from formbook.operators.scoring import add_picks, build_scoring_rows
from formbook.plans.features import TEAM_GAMES, load_feature_table
from formbook.plans.master import get_latest_results
from formbook.schemas import (
    DATE,
    DOUBLE,
    INT,
    LISTING_KEY,
    LONG,
    STORED_MASTER,
    TEXT,
    build_schema,
)
from formbook.sources.landed import read_aliases, repartition_documents
from formbook.sources.scratch import materialize, scratch_scope
from formbook.sources.workspace import Workspace
from formbook.streaming.runner import read_stream, process_available_batches

SCORED_LEAGUES_SCHEMA = build_schema(league_id=LONG, snapshot_id=LONG)
LEAGUE_PREDICTIONS_SCHEMA = build_schema(
    snapshot_id=LONG,
    date_pos=INT,
    game_pos=INT,
    league_id=LONG,
    game_date=DATE,
    visitor=TEXT,
    home=TEXT,
    home_win_pct=DOUBLE,
    predicted_winner=TEXT,
)


def stream_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert game results into a master table in ``master_upsert``, using only schedule snapshots."""
    workspace = Workspace(spark, output_dir)
    master_table = workspace.table(
        "master_upsert/games", STORED_MASTER, ["game_id"], ["snapshot_id"]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        master_table.merge(
            get_latest_results(
                flatten_results(parse_snapshots(repartition_documents(batch_df)))
            )
        )

    stream = read_stream(spark, data_dir, "schedule_snapshots", files_per_batch)
    process_available_batches(stream, workspace, "master_upsert", process_batch)
    return master_table.read()


def stream_schedule_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    trees: int = defaults.FOREST_TREES,
    max_depth: int = defaults.FOREST_DEPTH,
) -> DataFrame:
    """Replace a league's predictions in ``schedule_scoring`` whenever a newer schedule arrives.

    Games on or after the fetch date count as upcoming. The ``team_games`` table and this job's
    own random forest model are built if missing, and loaded before the stream starts.
    """
    workspace = Workspace(spark, output_dir)
    team_games = load_feature_table(workspace, data_dir, TEAM_GAMES)
    model_path = workspace.path("schedule_scoring", "forest")
    if not has_model(spark, model_path):
        with scratch_scope(spark):
            feature_matrix = materialize_feature_matrix(
                build_model_rows(bucket_by_keys(team_games, ["game_id"]))
            )
            persist_model(
                spark,
                train_forest(feature_matrix, num_trees=trees, max_depth=max_depth),
                model_path,
            )

    model = load_model(spark, model_path)
    latest_team_games = materialize(latest_per_team(team_games), "latest-team-games")
    aliases = read_aliases(spark, data_dir)
    leagues_table = workspace.table(
        "schedule_scoring/leagues", SCORED_LEAGUES_SCHEMA, ["league_id"]
    )
    predictions_table = workspace.table(
        "schedule_scoring/predictions",
        LEAGUE_PREDICTIONS_SCHEMA,
        LISTING_KEY,
        lookup=["league_id"],
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        scored_leagues = leagues_table.read().withColumnRenamed(
            "snapshot_id", "scored_id"
        )
        is_newer = F.col("scored_id").isNull() | (
            F.col("snapshot_id") > F.col("scored_id")
        )
        new_snapshots = (
            batch_df.join(scored_leagues, "league_id", "left")
            .filter(is_newer)
            .drop("scored_id")
        )
        latest_snapshots = materialize(
            get_latest_usable_snapshots(new_snapshots), "newest-snapshots"
        )
        upcoming_games = materialize(
            get_upcoming_listings(latest_snapshots, F.col("fetched_at")), "upcoming"
        )
        predictions = add_picks(
            score(model, build_scoring_rows(upcoming_games, latest_team_games, aliases))
        )
        # Save predictions before marking the league as scored, so a replay recomputes them after a failure.
        predictions_table.merge(
            predictions, replacing=latest_snapshots.select("league_id")
        )
        leagues_table.merge(latest_snapshots)

    stream = read_stream(spark, data_dir, "schedule_snapshots", files_per_batch)
    process_available_batches(stream, workspace, "schedule_scoring", process_batch)
    return predictions_table.read()
