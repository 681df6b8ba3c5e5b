"""Jobs that refresh the games master and its downstream outputs from schedule snapshots."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults, schemas
from formbook.ml.features import build_feature_matrix
from formbook.ml.metrics import quality
from formbook.ml.models import load_model, persist_model, score, train_forest
from formbook.ml.split import split_matchups, train_and_test
from formbook.operators.audits import compare_with_master
from formbook.operators.dedup import upsert_games
from formbook.operators.form import add_form
from formbook.operators.master import (
    SIDE_KEY,
    fill_gaps_from_master,
    find_duplicate_ids,
    label_games,
    build_rolling_team_rows,
)
from formbook.operators.matchups import build_model_rows, unpivot_sides
from formbook.operators.revisions import revise_sides
from formbook.operators.schedule import (
    get_completed_games,
    flatten_results,
    parse_snapshots,
)
from formbook.plans.features import read_team_lines
from formbook.plans.schedule import read_all_listings
from formbook.sources.arrivals import NewSnapshots, new_snapshots
from formbook.sources.csv_tables import scan_csv, write_csv
from formbook.sources.landed import read_games_master
from formbook.sources.scratch import materialize, materialize_all, scratch_scope
from formbook.sources.versioned import VersionedTable, read_saved
from formbook.sources.workspace import Workspace

MASTER = "master/games"
APPLIED_SNAPSHOTS = "applied/snapshots"
CLEAN_GAMES = "master/clean_games"
TEAM_GAMES = "master/team_games"
MODEL_DATA = "master/model_data"
FOREST = "master/forest"
CLEAN_GAMES_CSV = "clean_games"

_RESULTS_SCHEMA = schemas.build_schema(schemas.STORED_MASTER, listings=schemas.LONG)


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed master, its row count, and the number of games with results in the new snapshots."""

    master: DataFrame
    rows: int
    results: int


def refresh_games(workspace: Workspace, data_dir: str) -> RefreshResult:
    """Incrementally upsert results from unprocessed snapshots into the stored master.

    Only those snapshots are read and parsed, and only results newer than the stored row are written.
    """
    snapshot_log = open_snapshot_log(workspace, APPLIED_SNAPSHOTS)
    is_first_run = not workspace.has(MASTER)
    pending = new_snapshots(
        workspace.spark, data_dir, None if is_first_run else snapshot_log.read()
    )
    with scratch_scope(workspace.spark):
        refresh = merge_results(
            workspace, data_dir, materialize_results(workspace.spark, pending)
        )
    # Checkpoint last: if the run fails earlier, the same snapshots are replayed, which is idempotent.
    if is_first_run or not pending.ids.isEmpty():
        snapshot_log.merge(pending.ids)
    return refresh


def open_snapshot_log(workspace: Workspace, name: str) -> VersionedTable:
    """Open the table that tracks which snapshot ids a job has processed."""
    return workspace.table(
        name, schemas.build_schema(snapshot_id=schemas.LONG), ["snapshot_id"]
    )


def materialize_results(spark: SparkSession, snapshots: NewSnapshots) -> DataFrame:
    """Parse snapshots and materialize the output of ``get_latest_results`` as a scratch table."""
    batches = snapshots.batches()
    results = (
        get_latest_results(flatten_results(parse_snapshots(batch))) for batch in batches
    )
    materialized = materialize_all(spark, results, _RESULTS_SCHEMA, "results")
    if snapshots.in_files:
        return materialize(_latest_per_game(materialized, ["snapshot_id"]), "results")
    return materialized


def merge_results(
    workspace: Workspace, data_dir: str, results: DataFrame
) -> RefreshResult:
    """Upsert one result per game into the stored master.

    The first run bootstraps from the raw master, or from an empty table if there is none.
    """
    table = workspace.table(
        MASTER, schemas.STORED_MASTER, ["game_id"], ["snapshot_id"], ["game_id"]
    )
    result_count = results.count()
    if table.exists():
        rows_before = workspace.note(MASTER).get("rows") or table.read().count()
        rows_after = (
            _merge_newer(table, results, rows_before) if result_count else rows_before
        )
        master = table.read()
    else:
        master = _read_landed_master(workspace.spark, data_dir)
        rows_before = master.count()
        if result_count:
            table.replace(upsert_games(master, results, table.order))
            master = table.read()
        rows_after = master.count()
    workspace.report(
        "upsert_games_master",
        rows_before=rows_before,
        results=result_count,
        rows_after=rows_after,
    )
    return RefreshResult(master, rows_after, result_count)


def _merge_newer(table: VersionedTable, results: DataFrame, row_count: int) -> int:
    """Upsert the results that are newer than the stored rows and return the new row count."""
    existing = table.read_matching(results.select("game_id"))
    old_version = F.struct("snapshot_id").alias("old")
    joined = results.join(existing.select("game_id", old_version), "game_id", "left")
    is_stale = (F.col("snapshot_id") <= F.col("old.snapshot_id")).eqNullSafe(True)
    upserts = materialize(joined.filter(~is_stale), "newer-results")
    upsert_count, update_count = upserts.agg(F.count("*"), F.count("old")).first()
    if upsert_count:
        table.merge(upserts, note={"rows": row_count + upsert_count - update_count})
    return row_count + upsert_count - update_count


def load_master(spark: SparkSession, data_dir: str, master: str | None) -> DataFrame:
    """Read the master saved at the path ``master``, or the raw master if no path is given."""
    return read_saved(spark, master) if master else read_games_master(spark, data_dir)


def get_latest_results(listings: DataFrame) -> DataFrame:
    """Return each game's latest result in the stored master schema, with its count of listed results."""
    results = get_completed_games(listings).withColumn("listings", F.lit(1))
    return _latest_per_game(results, schemas.LISTING_KEY)


def _latest_per_game(results: DataFrame, order: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*schemas.STORED_MASTER.names[1:]), F.struct(*order))
    aggregated = results.groupBy("game_id").agg(
        latest.alias("last"), F.sum("listings").alias("listings")
    )
    return aggregated.select("game_id", "last.*", "listings")


def _read_landed_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_games_master(spark, data_dir).withColumn(
        "snapshot_id", F.lit(None).cast("bigint")
    )


def _build_refreshed_master(spark: SparkSession, data_dir: str) -> DataFrame:
    results = get_completed_games(read_all_listings(spark, data_dir))
    return upsert_games(
        _read_landed_master(spark, data_dir), results, schemas.LISTING_KEY
    )


def upsert_games_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert completed games into the stored master so late corrections overwrite earlier results.

    ``snapshot_id`` identifies each row's source snapshot and is null for rows never updated.
    """
    return refresh_games(Workspace(spark, output_dir), data_dir).master


def label_clean_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    master: str | None = None,
) -> DataFrame:
    """Label a master's completed games and save them as CSV in ``clean_games``.

    ``master`` is the path of a saved master, such as ``OUTPUT/master/games``; the default is the raw master.
    """
    return export_clean_games(
        Workspace(spark, output_dir), load_master(spark, data_dir, master)
    )


def export_clean_games(workspace: Workspace, master: DataFrame) -> DataFrame:
    """Write a master's labelled games as CSV and return a DataFrame over the written files."""
    clean_games = label_games(master)
    path = workspace.path(CLEAN_GAMES_CSV)
    write_csv(clean_games, path)
    return scan_csv(workspace.spark, path, clean_games.schema)


def unpivot_game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each labelled game in the raw master into one row per team."""
    return unpivot_sides(label_games(read_games_master(spark, data_dir)))


def refresh_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the master, label its games and compute rolling team points, saving all under ``master``.

    Later runs recompute only the rows affected by master changes since the last successful run,
    so a rerun recovers from an interrupted run and a run with no new data writes nothing.
    """
    workspace = Workspace(spark, output_dir)
    master = refresh_games(workspace, data_dir).master
    source_revision = workspace.note(TEAM_GAMES).get(MASTER)
    if source_revision and source_revision != workspace.revision(MASTER):
        with suppress(FileNotFoundError):
            _propagate_changes(workspace, source_revision)
    return _save_team_rows(workspace, master)


def _propagate_changes(workspace: Workspace, source_revision: str) -> None:
    """Apply master changes since ``source_revision`` to the clean games and team rows.

    Nothing is updated if that revision no longer exists or the master has since been overwritten.
    """
    master = VersionedTable.open(workspace.spark, workspace.path(MASTER))
    if (changes := master.changed_since(source_revision)) is None:
        return
    changed_games = materialize(changes, "changed-games")
    lineage = {MASTER: workspace.revision(MASTER)}
    old_games = materialize(
        label_games(master.read_matching(changed_games, as_of=source_revision)),
        "old-games",
    )
    new_games = materialize(
        label_games(master.read_matching(changed_games)), "new-games"
    )
    workspace.updatable(CLEAN_GAMES, ["game_id"], ["game_id"]).merge(
        new_games, replacing=changed_games, note=lineage
    )

    removed = materialize(unpivot_sides(old_games.subtract(new_games)), "removed-sides")
    added = materialize(unpivot_sides(new_games.subtract(old_games)), "added-sides")
    team_table = workspace.updatable(TEAM_GAMES, SIDE_KEY, ["team_id"])
    histories = team_table.read_matching(removed.union(added).select("team_id"))
    team_table.merge(
        revise_sides(histories, removed, added), removed.select(SIDE_KEY), lineage
    )


def _save_team_rows(workspace: Workspace, master: DataFrame) -> DataFrame:
    clean_games = _save_derived_table(
        workspace, CLEAN_GAMES, lambda: label_games(master)
    )
    return _save_derived_table(
        workspace, TEAM_GAMES, lambda: build_rolling_team_rows(clean_games)
    )


def save_matchups(workspace: Workspace, master: DataFrame) -> DataFrame:
    """Save a refreshed master's clean games, team rows and matchups, and return the matchups."""
    team_rows = _save_team_rows(workspace, master)
    return _save_derived_table(
        workspace, MODEL_DATA, lambda: build_model_rows(team_rows)
    )


def _save_derived_table(
    workspace: Workspace, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    lineage = {MASTER: workspace.revision(MASTER)}
    if lineage[MASTER] and workspace.note(name) == lineage:
        return workspace.read(name)
    return workspace.write(name, build(), note=lineage)


def split_holdout(model_data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split saved matchups into training and test sets."""
    return train_and_test(split_matchups(build_feature_matrix(model_data)))


def refresh_and_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = defaults.FOREST_TREES,
    max_depth: int = defaults.FOREST_DEPTH,
) -> DataFrame:
    """Refresh the master and team form, then retrain a random forest on rolling points and save it.

    Returns one row of counts and holdout metrics. If the master and the hyperparameters
    are unchanged, the saved model is reused and evaluated instead.
    """
    workspace = Workspace(spark, output_dir)
    refresh = refresh_games(workspace, data_dir)
    model_data = save_matchups(workspace, refresh.master)
    train, test = split_holdout(model_data)

    model_path = workspace.path(FOREST)
    lineage = {
        MASTER: workspace.revision(MASTER),
        "trees": trees,
        "max_depth": max_depth,
    }
    if workspace.note(FOREST) == lineage:
        forest = load_model(spark, model_path)
    else:
        forest = train_forest(train, num_trees=trees, max_depth=max_depth)
        persist_model(spark, forest, model_path, lineage)

    game_count = F.lit(model_data.count()).cast("bigint")
    return quality(
        score(forest, test).withColumn("model_name", F.lit("forest"))
    ).select(
        F.lit(refresh.rows).cast("bigint").alias("master_rows"),
        game_count.alias("clean_games"),
        (game_count - F.col("games")).alias("train_rows"),
        F.col("games").alias("test_rows"),
        F.col("positives").alias("test_home_wins"),
        "accuracy",
        "auc",
    )


def repair_master_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate games that appear twice in the raw master because an id lost its leading zeros.

    Writes ``repaired_master``, plus ``removed_games`` with each dropped row and the id that was retained.
    """
    return save_repaired_master(
        Workspace(spark, output_dir), read_games_master(spark, data_dir)
    )


def save_repaired_master(workspace: Workspace, master: DataFrame) -> DataFrame:
    """Save the deduplicated master, keeping each game's longest id, and export the dropped rows."""
    games = find_duplicate_ids(master)
    is_canonical = F.col("game_id") == F.col("kept_id")
    workspace.export("removed_games", games.filter(~is_canonical).drop("stored_rows"))
    return workspace.write(
        "repaired_master", games.filter(is_canonical).drop("kept_id")
    )


def merged_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling points and rest days over the logs, backfilled with schedule results."""
    clean_games = label_games(_build_refreshed_master(spark, data_dir))
    merged = materialize(
        fill_gaps_from_master(read_team_lines(spark, data_dir), clean_games), "merged"
    )
    rolling_columns = [
        f"pts_roll_{window_size}" for window_size in defaults.MEAN_WINDOWS
    ]
    return add_form(merged).select(*merged.columns, *rolling_columns, "rest_days")


def reconcile_logs_with_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logs with the refreshed master per game and report mismatches."""
    return compare_with_master(
        read_team_lines(spark, data_dir), _build_refreshed_master(spark, data_dir)
    )
