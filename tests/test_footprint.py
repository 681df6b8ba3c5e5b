"""Tests that jobs clean up temporary files and keep task sizes bounded as tables grow."""

import re
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from formbook.operators import form, joins
from formbook.operators.schedule import get_latest_usable_snapshots
from formbook.operators.slices import MIN_SLICE_ROWS_SETTING
from formbook.plans import features, master, model_studies
from formbook.sources import scratch
from formbook.sources.landed import read_team_logs
from formbook.sources.workspace import Workspace
from tests.test_plans import get_query_plan

TINY_FOREST_PARAMS = {"trees": 2, "max_depth": 2}


@pytest.fixture
def shuffles_left(spark):
    """Return a function that counts this test's shuffles still on disk, allowing time for Spark's cleanup."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def get_shuffle_ids() -> set[str]:
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    def count_remaining(expected: int) -> int:
        deadline = time.monotonic() + 5
        while (
            len(get_shuffle_ids() - initial_ids) > expected
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        return len(get_shuffle_ids() - initial_ids)

    initial_ids = get_shuffle_ids()
    return count_remaining


def test_writing_table_cleans_up_shuffle_files(spark, shuffles_left):
    counts = spark.range(1000).selectExpr("id % 100 AS team").groupBy("team").count()
    saved_dfs = Workspace(spark).write("counts", counts), scratch.materialize(
        counts, "counts"
    )
    assert shuffles_left(0) == 0
    assert all(
        sorted(df.collect()) == [(team, 10) for team in range(100)] for df in saved_dfs
    )
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) is None


def test_shuffle_cleanup_respects_session_opt_out(spark):
    spark.conf.set(scratch.SHUFFLE_CLEANUP_SETTING, "false")
    try:
        with scratch.releasing_shuffles(spark):
            assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
        assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) == "false"
    finally:
        spark.conf.unset(scratch.SHUFFLE_CLEANUP_SETTING)


@pytest.fixture
def scratch_left(spark):
    """Return a function that lists the labels of this test's scratch tables still on disk."""
    scratch_dir = Path(scratch.scratch_path(spark, "unused")).parent
    initial_paths = set(scratch_dir.glob("*"))
    return lambda: {
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - initial_paths
    }


@pytest.fixture
def scratch_plans(monkeypatch, settings):
    """Capture each scratch table's query plan by label, with auto-broadcast disabled to mimic large tables."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans[Path(path).name.rpartition("-")[0]] = get_query_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SLICE_ROWS_SETTING: "10000"}
    ):
        yield plans


def test_materialized_matrix_is_joined_without_shuffle(
    spark, awkward_data, scratch_plans, scratch_left
):
    materialized_df = features.materialize_pregame_matrix(spark, awkward_data)
    assert "Exchange" not in scratch_plans["matrix"] and scratch_left() == {"matrix"}
    expected_df = features.pregame_feature_matrix(spark, awkward_data)
    assert materialized_df.dtypes == expected_df.dtypes
    assert sorted(materialized_df.collect()) == sorted(expected_df.collect()) != []


@pytest.mark.parametrize("words, most_sorted", [(joins.BITMAP_WORDS, 250), (1, 10_000)])
def test_finds_latest_rows_without_sorting_full_history(
    spark, monkeypatch, words, most_sorted
):
    team_games = spark.range(10_000).selectExpr(
        "string(id) AS game_id",
        "id % 100 AS team_id",
        "string(nullif(id % 100, 7)) AS team_name",
        "if(id % 100 = 3 OR id % 11 = 0, NULL, date'2025-01-01' + int(id / 150)) AS game_date",
    )
    original_latest = form.latest_per_team
    input_counts = []
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    monkeypatch.setattr(
        form,
        "latest_per_team",
        lambda df: input_counts.append(df.count()) or original_latest(df),
    )
    actual = form.latest_per_team_from_stored(team_games).collect()
    assert len(actual) == 99 and sorted(actual) == sorted(
        original_latest(team_games).collect()
    )
    assert input_counts[0] <= most_sorted


@pytest.fixture
def needed_tasks(spark, awkward_data, monkeypatch):
    """Cap rows per task so the logs need more than the session's eight partitions; return the task count."""
    row_count = read_team_logs(spark, awkward_data).count()
    monkeypatch.setattr(joins, "WIDE_ROWS_PER_TASK", row_count / 10.5)
    return 11


def get_shuffle_partition_counts(plan: str) -> list[int]:
    return [int(count) for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)]


def test_rolling_form_scales_partitions_with_row_count(
    spark, awkward_data, settings, needed_tasks
):
    logs = read_team_logs(spark, awkward_data)
    sliced_rows = features.team_games_from(logs).collect()
    with settings({MIN_SLICE_ROWS_SETTING: "10000"}):
        assert get_shuffle_partition_counts(
            get_query_plan(features.team_games_from(logs))
        ) == [needed_tasks]
    with settings(
        {MIN_SLICE_ROWS_SETTING: "10000", "spark.sql.shuffle.partitions": "12"}
    ):
        assert sorted(map(str, sliced_rows)) == sorted(
            map(str, features.team_games_from(logs).collect())
        )


def test_bucket_count_scales_with_row_count_despite_few_shuffle_partitions(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(joins, "WIDE_ROWS_PER_TASK", 50)
    bucketed_df = joins.bucket_by_keys(spark.range(1000, numPartitions=4), ["id"])
    with settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}):
        ids, partition_ids = zip(
            *bucketed_df.selectExpr("id", "spark_partition_id()").collect()
        )
    assert len(set(partition_ids)) == 20 and sorted(ids) == list(range(1000))
    assert "Exchange" not in get_query_plan(
        bucketed_df.join(joins.hint_shuffle_join(bucketed_df), "id")
    )


def test_latest_snapshots_are_parsed_in_parallel(spark):
    body = '{"leagueSchedule": {"gameDates": [{"gameDate": "2025-12-02", "games": [{"gameId": "1"}]}]}}'
    snapshots = spark.range(2000, numPartitions=10).selectExpr(
        "id AS snapshot_id",
        "id % 200 AS league_id",
        "timestamp_ntz'2025-12-01' AS fetched_at",
    )
    latest_snapshots = get_latest_usable_snapshots(
        snapshots.withColumn("body", F.lit(body))
    )
    assert sorted(row.snapshot_id for row in latest_snapshots.collect()) == list(
        range(1800, 2000)
    )
    part_files = [
        file for file in latest_snapshots.inputFiles() if "latest-snapshots" in file
    ]
    rows_per_file = (
        spark.read.parquet(*part_files).groupBy("_metadata.file_name").count()
    )
    assert rows_per_file.count() >= min(4, spark.sparkContext.defaultParallelism)


def test_backtest_join_scales_partitions_with_row_count(
    spark, awkward_data, scratch_plans, needed_tasks
):
    model_studies.walk_forward_backtest(spark, awkward_data)
    assert set(get_shuffle_partition_counts(scratch_plans["matrix"])) == {needed_tasks}


def test_margin_model_join_scales_partitions_with_row_count(
    spark, awkward_data, scratch_plans, needed_tasks
):
    model_studies.evaluate_margin_model(spark, awkward_data)
    assert set(get_shuffle_partition_counts(scratch_plans["matrix"])) == {needed_tasks}
