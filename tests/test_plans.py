"""Tests that physical plans are suitable for large and skewed datasets."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formbook.operators import joins
from formbook.operators.form import add_form
from formbook.operators.joins import lookup
from formbook.operators.names import resolve_substring
from formbook.operators.slices import MIN_SLICE_ROWS_SETTING
from formbook.plans import features, forecasts, ingest, log_reports, names, schedule
from formbook.sources.landed import read_team_logs, scan_game_logs
from formbook.streaming.schedule import stream_schedule_scoring
from tests.feeds import write_feeds


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def nodes(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        features.latest_team_features,
        features.form_as_known_then,
        forecasts.compare_forecast_models,
        ingest.log_file_report,
        log_reports.replay_ingest_windows,
        names.resolve_schedule_names,
    ],
)
def test_plan_has_no_python_udf_nested_loop_join_or_single_partition(
    spark, awkward_data, job
):
    plan = get_query_plan(job(spark, awkward_data))
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


def test_all_form_columns_share_one_shuffle_sort_and_window(
    spark, awkward_data, settings
):
    lines_df = features.read_team_lines(spark, awkward_data)
    with settings({MIN_SLICE_ROWS_SETTING: "10000"}):
        form_nodes = nodes(add_form(lines_df))
        baseline_nodes = nodes(lines_df)
    for node in ("Exchange", "Sort", "Window"):
        assert form_nodes.count(node) == baseline_nodes.count(node) + 1


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, awkward_data):
    plan = get_query_plan(log_reports.unpaired_games_audit(spark, awkward_data))
    assert "row_number(), 1, Partial" in plan
    assert (
        "struct<log_id:bigint,game_id:string,team_id:bigint,matchup:string,wl:string>"
        in plan
    )


def test_log_scan_prunes_season_partitions(spark, awkward_data, tmp_path):
    logs_df = read_team_logs(spark, awkward_data)
    logs_df.write.partitionBy("season").parquet(f"{tmp_path}/team_logs.parquet")
    filtered_df = scan_game_logs(
        spark, str(tmp_path), ["2025-26"], date(2025, 8, 1), date(2025, 12, 1)
    )
    assert re.search(
        r"PartitionFilters: .*season#\d+ = 2025-26", get_query_plan(filtered_df)
    )
    assert "EqualTo(season_type,Regular Season)" in get_query_plan(filtered_df)
    assert filtered_df.select("season").distinct().collect() == [("2025-26",)]


def test_valid_schedule_is_parsed_once(spark, awkward_data):
    plan = get_query_plan(
        schedule.flatten_schedule_snapshots(spark, awkward_data).dropna()
    )
    assert plan.count("from_json(StructField(values,ArrayType(StructType") == 1


def test_substring_matching_needs_no_broadcast(table, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        names_df = table("schedule_name string", [("a",)])
        teams_df = table("team_name string", [("b",)])
        matches_df = resolve_substring(names_df, teams_df)
        assert not re.search("Broadcast|Cartesian", get_query_plan(matches_df))


def test_lookup_uses_skew_join_for_hot_key(spark, settings):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id % 999) AS key", "id"
    )
    with settings(skew_join_conf):
        joined_df = lookup(
            df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"], "left"
        )
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in get_query_plan(joined_df)


def test_point_in_time_form_does_not_broadcast_unbounded_tables(spark, awkward_data):
    assert "BroadcastExchange" not in nodes(
        features.form_as_known_then(spark, awkward_data)
    )


def test_deduplication_and_form_share_one_shuffle(spark, awkward_data, settings):
    with settings({MIN_SLICE_ROWS_SETTING: "10000"}):
        team_games_df = features.team_games_from(read_team_logs(spark, awkward_data))
    assert nodes(team_games_df).count("Exchange") == 1


def test_date_correction_moves_row_between_slices_of_skewed_team(
    spark, tmp_path, settings
):
    logs = [
        {
            "log_id": i,
            "game_id": str(i % 200),
            "team_id": 0 if i % 5 else i % 20,
            "pts": i,
        }
        | {"game_date": f"2025-{1 + i % 12:02d}-{1 + i % 28:02d}"}
        for i in range(400)
    ]
    data_dir = write_feeds(tmp_path, team_logs=logs + logs[::7])
    with settings({MIN_SLICE_ROWS_SETTING: "50"}):
        actual = features.team_games_from(read_team_logs(spark, data_dir)).collect()
        expected = add_form(features.read_team_lines(spark, data_dir)).collect()
    assert len(actual) == 200 and sorted(actual) == sorted(expected)


@pytest.fixture
def saving_shuffles(monkeypatch, settings):
    """Record the shuffle count of each table's first full write, with auto-broadcast disabled."""
    shuffle_counts = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        if path.endswith("-full"):
            shuffle_counts.setdefault(
                path.split("/")[-2], nodes(writer._df).count("Exchange")
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SLICE_ROWS_SETTING: "10000"}
    ):
        yield shuffle_counts


def test_saved_team_games_are_paired_without_a_shuffle(
    spark, awkward_data, saving_shuffles
):
    model_data_df = features.build_model_data(spark, awkward_data)
    assert saving_shuffles["model_data"] == 0
    assert (
        model_data_df.count()
        == features.build_matchups(spark, awkward_data).count()
        > 0
    )


def test_each_row_is_bucketed_once_when_tasks_share_an_input_split(spark, monkeypatch):
    monkeypatch.setattr(joins, "WIDE_ROWS_PER_TASK", 20)
    df = spark.range(100, numPartitions=2).selectExpr("id", "nullif(id % 30, 0) AS key")
    bucketed_df = joins.bucket_by_keys(df, ["key"])
    assert sorted(bucketed_df.collect()) == df.collect()
    assert (
        bucketed_df.join(joins.hint_shuffle_join(bucketed_df), "key").count()
        == df.join(df, "key").count()
    )


def test_scoring_stream_cleans_up_training_table(spark, awkward_data):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/matrix-*"))
    assert not stream_schedule_scoring(
        spark, awkward_data, trees=2, max_depth=1
    ).isEmpty()
    assert set(checkpoint_dir.glob("*/matrix-*")) == paths_before
