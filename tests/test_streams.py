"""Streams converge to the batch result regardless of arrival order, micro-batch boundaries or restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from formbook.catalog import JOBS
from formbook.sources.landed import read_table, table_path
from formbook.sources.versioned import VersionedTable
from formbook.streaming.logs import stream_matchup_pairing, stream_team_form
from formbook.streaming.schedule import stream_master_upsert, stream_schedule_scoring
from tests.comparison import assert_same_table, run_reference_sql
from tests.feeds import (
    generate_dirty_feeds,
    append_landing_file,
    write_snapshot_files,
    make_schedule_body,
    write_feeds,
)

SOURCE_TABLE_BY_STREAM = {
    "stream_log_ingest": "team_logs",
    "stream_team_form": "team_logs",
    "stream_matchup_pairing": "team_logs",
    "stream_feed_health": "team_logs",
    "stream_master_upsert": "schedule_snapshots",
    "stream_forecast_accuracy": "forecast_archive",
}
ALL_STREAMS = SOURCE_TABLE_BY_STREAM | {"stream_schedule_scoring": "schedule_snapshots"}
PARTITION_COLUMN_BY_TABLE = {
    "team_logs": "season",
    "schedule_snapshots": "league_id",
    "forecast_archive": "model_name",
}


def run_until_first_merge(monkeypatch, job):
    """Fail a stream after it writes part of a micro-batch but before it commits the checkpoint."""
    original_merge = VersionedTable.merge

    def merge_and_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "merge", merge_and_fail)
        job()


@pytest.mark.parametrize(
    "job, before, after", [(stream_team_form, 2, 1), (stream_matchup_pairing, 1, 0)]
)
def test_correction_can_delete_stored_row(spark, tmp_path, job, before, after):
    base_log = {"game_id": "1", "game_date": "2025-11-01", "matchup": "A @ B"}
    home_log = {**base_log, "log_id": 1, "team_id": 1, "matchup": "B vs. A"}
    append_landing_file(
        tmp_path, "team_logs", [home_log, {**base_log, "log_id": 2, "team_id": 2}]
    )
    assert job(spark, str(tmp_path), str(tmp_path / "out")).count() == before
    append_landing_file(
        tmp_path,
        "team_logs",
        [{**base_log, "log_id": 3, "team_id": 1, "game_date": "postponed"}],
    )
    assert job(spark, str(tmp_path), str(tmp_path / "out")).count() == after


def test_scoring_uses_latest_valid_schedule_per_league(spark, tmp_path, monkeypatch):
    data_dir = write_feeds(
        tmp_path, **{**generate_dirty_feeds(), "schedule_snapshots": None}
    )

    def make_snapshot(snapshot_id, league_id, game_date, *away_teams):
        games = [
            {"homeTeam": {"teamName": "Owls"}, "awayTeam": {"teamName": name}}
            for name in away_teams
        ]
        response = {
            "fetched_at": datetime(2025, 11, 20, 18),
            "body": make_schedule_body((game_date, games)),
        }
        return {"snapshot_id": snapshot_id, "league_id": league_id, **response}

    def run_scoring():
        return stream_schedule_scoring(spark, data_dir, str(tmp_path / "out")).collect()

    today, yesterday = "2025-11-20", "2025-11-19"
    initial_snapshots = [
        make_snapshot(10 + league, league, today, "Guests", "Foxes", "Bears")
        for league in (1, 2, 3, 4)
    ]
    append_landing_file(tmp_path, "schedule_snapshots", initial_snapshots)
    initial_predictions = {(game.visitor, game.home_win_pct) for game in run_scoring()}
    assert len(initial_predictions) == 2

    newer = make_snapshot(21, 1, today, "Foxes")
    stale = make_snapshot(2, 2, today, "Fowls")
    invalid = make_snapshot(23, 3, "TBD", "Fowls")
    all_played = make_snapshot(24, 4, yesterday, "Fowls")
    append_landing_file(
        tmp_path, "schedule_snapshots", [newer, stale, invalid, all_played]
    )
    run_until_first_merge(monkeypatch, run_scoring)
    games = run_scoring()
    assert sorted(game.snapshot_id for game in games) == [12, 12, 13, 13, 21]
    assert {(game.visitor, game.home_win_pct) for game in games} == initial_predictions


def run_stream(spark, name, data_dir):
    options = {"trees": 3} if name == "stream_schedule_scoring" else {}
    return JOBS[name](spark, data_dir, **options).toArrow()


@pytest.mark.parametrize("name", ALL_STREAMS)
def test_partitioned_and_unpartitioned_sources_give_same_result(
    spark, awkward_data, tmp_path, name
):
    table_name = ALL_STREAMS[name]
    data_dir = write_feeds(tmp_path, **{**generate_dirty_feeds(), table_name: None})
    source_df = read_table(spark, awkward_data, table_name)
    source_df.write.partitionBy(PARTITION_COLUMN_BY_TABLE[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    expected = run_stream(spark, name, awkward_data)
    assert len(expected) > 0
    assert_same_table(run_stream(spark, name, data_dir), expected)


@pytest.mark.parametrize("name", ALL_STREAMS)
def test_missing_source_raises_file_not_found(spark, tmp_path, name):
    data_dir = write_feeds(
        tmp_path, **{**generate_dirty_feeds(), ALL_STREAMS[name]: None}
    )
    with pytest.raises(FileNotFoundError, match=ALL_STREAMS[name]):
        run_stream(spark, name, data_dir)


def test_master_upsert_streams_from_snapshot_files(spark, awkward_data, tmp_path):
    snapshots = generate_dirty_feeds()["schedule_snapshots"]
    for batch in (snapshots[8:], snapshots[:8]):
        write_snapshot_files(tmp_path, batch)
        master_df = stream_master_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_table(
        master_df.toArrow(), run_reference_sql(awkward_data, "stream_master_upsert")
    )
