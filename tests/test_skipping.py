"""Batches read a small fraction of stored bytes, skip already processed response bodies, and miss no rows."""

import random
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from formbook import schemas
from formbook.plans import master
from formbook.plans.schedule import upcoming_schedule
from formbook.sources import files, skipping
from formbook.sources.skipping import WantedKeys
from formbook.sources.versioned import BUCKETS_SETTING, VersionedTable
from formbook.sources.workspace import Workspace
from tests.comparison import assert_same_table, run_reference_sql
from tests.feeds import generate_dirty_feeds, write_snapshot_files, write_feeds

NUM_GAMES = 600_000
# Vectored reads bypass Hadoop's byte counters, and a 64 KB read-ahead would dominate on these small files.
EXACT_READ_OPTIONS = {
    "parquet.hadoop.vectored.io.enabled": False,
    "fs.file.impl.disable.cache": True,
    "io.file.buffer.size": 512,
}


@contextmanager
def bytes_read(spark):
    """Yield a list that, on exit, holds the number of bytes read from files inside the block."""

    def get_total_bytes_read() -> int:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    for setting in EXACT_READ_OPTIONS.items():
        spark.conf.set(*setting)
    byte_counts, baseline = [], get_total_bytes_read()
    try:
        yield byte_counts
        byte_counts.append(get_total_bytes_read() - baseline)
    finally:
        for name in EXACT_READ_OPTIONS:
            spark.conf.unset(name)


def games(ids_df, snapshot_id: int):
    """Generate synthetic master rows whose game IDs increase over time, as in real feeds."""
    side_exprs = [
        expression.format(side=side, no=side_index)
        for side_index, side in enumerate(schemas.SIDES)
        for expression in (
            "pmod(xxhash64(id, {no}), 500) AS team_id_{side}",
            "concat('Club ', pmod(xxhash64(id, {no}), 500)) AS team_name_{side}",
            "string(80 + pmod(hash(id, {no}), 40)) AS pts_{side}",
        )
    ]
    date_expr = "date_from_unix_date(int(id / 400)) AS game_date"
    game_id_expr = "lpad(id, 12, '0') AS game_id"
    return ids_df.selectExpr(
        game_id_expr, date_expr, f"{snapshot_id}L AS snapshot_id", *side_exprs
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> VersionedTable:
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("history")))
    spark.conf.set(BUCKETS_SETTING, 2)
    master_table = workspace.table(
        master.MASTER, schemas.STORED_MASTER, ["game_id"], ["snapshot_id"], ["game_id"]
    )
    spark.conf.unset(BUCKETS_SETTING)
    master_table.replace(games(spark.range(NUM_GAMES), 1), note={"rows": NUM_GAMES})
    return master_table


def measure_read_fraction(
    versioned_table: VersionedTable, keys_df
) -> tuple[float, list[int]]:
    with bytes_read(versioned_table.spark) as byte_counts:
        matched_rows = versioned_table.read_matching(keys_df).collect()
    read_fraction = byte_counts[0] / files.total_bytes(
        versioned_table.spark, versioned_table.root
    )
    return read_fraction, sorted(int(row.game_id) for row in matched_rows)


def test_byte_counter_measures_full_scan(spark, history):
    with bytes_read(spark) as byte_counts:
        history.read().write.format("noop").mode("overwrite").save()
    assert byte_counts[0] > 0.75 * files.total_bytes(spark, history.root)


@pytest.mark.parametrize(
    "recent", [skipping.LISTED_KEYS - 6, 5_000], ids=["listed keys", "ranges"]
)
def test_lookup_of_recent_and_corrected_games_skips_most_data(history, table, recent):
    game_ids = sorted(
        [
            0,
            *random.Random(0).sample(range(NUM_GAMES // 2), 5),
            *range(NUM_GAMES - recent, NUM_GAMES),
        ]
    )
    read_fraction, matched_ids = measure_read_fraction(
        history, table("game_id string", [(f"{i:012d}",) for i in game_ids])
    )
    assert matched_ids == game_ids and read_fraction < 0.15


def test_lookup_of_scattered_team_ids_skips_most_data(spark, tmp_path):
    logs_df = games(spark.range(NUM_GAMES), 1).selectExpr(
        "*", "xxhash64(bigint(game_id) % 6000) AS team_id"
    )
    logs_table = VersionedTable(
        spark,
        str(tmp_path),
        logs_df.schema,
        schemas.LOG_KEY,
        lookup=["team_id"],
        buckets=2,
    )
    logs_table.replace(logs_df)
    read_fraction, matched_ids = measure_read_fraction(
        logs_table, spark.range(100).selectExpr("xxhash64(id) AS team_id")
    )
    assert (
        matched_ids == [i for i in range(NUM_GAMES) if i % 6000 < 100]
        and read_fraction < 0.25
    )


def test_daily_results_upsert_skips_most_data(spark, history):
    batch_ids_df = spark.range(NUM_GAMES - 300, NUM_GAMES + 100).union(
        spark.range(0, NUM_GAMES // 2, NUM_GAMES // 20)
    )
    workspace = Workspace(spark, history.root.removesuffix(master.MASTER))
    with bytes_read(spark) as byte_counts:
        refresh = master.merge_results(workspace, "unused", games(batch_ids_df, 2))
    assert byte_counts[0] < 0.1 * files.total_bytes(spark, history.root)
    assert dict(refresh.master.groupBy("snapshot_id").count().collect()) == {
        1: NUM_GAMES - 310,
        2: 410,
    }
    assert refresh.rows == NUM_GAMES + 100


@pytest.mark.parametrize("listed", [1_000, 20], ids=["listed keys", "ranges"])
@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "string",
            ["", " ", "'", "\\", "%", "${x}", "a\0b", "é", "🏀", *map(str, range(300))],
        ),
        (
            "long",
            [-(2**63), 2**63 - 1, *range(-150, 150), *range(10**12, 10**15, 10**13)],
        ),
        ("int", list(range(-150, 150))),
        (
            "date",
            [date(225, 1, 1), *[date(2025, 1, 1) + timedelta(i) for i in range(300)]],
        ),
    ],
    ids=["string", "long", "int", "date"],
)
def test_predicate_matches_all_requested_keys(table, monkeypatch, listed, kind, values):
    monkeypatch.setattr(skipping, "LISTED_KEYS", listed)
    monkeypatch.setattr(skipping, "KEY_RANGES", 8)
    df = table(f"key {kind}", [(value,) for value in values])
    requested = values[:40] + values[-9:]
    keys_df = table(
        f"key {kind}", [(value,) for value in [*requested, *requested, None]]
    )
    predicate = WantedKeys.of(keys_df).predicate(["key"])
    matched = {row.key for row in df.filter(predicate).collect()}
    assert (
        matched == set(requested)
        if listed > len(requested)
        else matched >= set(requested)
    )
    assert df.filter(WantedKeys.of(df.limit(0)).predicate(["key"])).isEmpty()


def test_scan_matches_invalid_utf8_and_composite_keys(spark, monkeypatch):
    monkeypatch.setattr(skipping, "LISTED_KEYS", 20)
    # Synthetic IDs that are deliberately invalid UTF-8.
    df = spark.range(200).selectExpr(
        "concat(string(X'FF'), id) AS broken", "id", "id % 7 AS team"
    )
    for key_columns in (["broken"], ["id", "team"]):
        assert (
            skipping.scan_matching(
                df, df.filter("team = 3").select(key_columns)
            ).count()
            == 29
        )


def make_padded_snapshots() -> list[dict]:
    """Return the dirty snapshots with 1 MB of random whitespace appended to each non-empty body."""
    rng = random.Random(0)
    return [
        row
        | {
            "body": row["body"]
            and row["body"] + "".join(rng.choices(" \t\r\n", k=1_000_000))
        }
        for row in generate_dirty_feeds()["schedule_snapshots"]
    ]


def test_upcoming_schedule_reads_only_latest_snapshot_per_league(spark, tmp_path):
    valid_snapshots = generate_dirty_feeds()["schedule_snapshots"][:16]
    latest_snapshots = {row["league_id"]: row for row in valid_snapshots}.values()
    write_snapshot_files(tmp_path, [*make_padded_snapshots()[:16], *latest_snapshots])
    with bytes_read(spark) as byte_counts:
        upcoming = upcoming_schedule(spark, str(tmp_path)).toArrow()
    assert byte_counts[0] < 400_000
    reference_dir = write_feeds(tmp_path / "table", schedule_snapshots=valid_snapshots)
    assert_same_table(upcoming, run_reference_sql(reference_dir, "upcoming_schedule"))


def test_stored_files_are_sorted_by_lookup_key(history):
    for file in Path(history.root).glob("0000000001-full/*/*.parquet"):
        keys = pq.read_table(file, columns=["game_id"])["game_id"].to_pylist()
        assert keys == sorted(keys)
