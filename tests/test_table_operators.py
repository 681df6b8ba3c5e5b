"""Test column transforms, filters, merges and reshaping against hand-computed results."""

from datetime import date

import pytest

from formbook.operators import columns, dedup, filters, matchups

GAMES_SCHEMA = (
    "game_id string, game_date date, team_id_home bigint, team_name_home string,"
    " team_id_away bigint, team_name_away string, pts_home string, pts_away string"
)
DAY = date(2025, 12, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lowercase_columns_rejects_name_collisions(table):
    assert columns.lowercase_columns(table("GAME_ID int, Pts int", [])).columns == [
        "game_id",
        "pts",
    ]
    with pytest.raises(ValueError, match="pts"):
        columns.lowercase_columns(table("a int, b int", []).toDF("PTS", "pts"))


def test_numeric_columns_are_detected_from_schema(table):
    df = table(
        "team_id bigint, name string, stat_pts int, reb double, team_win int", []
    )
    assert columns.statistic_columns(df) == ["stat_pts", "reb"]
    assert columns.select_numeric(df, prefix="stat_").columns == ["stat_pts"]
    assert columns.select_numeric(df, exclude=["team_id", "reb"]).columns == [
        "stat_pts",
        "team_win",
    ]
    assert "name" not in columns.drop_columns(df, ["name", "absent"]).columns


def test_fill_missing_leaves_strings_and_dates_null(table):
    df = table("a int, b double, c string, d date", [(None, float("nan"), None, None)])
    assert rows(columns.fill_missing(df)) == [(0, 0.0, None, None)]


def test_trailing_window_and_cutoff_boundaries(table):
    days = [date(2025, 6, 2), date(2025, 6, 3), DAY, date(2025, 12, 2), None]
    df = table("game_date date", [(day,) for day in days])

    def collect_dates(filtered_df):
        return sorted(day for (day,) in filtered_df.collect())

    assert collect_dates(filters.filter_trailing_window(df, DAY)) == days[1:3]
    assert collect_dates(filters.filter_by_cutoff(df, DAY, "upcoming")) == days[2:4]
    assert collect_dates(filters.filter_by_cutoff(df, DAY, "past")) == days[:2]
    with pytest.raises(ValueError, match="upcoming"):
        filters.filter_by_cutoff(df, DAY, "later")


def test_dedup_keeps_entire_latest_row_and_ignores_missing_key_columns(table):
    df = table(
        "key string, arrival int, pts int",
        [("a", 2, None), ("a", 1, 90), (None, 1, 5)] * 2,
    )
    deduped_df = dedup.dedup_keep_last(df, ["key", "absent"], ["arrival"])
    assert rows(deduped_df) == [("a", 2, None), (None, 1, 5)]
    assert dedup.dedup_keep_last(df, ["absent"], ["arrival"]) is df


def test_union_batches_matches_columns_by_name(table):
    union_df = dedup.union_batches(
        [table("a int, b int", [(1, 2)]), table("c int, a int", [(3, 4)])]
    )
    assert rows(union_df.select("a", "b", "c", "batch_no")) == [
        (1, 2, None, 0),
        (4, None, 3, 1),
    ]


def test_upsert_is_idempotent_and_ignores_stale_rows(table):
    schema = "game_id string, pts int, arrival int"
    batch_df = table(schema, [("001", 95, 1), ("002", 80, 2), ("001", 97, 3)])
    merged_df = dedup.upsert_games(
        table(schema, [("001", 90, None), ("1", 70, None)]), batch_df, ["arrival"]
    )
    expected = [("001", 97, 3), ("002", 80, 2), ("1", 70, None)]
    assert rows(merged_df) == expected
    assert (
        rows(dedup.upsert_games(merged_df, batch_df.filter("arrival < 3"), ["arrival"]))
        == expected
    )


def test_ties_and_invalid_scores_are_away_wins_and_null_scores_are_dropped(table):
    scores = [
        ("101", "99"),
        ("99", "99"),
        ("0", "0"),
        ("x", "90"),
        ("NaN", "90"),
        (None, "90"),
    ]
    games_df = filters.filter_completed(
        table("pts_home string, pts_away string", scores)
    )
    assert [
        game.home_win for game in matchups.home_win_from_scores(games_df).collect()
    ] == [1, 0, 0, 0, 0]


def test_pair_matchups_reverses_unpivot(table):
    games_df = table(
        f"{GAMES_SCHEMA}, at_home_fouls_home int",
        [("g", DAY, 1, "A", 2, "B", "90", "95", 3)],
    )
    games_df = matchups.home_win_from_scores(games_df)
    sides_df = matchups.unpivot_sides(games_df)
    assert rows(sides_df) == [
        (DAY, "g", "away", 95.0, 2, "B", 1),
        (DAY, "g", "home", 90.0, 1, "A", 0),
    ]
    assert matchups.project_side(games_df, "home").first().stat_at_home_fouls == 3

    pair = matchups.add_matchup_label(matchups.pair_matchups(sides_df)).first()
    assert (
        pair.home_team_id,
        pair.away_team_id,
        pair.away_stat_pts,
        pair.home_win,
    ) == (1, 2, 95, 0)


def test_pair_matchups_drops_unmatched_games_and_fans_out_duplicate_sides(table):
    sides = [
        ("lost", 1, "away"),
        ("lost", 2, "away"),
        ("two", 1, "home"),
        ("two", 2, "away"),
    ]
    sides += [("two", 3, "away"), ("two", 4, None)]
    pairs_df = matchups.pair_matchups(
        table("game_id string, team_id int, home_away_flag string", sides)
    )
    assert rows(pairs_df.select("home_game_id", "away_team_id")) == [
        ("two", 2),
        ("two", 3),
    ]
    with pytest.raises(ValueError, match="home_team_win"):
        matchups.add_matchup_label(pairs_df)


def test_stat_differentials_do_not_use_imputed_values(table):
    pairs_df = table(
        "home_pts int, away_pts int, home_reb int", [(None, 90, 40), (100, 90, 40)]
    )
    differentials_df = columns.fill_missing(
        matchups.add_stat_differentials(pairs_df, ["pts", "reb"])
    )
    assert rows(differentials_df.select("diff_pts", "diff_reb")) == [
        (0.0, 0.0),
        (10.0, 0.0),
    ]
