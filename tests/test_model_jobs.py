"""Tests for the row counts and holdout accuracy of training and prediction jobs."""

import csv
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from formbook.defaults import RUN_DATE
from formbook.ml.models import EmptyTrainingSetError, load_model, score
from formbook.plans import daily, master, model_studies
from formbook.schemas import LISTING_KEY, PAIR_KEY
from tests.brute_force import (
    auc,
    home_away_diff,
    min_logistic_objective,
    logistic_objective,
)
from tests.comparison import run_reference_sql
from tests.feeds import generate_league_feeds, copy_feeds_with_logs, write_feeds

SHEET_HEADER = [
    "Date",
    "Visitor",
    "Home",
    "Home_Win_Probability (%)",
    "Predicted_Winner",
]
LEAKAGE_AUC_THRESHOLD = 0.85


def get_reference_df(data_dir, query_name) -> pd.DataFrame:
    return run_reference_sql(data_dir, query_name).to_pandas()


@pytest.fixture(scope="module")
def league_data(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("league"), **generate_league_feeds())


@pytest.fixture(scope="module")
def matrix(league_data):
    return get_reference_df(league_data, "pregame_feature_matrix")


@pytest.fixture(scope="module")
def form_auc(matrix):
    return auc(matrix.home_win, home_away_diff(matrix))


@pytest.fixture(scope="module")
def upcoming(league_data):
    return get_reference_df(league_data, "upcoming_game_features")


def read_sheet(sheet_dir):
    parts = [
        list(csv.reader(path.open(newline="")))
        for path in sorted(sheet_dir.glob("*.csv"))
    ]
    assert all(part[0] == SHEET_HEADER for part in parts)
    return [row for part in parts for row in part[1:]]


def join_features(predictions, upcoming):
    join_keys = [*LISTING_KEY, "game_date", "home", "visitor"]
    predictions = (
        predictions if isinstance(predictions, pd.DataFrame) else predictions.toPandas()
    )
    joined = predictions.merge(
        upcoming, on=join_keys, how="outer", validate="1:1", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    return joined


def assert_valid_predictions(predictions):
    assert predictions.home_win_pct.between(0, 100).all()
    assert (
        predictions.groupby(["home_team", "away_team"]).home_win_pct.nunique() == 1
    ).all()
    assert (predictions.groupby("home_team").home_win_pct.nunique() > 1).mean() > 0.8
    non_ties = predictions[predictions.home_win_pct != 50]
    assert (
        non_ties.predicted_winner
        == non_ties.home.where(non_ties.home_win_pct > 50, non_ties.visitor)
    ).all()


def test_daily_run_without_logs_does_not_mark_ingest_complete(spark, tmp_path):
    with pytest.raises(EmptyTrainingSetError, match="2025-12-01"):
        daily.logs_to_predictions(spark, write_feeds(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out/runs/2025-12-01/stages").exists()


@pytest.fixture
def outlier_data(tmp_path):
    feeds = generate_league_feeds()
    feeds["team_logs"][-1000]["pts"] = 2**31 - 1
    return write_feeds(tmp_path, **feeds)


def test_margin_model_beats_mean_baseline_without_leakage(spark, league_data):
    (result,) = model_studies.evaluate_margin_model(spark, league_data).collect()
    played_games = get_reference_df(league_data, "pairs").dropna(
        subset=["home_game_date", "home_pts", "away_pts"]
    )
    is_train = played_games.home_game_date.astype(str) < "2025-08-01"
    assert (result.train_rows, result.test_rows) == (is_train.sum(), (~is_train).sum())
    assert 0.7 * result.baseline_rmse < result.rmse < result.baseline_rmse


def test_recent_margins_rank_among_top_forest_features(spark, league_data, matrix):
    importances = model_studies.forest_feature_importance(spark, league_data).toPandas()
    assert list(importances.sort_values("feature_no").feature) == list(
        matrix.columns[4:]
    )
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.sort_values("importance_rank").importance.is_monotonic_decreasing
    top_features = importances[importances.importance_rank <= 10].feature
    assert (
        top_features.str.startswith("home_plus_minus").any()
        and top_features.str.startswith("away_plus_minus").any()
    )


def test_only_all_numeric_policy_leaks_the_label(spark, league_data, form_auc):
    all_numeric, pregame = sorted(
        model_studies.compare_feature_policies(spark, league_data).collect()
    )
    assert (all_numeric.n_features, pregame.n_features) == (94, 62)
    assert all_numeric.auc >= 0.98
    assert form_auc - 0.05 <= pregame.auc < LEAKAGE_AUC_THRESHOLD


def test_cross_validation_scores_every_row_once_per_depth(
    spark, league_data, matrix, form_auc
):
    results = sorted(model_studies.tune_forest_depth(spark, league_data).collect())
    assert [(r.max_depth, r.rows_scored) for r in results] == [
        (depth, len(matrix)) for depth in (4, 8, 12)
    ]
    assert all(r.min_auc <= r.mean_auc <= r.max_auc for r in results)
    (best,) = [r for r in results if r.chosen]
    assert (
        form_auc - 0.04
        <= best.mean_auc
        == max(r.mean_auc for r in results)
        < LEAKAGE_AUC_THRESHOLD
    )


def test_backtest_trains_on_prior_seasons_only(spark, league_data):
    results = sorted(model_studies.walk_forward_backtest(spark, league_data).collect())
    games = get_reference_df(league_data, "build_model_data").dropna(
        subset=["home_game_date"]
    )
    season_start_years = games.home_game_date.map(
        lambda day: day.year - (day.month < 8)
    )
    assert [int(result.season[:4]) for result in results] == sorted(
        set(season_start_years)
    )[1:]
    for result in results:
        year = int(result.season[:4])
        season_games = games[season_start_years == year]
        assert result[1:4] == (
            (season_start_years < year).sum(),
            len(season_games),
            season_games.home_win.sum(),
        )
        if min(result.train_rows, result.test_rows) >= 400:
            expected_baseline_auc = auc(
                season_games.home_win, home_away_diff(season_games, "win_streak_10")
            )
            assert result.baseline_auc == pytest.approx(expected_baseline_auc)
            assert result.baseline_auc - 0.05 <= result.auc < LEAKAGE_AUC_THRESHOLD
