"""Tests for feature preparation, splits, metrics and models on small DataFrames."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from formbook.ml import features, logistic, models
from formbook.session import METHOD_LIMIT_SETTING
from tests import brute_force

FORM_FEATURES = ["home_pts_roll_3", "away_pts_roll_3", "home_is_b2b"]


@pytest.fixture
def games(table):
    rng = np.random.default_rng(5)
    home, away = rng.normal(100, 8, (2, 300))
    home_win = home - away + rng.normal(2, 10, 300) > 0
    rows = [(f"{i:03d}", home[i], away[i], 0, int(home_win[i])) for i in range(300)]
    feature_schema = ", ".join(f"{name} double" for name in FORM_FEATURES)
    return table(f"game_id string, {feature_schema}, home_win int", rows)


@pytest.fixture
def scored(table):
    labeled_scores = zip([1, 1, 1, 0, 0], [0.9, 0.7, 0.4, 0.7, 0.1])
    rows = [("worked", *game) for game in labeled_scores] + [("no wins", 0, 0.5)]
    return table("model_name string, home_win int, p_home double", rows)


def collect_model_rows(df, model_name):
    return sorted(
        tuple(row[1:]) for row in df.collect() if row.model_name == model_name
    )


def test_pregame_policy_excludes_features_that_leak_the_label(table):
    schema = "home_game_id string, home_team_name string, home_pts int, home_pts_roll_3 double,"
    schema += " away_rest_days int, diff_pts double, home_win int"
    df = table(schema, [("007", "A", 9, 8.0, None, 1.0, 1)])
    assert features.get_feature_columns(df) == ["home_pts_roll_3", "away_rest_days"]
    assert list(features.assemble_features(df).first().features) == [8, 0]
    assert list(
        features.assemble_features(df, policy="all_numeric").first().features
    ) == [7, 9, 8, 0, 1]


def test_align_features_matches_expected_columns_and_preserves_nulls(table):
    aligned_df = features.align_features(table("z int, b int", [(1, None)]), ["a", "b"])
    assert aligned_df.first().asDict() == {"a": 0.0, "b": None}


@pytest.mark.parametrize("size", [3, 300])
def test_logistic_fit_minimizes_loss_with_duplicate_and_constant_features(games, size):
    train_df = games.limit(size).withColumn("home_pts_roll_5", F.col(FORM_FEATURES[0]))
    coefficients = models.get_logistic_coefficients(models.train_logistic(train_df))
    train_pdf = train_df.toPandas()
    inputs = train_pdf[list(coefficients)[1:]].to_numpy(float)
    labels = train_pdf.home_win.to_numpy()
    loss = brute_force.logistic_objective(
        inputs, labels, np.array(list(coefficients.values()))
    )
    assert loss == pytest.approx(
        brute_force.min_logistic_objective(inputs, labels), rel=1e-3
    )


def test_newton_solver_scans_once_per_step_and_reaches_zero_gradient(
    games, monkeypatch
):
    scans, map_in_arrow = [], type(games).mapInArrow
    monkeypatch.setattr(
        type(games), "mapInArrow", lambda *args: scans.append(1) or map_in_arrow(*args)
    )
    model = models.train_logistic(games)
    assert (
        models.get_convergence_status(model) == {"converged": True, "steps": len(scans)}
        and len(scans) <= 7
    )

    intercept, *weights = models.get_logistic_coefficients(model).values()
    pdf = games.toPandas()
    residuals = (
        1 / (1 + np.exp(-intercept - pdf[FORM_FEATURES].to_numpy() @ weights))
        - pdf.home_win
    )
    assert [
        residuals.sum(),
        *(residuals @ pdf[FORM_FEATURES] + weights),
    ] == pytest.approx([0] * 4, abs=1e-4)


def test_unconverged_fit_warns_and_persists_convergence_status(spark, games, tmp_path):
    with pytest.warns(logistic.UnconvergedFit, match="after 2 steps"):
        models.persist_model(
            spark, models.train_logistic(games, max_iter=2), str(tmp_path)
        )
    loaded_model = models.load_model(spark, str(tmp_path))
    assert models.get_convergence_status(loaded_model) == {
        "converged": False,
        "steps": 2,
    }


def test_saved_logistic_model_predictions_match_coefficients(spark, games, tmp_path):
    model = models.train_logistic(games)
    models.persist_model(spark, model, str(tmp_path))
    scored_pdf = models.score(models.load_model(spark, str(tmp_path)), games).toPandas()
    (_, intercept), *weights = models.get_logistic_coefficients(model).items()
    games_pdf = games.toPandas()
    log_odds = intercept + sum(weight * games_pdf[name] for name, weight in weights)
    assert np.allclose(scored_pdf.p_home, 1 / (1 + np.exp(-log_odds)))


def test_forest_predictions_are_unchanged_by_repartitioning_and_reloading(
    spark, games, tmp_path
):
    def predict_probabilities(model, df):
        return dict(models.score(model, df).select("game_id", "p_home").collect())

    expected = predict_probabilities(models.train_forest(games, num_trees=5), games)
    shuffled_df = games.repartition(3).sortWithinPartitions(F.desc("game_id"))
    assert not models.has_model(spark, str(tmp_path))
    models.persist_model(
        spark, models.train_forest(shuffled_df, num_trees=5), str(tmp_path)
    )
    loaded_model = models.load_model(spark, str(tmp_path))

    assert models.get_model_features(loaded_model) == FORM_FEATURES
    unaligned_df = games.select(
        "game_id", FORM_FEATURES[1], FORM_FEATURES[0], F.lit(1).alias("extra")
    )
    assert predict_probabilities(loaded_model, unaligned_df) == expected
    assert (
        predict_probabilities(
            PipelineModel.load(str(tmp_path / "0000000001-full")), unaligned_df
        )
        == expected
    )
    assert len(set(expected.values())) > 2 and all(
        0 <= p <= 1 for p in expected.values()
    )


def test_node_id_cache_uses_shared_checkpoint_dir_without_changing_predictions(
    spark, games
):
    def train_and_predict(**overrides) -> dict:
        forest = models.train_forest(
            games, num_trees=5, max_depth=4, growth=models.FOREST_GROWTH | overrides
        )
        return dict(models.score(forest, games).select("game_id", "p_home").collect())

    expected = train_and_predict(cacheNodeIds=False, checkpointInterval=2)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    mtime_before = checkpoint_dir.stat().st_mtime_ns
    assert train_and_predict(checkpointInterval=2) == expected
    assert checkpoint_dir.stat().st_mtime_ns > mtime_before
    assert checkpoint_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("train", [models.train_logistic, models.train_forest])
def test_models_handle_single_loss_with_infinite_and_null_features(table, train):
    games = table(
        f"{FORM_FEATURES[0]} double, {FORM_FEATURES[1]} double, home_win int",
        [(float("inf"), None, 0)],
    )
    assert models.score(train(games), games).first() == (0, 0.0, 0)
    with pytest.raises(models.EmptyTrainingSetError):
        train(games.limit(0))


def test_logistic_fit_does_not_persist_training_data(games, monkeypatch):
    monkeypatch.setattr(type(games), "persist", None)
    assert models.get_convergence_status(models.train_logistic(games))["converged"]


def test_linear_fit_does_not_persist_training_data(games, monkeypatch):
    monkeypatch.setattr(type(games), "persist", None)
    home_coef, away_coef, _ = (
        models.train_linear(games, {"home_win": "projected"}).stages[-1].coefficients
    )
    assert home_coef > 0 > away_coef


def test_sanitize_features_sets_codegen_method_limit_only_when_unset(
    spark, games, settings
):
    with settings({METHOD_LIMIT_SETTING: "20000"}):
        features.sanitize_features(games, FORM_FEATURES)
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "20000"
        spark.conf.unset(METHOD_LIMIT_SETTING)
        features.sanitize_features(games, FORM_FEATURES)
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"
