"""Tests that large random forests train with the same algorithm without storing bootstrap samples."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from formbook.ml import models
from formbook.ml.descent import TreeTraversal

FORM_FEATURES = ["home_pts_roll_3", "away_pts_roll_3"]


@pytest.fixture
def games(table):
    rng = np.random.default_rng(5)
    home_pts, away_pts = rng.integers(85, 115, (2, 2000)).astype(float)
    home_win = home_pts - away_pts + rng.normal(2, 10, 2000) > 0
    rows = [
        (f"{i:04d}", home_pts[i], away_pts[i], int(home_win[i])) for i in range(2000)
    ]
    return table(
        f"game_id string, {FORM_FEATURES[0]} double, {FORM_FEATURES[1]} double, home_win int",
        rows,
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(models, "MAX_STORED_DRAWS", 0)


def predict_home_win_probabilities(model, df) -> dict:
    return dict(models.score(model, df).select("game_id", "p_home").collect())


def test_large_forest_does_not_store_bootstrap_samples(spark, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    train_df = spark.range(20_000).selectExpr(
        "id AS game_id",
        f"id % 10 AS {FORM_FEATURES[0]}",
        "int(id % 10 > 3) AS home_win",
    )
    model = models.train_forest(train_df, num_trees=400)
    assert model.stages[-1].getNumTrees == 400
    assert predict_home_win_probabilities(model, train_df.limit(10)) == {
        i: float(i > 3) for i in range(10)
    }


def test_predictions_are_independent_of_partitioning_memory_limit_and_persistence(
    spark, games, as_if_large, tmp_path
):
    expected = predict_home_win_probabilities(
        models.train_forest(games, num_trees=2, max_depth=2), games
    )
    shuffled_df = games.repartition(3).sortWithinPartitions(F.desc("game_id"))
    low_memory_model = models.train_forest(
        shuffled_df, num_trees=2, max_depth=2, growth={"maxMemoryInMB": 0}
    )
    models.persist_model(spark, low_memory_model, str(tmp_path))
    assert (
        predict_home_win_probabilities(models.load_model(spark, str(tmp_path)), games)
        == expected
    )
    assert len(set(expected.values())) > 2


def test_handles_single_loss_with_infinite_and_null_features(table, as_if_large):
    games = table(
        f"{FORM_FEATURES[0]} double, {FORM_FEATURES[1]} double, home_win int",
        [(float("inf"), None, 0)],
    )
    assert models.score(models.train_forest(games, num_trees=9), games).first() == (
        0,
        0.0,
        0,
    )


@pytest.mark.parametrize("depth", [0, 11])
def test_predictions_match_mllib_without_jvm_model(
    spark, games, as_if_large, tmp_path, depth
):
    trained_model = models.train_forest(games, num_trees=3, max_depth=depth)
    models.persist_model(spark, trained_model, str(tmp_path))
    loaded_model = models.load_model(spark, str(tmp_path))
    assert not any(
        hasattr(model.stages[-1], "_java_obj")
        for model in (trained_model, loaded_model)
    )

    models.persist_model(spark, loaded_model, str(tmp_path))
    mllib_model = PipelineModel.load(str(tmp_path / "0000000002-full"))
    assert (
        predict_home_win_probabilities(trained_model, games)
        == predict_home_win_probabilities(loaded_model, games)
        == predict_home_win_probabilities(mllib_model, games)
    )
    assert models.get_feature_importances(loaded_model) == pytest.approx(
        models.get_feature_importances(mllib_model)
    )


@pytest.mark.parametrize("rows, depth", [(1, 0), (63, 3), (64, 8), (131, 10)])
def test_vectorized_traversal_matches_row_by_row_traversal(rows, depth):
    rng = np.random.default_rng(depth)
    children = rng.integers(500, size=(2, 500))
    features = rng.integers(4, size=500)
    thresholds = rng.integers(9, size=500)
    columns = rng.integers(9, size=(4, rows))

    def traverse(node, row):
        for _ in range(depth):
            node = children[int(row[features[node]] > thresholds[node]), node]
        return node

    final_nodes = TreeTraversal(
        np.arange(3), children, features, thresholds, depth
    ).nodes_reached(columns)
    assert list(map(list, final_nodes)) == [
        [traverse(root, row) for row in columns.T] for root in range(3)
    ]
