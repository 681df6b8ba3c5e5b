"""Model analysis jobs: target leakage, drift, depth tuning, feature importance and backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults
from formbook.functions.dates import season_label, season_start
from formbook.ml import validation
from formbook.ml.features import (
    POLICIES,
    get_feature_columns,
    compute_feature_drift,
    compute_label_correlations,
    materialize_feature_matrix,
)
from formbook.ml.models import get_feature_importances, train_forest
from formbook.operators.matchups import (
    add_matchup_label,
    build_model_rows,
    pair_matchups,
)
from formbook.plans.features import build_team_games, build_matchups, team_games_from
from formbook.plans.schedule import build_upcoming_matchups
from formbook.schemas import DOUBLE, INT, TEXT, build_schema
from formbook.sources.landed import read_team_logs
from formbook.sources.literal import literal_table

CANDIDATE_DEPTHS = (4, 8, 12)


def feature_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every numeric matchup column with the label to detect target leakage."""
    return compute_label_correlations(build_matchups(spark, data_dir))


def training_serving_drift(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Measure each feature's drift between the training data and the upcoming games to be scored."""
    team_games = build_team_games(spark, data_dir)
    training_data = build_model_rows(team_games, team_games.count())
    return compute_feature_drift(
        training_data, build_upcoming_matchups(team_games, data_dir, run_date)
    )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    trees: int = defaults.STUDY_FOREST_TREES,
    max_depth: int = defaults.FOREST_DEPTH,
) -> DataFrame:
    """Rank the pre-game features by importance in a random forest trained on all matchups."""
    matrix = materialize_feature_matrix(build_matchups(spark, data_dir))
    if matrix.isEmpty():
        importances = dict.fromkeys(get_feature_columns(matrix), 0.0)
    else:
        importances = get_feature_importances(
            train_forest(matrix, num_trees=trees, max_depth=max_depth)
        )
    ranking = sorted(importances, key=importances.get, reverse=True)
    rows = [
        (feature, position, importance, ranking.index(feature) + 1)
        for position, (feature, importance) in enumerate(importances.items(), start=1)
    ]
    schema = build_schema(
        feature=TEXT, feature_no=INT, importance=DOUBLE, importance_rank=INT
    )
    return literal_table(spark, rows, schema)


def compare_feature_policies(
    spark: SparkSession,
    data_dir: str,
    trees: int = defaults.STUDY_FOREST_TREES,
    max_depth: int = defaults.FOREST_DEPTH,
) -> DataFrame:
    """Compare random forests trained on all numeric columns and on pre-game columns to measure leakage."""
    model_data = build_matchups(spark, data_dir)
    feature_sets = {
        policy: get_feature_columns(model_data, policy=policy) for policy in POLICIES
    }
    matrix = materialize_feature_matrix(model_data, *feature_sets["all_numeric"])
    return validation.compare_feature_sets(matrix, feature_sets, trees, max_depth)


def tune_forest_depth(
    spark: SparkSession, data_dir: str, trees: int = 20, folds: int = 3
) -> DataFrame:
    """Cross-validate the random forest's max depth and flag the candidate with the best mean AUC."""
    matrix = materialize_feature_matrix(build_matchups(spark, data_dir))
    return validation.cross_validate_depths(matrix, CANDIDATE_DEPTHS, folds, trees)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model as used in production: train on all prior seasons, predict the next."""
    games = build_matchups(spark, data_dir).withColumn(
        "season", season_label(F.col("home_game_date"))
    )
    return validation.validate_walk_forward(
        materialize_feature_matrix(games.dropna(subset=["home_game_date"]), "season")
    )


def evaluate_margin_model(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Train a point margin model on prior seasons and evaluate it on the current season."""
    logs = read_team_logs(spark, data_dir)
    matchups = add_matchup_label(pair_matchups(team_games_from(logs), logs.count()))
    games = matchups.withColumn(
        "margin", F.col("home_pts").cast("double") - F.col("away_pts")
    )
    required_columns = ["home_game_date", "margin"]
    matrix = materialize_feature_matrix(
        games.dropna(subset=required_columns), *required_columns
    )
    return validation.margin_errors(matrix, season_start(run_date))
