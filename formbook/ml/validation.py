"""Experiments that train several models and evaluate each on held-out data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.values import flag
from formbook.ml.features import LABEL
from formbook.ml.metrics import quality
from formbook.ml.models import (
    apply_model,
    fit_in_parallel,
    score,
    score_models,
    train_forest,
    train_linear,
    train_logistic,
)
from formbook.ml.split import fold_number, split_matchups, train_and_test
from formbook.operators.dedup import union_by_name
from formbook.operators.filters import filter_by_cutoff
from formbook.schemas import LONG, TEXT, build_schema
from formbook.sources.literal import literal_table


def compare_feature_sets(
    matrix: DataFrame,
    feature_sets: dict[str, list[str]],
    num_trees: int,
    max_depth: int,
) -> DataFrame:
    """Return holdout metrics for one random forest per feature set, using the same hyperparameters."""
    train, test = train_and_test(split_matchups(matrix))
    forests = fit_in_parallel(
        matrix.sparkSession,
        lambda name: train_forest(train, feature_sets[name], num_trees, max_depth),
        feature_sets,
    )
    sizes = [
        F.when(F.col("policy") == name, len(features))
        for name, features in feature_sets.items()
    ]
    return quality(score_models(forests, test, "policy"), ["policy"]).select(
        "policy",
        F.coalesce(*sizes).alias("n_features"),
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("games").alias("test_rows"),
        "accuracy",
        "auc",
    )


def cross_validate_depths(
    matrix: DataFrame, depths: Sequence[int], folds: int, num_trees: int
) -> DataFrame:
    """Cross-validate a random forest at each max depth and return one row of AUC statistics per depth.

    The depth with the highest mean AUC is flagged as ``chosen``, with ties going to the lower depth.
    All rows of a game are assigned to the same fold.
    """
    with_folds = matrix.withColumn("fold", fold_number("game_id", folds))

    def score_fold(params: tuple[int, int]) -> DataFrame:
        depth, fold = params
        is_holdout = F.col("fold") == fold
        forest = train_forest(
            with_folds.filter(~is_holdout), num_trees=num_trees, max_depth=depth
        )
        return score(forest, with_folds.filter(is_holdout)).withColumn(
            "max_depth", F.lit(depth)
        )

    param_grid = [(depth, fold) for depth in depths for fold in range(folds)]
    scored = union_by_name(
        fit_in_parallel(matrix.sparkSession, score_fold, param_grid).values()
    )
    rank_window = Window.orderBy(F.desc("mean_auc"), "max_depth")
    return (
        quality(scored, ["max_depth", "fold"])
        .groupBy("max_depth")
        .agg(
            F.sum("games").alias("rows_scored"),
            F.avg("auc").alias("mean_auc"),
            F.min("auc").alias("min_auc"),
            F.max("auc").alias("max_auc"),
        )
        .withColumn("chosen", flag(F.row_number().over(rank_window) == 1))
    )


def validate_walk_forward(matrix: DataFrame) -> DataFrame:
    """Evaluate each ``season`` after the first with a logistic model trained on all prior seasons.

    ``baseline_auc`` ranks the same games using only the home-away difference in wins over the last
    ten games. No model is trained for a season whose training data lacks home wins or home losses.
    """
    spark = matrix.sparkSession
    season = F.col("season")
    per_season = matrix.groupBy("season").agg(
        F.count("*").alias("games"), F.sum(LABEL).alias("wins")
    )
    seasons = sorted(
        per_season.collect(), key=lambda row: int(row.season.split("-")[0])
    )
    history = {row.season: seasons[:i] for i, row in enumerate(seasons) if i}
    train_rows = {
        name: sum(row.games for row in prior_seasons)
        for name, prior_seasons in history.items()
    }
    trainable = [
        name
        for name in history
        if 0 < sum(row.wins for row in history[name]) < train_rows[name]
    ]

    def score_season(name: str) -> DataFrame:
        model = train_logistic(
            matrix.filter(season.isin([row.season for row in history[name]]))
        )
        return score(model, matrix.filter(season == name)).withColumn(
            "ranking", F.lit("model")
        )

    win_diff = (F.col("home_win_streak_10") - F.col("away_win_streak_10")).cast(
        "double"
    )
    baseline = matrix.select(
        "season", LABEL, win_diff.alias("p_home"), F.lit("form").alias("ranking")
    )
    scored = union_by_name(
        [baseline, *fit_in_parallel(spark, score_season, trainable).values()]
    )

    def get_metric(ranking: str, metric: str) -> Column:
        return F.max(F.when(F.col("ranking") == ranking, F.col(metric)))

    metrics = (
        quality(scored, ["season", "ranking"])
        .groupBy("season")
        .agg(
            get_metric("form", "games").alias("test_rows"),
            get_metric("form", "positives").alias("test_home_wins"),
            get_metric("form", "auc").alias("baseline_auc"),
            get_metric("model", "accuracy").alias("accuracy"),
            get_metric("model", "auc").alias("auc"),
        )
    )
    train_counts = literal_table(
        spark, train_rows.items(), build_schema(season=TEXT, train_rows=LONG)
    )
    return train_counts.join(metrics, "season")


def margin_errors(matrix: DataFrame, cutoff: date) -> DataFrame:
    """Train a ``margin`` model on games before ``cutoff`` and return one row of RMSE and MAE on later games.

    The test set includes the cutoff date. The baseline always predicts the mean training margin.
    """
    train = filter_by_cutoff(matrix, cutoff, "past", "home_game_date")
    test = filter_by_cutoff(matrix, cutoff, "upcoming", "home_game_date")
    train_rows, mean_margin = train.agg(F.count("*"), F.avg("margin")).first()
    if train_rows:
        test = apply_model(
            train_linear(train, {"margin": "projected"}), test, ["projected"]
        )
    else:
        test = test.withColumn("projected", F.lit(None))

    def build_error_metrics(prediction: Column, prefix: str) -> list[Column]:
        error = F.col("margin") - prediction
        rmse = F.sqrt(F.avg(error * error))
        mae = F.avg(F.abs(error))
        return [rmse.alias(f"{prefix}rmse"), mae.alias(f"{prefix}mae")]

    return test.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        *build_error_metrics(F.lit(mean_margin), "baseline_"),
        *build_error_metrics(F.col("projected"), ""),
    )
