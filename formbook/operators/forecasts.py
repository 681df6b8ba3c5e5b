"""Archived forecasts: choosing the ones that count, grading them and comparing models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.games import predict_home_win, squared_error
from formbook.functions.values import flag
from formbook.operators.columns import prefix_columns
from formbook.operators.dedup import dedup_keep_last

FORECAST_KEY = ["model_name", "game_id"]


def filter_valid_forecasts(archive: DataFrame) -> DataFrame:
    """The forecasts whose ``p_home`` is a probability. NaN sorts above 1 and so drops out."""
    return archive.filter(F.col("p_home").between(0, 1))


def get_latest_forecasts(archive: DataFrame) -> DataFrame:
    """Each model's newest usable forecast of every game."""
    identified = filter_valid_forecasts(archive).filter(F.col("game_id").isNotNull())
    return dedup_keep_last(identified, FORECAST_KEY, ["forecast_id"])


def grade(archive: DataFrame, clean_games: DataFrame) -> DataFrame:
    """Match each model's newest usable forecast of a labelled game with what happened."""
    predicted = predict_home_win(F.col("p_home"))
    return (
        get_latest_forecasts(archive)
        .drop("game_date")
        .join(clean_games, "game_id")
        .select(
            *FORECAST_KEY,
            "forecast_id",
            "game_date",
            "p_home",
            predicted.alias("predicted"),
            "home_win",
            flag(predicted == F.col("home_win")).alias("correct"),
        )
    )


def compare_models_pairwise(graded: DataFrame) -> DataFrame:
    """Compare every two models on the games that both forecast.

    Games are first summed by their pattern, meaning which models took part and which were right.
    Models are paired on those sums, never game by game. A game's list has one entry per model.
    """
    verdicts = F.sort_array(F.collect_list(F.struct("model_name", "correct", "error")))
    pattern = F.transform("verdicts", lambda verdict: verdict.dropFields("error"))
    sums = (
        graded.withColumn("error", squared_error(F.col("p_home"), F.col("home_win")))
        .groupBy("game_id")
        .agg(verdicts.alias("verdicts"))
        .filter(F.size("verdicts") > 1)
        .select(F.sha2(F.to_json(pattern), 256).alias("pattern"), "verdicts")
        .select("pattern", F.inline("verdicts"))
        .groupBy("pattern", "model_name", (F.col("correct") == 1).alias("right"))
        .agg(F.count("*").alias("games"), F.sum("error").alias("error"))
    )
    a_right = F.col("a_right")
    b_right = F.col("b_right")
    games = F.col("a_games")
    cells = {
        "both_right": a_right & b_right,
        "only_a_right": a_right & ~b_right,
        "only_b_right": ~a_right & b_right,
        "both_wrong": ~a_right & ~b_right,
    }
    return (
        prefix_columns(sums, "a_")
        .join(prefix_columns(sums, "b_"), F.col("a_pattern") == F.col("b_pattern"))
        .filter(F.col("a_model_name") < F.col("b_model_name"))
        .groupBy(
            F.col("a_model_name").alias("model_a"),
            F.col("b_model_name").alias("model_b"),
        )
        .agg(
            F.sum(games).alias("games"),
            *[F.sum(games * flag(holds)).alias(name) for name, holds in cells.items()],
            *[
                (F.sum(f"{model}_error") / F.sum(games)).alias(f"brier_{model}")
                for model in "ab"
            ],
        )
    )
