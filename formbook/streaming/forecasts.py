"""Streaming jobs that read the forecast archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import schemas
from formbook.functions.dates import week_start
from formbook.functions.games import squared_error
from formbook.operators.dedup import BATCH_NO, dedup_keep_last, union_batches
from formbook.operators.forecasts import FORECAST_KEY, grade
from formbook.operators.joins import materialize_distinct_keys
from formbook.operators.master import label_games
from formbook.sources.landed import read_games_master
from formbook.sources.literal import empty_table
from formbook.sources.scratch import materialize
from formbook.sources.workspace import Workspace
from formbook.streaming.runner import read_stream, process_available_batches

MODEL_WEEK_KEY = ["model_name", "week_start"]


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each model's weekly accuracy in ``forecast_accuracy`` as its forecasts arrive.

    A newer forecast for a game replaces the model's earlier one, so the weeks affected by a batch are
    re-aggregated from the stored grades. The games master is labelled once per run, in the first batch.
    """
    workspace = Workspace(spark, output_dir)
    labelled = label_games(read_games_master(spark, data_dir)).dropna(
        subset=["game_date"]
    )
    labelled = labelled.select("game_id", "game_date", "home_win")
    results = Workspace(spark).table(
        "results", labelled.schema, ["game_id"], lookup=["game_id"]
    )

    def grade_forecasts(forecasts: DataFrame, games: DataFrame) -> DataFrame:
        return grade(forecasts, games).withColumn(
            "week_start", week_start(F.col("game_date"))
        )

    empty_df = grade_forecasts(empty_table(spark, schemas.FORECAST_ARCHIVE), labelled)
    grades = workspace.table(
        "forecast_accuracy/grades",
        empty_df.schema,
        FORECAST_KEY,
        ["forecast_id"],
        ["game_id"],
    )
    by_week = workspace.table(
        "forecast_accuracy/by_week",
        empty_df.schema,
        [*FORECAST_KEY, "week_start"],
        lookup=MODEL_WEEK_KEY,
    )
    weeks = workspace.table(
        "forecast_accuracy/weeks",
        compute_weekly_accuracy(empty_df).schema,
        MODEL_WEEK_KEY,
    )

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        if not results.exists():
            results.replace(labelled)
        games = results.read_matching(materialize_distinct_keys(batch, "game_id"))
        new_grades = materialize(grade_forecasts(batch, games), "grades")
        old_grades = materialize(
            grades.read_matching(new_grades.select(FORECAST_KEY)), "earlier-grades"
        )
        combined_grades = union_batches([old_grades, new_grades])
        latest_grades = dedup_keep_last(
            combined_grades, FORECAST_KEY, ["forecast_id", BATCH_NO]
        )
        # A date correction can move a game out of its old week. Merge into `grades` last so that a
        # replayed batch can still find that week.
        by_week.merge(latest_grades, replacing=old_grades.select(list(by_week.key)))
        affected_weeks = materialize_distinct_keys(combined_grades, *MODEL_WEEK_KEY)
        weeks.merge(
            compute_weekly_accuracy(by_week.read_matching(affected_weeks)),
            replacing=affected_weeks,
        )
        grades.merge(new_grades)

    stream = read_stream(spark, data_dir, "forecast_archive", files_per_batch)
    process_available_batches(stream, workspace, "forecast_accuracy", apply_batch)
    return weeks.read()


def compute_weekly_accuracy(grades: DataFrame) -> DataFrame:
    """Compute the game count, correct picks, accuracy and Brier score per model and week."""
    return grades.groupBy(*MODEL_WEEK_KEY).agg(
        F.count("*").alias("games"),
        F.sum("correct").alias("correct_games"),
        F.avg("correct").alias("accuracy"),
        F.avg(squared_error(F.col("p_home"), F.col("home_win"))).alias("brier"),
    )
