"""Jobs that evaluate, compare and publish archived forecasts.

Evaluation uses the landed master table, unless ``master`` gives the directory of one saved by a job.
"""

from pyspark.sql import DataFrame, SparkSession

from formbook.ml import metrics
from formbook.operators.audits import audit_visitor_sensitivity
from formbook.operators.forecasts import (
    FORECAST_KEY,
    grade,
    compare_models_pairwise,
    get_latest_forecasts,
    filter_valid_forecasts,
)
from formbook.operators.master import label_games
from formbook.operators.scoring import SHEET_HEADINGS, add_picks, format_predictions
from formbook.plans.master import load_master
from formbook.sources.csv_tables import write_csv
from formbook.sources.landed import read_table
from formbook.sources.scratch import materialize
from formbook.sources.workspace import Workspace


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_archive")


def grade_forecasts(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Join each model's latest valid forecast for a game to the game's result."""
    return grade(
        _read_archive(spark, data_dir),
        label_games(load_master(spark, data_dir, master)),
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Compute each model's accuracy alongside a baseline that always predicts a home win."""
    return metrics.accuracy(grade_forecasts(spark, data_dir, master))


def forecast_class_report(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with their averages."""
    return metrics.classification_report(grade_forecasts(spark, data_dir, master))


def forecast_confusion_matrix(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Count each model's games by actual and predicted class."""
    return metrics.confusion_matrix(grade_forecasts(spark, data_dir, master))


def forecast_roc_curve(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct probability."""
    return metrics.roc_curve(grade_forecasts(spark, data_dir, master))


def approx_roc_curve(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Approximate each model's ROC curve with 101 points for plotting, without sorting the forecasts."""
    return metrics.sketched_roc_curve(grade_forecasts(spark, data_dir, master))


def forecast_roc_auc(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(grade_forecasts(spark, data_dir, master))


def forecast_calibration(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Compare each model's predicted probabilities with the observed home win rate."""
    return metrics.calibration(grade_forecasts(spark, data_dir, master))


def compare_forecast_models(
    spark: SparkSession, data_dir: str, master: str | None = None
) -> DataFrame:
    """Compare each pair of models on the games that both forecast."""
    return compare_models_pairwise(grade_forecasts(spark, data_dir, master))


def visitor_blindness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect models whose home win probability ignores the visitor, or that always predict a home win."""
    return audit_visitor_sensitivity(
        filter_valid_forecasts(_read_archive(spark, data_dir))
    )


def publish_forecast_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's latest forecasts as CSV, sorted by date, under ``forecast_sheets``."""
    forecasts = get_latest_forecasts(_read_archive(spark, data_dir)).withColumnsRenamed(
        {"home_name": "home", "visitor_name": "visitor"}
    )
    predictions = materialize(
        add_picks(forecasts).select(*FORECAST_KEY, *SHEET_HEADINGS), "picks"
    )
    # The writer preserves the sort order only if it starts with the partition column, nulls first.
    sorted_predictions = predictions.orderBy(
        "model_name", predictions["game_date"].asc_nulls_last(), "game_id"
    )
    path = Workspace(spark, output_dir).path("forecast_sheets")
    write_csv(
        format_predictions(sorted_predictions, "model_name"),
        path,
        partition_by=["model_name"],
    )
    return predictions
