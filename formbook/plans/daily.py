"""The end-to-end daily pipeline as a single restartable job."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formbook import defaults
from formbook.ml.models import EmptyTrainingSetError
from formbook.plans.features import MODEL_DATA, build_team_games, load_feature_table
from formbook.plans.ingest import CLEAN_LOGS, ingest_recent_logs
from formbook.plans.predictions import PREDICTED_GAME, PREDICTIONS, publish_predictions
from formbook.plans.training import train_and_evaluate
from formbook.sources import files
from formbook.sources.workspace import Workspace

log = logging.getLogger("formbook")


def logs_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    trees: int = defaults.FOREST_TREES,
    max_depth: int = defaults.FOREST_DEPTH,
) -> DataFrame:
    """Ingest six months of logs, build features, train both models and score the schedule.

    All output is written under ``runs/RUN_DATE``. Each stage reads the previous stage's output and
    writes a completion marker, so an interrupted run resumes at its first incomplete stage.
    """
    workspace = Workspace(
        spark, Workspace(spark, output_dir).path("runs", run_date.isoformat())
    )

    def ingest() -> None:
        # Raising here leaves the stage incomplete, so a rerun picks up newly landed logs.
        if ingest_recent_logs(spark, data_dir, workspace.root, run_date).isEmpty():
            raise EmptyTrainingSetError(
                f"No regular-season logs in the window that ends on {run_date}."
            )

    stages = {
        "ingest": ingest,
        "form": lambda: build_team_games(spark, data_dir, workspace.root, CLEAN_LOGS),
        "matchups": lambda: load_feature_table(workspace, data_dir, MODEL_DATA),
        "training": lambda: train_and_evaluate(
            spark, data_dir, workspace.root, trees, max_depth
        ),
        "predictions": lambda: publish_predictions(workspace, data_dir, run_date),
    }
    for name, stage in stages.items():
        marker = workspace.path("stages", name)
        if files.is_done(spark, marker):
            log.info("Stage %s has already finished.", name)
        else:
            stage()
            files.mark_done(spark, marker)
    return workspace.read(PREDICTIONS).select(PREDICTED_GAME)
