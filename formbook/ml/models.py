"""Training, persistence and inference for the win and score models."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook import defaults
from formbook.functions.games import predict_home_win
from formbook.ml.features import (
    LABEL,
    align_features,
    build_assembler,
    get_feature_columns,
    build_feature_vectors,
    sanitize_features,
)
from formbook.ml.forest import bin_borders, binned_rows, grow_trees, hashed_examples
from formbook.ml.forest_files import build_node_table, read_forest
from formbook.ml.forest_model import FlatForest
from formbook.ml.logistic import fit_logistic
from formbook.operators.dedup import union_by_name
from formbook.sources import files
from formbook.sources.scratch import enable_checkpoints
from formbook.sources.versions import add_version, get_current_versions

# MLlib stores a bagging weight and a node id per (tree, row) pair. To bound memory, use it only up to
# this many pairs and keep the number of rows per task small.
MAX_STORED_DRAWS = 5_000_000
FOREST_ROWS_PER_TASK = 100_000
MIN_FOREST_TASKS = 8
# MLlib training params. Cache each row's node id per tree to avoid traversing the trees on every pass,
# and checkpoint the cache every ten passes. The memory budget fits one level of 400 trees up to depth 8.
FOREST_GROWTH = {"cacheNodeIds": True, "checkpointInterval": 10, "maxMemoryInMB": 256}
PARALLEL_FITS = 3
RIDGE_PENALTY = 1_000

_FOREST_MARKER = "_FOREST"
_MLLIB_PIPELINE = {"class": "org.apache.spark.ml.PipelineModel"}
# Declare both classes so that a forest trained only on home losses still outputs a win probability.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _ForestModel(RandomForestClassificationModel):
    """A random forest model that creates the Python wrappers for its trees lazily.

    PySpark 4.1 evaluates every cached property while discovering a model's params, which wraps all
    trees on each fit: about 36,000 JVM calls for 400 trees.
    """

    @property
    def trees(self):
        return super().trees


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


def train_logistic(
    train: DataFrame,
    features: Sequence[str] | None = None,
    max_iter: int = defaults.LOGISTIC_ITERATIONS,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression on unscaled features.

    The objective is the total log loss plus half the sum of squared weights. Pass a materialized table:
    each iteration rescans it, because a cached copy would be several times larger than its files.
    """
    features = features or get_feature_columns(train)
    _count_training_rows(train)
    examples = sanitize_features(train, features).select(LABEL, *features)
    return PipelineModel([build_assembler(features), fit_logistic(examples, max_iter)])


def get_logistic_coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the intercept followed by each feature's weight."""
    return model.stages[-1].getOrDefault("terms")


def get_convergence_status(model: PipelineModel) -> dict:
    """Return whether the fit ``converged`` and its number of ``steps`` (one table scan each)."""
    return model.stages[-1].getOrDefault("status")


def train_forest(
    train: DataFrame,
    features: Sequence[str] | None = None,
    num_trees: int = defaults.FOREST_TREES,
    max_depth: int = defaults.FOREST_DEPTH,
    seed: int = defaults.SEED,
    growth: Mapping[str, int] = FOREST_GROWTH,
) -> PipelineModel:
    """Fit a random forest with Gini impurity, bootstrap sampling and sqrt(n) features per split.

    Training is deterministic for the same rows on any cluster, even if partitions are recomputed after
    executor loss. When rows times trees exceeds ``MAX_STORED_DRAWS``, ``formbook.ml.forest`` replaces
    MLlib, using the same algorithm with its own sampling. Either result is saved as an MLlib model.
    ``train`` is scanned several times.
    """
    features = features or get_feature_columns(train)
    num_rows = _count_training_rows(train)
    forest = _Forest(
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        **growth,
    )
    fit = (
        _fit_with_mllib_bagging
        if num_rows * num_trees <= MAX_STORED_DRAWS
        else _fit_with_hash_bagging
    )
    return PipelineModel(
        [build_assembler(features), fit(forest, train, features, num_rows)]
    )


def _fit_with_mllib_bagging(
    forest: _Forest, train: DataFrame, features: Sequence[str], rows: int
) -> _ForestModel:
    """Partition and sort rows by content hash before fitting, since MLlib's bagging samples by position."""
    num_partitions = max(MIN_FOREST_TASKS, rows // FOREST_ROWS_PER_TASK)
    partitioned_df = (
        train.withColumn("_content", F.xxhash64(*train.columns))
        .repartition(num_partitions, "_content")
        .sortWithinPartitions("_content")
    )
    enable_checkpoints(train.sparkSession)
    with _cached(
        build_feature_vectors(partitioned_df, features, [LABEL])
    ) as vectors_df:
        return forest.fit(vectors_df.withMetadata(LABEL, _BINARY_LABEL_METADATA))


def _fit_with_hash_bagging(
    forest: _Forest, train: DataFrame, features: Sequence[str], rows: int
) -> FlatForest:
    examples = hashed_examples(train, features)
    bin_edges = bin_borders(examples, rows)
    forest_shape = len(features), forest.getNumTrees(), forest.getMaxDepth()
    with _cached(binned_rows(examples, bin_edges, rows)) as binned_df:
        nodes = grow_trees(
            binned_df, *forest_shape, forest.getSeed(), forest.getMaxMemoryInMB()
        )
    return FlatForest(forest, build_node_table(nodes, bin_edges), features)


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return a forest's normalised impurity-based importances, keyed by feature name."""
    return dict(
        zip(
            get_model_features(model),
            model.stages[-1].featureImportances.toArray().tolist(),
        )
    )


def train_linear(
    train: DataFrame, targets: Mapping[str, str], features: Sequence[str] | None = None
) -> PipelineModel:
    """Fit one single-pass ridge regression per target; ``targets`` maps label to prediction column.

    The penalty is divided by the row count, so it stabilises small samples and has little effect on
    large ones. Pass a materialized table, as for ``train_logistic``.
    """
    features = features or get_feature_columns(train)
    penalty = RIDGE_PENALTY / _count_training_rows(train)
    ridge = LinearRegression(regParam=penalty, solver="normal")
    vectors_df = build_feature_vectors(train, features, list(targets))
    regressions = [
        ridge.fit(
            vectors_df, {ridge.labelCol: label_col, ridge.predictionCol: prediction_col}
        )
        for label_col, prediction_col in targets.items()
    ]
    return PipelineModel([build_assembler(features), *regressions])


def fit_in_parallel[Setting, Model](
    spark: SparkSession, fit: Callable[[Setting], Model], settings: Iterable[Setting]
) -> dict[Setting, Model]:
    """Run independent fits in a small thread pool to keep the cluster busy between Spark jobs."""
    settings = list(settings)
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), setting)
            for setting in settings
        ]
        return {setting: future.result() for setting, future in zip(settings, futures)}


def get_model_features(model: PipelineModel) -> list[str]:
    """Return the ordered list of features the model was trained on."""
    return model.stages[0].getInputCols()


def apply_model(
    model: PipelineModel, df: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Align ``df`` to the model's features, apply the model and replace the features with ``output_cols``."""
    features = get_model_features(model)
    passthrough_cols = df.drop(*features).columns
    aligned_df = sanitize_features(
        align_features(df, features, keep=passthrough_cols), features
    )
    return model.transform(aligned_df).select(*passthrough_cols, *output_cols)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace the features with the home-win probability ``p_home`` and the ``predicted`` class."""
    return (
        apply_model(model, df, ["probability"])
        .withColumn("p_home", vector_to_array(F.col("probability"))[1])
        .withColumn("predicted", predict_home_win(F.col("p_home")))
        .drop("probability")
    )


def score_models(
    models: Mapping[str, PipelineModel], rows: DataFrame, name: str
) -> DataFrame:
    """Score ``rows`` with each model, returning its key (in column ``name``), the label and ``p_home``."""
    return union_by_name(
        score(model, rows).select(F.lit(key).alias(name), LABEL, "p_home")
        for key, model in models.items()
    )


def persist_model(
    spark: SparkSession, model: PipelineModel, path: str, note: Mapping | None = None
) -> None:
    """Save a model with its feature list. The previous version stays current until the write completes."""

    def write_model(version_dir: str) -> None:
        stage_types = [type(stage) for stage in model.stages]
        if stage_types not in (
            [VectorAssembler, _ForestModel],
            [VectorAssembler, FlatForest],
        ):
            model.save(version_dir)
            return
        # Write the metadata directly: PySpark would mark a pipeline with a Python stage as unreadable by the JVM.
        pipeline_params = {"stageUids": [stage.uid for stage in model.stages]}
        DefaultParamsWriter.saveMetadata(
            model, version_dir, spark, _MLLIB_PIPELINE, pipeline_params
        )
        for i, stage in enumerate(model.stages):
            stage.save(files.join(version_dir, "stages", f"{i}_{stage.uid}"))
        files.write_text(spark, files.join(version_dir, _FOREST_MARKER), "")

    add_version(spark, path, write_model, note=note)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at ``path``."""
    return bool(get_current_versions(spark, path))


def load_model(
    spark: SparkSession, path: str, as_of: str | None = None
) -> PipelineModel:
    """Load the latest fully saved model, or the revision given by ``as_of``.

    Models are stored in the standard ``PipelineModel`` format. A forest is loaded as a ``FlatForest``.
    """
    versions = get_current_versions(spark, path, as_of)
    if not versions:
        raise FileNotFoundError(f"No completely saved model at {path}")
    if files.exists(spark, files.join(versions[-1], _FOREST_MARKER)):
        stages_dir = files.join(versions[-1], "stages")
        assembler_dir, forest_dir = [
            files.join(stages_dir, name)
            for name in files.list_child_folders(spark, stages_dir)
        ]
        assembler = VectorAssembler.load(assembler_dir)
        return PipelineModel(
            [
                assembler,
                FlatForest(*read_forest(spark, forest_dir), assembler.getInputCols()),
            ]
        )
    return PipelineModel.load(versions[-1])


@contextmanager
def _cached(examples: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a multi-pass fit and unpersist it on exit."""
    try:
        yield examples.persist()
    finally:
        examples.unpersist()


def _count_training_rows(train: DataFrame) -> int:
    num_rows = train.count()
    if not num_rows:
        raise EmptyTrainingSetError("There are no games to learn from.")
    return num_rows
