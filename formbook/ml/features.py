"""Feature selection, preprocessing and diagnostics for matchup models."""

import re
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import flag, quoted
from formbook.operators.columns import numeric_columns
from formbook.session import ensure_codegen_method_limit
from formbook.sources.scratch import materialize

LABEL = "home_win"
POLICIES = ("pregame", "all_numeric")

_TEXT_IDS = ("home_game_id", "away_game_id", "home_season_id", "away_season_id")
_PREGAME = re.compile(
    r"(home|away)_(.+_roll_\d+|win_streak_\d+|rest_days|is_b2b|rest_3plus)"
)


def get_feature_columns(
    df: DataFrame, label: str = LABEL, policy: str = "pregame"
) -> list[str]:
    """Return the matchup feature columns in schema order.

    ``pregame`` selects features known before the game: rolling means, win counts and rest.
    ``all_numeric`` selects every numeric column except the label, plus ids stored as strings.
    It leaks the game result and exists to demonstrate target leakage.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    if policy == "pregame":
        return [name for name in df.columns if _PREGAME.fullmatch(name)]
    numeric_cols = set(numeric_columns(df, exclude=[label]))
    return [name for name in df.columns if name in numeric_cols or name in _TEXT_IDS]


def build_feature_matrix(model_data: DataFrame, *keep: str) -> DataFrame:
    """Select the matchup key, label, pre-game features and any extra columns in ``keep``."""
    ensure_codegen_method_limit(model_data.sparkSession)
    selected_cols = [
        "home_team_id",
        "away_team_id",
        LABEL,
        *get_feature_columns(model_data),
        *keep,
    ]
    return model_data.select(
        F.col("home_game_id").alias("game_id"), *dict.fromkeys(selected_cols)
    )


def materialize_feature_matrix(model_data: DataFrame, *keep: str) -> DataFrame:
    """Materialize the feature matrix, since splitting, fitting and scoring each read it."""
    return materialize(build_feature_matrix(model_data, *keep), "matrix")


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then ``features`` in order, filling missing feature columns with 0."""
    existing_cols = set(df.columns)
    return df.select(
        *keep,
        *[
            name if name in existing_cols else F.lit(0.0).alias(name)
            for name in features
        ],
    )


def sanitize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast features to double, replacing null, non-numeric and non-finite values with 0."""
    ensure_codegen_method_limit(df.sparkSession)
    return df.withColumns({name: _finite_or_zero(name) for name in features})


def _finite_or_zero(name: str) -> Column:
    cast_expr = f"try_cast({quoted(name)} AS DOUBLE)"
    return F.expr(f"if(abs({cast_expr}) < double('Infinity'), {cast_expr}, 0D)")


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the first stage of every pipeline, which also stores a saved model's ordered feature list."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def assemble_features(
    df: DataFrame, label: str = LABEL, policy: str = "pregame"
) -> DataFrame:
    """Convert matchups to labelled ``features`` vectors for any MLlib estimator."""
    return build_feature_vectors(df, get_feature_columns(df, label, policy), [label])


def build_feature_vectors(
    df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Assemble the given features into a ``features`` vector column, followed by the label columns."""
    sanitized_df = sanitize_features(df.select(*features, *labels), features)
    return build_assembler(features).transform(sanitized_df).select("features", *labels)


def compute_label_correlations(model_data: DataFrame) -> DataFrame:
    """Compute each numeric column's Pearson correlation with the label, or null if either is constant."""
    features = get_feature_columns(model_data, policy="all_numeric")
    stddev_product = F.stddev_pop("value") * F.stddev_pop(LABEL)
    correlation = F.when(
        _is_non_constant("value") & _is_non_constant(LABEL),
        F.covar_pop("value", LABEL) / stddev_product,
    )
    correlations_df = (
        _unpivot_features(model_data, features, LABEL)
        .groupBy("place")
        .agg(F.count("*").alias("pairs"), correlation.alias("correlation"))
    )
    return (
        _feature_names_df(model_data, features)
        .join(correlations_df, "place", "left")
        .select(
            "feature",
            flag(F.col("feature").isin(get_feature_columns(model_data))).alias(
                "is_pregame"
            ),
            F.coalesce("pairs", F.lit(0)).alias("pairs"),
            "correlation",
        )
    )


def compute_feature_drift(train: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Compare each feature's mean and standard deviation between the training and scoring data.

    ``shift`` is the change in the mean, measured in training standard deviations.
    """
    features = get_feature_columns(train)
    drift_df = _feature_names_df(train, features)
    for name, df in (("train", train), ("upcoming", upcoming)):
        stats_df = (
            _unpivot_features(df, features)
            .groupBy("place")
            .agg(
                F.avg("value").alias(f"{name}_mean"),
                F.when(_is_non_constant("value"), F.stddev_pop("value"))
                .otherwise(0.0)
                .alias(f"{name}_stddev"),
            )
        )
        drift_df = drift_df.join(stats_df, "place", "left")
    shift = F.try_divide(
        F.col("upcoming_mean") - F.col("train_mean"), F.col("train_stddev")
    )
    return drift_df.withColumn("shift", shift).drop("place")


def _unpivot_features(df: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot to one row per value, since a narrow aggregate compiles far better than a very wide one."""
    values = F.array(*[F.col(name).try_cast("double") for name in features])
    return sanitize_features(
        df.select(*keep, F.posexplode(values).alias("place", "value")), ["value"]
    )


def _feature_names_df(df: DataFrame, features: Sequence[str]) -> DataFrame:
    names = F.posexplode(F.lit(list(features))).alias("place", "feature")
    return df.sparkSession.range(1, numPartitions=1).select(names)


def _is_non_constant(name: str) -> Column:
    return F.min(name) < F.max(name)
