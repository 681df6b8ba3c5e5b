"""Logistic regression using Newton's method, with one table scan per iteration.

MLlib's solver scales each feature by its standard deviation. A single outlier from a mistyped statistic
makes the other values of the affected features indistinguishable, so the solver stops before the minimum.
Newton's method needs no scaling and converges in about five steps, even for nearly collinear rolling means.
"""

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import quoted

_STEP_SIZES = 0.5 ** np.arange(32)
# The fit has converged once a step changes every row's log-odds by less than this.
_CONVERGENCE_TOLERANCE = 1e-4


class UnconvergedFit(RuntimeWarning):
    """Issued when a fit reaches its iteration limit without converging."""


class LogisticModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a two-class ``probability`` vector computed from an intercept and feature weights."""

    def __init__(
        self,
        coefficients: Mapping[str, float] | None = None,
        converged: bool = True,
        steps: int = 0,
    ):
        super().__init__()
        self.terms = Param(
            self, "terms", "the intercept and then the weight of each column"
        )
        self.status = Param(
            self, "status", "whether the fit converged, and how many steps it took"
        )
        self.set(self.terms, dict(coefficients or {}))
        self.set(self.status, {"converged": converged, "steps": steps})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (_, intercept), *weights = self.getOrDefault(self.terms).items()
        products = [f"{weight!r}D * {quoted(name)}" for name, weight in weights]
        probability = 1 / (1 + F.exp(-intercept - F.expr(" + ".join(products))))
        return dataset.withColumn(
            "probability", array_to_vector(F.array(1 - probability, probability))
        )


def fit_logistic(examples: DataFrame, max_iter: int) -> LogisticModel:
    """Fit a logistic regression by minimising the total log loss plus half the weights' squared L2 norm.

    The first column must be the 0/1 label and the rest finite features. Pass a materialized table.
    If all labels are equal, the intercept is infinite and the weights are 0. If the fit does not
    converge in ``max_iter`` iterations, warn and return the best model so far, marked as unconverged.
    """
    label, *features = examples.columns
    names = ["intercept", *features]
    max_abs_exprs = [f"max(abs({quoted(name)}))" for name in features]
    win_rate, *max_abs_values = examples.selectExpr(
        f"avg({quoted(label)})", "1", *max_abs_exprs
    ).first()
    if win_rate in (0, 1):
        return LogisticModel(
            dict.fromkeys(names, 0.0) | {"intercept": np.inf if win_rate else -np.inf}
        )

    penalties = np.array([0.0] + [1.0] * len(features))
    coefficients = step = np.zeros(len(names))
    for iteration in range(1, max_iter + 1):
        candidates = coefficients - np.outer(_STEP_SIZES, step)
        losses, gradient, hessian = _scan(examples, candidates)
        if best_index := np.argmin(losses + candidates**2 @ penalties / 2):
            step = step * _STEP_SIZES[best_index]
        else:
            coefficients = candidates[0]
            step = np.linalg.solve(
                hessian + np.diag(penalties), gradient + penalties * coefficients
            )
        if np.abs(step) @ max_abs_values < _CONVERGENCE_TOLERANCE:
            return LogisticModel(
                dict(zip(names, (coefficients - step).tolist())), steps=iteration
            )
    warnings.warn(
        UnconvergedFit(f"The fit has not settled after {max_iter} steps."), stacklevel=2
    )
    return LogisticModel(
        dict(zip(names, coefficients.tolist())), converged=False, steps=max_iter
    )


def _scan(
    examples: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the loss at each line search candidate, and the gradient and Hessian at the first.

    The first candidate is the full Newton step. It is nearly always the best, in which case the next
    step can be computed from the same scan.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(
            len(candidates) + candidates.shape[1] * (candidates.shape[1] + 1)
        )
        for batch in batches:
            labels, *features = (column.to_numpy() for column in batch.columns)
            design_matrix = np.column_stack([np.ones(len(labels)), *features])
            log_odds = candidates @ design_matrix.T
            probs = np.exp(-np.logaddexp(0, -log_odds[0]))
            derivatives = (
                np.vstack([probs - labels, design_matrix.T * probs * (1 - probs)])
                @ design_matrix
            )
            sums += np.append(
                np.logaddexp(0, log_odds * (1 - 2 * labels)).sum(axis=1), derivatives
            )
        yield pa.record_batch({"no": np.arange(len(sums)), "value": sums})

    totals_df = (
        examples.mapInArrow(sum_batches, "no long, value double")
        .groupBy("no")
        .sum("value")
    )
    losses, derivatives = np.split(
        totals_df.toArrow().sort_by("no")[1].to_numpy(), [len(candidates)]
    )
    gradient, *hessian = derivatives.reshape(-1, candidates.shape[1])
    # Inflate the diagonal to keep the Hessian invertible when very large values round away the penalty.
    return losses, gradient, hessian * (1 + 1e-14 * np.eye(len(gradient)))
