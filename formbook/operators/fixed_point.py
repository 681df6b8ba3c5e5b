"""Fixed-point iteration over a DataFrame, with Anderson acceleration."""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.sources.scratch import RollingScratch, materialize, materialize_bucketed

log = logging.getLogger("formbook")

HISTORY_SIZE = 10
# Residuals this small are treated as floating-point noise, regardless of the requested tolerance.
NOISE = 1e-12
# Restart the acceleration when the residual norm exceeds the smallest in the history by this factor.
SETBACK = 4.0


def solve_fixed_point(
    nodes: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    max_iterations: int = 500,
    separate_by: str | None = None,
    reach: float = np.inf,
    buckets: int | None = None,
) -> DataFrame:
    """Iterate until ``update_fn`` changes each node's ``value`` by at most its ``tolerance``.

    The other columns of ``nodes`` form the key. ``update_fn`` maps a DataFrame of keys and values to
    the next estimate; values start at 0. Each iteration starts from the weighted combination of recent
    results that minimizes the residual (Anderson acceleration), which converges in far fewer steps than
    plain iteration. State is materialized in scratch tables that the next iteration frees, and only a
    few aggregates per group and iteration are collected to the driver. The tables are bucketed by key
    into ``buckets`` buckets (default: one per shuffle partition), so the history is never shuffled.

    ``separate_by`` names a low-cardinality key column, such as the season, that splits the nodes into
    independent groups. Each group has its own mixing weights and is skipped once it has converged.
    Extrapolated values are clamped to within ``reach`` of the range of a node's recent results, which
    prevents floating-point overflow when ``update_fn`` is highly nonlinear.
    """
    keys = nodes.drop("tolerance").columns
    buckets = buckets or int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_key = F.col(separate_by).cast("string") if separate_by else F.lit("")
    empty_array = F.array().cast("array<double>")
    initial_state = {
        "value": F.lit(0.0),
        "results": empty_array,
        "changes": empty_array,
    }
    current = nodes.repartition(buckets, *keys).withColumns(initial_state)
    residuals = F.col("changes")
    output_cols = [*keys, F.col("results")[0].alias("value")]
    is_converged = F.abs(residuals[0]) <= F.greatest("tolerance", F.lit(NOISE))
    gram_matrices = defaultdict(lambda: np.zeros((0, 0)))
    converged = []
    scratch = RollingScratch(nodes.sparkSession)

    for iteration in range(1, max_iterations + 1):
        depth = min(iteration, HISTORY_SIZE)
        latest = {
            "results": F.col("result"),
            "changes": F.col("result") - F.col("value"),
        }
        history = [
            F.slice(F.array_prepend(n, v), 1, depth).alias(n) for n, v in latest.items()
        ]
        with scratch.step():
            updated = update_fn(current.select(*keys, "value")).withColumnRenamed(
                "value", "result"
            )
            joined = current.join(
                updated.repartition(buckets, *keys).hint("shuffle_hash"), keys
            )
            state = materialize_bucketed(
                joined.select(nodes.columns + history), keys, "values", buckets
            )

        dot_exprs = [F.sum(residuals[0] * residuals[lag]) for lag in range(depth)]
        progress = (
            state.groupBy(group_key)
            .agg(F.count("*") - F.count_if(is_converged), *dot_exprs)
            .collect()
        )
        total_unconverged = sum(num_unconverged for _, num_unconverged, *_ in progress)
        log.info(
            "Pass %d: %d problems, %d values unsettled.",
            iteration,
            len(progress),
            total_unconverged,
        )
        if not total_unconverged:
            return reduce(DataFrame.union, converged, state.select(output_cols))

        weights = {}
        for group, num_unconverged, *dot_products in progress:
            if num_unconverged:
                gram_matrices[group] = _update_gram_matrix(
                    gram_matrices[group], dot_products
                )
                weights[group] = _solve_mixing_weights(gram_matrices[group])
        group_weights = F.from_json(
            F.lit(json.dumps(weights)), "map<string, array<double>>"
        )[group_key]
        if len(weights) < len(progress):
            converged.append(
                materialize(
                    state.filter(group_weights.isNull()).select(output_cols), "solved"
                )
            )
        weighted_results = F.zip_with("results", group_weights, lambda r, w: r * w)
        extrapolated = F.aggregate(
            F.array_compact(weighted_results), F.lit(0.0), lambda acc, x: acc + x
        )
        lower_bound = F.array_min("results") - reach
        upper_bound = F.array_max("results") + reach
        clamped = F.greatest(lower_bound, F.least(extrapolated, upper_bound))
        current = state.filter(group_weights.isNotNull()).withColumn("value", clamped)
    raise RuntimeError(
        f"{total_unconverged} values still change after {max_iterations} passes."
    )


def _update_gram_matrix(gram: np.ndarray, dot_products: Sequence[float]) -> np.ndarray:
    """Prepend the latest residual's dot products to the Gram matrix, restarting it on divergence."""
    if len(gram) and dot_products[0] > SETBACK**2 * gram.diagonal().min():
        return np.array([[dot_products[0]]])
    depth = min(len(gram) + 1, HISTORY_SIZE)
    updated = np.empty((depth, depth))
    updated[1:, 1:] = gram[: depth - 1, : depth - 1]
    updated[0, :] = updated[:, 0] = dot_products[:depth]
    return updated


def _solve_mixing_weights(gram: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the weighted sum of residuals."""
    scale = 1 / np.sqrt(gram.diagonal())
    normalized_gram = gram * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(normalized_gram, scale)
    return (weights / weights.sum()).tolist()
