"""A fitted random forest backed by flat arrays.

MLlib's model is a graph with several objects per node, rebuilt on the driver at every load and
deserialized by every scoring task. This model returns the same probabilities and saves in MLlib's format.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import quoted
from formbook.ml.descent import TreeTraversal
from formbook.ml.forest_files import write_forest


class FlatForest(Transformer, MLWritable):
    """Scores rows using a node table and adds MLlib's output columns. Feature values must be finite."""

    def __init__(
        self,
        estimator: RandomForestClassifier,
        nodes: pa.Table,
        features: Sequence[str],
    ):
        super().__init__()
        self._resetUid(estimator.uid)
        self.settings = estimator
        self.features = list(features)
        self.nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        self.getNumTrees = estimator.getNumTrees()
        self.totalNumNodes = len(nodes)

    @property
    def featureImportances(self) -> DenseVector:
        """Normalised impurity decrease per feature, averaged over the trees with at least one split."""
        is_split = ~self._column("is_leaf")
        weighted_gain = self._column("gain") * (
            self._column("losses") + self._column("wins")
        )
        tree_gains = np.zeros((self.getNumTrees, len(self.features)))
        np.add.at(
            tree_gains,
            (self._column("treeID")[is_split], self._column("feature")[is_split]),
            weighted_gain[is_split],
        )
        nonzero_tree_gains = tree_gains[tree_gains.sum(axis=1) > 0]
        importances = (
            nonzero_tree_gains / nonzero_tree_gains.sum(axis=1, keepdims=True)
        ).sum(axis=0)
        return DenseVector(importances / (importances.sum() or 1))

    def write(self) -> MLWriter:
        return _FlatForestWriter(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        losses = F.col("_votes")[0]
        wins = F.col("_votes")[1]
        output_cols = {
            "rawPrediction": array_to_vector(F.col("_votes")),
            "probability": array_to_vector(
                F.array(losses / (losses + wins), wins / (losses + wins))
            ),
            "prediction": (wins > losses).cast("double"),
        }
        return (
            dataset.withColumn("_votes", self._votes())
            .withColumns(output_cols)
            .drop("_votes")
        )

    def _votes(self) -> Column:
        """Return each row's leaf probabilities for both classes, summed in tree order."""
        node_indices = np.arange(len(self.nodes))
        ids = self._column("id")
        is_leaf = self._column("is_leaf")
        child_ids = np.array([self._column("left_id"), self._column("right_id")])
        traversal = TreeTraversal(
            np.flatnonzero(ids == 0),
            np.where(is_leaf, node_indices, node_indices - ids + child_ids),
            np.where(is_leaf, 0, self._column("feature")),
            self._column("threshold"),
            self.settings.getMaxDepth(),
        )
        counts = np.column_stack([self._column("losses"), self._column("wins")])
        probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        @F.arrow_udf("array<double>")
        def sum_votes(*columns: pa.Array) -> pa.Array:
            sums = np.zeros((len(columns[0]), 2))
            for leaves in traversal.nodes_reached(
                np.array([c.to_numpy() for c in columns], float)
            ):
                sums += probabilities.take(leaves, axis=0, mode="wrap")
            return pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, 2, np.int32), sums.ravel()
            )

        return sum_votes(*map(quoted, self.features))

    def _column(self, name: str) -> np.ndarray:
        return self.nodes[name].to_numpy()


class _FlatForestWriter(MLWriter):
    def __init__(self, forest: FlatForest):
        super().__init__()
        self._forest = forest

    def saveImpl(self, path: str) -> None:
        forest = self._forest
        write_forest(
            self.sparkSession, path, forest.settings, forest.nodes, len(forest.features)
        )
