"""Convert trees to a node table, and read and write it in MLlib's random forest format."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import SparkSession

from formbook.schemas import DOUBLE, INT, TEXT, build_schema
from formbook.sources import files
from formbook.sources.literal import literal_table

_MODEL_CLASS = "org.apache.spark.ml.classification.RandomForestClassificationModel"
_TREE_CLASS = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
_TREE_METADATA_SCHEMA = build_schema(treeID=INT, metadata=TEXT, weights=DOUBLE)
_NODE_DATA_EXPR = """struct(
    int(id) AS id,
    double(wins > losses) AS prediction,
    2D * wins * losses / pow(greatest(wins + losses, 1), 2) AS impurity,
    array(double(losses), double(wins)) AS impurityStats,
    wins + losses AS rawCount,
    if(is_leaf, -1D, gain) AS gain,
    int(if(is_leaf, -1, left_id)) AS leftChild,
    int(if(is_leaf, -1, right_id)) AS rightChild,
    struct(
        if(is_leaf, -1, feature) AS featureIndex,
        if(is_leaf, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""
_NODE_COLUMNS = [
    "treeID",
    "id",
    "bigint(impurityStats[0]) AS losses",
    "bigint(impurityStats[1]) AS wins",
    "leftChild < 0 AS is_leaf",
    "gain",
    "leftChild AS left_id",
    "rightChild AS right_id",
    "split.featureIndex AS feature",
    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
]


def write_forest(
    spark: SparkSession,
    path: str,
    estimator: RandomForestClassifier,
    nodes: pa.Table,
    num_features: int,
) -> None:
    """Write a node table to a new directory as an MLlib model with the params of ``estimator``."""
    num_trees = estimator.getNumTrees()
    model_metadata = {
        "class": _MODEL_CLASS,
        "numFeatures": num_features,
        "numClasses": 2,
        "numTrees": num_trees,
    }
    DefaultParamsWriter.saveMetadata(estimator, path, spark, model_metadata)
    tree_metadata = {
        "class": _TREE_CLASS,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }
    tree_metadata["paramMap"] = {"maxDepth": estimator.getMaxDepth()}
    tree_rows = [
        (i, json.dumps(tree_metadata | {"uid": f"tree_{i}"}), 1.0)
        for i in range(num_trees)
    ]
    literal_table(spark, tree_rows, _TREE_METADATA_SCHEMA).coalesce(1).write.parquet(
        files.join(path, "treesMetadata")
    )
    nodes_df = spark.createDataFrame(nodes).repartition("treeID")
    nodes_df.selectExpr("treeID", _NODE_DATA_EXPR).write.parquet(
        files.join(path, "data")
    )


def read_forest(
    spark: SparkSession, path: str
) -> tuple[RandomForestClassifier, pa.Table]:
    """Read the estimator params and node table of a saved two-class forest with continuous features."""
    estimator = RandomForestClassifier()
    DefaultParamsReader.getAndSetParams(
        estimator, DefaultParamsReader.loadMetadata(path, spark)
    )
    nodes_df = spark.read.parquet(files.join(path, "data")).select(
        "treeID", "nodeData.*"
    )
    return estimator, nodes_df.selectExpr(*_NODE_COLUMNS).toArrow()


def build_node_table(nodes: np.ndarray, bin_edges: Sequence[np.ndarray]) -> pa.Table:
    """Build a node table from ``grow_trees`` output, computing gains and mapping bins to thresholds."""
    left = nodes["left"]
    is_leaf = nodes["left"] == np.arange(len(nodes))
    right = left + ~is_leaf
    # Node ids start at 0 within each tree, with parents numbered before their children.
    tree_order = np.argsort(nodes["tree"], kind="stable")
    ids = np.empty(len(nodes), np.int64)
    tree_ids = nodes["tree"][tree_order]
    ids[tree_order] = np.arange(len(nodes)) - np.searchsorted(tree_ids, tree_ids)

    losses, wins = nodes["counts"].T
    sample_counts = np.maximum(losses + wins, 1)
    weighted_impurity = 2.0 * losses * wins / sample_counts
    thresholds = np.zeros(len(nodes))
    split_nodes = nodes[~is_leaf]
    thresholds[~is_leaf] = [
        bin_edges[feature][i]
        for feature, i in zip(split_nodes["feature"], split_nodes["bin"])
    ]
    return pa.table(
        {
            "treeID": nodes["tree"],
            "id": ids,
            "losses": losses,
            "wins": wins,
            "is_leaf": is_leaf,
            "gain": (
                weighted_impurity - weighted_impurity[left] - weighted_impurity[right]
            )
            / sample_counts,
            "left_id": ids[left],
            "right_id": ids[right],
            "feature": nodes["feature"],
            "threshold": thresholds,
        }
    )
