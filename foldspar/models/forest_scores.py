"""Predict class probabilities from a saved pipeline, scoring a final forest stage in batches, one tree at a time.

MLlib evaluates all trees for each row, so a forest larger than the CPU cache is reloaded from memory for every row.
This module sums the tree votes in the same order as MLlib and produces identical probabilities.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from foldspar.models.nodes import tree_nodes
from foldspar.models.store import load_model
from foldspar.models.training import as_array
from foldspar.operators.batches import from_matrix, to_matrix
from foldspar.sources.storage import ship_package


class _FlatTree(NamedTuple):
    """An array-backed tree. For node k, ``onward`` holds the right child's slot at 2k and the left's at 2k + 1."""

    feature: np.ndarray
    threshold: np.ndarray
    onward: np.ndarray
    class_shares: np.ndarray
    depth: int

    def votes(self, rows: np.ndarray) -> np.ndarray:
        offsets = np.arange(len(rows)) * rows.shape[1]
        slots = np.zeros(len(rows), np.intp)
        feature = self.feature.repeat(2)
        threshold = self.threshold.repeat(2)
        for _ in range(self.depth):
            slots += rows.take(
                offsets + feature.take(slots, mode="wrap"), mode="wrap"
            ) <= threshold.take(slots, mode="wrap")
            slots = self.onward.take(slots, mode="wrap")
        return self.class_shares.take(slots >> 1, axis=0, mode="wrap")


def _flatten_trees(nodes: DataFrame, n_classes: int) -> Iterator[_FlatTree]:
    """Convert one forest's ``tree_nodes`` to array-backed trees in which each leaf points to itself."""
    projected_df = nodes.selectExpr(
        "tree_no",
        "node_id",
        "coalesce(feature_no, 0L) AS feature",
        "coalesce(threshold, 0D) AS threshold",
        "array(coalesce(right_id, node_id), coalesce(left_id, node_id)) AS children",
        "class_weights",
    )
    table = projected_df.toArrow().sort_by(
        [("tree_no", "ascending"), ("node_id", "ascending")]
    )
    node_ids, features, thresholds = (
        table[name].to_numpy() for name in ("node_id", "feature", "threshold")
    )
    children = to_matrix(table["children"].combine_chunks(), 2).astype(np.intp)
    weights = to_matrix(table["class_weights"].combine_chunks(), n_classes)
    totals = weights.sum(axis=1, keepdims=True)
    class_probs = weights / np.where(totals, totals, 1)
    for bounds in pairwise([*np.flatnonzero(node_ids == 0), len(node_ids)]):
        span = slice(*bounds)
        level_nodes = np.zeros(1, np.intp)
        depth = 0
        while len(
            split_nodes := level_nodes[children[span][level_nodes, 0] != level_nodes]
        ):
            level_nodes = children[span][split_nodes].ravel()
            depth = depth + 1
        yield _FlatTree(
            features[span],
            thresholds[span],
            2 * children[span].ravel(),
            class_probs[span],
            depth,
        )


def _forest_probabilities(
    nodes: DataFrame, features: Column, n_features: int, n_classes: int
) -> Column:
    ship_package(nodes.sparkSession)
    broadcast_trees = nodes.sparkSession.sparkContext.broadcast(
        list(_flatten_trees(nodes, n_classes))
    )

    @arrow_udf("array<double>")
    def probabilities(batch: pa.Array) -> pa.Array:
        rows = to_matrix(batch, n_features)
        votes = np.zeros((len(batch), n_classes))
        for tree in broadcast_trees.value:
            votes += tree.votes(rows)
        return from_matrix(votes / votes.sum(axis=1, keepdims=True))

    return probabilities(features)


def predict_probabilities(df: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved pipeline that ends in a classifier. ``probability`` is an array with an entry for each class."""
    *preprocessing, classifier = load_model(df.sparkSession, model_path).stages
    feature_df = PipelineModel(preprocessing).transform(df)
    if isinstance(classifier, RandomForestClassificationModel):
        n_features = classifier.numFeatures
        n_classes = classifier.numClasses
        nodes = tree_nodes(df.sparkSession, model_path, [""] * n_features).filter(
            f"stage_no = {len(preprocessing)}"
        )
        if nodes.filter("left_categories IS NOT NULL").isEmpty():
            features = as_array(feature_df, classifier.getFeaturesCol())
            return feature_df.withColumn(
                "probability",
                _forest_probabilities(nodes, features, n_features, n_classes),
            )
    scored_df = classifier.transform(feature_df)
    return scored_df.withColumn("probability", as_array(scored_df, "probability"))
