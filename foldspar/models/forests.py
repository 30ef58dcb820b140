"""Random forests without per-row, per-tree state, for datasets where MLlib's training state exceeds the data size.

MLlib caches a sample count and a node id for every row and tree, and shuffles full histograms from every partition.
This module bins the rows once into shards of bounded size. At each level, a task aggregates histograms for a subset
of the trees over a few shards, and Spark merges them by tree to choose the splits. The result is a standard MLlib
model with the same parameters and split criterion; only the random sampling differs from MLlib's.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark import RDD, SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from foldspar.functions.columns import column
from foldspar.models.bins import BinFinder
from foldspar.models.ensembles import Forest
from foldspar.models.histograms import Block, Growth, Histograms, Slab, Tree
from foldspar.models.training import as_array, as_vector
from foldspar.operators.blocks import cached, to_row_blocks
from foldspar.sources import storage

# Datasets with at most this many rows use MLlib's built-in training.
SMALL_TABLE_ROWS = 100_000
SHARD_BYTES = 96 << 20

_BLOCK_ROWS = 1 << 15
_BLOCKS_PER_SLAB = 16
# Each task reads enough shards, sequentially, to keep its histograms within this fraction of its input size.
_SHUFFLE_FRACTION = 1 / 8
_MAX_SHARDS_PER_TASK = 16
_TASK_HISTOGRAM_BYTES = 128 << 20
# Transferring a shard to a task takes about as long as aggregating one level of this many trees over it.
_SHARD_COST = 2
_DECODED_VALUES = 1 << 19
_LABEL_BYTES = 8
NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""
LEAF = (-1.0, -1, -1, (-1, [], -1))


def has_categorical_features(df: DataFrame, vector_col: str) -> bool:
    """Return whether MLlib would split any feature by category set rather than by threshold."""
    return "nominal" in df.schema[vector_col].metadata.get("ml_attr", {}).get(
        "attrs", {}
    )


def feature_matrices(
    df: DataFrame, n_features: int, *extra_cols: str, prepare: Callable = np.asarray
) -> tuple[RDD, int]:
    """Return an RDD of matrices (features, then extra columns) mapped through ``prepare``, and the rows per block."""
    block_rows = min(_BLOCK_ROWS, math.ceil(_DECODED_VALUES / n_features))
    values = concat(
        as_array(df, "features"), F.array(*extra_cols).cast("array<double>")
    )
    return (
        to_row_blocks(df, values, n_features + len(extra_cols), block_rows, prepare),
        block_rows,
    )


def compute_split_thresholds(
    df: DataFrame, n_rows: int, n_features: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's thresholds as MLlib does, using equal-``weight`` bins and the same sample size."""

    def count_values(matrix: np.ndarray) -> Iterator[tuple]:
        distinct = (np.unique(values, return_inverse=True) for values in matrix.T[:-1])
        return enumerate(
            (values, np.bincount(inverse, matrix[:, -1]))
            for values, inverse in distinct
        )

    def select_thresholds(value_counts: Iterable[tuple]) -> np.ndarray:
        values, counts = map(np.concatenate, zip(*value_counts))
        values, inverse = np.unique(values, return_inverse=True)
        midpoints = (values[:-1] + values[1:]) / 2
        cum_weights = np.bincount(inverse, counts).cumsum()
        if len(midpoints) < n_bins:
            return midpoints
        steps = np.arange(1, n_bins)
        nearest = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2,
            steps * cum_weights[-1] / n_bins,
            "right",
        )
        distinct = np.maximum.accumulate(nearest - steps) + steps
        return midpoints[distinct[distinct < len(midpoints)]]

    sample, _ = feature_matrices(
        df.sample(min(1.0, max(n_bins**2, 10_000) / n_rows), seed), n_features, "weight"
    )
    thresholds = (
        sample.flatMap(count_values)
        .groupByKey()
        .mapValues(select_thresholds)
        .collectAsMap()
    )
    return [thresholds[feature] for feature in range(n_features)]


def _build_shards(df: DataFrame, n_rows: int, thresholds: Sequence[np.ndarray]) -> RDD:
    """Convert all rows to binned blocks, in partitions of up to roughly ``SHARD_BYTES``."""
    bin_type = np.min_scalar_type(max(map(len, thresholds)))
    n_shards = math.ceil(
        n_rows * (len(thresholds) * bin_type.itemsize + _LABEL_BYTES) / SHARD_BYTES
    )
    finders = [BinFinder(feature_thresholds) for feature_thresholds in thresholds]

    def to_bins(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not np.isfinite(matrix).all():
            raise ValueError("a forest needs finite features and labels")
        bins = np.stack(
            [
                finder.find(values).astype(bin_type)
                for finder, values in zip(finders, matrix.T)
            ]
        )
        return bins, matrix[:, -1].copy()

    binned, block_rows = feature_matrices(df, len(thresholds), "label", prepare=to_bins)
    chunks_per_block = math.ceil(_BLOCK_ROWS / block_rows)

    def assign_keys(partition_id: int, chunks: Iterator[tuple]) -> Iterator[tuple]:
        return (
            ((partition_id, chunk_idx), chunk) for chunk_idx, chunk in enumerate(chunks)
        )

    def merge_chunks(chunks: Iterator[tuple]) -> Iterator[Block]:
        for batch in batched(sorted(chunks, key=itemgetter(0)), chunks_per_block):
            keys, contents = zip(*batch)
            yield Block(keys[0], *map(np.hstack, zip(*contents)))

    return (
        binned.mapPartitionsWithIndex(assign_keys)
        .partitionBy(n_shards, sum)
        .mapPartitions(merge_chunks)
    )


def _num_tree_groups(sc: SparkContext, n_partitions: int, n_trees: int) -> int:
    """Choose how many tasks read each partition, excluding cores used by concurrent jobs such as other folds."""
    n_cores = math.ceil(
        sc.defaultParallelism / (1 + len(sc.statusTracker().getActiveJobsIds()))
    )

    def estimate_duration(n_groups: int) -> int:
        return math.ceil(n_groups * n_partitions / n_cores) * (
            math.ceil(n_trees / n_groups) + _SHARD_COST
        )

    return min(range(1, n_cores + 1), key=estimate_duration)


def _grow_next_level(
    shards: RDD, growth: Growth, trees: Sequence[Tree], node_bytes: float
) -> list[Tree]:
    """Split pending nodes in one pass. With few shards, several tasks read each one, each for a subset of the trees.

    At deep levels the histograms are larger than a shard, so each task pre-aggregates several shards before the shuffle.
    """
    sc = shards.context
    n_shards = shards.getNumPartitions()
    n_bytes = node_bytes * sum(
        min(len(tree.waiting), growth.nodes_per_pass) for tree in trees
    )
    n_partitions = math.ceil(
        n_shards
        / min(
            math.ceil(n_bytes / (_SHUFFLE_FRACTION * SHARD_BYTES)), _MAX_SHARDS_PER_TASK
        )
    )
    n_groups = _num_tree_groups(sc, n_partitions, len(trees))
    if n_partitions < n_shards:
        shards, n_groups = shards.coalesce(n_partitions), max(
            n_groups, math.ceil(n_bytes / _TASK_HISTOGRAM_BYTES)
        )
    n_groups, broadcast_trees = min(len(trees), n_groups), sc.broadcast(list(trees))

    def aggregate_group(group: int) -> RDD:
        def aggregate_partition(
            partition_id: int, blocks: Iterator[Block]
        ) -> Iterator[tuple]:
            totals = {}
            for _, shard in groupby(blocks, lambda block: sum(block.key) % n_shards):
                slabs = [Slab(batch) for batch in batched(shard, _BLOCKS_PER_SLAB)]
                for tree_idx in range(group, len(broadcast_trees.value), n_groups):
                    hist = growth.histograms(broadcast_trees.value[tree_idx], slabs)
                    if n_partitions == n_shards:
                        yield tree_idx, (partition_id, hist)
                    else:
                        totals[tree_idx] = (
                            Histograms.total([totals[tree_idx], hist])
                            if tree_idx in totals
                            else hist
                        )
                slabs.clear()
            yield from (
                (tree_idx, (partition_id, hist)) for tree_idx, hist in totals.items()
            )

        partials = shards.mapPartitionsWithIndex(aggregate_partition)
        return (
            partials.map(
                lambda kv: growth.split(broadcast_trees.value[kv[0]], kv[1][1])
            )
            if n_partitions == 1
            else partials
        )

    def merge_and_split(tree_partials: tuple[int, Iterable[tuple]]) -> Tree:
        tree_idx, partials = tree_partials
        return growth.split(
            broadcast_trees.value[tree_idx],
            Histograms.total([hist for _, hist in sorted(partials, key=itemgetter(0))]),
        )

    results = sc.union([aggregate_group(group) for group in range(n_groups)])
    if n_partitions > 1:
        results = results.groupByKey(min(len(trees), n_partitions * n_groups)).map(
            merge_and_split
        )
    try:
        return results.collect()
    finally:
        broadcast_trees.destroy()


def _build_node_table(
    spark: SparkSession,
    trees: Iterable[Tree],
    growth: Growth,
    thresholds: Sequence[np.ndarray],
) -> DataFrame:
    """Prune the trees and return their nodes in MLlib's persistence format."""

    def to_node_rows(tree: Tree) -> Iterator[tuple]:
        is_split = tree.left != np.arange(len(tree.left))
        gains = growth.gains(
            tree.stats[:, tree.left], tree.stats[:, tree.left + is_split]
        )
        predictions = growth.predictions(tree.stats).astype(float)
        counts = growth.counts(tree.stats).astype(int)
        stat_arrays = (predictions, growth.impurities(tree.stats), tree.stats.T, counts)
        records = zip(
            *(
                array.tolist()
                for array in (tree.left, tree.feature, tree.cut, gains, *stat_arrays)
            )
        )
        for node_id, (left, feature, bin_idx, gain, *node_stats) in enumerate(records):
            split = (
                LEAF
                if left == node_id
                else (
                    gain,
                    left,
                    left + 1,
                    (feature, [thresholds[feature].item(bin_idx)], -1),
                )
            )
            yield tree.number, (node_id, *node_stats, *split)

    rows = (
        spark.sparkContext.parallelize(list(trees))
        .map(growth.pruned)
        .flatMap(to_node_rows)
    )
    return spark.createDataFrame(rows, NODE_SCHEMA, verifySchema=False)


def build_model_from_nodes(template: Forest, nodes: DataFrame) -> Forest:
    """Build a model from ``nodes`` and the parameters of ``template``, via shared storage and MLlib's reader."""
    spark = nodes.sparkSession
    source, target = (
        storage.output_folder(spark, None, name) for name in ("blank-forest", "forest")
    )
    template.write().session(spark).save(source)
    for subdir, fmt in (("metadata", "text"), ("treesMetadata", "parquet")):
        spark.read.load(storage.join(source, subdir), fmt).coalesce(1).write.save(
            storage.join(target, subdir), fmt
        )
    nodes.write.parquet(storage.join(target, "data"))
    return type(template).read().session(spark).load(target)


class ShardedForest:
    """Mixin for sharded training on large datasets. Unsupported parameters or categorical features fall back to MLlib.

    Training features may be arrays, which avoids converting every row to a vector and back.
    """

    def _needs_mllib(self, dataset: DataFrame) -> bool:
        unsupported = (
            self.weightCol,
            self.subsamplingRate,
            self.featureSubsetStrategy,
            self.minInfoGain,
        )
        is_in_range = self.getMaxDepth() > 0 and self.getMaxBins() < 1 << 16
        return (
            has_categorical_features(dataset, self.getFeaturesCol())
            or any(map(self.isSet, unsupported))
            or not is_in_range
        )

    def _growth(
        self, n_rows: int, n_classes: int, thresholds: Sequence[np.ndarray]
    ) -> Growth:
        feature_subset_size = (
            math.sqrt(len(thresholds)) if n_classes else len(thresholds) / 3
        )
        return Growth(
            impurity=self.getImpurity().lower(),
            n_stats=n_classes or 3,
            n_features=len(thresholds),
            n_candidates=(
                math.ceil(feature_subset_size)
                if self.getNumTrees() > 1
                else len(thresholds)
            ),
            n_bins=max(map(len, thresholds)) + 1,
            depth=self.getMaxDepth(),
            least_rows=max(
                self.getMinInstancesPerNode(),
                self.getMinWeightFractionPerNode() * n_rows,
            ),
            bootstrap=self.getBootstrap(),
            seed=self.getSeed() % 2**32,
        )

    def _fit(self, dataset: DataFrame) -> Forest:
        features = self.getFeaturesCol()
        label = self.getLabelCol()
        vector_df = dataset.withColumn(features, as_vector(dataset, features))
        if self._needs_mllib(vector_df):
            return super()._fit(vector_df)
        train_df = dataset.select(
            column(features).alias("features"),
            column(label).cast("double").alias("label"),
        )
        summary = train_df.selectExpr(
            "count(*)", "max(label)", "count_if(label < 0 OR label % 1 > 0)"
        )
        n_rows, max_label, n_invalid_labels = summary.first()
        if n_rows <= SMALL_TABLE_ROWS:
            return super()._fit(vector_df)
        # Fit on a single row with the maximum label so MLlib infers the feature and class counts.
        one_row = (
            vector_df.limit(1)
            .withColumn(label, lit(max_label))
            .withMetadata(label, dataset.schema[label].metadata)
        )
        template = super()._fit(storage.checkpoint(one_row))
        n_classes = getattr(template, "numClasses", 0)
        if n_classes and n_invalid_labels:
            raise ValueError("classes must be coded as whole numbers from 0")

        unweighted = train_df.withColumn("weight", lit(1.0))
        thresholds = compute_split_thresholds(
            unweighted, n_rows, template.numFeatures, self.getMaxBins(), self.getSeed()
        )
        growth = self._growth(n_rows, n_classes, thresholds)
        trees = {
            tree_id: Tree.root(tree_id, growth.n_stats)
            for tree_id in range(self.getNumTrees())
        }
        node_bytes = growth.node_bytes(
            mean_bins=sum(map(len, thresholds)) / len(thresholds) + 1
        )
        with cached(_build_shards(train_df, n_rows, thresholds)) as shards:
            shards.count()
            while unfinished := [tree for tree in trees.values() if len(tree.waiting)]:
                trees |= {
                    tree.number: tree
                    for tree in _grow_next_level(shards, growth, unfinished, node_bytes)
                }
        return build_model_from_nodes(
            template,
            _build_node_table(dataset.sparkSession, trees.values(), growth, thresholds),
        )


class ShardedForestClassifier(ShardedForest, RandomForestClassifier):
    """MLlib random forest classifier with sharded training for large datasets."""


class ShardedForestRegressor(ShardedForest, RandomForestRegressor):
    """MLlib random forest regressor with sharded training for large datasets."""
