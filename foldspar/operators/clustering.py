"""k-means segmentation, geographic clustering and the elbow curve.

MLlib initialises the centres and fits the models for sparse vectors. Runs on numeric columns iterate together over
one cached copy of the rows, so additional runs add computation to each pass but no extra passes over the data.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    forall,
    get,
    isnotnull,
    transform,
    unwrap_udt,
)

from foldspar.functions.columns import column, complex_literal
from foldspar.functions.numeric import replace_non_finite
from foldspar.operators.aggregates import create_small_df
from foldspar.operators.batches import from_matrix, sum_over_batches, to_matrix
from foldspar.operators.blocks import cached, to_row_blocks, sum_over_blocks
from foldspar.operators.cleaning import add_columns
from foldspar.operators.layout import repartition_and_checkpoint
from foldspar.session import run_concurrently
from foldspar.sources import storage

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 300
# A run has converged once no centre moves further than this, in the units of the input points.
TOLERANCE = 0.01
_NOT_CONVERGED_MESSAGE = "%d centres were still moving after %d iterations"


@dataclass(frozen=True)
class Centres:
    """Cluster centres, stored as one row of ``points`` each, over the feature columns ``names``."""

    names: Sequence[str]
    points: np.ndarray

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each row's nearest centre and the squared distance to it."""
        sq_distances = np.stack(
            [np.square(rows - centre).sum(axis=1) for centre in self.points]
        )
        return sq_distances.argmin(axis=0), sq_distances.min(axis=0)

    def assign(self, df: DataFrame, output: str) -> DataFrame:
        """Add the nearest cluster's ID, its ``centre`` and the ``distance`` to it; null if a coordinate is missing."""

        # Use a UDF: native expressions for every centre and column generate a method too large for the JVM to compile.
        @arrow_udf("array<double>")
        def find_nearest(points: pa.Array) -> pa.Array:
            coordinates = to_matrix(points, len(self.names)).T.copy()
            labels = np.full(len(points), np.nan)
            min_sq_dist = np.full(len(points), np.inf)
            for label, centre in enumerate(self.points):
                sq_dist = sum(
                    np.square(values - centre_value)
                    for values, centre_value in zip(coordinates, centre)
                )
                labels[sq_dist < min_sq_dist], min_sq_dist = label, np.fmin(
                    min_sq_dist, sq_dist
                )
            return from_matrix(np.column_stack([labels, np.sqrt(min_sq_dist)]))

        storage.ship_package(df.sparkSession)
        scored = df.withColumn(
            "_nearest",
            find_nearest(array(*[column(name).cast("double") for name in self.names])),
        )
        raw_id, distance = (
            replace_non_finite(get("_nearest", i), None) for i in range(2)
        )
        cluster_id = raw_id.cast("int")
        centre = get(
            complex_literal(self.points.tolist(), "array<array<double>>"), cluster_id
        )
        return add_columns(
            scored, {output: cluster_id, "centre": centre, "distance": distance}
        ).drop("_nearest")

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(
            spark, path, {"names": list(self.names), "points": self.points.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centres":
        saved = storage.read_json(spark, path)
        return cls(saved["names"], np.array(saved["points"]))


class _Points(NamedTuple):
    """The same points in two formats: MLlib ``features`` vectors and NumPy row blocks."""

    vectors: DataFrame
    blocks: RDD


@contextmanager
def _cached_complete_points(
    df: DataFrame, names: Sequence[str], key: str
) -> Iterator[_Points]:
    point = array(*[replace_non_finite(name, None) for name in names])
    points_df, _ = repartition_and_checkpoint(
        df.select(column(key), point.alias("point")), key
    )
    # Use one predicate on the checkpointed array: a filter on many derived columns takes Catalyst exponential time.
    complete_df = points_df.filter(forall("point", isnotnull))
    vectors = complete_df.select(
        array_to_vector(col("point")).alias("features")
    ).persist()
    try:
        with cached(
            to_row_blocks(complete_df, "point", len(names), prepare=np.asfortranarray)
        ) as blocks:
            yield _Points(vectors, blocks)
    finally:
        vectors.unpersist()


def _run_kmeans(points: DataFrame, vector_col: str, k: int, seed: int) -> KMeansModel:
    model = KMeans(
        featuresCol=vector_col, k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(points)
    if model.summary.numIter == MAX_ITERATIONS:
        logger.warning(_NOT_CONVERGED_MESSAGE, k, MAX_ITERATIONS)
    return model


def _cluster_sums(block: np.ndarray, runs: Sequence[np.ndarray]) -> np.ndarray:
    """Return coordinate sums and a row count per cluster of each run. A run's first row also holds its cost."""
    # Shift the origin to a point within the data, so that large coordinates do not cost the distances precision.
    origin = runs[0][0]
    augmented = np.ones((block.shape[1] + 1, len(block)))
    shifted_points = np.subtract(block.T, origin[:, None], out=augmented[:-1])
    sq_norm = np.vdot(shifted_points, shifted_points)
    sums = []
    for centres in runs:
        shifted_centres = centres - origin
        stats = np.zeros((len(centres), block.shape[1] + 2))
        partial_dist = (
            np.column_stack(
                [-2 * shifted_centres, np.square(shifted_centres).sum(axis=1)]
            )
            @ augmented
        )
        min_dist = partial_dist.min(axis=0)
        is_nearest = partial_dist == min_dist
        if np.count_nonzero(is_nearest) != len(block):
            is_nearest = np.arange(len(centres))[:, None] == partial_dist.argmin(axis=0)
        one_hot = is_nearest.astype(float)
        stats[:, :-2], stats[:, -2], stats[0, -1] = (
            one_hot @ block,
            one_hot @ augmented[-1],
            sq_norm + min_dist.sum(),
        )
        sums.append(stats)
    return np.vstack(sums)


def _run_lloyd_batched(
    blocks: RDD, starts: Sequence[np.ndarray]
) -> list[tuple[float, np.ndarray]]:
    """Run Lloyd's algorithm and return the cost and centres per initialisation. Unconverged runs share each pass."""
    results = [(np.inf, centres) for centres in starts]
    active_runs = dict(enumerate(starts))
    for _ in range(MAX_ITERATIONS):
        if not active_runs:
            break
        runs = list(active_runs.values())
        sums = sum_over_blocks(blocks, partial(_cluster_sums, runs=runs))
        for run_id, stats in zip(
            list(active_runs),
            np.split(sums, np.cumsum([len(centres) for centres in runs])),
        ):
            prev_centres = active_runs.pop(run_id)
            counts = stats[:, -2:-1]
            centres = np.divide(
                stats[:, :-2], counts, out=prev_centres.copy(), where=counts > 0
            )
            results[run_id] = stats[:, -1].sum(), centres
            if np.square(centres - prev_centres).sum(axis=1).max() > TOLERANCE**2:
                active_runs[run_id] = centres
    for centres in active_runs.values():
        logger.warning(_NOT_CONVERGED_MESSAGE, len(centres), MAX_ITERATIONS)
    return results


def _find_best_centres(
    points: _Points,
    names: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    restarts: int,
) -> dict[int, Centres]:
    """Return the lowest-cost centres per k across independent runs, each initialised with MLlib's k-means||."""
    if (
        len(first_points := [vector.toArray() for (vector,) in points.vectors.take(2)])
        < 2
    ):
        return {
            k: Centres(names, np.array(first_points).reshape(-1, len(names)))
            for k in k_values
        }

    def init_centres(run: tuple[int, int]) -> np.ndarray:
        k, restart = run
        if k == 1:
            return first_points[0][None]
        return np.array(
            KMeans(k=k, seed=seed + restart, maxIter=0)
            .fit(points.vectors)
            .clusterCenters()
        )

    runs = [
        (k, restart) for k in k_values for restart in range(restarts if k > 1 else 1)
    ]
    results = _run_lloyd_batched(
        points.blocks, run_concurrently(points.vectors.sparkSession, init_centres, runs)
    )
    by_cost_desc = sorted(zip(runs, results), key=lambda run_result: -run_result[1][0])
    return {
        k: Centres(names, np.unique(centres, axis=0))
        for (k, _), (_, centres) in by_cost_desc
    }


def fit_kmeans(
    df: DataFrame,
    names: Sequence[str],
    k: int,
    key: str,
    seed: int = 0,
    restarts: int = 3,
) -> Centres:
    """Fit up to ``k`` centres on the rows whose features are all finite. Scale the features first if needed."""
    with _cached_complete_points(df, names, key) as points:
        return _find_best_centres(points, names, [k], seed, restarts)[k]


def fit_vector_kmeans(
    df: DataFrame, vector_col: str, k: int, key: str, seed: int = 0, restarts: int = 3
) -> KMeansModel:
    """Return the lowest-cost model of several runs on an MLlib vector column. Sparse vectors stay sparse."""
    train_df, n_rows = repartition_and_checkpoint(
        df.select(column(key), column(vector_col)), key
    )
    if not n_rows:
        raise ValueError("there are no rows to find centres in")
    models = run_concurrently(
        df.sparkSession,
        lambda s: _run_kmeans(train_df, vector_col, k, s),
        range(seed, seed + restarts),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_clusters(df: DataFrame, model: KMeansModel, output: str) -> DataFrame:
    """Add the nearest cluster's ID and the ``distance`` to its centre, without densifying sparse vectors."""
    points = np.array(model.clusterCenters())
    # Sum in the same order as the UDF, so a centre's squared norm cancels exactly when a vector covers all its entries.
    centres_broadcast = df.sparkSession.sparkContext.broadcast(
        (points, np.square(points).cumsum(axis=1)[:, -1])
    )

    @arrow_udf("double")
    def compute_distance(
        cluster_ids: pa.Array, indices: pa.Array, values: pa.Array
    ) -> pa.Array:
        (centres, sq_norms), labels = centres_broadcast.value, cluster_ids.to_numpy()
        row_ids = np.repeat(np.arange(len(labels)), values.value_lengths())
        coords = centres[labels[row_ids], indices.flatten().to_numpy()]
        sq_diff, stored_sq_norm = (
            np.bincount(row_ids, x**2, len(labels))
            for x in (coords - values.flatten(), coords)
        )
        return pa.array(
            np.sqrt(sq_diff + np.maximum(sq_norms[labels] - stored_sq_norm, 0))
        )

    storage.ship_package(df.sparkSession)
    vector = unwrap_udt(column(model.getFeaturesCol()))
    vector_indices = coalesce(
        vector["indices"], transform(vector["values"], lambda _, i: i)
    )
    assigned = model.transform(df, {model.predictionCol: output})
    return add_columns(
        assigned,
        {
            "distance": compute_distance(
                column(output), vector_indices, vector["values"]
            )
        },
    )


def geo_clusters(
    df: DataFrame, lat: str, lon: str, k: int, key: str, fit_on: DataFrame
) -> DataFrame:
    """Add ``area_no``, ``centre_lat`` and ``centre_lon`` from k-means on unprojected coordinates in degrees."""
    assigned = fit_kmeans(fit_on, [lat, lon], k, key).assign(df, "area_no")
    centre_cols = {"centre_lat": get("centre", 0), "centre_lon": get("centre", 1)}
    return add_columns(assigned, centre_cols).drop("centre", "distance")


def kmeans_elbow(
    df: DataFrame,
    names: Sequence[str],
    k_values: Sequence[int],
    key: str,
    seed: int = 0,
    restarts: int = 1,
) -> DataFrame:
    """Return ``n_rows``, ``inertia`` (within-cluster sum of squared distances) and ``mean_distance`` per ``k``."""
    with _cached_complete_points(df, names, key) as points:
        centres_by_k = _find_best_centres(points, names, k_values, seed, restarts)

        def sum_distances(rows: np.ndarray) -> np.ndarray:
            sq_distances = [centres_by_k[k].nearest(rows)[1] for k in k_values]
            return np.array(
                [
                    [len(sq_dist), sq_dist.sum(), np.sqrt(sq_dist).sum()]
                    for sq_dist in sq_distances
                ]
            )

        arrays_df = points.vectors.select(
            vector_to_array(col("features")).alias("point")
        )
        coordinates = [get("point", i) for i in range(len(names))]
        sums = sum_over_batches(arrays_df, coordinates, sum_distances).get(
            0, np.zeros(3 * len(k_values))
        )
    curve = [
        (k, int(n_rows), inertia, total_distance / n_rows if n_rows else None)
        for k, (n_rows, inertia, total_distance) in zip(
            k_values, sums.reshape(-1, 3).tolist()
        )
    ]
    return create_small_df(
        df.sparkSession,
        curve,
        "k int, n_rows bigint, inertia double, mean_distance double",
    )
