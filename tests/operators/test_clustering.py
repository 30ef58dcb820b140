import numpy as np
import pandas as pd
import pytest

from foldspar.operators import clustering

FEATURE_COLUMNS = ["x", "y"]


@pytest.fixture(scope="module")
def scattered(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(1000, 1, (400, 2)), columns=FEATURE_COLUMNS
    )
    return spark.createDataFrame(pdf.assign(id=pdf.index)).localCheckpoint()


@pytest.fixture
def passes(monkeypatch):
    """Record each call to ``sum_over_blocks`` so tests can count passes over the data."""
    calls = []
    sum_over_blocks = clustering.sum_over_blocks

    def record_call(blocks, statistic):
        calls.append(statistic)
        return sum_over_blocks(blocks, statistic)

    monkeypatch.setattr(clustering, "sum_over_blocks", record_call)
    return calls


def fit_kmeans_separately(df, ks_and_seeds):
    with clustering._cached_complete_points(df, FEATURE_COLUMNS, "id") as points:
        return [
            clustering._run_kmeans(points.vectors, "features", k, seed)
            for k, seed in ks_and_seeds
        ]


def test_elbow_shares_passes_and_matches_mllib_inertias(scattered, passes):
    curve = clustering.kmeans_elbow(
        scattered, FEATURE_COLUMNS, [1, 3, 5], "id"
    ).toPandas()
    points = scattered.toPandas()[FEATURE_COLUMNS].to_numpy()
    runs = fit_kmeans_separately(scattered, [(3, 0), (5, 0)])
    centres_per_k = [
        points.mean(axis=0)[None],
        *(np.array(run.clusterCenters()) for run in runs),
    ]
    expected = [
        np.square(points[:, None] - centres).sum(axis=2).min(axis=1).sum()
        for centres in centres_per_k
    ]
    np.testing.assert_allclose(curve.inertia, expected, rtol=1e-9)
    assert len(passes) == max(run.summary.numIter for run in runs)


def test_restarts_share_passes_and_select_lowest_cost(scattered, passes):
    actual = clustering.fit_kmeans(scattered, FEATURE_COLUMNS, 4, "id", restarts=3)
    runs = fit_kmeans_separately(scattered, [(4, seed) for seed in range(3)])
    best_run = min(runs, key=lambda run: run.summary.trainingCost)
    np.testing.assert_allclose(
        actual.points, np.unique(best_run.clusterCenters(), axis=0), rtol=1e-12
    )
    assert len(passes) == max(run.summary.numIter for run in runs)


def test_assignment_expressions_do_not_grow_with_centre_count(spark, capsys):
    rows = [
        (0.5, 0.0),
        (37.2, -2.0),
        (None, 1.0),
        (float("nan"), 1.0),
        (1.0, float("inf")),
        (1e200, 0.0),
    ]
    df = spark.createDataFrame(rows, "x double, y double").coalesce(1)
    assigned = clustering.Centres(
        FEATURE_COLUMNS, np.column_stack([np.arange(50.0), np.zeros(50)])
    ).assign(df, "cluster")
    nearest = [(0, [0.0, 0.0], 0.5), (37, [37.0, 0.0], np.sqrt((37.2 - 37) ** 2 + 4))]
    assert assigned.select("cluster", "centre", "distance").collect() == [
        *nearest,
        *[(None, None, None)] * 4,
    ]
    assigned.explain("formatted")
    assert capsys.readouterr().out.count("x#") < 50


def test_equidistant_point_is_assigned_to_first_centre_only():
    sums = clustering._cluster_sums(
        np.array([[1.0], [3.0]]), [np.array([[0.0], [2.0], [2.0]])]
    )
    assert sums[:, :-1].tolist() == [[1, 1], [3, 1], [0, 0]] and sums[:, -1].sum() == 2
