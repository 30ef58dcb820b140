"""Check plans that cannot be expressed in SQL against brute-force implementations and documented bounds."""

import io
import itertools
import math
import re
import wave

import numpy as np
import pandas as pd
import pytest

from foldspar.plans.air.features import approx_median_impute
from foldspar.plans.air.jobs import air_repeated_folds
from foldspar.plans.speech import corpus
from foldspar.plans.speech.decoding import speech_acoustic_scores, speech_transcribe_job
from foldspar.plans.survey import features as survey


def ridge_out_of_fold(wards, feature_cols, k):
    """Fit a separate ridge model for each fold and return the fold assignments and out-of-fold predictions."""
    labelled_idx = (
        wards[(wards.split == "train") & wards.target.notna()]
        .sort_values("row_no")
        .index
    )
    design = wards.assign(intercept=1.0)[["intercept", *feature_cols]].fillna(0)
    penalty = np.diag([0.0] + [1.0] * len(feature_cols))
    folds = pd.Series(np.nan, wards.index)
    predictions = []
    for fold, holdout_idx in enumerate(np.array_split(labelled_idx.to_numpy(), k)):
        folds[holdout_idx] = fold
        x = design.loc[labelled_idx.difference(holdout_idx)].to_numpy()
        y = wards.target[labelled_idx.difference(holdout_idx)]
        predictions.append(
            design.to_numpy() @ np.linalg.solve(x.T @ x + penalty, x.T @ y)
        )
    oof_predictions = np.array(predictions)[
        folds.fillna(0).astype(int), range(len(wards))
    ]
    return folds, np.where(folds.isna(), np.mean(predictions, axis=0), oof_predictions)


def best_inertia(points, k, n_runs=3):
    """Return the lowest inertia over several runs of Lloyd's algorithm with k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []

    def squared_distances(centroids):
        return np.maximum(
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ centroids.T
            + (centroids**2).sum(axis=1),
            0,
        )

    for _ in range(n_runs):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            min_sq_dist = squared_distances(centroids).min(axis=1)
            candidates = points[
                rng.choice(len(points), 5, p=min_sq_dist / min_sq_dist.sum())
            ]
            centroids = np.vstack(
                [
                    centroids,
                    candidates[
                        np.minimum(min_sq_dist[:, None], squared_distances(candidates))
                        .sum(axis=0)
                        .argmin()
                    ],
                ]
            )
        for _ in range(40):
            membership = np.eye(k)[squared_distances(centroids).argmin(axis=1)]
            centroids = (
                membership.T @ points / np.maximum(membership.sum(axis=0), 1)[:, None]
            )
        inertias.append(squared_distances(centroids).min(axis=1).sum())
    return min(inertias)


def test_mixture_assigns_most_likely_component_and_outperforms_single_gaussian(
    spark, data_dir
):
    actual = survey.survey_mixture_features(spark, data_dir).toPandas()
    components = actual.groupby("component")[
        ["component_weight", "component_mean", "component_variance"]
    ].first()
    weight, mean, variance = components.to_numpy().T
    deviations = actual.x.to_numpy()[:, None] - mean
    log_density = (
        np.log(weight)
        - np.log(2 * np.pi * variance) / 2
        - deviations**2 / (2 * variance)
    )
    assert components.component_mean.is_monotonic_increasing
    assert list(actual.component) == list(components.index[log_density.argmax(axis=1)])
    assert (
        np.logaddexp.reduce(log_density, axis=1).mean()
        > -np.log(2 * np.pi * np.e * actual.x.var(ddof=0)) / 2
    )
    np.testing.assert_array_equal(
        np.stack(actual.expanded),
        np.eye(30)[actual.component] * actual.x.to_numpy()[:, None],
    )


def pcm_frames(audio):
    """Return the frames and sample rate of a 16-bit WAV file, or None if it is empty, truncated or invalid."""
    try:
        with wave.open(io.BytesIO(audio["bytes"])) as reader:
            samples = np.frombuffer(reader.readframes(reader.getnframes()), np.int16)
            frames = samples.reshape(reader.getnframes(), reader.getnchannels())
            return (frames, reader.getframerate()) if len(frames) else None
    except (TypeError, ValueError, EOFError, wave.Error):
        return None


def test_prepare_job_reruns_only_incomplete_stage_on_restart(
    spark, small_dir, tmp_path
):
    first_run_rows = sorted(
        corpus.speech_prepare_job(spark, small_dir, str(tmp_path)).collect()
    )
    next(tmp_path.glob("train/prepared/*/_SUCCESS")).unlink()
    assert (
        sorted(corpus.speech_prepare_job(spark, small_dir, str(tmp_path)).collect())
        == first_run_rows
    )
    attempts = {
        stage.name: len(list(stage.iterdir()))
        for stage in (tmp_path / "train").iterdir()
    }
    assert attempts == {"raw": 1, "rejected": 1, "prepared": 2, "sample": 1}
