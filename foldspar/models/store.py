"""Model persistence, with a manifest that lets cross-validation runs be resumed and scored later.

Each learner's directory contains ``manifest.json``, which records the planned folds, data fingerprint and settings.
Each model is saved to its own subdirectory as soon as it is fitted, and is complete once its ``fold.json`` exists.
"""

from dataclasses import asdict, dataclass
from typing import Any, NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from foldspar.models.training import Fold
from foldspar.sources import storage

_MANIFEST = "manifest.json"
_FIT_RECORD = "fold.json"
_MODEL = "mllib"
TREE_NODE_BYTES = 128


def estimate_tree_bytes(model: PipelineModel) -> int:
    """Estimate the memory used by a pipeline's random forest and boosted tree stages, in bytes."""
    return TREE_NODE_BYTES * sum(
        getattr(stage, "totalNumNodes", 0) for stage in model.stages
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline, raising ``FileNotFoundError`` if there is none at ``path``."""
    if not storage.exists(spark, storage.join(path, "metadata")):
        raise FileNotFoundError(f"{path} holds no saved model")
    return PipelineModel.read().session(spark).load(path)


class SavedModel(NamedTuple):
    """A reference to a saved model: its path and estimated in-memory size in bytes."""

    path: str
    n_bytes: int

    @classmethod
    def save(cls, spark: SparkSession, model: PipelineModel, path: str) -> Self:
        model.write().session(spark).save(path)
        return cls(
            path, max(estimate_tree_bytes(model), storage.get_size_bytes(spark, path))
        )

    def load(self, spark: SparkSession) -> PipelineModel:
        return load_model(spark, self.path)


@dataclass(frozen=True)
class Manifest:
    """A learner's training inputs. ``settings`` holds JSON values and ``rows`` is the training data fingerprint."""

    settings: Any
    rows: str
    folds: list[Fold]
    feature_names: list[str]
    n_classes: int


@dataclass(frozen=True)
class FitStore:
    """A directory of fitted models for one learner."""

    spark: SparkSession
    folder: str
    manifest: Manifest

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the existing store in ``folder``."""
        payload = storage.read_json(spark, storage.join(folder, _MANIFEST))
        return cls(
            spark,
            folder,
            Manifest(**payload | {"folds": [Fold(*fold) for fold in payload["folds"]]}),
        )

    @classmethod
    def begin_or_resume(
        cls, spark: SparkSession, folder: str, manifest: Manifest
    ) -> Self:
        """Create or reopen a store. Raise if its manifest differs, so incompatible models are never mixed."""
        if not storage.exists(spark, storage.join(folder, _MANIFEST)):
            storage.write_json(spark, storage.join(folder, _MANIFEST), asdict(manifest))
        store = cls.open(spark, folder)
        if changed := [
            name
            for name, value in asdict(manifest).items()
            if value != getattr(store.manifest, name)
        ]:
            raise ValueError(
                f"{folder} holds models of other {' and '.join(changed)}; train into a new folder"
            )
        return store

    def add(self, fold: Fold, model: PipelineModel) -> None:
        fit_dir = storage.new_attempt_path(self.folder, f"{fold.column}-{fold.number}")
        saved = SavedModel.save(self.spark, model, storage.join(fit_dir, _MODEL))
        storage.write_json(
            self.spark,
            storage.join(fit_dir, _FIT_RECORD),
            {"fold": fold, "n_bytes": saved.n_bytes},
        )

    def finished(self) -> dict[Fold, SavedModel]:
        """Return references to the fully saved models in manifest order, without loading them."""
        completed = {}
        for name in set(storage.list_names(self.spark, self.folder)) - {_MANIFEST}:
            fit_dir = storage.join(self.folder, name)
            if storage.exists(self.spark, storage.join(fit_dir, _FIT_RECORD)):
                record = storage.read_json(
                    self.spark, storage.join(fit_dir, _FIT_RECORD)
                )
                completed[Fold(*record["fold"])] = SavedModel(
                    storage.join(fit_dir, _MODEL), record["n_bytes"]
                )
        return {
            fold: completed[fold] for fold in self.manifest.folds if fold in completed
        }

    def missing(self) -> list[Fold]:
        completed = self.finished()
        return [fold for fold in self.manifest.folds if fold not in completed]
