"""Early stopping and learning curves for boosted classifiers, based on exact ROC AUC."""

from itertools import batched
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from foldspar.models.boosting import Boosting, BoostingRun
from foldspar.models.ensembles import Ensemble
from foldspar.models.residuals import ResidualShards
from foldspar.models.staged_auc import compute_exact_auc
from foldspar.operators.aggregates import create_small_df
from foldspar.operators.evaluation import roc_auc
from foldspar.sources.storage import checkpoint

_TREES_PER_PASS = 32


class EarlyStoppingResult(NamedTuple):
    """The best round's model and the learning curve (``round_no``, ``fit_auc``, ``valid_auc``, ``is_best``)."""

    model: PipelineModel
    curve: DataFrame


class AucMonitor:
    """Tracks AUC as trees are added. Margins are checkpointed between calls, so each tree is scored only once."""

    def __init__(self, df: DataFrame, valid_filter: str) -> None:
        self._scored = df.select(
            "features",
            "label",
            expr(valid_filter).alias("is_watched"),
            lit(0.0).alias("margin_0"),
        )
        self.areas: list[tuple[float | None, float | None]] = []

    def staged_losses(self, trees: Ensemble) -> list[float]:
        """Append each new tree's training and validation AUC to ``areas``. Return negated validation AUCs as losses."""
        for rounds in batched(range(len(self.areas), len(trees)), _TREES_PER_PASS):
            scored_df = self._scored.select(
                "features", "label", "is_watched", f"margin_{rounds[0]}"
            )
            for i in rounds:
                scored_df = trees[i : i + 1].add_margin(
                    scored_df, f"margin_{i}", f"margin_{i + 1}"
                )
            self._scored, margin_cols = checkpoint(scored_df), [
                f"margin_{i + 1}" for i in rounds
            ]
            stages = self._scored.unpivot(
                ["label", "is_watched"], margin_cols, "stage", "margin"
            )
            auc_rows = roc_auc(
                stages, "label", "margin", ["stage", "is_watched"]
            ).collect()
            aucs = {(row.stage, row.is_watched): row.auc for row in auc_rows}
            self.areas += [
                (aucs.get((margin_col, False)), aucs.get((margin_col, True)))
                for margin_col in margin_cols
            ]
        return [-(valid_auc or 0.0) for _, valid_auc in self.areas]


class ShardedAucMonitor:
    """An ``AucMonitor`` for sharded training. Shuffles margin arrays instead of one record per row and tree."""

    def __init__(
        self, df: DataFrame, valid_filter: str, shards: ResidualShards
    ) -> None:
        labeled_df = df.filter("label IN (0, 1)").withColumn("weight", lit(1.0))
        self.margins = shards.follow(
            [
                labeled_df.filter(f"NOT ({valid_filter})"),
                labeled_df.filter(valid_filter),
            ]
        )
        self.areas: list[tuple[float | None, float | None]] = []

    def staged_losses(self, trees: Ensemble) -> list[float]:
        for rounds in batched(range(len(self.areas), len(trees)), _TREES_PER_PASS):
            aucs = compute_exact_auc(
                self.margins.scores(rounds), self.margins.n_rows, len(rounds)
            )
            self.areas += [(aucs.get((i, 0)), aucs.get((i, 1))) for i in rounds]
        return [-(valid_auc or 0.0) for _, valid_auc in self.areas]


def train_with_early_stopping(
    df: DataFrame, settings: Boosting, valid_filter: str
) -> EarlyStoppingResult:
    """Train until AUC on the rows matching ``valid_filter`` has not strictly improved for ``patience`` rounds."""
    if not settings.patience:
        raise ValueError("stopping by AUC needs a patience")
    run = BoostingRun(df.filter(f"NOT ({valid_filter})"), settings, is_binary=True)
    monitor = (
        ShardedAucMonitor(df, valid_filter, run.shards)
        if run.shards
        else AucMonitor(df, valid_filter)
    )
    try:
        best_round = run.grow_until_stalled(monitor.staged_losses)
    finally:
        if isinstance(monitor, ShardedAucMonitor):
            monitor.margins.release()
    curve = [
        (i, train_auc, valid_auc, i == best_round)
        for i, (train_auc, valid_auc) in enumerate(monitor.areas, 1)
    ]
    schema = "round_no int, fit_auc double, valid_auc double, is_best boolean"
    return EarlyStoppingResult(
        PipelineModel([run.model(best_round)]),
        create_small_df(df.sparkSession, curve, schema),
    )
