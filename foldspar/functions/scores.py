"""Score transformations and ensembling for model outputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    lit,
    log,
    struct,
    transform,
    zip_with,
)

from foldspar.functions.columns import ColumnLike, evaluate_once, column, total


def sigmoid(score: ColumnLike) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + exp(-column(score)))


def arg_max(scores: ColumnLike) -> Column:
    """Return the zero-based index of the maximum score, taking the first in case of a tie."""
    return evaluate_once(
        column(scores),
        lambda arr: (array_position(arr, array_max(arr)) - 1).cast("int"),
    )


def best_log_probability(scores: ColumnLike) -> Column:
    """Return the log-softmax of the maximum score, subtracting the maximum first to avoid overflow."""
    col = column(scores)

    def max_log_prob(max_score: Column) -> Column:
        return 0.0 - log(
            aggregate(col, lit(0.0), lambda acc, score: acc + exp(score - max_score))
        )

    return evaluate_once(array_max(col).cast("double"), max_log_prob)


def log_softmax(scores: ColumnLike) -> Column:
    """Convert an array of scores to log probabilities."""
    col = column(scores)
    max_stats = struct(
        array_max(col).cast("double").alias("score"),
        best_log_probability(col).alias("log"),
    )
    return evaluate_once(
        max_stats,
        lambda stats: transform(
            col, lambda score: score - stats["score"] + stats["log"]
        ),
    )


def blend(
    predictions: Sequence[ColumnLike], weights: Sequence[float] | None = None
) -> Column:
    """Average the predictions of several models, with optional weights."""
    if weights is None:
        return total(predictions) / len(predictions)
    weighted = (
        column(prediction) * weight
        for prediction, weight in zip(predictions, weights, strict=True)
    )
    return total(weighted) / sum(weights)


def soft_vote(probabilities: Sequence[ColumnLike]) -> Column:
    """Average class probability arrays across models. Apply ``arg_max`` to get the predicted class."""
    summed = reduce(
        lambda left, right: zip_with(left, right, lambda a, b: a + b),
        map(column, probabilities),
    )
    return transform(summed, lambda prob_sum: prob_sum / len(probabilities))
