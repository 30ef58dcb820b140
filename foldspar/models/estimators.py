"""MLlib estimators configured for this library's ``features`` and ``label`` columns."""

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.ml.feature import IDF, HashingTF, MinMaxScaler, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame

from foldspar.models.forests import ShardedForestClassifier, ShardedForestRegressor
from foldspar.models.network import BlockNetwork

logger = logging.getLogger(__name__)

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30


def fit_with_convergence_check(estimator: Estimator, df: DataFrame) -> PipelineModel:
    """Fit a copy of the estimator and log a warning for each optimizer that reached its iteration limit."""
    model = estimator.copy().fit(df)
    model = model if isinstance(model, PipelineModel) else PipelineModel([model])
    for stage in model.stages:
        if (
            isinstance(
                stage, LogisticRegressionModel | MultilayerPerceptronClassificationModel
            )
            and stage.hasSummary
        ):
            summary = (
                stage.summary
                if isinstance(stage, LogisticRegressionModel)
                else stage.summary()
            )
            if summary.totalIterations >= stage.getMaxIter():
                logger.warning(
                    "%s used all %d iterations and may not have converged",
                    stage.uid,
                    stage.getMaxIter(),
                )
    return model


def random_forest(
    n_trees: int,
    depth: int = MAX_DEPTH,
    *,
    impurity: str = "gini",
    min_leaf_rows: int = 1,
    min_leaf_share: float = 0.0,
    bins: int = 255,
    seed: int = 0,
) -> Estimator:
    """Build a random forest: a classifier for 'gini' or 'entropy' impurity, or a regressor for 'variance'.

    Deep trees get larger with more data. ``min_leaf_share``, the minimum fraction of all rows per leaf, caps the
    leaf count regardless of dataset size.
    """
    forest_cls = (
        ShardedForestRegressor if impurity == "variance" else ShardedForestClassifier
    )
    return forest_cls(
        numTrees=n_trees,
        maxDepth=depth,
        maxBins=bins,
        impurity=impurity,
        minInstancesPerNode=min_leaf_rows,
        minWeightFractionPerNode=min_leaf_share,
        # Cache each row's node ids to avoid sending all unfinished trees to every task on every pass.
        cacheNodeIds=True,
        seed=seed,
    )


def mlp_classifier(
    n_features: int,
    n_classes: int = 2,
    hidden: tuple[int, ...] = (128, 128),
    max_iterations: int = 40,
    seed: int = 0,
) -> Estimator:
    """Build a pipeline of a min-max scaler and a feed-forward network, so the scaler is refitted on each fold."""
    network = BlockNetwork(
        featuresCol="scaled",
        layers=[n_features, *hidden, n_classes],
        maxIter=max_iterations,
        seed=seed,
    )
    return Pipeline(
        stages=[MinMaxScaler(inputCol="features", outputCol="scaled"), network]
    )


def text_classifier(
    text: str, n_buckets: int = 1 << 17, penalty: float = 1e-4, max_iterations: int = 40
) -> Estimator:
    """Build a multinomial logistic regression pipeline on TF-IDF features of word and symbol tokens.

    Feature hashing keeps the model size independent of the vocabulary without dropping any tokens.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol=text,
                outputCol="tokens",
                pattern=r"[\p{L}\p{N}_]+|\S",
                gaps=False,
            ),
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=n_buckets),
            IDF(inputCol="counts", outputCol="weighted"),
            Normalizer(inputCol="weighted", outputCol="features"),
            LogisticRegression(
                family="multinomial",
                regParam=penalty,
                standardization=False,
                maxIter=max_iterations,
            ),
        ]
    )
