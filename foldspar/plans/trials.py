"""Short trial runs of the jobs that train many boosted models.

MLlib launches several Spark jobs per tree, and with their default settings these jobs train thousands to tens of
thousands of trees regardless of input size. A trial runs every step of its job on all rows and writes the same
outputs, but with fewer boosting rounds, coarser bins, smaller forests and no early stopping. Use it as an
end-to-end smoke test of new input data before the full run.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldspar.models.boosting import Boosting
from foldspar.models.folds import Learner
from foldspar.plans.air import jobs as air
from foldspar.plans.churn import jobs as churn
from foldspar.plans.rain import jobs as rain
from foldspar.plans.survey import jobs as survey
from foldspar.plans.wards import jobs as wards

TRIAL_BINS = 64
TRIAL_FOREST_TREES = 50


def _limit_rounds(learners: Mapping[str, Learner], n_rounds: int) -> dict[str, Learner]:
    def to_trial_learner(learner: Learner) -> Learner:
        if isinstance(learner, Boosting):
            return learner.shortened(n_rounds, TRIAL_BINS)
        return learner.copy().setParams(numTrees=TRIAL_FOREST_TREES, maxBins=TRIAL_BINS)

    return {name: to_trial_learner(learner) for name, learner in learners.items()}


_AIR_FOLD_BOOSTING = air.FOLD_BOOSTING.shortened(30, TRIAL_BINS)
_RAIN_STACK_ROUNDS = 20
_SURVEY_STACK_ROUNDS = 5


def churn_score_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``churn_score_job`` with 100 boosting rounds."""
    return churn.churn_score_job(
        spark, data_dir, output_dir, churn.CHURN_BOOSTING.shortened(100, TRIAL_BINS)
    )


def ward_regression_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``ward_regression_job`` with 12 boosting rounds in each of its 31 folds."""
    return wards.ward_regression_job(
        spark, data_dir, output_dir, wards.WARD_BOOSTING.shortened(12, TRIAL_BINS)
    )


def survey_stack_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``survey_stack_job`` with 5 rounds in each of its 60 boosted models."""
    learners = _limit_rounds(survey.stack_learners(), _SURVEY_STACK_ROUNDS)
    return survey.survey_stack_job(spark, data_dir, output_dir, learners)


def survey_importances_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``survey_stack_importances`` with the same learners as ``survey_stack_trial``."""
    learners = _limit_rounds(survey.stack_learners(), _SURVEY_STACK_ROUNDS)
    return survey.survey_stack_importances(spark, data_dir, output_dir, learners)


def rain_boosted_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``rain_boosted_job`` with 15 boosting rounds per class and fold."""
    return rain.rain_boosted_job(
        spark, data_dir, output_dir, rain.BALANCED_BOOSTING.shortened(15, TRIAL_BINS)
    )


def rain_vote_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``rain_vote_job`` with 5 rounds per boosted learner, class and fold."""
    return rain.rain_vote_job(
        spark, data_dir, output_dir, _limit_rounds(rain.ensemble_learners(), 5)
    )


def rain_logistic_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rain_logistic_stack`` with 6 rounds per boosted learner, class and fold."""
    return rain.rain_logistic_stack(
        spark, data_dir, learners=_limit_rounds(rain.ensemble_learners(), 6)
    )


def rain_stack_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``rain_stack_job`` with 20 rounds in each of its 12 boosted models."""
    learners = _limit_rounds(rain.ensemble_learners("variance"), _RAIN_STACK_ROUNDS)
    return rain.rain_stack_job(spark, data_dir, output_dir, learners)


def rain_scoring_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``score_rain_reports`` using the state saved by ``rain_stack_trial``."""
    learners = _limit_rounds(rain.ensemble_learners("variance"), _RAIN_STACK_ROUNDS)
    return rain.score_rain_reports(spark, data_dir, output_dir, learners)


def air_fold_models_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``air_fold_models_job`` with 30 boosting rounds in each of its 10 folds."""
    return air.air_fold_models_job(spark, data_dir, output_dir, _AIR_FOLD_BOOSTING)


def air_importances_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``train_air_fold_models`` with the same learner as ``air_fold_models_trial``."""
    return air.train_air_fold_models(spark, data_dir, output_dir, _AIR_FOLD_BOOSTING)


def air_scoring_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``score_air_readings`` using the models saved by ``air_fold_models_trial``."""
    return air.score_air_readings(spark, data_dir, output_dir, _AIR_FOLD_BOOSTING)


def air_blend_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``air_blend_job`` with 5 boosting rounds in each of its 60 models."""
    return air.air_blend_job(
        spark, data_dir, output_dir, _limit_rounds(air.BLEND_BOOSTING, 5)
    )


PLANS = [
    churn_score_trial,
    ward_regression_trial,
    survey_stack_trial,
    survey_importances_trial,
    rain_boosted_trial,
    rain_vote_trial,
    rain_logistic_trial,
    rain_stack_trial,
    rain_scoring_trial,
    air_fold_models_trial,
    air_importances_trial,
    air_scoring_trial,
    air_blend_trial,
]
