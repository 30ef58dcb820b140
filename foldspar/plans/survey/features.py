"""Feature tables for labour survey responses. Statistics are fitted on training rows and applied to both splits."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, inline, lit, size, struct

from foldspar.functions.columns import map_values, fill_null
from foldspar.functions.dates import (
    ISO_DATE,
    age_at,
    calendar_flags,
    calendar_parts,
    parse_timestamp,
)
from foldspar.functions.numeric import bucketize, ratio_or_zero, row_stats
from foldspar.functions.strings import count_bands, parse_percent_band
from foldspar.operators.cleaning import (
    add_columns,
    fill_constants,
    select_with_key,
    add_null_flags,
    add_row_null_count,
    union_tagged,
)
from foldspar.operators.decomposition import pca_scores
from foldspar.operators.encoding import (
    GROUP_STATISTICS,
    frequency_encode,
    group_cross_stats,
    group_stat_encode,
    label_encode,
)
from foldspar.operators.scaling import Scaler
from foldspar.operators.univariate import (
    Mixture,
    describe_component,
    fit_bin_centres,
    fit_mixture,
    fit_mixtures,
    gmm_expand,
    kmeans_bins,
    pick_mixture,
)
from foldspar.session import run_concurrently
from foldspar.sources.schemas import SURVEY_RESPONSES
from foldspar.sources.storage import checkpoint
from foldspar.sources.tables import is_train, read_table

ANSWER_COLUMNS = [name for name in SURVEY_RESPONSES.attributes if name != "survey_date"]
SUBJECTS = ("math", "mathlit", "additional_lang", "science")
QUALIFICATIONS = ("matric", "degree", "diploma")
FLAGS = (*QUALIFICATIONS, "female", "sa_citizen")
TEXT_CODES = {
    "status_code": "status",
    "geography_code": "geography",
    "province_code": "province",
}
# Maps each categorical column to the column holding its numeric code.
CATEGORY_CODE_COLUMNS = {
    **{name: code for code, name in TEXT_CODES.items()},
    "schoolquintile": "schoolquintile",
    "survey_round": "survey_round",
}
TENURE_GROUPS = ("province", "schoolquintile")

# Ordinal employment status scores; higher is closer to paid work. Unlisted statuses get OTHER_STATUS_SCORE.
STATUS_SCORES = {
    "unemployed": 0.0,
    "studying": 0.5,
    "self employed": 1.0,
    "other": 1.5,
    "employment programme": 1.75,
    "wage and self employed": 2.5,
}
OTHER_STATUS_SCORE = 2.0

# Maps each count column to its grade bands, exactly as they appear on the survey form.
GRADE_COUNTS = {
    "n_70_100": ("70 - 79 %", "80 - 100 %"),
    "n_50_69": ("50 - 59 %", "60 - 69 %"),
    "n_30_49": ("30 - 39 %", "40 - 49 %"),
    "n_0_29": ("0 - 29 %",),
}
# Pupils take either mathematics or mathematical literacy, so each has three grades across the four subjects.
GRADES_PER_PUPIL = 3

# Inclusive lower bounds of age bands 1 to 6, and inclusive upper bounds of grade bands 0 to 3.
AGE_EDGES = (18, 21, 24, 36, 56, 60)
UNKNOWN_AGE_BAND = 7
GRADE_EDGES = (30, 50, 60, 70)

CATEGORY_FEATURES = (
    "schoolquintile",
    "survey_round",
    *TEXT_CODES,
    *reversed(GRADE_COUNTS),
)
# Maximum number of Gaussian mixture model (GMM) components per column.
COMPONENT_LIMITS = {
    "tenure": 30,
    "status": 32,
    "geography": 32,
    "province": 29,
    "schoolquintile": 28,
    "n_70_100": 31,
    "n_50_69": 22,
    "n_30_49": 32,
    "n_0_29": 13,
    "survey_round": 27,
    "matric": 32,
    "degree": 30,
    "diploma": 27,
    "female": 25,
    "sa_citizen": 15,
    "tenure_factor": 9,
}
N_TENURE_BINS = 10


def fill_answers(responses: DataFrame) -> DataFrame:
    """Fill missing answers with 0, or '0' in string columns."""
    return fill_constants(responses, dict.fromkeys(ANSWER_COLUMNS, 0))


def _fill_and_encode(responses: DataFrame) -> DataFrame:
    return label_encode(fill_answers(responses), TEXT_CODES)


def _add_missing_indicators(responses: DataFrame) -> DataFrame:
    with_null_count = add_row_null_count(
        responses, SURVEY_RESPONSES.attributes, "n_nulls"
    )
    return add_null_flags(with_null_count, ["home_lang", "mathlit"])


def calendar_features() -> dict[str, Column]:
    """Build expressions for survey date parts and the respondent's age that year, age band and age band ratios."""
    survey_date = parse_timestamp("survey_date", [ISO_DATE])
    age = age_at(survey_date, "birthyear")
    age_band = bucketize(
        age, AGE_EDGES, range(len(AGE_EDGES) + 1), missing=UNKNOWN_AGE_BAND
    )
    return {
        **calendar_parts(
            survey_date, ["year", "quarter", "month", "day"], prefix="survey_"
        ),
        **calendar_parts(survey_date, ["day_of_year", "weekday", "day_name"]),
        **calendar_flags(
            survey_date, ["month_start", "month_end", "weekend", "day_5_to_9"]
        ),
        "age": age,
        "age_band": age_band,
        "tenure_per_band": ratio_or_zero("tenure", age_band),
        "quintile_per_band": ratio_or_zero("schoolquintile", age_band),
    }


def add_grade_features(responses: DataFrame) -> DataFrame:
    """Add each subject's grade bounds, the number of subjects per band and an overall grade."""
    bound_cols = {
        f"{subject}_{suffix}": value
        for subject in SUBJECTS
        for suffix, value in zip(("min", "max", "mid"), parse_percent_band(subject))
    }
    summary_cols = {
        name: count_bands(SUBJECTS, bands) for name, bands in GRADE_COUNTS.items()
    }
    for bound in ("min", "max"):
        grade_stats = row_stats(
            [f"{subject}_{bound}" for subject in SUBJECTS],
            "grade",
            divisor=GRADES_PER_PUPIL,
        )
        summary_cols[f"{bound}_score"] = grade_stats["grade_mean"]
    summary_cols["grade_band"] = bucketize(
        summary_cols["max_score"], GRADE_EDGES, range(len(GRADE_EDGES) + 1), "right"
    )
    return add_columns(add_columns(responses, bound_cols), summary_cols)


def row_features() -> dict[str, Column]:
    """Build expressions for the status score, row-wise statistics and ratios. Expects imputed, encoded answers."""
    education_stats = row_stats(QUALIFICATIONS, "edu")
    return {
        "status_score": map_values("status", STATUS_SCORES, OTHER_STATUS_SCORE),
        "edu_sum": education_stats["edu_sum"],
        "edu_mean": education_stats["edu_mean"],
        **row_stats([col(name).cast("bigint") for name in FLAGS], "flag"),
        "tenure_per_round": ratio_or_zero("tenure", "survey_round"),
        "tenure_per_quintile": ratio_or_zero("tenure", "schoolquintile"),
        "status_times_round": col("status_code").cast("bigint") * col("survey_round"),
        "status_per_round": ratio_or_zero("status_code", "survey_round"),
    }


def _add_frequencies(df: DataFrame, train_df: DataFrame) -> DataFrame:
    return frequency_encode(
        df, {f"{name}_count": name for name in CATEGORY_CODE_COLUMNS}, fit_on=train_df
    )


def _add_components(df: DataFrame, train_df: DataFrame) -> DataFrame:
    with_pca_flags = pca_scores(df, FLAGS, ["pca_flags"], fit_on=train_df)
    return pca_scores(
        with_pca_flags, CATEGORY_FEATURES, ["pca_categories"], fit_on=train_df
    )


def _add_tenure_factor(df: DataFrame) -> DataFrame:
    """Add standardised tenure as ``tenure_factor``, since factor analysis of one column reduces to standardisation."""
    scaler = Scaler.fit(df.filter(is_train()), ["tenure"])
    factor = (
        lit(0.0) if scaler.is_constant("tenure") else scaler.standard_scale("tenure")
    )
    return add_columns(df, {"tenure_factor": factor})


def _mixture_input(name: str) -> Column:
    numeric_col = col(CATEGORY_CODE_COLUMNS.get(name, name))
    return (numeric_col.cast("bigint") if name in FLAGS else numeric_col).cast("double")


def _fit_mixtures(df: DataFrame) -> dict[str, Mixture]:
    mixtures = fit_mixtures(
        df, [*map(_mixture_input, COMPONENT_LIMITS)], [*COMPONENT_LIMITS.values()]
    )
    return dict(zip(COMPONENT_LIMITS, mixtures))


def _expand_gmm_components(df: DataFrame, mixture: Mixture | Column) -> DataFrame:
    component_cols = [
        value.alias(name)
        for name, value in describe_component("component", mixture).items()
    ]
    return df.withColumns(gmm_expand("x", mixture)).select(
        *df.columns, "component", *component_cols, "expanded"
    )


def _add_mixture_features(df: DataFrame, fit_on: DataFrame) -> DataFrame:
    """Fit a GMM to each of the sixteen ``COMPONENT_LIMITS`` features and add one column per component."""
    array_cols, slot_cols = {}, {}
    for name, mixture in _fit_mixtures(fit_on).items():
        array_cols[f"{name}_slots"] = gmm_expand(_mixture_input(name), mixture)[
            "expanded"
        ]
        slot_cols |= {
            f"{name}_slot_{i}": get(f"{name}_slots", i)
            for i in range(len(mixture.means))
        }
    return add_columns(add_columns(df, array_cols), slot_cols).drop(*array_cols)


def build_all_features(responses: DataFrame) -> DataFrame:
    """Impute missing answers and add every feature defined in this module."""
    grades_df = add_grade_features(_fill_and_encode(_add_missing_indicators(responses)))
    row_feature_cols = (
        calendar_features() | row_features() | row_stats(CATEGORY_FEATURES, "category")
    )
    base_df = checkpoint(_add_tenure_factor(add_columns(grades_df, row_feature_cols)))
    train_df = base_df.filter(is_train())

    features_df = _add_frequencies(base_df, train_df)
    for group_col in TENURE_GROUPS:
        features_df = group_stat_encode(
            features_df,
            group_col,
            "tenure",
            ["sum", "mean"],
            train_df,
            f"{group_col}_tenure",
        )
    features_df = group_cross_stats(
        features_df, "tenure", CATEGORY_CODE_COLUMNS, train_df
    )
    features_df = _add_components(features_df, train_df)
    tenure_bin = kmeans_bins(
        "tenure", fit_bin_centres(train_df, "tenure", N_TENURE_BINS)
    )["bin_no"]
    return add_columns(
        _add_mixture_features(features_df, fit_on=base_df), {"tenure_bin": tenure_bin}
    )


def feature_sources(feature: str) -> list[str]:
    """Return the source survey columns of a ``build_all_features`` column, sorted by code point."""
    if feature in SURVEY_RESPONSES.attributes:
        return [feature]
    category_regex = "|".join(CATEGORY_CODE_COLUMNS)
    subject_regex = "|".join(SUBJECTS)
    # Maps feature name patterns to their input columns. Any column captured by the pattern is also an input.
    inputs_by_pattern = {
        r"(.+)_(?:code|count|missing|slot_\d+)": (),
        rf"({subject_regex})_(?:min|max|mid)": (),
        rf"({category_regex})_(?:mean|distinct|tenure_sum|tenure_mean)": ("tenure",),
        r"n_\d+_\d+|min_score|max_score|grade_band": SUBJECTS,
        r"survey_(?:year|quarter|month|day)|day_of_year|weekday|day_name|is_.+": (
            "survey_date",
        ),
        "age|age_band": ("survey_date", "birthyear"),
        "n_nulls": SURVEY_RESPONSES.attributes,
        "edu_.+": QUALIFICATIONS,
        "flag_.+|pca_flags": FLAGS,
        "category_.+|pca_categories": CATEGORY_FEATURES,
        "status_score": ("status",),
        "status_(?:times|per)_round": ("status", "survey_round"),
        "quintile_per_band": ("schoolquintile", "age_band"),
        "tenure_per_band": ("tenure", "age_band"),
        "tenure_per_round": ("tenure", "survey_round"),
        "tenure_per_quintile": ("tenure", "schoolquintile"),
        "tenure_factor|tenure_bin": ("tenure",),
    }
    for pattern, input_cols in inputs_by_pattern.items():
        if match := re.fullmatch(pattern, feature):
            return sorted(
                {
                    source
                    for name in (*match.groups(), *input_cols)
                    for source in feature_sources(name)
                }
            )
    raise ValueError(f"{feature} is not a survey feature")


def _select_derived_columns(df: DataFrame, *temp_cols: str) -> DataFrame:
    return df.drop(
        *[name for name in SURVEY_RESPONSES.columns if name != "person_id"], *temp_cols
    )


def survey_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey date parts and the respondent's age, age band and age band ratios."""
    return select_with_key(
        read_table(spark, data_dir, SURVEY_RESPONSES), "person_id", calendar_features()
    )


def survey_grade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric school grade bounds, subject counts per band and an overall grade."""
    return _select_derived_columns(
        add_grade_features(read_table(spark, data_dir, SURVEY_RESPONSES))
    )


def survey_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value indicators, the employment status score, row-wise statistics and ratios."""
    encoded_df = _fill_and_encode(
        _add_missing_indicators(read_table(spark, data_dir, SURVEY_RESPONSES))
    )
    return _select_derived_columns(add_columns(encoded_df, row_features()), *TEXT_CODES)


def survey_frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each category with its training row count, defaulting to 1 for unseen categories."""
    imputed_df = fill_answers(read_table(spark, data_dir, SURVEY_RESPONSES))
    return _select_derived_columns(
        _add_frequencies(imputed_df, imputed_df.filter(is_train()))
    )


def survey_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six tenure statistics over training rows, separately for each person's province and school quintile."""
    responses = fill_constants(
        read_table(spark, data_dir, SURVEY_RESPONSES), {"tenure": 0}
    )
    train_df = responses.filter(is_train())

    def compute_group_stats(group_col: str) -> DataFrame:
        keys_df = responses.select("person_id", group_col)
        return group_stat_encode(
            keys_df, group_col, "tenure", GROUP_STATISTICS, train_df
        ).drop(group_col)

    stats_by_group = dict(
        zip(TENURE_GROUPS, run_concurrently(spark, compute_group_stats, TENURE_GROUPS))
    )
    stat_cols = [f"tenure_{name}" for name in GROUP_STATISTICS]
    return union_tagged(stats_by_group, "group_column").select(
        "person_id", "group_column", *stat_cols
    )


def survey_cross_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and distinct count of five categorical columns over training rows with the same tenure."""
    responses = read_table(spark, data_dir, SURVEY_RESPONSES)
    keys_df = fill_answers(responses).select("person_id", "tenure")
    train_df = _fill_and_encode(responses).filter(is_train())
    return group_cross_stats(keys_df, "tenure", CATEGORY_CODE_COLUMNS, train_df).drop(
        "tenure"
    )


def survey_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component of the binary flags and, separately, of the categories and grade counts."""
    features_df = add_grade_features(
        _fill_and_encode(read_table(spark, data_dir, SURVEY_RESPONSES))
    )
    scores_df = _add_components(features_df, features_df.filter(is_train()))
    return scores_df.select("person_id", "pca_flags", "pca_categories")


def survey_mixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GMM to tenure over both splits and return each row's assigned component and per-component expansion."""
    tenure_df = read_table(spark, data_dir, SURVEY_RESPONSES).select(
        "person_id", fill_null("tenure", 0.0).alias("x")
    )
    return _expand_gmm_components(
        tenure_df, fit_mixture(tenure_df, "x", COMPONENT_LIMITS["tenure"])
    )


def survey_mixture_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand sixteen answer and grade count features, each with its own GMM and component limit, in long format."""
    features_df = _add_tenure_factor(
        add_grade_features(
            _fill_and_encode(read_table(spark, data_dir, SURVEY_RESPONSES))
        )
    )
    features_df = checkpoint(
        features_df.select(
            "person_id",
            *[CATEGORY_CODE_COLUMNS.get(name, name) for name in COMPONENT_LIMITS],
        )
    )
    mixtures = _fit_mixtures(features_df)
    structs = [
        struct(
            lit(name).alias("feature"),
            _mixture_input(name).alias("x"),
            lit(index).alias("column_no"),
        )
        for index, name in enumerate(mixtures)
    ]
    mixture = pick_mixture(list(mixtures.values()), "column_no")
    long_df = features_df.select("person_id", inline(array(*structs))).withColumn(
        "n_components", size(mixture)
    )
    return _expand_gmm_components(long_df, mixture).drop("column_no")


def survey_kmeans_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise tenure into ten ordered bins using k-means centroids fitted on training rows."""
    responses = read_table(spark, data_dir, SURVEY_RESPONSES)
    tenure = fill_null("tenure", 0.0)
    centroids = fit_bin_centres(responses.filter(is_train()), tenure, N_TENURE_BINS)
    return select_with_key(responses, "person_id", kmeans_bins(tenure, centroids))


PLANS = [
    survey_calendar_features,
    survey_grade_features,
    survey_row_features,
    survey_frequency_codes,
    survey_group_stats,
    survey_cross_stats,
    survey_pca_scores,
    survey_mixture_features,
    survey_mixture_bank,
    survey_kmeans_bins,
]
