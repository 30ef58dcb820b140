"""End-to-end plan tests on small synthetic inputs with hand-calculated expected results."""

import math

import pandas as pd
import pytest
from foldspar.plans.churn.evaluation import evaluate_by_region
from foldspar.plans.claims.ingest import ingest_policies
from foldspar.plans.rain import forecasts
from foldspar.plans.survey import features as survey
from foldspar.plans.tweets.ingest import ingest_tweets
from foldspar.sources.schemas import (
    POLICIES,
    RAIN_REPORTS,
    RAIN_TEMPLATE,
    SUBSCRIBERS,
    SURVEY_RESPONSES,
)
from foldspar.sources.tables import read_table
from foldspar.streaming.churn import stream_churn_scoring
from foldspar.streaming.rain import stream_rain_accuracy
from tests.plans.made_up import values, write


@pytest.fixture(scope="module")
def subscribers(spark, tmp_path_factory):
    return write(
        spark,
        tmp_path_factory.mktemp("subscribers"),
        SUBSCRIBERS,
        split=["train"] * 4 + ["test"],
        region=["b", None, "b", "a", "new"],
        tenure=["D 3-6 month", "K > 24 month", None, "x", "D 3-6 month"],
        top_pack=[
            "Data:490F=2GB,7d",
            None,
            "Data:490F=2GB,7d",
            "On-net 100F=300F",
            None,
        ],
        montant=[None, 100.0, None, 400.0, None],
        frequence_rech=[None, 2.0, 4.0, 6.0, 1.0],
        revenue=[50.0, 150.0, 200.0, None, 9.0],
        regularity=[10, 4, 0, 2, 1],
        churn=[1, 0, 0, 1, None],
    )


def test_streaming_scores_match_ridge_regression(spark, tmp_path):
    input_dir = write(
        spark, tmp_path, SUBSCRIBERS, regularity=[1, 3, None], churn=[0, 1, None]
    )
    scored_df = stream_churn_scoring(spark, input_dir)
    assert values(scored_df, "missing_values", "regularity_filled") == [
        (15, 1),
        (15, 3),
        (16, 2),
    ]
    assert values(scored_df, "score") == pytest.approx([1 / 6, 5 / 6, 1 / 2])


def test_churn_metrics_by_region(spark, subscribers):
    scored_df = read_table(spark, subscribers, SUBSCRIBERS).selectExpr(
        "*", "regularity / 20 + 0.25 AS p"
    )
    metrics = {
        row.region: row[2:] for row in evaluate_by_region(scored_df, "p").collect()
    }
    assert metrics["b"] == pytest.approx((2, 1, 1, -math.log(0.75), 1))
    assert metrics["a"] == pytest.approx((1, 1, None, -math.log(0.35), 0))
    assert metrics["ALL"] == pytest.approx(
        (4, 2, 0.75, -math.log(0.75 * 0.55 * 0.75 * 0.35) / 4, 0.75)
    )


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("reports")
    write(spark, input_dir, RAIN_TEMPLATE, id=["absent", "d"])
    return write(
        spark,
        input_dir,
        RAIN_REPORTS,
        id=["a", "b", "b", "c", "d"],
        split=["train"] * 4 + ["test"],
        prediction_time=[
            "01/03/2024 09:00",
            *["2024-03-01 08:00:00"] * 2,
            "2024-02-29 23:00:00",
            "never",
        ],
        user_id=[7, 9, 9, 7, -(2**63)],
        district=["x", "x", "x", None, "y"],
        predicted_intensity=[1.0, 0.0, 0.0, 3.0, 2.0],
        target=["NORAIN", "NORAIN", "NORAIN", "HEAVYRAIN", None],
    )


def test_rain_forecasts_in_batch_and_streaming(spark, reports):
    overall_df = forecasts.rain_forecast_metrics(spark, reports).where("level = 'all'")
    assert values(overall_df, "n_reports", "accuracy", "rain_f1") == [(3, 2 / 3, 2 / 3)]
    daily_df = stream_rain_accuracy(spark, reports)
    assert values(daily_df, "district", "n_reports", "accuracy") == [
        ("Unknown", 1, 1),
        ("x", 2, 0.5),
    ]
    submission_df = forecasts.submit_own_forecasts(spark, reports)
    assert values(submission_df, "id", "target") == [
        ("absent", None),
        ("d", "MEDIUMRAIN"),
    ]


def test_survey_encodings(spark, tmp_path):
    columns = {
        "province": list("pppq"),
        "tenure": [None, 30.0, 90.0, 5.0],
        "math": ["50 - 59 %", None, "65", None],
    }
    input_dir = write(
        spark, tmp_path, SURVEY_RESPONSES, split=["train"] * 3 + ["test"], **columns
    )
    assert values(
        survey.survey_frequency_codes(spark, input_dir), "province_count"
    ) == [3, 3, 3, 1]
    assert values(
        survey.survey_grade_features(spark, input_dir), "math_mid", "n_50_69"
    )[::2] == [(54.5, 1), (65, 0)]
    province_stats_df = survey.survey_group_stats(spark, input_dir).where(
        "group_column = 'province'"
    )
    assert values(province_stats_df, "tenure_mean", "tenure_median")[2:] == [
        (40, 30),
        (None, None),
    ]


def test_survey_calendar_row_and_cross_features(spark, tmp_path):
    input_dir = write(
        spark,
        tmp_path,
        SURVEY_RESPONSES,
        split=["train"] * 3 + ["test"],
        survey_date=["2024-03-31", "2023-02-29", "2022-01-05", None],
        birthyear=[2004, 2000, 2005, None],
        tenure=[30.0, 30.0, 90.0, 5.0],
        status=["studying", None, "unemployed", "Studying"],
        survey_round=[2, 0, 4, 1],
    )
    calendar_features = values(
        survey.survey_calendar_features(spark, input_dir),
        "day_name",
        "age_band",
        "tenure_per_band",
    )
    assert calendar_features == [
        ("Sunday", 1, 30),
        (None, 7, 30 / 7),
        ("Wednesday", 0, 0),
        (None, 7, 5 / 7),
    ]
    row_features = values(
        survey.survey_row_features(spark, input_dir),
        "n_nulls",
        "status_score",
        "status_per_round",
    )
    assert row_features == [(13, 0.5, 1), (14, 2, 0), (13, 0, 0.75), (15, 2, 1)]
    cross_stats = values(
        survey.survey_cross_stats(spark, input_dir),
        "status_mean",
        "status_distinct",
        "survey_round_mean",
    )
    assert cross_stats == [(1, 2, 1), (1, 2, 1), (3, 1, 4), (None,) * 3]


def test_every_survey_feature_maps_to_source_columns(spark, small_dir):
    responses_df = read_table(spark, small_dir, SURVEY_RESPONSES)
    feature_cols = (
        survey.build_all_features(responses_df).drop(*responses_df.columns).columns
    )
    sources = {name: survey.feature_sources(name) for name in feature_cols}
    assert {
        source for source_cols in sources.values() for source in source_cols
    } == set(SURVEY_RESPONSES.attributes)
    assert sources["tenure_per_band"] == ["birthyear", "survey_date", "tenure"]
    assert sources["status_distinct"] == ["status", "tenure"]
    assert sources["n_0_29_slot_0"] == ["additional_lang", "math", "mathlit", "science"]


def test_ingest_tweets_counts_duplicates_and_preserves_text(spark, tmp_path):
    (tmp_path / "Train.csv").write_text(
        'ID,Tweets,Labels\n007," a ""b"",\nc",-1\n007," a ""b"",\nc",-1\n8,N/A,\n'
    )
    (tmp_path / "Test.csv").write_text("Tweets,ID\nback\\slash,9\n")
    assert sorted(ingest_tweets(spark, str(tmp_path)).collect()) == [
        ("007", "train", ' a "b",\nc', -1, 2),
        ("8", "train", None, None, 1),
        ("9", "test", "back\\slash", None, 1),
    ]


def test_ingest_policies_combines_splits_into_typed_table(spark, tmp_path):
    template = pd.DataFrame([dict.fromkeys(POLICIES.attributes)])
    template.assign(id="a", age="-7", gender="null", target="1").to_csv(
        tmp_path / "train.csv", index=False
    )
    template.assign(id="b", age="30.0", gender="x, y").to_csv(
        tmp_path / "test.csv", index=False
    )
    ingest_policies(spark, str(tmp_path), str(tmp_path / "out"))
    actual = values(
        read_table(spark, str(tmp_path / "out"), POLICIES),
        "split",
        "age",
        "gender",
        "target",
    )
    assert actual == [("train", -7, None, 1), ("test", 30, "x, y", None)]
