import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from foldspar.functions import dates

DATE_FORMATS = [dates.ISO_DATE, dates.ISO_TIME, dates.DAY_FIRST_TIME]


def parse_time(text):
    return dates.parse_timestamp(lit(text), DATE_FORMATS)


def test_calendar_features_match_pandas(spark):
    days = pd.Series(pd.date_range("2023-12-25 23:00", "2025-01-06 23:00"))
    df = spark.createDataFrame(pd.DataFrame({"text": days.astype(str)})).withColumn(
        "t", parse_time(col("text"))
    )
    features = dates.calendar_parts("t", dates.CALENDAR_PARTS) | dates.calendar_flags(
        "t", dates.CALENDAR_FLAGS
    )
    actual = df.withColumns(features).toPandas()
    expected = {
        "date": days.dt.strftime("%Y-%m-%d"),
        "iso_week": days.dt.isocalendar().week,
        "day_name": days.dt.day_name(),
        "is_weekend": days.dt.weekday >= 5,
        "is_day_5_to_9": days.dt.day // 5 == 1,
    }
    for name in features:
        assert list(actual[name]) == list(
            expected[name] if name in expected else getattr(days.dt, name)
        ), name


def test_rejects_unknown_calendar_part(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.calendar_parts("t", ["fortnight"])
