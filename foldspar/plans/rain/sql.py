"""Independent DuckDB reference queries that compute the exact expected results for the rain plans."""

from foldspar.plans.sql_fragments import (
    label_encode_sql,
    format_each,
    strict_timestamp_sql,
)

_LAG_OFFSETS = (1, 2, 3, 4, 7, 21, 30)
_MEASURES = {
    "intensity": "predicted_intensity",
    "confidence": "confidence",
    "length": "forecast_length",
}

DISTINCT_REPORTS_CTE = f"""
reports AS (
    SELECT *, {strict_timestamp_sql("prediction_time", "%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M")} AS report_time,
        CASE predicted_intensity WHEN 0 THEN 'NORAIN' WHEN 1 THEN 'SMALLRAIN' WHEN 2 THEN 'MEDIUMRAIN'
            WHEN 3 THEN 'HEAVYRAIN' END AS forecast
    FROM (SELECT DISTINCT * FROM rain_reports)
)"""

_CYCLICAL_ENCODING_TEMPLATE = """
    sin(2 * pi() * {0}_number / max({0}_number) FILTER (split = 'train') OVER ()) AS sin_{0},
    cos(2 * pi() * {0}_number / max({0}_number) FILTER (split = 'train') OVER ()) AS cos_{0}"""

TIME_FEATURES = f"""
WITH {DISTINCT_REPORTS_CTE},
dated AS (
    SELECT id, split, report_time, month(report_time)::INT AS month_number,
        day(report_time)::INT AS day_number, dayofyear(report_time)::INT AS day_of_year_number
    FROM reports
)
SELECT id, report_time, strftime(report_time, '%Y-%m-%d') AS report_date,
    year(report_time)::INT AS report_year, quarter(report_time)::INT AS report_quarter,
    month_number AS report_month, week(report_time)::INT AS iso_week, day_number AS report_day,
    day_of_year_number AS day_of_year, hour(report_time)::INT AS report_hour,
    (isodow(report_time) - 1)::INT AS weekday, dayname(report_time) AS day_name,
    (day_number = 1)::INT AS is_month_start, (report_time::DATE = last_day(report_time))::INT AS is_month_end,
    (weekday >= 5)::INT AS is_weekend,
    sin(2 * pi() * weekday / 7) AS sin_weekday, cos(2 * pi() * weekday / 7) AS cos_weekday,
    {format_each(_CYCLICAL_ENCODING_TEMPLATE, ["month", "day", "day_of_year"])}
FROM dated
"""

_SERIES_CTE = f"""
WITH {DISTINCT_REPORTS_CTE},
series AS (SELECT *, row_number() OVER (ORDER BY report_time NULLS LAST, id) - 1 AS row_index FROM reports)"""


def _lags_sql(prefix: str, source_col: str) -> str:
    return format_each(
        f"lag({source_col}, {{0}}) OVER (ORDER BY row_index) AS {prefix}_shift_{{0}}",
        _LAG_OFFSETS,
    )


def _filled_lags_sql(prefix: str) -> str:
    backfill_expr = (
        f"last_value({prefix}_shift_{{0}} IGNORE NULLS) OVER (ORDER BY row_index DESC)"
    )
    return format_each(f"{backfill_expr} AS {prefix}_lag_{{0}}", _LAG_OFFSETS)


def _diff_and_lags_sql(prefix: str, source_col: str) -> str:
    return (
        f"{source_col} - {prefix}_shift_1 AS {prefix}_diff, {_filled_lags_sql(prefix)}"
    )


LAG_FEATURES = f"""{_SERIES_CTE},
shifted AS (SELECT *, {", ".join(_lags_sql(*measure) for measure in _MEASURES.items())} FROM series)
SELECT id, split, row_index, {", ".join(_diff_and_lags_sql(*measure) for measure in _MEASURES.items())}
FROM shifted
"""

LABEL_SHIFTS = f"""{_SERIES_CTE},
shifted AS (SELECT *, {_lags_sql("filled", "target")} FROM series)
SELECT id, filled_shift_1 AS lag_1, filled_shift_2 AS lag_2,
    {format_each("lead(target, {0}) OVER (ORDER BY row_index) AS lead_{0}", [1, 2])}, {_filled_lags_sql("filled")}
FROM shifted
"""

REPORTER_LAGS = f"""{_SERIES_CTE}
SELECT id, user_id, row_number() OVER own - 1 AS series_index,
    {format_each("lag(predicted_intensity, {0}) OVER own AS intensity_lag_{0}", [1, 2])},
    {format_each("lead(predicted_intensity, {0}) OVER own AS intensity_lead_{0}", [1, 2])},
    predicted_intensity - intensity_lag_1 AS intensity_diff,
    last_value(confidence IGNORE NULLS) OVER backwards AS confidence_filled
FROM series
WINDOW own AS (PARTITION BY user_id ORDER BY row_index),
    backwards AS (PARTITION BY user_id ORDER BY row_index DESC)
"""

CATEGORY_CODES = f"""
WITH {DISTINCT_REPORTS_CTE}
SELECT id, {format_each(label_encode_sql("coalesce({0}, 'Unknown')") + " AS {0}_code", ["community", "district", "indicator"])},
    {label_encode_sql("coalesce(indicator_description, 'Unknown')")} AS description_code,
    {label_encode_sql("coalesce(time_observed, 'Unknown')")} AS time_observed_code,
    list_position(['HEAVYRAIN', 'NORAIN', 'SMALLRAIN', 'MEDIUMRAIN'], target) - 1 AS target_code
FROM reports
"""

ONE_HOT_CELLS = f"""
WITH {DISTINCT_REPORTS_CTE},
numbers AS (
    SELECT id, split, unnest(['confidence', 'predicted_intensity', 'forecast_length']) AS feature,
        unnest([0, 1, 2]) AS feature_index, unnest([confidence, predicted_intensity, forecast_length]) AS given
    FROM reports
),
texts AS (
    SELECT id, split, unnest(['community', 'district', 'indicator']) AS source,
        unnest([community, district, indicator]) AS given
    FROM reports
),
seen AS (
    SELECT source, given AS category, count(*) AS n,
        (2 + row_number() OVER (ORDER BY source, given))::INT AS feature_index
    FROM texts WHERE split = 'train' AND given IS NOT NULL GROUP BY source, given
),
modes AS (SELECT source, first(category ORDER BY n DESC, category) AS commonest FROM seen GROUP BY source)
SELECT id, feature, feature_index,
    coalesce(given, median(given) FILTER (split = 'train') OVER (PARTITION BY feature)) AS value
FROM numbers
UNION ALL
SELECT id, texts.source || '=' || category, feature_index, 1
FROM texts JOIN modes USING (source)
JOIN seen ON seen.source = texts.source AND category = coalesce(given, commonest)
"""

DISTRICT_FOLDS = f"""
WITH RECURSIVE {DISTINCT_REPORTS_CTE},
labelled AS (
    SELECT id, coalesce(district, 'Unknown') AS district FROM reports
    WHERE split = 'train' AND target IS NOT NULL
),
sizes AS (
    SELECT district, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, district) AS turn
    FROM labelled GROUP BY district
),
dealt(turn, district, fold, loads) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::INT, [0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT sizes.turn, sizes.district, list_position(loads, list_min(loads)) - 1,
        list_transform(loads, lambda held, place: held + if(place = list_position(loads, list_min(loads)), n, 0))
    FROM dealt JOIN sizes ON sizes.turn = dealt.turn + 1
)
SELECT id, district, fold FROM labelled JOIN dealt USING (district)
"""

FORECAST_METRICS = f"""
WITH {DISTINCT_REPORTS_CTE},
scored AS (
    SELECT unnest(['district', 'all']) AS level, unnest([coalesce(district, 'Unknown'), 'ALL']) AS district,
        target, forecast
    FROM reports WHERE target IS NOT NULL AND forecast IS NOT NULL
)
SELECT level, district, count(*) AS n_reports, avg((target = forecast)::INT) AS accuracy,
    list_avg([{
    format_each(
        "2 * count_if(target = '{0}' AND forecast = '{0}')"
        " / nullif(count_if(target = '{0}') + count_if(forecast = '{0}'), 0)",
        ["NORAIN", "SMALLRAIN", "MEDIUMRAIN", "HEAVYRAIN"],
    )
}]) AS macro_f1,
    accuracy AS micro_f1,
    coalesce(2 * count_if(target <> 'NORAIN' AND forecast <> 'NORAIN')
        / nullif(count_if(target <> 'NORAIN') + count_if(forecast <> 'NORAIN'), 0), 0) AS rain_f1
FROM scored GROUP BY level, district
"""

OWN_FORECAST_SUBMISSION = f"""
WITH {DISTINCT_REPORTS_CTE}
SELECT id, row_number() OVER (ORDER BY row_no) AS line_no, forecast AS target
FROM rain_template LEFT JOIN (SELECT id, forecast FROM reports WHERE split = 'test') USING (id)
"""

_LAG_COLUMNS = [
    f"{prefix}_{suffix}"
    for prefix in (*_MEASURES, "user")
    for suffix in ("diff", *[f"lag_{k}" for k in _LAG_OFFSETS])
]

STACK_FEATURES = f"""{_SERIES_CTE},
shifted AS (SELECT *, {_lags_sql("user", "user_id")} FROM series),
reporters AS (
    SELECT *, TRY_CAST(user_id::HUGEINT - user_shift_1 AS BIGINT) AS user_diff, {_filled_lags_sql("user")} FROM shifted
)
SELECT id, split, user_diff, {format_each("user_lag_{0}", _LAG_OFFSETS)},
    [user_id::DOUBLE, predicted_intensity, confidence, forecast_length,
        community_code, district_code, indicator_code, description_code, time_observed_code,
        report_hour, weekday, day_of_year, report_quarter, is_month_start, is_month_end, is_weekend,
        report_month, report_year, sin_weekday, cos_weekday, {", ".join(_LAG_COLUMNS)}] AS features
FROM reporters JOIN ({CATEGORY_CODES}) USING (id) JOIN ({TIME_FEATURES}) USING (id)
    JOIN ({LAG_FEATURES}) USING (id, split)
"""
