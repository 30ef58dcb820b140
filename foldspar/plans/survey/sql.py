"""Independent DuckDB reference queries for the labour survey features."""

from foldspar.plans.sql_fragments import (
    label_encode_sql,
    format_each,
    strict_timestamp_sql,
)

_SUBJECTS = ("math", "mathlit", "additional_lang", "science")
_FLAGS = ("matric", "degree", "diploma", "female", "sa_citizen")
_STRING_COLUMNS = ("status", "geography", "province")
_NUMERIC_COLUMNS = ("schoolquintile", "survey_round")
_ANSWER_COLUMNS = (
    "survey_date",
    "tenure",
    "birthyear",
    "home_lang",
    *_SUBJECTS,
    *_FLAGS,
    *_STRING_COLUMNS,
    *_NUMERIC_COLUMNS,
)

_FILLED_CTE = f"""
WITH filled AS (
    SELECT person_id, split, {format_each("({0} IS NULL)::INT", _ANSWER_COLUMNS, " + ")} AS n_nulls, home_lang, mathlit,
        {format_each("coalesce({0}, '0') AS {0}", _STRING_COLUMNS)},
        {format_each("coalesce({0}, 0) AS {0}", ["tenure", *_NUMERIC_COLUMNS, *_FLAGS])}
    FROM survey_responses
),
coded AS (SELECT * REPLACE ({format_each(label_encode_sql("{0}") + " AS {0}", _STRING_COLUMNS)}) FROM filled)"""

CALENDAR_FEATURES = f"""
WITH dated AS (SELECT *, {strict_timestamp_sql("survey_date", "%Y-%m-%d")}::DATE AS asked FROM survey_responses)
SELECT person_id, {format_each("{0}(asked)::INT AS survey_{0}", ["year", "quarter", "month", "day"])},
    dayofyear(asked)::INT AS day_of_year, (isodow(asked) - 1)::INT AS weekday, dayname(asked) AS day_name,
    (day(asked) = 1)::INT AS is_month_start, (asked = last_day(asked))::INT AS is_month_end,
    (isodow(asked) > 5)::INT AS is_weekend, (day(asked) BETWEEN 5 AND 9)::INT AS is_day_5_to_9,
    (year(asked) - birthyear)::INT AS age,
    coalesce({format_each("(age >= {0})::INT", [18, 21, 24, 36, 56, 60], " + ")}, 7) AS age_band,
    coalesce(tenure / nullif(age_band, 0), 0) AS tenure_per_band,
    coalesce(schoolquintile / nullif(age_band, 0), 0) AS quintile_per_band
FROM dated
"""

_GRADE_BOUNDS_TEMPLATE = """
    if(regexp_full_match({0}_bare, '[0-9]+-[0-9]+'), split_part({0}_bare, '-', 1), '0')::DOUBLE AS {0}_min,
    if(regexp_full_match({0}_bare, '[0-9]*-[0-9]+'), split_part({0}_bare, '-', 2), '0')::DOUBLE AS {0}_max,
    if(regexp_full_match({0}_bare, '[0-9]+'), try_cast({0}_bare AS DOUBLE), ({0}_min + {0}_max) / 2)
        AS {0}_mid"""

GRADE_FEATURES = f"""
WITH graded AS (
    SELECT person_id, [{format_each("{0}", _SUBJECTS)}] AS grades,
        {format_each("regexp_replace({0}, '[ %]', '', 'g') AS {0}_bare", _SUBJECTS)}
    FROM survey_responses
)
SELECT person_id, {format_each(_GRADE_BOUNDS_TEMPLATE, _SUBJECTS)},
    len(list_filter(grades, lambda grade: grade IN ('70 - 79 %', '80 - 100 %')))::INT AS n_70_100,
    len(list_filter(grades, lambda grade: grade IN ('50 - 59 %', '60 - 69 %')))::INT AS n_50_69,
    len(list_filter(grades, lambda grade: grade IN ('30 - 39 %', '40 - 49 %')))::INT AS n_30_49,
    len(list_filter(grades, lambda grade: grade = '0 - 29 %'))::INT AS n_0_29,
    ({format_each("{0}_min", _SUBJECTS, " + ")}) / 3 AS min_score,
    ({format_each("{0}_max", _SUBJECTS, " + ")}) / 3 AS max_score,
    {format_each("(max_score > {0})::INT", [30, 50, 60, 70], " + ")} AS grade_band
FROM graded
"""

ROW_FEATURES = f"""{_FILLED_CTE},
ranked AS (SELECT *, {label_encode_sql("status")} AS status_rank FROM filled)
SELECT person_id, n_nulls, (home_lang IS NULL)::INT AS home_lang_missing,
    (mathlit IS NULL)::INT AS mathlit_missing,
    CASE status WHEN 'unemployed' THEN 0 WHEN 'studying' THEN 0.5 WHEN 'self employed' THEN 1
        WHEN 'other' THEN 1.5 WHEN 'employment programme' THEN 1.75 WHEN 'wage and self employed' THEN 2.5
        ELSE 2 END::DOUBLE AS status_score,
    matric + degree + diploma AS edu_sum, edu_sum / 3 AS edu_mean,
    {format_each("trunc({0})::BIGINT", _FLAGS, " + ")} AS flag_sum,
    greatest({format_each("trunc({0})::BIGINT", _FLAGS)}) AS flag_max, flag_sum / 5 AS flag_mean,
    if(survey_round = 0, 0, tenure / survey_round) AS tenure_per_round,
    if(schoolquintile = 0, 0, tenure / schoolquintile) AS tenure_per_quintile,
    status_rank::BIGINT * survey_round AS status_times_round,
    if(survey_round = 0, 0, status_rank / survey_round) AS status_per_round
FROM ranked
"""

_TRAIN_COUNT_TEMPLATE = "greatest(count(*) FILTER (split = 'train') OVER (PARTITION BY {0}), 1) AS {0}_count"

FREQUENCY_CODES = f"{_FILLED_CTE} SELECT person_id, {format_each(_TRAIN_COUNT_TEMPLATE, [*_STRING_COLUMNS, *_NUMERIC_COLUMNS])} FROM filled"

TENURE_GROUP_STATISTICS = """
WITH members AS (
    SELECT person_id, split, coalesce(tenure, 0) AS tenure,
        unnest(['province', 'schoolquintile']) AS group_column,
        unnest([province, schoolquintile::VARCHAR]) AS member_of
    FROM survey_responses
),
described AS (
    SELECT group_column, member_of, avg(tenure) AS tenure_mean, median(tenure) AS tenure_median,
        sum(tenure) AS tenure_sum, stddev_samp(tenure) AS tenure_std, min(tenure) AS tenure_min,
        max(tenure) AS tenure_max
    FROM members WHERE split = 'train' GROUP BY ALL
)
SELECT * EXCLUDE (split, tenure, member_of) FROM members LEFT JOIN described USING (group_column, member_of)
"""

TENURE_CROSS_STATISTICS = f"""{_FILLED_CTE},
described AS (
    SELECT tenure, {format_each("avg({0}) AS {0}_mean, count(DISTINCT {0}) AS {0}_distinct", [*_STRING_COLUMNS, *_NUMERIC_COLUMNS])}
    FROM coded WHERE split = 'train' GROUP BY tenure
)
SELECT person_id, described.* EXCLUDE (tenure) FROM filled LEFT JOIN described USING (tenure)
"""
