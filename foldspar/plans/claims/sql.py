"""Independent DuckDB reference queries that compute the exact expected policy features."""

from foldspar.plans.sql_fragments import (
    label_encode_sql,
    format_each,
    strict_timestamp_sql,
)

_DATE_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S")

_DATE_PARTS_TEMPLATE = """
    year({0}_at)::INT AS {0}_year, quarter({0}_at)::INT AS {0}_quarter, month({0}_at)::INT AS {0}_month,
    day({0}_at)::INT AS {0}_day, (day({0}_at) BETWEEN 5 AND 9)::INT AS {0}_day_5_to_9,
    ((max(year({0}_at)) FILTER (split = 'train') OVER () - year({0}_at)) * 12 - month({0}_at))::INT
        AS {0}_months_back"""

DATE_FEATURES = f"""
WITH parsed AS (
    SELECT id, split, {strict_timestamp_sql("policy_start_date", *_DATE_FORMATS)} AS start_at,
        {strict_timestamp_sql("policy_end_date", *_DATE_FORMATS)} AS end_at,
        {strict_timestamp_sql("first_transaction_date", *_DATE_FORMATS)} AS paid_at
    FROM policies
)
SELECT id, {format_each(_DATE_PARTS_TEMPLATE, ["start", "end", "paid"])},
    round_even((epoch(end_at) - epoch(start_at)) / 604800, 0)::INT AS duration_weeks
FROM parsed
"""

HOLDER_FEATURES = f"""
WITH banded AS (
    SELECT *, if(age IS NULL OR age BETWEEN -6099 AND 1, 0, age) AS clean_age,
        CASE WHEN clean_age = 0 THEN 'unknown' WHEN age < 18 THEN 'young' WHEN age <= 35 THEN 'young Adult'
            WHEN age <= 55 THEN 'Adult' WHEN age <= 59 THEN 'senior' ELSE 'retired' END AS age_band
    FROM policies
)
SELECT id, clean_age, age_band, coalesce(clean_age / nullif(no_pol, 0), 0) AS age_per_policy,
    coalesce(clean_age::BIGINT * no_pol, 0) AS age_times_policies,
    {label_encode_sql("coalesce(state_name, 'No State')")} AS state_code,
    {label_encode_sql("coalesce(car_category, 'NO_CAT')")} AS category_code,
    {label_encode_sql("coalesce(lga_name, 'NO_LGA')")} AS lga_code,
    {label_encode_sql("coalesce(subject_car_colour, 'NO_Color')")} AS colour_code,
    {label_encode_sql("coalesce(gender, 'Gender')")} AS gender_code,
    {label_encode_sql("coalesce(product_name, 'ProductName')")} AS product_code,
    {label_encode_sql("age_band")} AS age_band_code
FROM banded
"""
