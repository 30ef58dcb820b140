"""Independent DuckDB reference queries that compute the exact expected results for the air quality plans."""

from foldspar.plans.sql_fragments import format_each, strict_timestamp_sql
from foldspar.sources.schemas import AIR_MEASUREMENTS

_NUMERIC_COLUMNS = ("site_latitude", "site_longitude", *AIR_MEASUREMENTS)
_STRING_COLUMNS = ("site_id", "city", "country", "obs_date")

_IF_POPULATED_TEMPLATE = """if(
    10 * count(*) FILTER (split = 'train' AND coalesce(isnan({0}), true)) OVER ()
        > 9 * count(*) FILTER (split = 'train') OVER (),
    [], [if(isfinite({0}), {0}, 0)])"""

FEATURE_TABLE = f"""
WITH dated AS (SELECT *, {strict_timestamp_sql("obs_date", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S")} AS seen FROM air_readings)
SELECT id, list_position(['Lagos', 'Nairobi', 'Bujumbura', 'Kampala'], city) - 1 AS city_code,
    list_position(['Ghana', 'Kenya', 'Uganda', 'Cameroon', 'Nigeria'], country) - 1 AS country_code,
    {format_each("{0}(seen)::INT AS obs_{0}", ["year", "quarter", "month", "day", "hour"])},
    dayofyear(seen)::INT AS day_of_year, (isodow(seen) - 1)::INT AS weekday,
    (isodow(seen) > 5)::INT AS is_weekend, flatten([{format_each(_IF_POPULATED_TEMPLATE, AIR_MEASUREMENTS)}]) AS measurements
FROM dated
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    {format_each("SELECT split, '{0}', 'numeric', coalesce(isnan({0}), true) FROM air_readings", _NUMERIC_COLUMNS, " UNION ALL ")}
    UNION ALL
    {format_each("SELECT split, '{0}', 'categorical', {0} IS NULL FROM air_readings", _STRING_COLUMNS, " UNION ALL ")}
),
counted AS (
    SELECT split, column_name, kind, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
        100 * n_missing / n_rows AS missing_pct
    FROM cells AS named(split, column_name, kind, is_missing) GROUP BY split, column_name, kind
)
SELECT *, {format_each("bool_or(split = 'train' AND missing_pct > {0}) OVER own AS drop_at_{0}", [75, 90])}
FROM counted WINDOW own AS (PARTITION BY column_name)
"""

_TRAIN_CELLS_CTE = f"""
cells AS (
    SELECT id, unnest(range({len(_NUMERIC_COLUMNS)})) AS place, unnest([{format_each("'{0}'", _NUMERIC_COLUMNS)}]) AS column_name,
        unnest([{format_each("if(isnan({0}), NULL, {0})", _NUMERIC_COLUMNS)}]) AS reading
    FROM air_readings WHERE split = 'train'
)"""

REDUNDANT_COLUMNS = f"""
WITH {_TRAIN_CELLS_CTE},
listed AS (
    SELECT place, column_name, list(reading ORDER BY id) AS readings,
        count(DISTINCT reading) <= 1 AS is_constant
    FROM cells GROUP BY ALL
)
SELECT column_name,
    nullif(first_value(column_name) OVER (PARTITION BY readings ORDER BY place), column_name) AS duplicate_of,
    is_constant, duplicate_of IS NULL AND NOT is_constant AS kept
FROM listed
"""

CORRELATED_COLUMNS = f"""
WITH RECURSIVE {_TRAIN_CELLS_CTE},
pairs AS (
    SELECT own.place, other.place AS other_place, other.column_name AS partner,
        corr(own.reading, other.reading) AS r
    FROM cells AS own JOIN cells AS other ON own.id = other.id AND other.place < own.place
    WHERE isfinite(own.reading) AND isfinite(other.reading) GROUP BY ALL
),
rivals AS (
    SELECT place, column_name,
        list({{'partner': partner, 'r': r}} ORDER BY other_place) FILTER (isfinite(r) AND abs(r) > 0.8) AS strong
    FROM (SELECT DISTINCT place, column_name FROM cells) LEFT JOIN pairs USING (place) GROUP BY ALL
),
visited(place, column_name, rival, survivors) AS (
    SELECT -1::BIGINT, NULL::VARCHAR, NULL::STRUCT(partner VARCHAR, r DOUBLE), []::VARCHAR[]
    UNION ALL
    SELECT rivals.place, rivals.column_name,
        list_filter(strong, lambda pair: list_contains(survivors, pair.partner))[1] AS found,
        if(found IS NULL, list_append(survivors, rivals.column_name), survivors)
    FROM visited JOIN rivals ON rivals.place = visited.place + 1
)
SELECT column_name, rival IS NULL AS kept, rival.partner AS correlated_with, rival.r AS correlation
FROM visited WHERE place >= 0
"""
