"""Independent DuckDB reference queries for the ward features."""

from foldspar.plans.sql_fragments import format_each


def _haversine_km_sql(lat: str, lon: str) -> str:
    haversine = (
        f"pow(sin(radians({lat} - lat) / 2), 2)"
        f" + cos(radians(lat)) * cos(radians({lat})) * pow(sin(radians({lon} - lon) / 2), 2)"
    )
    return f"2 * 6371 * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"


_BEARING_TEMPLATE = """degrees(atan2(
    sin(radians({0}_lon - lon)) * cos(radians({0}_lat)),
    cos(radians(lat)) * sin(radians({0}_lat))
        - sin(radians(lat)) * cos(radians({0}_lat)) * cos(radians({0}_lon - lon)))) AS bearing_to_{0}"""
_CORNERS = ("min", "max")

GEO_FEATURES = f"""
WITH cornered AS (
    SELECT ward, lat, lon, {format_each("{0}(lat) FILTER (split = 'train') OVER () AS {0}_lat", _CORNERS)},
        {format_each("{0}(lon) FILTER (split = 'train') OVER () AS {0}_lon", _CORNERS)}
    FROM wards
)
SELECT ward, {format_each(_haversine_km_sql("{0}_lat", "{0}_lon") + " AS km_to_{0}", _CORNERS)},
    {format_each(_haversine_km_sql("lat", "{0}_lon") + " + " + _haversine_km_sql("{0}_lat", "lon") + " AS manhattan_to_{0}", _CORNERS)},
    {format_each(_BEARING_TEMPLATE, _CORNERS)},
    0.707 * lat + 0.707 * lon AS rot45, 0.866 * lat + 0.5 * lon AS rot30_x, 0.866 * lon + 0.5 * lat AS rot30_y
FROM cornered
"""

_ASSETS = ("stv", "car", "lln")

SHARE_FEATURES = f"""
WITH named AS (
    SELECT *, CASE WHEN contains(ward, ':') THEN substr(ward, strpos(ward, ':') + 1) END AS ward_name
    FROM wards
)
SELECT ward, split_part(ward, ':', 1) AS ward_code, ward_name,
    CASE WHEN ward_name IS NOT NULL
        THEN greatest(count(*) FILTER (split = 'train') OVER (PARTITION BY ward_name), 1) END AS name_count,
    stv_01 - stv_00 AS stv_diff, car_00 - car_01 AS car_diff, lln_00 - lln_01 AS lln_diff,
    {format_each("{0}_00 * {0}_01 AS {0}_product", _ASSETS)}, {format_each("{0}_00 + {0}_01 AS {0}_sum", _ASSETS)},
    {format_each("pw_{0:02}", range(6), " + ")} AS water_sum,
    lan_01 - (lan_00 + {format_each("lan_{0:02}", range(2, 13), " + ")} + lan_14) AS language_contrast
FROM named
"""

GRID_CELLS = """
WITH placed AS (
    SELECT *, floor(lat / 0.2::DOUBLE)::BIGINT AS lat_cell, floor(lon / 0.2::DOUBLE)::BIGINT AS lon_cell
    FROM wards WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT lat_cell, lon_cell, lat_cell * 0.2::DOUBLE AS lat_bin, lon_cell * 0.2::DOUBLE AS lon_bin,
    count(*) AS n_wards, count(*) FILTER (split = 'train') AS n_train, avg(target) AS mean_target
FROM placed GROUP BY lat_cell, lon_cell
"""
