"""Feature tables and spatial aggregates for census wards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from foldspar.functions.columns import total
from foldspar.functions.geo import (
    Point,
    corner_features,
    grid_cell,
    rotated_coordinate_features,
)
from foldspar.functions.numeric import share_margin, pair_interactions
from foldspar.functions.strings import split_once
from foldspar.operators.aggregates import bounding_box
from foldspar.operators.cleaning import add_columns, select_with_key
from foldspar.operators.clustering import geo_clusters
from foldspar.operators.decomposition import factor_scores
from foldspar.operators.encoding import frequency_encode
from foldspar.operators.imputation import impute_mean
from foldspar.sources.schemas import (
    HOUSEHOLD_SHARES,
    LANGUAGE_SHARES,
    WARDS,
    WATER_SHARES,
)
from foldspar.sources.tables import is_train, read_table

GRID_DEGREES = 0.2
N_AREAS = 50
N_FACTORS = 6

# Complementary shares for satellite TV, cars and landlines. Differences are computed as first minus second.
SHARE_PAIRS = {
    "stv": ("stv_01", "stv_00"),
    "car": ("car_00", "car_01"),
    "lln": ("lln_00", "lln_01"),
}
CONTRASTED_LANGUAGE = "lan_01"


def geo_features(wards: DataFrame) -> dict[str, Column]:
    """Build columns for distances and bearings to the training bounding box corners, and rotated coordinates."""
    location = Point.of("lat", "lon")
    corners = bounding_box(wards.filter(is_train()), "lat", "lon")
    return corner_features(location, corners) | rotated_coordinate_features(location)


def add_share_features(wards: DataFrame) -> DataFrame:
    """Add the ward code and name, the name's training set frequency and household share interactions."""
    code, name = split_once("ward", ":")
    parsed_df = add_columns(wards, {"ward_code": code, "ward_name": name})
    encoded_df = frequency_encode(
        parsed_df, {"name_count": "ward_name"}, fit_on=parsed_df.filter(is_train())
    )
    other_languages = [
        share for share in LANGUAGE_SHARES if share != CONTRASTED_LANGUAGE
    ]
    return encoded_df.withColumns(
        {
            "name_count": when(col("ward_name").isNotNull(), col("name_count")),
            **pair_interactions(SHARE_PAIRS, ["diff", "product", "sum"]),
            "water_sum": total(WATER_SHARES),
            "language_contrast": share_margin(CONTRASTED_LANGUAGE, other_languages),
        }
    )


def ward_geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's distances and bearings to the training bounding box corners, and rotated coordinates."""
    wards = read_table(spark, data_dir, WARDS)
    return select_with_key(wards, "ward", geo_features(wards))


def ward_share_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's code, name, name frequency and household share interactions."""
    features_df = add_share_features(read_table(spark, data_dir, WARDS))
    return features_df.drop("row_no", "split", "target", *WARDS.attributes)


def ward_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ward counts and the mean target for each non-empty cell of a 0.2-degree grid."""
    geolocated_df = read_table(spark, data_dir, WARDS).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
    return (
        geolocated_df.withColumns(grid_cell(Point.of("lat", "lon"), GRID_DEGREES))
        .groupBy("lat_cell", "lon_cell")
        .agg(
            (col("lat_cell") * GRID_DEGREES).alias("lat_bin"),
            (col("lon_cell") * GRID_DEGREES).alias("lon_bin"),
            count("*").alias("n_wards"),
            count_if(is_train()).alias("n_train"),
            avg("target").alias("mean_target"),
        )
    )


def ward_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ward's cluster and centroid, using k-means (k=50) fitted on the training coordinates."""
    wards = read_table(spark, data_dir, WARDS)
    clustered_df = geo_clusters(
        wards, "lat", "lon", N_AREAS, "ward", fit_on=wards.filter(is_train())
    )
    return clustered_df.select("ward", "area_no", "centre_lat", "centre_lon")


def ward_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the 26 household shares to six rotated factors, strongest first, imputing nulls with training means."""
    wards = read_table(spark, data_dir, WARDS)
    imputed_df = impute_mean(wards, HOUSEHOLD_SHARES, wards.filter(is_train())).fillna(
        0.0, list(HOUSEHOLD_SHARES)
    )
    factor_cols = [f"factor_{i}" for i in range(1, N_FACTORS + 1)]
    return factor_scores(
        imputed_df, HOUSEHOLD_SHARES, factor_cols, imputed_df.filter(is_train())
    ).select("ward", *factor_cols)


PLANS = [
    ward_geo_features,
    ward_share_features,
    ward_grid_cells,
    ward_geo_clusters,
    ward_factor_scores,
]
