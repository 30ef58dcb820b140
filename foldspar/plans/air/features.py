"""Air quality feature engineering, column profiling, feature selection and imputation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from foldspar.functions.columns import map_values
from foldspar.functions.dates import (
    ISO_DATE,
    ISO_TIME,
    calendar_flags,
    calendar_parts,
    parse_timestamp,
)
from foldspar.functions.numeric import replace_non_finite
from foldspar.operators.aggregates import null_profile, create_small_df
from foldspar.operators.cleaning import (
    infer_column_roles,
    fill_constants,
    select_with_key,
    select_features,
)
from foldspar.operators.imputation import fit_medians
from foldspar.operators.selection import (
    constant_columns,
    correlated_columns,
    duplicate_columns,
    sparse_columns,
)
from foldspar.sources import storage
from foldspar.sources.schemas import AIR_MEASUREMENTS, AIR_READINGS
from foldspar.sources.tables import is_train, read_table

# Label encodings for known cities and countries. Other values map to null.
CITY_CODES = {"Lagos": 0, "Nairobi": 1, "Bujumbura": 2, "Kampala": 3}
COUNTRY_CODES = {"Ghana": 0, "Kenya": 1, "Uganda": 2, "Cameroon": 3, "Nigeria": 4}

COORDINATES = ("site_latitude", "site_longitude")
NUMERIC_COLUMNS = (*COORDINATES, *AIR_MEASUREMENTS)
# A column is dropped if it is missing in more than this percentage of the training rows.
STRICT_MISSING_PCT, LENIENT_MISSING_PCT = 75, 90
MEDIAN_RANK_ERROR = 0.0005


def location_and_time_features() -> dict[str, Column]:
    """Return expressions for city and country codes and observation date parts. No fitting is required."""
    observed_at = parse_timestamp("obs_date", [ISO_DATE, ISO_TIME])
    return {
        "city_code": map_values("city", CITY_CODES),
        "country_code": map_values("country", COUNTRY_CODES),
        **calendar_parts(
            observed_at, ["year", "quarter", "month", "day", "hour"], prefix="obs_"
        ),
        **calendar_parts(observed_at, ["day_of_year", "weekday"]),
        **calendar_flags(observed_at, ["weekend"]),
    }


def select_populated_measurements(readings_df: DataFrame) -> list[str]:
    """Return the measurement columns populated in at least 10% of the training rows."""
    sparse_cols = sparse_columns(
        readings_df.filter(is_train()), AIR_MEASUREMENTS, LENIENT_MISSING_PCT
    )
    return [name for name in AIR_MEASUREMENTS if name not in sparse_cols]


def air_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from location codes, date parts and sufficiently populated measurements.

    Writes the selected measurement names to ``measurements.json``.
    """
    output_dir = storage.output_folder(spark, output_dir, "air-features")
    readings_df = read_table(spark, data_dir, AIR_READINGS)
    selected_cols = select_populated_measurements(readings_df)
    storage.write_json(
        spark, storage.join(output_dir, "measurements.json"), selected_cols
    )
    measurements = array(*map(replace_non_finite, selected_cols)).cast("array<double>")
    return select_with_key(
        readings_df, "id", location_and_time_features() | {"measurements": measurements}
    )


def air_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type and missing rate per split, flagging columns too sparse in the training data."""
    readings_df = read_table(spark, data_dir, AIR_READINGS)
    is_numeric = col("column_name").isin(infer_column_roles(readings_df).numeric)

    def exceeds_missing_threshold(max_pct: int) -> Column:
        is_sparse_in_train = is_train() & (
            100 * col("n_missing") > max_pct * col("n_rows")
        )
        return (
            bool_or(is_sparse_in_train)
            .over(Window.partitionBy("column_name"))
            .alias(f"drop_at_{max_pct}")
        )

    return null_profile(readings_df, AIR_READINGS.attributes, by=["split"]).select(
        "split",
        "column_name",
        when(is_numeric, "numeric").otherwise("categorical").alias("kind"),
        "n_rows",
        "n_missing",
        "missing_pct",
        exceeds_missing_threshold(STRICT_MISSING_PCT),
        exceeds_missing_threshold(LENIENT_MISSING_PCT),
    )


def _write_readings(readings_df: DataFrame, output_dir: str) -> None:
    readings_df.write.parquet(storage.join(output_dir, "readings"), partitionBy="split")


def air_redundant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag numeric columns that are constant or duplicate an earlier column, and write ``readings`` without them."""
    output_dir = storage.output_folder(spark, output_dir, "air-redundant")
    readings_df = read_table(spark, data_dir, AIR_READINGS)
    duplicates = duplicate_columns(
        readings_df.filter(is_train()), NUMERIC_COLUMNS, "id"
    )
    constant_cols = constant_columns(readings_df.filter(is_train()), NUMERIC_COLUMNS)
    drop_cols = {*duplicates, *constant_cols}
    _write_readings(select_features(readings_df, drop=drop_cols), output_dir)
    rows = [
        (name, duplicates.get(name), name in constant_cols, name not in drop_cols)
        for name in NUMERIC_COLUMNS
    ]
    schema = (
        "column_name string, duplicate_of string, is_constant boolean, kept boolean"
    )
    return create_small_df(spark, rows, schema)


def air_correlated_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag numeric columns whose absolute correlation with a retained column exceeds 0.8.

    Writes ``readings`` without the flagged columns.
    """
    output_dir = storage.output_folder(spark, output_dir, "air-correlated")
    readings_df = read_table(spark, data_dir, AIR_READINGS)
    drop_cols = correlated_columns(readings_df.filter(is_train()), NUMERIC_COLUMNS)
    _write_readings(select_features(readings_df, drop=drop_cols), output_dir)
    rows = [
        (name, name not in drop_cols, *drop_cols.get(name, (None, None)))
        for name in NUMERIC_COLUMNS
    ]
    schema = (
        "column_name string, kept boolean, correlated_with string, correlation double"
    )
    return create_small_df(spark, rows, schema)


def approx_median_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing measurements with approximate training medians and write the result to ``readings``.

    Returns each measurement's non-null training count, imputed count and fill value.
    """
    output_dir = storage.output_folder(spark, output_dir, "air-imputed")
    non_finite_to_null = {
        name: replace_non_finite(name, None) for name in AIR_MEASUREMENTS
    }
    readings_df = read_table(spark, data_dir, AIR_READINGS).withColumns(
        non_finite_to_null
    )
    medians = fit_medians(
        readings_df.filter(is_train()), AIR_MEASUREMENTS, MEDIAN_RANK_ERROR
    )
    _write_readings(fill_constants(readings_df, medians), output_dir)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(when(is_train(), col(name))).alias("n_known"),
            count_if(isnull(name)).alias("n_filled"),
            lit(median).cast("double").alias("fill_value"),
        )
        for name, median in medians.items()
    ]
    return readings_df.agg(array(*summaries).alias("columns")).select(inline("columns"))


PLANS = [
    air_feature_table,
    air_column_profile,
    air_redundant_columns,
    air_correlated_columns,
    approx_median_impute,
]
