"""Map zip prefixes to coordinates and standardized city names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import safe_divide
from patronage.functions.text import normalize_place_name
from patronage.operators.joins import null_safe_join

GEOLOCATION_ZIP_PREFIX = "geolocation_zip_code_prefix"


def with_coordinates(
    df: DataFrame, zip_prefix_col: str, centroids_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the zip prefix centroid as `struct<lat, lng>`, or null if either coordinate is missing or non-finite."""
    lat = F.col("geolocation_lat")
    lng = F.col("geolocation_lng")
    # NaN sorts above infinity, so a single comparison filters out both.
    is_finite = F.abs(lat) + F.abs(lng) < float("inf")
    coordinates_df = centroids_df.filter(
        F.isnotnull(GEOLOCATION_ZIP_PREFIX) & is_finite
    ).select(
        F.col(GEOLOCATION_ZIP_PREFIX).alias(zip_prefix_col),
        F.struct(lat.alias("lat"), lng.alias("lng")).alias(output_col),
    )
    return null_safe_join(df, coordinates_df, [zip_prefix_col], "left")


def standardize_city_names(geolocation_df: DataFrame) -> DataFrame:
    """Return the most frequent city name per zip prefix after normalizing case, accents and whitespace."""
    # Aggregate first so that the Python UDF only processes distinct spellings.
    raw_cities_df = geolocation_df.select(
        GEOLOCATION_ZIP_PREFIX, "geolocation_city"
    ).dropna()
    spelling_counts_df = raw_cities_df.groupBy(*raw_cities_df.columns).count()
    city_counts_df = (
        spelling_counts_df.withColumn(
            "city", normalize_place_name(F.col("geolocation_city"))
        )
        .groupBy(GEOLOCATION_ZIP_PREFIX, "city")
        .agg(F.sum("count").alias("points"), F.count("*").alias("spellings"))
        .filter(F.col("city") != "")
    )
    return city_counts_df.groupBy(GEOLOCATION_ZIP_PREFIX).agg(
        F.min_by("city", F.struct(-F.col("points"), "city")).alias("standard_city"),
        F.sum("points").alias("point_count"),
        safe_divide(F.max("points"), F.sum("points")).alias("agreement"),
        F.sum("spellings").alias("spellings"),
    )
