"""Joins that enrich claims with related data.

Join keys must match exactly, null keys never match and duplicate keys fan out. Every input except
the gazetteer grows with the business, so no join has a broadcast hint: Spark broadcasts a side only
while it is under the size threshold, and otherwise shuffles and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.skew import join_summary, skew_left_join
from claimflow.schemas import INPUT_COLUMNS

# Number of rows each row represents, in DataFrames that store a count instead of duplicates.
ROW_WEIGHT_COLUMN = "_copies"


def join_claim_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Join claims to their policies, dropping unmatched claims."""
    return claims.join(policies, "policy_no")


def join_customer(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Join policy-enriched claims to their policyholders, dropping unmatched claims."""
    return claims.join(customers, F.expr("cust_id = customer_id"))


def filter_known_borough(claims: DataFrame) -> DataFrame:
    """Keep claims whose policyholder has a borough; only those are adjudicated."""
    return claims.filter("borough IS NOT NULL")


def geocode_addresses(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``lat_long`` for each row's ``address``, with null fields if the address is unknown."""
    coordinates_df = gazetteer.selectExpr(
        "address", "latitude AS _latitude", "longitude AS _longitude"
    )
    lat_long = F.expr(
        "struct(float(_latitude) AS latitude, float(_longitude) AS longitude)"
    )
    geocoded_df = df.join(coordinates_df, "address", "left").withColumn(
        "lat_long", lat_long
    )
    return geocoded_df.drop("_latitude", "_longitude")


def join_telematics(claims: DataFrame, telemetry_means: DataFrame) -> DataFrame:
    """Add the vehicle's mean telemetry, or nulls if it has no readings."""
    return join_summary(claims, telemetry_means, "chassis_no", "left")


def join_image_metadata(photos: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join each photo to every metadata row with its ``image_name``, keeping unmatched photos."""
    metadata_df = metadata.selectExpr(*INPUT_COLUMNS["claim_images_metadata"])
    return skew_left_join(photos, metadata_df, "image_name")


def join_predictions(claims: DataFrame, photos: DataFrame) -> DataFrame:
    """Return one row per claim and photo, using the policy's ``chassis_no``, not the metadata's."""
    return claims.join(photos.drop("chassis_no"), "claim_no")


def count_photos(photos: DataFrame, metadata: DataFrame, output_col: str) -> DataFrame:
    """Count the (metadata row, photo file) pairs that match on ``image_name``, per claim number.

    Pre-aggregating the files before the join keeps the work linear even when thousands of photos
    share the same file name.
    """
    file_counts_df = photos.groupBy("image_name").agg(F.count("*").alias(output_col))
    joined_df = join_summary(
        metadata.selectExpr("image_name", "claim_no"), file_counts_df, "image_name"
    )
    return joined_df.groupBy("claim_no").agg(F.sum(output_col).alias(output_col))


def weight_by_photo_count(
    claims: DataFrame, photos: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Keep claims that ``join_predictions`` matches, with the fan-out in ``ROW_WEIGHT_COLUMN``."""
    return join_summary(
        claims, count_photos(photos, metadata, ROW_WEIGHT_COLUMN), "claim_no"
    )
