"""Audits for claim investigators: incident telemetry, linked customers and reused photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.geo import haversine_distance_km
from claimflow.operators import components, linkage, telematics
from claimflow.operators.enrichment import join_claim_policy
from claimflow.plans.book import CLAIM_INPUTS, PHOTO_INPUTS, Book
from claimflow.sources.inputs import Location

_INCIDENT_COLUMNS = ("claim_no", "chassis_no", "date", "hour")


def incident_speed_check(spark: SparkSession, inputs: Location) -> DataFrame:
    """Check each claim against the speed in the hour of the incident, not the all-time mean."""
    book = Book.open(spark, inputs, ["claims", "policies", "telemetry"])
    claims = join_claim_policy(book["claims"], book["policies"]).select(
        *_INCIDENT_COLUMNS, "policy_no"
    )
    return telematics.with_incident_speeds(claims, book["telemetry"]).selectExpr(
        "claim_no",
        "policy_no",
        "chassis_no",
        "incident_start",
        "readings",
        "mean_speed",
        "max_speed",
        "speed_check",
    )


def incident_location(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the vehicle's last position and distance from home as of each incident hour's end."""
    book = Book.open(spark, inputs, (*CLAIM_INPUTS, "telemetry", "gazetteer"))
    claims = book.located_claims().select(*_INCIDENT_COLUMNS, "customer_id", "lat_long")
    return telematics.with_last_position(claims, book["telemetry"]).select(
        "claim_no",
        "customer_id",
        "chassis_no",
        F.col("last_position.event_timestamp").alias("seen_at"),
        F.col("last_position.latitude").alias("seen_latitude"),
        F.col("last_position.longitude").alias("seen_longitude"),
        haversine_distance_km(F.col("last_position"), F.col("lat_long")).alias(
            "distance_km"
        ),
    )


def linked_customers(spark: SparkSession, inputs: Location) -> DataFrame:
    """Group policyholders into connected components by shared vehicle, with each group's claims."""
    book = Book.open(spark, inputs, ["policies", "claims"])
    return components.group_customers(book["policies"], book["claims"])


def reused_photos(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find claims that share an identical photo with another claim, regardless of file name."""
    book = Book.open(spark, inputs, PHOTO_INPUTS)
    return linkage.find_reused_photos(
        book["claim_images"], book["claim_images_metadata"]
    )
