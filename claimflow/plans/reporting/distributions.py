"""Single-scan approximations of aggregates that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import estimates
from claimflow.operators.telematics import HAS_VALID_SPEED
from claimflow.plans.book import Book
from claimflow.sources.inputs import Location


def approx_active_vehicles(spark: SparkSession, inputs: Location) -> DataFrame:
    """Estimate the number of distinct vehicles sending telemetry, per month and overall."""
    return estimates.estimate_active_vehicles(
        Book.open(spark, inputs, ["telemetry"])["telemetry"]
    )


def approx_claim_quantiles(spark: SparkSession, inputs: Location) -> DataFrame:
    """Estimate the p50, p90 and p99 of claim totals by incident type and severity."""
    claims = Book.open(spark, inputs, ["claims"])["claims"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimates.approx_quantiles(
        claims, ["type", "severity"], "total", "claim_rows", quantiles
    )


def approx_vehicle_speeds(spark: SparkSession, inputs: Location) -> DataFrame:
    """Estimate each vehicle's p50 and p95 speed, which the speed rule's mean does not capture."""
    readings = Book.open(spark, inputs, ["telemetry"])["telemetry"]
    valid_readings = readings.filter(f"chassis_no IS NOT NULL AND {HAS_VALID_SPEED}")
    quantiles = {"p50_speed": 0.5, "p95_speed": 0.95}
    return estimates.approx_quantiles(
        valid_readings, ["chassis_no"], "speed", "readings", quantiles
    )
