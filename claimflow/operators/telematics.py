"""Driving metrics derived from cleaned telematics readings.

Telemetry is the largest input and can be heavily skewed toward a single fleet vehicle, so every
operator starts with a partial aggregation before the shuffle. The data per vehicle is then bounded
by the time range (one row per hour or trip bucket) rather than by the number of readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import SECONDS_PER_HOUR, floor_time, start_of_hour
from claimflow.functions.geo import VALID_COORDINATES
from claimflow.operators.frames import alias_columns
from claimflow.operators.rule_sets import SPEED_LIMIT, speed_check_sql
from claimflow.operators.skew import join_summary, prefilter_by_join_key
from claimflow.runtime import materialize

TRIP_GAP_SECONDS = 600
HAS_VALID_SPEED = "speed IS NOT NULL AND NOT isnan(speed)"


def aggregate_telematics(readings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each vehicle's mean speed and position over all readings, plus any ``extra_aggs``."""
    mean_aggs = (
        F.avg(name).alias(f"telematics_{name}")
        for name in ("speed", "latitude", "longitude")
    )
    return readings_df.groupBy("chassis_no").agg(*mean_aggs, *extra_aggs)


def filter_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``chassis_no`` and ``event_timestamp``."""
    # explode() blocks predicate pushdown, which would otherwise parse each timestamp twice.
    event_timestamp = F.explode(F.array("event_timestamp"))
    return (
        readings_df.filter("chassis_no IS NOT NULL")
        .withColumn("event_timestamp", event_timestamp)
        .filter("event_timestamp IS NOT NULL")
    )


def aggregate_hourly_speeds(readings_df: DataFrame) -> DataFrame:
    """Compute speed aggregates per vehicle and UTC hour that can be merged incrementally."""
    return (
        filter_valid_readings(readings_df.filter(HAS_VALID_SPEED))
        .groupBy(
            "chassis_no",
            floor_time("event_timestamp", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            *alias_columns(
                readings=F.count("*"),
                high_readings=F.count_if(F.col("speed") > SPEED_LIMIT),
                speed_sum=F.sum("speed"),
                max_speed=F.max("speed"),
            )
        )
    )


def with_incident_speeds(claims_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Add the vehicle's speed metrics for the incident hour and the speed check result.

    Incidents start on the hour, so an equi-join on that hour replaces a range join.
    """
    claims_df, readings_df = _prepare_incidents_and_readings(claims_df, readings_df)
    hourly_speeds_df = aggregate_hourly_speeds(readings_df).selectExpr(
        "chassis_no",
        "hour_start AS incident_start",
        "readings",
        "speed_sum / readings AS mean_speed",
        "max_speed",
    )
    join_keys = ["chassis_no", "incident_start"]
    return join_summary(claims_df, hourly_speeds_df, join_keys, "left").withColumns(
        {
            "readings": F.zeroifnull("readings"),
            "speed_check": F.expr(speed_check_sql("mean_speed")),
        }
    )


def with_last_position(claims_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Add ``last_position``: the vehicle's latest valid GPS fix as of the end of the incident hour.

    This as-of join avoids pairing claims with readings. It unions each vehicle's last fix per hour
    with its distinct incident hours, then forward-fills the latest fix with a window function.
    """
    claims_df, readings_df = _prepare_incidents_and_readings(claims_df, readings_df)
    join_keys = ["chassis_no", "incident_start"]
    hourly_fixes_df = (
        filter_valid_readings(readings_df.filter(VALID_COORDINATES))
        .groupBy(
            "chassis_no",
            floor_time("event_timestamp", SECONDS_PER_HOUR).alias("incident_start"),
        )
        .agg(F.max(F.struct("event_timestamp", "latitude", "longitude")).alias("fix"))
    )
    incidents_df = claims_df.select(*join_keys).dropna().distinct()
    forward_fill_window = (
        Window.partitionBy("chassis_no")
        .orderBy("incident_start", F.isnull("fix"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    positions_df = (
        hourly_fixes_df.unionByName(incidents_df, allowMissingColumns=True)
        .withColumn(
            "last_position", F.last("fix", ignorenulls=True).over(forward_fill_window)
        )
        .filter("fix IS NULL")
        .drop("fix")
    )
    return join_summary(claims_df, positions_df, join_keys, "left")


def build_trip_fragments(readings_df: DataFrame) -> DataFrame:
    """Pre-aggregate readings per vehicle into time buckets of ``TRIP_GAP_SECONDS``.

    A bucket is no longer than the trip gap, so all of its readings belong to the same trip.
    """
    valid_speed = F.when(F.expr(HAS_VALID_SPEED), F.col("speed"))
    return (
        filter_valid_readings(readings_df)
        .groupBy(
            "chassis_no", floor_time("event_timestamp", TRIP_GAP_SECONDS).alias("slot")
        )
        .agg(
            *alias_columns(
                trip_start=F.min("event_timestamp"),
                trip_end=F.max("event_timestamp"),
                readings=F.count("*"),
                speed_readings=F.count(valid_speed),
                speed_sum=F.sum(valid_speed),
            )
        )
        .drop("slot")
    )


def merge_trip_fragments(fragments_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sessionize fragments or whole trips, merging those at most ``TRIP_GAP_SECONDS`` apart."""
    duration_seconds = F.unix_seconds("trip_end") - F.unix_seconds("trip_start")
    session_gap = F.make_interval(secs=duration_seconds + TRIP_GAP_SECONDS)
    return (
        fragments_df.groupBy("chassis_no", F.session_window("trip_start", session_gap))
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            *(
                F.sum(name).alias(name)
                for name in ("readings", "speed_readings", "speed_sum")
            ),
            *extra_aggs,
        )
        .drop("session_window")
    )


def _prepare_incidents_and_readings(
    claims_df: DataFrame, readings_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize claims with ``incident_start`` and prefilter readings to vehicles with claims."""
    incident_start = start_of_hour(F.col("date"), F.col("hour"))
    incidents_df = materialize(
        claims_df.withColumn("incident_start", incident_start), "incidents"
    )
    return incidents_df, prefilter_by_join_key(readings_df, incidents_df, "chassis_no")
