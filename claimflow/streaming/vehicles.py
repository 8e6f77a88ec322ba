"""Streaming per-vehicle aggregates that handle out-of-order and arbitrarily late readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.functions.dates import utc_date
from claimflow.operators import telematics
from claimflow.operators.cleaning import clean_telemetry
from claimflow.operators.frames import alias_columns
from claimflow.operators.rule_sets import speed_check_sql
from claimflow.runtime import cached
from claimflow.sources.inputs import Location, stream_input
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.broker_feed import land_messages
from claimflow.streaming.running_totals import (
    merge_partial_aggregates,
    collect_distinct_days,
)

_SPEED_COLUMNS = ("chassis_no", "event_timestamp", "speed")


def track_means(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Upsert running means for each vehicle in a stream of cleaned readings.

    The sums are kept in Spark's state store, which needs one small entry per vehicle.
    """
    means_table = warehouse.keyed(
        tables.LIVE_TELEMATICS,
        "chassis_no string, readings bigint, telematics_speed double, "
        "telematics_latitude double, telematics_longitude double, last_seen timestamp",
    )

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not means_table.merge(batch_id, updates_df):
            # State only advances when a batch is evaluated, so force evaluation on replay.
            updates_df.write.format("noop").mode("append").save()

    extra_aggs = alias_columns(
        readings=F.count("*"), last_seen=F.max("event_timestamp")
    )
    return means_table.feed(
        telematics.aggregate_telematics(readings, *extra_aggs), merge_batch, "update"
    )


def track_hours(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Maintain speed aggregates per vehicle and clock hour, updating them for late readings."""
    hourly_table = warehouse.keyed(
        tables.VEHICLE_HOURS,
        "chassis_no string, hour_start timestamp, day date, readings bigint, "
        "high_readings bigint, speed_sum double, max_speed double",
    )
    agg_functions = {
        "readings": F.sum,
        "high_readings": F.sum,
        "speed_sum": F.sum,
        "max_speed": F.max,
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = telematics.aggregate_hourly_speeds(batch_df).withColumn(
            "day", utc_date("hour_start")
        )
        merge_partial_aggregates(hourly_table, batch_id, partials_df, agg_functions)

    return hourly_table.feed(readings.select(*_SPEED_COLUMNS), merge_batch)


def track_trips(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Sessionize each vehicle's readings into trips. Late data can always extend or merge trips."""
    trips_table = warehouse.keyed(
        tables.VEHICLE_TRIPS,
        "chassis_no string, trip_start timestamp, trip_end timestamp, readings bigint, "
        "mean_speed double, speed_check string, speed_readings bigint, speed_sum double, day date",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments_df = telematics.build_trip_fragments(batch_df)
        if trips_table.is_empty_before(batch_id):
            trips_table.merge(
                batch_id,
                _with_verdict_and_day(telematics.merge_trip_fragments(fragments_df)),
            )
            return
        with cached(fragments_df):
            gap = F.make_dt_interval(secs=F.lit(telematics.TRIP_GAP_SECONDS))
            boundary_days = F.array(
                utc_date(F.col("trip_start") - gap), utc_date(F.col("trip_end") + gap)
            )
            lookup_days = collect_distinct_days(fragments_df, F.explode(boundary_days))
            existing_df = trips_table.before(
                batch_id, fragments_df.select("chassis_no").distinct(), lookup_days
            )
            trips_table.merge(
                batch_id,
                _with_verdict_and_day(_compute_trip_changes(existing_df, fragments_df)),
                deleted="absorbed",
            )

    return trips_table.feed(readings.select(*_SPEED_COLUMNS), merge_batch)


def stream_telematics_means(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each vehicle's mean speed and position from new readings."""
    return track_means(Warehouse(spark, output_dir), _stream_readings(spark, inputs))


def stream_hourly_speeding(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Report each hour in which a vehicle exceeded the speed rule's limit."""
    hourly_df = track_hours(
        Warehouse(spark, output_dir), _stream_readings(spark, inputs)
    )
    return hourly_df.filter("high_readings > 0").selectExpr(
        "chassis_no",
        "hour_start",
        "readings",
        "high_readings",
        "speed_sum / readings AS mean_speed",
        "max_speed",
    )


def stream_vehicle_trips(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Ingest new broker records, sessionize them into trips and apply the speed rule."""
    warehouse = Warehouse(spark, output_dir)
    land_messages(warehouse, stream_input(spark, inputs, "telemetry_messages"))
    trips_df = track_trips(
        warehouse, clean_telemetry(warehouse.stream(tables.LANDING_TELEMETRY))
    )
    return trips_df.drop("speed_readings", "speed_sum", "day")


def _stream_readings(spark: SparkSession, inputs: Location) -> DataFrame:
    return clean_telemetry(stream_input(spark, inputs, "telemetry"))


def _compute_trip_changes(existing_df: DataFrame, fragments_df: DataFrame) -> DataFrame:
    """Return new and updated trips, plus ``absorbed`` tombstones for superseded trip starts."""
    combined_df = fragments_df.unionByName(
        existing_df.withColumn("stored_start", F.col("trip_start")),
        allowMissingColumns=True,
    )
    extra_aggs = alias_columns(
        new_pieces=F.count_if(F.isnull("stored_start")),
        starts=F.collect_list("stored_start"),
    )
    return (
        telematics.merge_trip_fragments(combined_df, *extra_aggs)
        .filter("new_pieces > 0")
        .withColumn("start", F.explode(F.array_union("starts", F.array("trip_start"))))
        .withColumns(
            {"absorbed": F.expr("start != trip_start"), "trip_start": F.col("start")}
        )
    )


def _with_verdict_and_day(trips_df: DataFrame) -> DataFrame:
    """Add ``mean_speed``, ``speed_check`` and ``day`` (null if the trip crosses midnight UTC)."""
    start_day = utc_date("trip_start")
    end_day = utc_date("trip_end")
    return (
        trips_df.withColumn("day", F.when(start_day == end_day, start_day))
        .withColumn("mean_speed", F.try_divide("speed_sum", "speed_readings"))
        .withColumn("speed_check", F.expr(speed_check_sql("mean_speed")))
    )
