"""Ingestion and health monitoring for the broker's stream of raw vehicle messages.

A record is identified by its ``shard`` and ``message_offset``, and a redelivery is an exact
duplicate. The operators accept any stream with these columns plus ``value`` and ``broker_time``.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.functions.dates import (
    SECONDS_PER_HOUR,
    floor_time,
    parse_event_time,
    utc_date,
)
from claimflow.operators.cleaning import decode_messages
from claimflow.operators.frames import alias_columns
from claimflow.runtime import cached, parallel_map
from claimflow.schemas import INPUT_COLUMNS
from claimflow.sources.backlog import run_available_now
from claimflow.sources.inputs import Location, stream_input
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.running_totals import (
    merge_partial_aggregates,
    collect_distinct_days,
)

RECORD_KEY = ["shard", "message_offset"]
LATE_AFTER_SECONDS = 600

# Maps each landing table to its filter on decoded records and the payload columns it stores.
_LANDING_ROUTES = {
    tables.LANDING_TELEMETRY: ("NOT malformed", list(INPUT_COLUMNS["telemetry"])),
    tables.LANDING_MALFORMED: ("malformed", ["value"]),
}
_SHARD_RANGE_PREDICATE = "shard = {} AND message_offset BETWEEN {} AND {}"
_BITMAP_COLUMNS = ("records", "malformed", "late")
_SHARD_HOUR_SCHEMA = "shard int, hour_start timestamp"


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the schema this module expects."""
    column_mapping = {
        "partition": "shard",
        "offset": "message_offset",
        "timestamp": "broker_time",
    }
    return records.withColumnsRenamed(column_mapping).select(
        *INPUT_COLUMNS["telemetry_messages"]
    )


def land_messages(
    warehouse: Warehouse, messages_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Ingest each record exactly once, and return the telemetry and malformed landing tables.

    No offsets are kept in streaming state. Each batch is anti-joined with the existing rows for
    its broker dates, which deduplicates arbitrarily late redeliveries and makes replays idempotent.
    """
    schema_df = _decode_records(messages_df)
    folders = [
        warehouse.ensure(table, _select_landing_rows(table, schema_df).schema)
        for table in _LANDING_ROUTES
    ]

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        with cached(_decode_records(batch_df)) as decoded_df:
            agg_exprs = (
                F.min("message_offset"),
                F.max("message_offset"),
                F.collect_set("broker_date"),
            )
            shard_stats = decoded_df.groupBy("shard").agg(*agg_exprs).collect()
            days = {day for *_, shard_days in shard_stats for day in shard_days}
            offset_filter = _build_or_predicate(
                [_SHARD_RANGE_PREDICATE.format(*row) for row in shard_stats]
                or ["false"]
            )

            def append_new_records(table: tables.Table) -> None:
                existing_df = warehouse.read_partitions(table, days).filter(
                    offset_filter
                )
                incoming_df = _select_landing_rows(table, decoded_df).dropDuplicates(
                    RECORD_KEY
                )
                new_df = incoming_df.join(existing_df, RECORD_KEY, "left_anti")
                warehouse.write_partitions(
                    table, new_df.hint("rebalance", "broker_date")
                )

            parallel_map(warehouse.spark, append_new_records, _LANDING_ROUTES)

    writer = messages_df.select(*INPUT_COLUMNS["telemetry_messages"]).writeStream
    run_available_now(writer.foreachBatch(ingest_batch), warehouse.storage, folders[0])
    readings_df, malformed_df = map(warehouse.refresh, _LANDING_ROUTES)
    return readings_df, malformed_df


def land_telemetry(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Ingest broker records into the landing tables, and return all valid and malformed records."""
    messages_df = stream_input(spark, inputs, "telemetry_messages")
    readings_df, malformed_df = land_messages(Warehouse(spark, output_dir), messages_df)
    valid_df = readings_df.selectExpr(
        *RECORD_KEY, "false AS malformed", *INPUT_COLUMNS["telemetry"]
    )
    invalid_df = malformed_df.selectExpr(*RECORD_KEY, "true AS malformed")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def track_feed_health(warehouse: Warehouse, messages_df: DataFrame) -> DataFrame:
    """Maintain exact metrics per shard and broker hour, counting a redelivered record once.

    Seen offsets are stored as bitmaps, three bits per record, in blocks that are pre-aggregated
    before the shuffle. Setting a bit is idempotent, so no row-level deduplication is needed.
    """
    offsets_table = warehouse.keyed(
        tables.FEED_OFFSETS,
        f"{_SHARD_HOUR_SCHEMA}, block bigint, day date, deliveries bigint, "
        "records binary, malformed binary, late binary, max_delay_seconds bigint",
    )
    health_table = warehouse.keyed(
        tables.FEED_HEALTH,
        f"{_SHARD_HOUR_SCHEMA}, deliveries bigint, "
        "records bigint, malformed bigint, late bigint, max_delay_seconds bigint",
    )
    metric_aggs = {"deliveries": F.sum, "max_delay_seconds": F.max}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmap_aggs = dict.fromkeys(_BITMAP_COLUMNS, F.bitmap_or_agg)
        merge_partial_aggregates(
            offsets_table,
            batch_id,
            _aggregate_offset_bitmaps(batch_df),
            {**metric_aggs, **bitmap_aggs},
        )
        updated_df = offsets_table.merged_in(batch_id)
        hour_blocks_df = offsets_table.before(
            batch_id + 1,
            updated_df.select(*health_table.key),
            collect_distinct_days(updated_df),
        )
        metrics_df = hour_blocks_df.groupBy(*health_table.key).agg(
            *(agg_fn(column).alias(column) for column, agg_fn in metric_aggs.items()),
            *(
                F.sum(F.bitmap_count(column)).alias(column)
                for column in _BITMAP_COLUMNS
            ),
        )
        health_table.merge(batch_id, metrics_df)

    return health_table.feed(
        messages_df.select(*INPUT_COLUMNS["telemetry_messages"]), merge_batch
    )


def stream_feed_health(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly feed metrics for redelivered, malformed and late messages."""
    messages_df = stream_input(spark, inputs, "telemetry_messages")
    return track_feed_health(Warehouse(spark, output_dir), messages_df)


def _build_or_predicate(conditions: list[str]) -> str:
    """Build a balanced OR tree, since a chain over thousands of shards would overflow the stack."""
    middle = len(conditions) // 2
    halves = (conditions[:middle], conditions[middle:])
    return (
        f"({' OR '.join(map(_build_or_predicate, halves))})"
        if middle
        else conditions[0]
    )


def _decode_records(records: DataFrame) -> DataFrame:
    # A unique load ID per attempt ensures that writes only add files and never overwrite them.
    partition_cols = {
        "broker_date": utc_date("broker_time"),
        "load_id": F.lit(f"l{uuid.uuid4().hex}"),
    }
    decoded_df = decode_messages(records).withColumns(partition_cols)
    return decoded_df.withColumn("value", F.when(F.col("malformed"), F.col("value")))


def _select_landing_rows(table: tables.Table, records: DataFrame) -> DataFrame:
    condition, payload_cols = _LANDING_ROUTES[table]
    columns = (*RECORD_KEY, "broker_time", *payload_cols, *table.partition_by)
    return records.filter(condition).selectExpr(*columns)


def _aggregate_offset_bitmaps(messages_df: DataFrame) -> DataFrame:
    def build_offset_bitmap(condition: Column) -> Column:
        return F.bitmap_construct_agg(
            F.when(condition, F.bitmap_bit_position("message_offset"))
        )

    event_seconds = F.unix_seconds(parse_event_time(F.col("event_timestamp")))
    group_keys = alias_columns(
        hour_start=floor_time("broker_time", SECONDS_PER_HOUR),
        block=F.bitmap_bucket_number("message_offset"),
        day=utc_date("broker_time"),
    )
    return (
        decode_messages(messages_df)
        .withColumn("delay", F.unix_seconds("broker_time") - event_seconds)
        .groupBy("shard", *group_keys)
        .agg(
            *alias_columns(
                deliveries=F.count("*"),
                records=build_offset_bitmap(F.lit(True)),
                malformed=build_offset_bitmap(F.col("malformed")),
                late=build_offset_bitmap(F.col("delay") > LATE_AFTER_SECONDS),
                max_delay_seconds=F.max("delay"),
            )
        )
    )
