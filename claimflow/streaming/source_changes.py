"""Sync landing tables with the relational source using its change data capture (CDC) logs."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.changes import (
    apply_changes,
    is_valid_change,
    get_latest_changes,
)
from claimflow.operators.frames import union_with_label
from claimflow.operators.quality import profile_columns
from claimflow.runtime import parallel_map, run_concurrently
from claimflow.schemas import CHANGE_LOGS, SOURCE_KEYS
from claimflow.sources.freshness import rebuild_if_stale
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse
from claimflow.tables import LANDING_MIRRORS, LATEST_CHANGES, REJECTED_CHANGES


def track_changes(warehouse: Warehouse, name: str, changes_df: DataFrame) -> DataFrame:
    """Upsert the latest change per key from a CDC stream and quarantine invalid changes.

    The highest ``change_no`` takes precedence, so duplicate and out-of-order changes are safe, and
    a late update cannot restore a deleted row.
    """
    key = SOURCE_KEYS[name]
    latest_table = warehouse.keyed(
        LATEST_CHANGES[name], changes_df.schema.toNullable().toDDL()
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_table.merge(batch_id, get_latest_changes(batch_df, key))

    latest_df, _ = run_concurrently(
        warehouse.spark,
        lambda: latest_table.feed(changes_df, merge_batch),
        lambda: warehouse.append_stream(
            REJECTED_CHANGES[name], changes_df.filter(~is_valid_change(key))
        ),
    )
    return latest_df


def land_source_changes(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Merge new customer, policy and claim changes into landing, and profile the result.

    ``inputs`` holds the initial snapshots of the three tables and their change logs. Tables with
    no new changes are not rewritten.
    """
    source = Inputs(spark, inputs, [*CHANGE_LOGS, *CHANGE_LOGS.values()])
    warehouse = Warehouse(spark, output_dir)

    def sync_and_profile(name: str) -> DataFrame:
        latest_df = track_changes(warehouse, name, source.stream(CHANGE_LOGS[name]))
        merged_df = apply_changes(source[name], latest_df, SOURCE_KEYS[name])
        dependencies = [source.stamp(name), latest_df]
        return profile_columns(
            rebuild_if_stale(
                warehouse, LANDING_MIRRORS[name], dependencies, lambda: merged_df
            )
        )

    return union_with_label(
        "table_name",
        dict(zip(CHANGE_LOGS, parallel_map(spark, sync_and_profile, CHANGE_LOGS))),
    )
