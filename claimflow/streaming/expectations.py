"""Persist per-batch pass and fail counts for a table's data quality expectations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions.sql_text import quote_text
from claimflow.operators.frames import alias_columns
from claimflow.operators.quality import (
    Expectations,
    check_expectations,
    summarize_expectations,
)
from claimflow.sources.backlog import run_available_now
from claimflow.sources.warehouse import Warehouse
from claimflow.tables import EXPECTATION_COUNTS, Table

_LOG_SCHEMA = (
    "expectation string, passed bigint, failed bigint, recorded_at timestamp, "
    "table_name string, table_version string, batch_id bigint"
)


def record_expectations(
    warehouse: Warehouse, table: Table, df: DataFrame, expectations: Expectations
) -> None:
    """Write pass and fail counts for ``df`` to ``silver.expectation_counts``.

    ``df`` is either the full contents of ``table`` or its stream. Metrics observed on the append
    query would be lost if the job stopped between committing a batch and logging them, so the
    counts come from a separate query that reads only the columns the predicates reference. Each
    batch has its own log partition, which is overwritten on replay.
    """
    folder = warehouse.reserve(table)

    def write_counts(results_df: DataFrame, batch_id: int) -> None:
        partition = {
            "table_name": table.name,
            "table_version": _parse_table_version(folder),
            "batch_id": batch_id,
        }
        partition_columns = {name: F.lit(value) for name, value in partition.items()}
        counts_df = summarize_expectations(results_df).withColumns(
            {"recorded_at": F.now(), **partition_columns}
        )
        warehouse.write_partitions(EXPECTATION_COUNTS, counts_df)
        partition_spec = ", ".join(
            f"{name} = {quote_text(str(value))}" for name, value in partition.items()
        )
        log_table = warehouse.identifier(EXPECTATION_COUNTS)
        warehouse.spark.sql(
            f"ALTER TABLE {log_table} ADD IF NOT EXISTS PARTITION ({partition_spec})"
        )

    checked_df = check_expectations(df, expectations)
    if df.isStreaming:
        writer = checked_df.writeStream.foreachBatch(write_counts)
        run_available_now(writer, warehouse.storage, folder, "expectations")
    else:
        write_counts(checked_df, batch_id=0)


def open_expectation_log(warehouse: Warehouse) -> None:
    """Ensure the log table exists. ``record_expectations`` registers each new partition."""
    warehouse.ensure(EXPECTATION_COUNTS, StructType.fromDDL(_LOG_SCHEMA))


def get_expectation_totals(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Sum pass and fail counts per expectation across all runs of each table's current version."""
    current_versions = [
        f"{table.name}/{_parse_table_version(warehouse.location(table))}"
        for table in tables
    ]
    return (
        warehouse.read(EXPECTATION_COUNTS)
        .filter(F.concat_ws("/", "table_name", "table_version").isin(current_versions))
        .groupBy("table_name", "expectation")
        .agg(*alias_columns(passed=F.sum("passed"), failed=F.sum("failed")))
    )


def _parse_table_version(folder: str) -> str:
    return folder.rpartition("/")[2]
