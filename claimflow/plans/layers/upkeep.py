"""Warehouse maintenance jobs and ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimflow.runtime import create_local_dataframe
from claimflow.sources.warehouse import LAYERS, Warehouse
from claimflow.tables import find_table


def describe_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List every stored table's columns, with its comment, quality tier and row count."""
    return Warehouse(spark, warehouse_dir).describe()


def drop_table(
    spark: SparkSession, warehouse_dir: str, layer: str, table: str
) -> DataFrame:
    """Drop a table if it exists and list the remaining tables. Data files are not deleted."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.drop(find_table(layer, table))
    remaining = [
        {"layer": other.layer, "table_name": other.name} for other in warehouse.tables()
    ]
    return create_local_dataframe(spark, remaining, "layer string, table_name string")


def compact_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact every table that supports upserts and list the superseded folders.

    Each merge adds a small read overhead, so run this every few dozen merges.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for keyed_table in (
        warehouse.keyed(table) for table in warehouse.tables() if table.key
    ):
        keyed_table.compact()
        keyed_table.publish()
    return superseded_folders(spark, warehouse_dir)


def superseded_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the folders that no job will read again, for a retention policy to remove."""
    folders = Warehouse(spark, warehouse_dir).superseded()
    return create_local_dataframe(
        spark, [{"folder": folder} for folder in folders], "folder string"
    )


def run_query(
    spark: SparkSession,
    warehouse_dir: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL with ``:named`` parameters and table references like ``{gold}.claim_insights``."""
    warehouse = Warehouse(spark, warehouse_dir)
    for table in warehouse.tables():
        if f"{{{table.layer}}}.{table.name}" in sql.lower():
            warehouse.attach(table)
    for layer in LAYERS:
        sql = sql.replace(f"{{{layer}}}", warehouse.namespace(layer))
    return spark.sql(sql, dict(parameters or {}))
