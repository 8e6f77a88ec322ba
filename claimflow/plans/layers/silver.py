"""Silver layer: cleaned bronze data. Rows that fail an expectation are counted but not dropped."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.cleaning import CLEANERS
from claimflow.operators.frames import union_with_label
from claimflow.operators.quality import EXPECTATIONS, Expectations
from claimflow.runtime import parallel_map, run_concurrently
from claimflow.sources.freshness import run_if_stale
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.expectations import (
    get_expectation_totals,
    open_expectation_log,
    record_expectations,
)
from claimflow.tables import SILVER


def refresh_silver(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectations] = EXPECTATIONS,
    skip_unchanged: bool = False,
) -> dict[str, DataFrame]:
    """Clean bronze DataFrames, keyed by input name, then write and return the silver tables.

    Streaming inputs append their new rows, while batch inputs overwrite their table. Expectation
    metrics are recorded in both cases. ``skip_unchanged`` applies to batch inputs backed by stored
    tables, and skips those that have not changed since they were last cleaned.
    """

    def refresh(name: str) -> DataFrame:
        table = SILVER[name]
        cleaned = CLEANERS[name](bronze[name])

        def record_metrics(df: DataFrame) -> None:
            if expectations.get(name):
                record_expectations(warehouse, table, df, expectations[name])

        def overwrite() -> DataFrame:
            stored = warehouse.replace(table, cleaned)
            record_metrics(stored)
            return stored

        if cleaned.isStreaming:
            append = partial(warehouse.append_stream, table, cleaned)
            return run_concurrently(
                warehouse.spark, append, partial(record_metrics, cleaned)
            )[0]
        return run_if_stale(
            warehouse, table, [bronze[name]] if skip_unchanged else None, overwrite
        )

    if any(map(expectations.get, bronze)):
        open_expectation_log(warehouse)
    return dict(zip(bronze, parallel_map(warehouse.spark, refresh, bronze)))


def bronze_to_silver(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Refresh all six silver tables and report their row counts and expectation totals."""
    warehouse = Warehouse(spark, output_dir)
    silver = refresh_silver(warehouse, _read_bronze(spark, inputs, *CLEANERS))

    def count_rows(name: str) -> DataFrame:
        expectation_names = F.lit(list(EXPECTATIONS.get(name, ()))).cast(
            "array<string>"
        )
        count_df = silver[name].agg(F.count("*").alias("row_count"))
        return count_df.select(
            F.explode_outer(expectation_names).alias("expectation"), "row_count"
        )

    row_counts = union_with_label(
        "table_name", {SILVER[name].name: count_rows(name) for name in silver}
    )
    totals = get_expectation_totals(warehouse, SILVER.values())
    return row_counts.join(totals, ["table_name", "expectation"], "left").selectExpr(
        "table_name",
        "expectation",
        "row_count",
        *(
            f"nvl2(expectation, nvl({metric}, 0), NULL) AS {metric}"
            for metric in ("passed", "failed")
        ),
    )


def silver_telemetry(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Append new vehicle readings with parsed timestamps, and count invalid coordinates."""
    return _refresh_silver_table(spark, inputs, output_dir, "telemetry")


def silver_policies(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Append new policies with positive premiums, and count missing policy numbers."""
    return _refresh_silver_table(spark, inputs, output_dir, "policies")


def silver_claims(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Append new claims with parsed dates, and count missing claim numbers and invalid hours."""
    return _refresh_silver_table(spark, inputs, output_dir, "claims")


def silver_customers(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Append new customers with split names and an address, and count missing IDs."""
    return _refresh_silver_table(spark, inputs, output_dir, "customers")


def silver_training_images(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Append new training photos with labels parsed from file names, and list the stored photos."""
    stored = _refresh_silver_table(spark, inputs, output_dir, "training_images")
    return stored.select("path", "length", "label")


def silver_claim_images(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the claim photos, adding the metadata join key ``image_name``, and list them."""
    stored = _refresh_silver_table(spark, inputs, output_dir, "claim_images")
    return stored.select("image_path", "image_size", "image_name")


def _refresh_silver_table(
    spark: SparkSession, inputs: Location, output_dir: str | None, name: str
) -> DataFrame:
    return refresh_silver(
        Warehouse(spark, output_dir), _read_bronze(spark, inputs, name)
    )[name]


def _read_bronze(
    spark: SparkSession, inputs: Location, *names: str
) -> dict[str, DataFrame]:
    """Stream the append-only bronze tables; batch-read claim photos, which are fully overwritten."""
    bronze = Inputs(spark, inputs, names)
    return {
        name: bronze[name] if name == "claim_images" else bronze.stream(name)
        for name in names
    }
