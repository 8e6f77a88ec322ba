"""Bronze layer: exactly-once ingestion of landed rows and files in their raw form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import floor_time
from claimflow.functions.paths import file_name
from claimflow.operators.cleaning import as_claim_photos, with_ingest_time
from claimflow.operators.frames import alias_columns, union_with_label
from claimflow.operators.quality import profile_columns
from claimflow.runtime import parallel_map, run_concurrently
from claimflow.schemas import INPUT_COLUMNS, LANDING_TABLES
from claimflow.sources.filesystem import Storage
from claimflow.sources.folders import Folder, tune_for_small_files
from claimflow.sources.freshness import rebuild_if_stale
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse
from claimflow.tables import (
    BRONZE,
    LANDING_MIRRORS,
    LANDING_SNAPSHOTS,
    LANDING_TELEMETRY,
)

_METADATA_COLUMNS = INPUT_COLUMNS["claim_images_metadata"]


class ReconciliationError(RuntimeError):
    """Raised when a bronze table's row count does not match its landing table."""


def landing_to_bronze(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    reconcile: bool = True,
) -> DataFrame:
    """Append new rows from the four landing tables to bronze and profile the bronze columns.

    Each table's row count is reconciled against landing. Disable ``reconcile`` if a retention
    policy expires old landing files, since bronze is then expected to have more rows.
    """
    landing = Inputs(spark, inputs, LANDING_TABLES)
    warehouse = Warehouse(spark, output_dir)
    check_no_self_append(warehouse, landing)

    def ingest(name: str) -> DataFrame:
        bronze = warehouse.append_stream(BRONZE[name], landing.stream(name))
        if reconcile:
            _reconcile_row_counts(name, landing[name], bronze, landing.paths[name])
        return profile_columns(bronze)

    names = (BRONZE[name].name for name in LANDING_TABLES)
    return union_with_label(
        "table_name", dict(zip(names, parallel_map(spark, ingest, LANDING_TABLES)))
    )


def check_no_self_append(warehouse: Warehouse, inputs: Inputs) -> None:
    """Raise ``ValueError`` if ingesting the inputs would append a bronze table to itself."""
    for name, path in inputs.paths.items():
        if (
            Storage(warehouse.spark, path)
            .qualified(path)
            .startswith(f"{warehouse.root}/bronze/")
        ):
            raise ValueError(f"input {name} is this warehouse's own bronze table")


def store_claim_photos(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite bronze ``claim_images`` with a full listing of the claim photo folder."""
    return warehouse.replace(
        BRONZE["claim_images"], with_ingest_time(as_claim_photos(files))
    )


def store_training_photos(warehouse: Warehouse, folder: Folder) -> DataFrame:
    """Append new files to bronze ``training_images`` without opening those already ingested.

    The table acts as its own checkpoint, so the next run completes an interrupted one.
    """
    table = BRONZE["training_images"]
    if not warehouse.exists(table):
        return warehouse.replace(table, with_ingest_time(folder.files()))
    location = warehouse.location(table)
    if warehouse.storage.exists(f"{location}/_spark_metadata"):
        raise ValueError(
            f"a stream feeds bronze {table.name}; drop it to load it from a folder"
        )
    new_files = with_ingest_time(
        folder.files(known=warehouse.refresh(table).select("path"))
    )
    if not new_files.isEmpty():
        new_files.write.options(**table.write_options).parquet(location, mode="append")
    return warehouse.refresh(table)


def store_photo_metadata(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append a stream of CSV lines to bronze ``claim_images_metadata``."""
    return warehouse.append_stream(
        BRONZE["claim_images_metadata"], with_ingest_time(lines)
    )


def ingest_delivered(warehouse: Warehouse, inputs: Inputs, name: str) -> DataFrame:
    """Ingest an input into bronze and return a stream of new rows or the full table for silver."""
    stream = inputs.stream(name)
    if name == "claim_images_metadata":
        return store_photo_metadata(warehouse, stream)
    if name == "claim_images":
        stream = as_claim_photos(stream)
    if name not in LANDING_TABLES:
        stream = with_ingest_time(stream)
    warehouse.append_stream(BRONZE[name], stream)
    return warehouse.stream(BRONZE[name])


def ingest_landed(warehouse: Warehouse, name: str) -> DataFrame:
    """Like ``ingest_delivered``, but for an input that another job wrote to the warehouse.

    Landed telemetry is appended. Any row of a source table replica can change, so the replica
    overwrites its bronze table; the mirror takes precedence over the snapshot. The folder jobs
    write directly to bronze.
    """
    if name == "telemetry":
        readings = warehouse.stream(LANDING_TELEMETRY).select(*INPUT_COLUMNS[name])
        warehouse.append_stream(BRONZE[name], readings)
        return warehouse.stream(BRONZE[name])
    if mirror := LANDING_MIRRORS.get(name):
        replica = warehouse.read(
            mirror if warehouse.exists(mirror) else LANDING_SNAPSHOTS[name]
        )
        return rebuild_if_stale(warehouse, BRONZE[name], [replica], lambda: replica)
    return warehouse.read(BRONZE[name])


def ingest_claim_images(
    spark: SparkSession, claim_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load every file in the claim photo folder, readable or not, and list the stored files."""
    stored = store_claim_photos(
        Warehouse(spark, output_dir), Folder(spark, claim_folder).files()
    )
    return stored.select(
        "image_path",
        floor_time("image_modification_time", 1).alias("image_modification_time"),
        "image_size",
        F.sha2("image_content", 256).alias("content_sha256"),
        _has_ingestion_time(),
    )


def ingest_training_images(
    spark: SparkSession, training_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Append new training photos, regardless of modification time, and list the stored files."""
    stored = store_training_photos(
        Warehouse(spark, output_dir), Folder(spark, training_folder)
    )
    return stored.select(
        "path",
        floor_time("modification_time", 1).alias("modification_time"),
        "length",
        F.sha2("content", 256).alias("content_sha256"),
    )


def ingest_image_metadata(
    spark: SparkSession,
    metadata_folder: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Append rows from new photo metadata files as strings and list the stored rows.

    Set ``multi_line`` if quoted values may contain line breaks.
    """
    stored = _load_metadata(Warehouse(spark, output_dir), metadata_folder, multi_line)
    return stored.select(
        *_METADATA_COLUMNS,
        file_name("_source_file").alias("source_file"),
        _has_ingestion_time(),
    )


def objects_to_bronze(
    spark: SparkSession,
    claim_folder: str,
    training_folder: str,
    metadata_folder: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Ingest all three landing folders and report row, file and byte counts per bronze table."""
    warehouse = Warehouse(spark, output_dir)
    claim_photos, training_photos, metadata = run_concurrently(
        spark,
        lambda: store_claim_photos(warehouse, Folder(spark, claim_folder).files()),
        lambda: store_training_photos(warehouse, Folder(spark, training_folder)),
        lambda: _load_metadata(warehouse, metadata_folder, multi_line),
    )
    size_stats = {
        "claim_images": _compute_size_stats(
            claim_photos, "image_path", "image_content"
        ),
        "training_images": _compute_size_stats(training_photos, "path", "content"),
        "claim_images_metadata": _compute_size_stats(
            metadata, file_name("_source_file"), F.lit(None)
        ),
    }
    return union_with_label("table_name", size_stats)


def _load_metadata(warehouse: Warehouse, folder: str, multi_line: bool) -> DataFrame:
    with tune_for_small_files(warehouse.spark):
        lines = Folder(warehouse.spark, folder).csv_lines(_METADATA_COLUMNS, multi_line)
        return store_photo_metadata(warehouse, lines)


def _reconcile_row_counts(
    name: str, landed: DataFrame, bronze: DataFrame, landing_path: str
) -> None:
    """Check that the bronze row count is between the pre-run and current landing row counts."""
    spark = bronze.sparkSession
    landing_count, bronze_count = run_concurrently(spark, landed.count, bronze.count)
    if bronze_count < landing_count or (
        bronze_count > landing_count
        and bronze_count > spark.read.parquet(landing_path).count()
    ):
        raise ReconciliationError(
            f"bronze has {bronze_count} rows of {name}, but {landing_count} have landed"
        )


def _has_ingestion_time() -> Column:
    return F.isnotnull("_ingestion_timestamp").alias("has_ingestion_time")


def _compute_size_stats(
    df: DataFrame, file_column: Column | str, content: Column | str
) -> DataFrame:
    return df.agg(
        *alias_columns(
            row_count=F.count("*"),
            file_count=F.count_distinct(file_column),
            content_bytes=F.sum(F.octet_length(content)),
        )
    )
