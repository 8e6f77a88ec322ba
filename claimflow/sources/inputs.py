"""Batch and streaming readers for the jobs' Parquet input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.runtime import parallel_map
from claimflow.schemas import CLAIM_PHOTO_COLUMNS, INPUT_COLUMNS, require_columns
from claimflow.sources.filesystem import Storage, escape_glob

# A folder containing each input as <name>.parquet, or a mapping from input name to path.
Location = str | Mapping[str, str]

# By default a file stream skips files that are a week older than the newest one it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "4000000d"}
# Split a large backlog into micro-batches, so a failure reprocesses at most one of them.
TABLE_STREAM_OPTIONS = {**LATE_FILE_OPTIONS, "maxBytesPerTrigger": str(2**40)}


def input_path(location: Location, name: str) -> str:
    """Return the path of the input ``name``."""
    if isinstance(location, Mapping):
        return location[name]
    return f"{str(location).rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, location: Location, name: str) -> bool:
    """Return whether an optional input exists."""
    if isinstance(location, Mapping) and name not in location:
        return False
    path = input_path(location, name)
    return Storage(spark, path).exists(path)


def override_input_paths(location: Location, **paths: str) -> Location:
    """Return the input paths for ``location``, with the given ``paths`` taking precedence."""
    names = location if isinstance(location, Mapping) else INPUT_COLUMNS
    return {name: input_path(location, name) for name in names} | paths


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the files of a Parquet folder as they appear, or a single Parquet file once."""
    if Storage(spark, path).is_file(path):
        # A file stream requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{escape_glob(folder)}{separator}{{{escape_glob(file_name)}}}"
    return spark.readStream.schema(schema).options(**TABLE_STREAM_OPTIONS).parquet(path)


class Inputs:
    """A job's input tables, opened and checked for required columns before processing starts."""

    def __init__(self, spark: SparkSession, location: Location, names: Iterable[str]):
        self.spark = spark
        self.paths = {name: input_path(location, name) for name in names}
        self._frames = dict(
            zip(self.paths, parallel_map(spark, self._open, self.paths))
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return the full input as a batch DataFrame."""
        return _normalize_input(self._frames[name], name)

    def stream(self, name: str) -> DataFrame:
        """Return the input as a stream of appended rows."""
        stream_df = stream_parquet(
            self.spark, self.paths[name], self._frames[name].schema
        )
        return _normalize_input(stream_df, name)

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes when a non-empty file is added, removed or rewritten."""
        metadata_cols = (
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        )
        hashes_df = self._frames[name].select(
            F.xxhash64(*metadata_cols).cast("decimal(38)").alias("file")
        )
        return str(hashes_df.agg(F.sum("file")).first()[0])

    def spread(self, name: str, stream: bool = False) -> DataFrame:
        """Return the input partitioned for expensive per-row work, such as decoding photos.

        An input with fewer file splits than the cluster has cores is repartitioned to use them
        all. The shuffle is cheap at that size, and larger inputs are never shuffled.
        """
        df = self.stream(name) if stream else self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if self[name].rdd.getNumPartitions() < parallelism
            else df
        )

    def _open(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.paths[name])
        require_columns(_normalize_input(df, name), name)
        return df


def stream_input(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read a single input as a stream."""
    return Inputs(spark, location, [name]).stream(name)


def _normalize_input(df: DataFrame, name: str) -> DataFrame:
    """Rename bronze claim photo columns so the table can replace the raw ``claim_images`` input."""
    if name != "claim_images":
        return df
    return df.withColumnsRenamed(
        {bronze: raw for raw, bronze in CLAIM_PHOTO_COLUMNS.items()}
    )
