"""Readers for landing folders of photos and CSV files."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.paths import unescape_uri
from claimflow.runtime import (
    create_local_dataframe,
    materialize,
    session_settings,
    enable_pickle_by_value,
)
from claimflow.schemas import RESCUED_DATA
from claimflow.sources.filesystem import Storage, resolve_arrow_path
from claimflow.sources.inputs import LATE_FILE_OPTIONS

_ENTRY_SCHEMA = "path string, micros bigint, length bigint, is_folder boolean"
_FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
# Target input size per task, estimated cost of opening a file, and in-memory batch size.
_TASK_BYTES = 128 << 20
_OPENING_BYTES = 64 << 10
_BATCH_BYTES = 16 << 20
_CSV_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFilesPerTrigger": "200000",
    "header": "true",
    "enforceSchema": "false",
    # Hadoop's checksummed local file system cannot open file names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    **LATE_FILE_OPTIONS,
}
_CSV_PARSE_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": RESCUED_DATA}
# Make the CSV reader validate each file's header without splitting lines into fields.
_CSV_RAW_LINE_OPTIONS = {"quote": "", "sep": "\x1f\x1e\x1f"}


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune file streams for small files, without overriding explicit session settings.

    By default Spark looks up each file of a micro-batch in a separate task and reads at most 32
    files per task, which would also fragment the output table into many tiny Parquet files.
    """
    parallelism = spark.sparkContext.defaultParallelism
    session_conf = spark.conf.getAll
    defaults = {
        "spark.sql.files.openCostInBytes": _OPENING_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    return session_settings(
        spark, {key: defaults[key] for key in defaults if key not in session_conf}
    )


@dataclass(frozen=True)
class Folder:
    """Recursive folder reader that skips empty files and names starting with . or _.

    Each file is identified by its unescaped ``path`` relative to the folder, with a leading slash,
    so a photo's identifier is stable when the folder moves to different storage.
    """

    spark: SparkSession
    location: str

    def listing(self) -> DataFrame:
        """Return one row per file, with its ``path``, ``modification_time`` and ``length``.

        Spark's built-in file sources hold every path on the driver. This method lists subfolders
        on the executors, one level at a time, and keeps the result distributed.
        """
        enable_pickle_by_value()
        list_folders = partial(_list_folders, self._root())
        folders_df = create_local_dataframe(self.spark, [{"path": ""}], "path string")
        level_dfs = []
        while not folders_df.isEmpty():
            partitioned_df = folders_df.repartition(
                self.spark.sparkContext.defaultParallelism
            )
            level_dfs.append(
                materialize(
                    partitioned_df.mapInArrow(list_folders, _ENTRY_SCHEMA), "listing"
                )
            )
            folders_df = level_dfs[-1].filter("is_folder").select("path")
        files_df = reduce(DataFrame.union, level_dfs).filter(
            "NOT is_folder AND length > 0"
        )
        return files_df.selectExpr(
            "path", "timestamp_micros(micros) AS modification_time", "length"
        )

    def files(self, known: DataFrame | None = None) -> DataFrame:
        """Return the ``listing`` with each file's ``content``, excluding paths in ``known``."""
        files_df = self.listing()
        if known is not None:
            files_df = materialize(
                files_df.join(known, "path", "left_anti"), "new-files"
            )
        total_bytes = (
            files_df.agg(F.sum(F.col("length") + _OPENING_BYTES)).first()[0] or 0
        )
        num_partitions = max(
            total_bytes // _TASK_BYTES, self.spark.sparkContext.defaultParallelism
        )
        partitioned_df = files_df.repartitionByRange(num_partitions, "path")
        return partitioned_df.mapInArrow(
            partial(_read_files, self._root()), _FILE_SCHEMA
        )

    def csv_lines(self, columns: Iterable[str], multi_line: bool = False) -> DataFrame:
        """Stream UTF-8 CSV records as string columns, each with its ``_source_file``.

        A line with too few or too many fields is kept, with its raw text in ``_rescued_data``. A
        line with unbalanced quotes is also rescued, but its fields are null because they may be
        misaligned. A header mismatch fails the stream to avoid reading values into wrong columns.

        Large files are split across tasks unless ``multi_line`` is set. It is needed only when
        quoted values contain line breaks or the header contains quotes.
        """
        columns = list(columns)
        schema = ", ".join(f"{column} string" for column in (*columns, RESCUED_DATA))
        reader = self.spark.readStream.options(**_CSV_STREAM_OPTIONS)
        # Spark's local URIs have one slash or three, so exclude the scheme from the prefix length.
        file_path = F.regexp_replace(
            unescape_uri("_metadata.file_path"), r"^[^:/]+:/+", "/"
        )
        root_length = len("/" + self._root().partition(":")[2].lstrip("/"))
        source_file = F.substr(file_path, F.lit(root_length + 1)).alias("_source_file")
        if multi_line:
            records_df = reader.options(multiLine=True, **_CSV_PARSE_OPTIONS).csv(
                self.location, schema
            )
            return records_df.select("*", source_file)
        line_col = f"`{','.join(columns)}`"
        lines_df = reader.options(**_CSV_RAW_LINE_OPTIONS).csv(
            self.location, f"{line_col} string"
        )
        has_balanced_quotes = F.regexp_count(line_col, F.lit('"')) % 2 == 0
        fields = F.when(
            has_balanced_quotes, F.from_csv(line_col, schema, _CSV_PARSE_OPTIONS)
        )
        rescued = F.nvl2("fields", f"fields.{RESCUED_DATA}", line_col)
        return lines_df.select(line_col, fields.alias("fields"), source_file).select(
            *(f"fields.{column}" for column in columns),
            rescued.alias(RESCUED_DATA),
            "_source_file",
        )

    def _root(self) -> str:
        return Storage(self.spark, self.location).qualified(self.location)


def _list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_path(root)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        file_infos = fs.get_file_info(FileSelector(base_path + folder))
        if entries := [
            entry for entry in file_infos if not entry.base_name.startswith((".", "_"))
        ]:
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{entry.base_name}" for entry in entries],
                    "micros": [(entry.mtime_ns or 0) // 1000 for entry in entries],
                    "length": [entry.size or 0 for entry in entries],
                    "is_folder": [
                        entry.type == FileType.Directory for entry in entries
                    ],
                }
            )


def _read_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_path(root)
    for batch in batches:
        start, contents, buffered_bytes = 0, [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with fs.open_input_file(base_path + path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, contents, buffered_bytes = end, [], 0
