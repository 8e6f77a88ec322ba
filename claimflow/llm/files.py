"""Streaming binary file I/O on shared storage for Spark tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from claimflow.runtime import new_scratch_path
from claimflow.sources.filesystem import Storage, resolve_arrow_path


def create_output_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Create a job's output folder, by default in shared scratch space. Raise if it is non-empty."""
    folder = folder or new_scratch_path(spark, purpose)
    storage = Storage(spark, folder)
    if storage.find(folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = resolve_arrow_path(storage.qualified(folder))
    fs.create_dir(path)
    return storage.qualified(folder)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    fs, path = resolve_arrow_path(location)
    return fs.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so a task can safely fail or run more than once."""
    fs, path = resolve_arrow_path(location)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, path)
