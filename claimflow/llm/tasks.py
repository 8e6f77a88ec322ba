"""Helpers for running NumPy code on size-bounded chunks inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.runtime import enable_pickle_by_value

Columns = Mapping[str, Any]

CHUNK_BYTES = 2 << 20
# Above this many buckets or shards, each task processes several of them sequentially.
MAX_TASKS = 50_000


class _PickleByValue:
    """Wrapper that makes plain ``pickle``, used by broadcasts, serialize a value's classes too."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value once to every Python worker. The caller must check its size."""
    enable_pickle_by_value()
    return spark.sparkContext.broadcast(_PickleByValue(value))


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total under ``target_size`` without their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(*pair) for pair in pairwise(offsets))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks of about ``chunk_bytes`` of ``text``, never splitting a text."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]
        # Arrow's allocator would otherwise retain the chunks' memory, where NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()


def enumerate_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each chunk from ``iter_text_chunks`` with an ID that is unique within the stage."""
    return enumerate(
        iter_text_chunks(batches, chunk_bytes), TaskContext.get().partitionId() << 32
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    enable_pickle_by_value()
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        return (
            pa.RecordBatch.from_pydict(columns, output_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to each chunk from ``iter_text_chunks``."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    groups: GroupedData,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with each group as one batch. The caller must bound the group size."""
    enable_pickle_by_value()
    output_schema = arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.concat_batches(list(batches))):
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return groups.applyInArrow(process_group, schema)
