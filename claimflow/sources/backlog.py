"""Helpers for running streaming queries with the ``availableNow`` trigger."""

import uuid

from pyspark.sql.streaming import DataStreamWriter

from claimflow.sources.filesystem import Storage


def run_available_now(
    writer: DataStreamWriter,
    storage: Storage,
    table_path: str,
    checkpoint_prefix: str = "rows",
) -> None:
    """Process all input not consumed by earlier runs, blocking until it is committed.

    The checkpoint is stored in the target table's directory, so dropping or replacing the table
    also resets the stream's progress.
    """
    checkpoint = _resolve_checkpoint(
        storage, f"{table_path}/_checkpoints", checkpoint_prefix
    )
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _resolve_checkpoint(storage: Storage, folder: str, prefix: str) -> str:
    """Return the checkpoint path that has an offset log entry, or a new path if none does.

    Spark cannot resume from a checkpoint whose first offset file was only partially written. No
    data has been processed at that point, so it is safe to start from a new checkpoint.
    """
    if offset_files := storage.find(folder, f"{prefix}-*/offsets/[0-9]*"):
        return offset_files[0].rsplit("/", 2)[0]
    return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"
