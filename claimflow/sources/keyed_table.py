"""A merge-on-read warehouse table that supports upserts and deletes by key.

Parquet files are immutable, and rewriting a large table for a small batch is expensive. Instead,
each merge writes only its own rows to a separate folder (a part), and reads resolve the latest row
per key. The table is registered in the catalog as a view. A marker file commits each merge, so
failed merges are invisible and replayed ones are skipped. ``compact`` writes a full snapshot of
the latest rows to limit read amplification.
"""

import operator
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow.functions.sql_text import quote_name, quote_text
from claimflow.runtime import create_local_dataframe
from claimflow.sources.backlog import run_available_now
from claimflow.sources.filesystem import Storage, escape_glob
from claimflow.tables import Table

_COMMIT_MARKER = "_MERGED"


class KeyedTable:
    """A table with one row per ``table.key`` (null-safe). Open it with ``Warehouse.keyed``."""

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        identifier: str,
        folder: str,
        schema: str | None,
    ):
        self.key = list(table.key)
        self._spark = spark
        self._table = table
        self._identifier = identifier
        self._folder = folder
        self._storage = Storage(spark, folder)
        schema = schema or self._stored_columns()
        self._stored_schema = f"{schema}, _merge bigint, _deleted boolean"
        self._types = {
            quote_name(field.name): field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._rank = (
            f"row_number() OVER (PARTITION BY {', '.join(map(quote_name, table.key))} "
            f"ORDER BY {quote_name(table.sequence or '_merge')} DESC) AS _rank"
        )

    def before(
        self,
        batch_id: int,
        keys_df: DataFrame | None = None,
        days: list[date] | None = None,
    ) -> DataFrame:
        """Return the table's state before ``batch_id`` was merged.

        ``keys_df`` holds a subset of the key columns and filters the result with a semi join.
        ``days`` prunes the read to those days, plus rows whose ``day`` is null because they span
        multiple days. A key's day may become null, but must not change otherwise.
        """
        return self._live(self._newest(self._parts(batch_id), keys_df, days))

    def merged_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by ``batch_id``."""
        parts = [
            part
            for part in _list_committed_parts(self._storage, self._folder)
            if "merge" in part
        ]
        return self._live(
            self._newest(
                [part for part in parts if _parse_part_number(part) == batch_id]
            )
        )

    def is_empty_before(self, batch_id: int) -> bool:
        """Return whether no merge was committed before ``batch_id``."""
        return not self._parts(batch_id)

    def merge(
        self, batch_id: int, updates_df: DataFrame, deleted: str = "false"
    ) -> bool:
        """Upsert ``updates_df`` (one row per key), deleting keys where ``deleted`` is true.

        Batch IDs must increase. Replaying the latest batch is a no-op and returns False.
        """
        parts = self._parts()
        if parts and batch_id < _parse_part_number(parts[-1]):
            raise ValueError(f"{self._table.name} is already past merge {batch_id}")
        if parts and batch_id == _parse_part_number(parts[-1]):
            return False
        self._write(_new_part_name(batch_id, "merge"), updates_df, deleted)
        return True

    def compact(self) -> None:
        """Compact all committed merges into a single snapshot."""
        if len(parts := self._parts()) > 1:
            self._write(
                _new_part_name(_parse_part_number(parts[-1]), "whole"),
                self._newest(parts),
                "_deleted",
            )

    def feed(
        self,
        stream_df: DataFrame,
        merge_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> DataFrame:
        """Call ``merge_batch`` with each new micro-batch and its ID, then publish the table."""
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(merge_batch)
        run_available_now(writer, self._storage, self._folder)
        return self.publish()

    def publish(self) -> DataFrame:
        """Create or replace the catalog view over the current rows, and return them."""
        if parts := self._parts():
            relation = "parquet." + quote_name(
                f"{escape_glob(self._folder)}/{self._pattern(parts)}"
            )
        else:
            relation = f"inline(CAST(NULL AS array<struct<{self._stored_schema}>>))"
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._identifier} "
            f"COMMENT {quote_text(self._table.comment or '')} "
            f"TBLPROPERTIES ('quality' = {quote_text(self._table.layer)}) "
            f"AS SELECT {', '.join(self._types)} FROM (SELECT *, {self._rank} FROM {relation}) "
            "WHERE _rank = 1 AND NOT _deleted"
        )
        return self._live(self._newest(parts))

    def _parts(self, before: int | None = None) -> list[str]:
        return _select_active_parts(
            _list_committed_parts(self._storage, self._folder), before
        )

    def _pattern(self, parts: Sequence[str]) -> str:
        return f"{{{','.join(parts)}}}{'/month=*' if self._table.by_day else ''}"

    def _folders(
        self, parts: Sequence[str], days: list[date] | None = None
    ) -> list[str]:
        folders = self._storage.find(self._folder, self._pattern(parts))
        months = {"none", *(day.isoformat()[:7] for day in days or ())}
        return [
            folder
            for folder in folders
            if days is None or folder.rpartition("=")[2] in months
        ]

    def _stored_columns(self) -> str:
        stored_df = self._spark.read.parquet(*self._folders(self._parts()))
        return stored_df.drop("_merge", "_deleted").schema.toDDL()

    def _newest(
        self,
        parts: list[str],
        keys_df: DataFrame | None = None,
        days: list[date] | None = None,
    ) -> DataFrame:
        if not parts:
            return create_local_dataframe(self._spark, [], self._stored_schema)
        df = self._spark.read.schema(self._stored_schema).parquet(
            *self._folders(parts, days)
        )
        if days is not None:
            df = df.filter(df["day"].isin(days) | df["day"].isNull())
        if keys_df is not None:
            join_conditions = (
                df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns
            )
            df = df.join(keys_df, reduce(operator.and_, join_conditions), "left_semi")
        return (
            df.selectExpr("*", self._rank).filter("_rank = 1") if len(parts) > 1 else df
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").selectExpr(*self._types)

    def _write(self, part: str, df: DataFrame, deleted: str) -> None:
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self._types.items()
        )
        output_df = df.selectExpr(
            *cast_exprs,
            f"{_parse_part_number(part)}L AS _merge",
            f"{deleted} AS _deleted",
        )
        folder = f"{self._folder}/{part}"
        if self._table.by_day:
            partitioned_df = output_df.selectExpr(
                "*", "nvl(left(day, 7), 'none') AS month"
            )
            partitioned_df = partitioned_df.hint(
                "rebalance", "month"
            ).sortWithinPartitions("month", "day")
            partitioned_df.write.parquet(folder, partitionBy="month")
            # An empty merge still needs a file to preserve the schema.
            output_df = output_df.limit(0)
            folder = f"{folder}/month=none"
        output_df.write.parquet(folder, mode="append")
        self._storage.create(f"{self._folder}/{part}/{_COMMIT_MARKER}")


def list_superseded_parts(storage: Storage, folder: str) -> list[str]:
    """List the part folders no longer needed to read a keyed table or replay its last merge."""
    parts = _list_committed_parts(storage, folder)
    required_parts = (
        _select_active_parts(parts, before=_parse_part_number(parts[-1]))
        if parts
        else []
    )
    part_paths = storage.find(folder, "[0-9]*") if required_parts else []
    return [path for path in part_paths if path < f"{folder}/{required_parts[0]}"]


def _list_committed_parts(storage: Storage, folder: str) -> list[str]:
    return [
        marker.rsplit("/", 2)[1]
        for marker in storage.find(folder, f"[0-9]*/{_COMMIT_MARKER}")
    ]


def _select_active_parts(parts: Sequence[str], before: int | None) -> list[str]:
    """Return the parts that make up the table: the latest snapshot and all subsequent merges."""
    parts = [
        part for part in parts if before is None or _parse_part_number(part) < before
    ]
    snapshot_indices = [index for index, part in enumerate(parts) if "whole" in part]
    return parts[max(snapshot_indices, default=0) :]


def _new_part_name(batch_id: int, part_type: str) -> str:
    """Generate a unique name per attempt, so a retry never collides with a failed write's files."""
    return f"{batch_id:018d}-{part_type}-{uuid.uuid4().hex[:12]}"


def _parse_part_number(part: str) -> int:
    return int(part.partition("-")[0])
