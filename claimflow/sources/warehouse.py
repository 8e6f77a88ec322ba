"""Versioned Parquet tables under one root folder, registered in the session catalog.

Table data is stored in ``<root>/<layer>/<name>/v<number>``. Replacing a table writes the next
version, marks it live and points the catalog at it. A failed write therefore leaves the previous
version readable, and a table can be rebuilt from itself. Nothing is deleted: ``superseded`` lists
the folders that are safe to expire. Each table supports only one writer at a time.
"""

import hashlib
import re
import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions.sql_text import quote_name, quote_text
from claimflow.runtime import parallel_map, create_local_dataframe, new_scratch_path
from claimflow.sources.backlog import run_available_now
from claimflow.sources.filesystem import Storage
from claimflow.sources.inputs import (
    TABLE_STREAM_OPTIONS,
    Location,
    override_input_paths,
)
from claimflow.sources.keyed_table import KeyedTable, list_superseded_parts
from claimflow.tables import BRONZE, Table, find_table

LAYERS = ("landing", "bronze", "silver", "gold")
NAME_SETTING = "spark.claimflow.warehouse.name"

_LIVE, _DROPPED = "_LIVE", "_DROPPED"
_DESCRIPTION_SCHEMA = (
    "layer string, table_name string, column_name string, data_type string, "
    "table_comment string, quality string, row_count bigint"
)


class Warehouse:
    """The tables under ``root``, in the namespaces ``<name>_bronze``, ``<name>_silver`` and so on.

    The name defaults to the ``spark.claimflow.warehouse.name`` setting, or else is derived from the
    root, so that multiple warehouses can share a catalog. Without a root, a new warehouse is
    created in the cluster's shared scratch folder and the configured name is ignored.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        name = name or (spark.conf.get(NAME_SETTING, None) if root else None)
        root = str(root or new_scratch_path(spark, "warehouse"))
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.qualified(root)
        self.name = name or _derive_warehouse_name(self.root)
        self._layers: set[str] = set()
        # Jobs refresh independent tables from multiple threads; these locks guard shared state.
        self._locks: dict[str | Table, threading.Lock] = defaultdict(threading.Lock)

    def namespace(self, layer: str) -> str:
        """Return the catalog database for a layer, creating it on first use."""
        database = quote_name(f"{self.name}_{layer}")
        with self._locks[layer]:
            if layer not in self._layers:
                folder = quote_text(f"{self.root}/{layer}")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {folder}"
                )
                self._layers.add(layer)
        return database

    def identifier(self, table: Table) -> str:
        """Return the table's qualified SQL identifier."""
        return f"{self.namespace(table.layer)}.{quote_name(table.name)}"

    def location(self, table: Table) -> str | None:
        """Return the folder of the table's current version, or None if the table does not exist."""
        folder, marker = self._newest_marker(self._home(table))
        return folder if marker == _LIVE else None

    def exists(self, table: Table) -> bool:
        return self.location(table) is not None

    def attach(self, table: Table) -> str:
        """Register the table in the session catalog if it is missing, and return its identifier."""
        identifier = self.identifier(table)
        if not self.spark.catalog.tableExists(identifier):
            folder = self.location(table)
            if folder is None:
                raise LookupError(
                    f"there is no table {table.layer}.{table.name} in {self.root}"
                )
            if table.key:
                self.keyed(table).publish()
            else:
                self._register(table, folder, self.spark.read.parquet(folder).schema)
        return identifier

    def read(self, table: Table) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.table(self.attach(table))

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream."""
        return self.spark.readStream.options(**TABLE_STREAM_OPTIONS).table(
            self.attach(table)
        )

    def bronze_inputs(self, fallback: Location) -> Location:
        """Return job input paths, using bronze tables where they exist and ``fallback`` otherwise."""
        folders = {name: self.location(table) for name, table in BRONZE.items()}
        return override_input_paths(
            fallback, **{name: folder for name, folder in folders.items() if folder}
        )

    def read_partitions(self, table: Table, values: Iterable[Any]) -> DataFrame:
        """Read the given values of the first partition column, without listing other partitions."""
        location = self.location(table)
        table_df = self.read(table)
        requested_folders = {
            f"{location}/{table.partition_by[0]}={value}" for value in values
        }
        folders = sorted(
            requested_folders.intersection(self.storage.find(location, "*=*"))
        )
        if not folders:
            return table_df.limit(0)
        return (
            self.spark.read.schema(table_df.schema)
            .option("basePath", location)
            .parquet(*folders)
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Create a table or replace its data and schema, and return the stored table."""
        if table.partition_by or table.key:
            raise ValueError(
                f"{table.name} is written in parts; drop it to start afresh"
            )
        folder = self._next_folder(table)
        df.write.options(**table.write_options).parquet(folder)
        self.storage.create(f"{folder}/{_LIVE}")
        return self.spark.table(self._register(table, folder, df.schema))

    def replace_from_query(
        self,
        table: Table,
        query: str,
        parameters: Mapping[str, Any] | None = None,
        **dataframes: DataFrame,
    ) -> DataFrame:
        """Replace a table from a SQL query that may use ``:parameters`` and ``{dataframes}``."""
        return self.replace(
            table, self.spark.sql(query, dict(parameters or {}), **dataframes)
        )

    def reserve(self, table: Table) -> str:
        """Return the table's current folder, creating it if the table is new."""
        with self._locks[table]:
            folder = self.location(table)
            if folder is None:
                folder = self._next_folder(table)
                self.storage.create(f"{folder}/{_LIVE}")
        return folder

    def ensure(self, table: Table, schema: StructType) -> str:
        """Register a table for appends, creating an empty one if needed, and return its folder."""
        folder = self.reserve(table)
        with self._locks[table]:
            self._register(table, folder, schema)
        return folder

    def append_stream(self, table: Table, stream_df: DataFrame) -> DataFrame:
        """Append the stream's backlog exactly once, and return the full stored table."""
        folder = self.ensure(table, stream_df.schema)
        writer = stream_df.writeStream.format("parquet").options(
            path=folder, **table.write_options
        )
        run_available_now(writer, self.storage, folder)
        return self.refresh(table)

    def keyed(self, table: Table, schema: str | None = None) -> KeyedTable:
        """Open a keyed table for upserts. ``schema`` is required for a new table."""
        return KeyedTable(
            self.spark, table, self.identifier(table), self.reserve(table), schema
        )

    def write_partitions(self, table: Table, df: DataFrame) -> None:
        """Add or overwrite the partitions in ``df``. Call ``refresh`` to make them visible."""
        if not table.partition_by:
            raise ValueError(f"{table.name} has no partitions")
        writer = df.write.options(
            partitionOverwriteMode="dynamic", **table.write_options
        )
        writer.partitionBy(*table.partition_by).mode("overwrite").parquet(
            self.reserve(table)
        )

    def refresh(self, table: Table) -> DataFrame:
        """Refresh catalog metadata to pick up new files, and return the table."""
        identifier = self.attach(table)
        if table.partition_by:
            self.spark.catalog.recoverPartitions(identifier)
        else:
            self.spark.catalog.refreshTable(identifier)
        return self.spark.table(identifier)

    def drop(self, table: Table) -> None:
        """Drop a table if it exists. The job that writes it starts from scratch on its next run.

        Downstream streaming tables would then receive duplicate rows, so drop those too.
        """
        if self.exists(table):
            self.storage.create(f"{self._next_folder(table)}/{_DROPPED}")
        identifier = self.identifier(table)
        if self.spark.catalog.tableExists(identifier):
            is_view = self.spark.catalog.getTable(identifier).tableType == "VIEW"
            self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {identifier}")

    def tables(self) -> list[Table]:
        """List all existing tables."""
        candidates = (
            find_table(*table_root.split("/")[-2:]) for table_root in self._homes()
        )
        return list(filter(self.exists, candidates))

    def describe(self) -> DataFrame:
        """Return one row per catalog column, with its table's comment, quality and row count."""
        description_dfs = parallel_map(self.spark, self._describe, self.tables())
        return reduce(
            DataFrame.unionByName,
            description_dfs,
            create_local_dataframe(self.spark, [], _DESCRIPTION_SCHEMA),
        )

    def superseded(self) -> list[str]:
        """List the folders of replaced, dropped and compacted data that no job will read again."""
        folders = []
        for table_root in self._homes():
            latest_folder, _ = self._newest_marker(table_root)
            folders += [
                folder
                for folder in self.storage.find(table_root, "v*")
                if folder < latest_folder
            ]
            folders += (
                list_superseded_parts(self.storage, latest_folder)
                if latest_folder
                else []
            )
        return folders

    def _describe(self, table: Table) -> DataFrame:
        df = self.read(table)
        identifier = self.identifier(table)
        quality_row = self.spark.sql(
            f"SHOW TBLPROPERTIES {identifier} ('quality')"
        ).first()
        metadata = {
            "layer": table.layer,
            "table_name": table.name,
            "table_comment": self.spark.catalog.getTable(identifier).description,
            "quality": quality_row.value,
        }
        columns = [
            {**metadata, "column_name": name, "data_type": dtype}
            for name, dtype in df.dtypes
        ]
        row_count = df.agg(F.count("*")).scalar()
        return create_local_dataframe(
            self.spark, columns, _DESCRIPTION_SCHEMA
        ).withColumn("row_count", row_count)

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _homes(self) -> list[str]:
        return self.storage.find(self.root, f"{{{','.join(LAYERS)}}}/*")

    def _newest_marker(self, table_root: str) -> tuple[str, str]:
        markers = self.storage.find(table_root, f"v*/{{{_LIVE},{_DROPPED}}}")
        folder, _, marker = max(markers, default="").rpartition("/")
        return folder, marker

    def _next_folder(self, table: Table) -> str:
        version_folders = self.storage.find(self._home(table), "v*")
        next_version = (
            int(version_folders[-1].rpartition("/v")[2]) + 1 if version_folders else 1
        )
        return f"{self._home(table)}/v{next_version:09d}"

    def _register(self, table: Table, folder: str, schema: StructType) -> str:
        catalog = self.spark.catalog
        identifier = self.identifier(table)
        comment = table.comment
        if catalog.tableExists(identifier):
            existing_comment = catalog.getTable(identifier).description
            comment = comment or existing_comment
            existing_schema = self.spark.table(identifier).schema.simpleString()
            if (existing_comment, existing_schema) == (comment, schema.simpleString()):
                self.spark.sql(
                    f"ALTER TABLE {identifier} SET LOCATION {quote_text(folder)}"
                )
                return identifier
            self.spark.sql(f"DROP TABLE {identifier}")
        self._create(table, folder, schema.toNullable(), comment or "")
        return identifier

    def _create(
        self, table: Table, folder: str, schema: StructType, comment: str
    ) -> None:
        identifier = self.identifier(table)
        properties = f"('quality' = {quote_text(table.layer)})"
        if any(column.metadata for column in schema):
            # SQL has no syntax for column metadata such as an image's MIME type.
            self.spark.catalog.createTable(
                identifier, folder, "parquet", schema, comment
            )
            self.spark.sql(f"ALTER TABLE {identifier} SET TBLPROPERTIES {properties}")
            return
        partition_clause = f"PARTITIONED BY ({', '.join(table.partition_by)})"
        self.spark.sql(
            f"CREATE TABLE {identifier} ({schema.toDDL()}) USING parquet "
            f"{partition_clause if table.partition_by else ''} LOCATION {quote_text(folder)} "
            f"COMMENT {quote_text(comment)} TBLPROPERTIES {properties}"
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(identifier)


def _derive_warehouse_name(root: str) -> str:
    slug = re.sub(r"[^a-z0-9]+", "_", root.rpartition("/")[2].lower())[:16]
    return f"{slug}_{hashlib.sha256(root.encode()).hexdigest()[:10]}"
