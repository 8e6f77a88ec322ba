"""Staleness checks that rebuild a table only when its sources have changed."""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from claimflow.sources.warehouse import Warehouse
from claimflow.tables import Table

# A stored table, identified by its file names (which are never reused), or an arbitrary string.
Source = DataFrame | str


def rebuild_if_stale(
    warehouse: Warehouse,
    table: Table,
    sources: Iterable[Source] | None,
    build_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Replace a table unless it was built from the same ``sources``. None forces a rebuild."""
    return run_if_stale(
        warehouse, table, sources, lambda: warehouse.replace(table, build_fn())
    )


def run_if_stale(
    warehouse: Warehouse,
    table: Table,
    sources: Iterable[Source] | None,
    write_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Like ``rebuild_if_stale``, but ``write_fn`` writes the table itself and returns it.

    The write is skipped only if its completion marker exists and nothing has been appended since.
    """
    if sources is None:
        return write_fn()
    source_fingerprint = _fingerprint_sources(sources)

    def get_marker_path(table_df: DataFrame) -> str:
        return f"{warehouse.location(table)}/_FROM-{_fingerprint_sources([source_fingerprint, table_df])}"

    if warehouse.exists(table) and warehouse.storage.is_file(
        get_marker_path(table_df := warehouse.read(table))
    ):
        return table_df
    table_df = write_fn()
    warehouse.storage.create(get_marker_path(table_df))
    return table_df


def _fingerprint_sources(sources: Iterable[Source]) -> str:
    source_ids = [
        source if isinstance(source, str) else sorted(source.inputFiles())
        for source in sources
    ]
    return hashlib.sha256(repr(source_ids).encode()).hexdigest()[:32]
