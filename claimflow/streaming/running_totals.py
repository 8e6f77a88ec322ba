"""Incremental aggregates over an unbounded key space, stored in a table instead of streaming state.

Readings are accepted with unbounded lateness, so a watermark could never evict time-keyed state.
Each batch is aggregated separately and merged with only the stored rows that match its keys.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame

from claimflow.runtime import cached
from claimflow.sources.keyed_table import KeyedTable


def collect_distinct_days(
    df: DataFrame, day_column: Column | str = "day"
) -> list[date]:
    """Collect a batch's distinct non-null dates. The result is small: at most one value per day."""
    return [row[0] for row in df.select(day_column).dropna().distinct().collect()]


def merge_partial_aggregates(
    table: KeyedTable,
    batch_id: int,
    partials_df: DataFrame,
    agg_functions: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge a batch's partial aggregates (one row per key, with its ``day``) into ``table``.

    ``agg_functions`` maps each column to the function that combines its stored and new values.
    """
    if table.is_empty_before(batch_id):
        table.merge(batch_id, partials_df)
        return
    with cached(partials_df):
        existing_df = table.before(
            batch_id, partials_df.select(*table.key), collect_distinct_days(partials_df)
        )
        totals_df = (
            partials_df.unionByName(existing_df)
            .groupBy(*table.key, "day")
            .agg(
                *(
                    function(column).alias(column)
                    for column, function in agg_functions.items()
                )
            )
        )
        table.merge(batch_id, totals_df)
