"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a column that labels each row's source."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate_to_rows(df: DataFrame, row_aggs: Iterable[list[Column]]) -> DataFrame:
    """Compute several lists of aggregates in one pass, and return each list as a row.

    The rows are returned even if ``df`` is empty.
    """
    row_structs = F.array(*(F.struct(*aggs) for aggs in row_aggs))
    return df.agg(row_structs.alias("_rows")).select(F.inline("_rows"))


def with_subtotals(
    df: DataFrame, levels: Sequence[str], count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Roll up pre-aggregated groups, summing ``count_col`` and computing ``extra_aggs``.

    ``depth`` is the number of levels that a row is grouped by. The grand total, at depth 0, is
    returned even if the input is empty.
    """
    depth = len(levels) - F.bit_count(F.grouping_id())
    return (
        df.unionByName(
            df.sparkSession.sql(f"SELECT 0 AS {count_col}"), allowMissingColumns=True
        )
        .rollup(*levels)
        .agg(depth.alias("depth"), F.sum(count_col).alias(count_col), *extra_aggs)
        .filter(f"{count_col} > 0 OR depth = 0")
    )
