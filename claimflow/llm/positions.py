"""Spark expressions for computing row offsets, splitting rows into blocks and permuting blocks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.skew import join_summary

MAX_BUCKETS = 1 << 18
FEISTEL_ROUNDS = 6


def div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, which is exact for any long."""
    return F.call_function("div", dividend, F.lit(divisor))


def permute(index: Column, size: Column | int, *key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0..size-1 determined by ``key``.

    A Feistel network permutes the smallest square domain of at least ``size`` values, and is
    reapplied while the result is out of range (cycle-walking; Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains", 2002). A walk visits each out-of-range value at most once, which
    bounds the loop exactly, and only about one index in ``sqrt(size)`` enters the loop.
    """
    size = F.lit(size).cast("long")
    radix = F.floor(F.sqrt(size - 1)) + 1

    def apply_round(value: Column, round_idx: Column) -> Column:
        left, right = div(value, radix), value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(*key, round_idx, right), radix)) % radix
        )

    def encrypt(value: Column, finish=None) -> Column:
        return F.aggregate(
            F.lit(list(range(FEISTEL_ROUNDS))), value, apply_round, finish
        )

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        out_of_range = F.sequence(size, radix * radix - 1)
        return F.when(value < size, value).otherwise(
            F.aggregate(out_of_range, value, cycle_walk_step)
        )

    return encrypt(index.cast("long"), cycle_walk)


def hash_bucket(key: Column | str, num_rows: int, seed: int) -> Column:
    """Hash ``key`` into about ``sqrt(num_rows)`` buckets, keeping bucket size and count small."""
    return F.pmod(
        F.xxhash64(F.lit(seed), key), F.lit(min(math.isqrt(num_rows) + 1, MAX_BUCKETS))
    )


def exclusive_prefix_sum(
    value: Column | str, partition_cols: Sequence[str], *order_cols: Column | str
) -> Column:
    """Sum ``value`` over the preceding rows of the same window partition."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_start_offset(
    df: DataFrame, size: Column, group_col: str, bucket_col: str, *order_cols: str
) -> DataFrame:
    """Add ``start``, the total size of the preceding rows with the same ``group_col``.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Each window covers only one bucket or
    the bucket totals, so no task has to process an entire group.
    """
    totals = df.groupBy(group_col, bucket_col).agg(F.sum(size).alias("total"))
    bucket_offsets = totals.select(
        group_col,
        bucket_col,
        exclusive_prefix_sum("total", [group_col], bucket_col).alias("start"),
    )
    offset_in_bucket = exclusive_prefix_sum(size, [group_col, bucket_col], *order_cols)
    return join_summary(df, bucket_offsets, [group_col, bucket_col]).withColumn(
        "start", F.col("start") + offset_in_bucket
    )


def split_into_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Explode each row into one row per ``block`` that overlaps ``[start, start + size)``.

    Each fragment skips the input row's first ``skip`` items, contains ``length`` items, and begins
    at ``offset`` within its block. Rows of size 0 are dropped.
    """
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_start = F.col("block") * block_size
    fragment_start = F.greatest(start, block_start)
    return (
        df.filter("size > 0")
        .withColumn(
            "block",
            F.explode(F.sequence(div(start, block_size), div(end - 1, block_size))),
        )
        .withColumns(
            {
                "skip": (fragment_start - start).cast("int"),
                "length": (
                    F.least(end, block_start + block_size) - fragment_start
                ).cast("int"),
                "offset": (fragment_start - block_start).cast("int"),
            }
        )
    )
