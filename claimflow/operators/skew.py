"""Join and aggregation helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
come directly from a shuffle and nothing downstream relies on the join's partitioning. Aggregating
on the join key, before or after the join, breaks those conditions and leaves the hot key in one
task. These helpers restore the conditions at the cost of one extra shuffle of the aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Number of 64-bit words in the ``prefilter_by_join_key`` bitmap (67 million bits).
BITMAP_WORDS = 1 << 20


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``summary_df`` that was aggregated by the join key."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(hide_partitioning(summary_df, *join_keys), join_keys, how)


def skew_left_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Perform a left join that also handles skew on the right side.

    AQE can split both sides only for an inner join, so unmatched rows come from a separate anti
    join. ``left_df`` is read twice and should be cheap to compute.
    """
    unmatched_df = join_summary(
        left_df, right_df.select(join_key).distinct(), join_key, "left_anti"
    )
    return left_df.join(right_df, join_key).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def prefilter_by_join_key(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Filter ``left_df`` to rows whose join key may be in ``right_df``.

    As with a Bloom filter, false positives are possible but false negatives are not. A regular semi
    join would shuffle all rows by a possibly skewed key. This avoids that shuffle by broadcasting a
    bitmap of hashed keys, which has at most ``BITMAP_WORDS`` rows regardless of input size.
    """
    key_hash = F.xxhash64(join_key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap_df = right_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == bitmap_df["_word"]) & (
        bit_mask.bitwiseAND(bitmap_df["_bits"]) != 0
    )
    return left_df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def group_after_join(joined_df: DataFrame, *keys: str) -> GroupedData:
    """Group a join result by keys that include the join keys, preserving AQE skew handling."""
    return hide_partitioning(joined_df, *keys).groupBy(*keys)


def hide_partitioning(df: DataFrame, *keys: str) -> DataFrame:
    """Wrap the key columns in a no-op expression that hides their partitioning from the planner."""
    return df.withColumns({key: F.least(key, F.lit(None)) for key in keys})
