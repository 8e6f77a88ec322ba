import numpy as np
from pyspark.sql import functions as F

from claimflow.llm.positions import split_into_blocks, permute, with_start_offset
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import make_dataframe


def test_permute_is_bijective_for_every_size(spark):
    positions = spark.range(1, 140).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS at"
    )
    permuted_col = permute(F.col("at"), F.col("size"), F.lit(7))
    actual = positions.groupBy("size").agg(F.sort_array(F.collect_list(permuted_col)))
    assert_rows_equal(actual, [(size, list(range(size))) for size in range(1, 140)])


def test_different_keys_produce_uncorrelated_permutations(spark):
    permuted_cols = [permute(F.col("id"), 5000, F.lit(key)).alias(key) for key in "ab"]
    positions = np.array(to_tuples(spark.range(5000).select("id", *permuted_cols)))
    assert np.abs(np.corrcoef(positions.T) - np.eye(3)).max() < 0.05
    assert abs(np.corrcoef(positions[:-1, 1], positions[1:, 1])[0, 1]) < 0.05


def test_permute_stays_in_range_for_a_trillion_slots(spark):
    size = 10**12 + 1
    permuted = to_tuples(
        spark.range(size - 2000, size).select(permute(F.col("id"), size, F.lit(0)))
    )
    assert len(set(permuted)) == 2000 and all(0 <= pos < size for (pos,) in permuted)


def test_start_offsets_accumulate_across_buckets(spark):
    rows = [
        ("a", 0, 1, 3),
        ("a", 0, 2, 4),
        ("a", 5, 0, 2),
        ("b", 5, 0, 9),
        ("a", 7, 0, 0),
    ]
    df = make_dataframe(spark, rows, "line string, bucket int, at int, size int")
    actual = with_start_offset(df, F.col("size"), "line", "bucket", "at")
    assert_rows_equal(
        actual, [(*row, start) for row, start in zip(rows, [0, 3, 7, 0, 9])]
    )


def test_splits_span_at_block_boundaries(spark):
    pieces = split_into_blocks(
        make_dataframe(spark, [(3, 6), (9, 0)], "start long, size long"), 4
    )
    expected = [(0, 0, 1, 3), (1, 1, 4, 0), (2, 5, 1, 0)]
    assert_rows_equal(pieces.select("block", "skip", "length", "offset"), expected)
