import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimflow.llm.collisions import LSHConfig, Segment, threshold_bitsets
from claimflow.llm.neighbours import VectorIndex
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import make_dataframe, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@given(st.lists(st.integers(0, 255), min_size=1, max_size=70), st.integers(0, 80))
def test_threshold_bitsets_matches_per_bit_counts(bitsets, threshold):
    (actual,) = threshold_bitsets(
        (np.array([bits], np.uint8) for bits in bitsets), threshold
    )
    counts = [sum(bits >> pos & 1 for bits in bitsets) for pos in range(8)]
    assert actual == sum(
        (count >= threshold) << pos for pos, count in enumerate(counts)
    )


def generate_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((4000, 48))
    if distribution == "clustered":
        return rng.standard_normal((30, 48))[rng.integers(30, size=4000)] + 0.2 * noise
    if distribution == "uneven norms":
        return noise * rng.lognormal(size=(4000, 1))
    return noise / np.linalg.norm(noise, axis=1, keepdims=True)


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven norms"])
def test_recall_against_brute_force(spark, tmp_path, shape):
    matrix = generate_vectors(shape)
    index_dir = str(tmp_path / "index")
    vectors = make_dataframe(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    VectorIndex.build(vectors, index_dir, LSHConfig(seed=5), segment_vectors=2500)
    result = VectorIndex.load(spark, index_dir).search(
        vectors.filter("vec_id % 20 = 0"), 20, True, 90
    )
    neighbours_by_query = defaultdict(list)
    for query_id, rank, neighbour_id, score in sorted(to_tuples(result)):
        neighbours_by_query[query_id].append(neighbour_id)
        assert rank == len(neighbours_by_query[query_id])
        assert math.isclose(
            score, matrix[query_id] @ matrix[neighbour_id], rel_tol=1e-12
        )
    hits = 0
    for query_id in range(0, 4000, 20):
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-matrix @ matrix[query_id])[:21]
            if vec_id != query_id
        ][:20]
        assert len(neighbours_by_query[query_id]) == 20
        hits += len(set(ground_truth) & set(neighbours_by_query[query_id]))
    assert hits / 4000 >= 0.97


def test_collision_counting_prunes_most_candidates_before_verification(monkeypatch):
    matrix = generate_vectors("even")
    config = LSHConfig()
    verified = []
    segment = Segment(config, np.arange(4000), matrix, *config.sorted_arrays(matrix))
    original_verify = segment._verify
    monkeypatch.setattr(
        segment,
        "_verify",
        lambda *args: verified.extend(args[1]) or original_verify(*args),
    )
    assert len(list(segment.search(matrix[:50], np.arange(50), 20))) == 50
    assert len(verified) < 0.25 * 50 * 4000


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (4, [2, 1]),
        (3, [2, 1]),
        (3, [2, 1]),
        (2, [-5, 0]),
        (5, [1, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    vectors = with_conflicting_columns(make_dataframe(spark, rows, VECTOR_SCHEMA))
    queries = vectors.filter("NOT vec_id <=> 2 AND NOT vec_id <=> 4")
    actual = VectorIndex.build(vectors).search(queries)
    expected = [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -5.0)]
    assert_rows_equal(
        actual, [*expected, (3, 1, 4, 5.0), (3, 2, 1, 2.0), (3, 3, 2, -10.0)]
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors = make_dataframe(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)], VECTOR_SCHEMA
    )
    index = VectorIndex.build(vectors, segment_vectors=200)
    actual = index.search(vectors.filter("vec_id = 2"), k=4).select("rank", "vec_id")
    assert_rows_equal(actual, [(1, 0), (2, 1), (3, 3), (4, 4)])


def test_handles_empty_index_or_queries(spark):
    empty_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    single_vector_df = make_dataframe(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert VectorIndex.build(empty_df).search(single_vector_df).isEmpty()
    assert VectorIndex.build(single_vector_df).search(empty_df).isEmpty()
    assert VectorIndex.build(single_vector_df).search(single_vector_df).isEmpty()
