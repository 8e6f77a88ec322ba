import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimflow.llm import near_duplicates
from claimflow.llm.minhash import (
    Banding,
    build_shingle_sets,
    fine_difference_lower_bound,
    hash_shingles,
)
from claimflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.brute_force import connected_components, shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_words,
    text,
    with_conflicting_columns,
)


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = [f"edit{rng.randrange(10**6)}"]
    return edited


def generate_duplicate_clusters() -> list[tuple[int, str]]:
    """Generate star, chain and random-tree clusters of edited copies, many near the similarity threshold."""
    rng, texts = random.Random(1), []
    for cluster_id in range(9):
        members = [generate_words(cluster_id, 60 + 15 * cluster_id)]
        for _ in range(30):
            parent = (members[0], members[-1], rng.choice(members))[cluster_id % 3]
            members.append(apply_random_edits(parent, rng.randint(0, 7), rng))
        texts += map(" ".join, members)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b a b a",
        "b a b a b",
        text(99, 30_000),
    ]
    texts.append(f"{texts[-1][:100_000]} {text(100, 12_000)}")
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    rows = generate_duplicate_clusters()
    component_ids = connected_components(rows, width)
    groups = near_duplicate_groups(
        with_conflicting_columns(make_dataframe(spark, rows)), width
    ).drop("key", "leader")
    assert_rows_equal(
        groups,
        [
            (doc_id, len(shingles(content, width)), component_ids[doc_id])
            for doc_id, content in rows
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (start + size, " ".join(f"w{start + i}" for i in range(size + 1)))
        for start, size in [(0, 100), (0, 80), (1000, 100), (1000, 79)]
    ]
    groups = near_duplicate_groups(make_dataframe(spark, rows), 2).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(groups, [(100, 80), (80, 80), (1100, 1100), (1079, 1079)])


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return a function that groups texts, checks the groups and counts full shingle-set comparisons."""
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    def count_comparisons(texts: list[str]) -> int:
        rows = list(enumerate(texts))
        groups = near_duplicate_groups(make_dataframe(spark, rows), 2).select(
            "doc_id", "component_id"
        )
        assert dict(to_tuples(groups)) == connected_components(rows, 2)
        return sum(pair_counts)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return count_comparisons


def test_large_buckets_need_few_comparisons_per_document(comparisons):
    rng = random.Random(2)
    copies = [
        " ".join(apply_random_edits(generate_words(0, 100), (1, 2, 3, 12)[i % 4], rng))
        for i in range(600)
    ]
    templated_texts = [f"{text(1, 80)} {text(i, 20)}" for i in range(2, 402)]
    assert comparisons(copies + templated_texts) < 3 * 1000


def test_large_cluster_near_threshold_has_no_missed_duplicates(comparisons):
    rng = random.Random(2)
    copies = [
        " ".join(apply_random_edits(generate_words(0, 100), 1 + i % 8, rng))
        for i in range(600)
    ]
    assert comparisons(copies) < 3 * 600


def test_cluster_of_long_documents_needs_few_comparisons(comparisons):
    rng = random.Random(3)
    original = generate_words(0, 4096, vocabulary=10**6)
    # Deletions create shingles shared across copies, and set sizes above and below 4,096
    # require folding the parity bitmaps to the same width.
    copies = [
        original,
        *(apply_random_edits(original, 200 + 2 * i, rng) for i in range(60)),
    ]
    copies = [[word for word in copy if rng.random() > 0.015] for copy in copies]
    assert comparisons([f"{' '.join(copy)} {text(1, 64)}" for copy in copies]) < 3 * 60


def test_fine_difference_lower_bound_is_tight_at_any_length(spark):
    lengths = [
        (0, 0),
        (1, 9),
        (512, 513),
        (1000, 1100),
        (9000, 8000),
        (30_000, 30_000),
        (9, 9000),
    ]
    rows = [
        (2 * pair_id + side, " ".join(f"w{side * size // 10 + i}" for i in range(size)))
        for pair_id, sizes in enumerate(lengths)
        for side, size in enumerate(sizes)
    ]
    shingle_sets = build_shingle_sets(
        make_dataframe(spark, rows, "node long, text string"), 1
    )
    pairs = shingle_sets.alias("a").join(
        shingle_sets.alias("b"), F.expr("a.node % 2 = 0 AND a.node + 1 = b.node")
    )
    bound_col = fine_difference_lower_bound(
        F.col("a.fine_parities"), F.col("b.fine_parities")
    )
    *similar_size_pairs, mismatched_size_pair = sorted(
        to_tuples(pairs.select("a.node", bound_col))
    )
    assert mismatched_size_pair == (12, 0)
    for node, lower_bound in similar_size_pairs:
        difference = len(shingles(rows[node][1], 1) ^ shingles(rows[node + 1][1], 1))
        assert 0.75 * difference <= lower_bound <= difference


def test_final_pass_finds_pairs_missed_by_pivots(comparisons, monkeypatch):
    original_prefix_pairs = near_duplicates._prefix_pairs

    def skip_best_pairs_pass(entries, jaccard, only_best):
        return original_prefix_pairs(
            entries.limit(0) if only_best else entries, jaccard, only_best
        )

    monkeypatch.setattr(near_duplicates, "_prefix_pairs", skip_best_pairs_pass)
    assert comparisons([content for _, content in generate_duplicate_clusters()])


def test_half_key_collision_rate_matches_independent_minhashes():
    paired_texts = [
        " ".join(f"{pair_id}-{i}" for i in range(start, start + 75))
        for pair_id in range(1500)
        for start in (0, 25)
    ]
    keys = Banding().half_keys(*hash_shingles(pa.array(paired_texts), 1))
    collisions = keys[::2] == keys[1::2]
    candidate_rate = np.mean(
        collisions[:, :16].any(axis=1) & collisions[:, 16:].any(axis=1)
    )
    assert collisions.mean() == pytest.approx(0.5**3, abs=0.006)
    assert candidate_rate == pytest.approx(
        1 - Banding().miss_probability(0.5), abs=0.035
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    unique_rows = [
        (1, text(1, 99)),
        (3, None),
        (4, None),
        (5, text(5, 9)),
        (None, text(6, 9)),
    ]
    duplicate_rows = [
        (2, text(1, 99) + " more"),
        (None, text(1, 99)),
        (5, text(5, 9)),
        (3, None),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(make_dataframe(spark, duplicate_rows + unique_rows))
    )
    assert_rows_equal(
        actual, to_tuples(with_conflicting_columns(make_dataframe(spark, unique_rows)))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_dataframe(spark, [])).isEmpty()


def test_rejects_banding_with_insufficient_recall(spark):
    with pytest.raises(ValueError, match="more halves"):
        near_duplicate_groups(make_dataframe(spark, []), threshold=0.5)
