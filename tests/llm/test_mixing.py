from collections import Counter, defaultdict

import pytest

from claimflow.llm.mixing import mix_sources
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.brute_force import compute_mix_targets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    text,
    with_conflicting_columns,
    words,
)

ROWS = [
    *((doc_id, text(doc_id, 5 + doc_id % 90), "hot") for doc_id in range(120)),
    *((doc_id, text(doc_id, 40), "Ünï") for doc_id in range(120, 150)),
    *((200 + i, content, None) for i, content in enumerate(EDGE_CASE_TEXTS)),
    *[(300, text(300, 30), "Tiny")] * 2,
    (None, text(301, 3000).replace("1 ", "1\n"), "long"),
    (302, "", "blank"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(make_dataframe(spark, ROWS))


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, (5, 2, 1), block_words=16, shard_blocks=100)


def test_each_source_is_sampled_to_its_capped_target(mixture):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, content, source in ROWS:
        source_sizes[source] += len(words(content))
    targets = compute_mix_targets(source_sizes)
    usage = mixture.usage().collect()
    assert_rows_equal(
        [(row.doc_id, row.size, row.source_size, row.target) for row in usage],
        [
            (doc_id, len(words(content)), source_sizes[source], targets[source])
            for doc_id, content, source in ROWS
        ],
    )
    for row in usage:
        sampled_counts[row.source] += row.taken
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }
    assert targets["Tiny"] == 180


def test_each_slot_contains_one_block_from_one_source(mixture):
    pieces_by_slot = defaultdict(list)
    for piece in mixture.pieces.orderBy("offset").collect():
        pieces_by_slot[piece.slot].append(piece)
    assert sorted(pieces_by_slot) == list(range(len(pieces_by_slot)))
    for slot, pieces in pieces_by_slot.items():
        assert len({(piece.source_no, piece.block) for piece in pieces}) == 1
        assert [p.offset for p in pieces] == [0] + [
            p.offset + p.length for p in pieces[:-1]
        ]
        assert pieces[0].shard == slot // 100
    partial_blocks = [
        pieces[0]
        for pieces in pieces_by_slot.values()
        if sum(p.length for p in pieces) < 16
    ]
    assert len(partial_blocks) == len(
        {(piece.source_no, piece.epoch) for piece in partial_blocks}
    )
    total_counts = Counter(pieces[0].source_no for pieces in pieces_by_slot.values())
    first_shard_counts = Counter(
        pieces_by_slot[slot][0].source_no for slot in range(100)
    )
    assert all(
        abs(
            first_shard_counts[source] / 100
            - total_counts[source] / len(pieces_by_slot)
        )
        < 0.15
        for source in total_counts
    )


def test_mixture_is_deterministic_for_a_given_seed(docs, mixture):
    def mix_with_seed(seed: int) -> list[tuple]:
        remixed = mix_sources(docs.repartition(3), (5, 2, 1), 1.0, 3, 16, 100, seed)
        return to_tuples(remixed.pieces.drop("row").orderBy("slot", "offset"))

    assert (
        mix_with_seed(0)
        == to_tuples(mixture.pieces.drop("row").orderBy("slot", "offset"))
        != mix_with_seed(1)
    )


def test_texts_contain_only_sampled_words(docs, mixture):
    mixed_docs = mixture.texts(docs)
    actual = Counter()
    expected = Counter()
    assert mixed_docs.dtypes == docs.dtypes
    original_texts = {row[0]: row[1] for row in ROWS}
    for doc_id, content, *_ in to_tuples(mixed_docs):
        actual[doc_id] += len(words(content))
        remaining = iter(words(original_texts[doc_id]))
        assert all(word in remaining for word in words(content))
    for row in mixture.usage().collect():
        expected[row.doc_id] += row.taken
    assert actual == expected
    assert "Python" not in mixed_docs._jdf.queryExecution().executedPlan().toString()


def test_named_weights_exclude_unlisted_sources(docs):
    usage = mix_sources(docs, {"hot": 3, "long": 1}, share=0.25).usage()
    word_budget = sum(len(words(row[1])) for row in ROWS) / 4
    sampled_counts = dict(
        to_tuples(usage.filter("taken > 0").groupBy("source").sum("taken"))
    )
    assert sampled_counts == pytest.approx(
        {"hot": 0.75 * word_budget, "long": 0.25 * word_budget}, abs=0.5
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    docs = make_dataframe(spark, rows)
    mixture = mix_sources(docs, (5, 2, 1))
    assert_rows_equal(
        mixture.usage(), [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    )
    assert mixture.texts(docs).isEmpty()
