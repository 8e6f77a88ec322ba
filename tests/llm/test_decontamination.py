import pytest

from claimflow.llm.decontamination import measure_contamination, drop_contaminated
from claimflow.llm.phrase_index import PhraseIndex
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_words,
    terms,
    text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_words(-1, 30)
BENCHMARK_ITEMS = [
    *[(9, " ".join(QUESTION))] * 2,
    (10, " ".join(QUESTION[15:]) + " and so on"),
    (11, "Ünï\xa0cödé, İ"),
    (12, "?!"),
    (13, None),
    (None, "nameless item"),
]
ROWS = [
    *((doc_id, text(doc_id, 50)) for doc_id in range(20)),
    *enumerate(EDGE_CASE_TEXTS, 100),
    (200, "Intro: " + ", ".join(QUESTION).upper() + "."),
    (201, " ".join(QUESTION[:9])),
    (202, " ".join(QUESTION[9:19] + ["gap"] + QUESTION[18:])),
    (203, f"{text(203, 30_000)}_{'-'.join(QUESTION[:10])}"),
    *[(204, "a nameless ITEM")] * 2,
    (None, " ".join(QUESTION[3:14])),
    (205, "ünï\xa0cödé İ"),
]


@pytest.mark.parametrize("segment_bytes", [300, 8 << 20])
def test_benchmark_hits_match_brute_force(spark, segment_bytes):
    docs = with_conflicting_columns(make_dataframe(spark, ROWS)).coalesce(1)
    index = PhraseIndex.build(docs, segment_bytes=segment_bytes)
    actual = measure_contamination(
        index,
        with_conflicting_columns(
            make_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ),
    ).drop("spans")
    hits = find_benchmark_hits(ROWS, BENCHMARK_ITEMS, 10)
    assert_rows_equal(
        actual, [(row[0], len(terms(row[1])), *hit) for row, hit in zip(ROWS, hits)]
    )
    assert (30, ["10", "9"]) in hits


def find_minimal_spans(
    tokens: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(tokens[start:end])
        return all(term in remaining for term in phrase)

    return [
        (start, end)
        for start in range(len(tokens))
        for end in range(start + 1, min(start + len(phrase) + slop, len(tokens)) + 1)
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_saved_index_finds_phrases_within_slop(spark, tmp_path, slop):
    rows = [(i, text(i, i, vocabulary=4)) for i in range(30)]
    phrases = [(str(i), generate_words(-i, i % 6, vocabulary=5)) for i in range(1, 25)]
    PhraseIndex.build(
        make_dataframe(spark, rows), str(tmp_path / "index"), segment_bytes=200
    )
    index = PhraseIndex.load(spark, str(tmp_path / "index"))
    phrases_df = make_dataframe(spark, phrases, "phrase_id string, terms array<string>")
    actual = index.search(phrases_df, slop, block_bytes=250)
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, content in rows
        for phrase_id, phrase in phrases
        for span in find_minimal_spans(terms(content), phrase, slop)
    ]
    assert_rows_equal(
        actual.select("key.doc_id", "phrase_id", "start", "end"), expected
    )


def test_drop_contaminated_returns_clean_rows_unchanged(spark):
    actual = drop_contaminated(
        with_conflicting_columns(make_dataframe(spark, ROWS)),
        make_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    clean_rows = [
        row
        for row, (n_hits, _) in zip(
            ROWS, find_benchmark_hits(ROWS, BENCHMARK_ITEMS, 10)
        )
        if not n_hits
    ]
    assert_rows_equal(
        actual, to_tuples(with_conflicting_columns(make_dataframe(spark, clean_rows)))
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        make_dataframe(spark, ROWS), make_dataframe(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(ROWS)
    index = PhraseIndex.build(make_dataframe(spark, []))
    assert measure_contamination(
        index, make_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
