import pytest

from claimflow.llm.lines import drop_repeated_lines
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    text,
    with_conflicting_columns,
)

ROWS = [
    *(
        (doc_id, f"{text(doc_id, 9)}\nAccept all cookies\nshort\n")
        for doc_id in range(5, 30)
    ),
    (
        1,
        "\t ACCEPT all cookies\r\nonly in this one\nonly in this one\naccept all cookies",
    ),
    (2, "Élan und Ärger\n123456789😀\n12345678😀"),
    (
        3,
        "élan und ärger\n123456789😀\n12345678😀\nÉLAN UND ÄRGER\n\xa0Accept all cookies",
    ),
    *enumerate(EDGE_CASE_TEXTS * 2, 100),
    *[(200, "a row that is there twice\nAccept all cookies")] * 2,
    (None, "Accept all cookies"),
    (
        201,
        "\n".join([*(f"line number {i}" for i in range(20_000)), "Accept all cookies"]),
    ),
]


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (3, False)])
def test_line_deduplication_matches_brute_force(spark, min_documents, keep_first):
    docs = with_conflicting_columns(make_dataframe(spark, ROWS))
    actual = drop_repeated_lines(docs, min_documents, keep_first=keep_first).drop(
        "dropped"
    )
    expected = []
    for (doc_id, content), retained_lines in zip(
        ROWS, deduplicate_lines(ROWS, min_documents, keep_first)
    ):
        n_lines = (content or "").count("\n") + 1
        expected.append(
            (doc_id, n_lines, n_lines - len(retained_lines), "\n".join(retained_lines))
        )
    assert_rows_equal(actual, expected)


def test_reports_dropped_line_numbers(spark):
    docs = make_dataframe(
        spark, [(1, "the same footer"), (2, "The same footer\nbody\n the same footer")]
    )
    expected = [(1, 1, 0, [], "the same footer"), (2, 3, 2, [0, 2], "body")]
    assert_rows_equal(drop_repeated_lines(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_dataframe(spark, [])).isEmpty()
