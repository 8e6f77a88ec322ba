import re

import numpy as np
import pytest

from claimflow.llm.arrays import sizes_to_offsets, delta_encode, delta_decode
from claimflow.llm.substrings import remove_repeated_passages, find_repeated_spans
from claimflow.llm.tasks import map_partitions
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.brute_force import find_repeated_word_positions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    text,
    with_conflicting_columns,
    words,
)

PASSAGE = text(-1, 60)
ROWS = [
    *((doc_id, text(doc_id, doc_id * 2, vocabulary=5)) for doc_id in range(40)),
    *(
        (doc_id, f"{text(doc_id, 40)}\n{PASSAGE}  {text(-doc_id, 3)}")
        for doc_id in range(40, 70)
    ),
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(200, text(200, 50))] * 2,
    (200, text(201, 50)),
    (None, PASSAGE.upper()),
    (202, "echo " * 36),
    (203, f"{text(203, 30_000)} {PASSAGE}"),
]


@pytest.mark.parametrize(
    ("window", "task_bytes"), [(35, 8 << 20), (6, 700), (1, 20_000)]
)
def test_passage_removal_matches_brute_force(spark, monkeypatch, window, task_bytes):
    monkeypatch.setattr("claimflow.llm.substrings.MAX_TASKS", 16)
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(make_dataframe(spark, ROWS)), window, task_bytes
    )
    actual = []
    for doc_id, n_words, n_removed, spans, remaining in to_tuples(cleaned_df):
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )
        removed_positions = [
            pos for span in spans for pos in range(span["start"], span["end"])
        ]
        actual.append((doc_id, n_words, n_removed, removed_positions, words(remaining)))
    expected = []
    for (doc_id, content), repeated_positions in zip(
        ROWS, find_repeated_word_positions(ROWS, window)
    ):
        remaining = [
            word
            for pos, word in enumerate(words(content))
            if pos not in repeated_positions
        ]
        expected.append(
            (
                doc_id,
                len(words(content)),
                len(repeated_positions),
                sorted(repeated_positions),
                remaining,
            )
        )
    assert_rows_equal(actual, expected)


def test_remaining_text_preserves_whitespace(spark):
    docs_df = make_dataframe(
        spark, [(1, " Title\n\na b\tc  end\n"), (2, "x a b c"), (3, "b a"), (4, "b c")]
    )
    cleaned_df = remove_repeated_passages(docs_df.coalesce(1), window=3).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        cleaned_df, [(1, " Title\n\nend\n"), (2, "x "), (3, "b a"), (4, "b c")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_dataframe(spark, [])).isEmpty()


def test_shuffle_payload_is_ten_bytes_per_window(spark, monkeypatch):
    captured_dfs = []

    def spy_map_partitions(*args):
        captured_dfs.append(map_partitions(*args))
        return captured_dfs[-1]

    monkeypatch.setattr("claimflow.llm.substrings.map_partitions", spy_map_partitions)
    find_repeated_spans(
        make_dataframe(spark, [(doc_id, text(doc_id, 134)) for doc_id in range(20)]),
        window=35,
    )
    size_df = captured_dfs[0].selectExpr("sum(length(fingerprints) + length(places))")
    assert_rows_equal(size_df, [(20 * 100 * 10,)])


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_span_join_avoids_sort_and_broadcast(spark, configure, capsys, broadcast_up_to):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    remove_repeated_passages(
        make_dataframe(spark, [(1, PASSAGE), (2, PASSAGE)])
    ).explain()
    assert not re.search("Sort|Broadcast", capsys.readouterr().out)


def test_span_offsets_are_correct_across_large_gaps(spark):
    filler = " ".join(map(str, range(140_000)))
    docs_df = make_dataframe(
        spark,
        [(1, f"{PASSAGE} {filler} {PASSAGE} end {text(1, 35)}"), (2, text(1, 35))],
    )
    spans_df = find_repeated_spans(docs_df, task_bytes=100_000).selectExpr(
        "key.doc_id", "inline(spans)"
    )
    assert_rows_equal(
        spans_df, [(1, 0, 60), (1, 140_060, 140_120), (1, 140_121, 140_156), (2, 0, 35)]
    )


def test_delta_encoding_round_trips_with_large_gaps():
    sequences = [
        [7],
        [],
        [0, 65_534, 131_069, 196_605],
        [65_535],
        [3, 3, 2**31 - 1],
        [],
    ]
    sizes = list(map(len, sequences))
    encoded = delta_encode(np.array(sum(sequences, [])), sizes_to_offsets(sizes))
    values, offsets = delta_decode(encoded[1:])
    assert [part.tolist() for part in np.split(values, offsets[1:-1])] == sequences[1:]
