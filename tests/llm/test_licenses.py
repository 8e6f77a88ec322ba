import random

import pytest

from claimflow.llm.licenses import scan_licenses
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    terms,
    text,
    with_conflicting_columns,
)


def test_finds_notices_with_word_and_char_spans(spark):
    # The notices are intentionally misspelled to exercise fuzzy matching.
    content = "Ünï 😀: the GNU  Generl Publik License;\nApache-Licence, CC BY-NC."
    content += " Submit license acc by"
    (row,) = scan_licenses(make_dataframe(spark, [(1, content)])).collect()
    actual = [
        (
            match.label,
            match.edits,
            match.start_word,
            match.end_word,
            content[match.start_char : match.end_char],
        )
        for match in row.matches
    ]
    assert actual == [
        ("gpl", 2, 3, 7, "GNU  Generl Publik License"),
        ("apache", 1, 7, 9, "Apache-Licence"),
        ("cc-by", 0, 9, 11, "CC BY"),
        ("cc-by-nc", 0, 9, 12, "CC BY-NC"),
    ]
    assert row.matches[0].similarity == pytest.approx(24 / 26)


def test_seed_filter_keeps_all_matches_within_max_edit_distance(spark):
    notice = "gnu general public license"
    rng = random.Random(0)

    def mutate_notice(n_edits: int) -> str:
        chars = list(notice)
        for _ in range(n_edits):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "n", " ", "é"])
        return "".join(chars)

    rows = [
        (i, f"{text(i, i % 3)} {mutate_notice(i % 7)} {'e' * (i % 2)}")
        for i in range(300)
    ]
    matches_by_doc = dict(
        to_tuples(
            scan_licenses(make_dataframe(spark, rows), {notice: "gpl"}, 0.12).drop(
                "n_words"
            )
        )
    )
    for doc_id, content in rows:
        tokens = terms(content)
        spans = [(start, end) for end in range(len(tokens) + 1) for start in range(end)]
        best_match = min(
            (edit_distance(" ".join(tokens[slice(*span)]), notice), *span)
            for span in spans
        )
        matches = [
            (match["edits"], match["start_word"], match["end_word"])
            for match in matches_by_doc[doc_id]
        ]
        assert matches == ([best_match] if best_match[0] <= 3 else [])


def test_scans_full_text_of_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "cc by cc by")] * 2,
        (9, f"MIT license {text(9, 30_000)} mit_license"),
    ]
    actual = scan_licenses(with_conflicting_columns(make_dataframe(spark, rows)))
    starts_by_doc = {None: [0, 2], 9: [0, 30_002]}
    expected = [
        (doc_id, len(terms(content)), starts_by_doc.get(doc_id, []))
        for doc_id, content in rows
    ]
    assert_rows_equal(
        actual.select("doc_id", "n_words", "matches.start_word"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_dataframe(spark, [])).isEmpty()


def test_rejects_notice_without_words(spark):
    with pytest.raises(ValueError, match="notices with words"):
        scan_licenses(make_dataframe(spark, []), {"(-)": "none"})
