import math

import pytest

from claimflow.llm.quality import (
    RuleEnsemble,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
)
from claimflow.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_document(doc_id: int) -> str:
    """Generate plain text, or one of three deliberately low-quality variants for every third ID."""
    words = generate_words(doc_id, 20 + doc_id % 70)
    low_quality_variants = {
        0: " | ".join(words),
        3: "!! ".join(words).upper(),
        6: f"{words[0]} " * 50,
    }
    return low_quality_variants.get(doc_id % 9, " ".join(words)) + "."


ROWS = [(doc_id, generate_document(doc_id)) for doc_id in range(500)]
LABEL_ROWS = [(doc_id, int(doc_id % 3 != 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def statistics(spark):
    return compute_text_statistics(make_dataframe(spark, ROWS))


@pytest.fixture(scope="module")
def model(spark, statistics):
    return fit_rule_ensemble(
        statistics, make_dataframe(spark, LABEL_ROWS, LABEL_SCHEMA), max_examples=250
    )


def test_text_statistics_match_known_values(spark):
    rows = [(1, None), (2, "Go go go go.\n\nÉté #12"), (3, " "), (4, "#12")]
    actual = (
        compute_text_statistics(make_dataframe(spark, rows).coalesce(1))
        .orderBy("key")
        .drop("key")
        .collect()
    )
    assert actual[0] == actual[2] == (0.0,) * len(STATISTICS)
    assert actual[1].asDict() == pytest.approx(
        {
            "n_words": 6,
            "mean_word_length": 15 / 6,
            "short_word_share": 5 / 6,
            "words_per_line": 3,
            "sentence_end_share": 1 / 6,
            "finished_line_share": 1 / 2,
            "stutter_share": 1 / 6,
            "top_word_share": 1 / 6,
            "repeated_word_share": 1 / 6,
            "repeated_bigram_share": 0,
            "repeated_5gram_share": 0,
            "upper_share": 1 / 15,
            "digit_share": 2 / 15,
            "punctuation_share": 1 / 15,
            "symbol_share": 1 / 15,
        }
    )


def test_classifies_held_out_documents_accurately(statistics, model):
    scores = to_tuples(
        statistics.filter("key.doc_id >= 300").select("key.doc_id", model.score())
    )
    assert sum((score >= 0.7) == (doc_id % 3 != 0) for doc_id, score in scores) >= 196


def test_score_column_matches_model_rules(statistics, model):
    assert (
        0 < len(model.rules) < 40
        and len(str(model).splitlines()) == len(model.rules) + 1
    )
    assert RuleEnsemble.from_json(model.to_json()) == model
    for row in statistics.withColumn("score", model.score()).take(30):
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.rules
            if all(
                (row[feature] > threshold) == above
                for feature, above, threshold in rule
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_fit_is_independent_of_partitioning(spark, statistics, model):
    labels = make_dataframe(spark, LABEL_ROWS[::-1] * 2, LABEL_SCHEMA)
    assert (
        fit_rule_ensemble(statistics.repartition(3), labels, max_examples=250) == model
    )


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    rows = [
        *ROWS,
        *enumerate(EDGE_CASE_TEXTS, 900),
        ROWS[1],
        (None, ROWS[1][1]),
        (None, ROWS[0][1]),
    ]
    labels = make_dataframe(
        spark, [*LABEL_ROWS, (None, 0), (301, None), (302, 7), (12345, 1)], LABEL_SCHEMA
    )
    docs = with_conflicting_columns(make_dataframe(spark, rows))
    scores = to_tuples(score_quality(docs, labels).select("key.doc_id", "score"))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[900] == dict(scores)[901]
    actual = drop_low_quality(docs, labels).filter("doc_id < 3 OR doc_id IS NULL")
    expected = [ROWS[1], ROWS[1], ROWS[2], (None, ROWS[1][1])]
    assert_rows_equal(
        actual, to_tuples(with_conflicting_columns(make_dataframe(spark, expected)))
    )


@pytest.mark.parametrize(
    ("known", "kept"), [([], 5), ([(0, 1)], 5), ([(0, 0), (1, 0)], 0)]
)
def test_empty_or_single_class_labels_keep_all_or_no_documents(spark, known, kept):
    assert (
        drop_low_quality(
            make_dataframe(spark, ROWS[:5]), make_dataframe(spark, known, LABEL_SCHEMA)
        ).count()
        == kept
    )


def test_inseparable_examples_score_at_smoothed_base_rate(spark):
    docs = make_dataframe(spark, [(0, "same"), (1, "same")])
    scores = score_quality(
        docs, make_dataframe(spark, [(0, 0), (1, 1)], LABEL_SCHEMA)
    ).select("score")
    assert_rows_equal(scores, [(1.75 / 3,)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert score_quality(
        make_dataframe(spark, []), make_dataframe(spark, LABEL_ROWS, LABEL_SCHEMA)
    ).isEmpty()
