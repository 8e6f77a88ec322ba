from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimflow.llm.scratch import materialize
from claimflow.llm.shards import read_sequences
from claimflow.llm.tokenizer import Tokenizer
from tests.comparison import to_tuples
from tests.llm.brute_force import compute_mix_targets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    text,
    with_conflicting_columns,
    words,
)

QUESTION = text(-7000, 20)
CLEAN_ROWS = [
    (doc_id, text(doc_id, 150), ("a", "b", None)[doc_id % 3]) for doc_id in range(60)
]
# Deliberately corrupted text.
LOW_QUALITY_ROWS = [
    (doc_id, text(doc_id, 150).replace(" ", "### "), "a") for doc_id in range(100, 130)
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (200, CLEAN_ROWS[1][1], "b"),
    (201, CLEAN_ROWS[2][1] + " w1", "a"),
    (None, CLEAN_ROWS[3][1]),
]
CONTAMINATED_ROWS = [(300, f"{text(300, 130)} {QUESTION}", "b")]


def write_tables(spark, folder, documents) -> str:
    labels = [(row[0], 1) for row in CLEAN_ROWS[:40]] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[:20]
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_dataframe(spark, documents)
        ).withColumn("n_chars", F.length("text")),
        "labels": make_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": make_dataframe(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(docs.collect())
    for actual, expected in zip(
        stage_outputs,
        [
            CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS,
        ],
    ):
        assert Counter(row.doc_id for row in actual) == Counter(
            row[0] for row in expected
        )
    sampled_counts = Counter()
    for row in stage_outputs[-1]:
        sampled_counts[row.source] += len(words(row.text))
        assert row.n_chars == len(row.text)
    assert sampled_counts == compute_mix_targets({"a": 3000, "b": 3000, None: 3000})
    index = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    encode = Tokenizer().encoding.encode_ordinary
    n_tokens = sum(len(encode(row.text)) + 1 for row in stage_outputs[-1])
    assert to_tuples(index.groupBy().sum("n_tokens")) == [(n_tokens,)]


@pytest.mark.parametrize(
    "documents", [[], [*CLEAN_ROWS, *enumerate(EDGE_CASE_TEXTS, 400), *DUPLICATE_ROWS]]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, output_dir, documents
):
    index = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents), output_dir
    )
    sequences = list(read_sequences(output_dir))
    assert len(sequences) == index.count() and bool(sequences) == bool(documents)
    assert all(np.shape(sequence) == (2048,) for sequence in sequences)
