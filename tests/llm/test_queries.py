"""Check the reports on the sample tables against brute-force implementations and reference SQL."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimflow.llm import queries
from claimflow.llm.licenses import COMMON_NOTICES
from claimflow.llm.tokenizer import Tokenizer
from claimflow.specifications import Specifications
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    terms,
    text,
    windows,
    with_conflicting_columns,
    words,
)


def table(sample: str, name: str, *columns: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{sample}/{name}.parquet", columns=list(columns)))


def digest(content: str) -> str:
    return sha256(content.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(sample):
    return table(sample, "documents", "doc_id", "text")


def test_source_mix(spark, sample):
    source_sizes = Counter()
    for source, content in table(sample, "documents", "source", "text"):
        source_sizes[source] += len(words(content))
    sampled_counts = dict(
        to_tuples(queries.source_mix(spark, sample).groupBy("source").sum("taken"))
    )
    assert sampled_counts == pytest.approx(
        brute_force.compute_mix_targets(source_sizes), abs=0.5
    )


def test_training_shards(spark, sample, documents):
    encode = Tokenizer().encoding.encode_ordinary
    total_tokens = queries.training_shards(spark, sample).groupBy().sum("n_tokens")
    assert_rows_equal(
        total_tokens, [(sum(len(encode(content)) + 1 for _, content in documents),)]
    )


def test_repeated_passages(spark, sample, documents):
    expected = []
    for (doc_id, content), removed_positions in zip(
        documents, brute_force.find_repeated_word_positions(documents, 35)
    ):
        deduplicated_text = " ".join(
            word
            for pos, word in enumerate(words(content))
            if pos not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(words(content)),
                len(removed_positions),
                digest(deduplicated_text),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, sample), expected)


def test_benchmark_overlap(spark, sample, documents):
    hits = brute_force.find_benchmark_hits(
        documents, table(sample, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (
            doc_id,
            len(terms(content)),
            n_hits,
            len(item_ids),
            digest(",".join(item_ids)),
            n_hits > 0,
        )
        for (doc_id, content), (n_hits, item_ids) in zip(documents, hits)
    ]
    assert_rows_equal(queries.benchmark_overlap(spark, sample), expected)


def test_license_notices(spark, sample, documents):
    rows_by_doc = {
        row.doc_id: row for row in queries.license_notices(spark, sample).collect()
    }
    for doc_id, content in documents:
        exact_matches = [
            (pos, label)
            for notice, label in COMMON_NOTICES.items()
            for pos, ngram in enumerate(windows(terms(content), len(notice.split())))
            if " ".join(ngram) == notice
        ]
        starts = [pos for pos, _ in exact_matches]
        labels = {label for _, label in exact_matches}
        row = rows_by_doc[doc_id]
        assert row[1:3] == (len(terms(content)), len(exact_matches))
        assert row[3:5] == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
        assert row.score == 1 if exact_matches else 0 <= row.score <= 1


def test_nearest_neighbours(spark, sample):
    ids, vectors = map(
        np.array, zip(*table(sample, "embeddings", "vec_id", "embedding"))
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    neighbour_ids = ids[np.argsort(-dot_products)[:, :20]]
    ground_truth = {
        (query_id, vec_id)
        for query_id, row in zip(ids, neighbour_ids)
        if query_id % 20 == 0
        for vec_id in row
    }
    actual = to_tuples(
        queries.nearest_neighbours(spark, sample).select("query_id", "vec_id")
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth.intersection(actual)
    ) >= 0.97 * len(ground_truth)


def test_repeated_lines(spark, sample, documents):
    expected = []
    for (doc_id, content), retained_lines in zip(
        documents, brute_force.deduplicate_lines(documents)
    ):
        n_lines = content.count("\n") + 1
        expected.append(
            (
                doc_id,
                n_lines,
                n_lines - len(retained_lines),
                digest("\n".join(retained_lines)),
            )
        )
    assert_rows_equal(queries.repeated_lines(spark, sample), expected)


def test_near_duplicates(spark, sample, documents):
    component_ids = brute_force.connected_components(documents, 2)
    expected = [
        (
            doc_id,
            len(brute_force.shingles(content, 2)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, content in documents
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample), expected)


def test_quality_scores(spark, sample, documents):
    labels = dict(table(sample, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample).collect()
    assert len(rows) == len(documents)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_overlap", "repeated_lines"]
)
def test_report_matches_reference_sql_on_edge_case_rows(spark, tmp_path, name):
    whitespace_text = "\t " + text(1, 80).replace("1 ", "1\r\n").replace(
        "2 ", "2 \x0b "
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        whitespace_text,
        f"{whitespace_text[:400]} {text(2, 9)}\n",
        whitespace_text.upper(),
    ]
    benchmark_items = enumerate([*EDGE_CASE_TEXTS, text(1, 30), text(1, 5)], 5)
    with_conflicting_columns(make_dataframe(spark, enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_dataframe(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    report = getattr(queries, name)(spark, str(tmp_path))
    assert_matches_sql(report, Specifications().sql(name), tmp_path)
