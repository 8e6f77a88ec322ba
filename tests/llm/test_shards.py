import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm.shards import read_sequences, write_training_shards
from claimflow.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    text,
    with_conflicting_columns,
)

ROWS = [
    *((doc_id, text(doc_id, doc_id * 3)) for doc_id in range(40)),
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(200, "Said twice. <|endoftext|> It's  only text.\n\n")] * 2,
    (None, "no id"),
]
EDGE_CASE_CHARS = "astT19é世😀'.,!  \n\t\x0b\x1c\x00\x85\xa0\u2003"
SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 50}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    index = write_training_shards(
        with_conflicting_columns(make_dataframe(spark, ROWS)),
        shard_dir,
        **SHARD_OPTIONS,
    )
    return shard_dir, index.orderBy("slot").collect()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=20), max_size=4))
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [*tokenizer.encoding.encode_ordinary(content), 50256] for content in texts
    ]


def test_shards_decode_to_original_documents(written, tokenizer):
    shard_dir, index = written
    sequences = list(read_sequences(shard_dir))
    assert [row.slot for row in index] == list(range(len(sequences)))
    sorted_index = sorted(index, key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in sorted_index] == list(range(len(sequences)))
    assert {row.n_tokens for row in sorted_index[:-1]} == {64}
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    documents = np.split(
        token_stream, np.flatnonzero(token_stream == tokenizer.end_of_text) + 1
    )[:-1]
    text_counts = Counter(
        tokenizer.encoding.decode(token_ids[:-1].tolist()) for token_ids in documents
    )
    assert text_counts == Counter(content or "" for _, content in ROWS)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in ROWS
    }


def test_sequences_are_shuffled_and_stored_at_fixed_stride(written):
    _, index = written
    assert sum(row.slot == row.sequence_id for row in index) < 8
    for row in index:
        assert (row.shard, row.byte_offset) == (row.slot // 50, row.slot % 50 * 128)
        shard_bytes = Path(row.path.removeprefix("file:")).read_bytes()
        assert (
            zlib.crc32(shard_bytes[row.byte_offset : row.byte_offset + 128])
            == row.crc32
        )


@pytest.mark.parametrize("first_slot", [1, 50, 123, 10_000])
def test_reading_resumes_at_any_slot(written, first_slot):
    shard_dir, index = written
    checksums = [
        zlib.crc32(sequence) for sequence in read_sequences(shard_dir, first_slot)
    ]
    assert checksums == [row.crc32 for row in index[first_slot:]]


def test_shard_bytes_are_deterministic_for_a_given_seed(spark, written, monkeypatch):
    monkeypatch.setattr("claimflow.llm.shards.MAX_TASKS", 1)

    def compute_checksums(seed: int) -> list[int]:
        index = write_training_shards(
            make_dataframe(spark, ROWS[::-1]).repartition(3), seed=seed, **SHARD_OPTIONS
        )
        return [row.crc32 for row in index.orderBy("slot").collect()]

    assert (
        compute_checksums(0)
        == [row.crc32 for row in written[1]]
        != compute_checksums(1)
    )


def test_empty_input_writes_readable_directory_without_shards(spark, tmp_path):
    assert write_training_shards(make_dataframe(spark, []), str(tmp_path)).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []


def test_does_not_overwrite_existing_output(spark, written):
    with pytest.raises(FileExistsError):
        write_training_shards(make_dataframe(spark, ROWS), written[0])
