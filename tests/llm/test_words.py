import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from claimflow.llm.tasks import split_by_size
from claimflow.llm.words import NOT_ALPHANUMERIC, Words, rabin_karp
from tests.llm.corpus import terms, words

TEXTS_STRATEGY = st.lists(
    st.text("aZ9_É😀 \t\n\x0b\x00\x1c\x7f\x85\xa0.@[`{", max_size=12), max_size=6
)


def to_word_lists(tokenized: Words) -> list[list[str]]:
    codes, vocabulary = tokenized.encoded()
    flat_words = [vocabulary[code].as_py().decode() for code in codes]
    return [
        flat_words[start:end]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS_STRATEGY)
def test_byte_tokenization_matches_regex(texts):
    column = pa.array(["sliced off", *texts])[1:]
    assert to_word_lists(Words(column)) == list(map(words, texts))
    assert to_word_lists(Words(column, NOT_ALPHANUMERIC, lower=True)) == list(
        map(terms, texts)
    )


@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 5))
def test_rabin_karp_matches_polynomial_hash(values, width):
    starts = np.arange(max(len(values) - width + 1, 0))
    actual = rabin_karp(np.array(values, np.uint64), starts, starts + width, 1_000_003)
    assert actual.tolist() == [
        sum(
            values[start + offset] * 1_000_003 ** (width - 1 - offset)
            for offset in range(width)
        )
        % 2**64
        for start in starts
    ]


def test_split_by_size_covers_all_items_and_ends_batches_when_full():
    assert list(split_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(split_by_size(np.array([], int), 10)) == []
