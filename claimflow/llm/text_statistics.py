"""Language-agnostic text statistics that do not depend on a word list."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimflow.llm.arrays import sizes_to_offsets, run_start_mask
from claimflow.llm.documents import KEY_TYPE, keyed
from claimflow.llm.tasks import Columns, map_texts
from claimflow.llm.words import Words, rabin_karp

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ),
}
STATISTICS = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "words_per_line",
    "sentence_end_share",
    "finished_line_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_bigram_share",
    "repeated_5gram_share",
    *_CHARACTER_CLASSES,
)
_NGRAM_BASE = 0x9E3779B97F4A7C15


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and the ``STATISTICS`` of its full text (all 0 if blank)."""
    schema = ", ".join([f"key {KEY_TYPE}", *(f"{name} double" for name in STATISTICS)])
    return map_texts(keyed(docs), _compute_chunk_statistics, schema)


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    raw_bytes = words.data.tobytes()
    hashes = words.hashes()

    def count_bytes(byte_values: bytes) -> np.ndarray:
        mask = np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    def sum_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[words.bounds])

    def safe_ratio(
        numerator: np.ndarray, denominator: np.ndarray = words.counts
    ) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    word_lengths = words.ends - words.starts
    char_counts = sum_over_words(word_lengths) - count_bytes(bytes(range(0x80, 0xC0)))
    is_last_word = np.zeros(len(hashes), bool)
    is_last_word[words.bounds[1:][words.counts > 0] - 1] = True
    ends_line = is_last_word.copy()
    words_before_newlines = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    ends_line[words_before_newlines[words_before_newlines > 0] - 1] = True
    ends_sentence = np.isin(words.data[words.ends - 1], list(b".?!"))
    line_counts = sum_over_words(ends_line)
    repeated_words, top_word_repeats = _count_repeated_ngrams(words, hashes, 1)
    return {
        "key": chunk["key"],
        "n_words": words.counts.astype(float),
        "mean_word_length": safe_ratio(char_counts),
        "short_word_share": safe_ratio(sum_over_words(word_lengths <= 3)),
        "words_per_line": safe_ratio(words.counts, line_counts),
        "sentence_end_share": safe_ratio(sum_over_words(ends_sentence)),
        "finished_line_share": safe_ratio(
            sum_over_words(ends_sentence & ends_line), line_counts
        ),
        "stutter_share": safe_ratio(
            sum_over_words((hashes == np.roll(hashes, -1)) & ~is_last_word)
        ),
        "top_word_share": safe_ratio(top_word_repeats),
        "repeated_word_share": safe_ratio(repeated_words),
        "repeated_bigram_share": safe_ratio(
            _count_repeated_ngrams(words, hashes, 2)[0]
        ),
        "repeated_5gram_share": safe_ratio(_count_repeated_ngrams(words, hashes, 5)[0]),
        **{
            name: safe_ratio(count_bytes(chars.encode()), char_counts)
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-gram repeats per text, both in total and for the most frequent n-gram.

    An n-gram's first occurrence does not count as a repeat.
    """
    starts = words.windows(ngram_size)
    ngram_hashes = rabin_karp(hashes, starts, starts + ngram_size, _NGRAM_BASE)
    offsets = np.searchsorted(starts, words.bounds)
    for start, end in pairwise(offsets.tolist()):
        ngram_hashes[start:end].sort()
    is_run_start = np.append(run_start_mask(ngram_hashes), True)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_starts, offsets)
    max_run_lengths = np.maximum.reduceat(
        np.append(np.diff(run_starts), 1), run_offsets[:-1]
    )
    return np.diff(offsets) - np.diff(run_offsets), np.where(
        np.diff(offsets) > 0, max_run_lengths - 1, 0
    )
