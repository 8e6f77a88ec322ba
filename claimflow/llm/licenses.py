"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds. At least one seed must match exactly, so a
single Aho-Corasick pass over all seeds finds every candidate, and the expensive fuzzy match runs
only on those. Documents are scanned within their partitions, without a shuffle.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from claimflow.llm.documents import TERM_PATTERN, keyed
from claimflow.llm.tasks import Columns, map_partitions, iter_text_chunks
from claimflow.llm.words import NOT_ALPHANUMERIC

# The most common license names, mapped to their labels.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Additional license names, restrictions and opening phrases of license texts.
NOTICES = COMMON_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}

_SCHEMA = (
    "doc_id long, n_words long, matches array<struct<notice: string, label: string, edits: int, "
    "similarity: double, start_word: long, end_word: long, start_char: long, end_char: long>>"
)
_PUNCTUATION_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, error_rate: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the notice ``matches`` (in text order) for each row.

    Matching ignores ASCII case and punctuation. A match is a sequence of whole words within
    ``error_rate`` edits per character of a notice. Each match contains the ``notice``, its
    ``label``, the edit distance (``edits``), a ``similarity`` of at most 1, and its word and
    character offsets in the original text (zero-based, end-exclusive). All exact matches are
    reported. A fuzzy match is reported only if no better match of the same notice overlaps it,
    with ties going to the earlier match.

    Null and empty texts have no words or matches, and long texts are not truncated. Rows are
    processed independently, so duplicate rows and null ids are preserved. Empty input gives an
    empty result.
    """
    if not notices or not all(map(_tokenize, notices)) or not 0 <= error_rate < 0.5:
        raise ValueError(
            "expected notices with words, and an error rate from 0 to below 0.5"
        )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        scanner = _LicenseScanner(notices, error_rate)
        for chunk in iter_text_chunks(batches):
            n_words, matches = zip(*map(scanner.scan, chunk["text"].to_pylist()))
            yield {"doc_id": chunk["doc_id"], "n_words": n_words, "matches": matches}

    rows = keyed(docs).selectExpr("key.doc_id", "make_valid_utf8(text) AS text")
    return map_partitions(rows, scan_partition, _SCHEMA)


def _tokenize(text: str) -> list[bytes]:
    return text.encode().lower().translate(_PUNCTUATION_TO_SPACES).split()


class _NoticeMatcher:
    def __init__(self, name: str, label: str, error_rate: float):
        self.name, self.label = name, label
        self.text = b" ".join(_tokenize(name)).decode()
        self.max_edits = int(len(self.text) * error_rate)
        self._patterns = [
            regex.compile(f"(?:{regex.escape(self.text)}){{e<={edits}}}")
            for edits in range(self.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed and the offset of its last character in the notice."""
        n_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(self.text) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield self.text[start:end], end - 1

    def verify(
        self, normalized: str, word_starts: list[int], approx_start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start_word, end_word)`` for matches near character ``approx_start``.

        ``word_starts`` holds the start offset of each word in ``normalized``, plus a sentinel for
        where the next word would start.
        """

        def find_words_near(offset: int) -> range:
            low = offset - self.max_edits
            high = offset + self.max_edits
            return range(bisect_left(word_starts, low), bisect_right(word_starts, high))

        for start_word in find_words_near(approx_start):
            for end_word in find_words_near(
                word_starts[start_word] + len(self.text) + 1
            ):
                candidate = normalized[
                    word_starts[start_word] : word_starts[end_word] - 1
                ]
                for edits, pattern in enumerate(self._patterns):
                    if pattern.fullmatch(candidate):
                        yield edits, start_word, end_word
                        break


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str], error_rate: float):
        self._seeds = ahocorasick.Automaton()
        for name, label in notices.items():
            matcher = _NoticeMatcher(name, label, error_rate)
            for seed, seed_end in matcher.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (matcher, seed_end)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[dict]]:
        words = _tokenize(text)
        normalized = b" ".join(words).decode()
        candidates = defaultdict(set)
        for hit_end, seed_entries in self._seeds.iter(normalized):
            for matcher, seed_end in seed_entries:
                candidates[matcher].add(hit_end - seed_end)
        if not candidates:
            return len(words), []
        spans = [word.span() for word in regex.finditer(TERM_PATTERN, text)]
        word_starts = [0, *accumulate(end - start + 1 for start, end in spans)]
        matches = [
            {
                "notice": matcher.name,
                "label": matcher.label,
                "edits": edits,
                "similarity": 1 - edits / len(matcher.text),
                "start_word": start_word,
                "end_word": end_word,
                "start_char": spans[start_word][0],
                "end_char": spans[end_word - 1][1],
            }
            for matcher, offsets in candidates.items()
            for edits, start_word, end_word in _select_best_matches(
                {
                    match
                    for offset in offsets
                    for match in matcher.verify(normalized, word_starts, offset)
                }
            )
        ]
        return len(words), sorted(
            matches, key=lambda match: (match["start_word"], match["notice"])
        )


def _select_best_matches(
    matches: set[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    covered_words: set[int] = set()
    for edits, start_word, end_word in sorted(matches):
        if edits == 0 or covered_words.isdisjoint(range(start_word, end_word)):
            covered_words.update(range(start_word, end_word))
            yield edits, start_word, end_word
