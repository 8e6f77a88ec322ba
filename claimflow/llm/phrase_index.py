"""A positional inverted index over a corpus, for exact phrase and proximity search.

The index is partitioned by document into segments of bounded size. A frequent term therefore has
one short posting list per segment instead of one huge list, and all lists needed for a match are
in the same segment. A search shuffles only the posting lists of the query terms.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.arrays import (
    sizes_to_offsets,
    to_struct_lists,
    find_sequence_indices,
    pack,
    concat_ranges,
    run_start_mask,
    unpack,
)
from claimflow.llm.documents import KEY_TYPE, TERM_PATTERN, ascii_lower, keyed
from claimflow.llm.scratch import materialize
from claimflow.llm.tasks import (
    Columns,
    broadcast,
    split_by_size,
    map_groups,
    map_partitions,
    enumerate_text_chunks,
)
from claimflow.llm.words import NOT_ALPHANUMERIC, Words

# ``gaps`` holds a term's positions within its segment, delta-encoded as 32-bit integers. Each
# segment also has a metadata row, with an empty term, that lists its ``documents``.
_POSTINGS_SCHEMA = (
    "segment long, term string, gaps binary, "
    f"documents array<struct<key: {KEY_TYPE}, n_words: long>>"
)
_MATCHES_SCHEMA = f"key {KEY_TYPE}, phrase_id string, start long, end long"
_CANDIDATE_BATCH_SIZE = 1 << 19


def extract_terms(text: Column) -> Column:
    """Extract runs of digits, letters and non-ASCII characters as terms, lowercasing only A-Z."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index with postings for every term in every document."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, segment_bytes: int = 8 << 20
    ) -> Self:
        """Index full texts into a new ``folder``, without a shuffle. Null texts have no terms."""
        return cls(materialize(build_postings(docs, segment_bytes), folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return the ``key`` and ``n_words`` of every indexed row."""
        return self.postings.filter("term = ''").select(F.inline("documents"))

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 16 << 20
    ) -> DataFrame:
        """Find every in-order occurrence of each phrase's ``terms`` within a single document.

        A match may contain up to ``slop`` extra words in total; for nested spans, only the
        innermost is reported. Returns ``key``, ``phrase_id`` as a string, and the 0-based word
        offsets ``start`` (inclusive) and ``end`` (exclusive). An empty phrase matches nothing.

        Phrases are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        """
        phrases = phrases.filter("size(terms) > 0").selectExpr(
            "string(phrase_id)", "terms"
        )
        phrases = materialize(phrases.distinct())
        row_bytes = F.octet_length(F.concat_ws(" ", "phrase_id", "terms")) + 4 * F.size(
            "terms"
        )
        num_blocks = (phrases.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
        block_id = F.pmod(F.xxhash64("phrase_id", "terms"), F.lit(num_blocks))
        matches = [
            self._search_block(phrases.filter(block_id == i), slop)
            for i in range(num_blocks)
        ]
        return reduce(DataFrame.union, matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        phrases_bc = broadcast(phrases.sparkSession, phrases.toArrow())
        terms = phrases.select(
            F.explode(F.array_append("terms", "")).alias("term")
        ).distinct()
        segments = self.postings.join(F.broadcast(terms), "term", "left_semi").groupBy(
            "segment"
        )
        try:
            return materialize(
                map_groups(
                    segments,
                    lambda rows: _match_phrases(rows, phrases_bc.value, slop),
                    _MATCHES_SCHEMA,
                )
            )
        finally:
            phrases_bc.destroy()


def build_postings(docs: DataFrame, segment_bytes: int = 8 << 20) -> DataFrame:
    """Build the posting lists, in segments of about ``segment_bytes`` of text."""
    return map_partitions(
        keyed(docs), partial(_invert_batches, segment_bytes), _POSTINGS_SCHEMA
    )


def _invert_batches(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for segment, chunk in enumerate_text_chunks(batches, segment_bytes):
        yield from _invert_segment(segment, chunk)


def _invert_segment(segment: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = Words(chunk["text"], NOT_ALPHANUMERIC, lower=True)
    documents = to_struct_lists([0, len(chunk)], key=chunk["key"], n_words=words.counts)
    yield {"segment": [segment], "term": [""], "gaps": [b""], "documents": documents}
    term_ids, terms = words.encoded()
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(np.int32)
    offsets = sizes_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    yield {
        "segment": np.full(len(terms), segment),
        "term": terms.view(pa.string()),
        "gaps": pack(gaps, offsets),
        "documents": pa.nulls(len(terms), documents.type),
    }


class _PostingLists:
    """Posting lists from one segment, stored as one sorted array of ``list_id << 33 | position``.

    A lookup past either end of a list hits an entry outside it and returns a position far out of
    range.
    """

    def __init__(self, gaps: pa.Array):
        deltas, self.bounds = unpack(gaps, np.int32)
        self.sizes = np.diff(self.bounds)
        prefix_sums = sizes_to_offsets(deltas)
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.bounds[:-1]], self.sizes
        )
        entries = (
            np.repeat(np.arange(len(self.sizes)) << 33, self.sizes) + self.positions
        )
        self._entries = np.concatenate([[-1 << 62], entries, [1 << 62]])

    def next(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given position."""
        entries = self._entries[
            np.searchsorted(self._entries, (list_ids << 33) + positions)
        ]
        return np.minimum(entries - (list_ids << 33), 1 << 32)

    def previous(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's last position at or before the given position."""
        entries = self._entries[
            find_sequence_indices(self._entries, (list_ids << 33) + positions)
        ]
        return np.maximum(entries - (list_ids << 33), -1 << 32)


def _match_phrases(
    rows: pa.RecordBatch, phrases: pa.Table, slop: int
) -> Iterator[Columns]:
    """Find phrase matches in one segment, batching phrases of the same length."""
    postings = _PostingLists(rows["gaps"])
    keys, word_counts = rows["documents"].flatten().flatten()
    doc_offsets = sizes_to_offsets(word_counts.to_numpy())
    phrase_ids, terms = (column.combine_chunks() for column in phrases.columns)
    empty_list_id = rows["term"].index("").as_py()
    flat_list_ids = (
        pc.index_in(terms.flatten(), rows["term"]).fill_null(empty_list_id).to_numpy()
    )
    lengths = terms.value_lengths().to_numpy()
    phrase_offsets = sizes_to_offsets(lengths)
    for length in np.unique(lengths):
        same_length_idx = np.flatnonzero(lengths == length)
        list_ids = flat_list_ids[
            phrase_offsets[same_length_idx, None] + np.arange(length)
        ].astype(np.int64)
        for batch in split_by_size(
            postings.sizes[list_ids].min(axis=1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start, end = _intersect_postings(
                postings, list_ids[batch], slop
            )
            doc_idx = find_sequence_indices(doc_offsets, start)
            within_doc = end <= doc_offsets[doc_idx + 1]
            yield {
                "key": keys.take(doc_idx[within_doc]),
                "phrase_id": phrase_ids.take(
                    same_length_idx[batch][phrase_idx[within_doc]]
                ),
                "start": (start - doc_offsets[doc_idx])[within_doc],
                "end": (end - doc_offsets[doc_idx])[within_doc],
            }


def _intersect_postings(
    postings: _PostingLists, list_ids: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase index, start and end of each match. ``list_ids`` has one row per phrase.

    Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase.
    The other terms are checked from rarest to most frequent, and a candidate is pruned if a term
    does not occur within ``slop`` of its expected position.
    """
    by_frequency = np.argsort(postings.sizes[list_ids], axis=1)
    rarest = list_ids[np.arange(len(list_ids)), by_frequency[:, 0]]
    phrase_idx = np.repeat(np.arange(len(list_ids)), postings.sizes[rarest])
    anchors = postings.positions[
        concat_ranges(postings.bounds[rarest], postings.sizes[rarest])
    ]
    start = anchors - by_frequency[phrase_idx, 0]
    for offsets in by_frequency.T[1:]:
        expected = start + offsets[phrase_idx]
        has_term = (
            postings.next(list_ids[phrase_idx, offsets[phrase_idx]], expected - slop)
            <= expected + slop
        )
        phrase_idx = phrase_idx[has_term]
        start = start[has_term]
    if slop:
        return _find_minimal_spans(postings, list_ids, phrase_idx, start, slop)
    return phrase_idx, start, start + list_ids.shape[1]


def _find_minimal_spans(
    postings: _PostingLists,
    list_ids: np.ndarray,
    phrase_idx: np.ndarray,
    latest_start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Find minimal spans by matching the terms forwards from every candidate start. A span is
    minimal if matching backwards from its end reaches the same start."""
    starts = (phrase_idx[:, None] << 33) + np.maximum(
        latest_start[:, None] - np.arange(slop + 1), 0
    )
    starts = np.sort(starts, axis=None)
    phrase_idx, start = np.divmod(starts[run_start_mask(starts)], 1 << 33)
    end = start
    for term_list_ids in list_ids.T:
        end = postings.next(term_list_ids[phrase_idx], end) + 1
    backward_start = end
    for term_list_ids in list_ids.T[::-1]:
        backward_start = postings.previous(
            term_list_ids[phrase_idx], backward_start - 1
        )
    is_match = (backward_start == start) & (end - start <= list_ids.shape[1] + slop)
    return phrase_idx[is_match], start[is_match], end[is_match]
