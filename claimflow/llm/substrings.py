"""Remove repeated passages using Rabin-Karp hashes of sliding word windows.

There are about as many windows as words, so they are shuffled as packed arrays. Each chunk of
documents emits one row per hash bucket, each bucket counts its fingerprints, and the positions of
duplicates are regrouped by chunk and merged into spans. Fingerprints are deduplicated per chunk
before the shuffle, so even a passage that makes up a third of the corpus causes no bucket skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from claimflow.llm.arrays import (
    sizes_to_offsets,
    to_struct_lists,
    find_sequence_indices,
    pack,
    delta_encode,
    run_start_mask,
    unpack,
    delta_decode,
)
from claimflow.llm.documents import KEY_TYPE, keyed
from claimflow.llm.scratch import materialize
from claimflow.llm.tasks import (
    MAX_TASKS,
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    enumerate_text_chunks,
)
from claimflow.llm.words import Words, rabin_karp

# Bases of two independent hashes: one for the fingerprint, the other for bucket assignment.
_FINGERPRINT_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95

_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"
# Each chunk has one metadata row with its ``documents`` and the positions of in-chunk duplicates.
_FINGERPRINT_BATCH_SCHEMA = (
    "bucket int, chunk long, fingerprints binary, places binary, "
    f"documents array<struct<key: {KEY_TYPE}, n_words: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, task_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within a single document. For each row, returns ``doc_id``,
    ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based word indices, end
    exclusive) and the remaining ``text`` with its whitespace preserved.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are
    never truncated. Identical rows count as repeats of each other. Empty input gives empty output.
    """
    spans_df = materialize(find_repeated_spans(docs, window, task_bytes))
    # Spans grow with the corpus, so they are not broadcast. A sort-merge join would sort the texts
    # and spill a second copy of them for large partitions.
    joined_df = keyed(docs).join(spans_df.hint("shuffle_hash"), "key", "left")
    schema = f"doc_id long, n_words long, n_removed long, {_SPANS_SCHEMA}, text string"
    return map_texts(
        joined_df.withColumn("spans", F.coalesce("spans", F.array())),
        _remove_spans,
        schema,
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 35, task_bytes: int = 8 << 20
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each document that contains a repeated window.

    Each bucket covers about ``task_bytes`` of text, and each chunk half that. Windows are treated
    as equal if their bucket and 64-bit fingerprint match. The bucket count scales with the corpus,
    so the false positive probability per window stays near 1e-13 at any size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_df = keyed(docs)
    total_bytes = keyed_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // task_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    emit_fingerprints = partial(
        _emit_window_fingerprints, window, buckets, task_bytes // 2
    )
    # Sort so that a retried task produces identical chunks.
    fingerprints_df = map_partitions(
        keyed_df.sortWithinPartitions("key"),
        emit_fingerprints,
        _FINGERPRINT_BATCH_SCHEMA,
    )
    bucket_groups = fingerprints_df.repartitionById(
        min(buckets, MAX_TASKS), "bucket"
    ).groupBy("bucket")
    repeated_df = map_groups(
        bucket_groups, _find_repeated_windows, _FINGERPRINT_BATCH_SCHEMA
    )
    merge_spans = partial(_merge_into_spans, window)
    spans_df = map_groups(
        repeated_df.groupBy("chunk"), merge_spans, f"key {KEY_TYPE}, {_SPANS_SCHEMA}"
    )
    return spans_df.dropDuplicates(["key"])


def _deduplicate_fingerprints(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct fingerprint, and a mask of inputs that occur more than once."""
    order = np.argsort(fingerprints)
    run_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
    counts = np.diff(run_starts, append=len(order))
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = np.repeat(counts > 1, counts)
    return order[run_starts], is_repeated


def _emit_window_fingerprints(
    window: int, buckets: int, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk_id, chunk in enumerate_text_chunks(batches, chunk_bytes):
        words = Words(chunk["text"])
        hashes = words.hashes()
        positions = words.windows(window).astype(np.int32)
        fingerprints = rabin_karp(
            hashes, positions, positions + window, _FINGERPRINT_BASE
        )
        unique_indices, is_repeated = _deduplicate_fingerprints(fingerprints)
        repeated_positions = positions[is_repeated]
        yield {
            "bucket": [xxh3_64_intdigest(chunk_id.to_bytes(8)) % buckets],
            "chunk": [chunk_id],
            "fingerprints": [b""],
            "places": delta_encode(
                repeated_positions, sizes_to_offsets([len(repeated_positions)])
            ),
            "documents": to_struct_lists(
                [0, len(chunk)], key=chunk["key"], n_words=words.counts
            ),
        }
        bucket_ids = rabin_karp(hashes, positions, positions + window, _BUCKET_BASE)[
            unique_indices
        ]
        bucket_ids = ((bucket_ids >> 24) % buckets).astype(np.int64)
        sorted_keys = np.sort(bucket_ids << 32 | unique_indices)
        bucket_ids = sorted_keys >> 32
        unique_indices = sorted_keys & 0xFFFFFFFF
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        offsets = np.append(bucket_starts, len(bucket_ids))
        yield {
            "bucket": bucket_ids[bucket_starts],
            "chunk": np.full(len(bucket_starts), chunk_id),
            "fingerprints": pack(fingerprints[unique_indices], offsets),
            "places": delta_encode(positions[unique_indices], offsets),
            "documents": [None] * len(bucket_starts),
        }


def _find_repeated_windows(parcels: pa.RecordBatch) -> Iterator[Columns]:
    """Filter a bucket's rows to the positions whose fingerprint occurs in multiple chunks."""
    is_metadata = parcels["documents"].is_valid().to_numpy(zero_copy_only=False)
    yield dict(zip(parcels.column_names, parcels.filter(is_metadata).columns))
    parcels = parcels.filter(~is_metadata)
    _, is_repeated = _deduplicate_fingerprints(
        unpack(parcels["fingerprints"], np.uint64)[0]
    )
    positions, offsets = delta_decode(parcels["places"])
    offsets = sizes_to_offsets(is_repeated)[offsets]
    columns = dict(zip(parcels.column_names, parcels.columns))
    columns["fingerprints"] = pa.repeat(b"", len(parcels))
    columns["places"] = delta_encode(positions[is_repeated], offsets)
    yield {
        name: column.filter(np.diff(offsets) > 0) for name, column in columns.items()
    }


def _merge_into_spans(window: int, parcels: pa.RecordBatch) -> Iterator[Columns]:
    """Merge a chunk's overlapping or adjacent repeated windows into spans for each document."""
    positions = np.sort(delta_decode(parcels["places"])[0])
    if not len(positions):
        return
    keys, word_counts = parcels["documents"].flatten().flatten()
    doc_offsets = sizes_to_offsets(word_counts.to_numpy())
    doc_indices = find_sequence_indices(doc_offsets, positions)
    first_windows = np.flatnonzero(
        run_start_mask(doc_indices) | (np.diff(positions, prepend=0) > window)
    )
    last_windows = np.append(first_windows[1:], len(positions)) - 1
    doc_positions = positions - doc_offsets[doc_indices]
    doc_indices = doc_indices[first_windows]
    first_spans = np.flatnonzero(run_start_mask(doc_indices))
    spans = to_struct_lists(
        np.append(first_spans, len(first_windows)),
        start=doc_positions[first_windows],
        end=doc_positions[last_windows] + window,
    )
    yield {"key": keys.take(doc_indices[first_spans]), "spans": spans}


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    """Remove each span's words along with their trailing whitespace."""
    words = Words(chunk["text"])
    span_counts = chunk["spans"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(chunk)), span_counts)
    spans = chunk["spans"].flatten()
    start, end = (
        spans.field(name).to_numpy() + words.bounds[row_indices]
        for name in ("start", "end")
    )
    start_byte = words.starts[start]
    next_word_start = np.append(words.starts, len(words.data))[end]
    end_byte = np.minimum(next_word_start, words.byte_bounds[row_indices + 1])
    boundaries = np.column_stack([start_byte, end_byte]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    output_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = sizes_to_offsets(span_counts)
    output_offsets = (
        words.byte_bounds - sizes_to_offsets(end_byte - start_byte)[span_offsets]
    )
    return {
        "doc_id": chunk["key"].field("doc_id"),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(end - start)[span_offsets]),
        "spans": chunk["spans"],
        "text": pack(output_bytes, output_offsets).view(pa.string()),
    }
