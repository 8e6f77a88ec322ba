"""Shingling and MinHash locality-sensitive hashing (LSH) with tensored keys.

Standard banding computes independent minhashes for every hash table. This module instead computes
two small collections of half keys and uses each left/right pair as the key of one table
(Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search",
2019).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from claimflow.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask
from claimflow.llm.documents import KEY_TYPE
from claimflow.llm.tasks import Columns, map_texts
from claimflow.llm.words import Words, rabin_karp
from claimflow.operators.skew import join_summary

PARITY_WORDS = 16
_SHINGLE_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two collections of ``halves`` half keys, with ``rows`` minhashes per half key.

    The defaults give 256 tables from 96 minhashes instead of 1,536. The false negative rate is 1 in
    49,000 pairs at a similarity of exactly 0.8, and 1 in 600 million at 0.9.
    """

    halves: int = 16
    rows: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per shingle set: its left half keys followed by its right half keys."""
        shape = (2 * self.halves, self.rows)
        # Shingles are already hashed, so each odd multiplier acts as a new random permutation.
        multipliers = _splitmix64(
            np.arange(np.prod(shape), dtype=np.uint64) + (self.seed << 32) + 1
        )
        multipliers = (multipliers.astype(np.uint32) | 1).reshape(shape)
        values = (shingles >> 32).astype(np.uint32)
        is_nonempty = np.diff(offsets) > 0
        keys = np.zeros((len(is_nonempty), len(multipliers)), np.uint64)
        for half_index, half_multipliers in enumerate(multipliers):
            key = np.full(is_nonempty.sum(), half_index << 32, np.uint64)
            for multiplier in half_multipliers:
                key = _splitmix64(
                    key
                    + np.minimum.reduceat(
                        values * multiplier, offsets[:-1][is_nonempty]
                    )
                )
            keys[is_nonempty, half_index] = key
        return keys.view(np.int64)


def compute_signatures(
    rows: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute the shingle set ``size``, ``set_id`` digest and ``halves`` per ``key`` and ``text``."""
    schema = f"key {KEY_TYPE}, size long, set_id binary, halves array<long>"
    return map_texts(
        rows, partial(_compute_chunk_signatures, shingle_words, banding), schema
    )


def build_shingle_sets(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the set ``size``, ``shingles`` and two parity bitmaps per ``node`` and ``text``.

    Shingles are 64-bit hashes. Each flips one bit of a bitmap, so the Hamming distance between two
    bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al., "Bitmap
    Filter", 2020). ``parities`` has a fixed length and saturates on long documents.
    ``fine_parities`` is sized to the smallest power of two that provides two bits per shingle, so
    it stays equally selective at any document length.
    """

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = hash_shingles(chunk["text"], shingle_words)
        sizes = np.diff(offsets)
        fine_bitmap_words = 1 << np.ceil(
            np.log2(np.maximum(sizes / 32, PARITY_WORDS))
        ).astype(np.int64)
        return {
            "node": chunk["node"],
            "size": sizes,
            "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
            "parities": _compute_parities(
                shingles, sizes, np.full(len(sizes), PARITY_WORDS)
            ),
            "fine_parities": _compute_parities(shingles, sizes, fine_bitmap_words),
        }

    array_fields = (
        f"{name} array<long>" for name in ("shingles", "parities", "fine_parities")
    )
    return map_texts(
        rows, hash_chunk, f"node long, size long, {', '.join(array_fields)}"
    )


def difference_lower_bound(left_col: str, right_col: str) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, from their bitmaps."""
    bit_counts = (
        f"bit_count({left_col}[{i}] ^ {right_col}[{i}])" for i in range(PARITY_WORDS)
    )
    return F.expr(" + ".join(bit_counts))


def fine_difference_lower_bound(left: Column, right: Column) -> Column:
    """Compute ``difference_lower_bound`` for variable-length ``fine_parities`` bitmaps.

    If one bitmap is twice as long as the other, it is XOR-folded in half. If the lengths differ by
    more than that, the bound is 0.
    """
    min_words = F.least(F.size(left), F.size(right))

    def add_differing_bits(acc: Column, i: Column) -> Column:
        upper_word = F.coalesce(
            F.get(left, i + min_words), F.get(right, i + min_words), F.lit(0)
        )
        return acc + F.bit_count(left[i].bitwiseXOR(right[i]).bitwiseXOR(upper_word))

    is_comparable = F.greatest(F.size(left), F.size(right)) <= 2 * min_words
    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), min_words - 1), F.lit(0), add_differing_bits
    )
    return F.when(is_comparable, hamming_distance).otherwise(0)


def assign_lsh_buckets(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Assign each ``node`` a ``bucket`` in every table where it could collide with another node.

    Keys can only collide if both halves do, so unique half keys are filtered out before pairing.
    As a result, most documents get no bucket at all. ``centrality`` measures how widely a node's
    half keys are shared; among many edited copies, the original scores highest.
    """
    half_keys = signatures.select(
        "node", F.posexplode("halves").alias("place", "half")
    ).select("node", (F.col("place") < banding.halves).alias("is_left"), "half")
    shared_half_keys = half_keys.groupBy("half").count().filter("count > 1")
    return (
        join_summary(half_keys, shared_half_keys, "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(F.col("is_left"), F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~F.col("is_left"), F.col("half"))).alias("rights"),
            F.sum(F.floor(1000 * F.log("count"))).alias("centrality"),
        )
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "centrality", F.xxhash64("left", "right").alias("bucket"))
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, plus their offsets."""
    words = Words(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(widths, counts)
    shingles = _splitmix64(rabin_karp(words.hashes(), starts, ends, _SHINGLE_BASE))
    offsets = sizes_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def _compute_chunk_signatures(
    shingle_words: int, banding: Banding, chunk: pa.RecordBatch
) -> Columns:
    shingles, offsets = hash_shingles(chunk["text"], shingle_words)
    half_keys = banding.half_keys(shingles, offsets)
    return {
        "key": chunk["key"],
        "size": np.diff(offsets),
        "set_id": [
            xxh3_128_digest(doc_shingles.tobytes())
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ],
        "halves": pa.FixedSizeListArray.from_arrays(
            half_keys.ravel(), half_keys.shape[1]
        ),
    }


def _compute_parities(
    shingles: np.ndarray, sizes: np.ndarray, bitmap_words: np.ndarray
) -> pa.Array:
    """Build a parity bitmap of ``bitmap_words`` 64-bit words for each set, given the set ``sizes``."""
    offsets = sizes_to_offsets(bitmap_words)
    word_indices = (shingles >> 6).view(np.int64) % np.repeat(bitmap_words, sizes)
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(offsets[:-1], sizes) + word_indices,
        np.uint64(1) << shingles % 64,
    )
    return pa.ListArray.from_arrays(offsets, bitmaps.view(np.int64))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
