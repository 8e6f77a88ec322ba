"""Vectorized word splitting and sliding-window hashing for chunks of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from claimflow.llm.arrays import pack, concat_ranges, unpack

# Both separator sets are ASCII only, so splitting UTF-8 by byte never splits a character.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words:
    """The words in a batch of texts, indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words and starts at
    word index ``bounds[t]`` and byte offset ``byte_bounds[t]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        self.data, self.byte_bounds = unpack(
            pc.ascii_lower(texts) if lower else texts, np.uint8
        )
        lookup_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word > continues_word[:-1]).astype(np.int32)
        self.ends = np.flatnonzero(in_word > continues_word[1:]).astype(np.int32) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds.astype(np.int32))
        self.counts = np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words as bytes."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        gaps_and_words = pack(self.data, offsets)
        words = gaps_and_words.take(
            np.arange(1, len(offsets), 2, np.int32)
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, dictionary = self.encoded()
        unique_words = dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(dictionary)
        )[indices]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Return the polynomial hash modulo 2**64 of each ``values[start:end]``. ``base`` must be odd.

    Prefix sums replace the rolling update, so the cost per window is independent of its width.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(pow(base, -1, 1 << 64)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * compute_powers(base)[ends - 1]
