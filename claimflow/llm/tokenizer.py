"""Batched byte-level BPE tokenization with a published vocabulary."""

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from claimflow.llm.arrays import pack, unpack

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary is broadcast, so larger files are rejected.
MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RUN_LENGTH = 20_000


def _classify_byte(byte: int) -> int:
    """Return 1 for ASCII whitespace, 2 for punctuation, 3 for alphanumerics and 0 otherwise."""
    char = bytes([byte])
    return (
        1 if char.isspace() else 3 if char.isalnum() else 2 if 0x20 < byte < 0x7F else 0
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Tokenizer:
    """Encode texts as token IDs, appending ``end_of_text`` (the first unused ID) to each text.

    ``vocabulary`` is a file of base64 tokens and ranks, by default one in ``TOKENIZER_DIR``.

    The split pattern always breaks at an ASCII transition from an alphanumeric to punctuation, or
    from either to whitespace. Texts are split into segments there, and each distinct segment is
    encoded once. The IDs match those from encoding the whole text, except that long segments are
    also split every ``MAX_RUN_LENGTH`` characters because BPE merging takes quadratic time.
    Decoding is lossless even then.
    """

    def __init__(self, vocabulary: str | None = None):
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"expected a vocabulary of at most {MAX_VOCABULARY_BYTES} bytes"
            )
        self._vocabulary = path.read_bytes()
        self._encoding = None
        self.digest = hashlib.sha256(self._vocabulary).hexdigest()
        self.end_of_text = (
            max(int(line.split()[1]) for line in self._vocabulary.splitlines()) + 1
        )
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    @property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding, built lazily because its merge tables are large."""
        if self._encoding is None:
            entries = map(bytes.split, self._vocabulary.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encoding = tiktoken.Encoding(
                self.digest,
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        return self._encoding

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = unpack(texts, np.uint8)
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[:-1] > byte_classes[1:]) & (
            byte_classes[1:] > 0
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pack(data, segment_offsets).dictionary_encode()
        ids, offsets = unpack(
            self._encode(segments.dictionary).take(segments.indices), self.dtype
        )
        offsets = offsets[np.searchsorted(segment_offsets, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_of_text), offsets + np.arange(
            len(offsets)
        )

    def _encode(self, segments: pa.Array) -> pa.Array:
        encode = self.encoding.encode_ordinary
        ids = []
        offsets = [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            text, start = segment.decode(errors="replace"), 0
            while start < len(text):
                ids += encode(text[start : start + MAX_RUN_LENGTH])
                start += MAX_RUN_LENGTH
            offsets.append(len(ids))
        return pack(np.array(ids, self.dtype), np.array(offsets))
