"""Batch word tokenization and hashing, operating directly on UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taktline.llm.arrays import group_ids_and_positions, mix64, counts_to_offsets

# Lookup tables marking which of the 256 byte values are part of a word.
_NON_WHITESPACE = bytes(not bytes([value]).isspace() for value in range(256))
_ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. The words of text ``i`` start at ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word windows that fit within a single text."""
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.starts)
        )
        return np.flatnonzero(remaining >= width)


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, preserving punctuation and case."""
    return _split_words(texts, _NON_WHITESPACE)


def tokenize_normalized(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of Unicode letters and digits, dropping other characters."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return _split_words(normalized, _ALPHANUMERIC)


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(_CHUNK_BYTES), strides=1)

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = (
            chunks[chunk_starts] & _CHUNK_MASKS[np.minimum(remaining, _CHUNK_BYTES)]
        )
        return mix64(content + remaining.astype(np.uint64) * _HASH_BASE)

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > _CHUNK_BYTES)
    n_tail_chunks = (lengths[long_ranges] - 1) // _CHUNK_BYTES
    range_indices, positions = group_ids_and_positions(n_tail_chunks)
    byte_offsets = (positions + 1) * _CHUNK_BYTES
    tail_hashes = hash_chunks(
        starts[long_ranges][range_indices] + byte_offsets,
        lengths[long_ranges][range_indices] - byte_offsets,
    )
    hashes[long_ranges] = mix64(
        hashes[long_ranges]
        + np.add.reduceat(tail_hashes, counts_to_offsets(n_tail_chunks)[:-1])
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash per window of ``width`` hashes by combining half-width windows."""
    if width == 1:
        return hashes
    if width % 2:
        return window_hashes(hashes, width - 1)[:-1] * _HASH_BASE + hashes[width - 1 :]
    half_width = width // 2
    half_hashes = window_hashes(hashes, half_width)
    return (
        half_hashes[:-half_width] * pow(_HASH_BASE, half_width, 1 << 64)
        + half_hashes[half_width:]
    )


def masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window of ``len(mask)`` hashes, skipping positions where the mask is 0."""
    result = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for position, bit in enumerate(mask):
        if bit == "1":
            result *= _HASH_BASE
            result += hashes[position : position + len(result)]
    return result


def _split_words(texts: pa.Array, word_byte_table: bytes) -> WordSpans:
    encoded = texts.fill_null("").cast(pa.large_binary())
    data = b" ".join([*encoded.to_pylist(), b""])
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_byte_table), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    text_starts = counts_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_starts)
    )
