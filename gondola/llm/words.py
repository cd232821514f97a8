"""Split UTF-8 texts into 64-bit word hashes. Operators treat words and n-grams with equal hashes as equal."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from gondola.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that map word separators to spaces. The uncased variants also lowercase A-Z.
WHITESPACE_CASED = _build_separator_table(string.whitespace.encode())
WHITESPACE_UNCASED = WHITESPACE_CASED.lower()
ALPHANUMERIC_UNCASED = _build_separator_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
).lower()


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset of ``data`` except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class WordSpans:
    """The byte offsets and lengths of the words in ``data``, a buffer of the concatenated texts."""

    def __init__(self, texts: Sequence[bytes], separator_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(separator_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sliding_uint64_view(self.data)[starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text."""
        sums = mix64(self._leading(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = concat_ranges(1, extra_blocks) * 8
        blocks = self._leading(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(sums, word_indices, mix64(mix64(blocks) + offsets.view(np.uint64)))
        return RaggedArray(mix64(sums), self.bounds)

    def beginnings(self, length: int) -> RaggedArray:
        """Hash the first ``length`` bytes (at most eight) of each word. Prefix hashes differ from whole-word hashes."""
        return RaggedArray(
            mix64(self._leading(self.starts, np.minimum(self.lengths, length))),
            self.bounds,
        )


def hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every n-gram of ``length`` consecutive words, ordered by start position."""
    count = max(len(words) - length + 1, 0)
    hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_GAMMA
        hashes += words[offset : offset + count]
    return mix64(hashes)


def count_remaining_words(words: RaggedArray) -> np.ndarray:
    """For each word, count the words remaining in its text, including itself."""
    return np.repeat(words.bounds[1:], words.sizes) - np.arange(len(words.values))
