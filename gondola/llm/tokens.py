"""Encode texts with a Hugging Face tokenizer file, caching the token ids of each distinct word."""

from __future__ import annotations

import re
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from gondola.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from gondola.llm.tasks import Texts
from gondola.llm.words import WHITESPACE_CASED, WordSpans

# Each worker caches up to 2**MEMORY_BITS words and resets its cache once it holds MEMORY_IDS token ids.
MEMORY_BITS = 21
MEMORY_IDS = 1 << 23

# A plain word is a run of Latin-1 letters (unchanged by Unicode normalization) with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")

_PROBE_TEXT = "Some  words,\tit's\n 42 of\r\nthém\x0b-\x0c(all told). "


class _WordCache:
    """A direct-mapped cache from word hashes to token ids, which are stored contiguously in ``ids``."""

    def __init__(self) -> None:
        self.slots = np.zeros(
            1 << MEMORY_BITS,
            [("word", np.uint64), ("start", np.int32), ("size", np.int32)],
        )
        self.ids = np.empty(MEMORY_IDS, np.uint32)
        self.used = 0

    @staticmethod
    def place(words: np.ndarray) -> np.ndarray:
        return (words >> 64 - MEMORY_BITS).view(np.int64)

    def store(self, words: np.ndarray, ids: RaggedArray) -> np.ndarray:
        """Cache the words' token ids and return the new cache entries."""
        end = self.used + len(ids.values)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], ids.values])
        self.ids[self.used : end] = ids.values
        entries = np.rec.fromarrays(
            [words, self.used + ids.bounds[:-1], ids.sizes], self.slots.dtype
        )
        self.slots[self.place(words)], self.used = entries, end
        return entries


class Encoder:
    """A tokenizer that can be broadcast, so only the driver needs access to the tokenizer file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        self._memory: _WordCache | None = None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _ignores_white_space(self) -> bool:
        return self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each plain letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        forms = list(
            _LETTERS if normalizer is None else map(normalizer.normalize_str, _LETTERS)
        )
        if pre_tokenizer is not None:
            forms = [
                "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(form))
                for form in forms
            ]
        return dict(zip(map(ord, _LETTERS), forms))

    @cached_property
    def _plain_words_are_simple(self) -> bool:
        """Whether plain words pre-tokenize into two pieces: individually normalized letters, then punctuation."""
        probes = [
            _LETTERS + _PUNCTUATION,
            *_LETTERS,
            *(f"a{mark}" for mark in _PUNCTUATION),
        ]
        added_token_chars = (
            set(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        ids_match = self._plain_ids(probes) == list(map(self._ids, probes))
        return ids_match and not any(
            chars <= set(_LETTERS + _PUNCTUATION) for chars in added_token_chars
        )

    def _plain_ids(self, words: list[str]) -> list[list[int] | None]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        return [
            match
            and [
                token.id
                for token in tokenize(match[1].translate(translation_table))
                + tokenize(match[2])
            ]
            for match in map(_PLAIN_WORD_PATTERN.fullmatch, words)
        ]

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Return each word's token ids. Plain words bypass the normalizer, which costs more than the model itself."""
        plain_ids = (
            self._plain_ids(words)
            if self._plain_words_are_simple
            else [None] * len(words)
        )
        encoded = [ids or self._ids(word) for word, ids in zip(words, plain_ids)]
        return RaggedArray(
            np.fromiter(chain.from_iterable(encoded), np.uint32),
            sizes_to_offsets(list(map(len, encoded))),
        )

    def encode(self, texts: Texts) -> RaggedArray:
        """Return each text's token ids, adding no special tokens. Whitespace-sensitive tokenizers skip the cache."""
        if not self._ignores_white_space:
            return RaggedArray.of(
                [np.array(self._ids(text.decode()), np.uint32) for text in texts]
            )
        if self._memory is None or self._memory.used >= MEMORY_IDS:
            self._memory = _WordCache()
        cache = self._memory
        words = WordSpans(texts, WHITESPACE_CASED)
        hashes = words.hashes().values
        entries = cache.slots.take(cache.place(hashes))
        if len(misses := np.flatnonzero(entries["word"] != hashes)):
            new_hashes, first_index, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            spans = zip(
                words.starts[misses[first_index]].tolist(),
                words.lengths[misses[first_index]].tolist(),
            )
            ids = self._encode_words(
                [words.data[start : start + length].decode() for start, length in spans]
            )
            entries[misses] = cache.store(new_hashes, ids)[inverse]
        sizes = entries["size"]
        return RaggedArray(
            cache.ids.take(concat_ranges(entries["start"], sizes)),
            sizes_to_offsets(sizes)[words.bounds],
        )
