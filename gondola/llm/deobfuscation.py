"""Noisy-channel decoding of words obfuscated with leetspeak, spacing or repeated characters.

Each character becomes a lattice column that lists its candidate decodings. The Viterbi algorithm finds the most
likely path under the channel model and a character language model. Most columns have a single candidate and all
paths converge after a few such columns, so only the segments around ambiguous characters are searched.
"""

from __future__ import annotations

import math
import string
import unicodedata
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gondola.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges, run_offsets
from gondola.llm.counting import count_keys
from gondola.llm.tasks import Texts, with_derived_columns
from gondola.operators.execution import materialize

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Separators inserted into a word: either a single break, or up to MAX_GAP characters between every pair of letters.
WORD_BREAK_CHARS = ".-_~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
SPACING_CHARS = " ,\N{NO-BREAK SPACE}"
MAX_GAP = 3

# Channel model: the probability of the observed character given the intended one.
LETTER_SUBSTITUTION_PROB = 0.01
ATTACHED_SYMBOL_PROB = 0.002
ATTACHED_EXCLAMATION_PROB = 0.05
REPEATED_SUBSTITUTION_PROB = 0.5
DOUBLED_LETTER_PROB = 0.002
SPACED_LETTER_PROB = 0.3
WORD_BREAK_PROB = 0.005

# The model's alphabet: a word boundary, a-z, accented vowels, other Latin letters, and letters of other scripts.
_BOUNDARY = 0
_ACCENTED_VOWEL = 27
_OTHER_LATIN = 28
_OTHER_SCRIPT = 29
_ALPHABET_SIZE = 32
_CONTEXT_LENGTH = 6
_INVALID_NGRAM = _ALPHABET_SIZE ** (_CONTEXT_LENGTH + 1)

# Keep only n-grams whose relative frequency exceeds 1 / this value, which bounds the model size.
MODEL_MIN_FREQUENCY_DIVISOR = 1 << 22

# Lattice column codes. Codes below _DOUBLE are unambiguous symbols; the next two ranges are offset by the repeated symbol.
_DOUBLE = _ALPHABET_SIZE
_STRETCHED = 2 * _ALPHABET_SIZE
_SIGN = 3 * _ALPHABET_SIZE
_REPEATED_SIGN = _SIGN + len(LEETSPEAK)
_GAP = _REPEATED_SIGN + len(LEETSPEAK)
_BREAK = _GAP + 1

# An edit is _KEEP, _DROP or the code point of a replacement letter.
_KEEP, _DROP = 0, 1

# Short segments recur, so the decoder caches their edits. These limit the segment length and the cache size.
_LONGEST_REMEMBERED = 64
_MOST_REMEMBERED = 1 << 19


class _DecodingCandidate(NamedTuple):
    symbol: int | None
    edit: int
    chance: float


def _encode_letter(letter: str) -> int:
    if letter in string.ascii_lowercase:
        return string.ascii_lowercase.index(letter) + 1
    if unicodedata.normalize("NFD", letter)[0] in "aeiou":
        return _ACCENTED_VOWEL
    return _OTHER_LATIN if letter < "\u0250" else _OTHER_SCRIPT


@cache
def _kinds() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its symbol, leetspeak or separator column code."""
    char_classes = np.array(
        [
            _encode_letter(c) if c.isalpha() else _BOUNDARY
            for c in map(chr, range(1 << 16))
        ],
        np.uint8,
    )
    char_classes[list(map(ord, LEETSPEAK))] = range(_SIGN, _REPEATED_SIGN)
    char_classes[list(map(ord, WORD_BREAK_CHARS))] = _BREAK
    char_classes[list(map(ord, SPACING_CHARS))] = _GAP
    return char_classes


@cache
def readings(column: int) -> list[_DecodingCandidate]:
    """Return the candidate decodings of a lattice column. A candidate without a symbol represents noise."""
    if column < _DOUBLE:
        return [_DecodingCandidate(column, _KEEP, 1)]
    if column < _SIGN:
        noise_prob = (
            DOUBLED_LETTER_PROB if column < _STRETCHED else REPEATED_SUBSTITUTION_PROB
        )
        return [
            _DecodingCandidate(column % _ALPHABET_SIZE, _KEEP, 1),
            _DecodingCandidate(None, _DROP, noise_prob),
        ]
    if column >= _GAP:
        return [
            _DecodingCandidate(_BOUNDARY, _KEEP, 1),
            _DecodingCandidate(
                None, _DROP, SPACED_LETTER_PROB if column == _GAP else WORD_BREAK_PROB
            ),
        ]
    leet_char = list(LEETSPEAK)[(column - _SIGN) % len(LEETSPEAK)]
    if column >= _REPEATED_SIGN:
        substitutions = [
            _DecodingCandidate(
                _encode_letter(letter), ord(letter), REPEATED_SUBSTITUTION_PROB
            )
            for letter in LEETSPEAK[leet_char]
        ]
        return [
            _DecodingCandidate(_BOUNDARY, _KEEP, REPEATED_SUBSTITUTION_PROB),
            *substitutions,
            _DecodingCandidate(None, _DROP, LETTER_SUBSTITUTION_PROB),
        ]
    substitutions = [
        _DecodingCandidate(
            _encode_letter(letter), ord(letter), LETTER_SUBSTITUTION_PROB
        )
        for letter in LEETSPEAK[leet_char]
    ]
    return [
        _DecodingCandidate(
            _BOUNDARY,
            _KEEP,
            ATTACHED_EXCLAMATION_PROB if leet_char == "!" else ATTACHED_SYMBOL_PROB,
        ),
        *substitutions,
    ]


def _find_letter_gaps(is_isolated: np.ndarray, is_separator: np.ndarray) -> np.ndarray:
    """Return a mask of the runs of up to ``MAX_GAP`` separators between two isolated characters."""
    is_gap = np.zeros(len(is_isolated), bool)
    left_positions = np.flatnonzero(is_isolated)
    for width in range(1, MAX_GAP + 1):
        left_positions = left_positions[is_separator[left_positions + width]]
        is_gap[
            left_positions[is_isolated[left_positions + width + 1], None]
            + np.arange(1, width + 1)
        ] = True
    return is_gap


class Lattice:
    """The lower-cased code points of a batch of texts, delimited by newlines, and their lattice columns."""

    def __init__(self, texts: Texts):
        lowered = [text.decode().lower() for text in texts]
        self.starts = sizes_to_offsets([len(text) + 1 for text in lowered]) + 1
        self.codes = np.frombuffer(
            "\n".join(["", *lowered, "\n" * _CONTEXT_LENGTH]).encode("utf-32-le"),
            np.uint32,
        )
        char_classes = _kinds().take(self.codes, mode="clip")
        is_letter = (char_classes != _BOUNDARY) & (char_classes < _DOUBLE)
        # An asterisk masks a vowel only if it is isolated inside a word.
        between_letters = np.roll(is_letter, 1) & np.roll(is_letter, -1)
        is_asterisk = self.codes == ord("*")
        char_classes[
            is_asterisk & (np.roll(is_asterisk, 2) | np.roll(is_asterisk, -2))
        ] = _GAP
        char_classes[is_asterisk & ~between_letters] = _BOUNDARY
        is_leet = (char_classes >= _SIGN) & (char_classes < _GAP)
        in_word = is_letter | is_leet
        is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(is_letter, -1)
        is_gap = _find_letter_gaps(is_isolated, char_classes >= _GAP)
        is_repeat = self.codes == np.roll(self.codes, 1)

        columns = char_classes * in_word
        columns[(char_classes == _BREAK) & between_letters] = _BREAK
        columns[is_gap] = _GAP
        columns[is_leet & is_repeat] += len(LEETSPEAK)
        repeats = np.flatnonzero(is_letter & is_repeat)
        columns[repeats] += np.where(
            is_repeat[repeats - 1] | is_repeat[repeats + 1], _STRETCHED, _DOUBLE
        ).astype(np.uint8)
        # Treat runs with no adjacent letter, such as numbers or horizontal rules, as literal text.
        leet_or_gap_idx = np.flatnonzero(is_leet | is_gap)
        run_bounds = run_offsets(leet_or_gap_idx - np.arange(len(leet_or_gap_idx)))
        has_adjacent_letter = (
            is_letter[leet_or_gap_idx[run_bounds[:-1]] - 1]
            | is_letter[leet_or_gap_idx[run_bounds[1:] - 1] + 1]
        )
        columns[
            leet_or_gap_idx[np.repeat(~has_adjacent_letter, np.diff(run_bounds))]
        ] = _BOUNDARY
        self.columns = columns

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the ambiguous segments, each with enough context to decode independently."""
        ambiguous = np.flatnonzero(self.columns >= _DOUBLE)
        starts, ends = ambiguous.copy(), ambiguous + 1
        for _ in range(_CONTEXT_LENGTH):
            starts -= self.columns[starts - 1] != _BOUNDARY
            ends += self.columns[ends - 1] != _BOUNDARY
        split_points = np.flatnonzero(ambiguous[1:] >= ends[:-1])
        return np.append(starts[:1], starts[split_points + 1]), np.append(
            ends[split_points], ends[-1:]
        )


def _extract_clean_ngrams(texts: Texts) -> RaggedArray:
    """Pack each symbol and its preceding in-word context into an integer, skipping n-grams that may be obfuscated."""
    lattice = Lattice(texts)
    symbols = np.where(
        lattice.columns < _STRETCHED,
        lattice.columns % _ALPHABET_SIZE,
        np.uint64(_INVALID_NGRAM),
    )
    ngrams = symbols
    multipliers = (lattice.columns != _BOUNDARY) * np.uint64(_ALPHABET_SIZE)
    for _ in range(_CONTEXT_LENGTH):
        ngrams = np.minimum(np.roll(ngrams * multipliers, 1) + symbols, _INVALID_NGRAM)
    return RaggedArray(ngrams, lattice.starts).where(
        (ngrams > 0) & (ngrams < _INVALID_NGRAM)
    )


def _build_log_prob_table(
    ngrams: np.ndarray, length: int, probs: np.ndarray
) -> dict[bytes, float]:
    symbols = (
        ngrams[:, None] // _ALPHABET_SIZE ** np.arange(length)[::-1] % _ALPHABET_SIZE
    ).astype(np.uint8)
    return dict(zip(map(np.ndarray.tobytes, symbols), np.log(probs).tolist()))


class SpellingModel:
    """A character n-gram model of a word's next symbol, with Witten-Bell interpolation across all context lengths."""

    WORD_START = bytes(_CONTEXT_LENGTH)

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._grams, self._counts = ngrams, counts

    @cached_property
    def _tables(self) -> tuple[dict[bytes, float], dict[bytes, float]]:
        """The log probability of each known n-gram's last symbol, and the log backoff weight of each context."""
        log_probs = {b"": -math.log(_ALPHABET_SIZE)}
        backoff_weights = {}
        lower_order_ngrams = np.zeros(1, np.int64)
        probs = np.full(1, 1 / _ALPHABET_SIZE)
        for length in range(_CONTEXT_LENGTH + 1) if len(self._grams) else ():
            ngrams, ngram_idx = np.unique(
                self._grams % _ALPHABET_SIZE ** (length + 1), return_inverse=True
            )
            # Normalize by the rarest n-gram's count so that smoothing is independent of corpus size.
            counts = np.bincount(ngram_idx, self._counts) / self._counts.min()
            contexts, context_idx, n_successors = np.unique(
                ngrams // _ALPHABET_SIZE, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts) + n_successors
            lower_order_probs = probs[
                np.searchsorted(lower_order_ngrams, ngrams % _ALPHABET_SIZE**length)
            ]
            lower_order_ngrams = ngrams
            probs = (counts + n_successors[context_idx] * lower_order_probs) / totals[
                context_idx
            ]
            log_probs |= _build_log_prob_table(ngrams, length + 1, probs)
            backoff_weights |= _build_log_prob_table(
                contexts, length, n_successors / totals
            )
        # Treat consecutive word boundaries as a single boundary.
        log_probs[bytes(_CONTEXT_LENGTH + 1)] = 0.0
        return log_probs, backoff_weights

    def step(self, context: bytes, symbol: int) -> tuple[float, bytes]:
        """Return the symbol's log probability given ``context``, and the next context, truncated to a known suffix."""
        log_probs, backoff_weights = self._tables
        ngram = context + symbol.to_bytes()
        total_backoff = 0.0
        while ngram not in log_probs:
            total_backoff += backoff_weights.get(ngram[:-1], 0.0)
            ngram = ngram[1:]
        return total_backoff + log_probs[ngram], (
            ngram[-_CONTEXT_LENGTH:] if symbol else self.WORD_START
        )


class Decoder:
    """A Viterbi decoder that deobfuscates texts using a spelling model."""

    def __init__(self, spelling: SpellingModel):
        self.spelling = spelling
        self._remembered: dict[bytes, bytes] = {}

    def best_edits(self, columns: bytes) -> bytes:
        """Return the edit for each column on the most likely path. Ties are broken in favor of the earlier candidate."""
        paths: dict[bytes, tuple[float, tuple | None]] = {
            SpellingModel.WORD_START: (0.0, None)
        }
        for column in columns:
            prev_paths, paths = paths, {}
            for symbol, edit, prob in readings(column):
                channel_log_prob = math.log(prob)
                for context, (score, backpointer) in prev_paths.items():
                    model_log_prob, context = (
                        (0, context)
                        if symbol is None
                        else self.spelling.step(context, symbol)
                    )
                    score += channel_log_prob + model_log_prob
                    if context not in paths or score > paths[context][0]:
                        paths[context] = score, (edit, backpointer)
        edits, (_, backpointer) = bytearray(), max(
            paths.values(), key=lambda path: path[0]
        )
        while backpointer:
            edit, backpointer = backpointer
            edits.append(edit)
        return bytes(edits[::-1])

    def _learn(self, columns: bytes) -> bytes:
        edits = self.best_edits(columns)
        if len(self._remembered) >= _MOST_REMEMBERED:
            self._remembered.clear()
        if len(columns) <= _LONGEST_REMEMBERED:
            self._remembered[columns] = edits
        return edits

    def restore(self, texts: Texts) -> Texts:
        """Return the most likely original texts, in lower case."""
        lattice = Lattice(texts)
        starts, ends = lattice.stretches()
        columns = lattice.columns.tobytes()
        segments = (
            columns[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        segment_edits = [
            self._remembered.get(segment) or self._learn(segment)
            for segment in segments
        ]
        edits = np.frombuffer(b"".join(segment_edits), np.uint8)
        positions = concat_ranges(starts, ends - starts)
        code_points = lattice.codes.copy()
        dropped = positions[edits == _DROP]
        code_points[positions[edits > _DROP]] = edits[edits > _DROP]
        restored = np.delete(code_points, dropped).tobytes().decode("utf-32-le")
        bounds = (lattice.starts - np.searchsorted(dropped, lattice.starts)).tolist()
        return [restored[start : end - 1].encode() for start, end in pairwise(bounds)]


def fit_decoder(documents: DataFrame) -> Decoder:
    """Fit a decoder on all texts, excluding potentially obfuscated characters so the model does not learn them."""
    counts_df = materialize(count_keys(documents, _extract_clean_ngrams, lit(False)))
    common_ngrams = counts_df.where(
        col("total")
        > counts_df.agg(F.sum("total") / MODEL_MIN_FREQUENCY_DIVISOR).scalar()
    ).toArrow()
    return Decoder(
        SpellingModel(
            common_ngrams["key"].to_numpy(), common_ngrams["total"].to_numpy()
        )
    )


def deobfuscate_texts(documents: DataFrame, decoder: Decoder) -> DataFrame:
    """Return each row's ``doc_id`` and its lower-cased, deobfuscated text as ``restored``."""
    decoder_bc = documents.sparkSession.sparkContext.broadcast(decoder)
    restored_df = with_derived_columns(
        documents.select("doc_id", "text"),
        lambda texts: [decoder_bc.value.restore(texts)],
        "restored string",
    )
    return restored_df.drop("text")
