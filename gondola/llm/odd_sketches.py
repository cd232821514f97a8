"""MinHash signatures of shingle sets, encoded as LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash value. Values shared by two sets cancel when their sketches are XORed, so
the result reflects only the few values that differ. This makes even a small sketch accurate at high similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from gondola.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    distinct,
    mix64,
)
from gondola.llm.tasks import Columns, Texts
from gondola.llm.words import WHITESPACE_UNCASED, WordSpans, hash_ngrams

NUM_MINHASHES = 512
SKETCH_BITS = 1024
MAX_BAND_WIDTH = 6
# False negative rate for a pair exactly at the threshold. Applies separately to LSH banding and to the sketch filter.
MISS_RATE = 1e-6

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, parity binary"
)

_SEEDS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def build_shingle_sets(texts: Texts, shingle_words: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` forms one shingle."""
    words = WordSpans(texts, WHITESPACE_UNCASED).hashes()
    ngram_hashes = hash_ngrams(words.values, shingle_words)

    def get_shingles(start: int, n_words: int) -> np.ndarray:
        if n_words >= shingle_words:
            return distinct(ngram_hashes[start : start + n_words - shingle_words + 1])
        return hash_ngrams(words.values[start : start + n_words], max(n_words, 1))

    return RaggedArray.of(
        list(map(get_shingles, words.bounds.tolist(), words.sizes.tolist()))
    )


def compute_minhashes(shingle_sets: RaggedArray) -> np.ndarray:
    """Return one MinHash signature per set. Two sets match at a position with probability equal to their Jaccard similarity."""
    shingles = shingle_sets.values.astype(np.uint32)
    non_empty_idx = np.flatnonzero(shingle_sets.sizes)
    starts = shingle_sets.bounds[non_empty_idx]
    permuted = np.empty_like(shingles)
    minhashes = np.zeros((NUM_MINHASHES, len(shingle_sets)), np.uint32)
    for i, multiplier in enumerate(_SEEDS.astype(np.uint32) | 1):
        minhashes[i, non_empty_idx] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return mix64(np.ascontiguousarray(minhashes.T) + _SEEDS)


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return one row of 64-bit words per signature. A bit is set if an odd number of MinHash values map to it."""
    bit_indices = (signatures % SKETCH_BITS).view(np.int64) + np.arange(
        len(signatures)
    )[:, None] * SKETCH_BITS
    is_odd = (
        np.bincount(bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS) & 1
        == 1
    )
    return np.packbits(is_odd).view(np.uint64).reshape(len(signatures), -1)


def _similarity_from_popcount(popcount: np.ndarray) -> np.ndarray:
    return 1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(
        np.maximum(1 - 2 * popcount / SKETCH_BITS, 1 / SKETCH_BITS)
    )


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the popcount of two XORed sketches."""
    return _similarity_from_popcount(np.bitwise_count(left ^ right).sum(axis=-1))


def _estimate_lower_bound(similarity: float) -> float:
    """Return the ``MISS_RATE`` quantile of the estimate for pairs with this similarity, using its exact distribution."""
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
            pmf * set_bit_fraction, -1
        )

    pmf = (set_bit_fraction == 0).astype(float)
    for _ in range(NUM_MINHASHES):
        pmf = similarity * pmf + (1 - similarity) * apply_bit_flip(apply_bit_flip(pmf))
    return float(
        _similarity_from_popcount(np.searchsorted(np.cumsum(pmf), 1 - MISS_RATE) + 0.5)
    )


@dataclass(frozen=True)
class Sketcher:
    """Sketches and compares texts for a given similarity threshold."""

    threshold: Fraction
    shingle_words: int
    bands: int
    band_width: int
    lowest_estimate: float

    @classmethod
    def for_threshold(cls, similarity: float, shingle_words: int) -> Sketcher:
        """Create a sketcher with the widest LSH bands that meet ``MISS_RATE`` within ``NUM_MINHASHES`` hashes."""
        if not 0.1 <= similarity <= 1:
            raise ValueError("similarity must be between 0.1 and 1")

        def required_bands(width: int) -> int:
            return math.ceil(
                math.log(MISS_RATE) / math.log(max(1 - similarity**width, MISS_RATE))
            )

        width = max(
            width
            for width in range(1, MAX_BAND_WIDTH + 1)
            if width * required_bands(width) <= NUM_MINHASHES
        )
        threshold = Fraction(similarity).limit_denominator(10_000)
        return cls(
            threshold,
            shingle_words,
            required_bands(width),
            width,
            _estimate_lower_bound(similarity),
        )

    def sketch(self, texts: Texts) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. Identical shingle sets have the same 128-bit fingerprint."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        fingerprints = np.column_stack(
            [
                shingle_sets.reduce(np.add),
                RaggedArray(mix64(shingle_sets.values), shingle_sets.bounds).reduce(
                    np.add
                ),
            ]
        )
        signatures = compute_minhashes(shingle_sets)
        band_keys = (
            signatures[:, : self.bands * self.band_width]
            .reshape(-1, self.band_width)
            .sum(axis=1)
        )
        bands = RaggedArray(
            band_keys, sizes_to_offsets([self.bands] * len(shingle_sets))
        ).to_arrow()
        return (
            shingle_sets.sizes,
            list(map(bytes, fingerprints)),
            bands,
            list(map(bytes, compute_odd_sketches(signatures))),
        )

    def reaches_threshold(
        self, numerator: np.ndarray | int, denominator: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether ``numerator / denominator`` is at least the threshold, using exact arithmetic."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty shingle sets reaches the threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self.reaches_threshold(
            intersection_size, len(left) + len(right) - intersection_size
        )
