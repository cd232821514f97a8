"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each of the 255 possible decisions has its own tree, which branches
on the preceding bytes, most recent first. Every node computes a Krichevsky-Trofimov (KT) estimate from its training
counts, and the estimates along a path are weighted by how well each depth fits the training text.

The model is unpruned and stays distributed. Spark counts the corpus's n-grams (a byte plus its context) and
evaluates the subtrees under each two-byte context independently. Only the top two levels are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, xxhash64

from gondola.llm.arrays import RaggedArray, sizes_to_offsets, run_offsets
from gondola.llm.corpus import DOC_KEY
from gondola.llm.counting import count_keys, sum_weights
from gondola.llm.tasks import Columns, Texts, map_groups
from gondola.llm.words import sliding_uint64_view
from gondola.operators.execution import materialize

# Sentinel bytes that never occur in UTF-8: START pads the initial context and END terminates a text.
START, END = b"\xfe", b"\xff"

GRAMS_PER_TASK = 50_000
_SUBTREE_ROOT_DEPTH = 2


def _grams(texts: Texts, depth: int) -> RaggedArray:
    """Pack each byte, including END, into an integer: the byte in the high bits, then its context, most recent first."""
    data = b"".join(START * depth + text + END for text in texts).lower()
    is_encoded = np.frombuffer(data, np.uint8)[depth:] != START[0]
    ngrams = sliding_uint64_view(data + bytes(7 - depth)) & np.uint64(
        (1 << 8 * depth + 8) - 1
    )
    return RaggedArray(
        ngrams[is_encoded], sizes_to_offsets([len(text) + 1 for text in texts])
    )


def _log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
    values, inverse = np.unique(counts, return_inverse=True)
    return np.array([math.lgamma(value + shift) for value in values.tolist()])[inverse]


@dataclass(frozen=True)
class _Level:
    """The sorted nodes at one tree depth. A node ID packs its binary decision followed by its context.

    ``split`` is the log probability that a node's children assign to its training bits. It is None for leaves.
    """

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    split: np.ndarray | None = None

    @classmethod
    def summing(cls, depth: int, nodes: np.ndarray, *columns: np.ndarray) -> _Level:
        starts = run_offsets(nodes)[:-1]
        return cls(
            depth,
            nodes[starts],
            *(np.add.reduceat(column, starts) for column in columns),
        )

    @cached_property
    def estimated(self) -> np.ndarray:
        """The log Krichevsky-Trofimov probability of each node's training bits."""
        log_numerator = _log_gamma(self.zeros, 0.5) + _log_gamma(self.ones, 0.5)
        return (
            log_numerator - _log_gamma(self.zeros + self.ones, 1) - 2 * math.lgamma(0.5)
        )

    @cached_property
    def weighted(self) -> np.ndarray:
        return (
            self.estimated
            if self.split is None
            else np.logaddexp(self.estimated, self.split) - math.log(2)
        )

    def parents(self) -> _Level:
        return _Level.summing(
            self.depth - 1, self.nodes >> 8, self.zeros, self.ones, self.weighted
        )

    def mixed(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with the probability from the child level."""
        indices = np.searchsorted(self.nodes, nodes)
        kt_probs = (np.where(bits, self.ones[indices], self.zeros[indices]) + 0.5) / (
            self.zeros + self.ones + 1
        )[indices]
        if self.split is None:
            return kt_probs
        kt_weight = np.exp(-np.logaddexp(0, self.split - self.estimated))[indices]
        return kt_weight * kt_probs + (1 - kt_weight) * child_probs


class _Subtrees:
    """The binary decisions in the n-grams of a group of two-byte contexts, sorted by leaf node."""

    def __init__(self, ngram_counts: pa.Table, depth: int):
        ngrams = ngram_counts["key"].to_numpy().view(np.uint64)[:, None]
        path = (ngrams >> 8 * depth | 256) >> np.arange(8, dtype=np.uint64)
        leaves = (path >> 1 << 8 * depth | ngrams & (1 << 8 * depth) - 1).ravel()
        order = np.argsort(leaves)
        self.depth = depth
        self.leaves = leaves[order]
        self.gram = order // 8
        self.bits = (path & 1).astype(bool).ravel()[order]
        self.trained = ngram_counts["marked"].to_numpy()[self.gram]

    def levels(self) -> Iterator[_Level]:
        """Yield the levels from the leaves up to the subtree roots."""
        level = _Level.summing(
            self.depth, self.leaves, self.trained * ~self.bits, self.trained * self.bits
        )
        yield level
        while level.depth > _SUBTREE_ROOT_DEPTH:
            yield (level := level.parents())

    def code_lengths(self, top_levels: list[_Level]) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's byte given its context."""
        probs = None
        for level in chain(self.levels(), top_levels):
            probs = level.mixed(
                self.leaves >> 8 * (self.depth - level.depth), self.bits, probs
            )
        return np.bincount(self.gram, -np.log2(probs))


def _build_top_levels(ngrams_df: DataFrame, depth: int) -> list[_Level]:
    """Build the levels at depths one and zero on the driver. They have at most 255 * 257 nodes."""

    def aggregate_subtrees(ngram_counts: pa.Table) -> Columns:
        *_, roots = _Subtrees(ngram_counts, depth).levels()
        parent_level = roots.parents()
        return (
            parent_level.nodes.view(np.int64),
            parent_level.zeros,
            parent_level.ones,
            parent_level.split,
        )

    partial_sums_df = map_groups(
        ngrams_df,
        ["part"],
        aggregate_subtrees,
        "node bigint, zeros bigint, ones bigint, split double",
    )
    node_totals = (
        partial_sums_df.groupBy("node")
        .sum("zeros", "ones", "split")
        .toArrow()
        .sort_by("node")
    )
    nodes, *columns = (column.to_numpy() for column in node_totals.columns)
    level_one = _Level(1, nodes.view(np.uint64), *columns)
    return [level_one, level_one.parents()]


def compute_context_tree_scores(
    documents: DataFrame, is_training: Column, depth: int = 5
) -> DataFrame:
    """Return ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability`` for each row.

    The model is trained on the rows where ``is_training`` is true and uses ``depth`` bytes of context. It encodes
    the UTF-8 bytes with A-Z lower-cased, followed by an end symbol. The end symbol counts as a byte, so empty texts
    also get a score. Without training rows, every byte costs eight bits.
    """
    if not _SUBTREE_ROOT_DEPTH <= depth <= 7:
        raise ValueError(f"depth must be between {_SUBTREE_ROOT_DEPTH} and 7")
    extract_ngrams = partial(_grams, depth=depth)
    ngrams_df = materialize(count_keys(documents, extract_ngrams, is_training))
    n_distinct, occurrences = ngrams_df.agg(count("*"), F.sum("total")).first()
    root_context = shiftright("key", 8 * (depth - _SUBTREE_ROOT_DEPTH)).bitwiseAND(
        0xFFFF
    )
    ngrams_df = ngrams_df.withColumn(
        "part", pmod(xxhash64(root_context), lit(n_distinct // GRAMS_PER_TASK + 1))
    )
    top_levels = _build_top_levels(ngrams_df, depth)

    def compute_code_lengths(ngram_counts: pa.Table) -> Columns:
        return (
            ngram_counts["key"].to_numpy(),
            ngram_counts["total"].to_numpy(),
            _Subtrees(ngram_counts, depth).code_lengths(top_levels),
        )

    code_lengths_df = materialize(
        map_groups(
            ngrams_df,
            ["part"],
            compute_code_lengths,
            "key bigint, total bigint, bits double",
        )
    )
    return sum_weights(
        documents, extract_ngrams, code_lengths_df, occurrences or 0
    ).select(
        *DOC_KEY,
        col("n_keys").alias("n_bytes"),
        "bits",
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
        (col("bits") * -math.log10(2)).alias("log10_probability"),
    )
