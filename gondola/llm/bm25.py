"""A BM25 inverted index that is sharded by document, with corpus-wide term statistics.

A document's shard is derived from its anchor, a MinHash of its terms. Sharding only bounds the memory used by a
task: every query must search all shards, and scores are comparable across them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from gondola.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    distinct,
    delta_decode,
    concat_ranges,
    run_offsets,
    delta_encode,
)
from gondola.llm.counting import COMMON_ONE_IN, count_keys
from gondola.llm.tasks import ROW_BYTES, Columns, Texts, with_derived_columns, scan
from gondola.llm.words import ALPHANUMERIC_UNCASED, WordSpans
from gondola.operators.execution import materialize
from gondola.operators.joins import broadcast_if_small, lookup_join

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
# Longer words are more informative, so each byte up to this length doubles a word's chance of being the anchor.
ANCHOR_BYTES = 12
# Documents with the same anchor are co-located in buckets of about 1 / PARTS_PER_SHARD of a shard. Documents that
# share both anchors stay co-located up to MAX_GROUP_SHARE of a shard.
PARTS_PER_SHARD = 32
MAX_GROUP_SHARE = 0.25
# Shuffled texts and the stored index are on disk at the same time, so both use stronger compression than the default.
CODEC = "zstd"

_ANCHOR_SCHEMA = "anchor bigint, second bigint"
_COUNTS_SCHEMA = f"{_ANCHOR_SCHEMA}, texts bigint, terms bigint, bytes bigint"

# Weights are quantized to this step, so their sums are exact in any order and identical texts get identical scores.
_WEIGHT_STEP = 2.0**-30
# Dense matrix multiplication is faster for a term that matches more than 1 / _DENSE_ONE_IN of the query-text pairs.
_DENSE_ONE_IN = 45
# Only the _DENSE_TERMS most frequent query terms can use the dense path. All others are accumulated sparsely, in
# batches of about _PAIRS_AT_ONCE pairs.
_DENSE_TERMS = 4096
_PAIRS_AT_ONCE = 1 << 17
# A term's query ids are stored in rows of this width, which are copied whole. The last row is padded with dummy ids.
_QUERY_POSTINGS_PER_ROW = 16


def _search_sorted_terms(
    terms: np.ndarray, sorted_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's insertion point in ``sorted_terms``, and the indices of the terms that were found."""
    positions = np.searchsorted(sorted_terms, terms)
    in_bounds = np.flatnonzero(positions < len(sorted_terms))
    return positions, in_bounds[sorted_terms[positions[in_bounds]] == terms[in_bounds]]


def _extract_distinct_terms(texts: Texts) -> RaggedArray:
    return RaggedArray.of(
        [distinct(terms) for terms in WordSpans(texts, ALPHANUMERIC_UNCASED).hashes()]
    )


def _extract_terms_and_anchors(
    texts: Texts,
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's terms, its primary anchor and an independent secondary anchor."""
    words = WordSpans(texts, ALPHANUMERIC_UNCASED)
    terms = words.hashes()
    length_shifts = np.minimum(words.lengths, ANCHOR_BYTES).view(np.uint64)
    weighted_hashes = (
        RaggedArray(values >> length_shifts, terms.bounds)
        for values in (terms.values, terms.values * GOLDEN_GAMMA)
    )
    return terms, *(
        hashes.reduce(np.minimum).view(np.int64) for hashes in weighted_hashes
    )


def _anchor_and_compress(texts: Texts) -> Columns:
    """Return each text's anchors, compressed bytes and uncompressed size."""
    codec = pa.Codec(CODEC)
    return (
        *_extract_terms_and_anchors(texts)[1:],
        [codec.compress(text, asbytes=True) for text in texts],
        list(map(len, texts)),
    )


def decompress_texts(table: pa.Table) -> pa.Table:
    """Append the decompressed ``text`` column, as UTF-8 bytes, to rows of a :class:`ShardedCorpus`."""
    codec = pa.Codec(CODEC)
    payloads = zip(table["compressed"].to_pylist(), table["bytes"].to_pylist())
    texts = [
        codec.decompress(payload, size, asbytes=True) for payload, size in payloads
    ]
    return table.append_column("text", pa.array(texts, pa.large_binary()))


def _compute_text_counts(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield batches of ``_COUNTS_SCHEMA``, with one row per text holding its anchors and counts."""
    for chunk in chunks:
        texts = chunk["text"].to_pylist()
        terms, *anchors = _extract_terms_and_anchors(texts)
        yield *anchors, [1] * len(texts), terms.sizes, [
            len(text) + ROW_BYTES for text in texts
        ]


class DocumentFrequencies(NamedTuple):
    """Sorted ``terms`` and their corpus-wide document frequencies (``holders``)."""

    terms: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, keys: pa.ChunkedArray, totals: pa.ChunkedArray) -> DocumentFrequencies:
        """Build document frequencies from the columns returned by ``count_keys``."""
        terms = keys.to_numpy().view(np.uint64)
        order = np.argsort(terms)
        return cls(terms[order], totals.to_numpy()[order])


@dataclass(frozen=True)
class CorpusStatistics:
    """Document count, mean document length in terms, and document frequencies. Unlisted terms have frequency 1."""

    texts: int
    mean_length: float
    frequencies: tuple[DocumentFrequencies, ...]

    def including(self, rare_frequencies: DocumentFrequencies) -> CorpusStatistics:
        """Return a copy that also includes the frequencies of a shard's rare terms."""
        return replace(self, frequencies=(*self.frequencies, rare_frequencies))

    def holders(self, terms: np.ndarray) -> np.ndarray:
        """Return the document frequency of each term."""
        doc_freqs = np.ones(len(terms), np.int64)
        for lookup in self.frequencies:
            positions, found = _search_sorted_terms(terms, lookup.terms)
            doc_freqs[found] = lookup.holders[positions[found]]
        return doc_freqs


class ShardedCorpus(NamedTuple):
    """A corpus assigned to shards, together with its term statistics.

    ``rows`` has each document's ``doc_id``, ``compressed`` text, uncompressed size in ``bytes`` and ``shard``.
    ``statistics`` lists the common terms, whose number is bounded. The remaining terms that occur in more than one
    document are in ``rare``, which has their distinct ``keys`` and ``totals`` per ``shard``.
    """

    rows: DataFrame
    statistics: CorpusStatistics
    rare: DataFrame


def _extract_unlisted_terms(df: DataFrame, statistics: CorpusStatistics) -> DataFrame:
    """Return each row's ``row_hash``, its anchors, and the ``keys`` of its terms that are not in ``statistics``.

    A single UDF computes all of these, because a second would double the number of Python workers, which are
    long-lived and retain their memory.
    """
    broadcast_stats = df.sparkSession.sparkContext.broadcast(statistics)

    def extract_unlisted(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            words, *anchors = _extract_terms_and_anchors(chunk["text"].to_pylist())
            terms = RaggedArray.of([distinct(doc_words) for doc_words in words])
            yield chunk["row_hash"], *anchors, terms.where(
                broadcast_stats.value.holders(terms.values) == 1
            ).to_arrow()

    return scan(
        df.select("row_hash", "text"),
        extract_unlisted,
        f"row_hash bigint, {_ANCHOR_SCHEMA}, keys array<bigint>",
    )


def shard_corpus(documents: DataFrame, shard_bytes: int) -> ShardedCorpus:
    """Compute corpus statistics and partition the documents into shards of about ``shard_bytes``.

    Skewed anchors are salted with the secondary anchor. If that still leaves an oversized group, as happens with
    duplicates, they are salted with a hash of the id and text instead.
    """
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("texts", "terms", "bytes")
    ]
    anchor_counts = materialize(
        scan(documents.select("text"), _compute_text_counts, _COUNTS_SCHEMA)
        .groupBy("anchor", "second")
        .agg(*sums)
    )
    total_texts, total_terms, total_bytes = anchor_counts.agg(*sums).first()
    doc_freqs = count_keys(documents, _extract_distinct_terms, lit(False)).drop(
        "marked"
    )
    max_rare_freq = max(total_terms // COMMON_ONE_IN, 1)
    common_freqs = DocumentFrequencies.of(
        *doc_freqs.where(col("total") > max_rare_freq).toArrow().columns
    )

    skewed_anchors = anchor_counts.groupBy("anchor").agg(
        ceil(F.sum("bytes") * PARTS_PER_SHARD / shard_bytes).alias("parts"),
        (F.max("bytes") > MAX_GROUP_SHARE * shard_bytes).alias("by_id"),
    )
    skewed_anchors = broadcast_if_small(skewed_anchors.where("parts > 1"))
    salt = when(col("by_id"), col("row_hash")).otherwise(xxhash64("second"))
    shard = pmod(
        xxhash64("anchor", pmod(salt, col("parts"))),
        lit(total_bytes // shard_bytes + 1),
    )

    def with_shard(anchored_df: DataFrame) -> DataFrame:
        return lookup_join(anchored_df, skewed_anchors, ["anchor"], "left").withColumn(
            "shard", shard
        )

    statistics = CorpusStatistics(
        total_texts, max(total_terms, 1) / max(total_texts, 1), (common_freqs,)
    )
    hashed_df = documents.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("row_hash")
    )
    unlisted_df = with_shard(
        _extract_unlisted_terms(
            hashed_df if max_rare_freq > 1 else hashed_df.limit(0), statistics
        )
    )
    postings = unlisted_df.select("shard", explode("keys").alias("key"))
    # A term has one row per document, so its row count is its document frequency. Rare terms cannot skew the window.
    rare_freqs = (
        postings.withColumn("total", F.count("*").over(Window.partitionBy("key")))
        .where("total > 1")
        .distinct()
    )
    freq_entries = collect_list(struct("key", "total"))
    sharded_df = with_shard(
        with_derived_columns(
            hashed_df,
            _anchor_and_compress,
            f"{_ANCHOR_SCHEMA}, compressed binary, bytes bigint",
        )
    )
    return ShardedCorpus(
        sharded_df.select("doc_id", "compressed", "bytes", "shard"),
        statistics,
        rare_freqs.groupBy("shard").agg(
            freq_entries["key"].alias("keys"), freq_entries["total"].alias("totals")
        ),
    )


class QueryPostings(NamedTuple):
    """Sorted ``terms``, fixed-width rows of query ids grouped by term (``askers``), and rows per term (``sizes``)."""

    terms: np.ndarray
    sizes: np.ndarray
    askers: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, query_ids: np.ndarray, count: int) -> QueryPostings:
        """Group the distinct (term, query id) pairs of ``count`` queries by term. Padding ids start at ``count``."""
        order = np.argsort(terms)
        dtype = np.min_scalar_type(count + _QUERY_POSTINGS_PER_ROW)
        term_offsets = run_offsets(terms[order])
        row_counts = -(-np.diff(term_offsets) // _QUERY_POSTINGS_PER_ROW)
        rows = np.tile(
            np.arange(count, count + _QUERY_POSTINGS_PER_ROW, dtype=dtype),
            (row_counts.sum(), 1),
        )
        rows.reshape(-1)[
            concat_ranges(
                sizes_to_offsets(row_counts)[:-1] * _QUERY_POSTINGS_PER_ROW,
                np.diff(term_offsets),
            )
        ] = query_ids[order]
        return cls(terms[order[term_offsets[:-1]]], row_counts.astype(dtype), rows)


class QueryBlock:
    """An inverted index over ``count`` queries, each a set of terms. Its parts must cover ascending term ranges."""

    def __init__(self, parts: Sequence[QueryPostings], count: int):
        self.count = count
        self.terms, row_counts, query_ids = map(np.concatenate, zip(*parts))
        self.askers = RaggedArray(query_ids, sizes_to_offsets(row_counts))
        top_terms = np.argsort(row_counts, kind="stable")[-_DENSE_TERMS:]
        self.matrix = np.zeros((len(top_terms), count + _QUERY_POSTINGS_PER_ROW), bool)
        for row, term in zip(self.matrix, top_terms):
            row[self.askers[term]] = True
        self.matrix_rows = np.full(len(self.terms), -1, np.int16)
        self.matrix_rows[top_terms] = np.arange(len(top_terms))

    def add_weights(
        self,
        scores: np.ndarray,
        weights: RaggedArray,
        start_rows: np.ndarray,
        row_counts: np.ndarray,
    ) -> None:
        """Add each text's term weights to its row of ``scores``, in place.

        Each weight applies to the queries in ``row_counts`` posting rows starting at ``start_rows``. Texts are
        processed one at a time, so that the current row of scores stays in the L1 cache.
        """
        pair_offsets = (
            sizes_to_offsets(row_counts)[weights.bounds] * _QUERY_POSTINGS_PER_ROW
        )
        for start, end in pairwise(
            run_offsets(pair_offsets[1:] // _PAIRS_AT_ONCE).tolist()
        ):
            batch = slice(weights.bounds[start], weights.bounds[end])
            query_ids = self.askers.values.take(
                concat_ranges(start_rows[batch], row_counts[batch]), axis=0
            ).reshape(-1)
            pair_weights = weights.values[batch].repeat(
                row_counts[batch] * _QUERY_POSTINGS_PER_ROW
            )
            for row, (low, high) in zip(
                scores[start:end],
                pairwise(
                    (pair_offsets[start : end + 1] - pair_offsets[start]).tolist()
                ),
            ):
                row += np.bincount(
                    query_ids[low:high], pair_weights[low:high], len(row)
                )


class ShardIndex:
    """The postings of one shard's texts, with the statistics needed to compute their BM25 weights."""

    def __init__(self, texts: Texts, statistics: CorpusStatistics):
        words = WordSpans(texts, ALPHANUMERIC_UNCASED).hashes()
        self._terms, term_ids = np.unique(words.values, return_inverse=True)
        postings, term_freqs = np.unique(
            words.owners << 32 | term_ids, return_counts=True
        )
        offsets = np.searchsorted(postings, np.arange(len(texts) + 1) << 32)
        self._postings = RaggedArray(postings.astype(np.uint32), offsets)
        self._repeats = term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0)))
        self._damping = K1 * (1 - B + B * words.sizes / statistics.mean_length)
        doc_freqs, idf_codes = np.unique(
            statistics.holders(self._terms), return_inverse=True
        )
        # Dictionary-encode the IDF by document frequency, which takes less space than storing one IDF per term.
        self._kinds = idf_codes.astype(np.min_scalar_type(len(doc_freqs)))
        self._rarity = np.log1p(
            (statistics.texts - doc_freqs + 0.5) / (doc_freqs + 0.5)
        )

    def __getstate__(self) -> dict:
        postings = replace(self._postings, values=delta_encode(self._postings.values))
        return vars(self) | {"_terms": delta_encode(self._terms), "_postings": postings}

    def __setstate__(self, state: dict) -> None:
        postings = replace(
            state["_postings"], values=delta_decode(state["_postings"].values)
        )
        vars(self).update(
            state, _terms=delta_decode(state["_terms"]), _postings=postings
        )

    def keep(self, text_mask: np.ndarray) -> None:
        """Prune the postings of texts not in ``text_mask``, and any terms left unused. Other scores are unchanged."""
        posting_mask = text_mask.repeat(self._postings.sizes)
        postings = self._postings.where(posting_mask)
        term_mask = np.bincount(postings.values, minlength=len(self._terms)) > 0
        self._postings = replace(
            postings,
            values=sizes_to_offsets(term_mask).astype(np.uint32).take(postings.values),
        )
        self._repeats, self._terms, self._kinds = (
            self._repeats[posting_mask],
            self._terms[term_mask],
            self._kinds[term_mask],
        )

    def terms_of(self, text: int) -> np.ndarray:
        """Return the distinct terms of the text at the given index."""
        return self._terms[self._postings[text]]

    def scores(self, seed: int) -> np.ndarray:
        """Return every text's BM25 score, using the distinct terms of text ``seed`` as the query."""
        terms = self.terms_of(seed)
        query = QueryBlock([QueryPostings.of(terms, np.zeros_like(terms), 1)], 1)
        return next(self.block_scores(query, [np.arange(len(self._postings))]))[:, 0]

    def block_scores(
        self, queries: QueryBlock, groups: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield a BM25 score matrix for each group of texts, with one row per text and one column per query."""
        positions, matched = _search_sorted_terms(self._terms, queries.terms)
        start_rows = queries.askers.bounds[positions]
        row_counts = np.zeros_like(positions)
        matrix_rows = np.full_like(positions, -1)
        row_counts[matched], matrix_rows[matched] = (
            queries.askers.bounds[positions[matched] + 1] - start_rows[matched],
            queries.matrix_rows[positions[matched]],
        )
        idf = self._rarity[self._kinds]
        dense_candidates = np.flatnonzero(matrix_rows >= 0)
        for text_ids in groups:
            lengths = self._postings.sizes[text_ids]
            posting_ids = concat_ranges(self._postings.bounds[text_ids], lengths)
            term_ids = self._postings.values.take(posting_ids).astype(np.int64)
            term_freqs = self._repeats.take(posting_ids)
            weights = (
                idf.take(term_ids)
                * term_freqs
                * (K1 + 1)
                / (term_freqs + self._damping[text_ids].repeat(lengths))
            )
            weights = RaggedArray(
                np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP,
                sizes_to_offsets(lengths),
            )

            pair_counts = (
                _QUERY_POSTINGS_PER_ROW
                * row_counts[dense_candidates]
                * np.bincount(term_ids, minlength=len(positions))[dense_candidates]
            )
            dense_terms = dense_candidates[
                pair_counts * _DENSE_ONE_IN > len(text_ids) * queries.matrix.shape[1]
            ]
            columns = np.full(len(positions), -1, np.int16)
            columns[dense_terms] = np.arange(len(dense_terms))
            columns = columns.take(term_ids)
            sparse_row_counts = row_counts.take(term_ids)
            dense_postings = np.flatnonzero(columns >= 0)
            weight_matrix = np.zeros((len(text_ids), len(dense_terms)))
            (
                weight_matrix[weights.owners[dense_postings], columns[dense_postings]],
                sparse_row_counts[dense_postings],
            ) = (weights.values[dense_postings], 0)
            scores = weight_matrix @ queries.matrix[matrix_rows[dense_terms]].astype(
                float
            )
            queries.add_weights(
                scores, weights, start_rows.take(term_ids), sparse_row_counts
            )
            yield scores[:, : queries.count]
