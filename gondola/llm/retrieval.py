"""Top-k BM25 neighbour search over the whole corpus, for one block of seed documents at a time.

Each shard scores every seed and returns its top candidates. The merged ranking for a seed is exact down to the
highest score that any shard cut off.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gondola.llm.arrays import RaggedArray, concat_ranges
from gondola.llm.bm25 import CODEC, QueryPostings, QueryBlock, ShardIndex
from gondola.llm.tasks import Columns, map_batches, map_groups
from gondola.operators.execution import materialize

# Approximate number of candidates fetched per block, so blocks with fewer seeds get longer rankings.
CANDIDATES_PER_BLOCK = 1 << 21

_SCORES_PER_BATCH = 1 << 21
_TEXTS_AT_ONCE = 1024
_SEEDS_PER_MERGE = 128
# Number of leading bits used to range-partition the seeds' terms.
_RANGE_BITS = 4
_CANDIDATE_DTYPE = np.dtype([("score", np.float64), ("number", np.int64)])


class IndexShard(NamedTuple):
    """The index of ``count`` consecutively numbered documents, starting at ``first``."""

    first: int
    count: int
    index: ShardIndex


class Ranking(NamedTuple):
    """A seed's top neighbours in rank order, and whether they include every document that shares a term with it."""

    numbers: np.ndarray
    is_complete: bool


def _top_k_lower_bound(scores: np.ndarray, depth: int) -> np.ndarray:
    """Return a lower bound on each column's ``depth``-th highest score, or zero if there are too few rows.

    To keep this cheap, the bound is selected from the maxima of small row groups rather than from all rows.
    """
    if len(scores) < depth:
        return np.zeros(scores.shape[1])
    group_size = max(len(scores) // (4 * depth), 1)
    group_maxima = (
        scores[: len(scores) // group_size * group_size]
        .reshape(-1, group_size, scores.shape[1])
        .max(axis=1)
    )
    return np.partition(group_maxima, -depth, axis=0)[-depth]


def _best_of(
    shard: IndexShard, queries: QueryBlock, texts: np.ndarray, depth: int
) -> np.ndarray:
    """Return each query's top ``depth`` texts by descending score, with ties in input order. Padding scores zero."""
    scores, doc_numbers = np.zeros((queries.count, depth)), np.zeros(
        (queries.count, depth), np.int64
    )
    batches = np.array_split(
        texts,
        math.ceil(len(texts) / min(_TEXTS_AT_ONCE, _SCORES_PER_BATCH // queries.count)),
    )
    for batch, batch_scores in zip(batches, shard.index.block_scores(queries, batches)):
        thresholds = np.maximum(
            np.nextafter(scores[:, -1], np.inf), _top_k_lower_bound(batch_scores, depth)
        )
        rows, query_ids = np.divmod(
            np.flatnonzero(batch_scores >= thresholds), queries.count
        )
        query_ids, rows = np.divmod(np.sort(query_ids * len(batch) + rows), len(batch))
        counts = np.bincount(query_ids, minlength=queries.count)
        scores, doc_numbers = (
            np.pad(array, [(0, 0), (0, counts.max())])
            for array in (scores, doc_numbers)
        )
        positions = query_ids, concat_ranges(depth, counts)
        scores[positions], doc_numbers[positions] = (
            batch_scores[rows, query_ids],
            shard.first + batch[rows],
        )
        top_indices = np.argsort(-scores, kind="stable")[:, :depth]
        scores, doc_numbers = np.take_along_axis(
            scores, top_indices, 1
        ), np.take_along_axis(doc_numbers, top_indices, 1)
    return np.rec.fromarrays([scores, doc_numbers], _CANDIDATE_DTYPE)


def _group_by_term(pairs: pa.Table, count: int) -> Columns:
    """Build the pickled :class:`QueryPostings` for one term range of ``count`` seeds."""
    terms, query_ids = (
        b"".join(pairs[name].to_pylist()) for name in ("terms", "askers")
    )
    postings = QueryPostings.of(
        np.frombuffer(terms, np.uint64), np.frombuffer(query_ids, np.uint32), count
    )
    return [pairs["range"][0].as_py()], [pickle.dumps(postings)]


def _merge_rankings(found: pa.Table, kind: np.dtype) -> Columns:
    """Merge per-shard candidates into rankings for a batch of seeds.

    Each shard's last candidate is used only as an upper bound on the scores that the shard cut off.
    """
    first_seed = found["first_seed"][0].as_py()
    depth = found["depth"][0].as_py()
    shard_buffers = found.sort_by("shard")["candidates"].to_pylist()
    candidates = np.stack(
        [
            np.frombuffer(buffer, _CANDIDATE_DTYPE).reshape(-1, depth)
            for buffer in shard_buffers
        ],
        axis=2,
    )
    cutoffs = candidates["score"][:, -1].max(axis=1)
    rankings = []
    for seed_candidates, cutoff in zip(candidates[:, :-1], cutoffs):
        confirmed = seed_candidates[
            (seed_candidates["score"] >= cutoff) & (seed_candidates["score"] > 0)
        ]
        top_indices = np.argsort(-confirmed["score"], kind="stable")[
            : found["wanted"][0].as_py()
        ]
        rankings.append(
            (
                confirmed["number"][top_indices].astype(kind).tobytes(),
                bool(cutoff == 0 and len(top_indices) == len(confirmed)),
            )
        )
    return first_seed + np.arange(len(rankings)), *zip(*rankings)


class CorpusIndex:
    """A materialized table of each ``shard`` and its pickled ``index``.

    ``bounds`` holds the first document number of each shard.
    """

    def __init__(self, shards: DataFrame, bounds: np.ndarray):
        self._context = shards.sparkSession.sparkContext
        self._shards = shards.select("shard", "index")
        self._bounds = bounds

    def _visit(
        self,
        shards: DataFrame,
        shard_fn: Callable[[IndexShard], Iterator[Columns]],
        schema: str,
    ) -> DataFrame:
        bounds = self._bounds.tolist()

        def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for shard_id, index in zip(batch["shard"].to_pylist(), batch["index"]):
                yield from shard_fn(
                    IndexShard(
                        bounds[shard_id],
                        bounds[shard_id + 1] - bounds[shard_id],
                        pickle.loads(index.as_buffer()),
                    )
                )

        return map_batches(shards, process_batch, schema)

    def keeping(self, keep_mask: np.ndarray) -> CorpusIndex:
        """Materialize a pruned index for searches whose seeds and eligible documents are all in ``keep_mask``."""
        mask_broadcast = self._context.broadcast(keep_mask)
        bounds = self._bounds

        def prune_shard(shard: IndexShard) -> Iterator[Columns]:
            if (
                shard_mask := mask_broadcast.value[
                    shard.first : shard.first + shard.count
                ]
            ).any():
                shard.index.keep(shard_mask)
                yield [np.searchsorted(bounds, shard.first, "right") - 1], [
                    pickle.dumps(shard.index)
                ]

        try:
            shards = materialize(
                self._visit(self._shards, prune_shard, "shard bigint, index binary"),
                compression=CODEC,
            )
        finally:
            mask_broadcast.destroy()
        return CorpusIndex(shards, bounds)

    def _queries(self, seeds: np.ndarray) -> QueryBlock:
        """Build queries from the sorted seeds. Executors group the terms, so each distinct term is collected once."""

        def emit_term_query_pairs(shard: IndexShard) -> Iterator[Columns]:
            start, end = np.searchsorted(
                seeds, [shard.first, shard.first + shard.count]
            )
            if start < end:
                terms = RaggedArray.of(
                    [
                        shard.index.terms_of(seed - shard.first)
                        for seed in seeds[start:end]
                    ]
                )
                columns = terms.values, (start + terms.owners).astype(np.uint32)
                range_masks = [
                    terms.values >> 64 - _RANGE_BITS == range_id
                    for range_id in range(1 << _RANGE_BITS)
                ]
                yield range(len(range_masks)), *(
                    [column[mask].tobytes() for mask in range_masks]
                    for column in columns
                )

        coalesced_df = self._shards.coalesce(self._context.defaultParallelism)
        pairs_df = self._visit(
            coalesced_df,
            emit_term_query_pairs,
            "range int, terms binary, askers binary",
        )
        postings_df = map_groups(
            pairs_df,
            ["range"],
            partial(_group_by_term, count=len(seeds)),
            "range int, asked binary",
        )
        return QueryBlock(
            [pickle.loads(row.asked) for row in sorted(postings_df.collect())],
            len(seeds),
        )

    def neighbours(
        self, seeds: Sequence[int], eligible_mask: np.ndarray
    ) -> dict[int, Ranking]:
        """Rank the eligible documents of all shards for each seed. A ranking is empty only if none shares a term."""
        seeds = np.unique(seeds)
        shard_sizes = np.diff(self._bounds)
        top_k = math.ceil(CANDIDATES_PER_BLOCK / len(seeds))
        number_dtype = np.min_scalar_type(self._bounds[-1])
        depth = (
            min(
                math.ceil(top_k / np.count_nonzero(shard_sizes)), int(shard_sizes.max())
            )
            + 1
        )
        search_broadcast = self._context.broadcast(
            (self._queries(seeds), eligible_mask)
        )

        def search_shard(shard: IndexShard) -> Iterator[Columns]:
            queries, is_eligible = search_broadcast.value
            if len(
                doc_indices := np.flatnonzero(
                    is_eligible[shard.first : shard.first + shard.count]
                )
            ):
                candidates = _best_of(shard, queries, doc_indices, depth)
                starts = range(0, queries.count, _SEEDS_PER_MERGE)
                constant_columns = (
                    [value] * len(starts) for value in (shard.first, depth, top_k)
                )
                yield starts, *constant_columns, [
                    candidates[start : start + _SEEDS_PER_MERGE].tobytes()
                    for start in starts
                ]

        # Do not coalesce here: the partitions would be skewed, and every block would wait for the largest one.
        candidates_schema = (
            "first_seed int, shard bigint, depth int, wanted int, candidates binary"
        )
        candidates_df = self._visit(self._shards, search_shard, candidates_schema)
        merge_fn = partial(_merge_rankings, kind=number_dtype)
        merged_schema = "seed bigint, numbers binary, complete boolean"
        try:
            merged_rows = map_groups(
                candidates_df, ["first_seed"], merge_fn, merged_schema
            ).collect()
        finally:
            search_broadcast.destroy()
        rankings = dict.fromkeys(seeds.tolist(), Ranking(np.empty(0, np.int64), True))
        for seed_index, doc_numbers, is_complete in merged_rows:
            rankings[int(seeds[seed_index])] = Ranking(
                np.frombuffer(doc_numbers, number_dtype), is_complete
            )
        return rankings
