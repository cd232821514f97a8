"""Pack related documents into training sequences using lexical retrieval (based on Zhao et al., 2024).

Each window starts with a seed document and is filled with the unused documents that BM25 ranks highest for that seed
across the corpus. A document that overflows is split, and its remainder seeds the next window. If a seed runs out of
neighbors, a new seed takes over. Only as many windows are opened as the token count requires, so the final remainders
are retrieved as neighbors.

Many chains of windows are built concurrently, so that one index scan serves a batch of seeds. If other chains have
used a window's candidates, it stays open and is queried again. Texts, tokens and postings stay on the executors,
while the driver holds two token counts per document. Scoring cost is O(seeds * documents).
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    rpad,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from gondola.llm.arrays import sizes_to_offsets
from gondola.llm.bm25 import (
    CODEC,
    DocumentFrequencies,
    ShardIndex,
    shard_corpus,
    decompress_texts,
)
from gondola.llm.retrieval import CorpusIndex, Ranking
from gondola.llm.tasks import Columns, iter_chunks, map_groups
from gondola.llm.tokens import Encoder
from gondola.operators.execution import empty_dataframe, materialize, union_all

# Limits per batch of seeds. The seed that crosses the token limit is included, and later seeds are deferred.
SEEDS_PER_BLOCK = 2048
TOKENS_PER_BLOCK = 1 << 24
# Target number of windows per chain. The number of chains is capped at SEEDS_PER_BLOCK.
WINDOWS_PER_CHAIN = 12
# Compact the index once used documents account for more than half of its tokens and more than this many tokens.
TOKENS_WORTH_DROPPING = 1 << 24

# A sequence id holds the chain number in its high bits and the position within the chain in this many low bits.
_SEQUENCE_BITS = 32
_PIECES_PER_BATCH = 1 << 19
_PIECES_PER_ARRAY = 1 << 12


class _Piece(NamedTuple):
    number: int
    length: int
    sequence_id: int
    offset: int


@dataclass
class _WindowChain:
    """State of a chain's current window: its id, remaining capacity, and the seed whose neighbors will fill it."""

    sequence_id: int
    room: int = 0
    seed: int | None = None


class _Packer:
    """Assigns tokens to windows. Documents are identified by number and count as unused until all tokens are placed."""

    def __init__(self, lengths: np.ndarray, window: int):
        self._lengths = lengths
        self._left = lengths.copy()
        self._window = window
        self._unopened = math.ceil(lengths.sum() / window)
        self._first_unused = self._fresh_seeds = 0

    def _fresh_seed(self) -> int | None:
        while (
            self._first_unused < len(self._left) and not self._left[self._first_unused]
        ):
            self._first_unused += 1
        return self._first_unused if self._first_unused < len(self._left) else None

    def _place(self, state: _WindowChain, doc_number: int) -> Iterator[_Piece]:
        while self._left[doc_number] and (state.room or self._unopened):
            if not state.room:
                state.sequence_id, state.room, state.seed = (
                    state.sequence_id + 1,
                    self._window,
                    doc_number,
                )
                self._unopened -= 1
            length = min(state.room, int(self._left[doc_number]))
            yield _Piece(
                doc_number, length, state.sequence_id, self._window - state.room
            )
            state.room -= length
            self._left[doc_number] -= length
        if not state.room:
            state.seed = None

    def _grow(
        self, state: _WindowChain, rankings: Mapping[int, Ranking]
    ) -> Iterator[_Piece]:
        """Extend a chain until its seed needs a new ranking. A chain left without a seed is finished."""
        while state.room or self._unopened:
            if state.seed is None:
                state.seed = self._fresh_seed()
                if state.seed is None:
                    return
                self._fresh_seeds += state.room > 0
                yield from self._place(state, state.seed)
                continue
            if state.seed not in rankings:
                return
            seed, (neighbors, is_complete) = state.seed, rankings[state.seed]
            for doc_number in neighbors[self._left[neighbors] > 0]:
                yield from self._place(state, int(doc_number))
                if state.seed != seed:
                    break
            else:
                if not is_complete:
                    return
                state.seed = None

    def fill_windows(self, index: CorpusIndex) -> Iterator[_Piece]:
        """Yield all pieces in the order they are assigned to windows."""
        n_chains = min(math.ceil(self._unopened / WINDOWS_PER_CHAIN), SEEDS_PER_BLOCK)
        chains, rankings = [
            _WindowChain((chain_id << _SEQUENCE_BITS) - 1)
            for chain_id in range(n_chains)
        ], {}
        indexed_tokens = self._lengths.sum()
        while True:
            for state in chains:
                yield from self._grow(state, rankings)
            chains, is_unused = [
                state for state in chains if state.seed is not None
            ], self._left > 0
            if not is_unused.any():
                return
            is_needed = is_unused.copy()
            is_needed[[state.seed for state in chains]] = True
            needed_tokens = self._lengths.sum(where=is_needed)
            if indexed_tokens - needed_tokens > max(
                needed_tokens, TOKENS_WORTH_DROPPING
            ):
                index = index.keeping(is_needed)
                indexed_tokens = needed_tokens
            # If neighbors keep running out, prefetch rankings for upcoming seeds to avoid one index scan per seed.
            prefetch_seeds, self._fresh_seeds = (
                np.flatnonzero(is_unused)[: 4 * self._fresh_seeds],
                0,
            )
            seeds = np.append([state.seed for state in chains], prefetch_seeds)[
                :SEEDS_PER_BLOCK
            ]
            seeds = seeds[
                sizes_to_offsets(self._lengths[seeds])[:-1] < TOKENS_PER_BLOCK
            ]
            rankings = index.neighbours(seeds, is_unused)
            chains = chains[len(seeds) :] + chains[: len(seeds)]


def _tokenize_and_index(
    documents: DataFrame, tokenizer_path: str, end_id: int, shard_bytes: int
) -> DataFrame:
    """Return each document's ``token_ids`` and its ``position`` within its ``shard``.

    The row at position zero also holds the shard's BM25 ``index`` and the ``lengths`` of its documents.
    """
    corpus = shard_corpus(documents, shard_bytes)
    encoder_and_stats_bc = documents.sparkSession.sparkContext.broadcast(
        (Encoder(tokenizer_path), corpus.statistics)
    )

    def process_shard(shard: pa.Table) -> Columns:
        encoder, common_term_stats = encoder_and_stats_bc.value
        statistics = common_term_stats.including(
            DocumentFrequencies.of(
                pc.list_flatten(shard["keys"]), pc.list_flatten(shard["totals"])
            )
        )
        shard = decompress_texts(shard.filter(shard["keys"].is_null()))
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        chunks = [
            chunk["text"].to_pylist() for chunk in iter_chunks(shard.to_batches())
        ]
        token_ids = [
            np.append(ids, end_id).astype("<u4")
            for texts in chunks
            for ids in encoder.encode(texts)
        ]
        index = ShardIndex(list(chain.from_iterable(chunks)), statistics)
        null_padding = [None] * (len(token_ids) - 1)
        return (
            shard["doc_id"].combine_chunks(),
            shard["shard"].combine_chunks(),
            np.arange(len(token_ids)),
            [ids.tobytes() for ids in token_ids],
            [pickle.dumps(index), *null_padding],
            [list(map(len, token_ids)), *null_padding],
        )

    sharded = union_all([corpus.rows, corpus.rare])
    columns_ddl = "shard bigint, position bigint, token_ids binary, index binary, lengths array<bigint>"
    id_type = sharded.schema["doc_id"].dataType.simpleString()
    return materialize(
        map_groups(
            sharded, ["shard"], process_shard, f"doc_id {id_type}, {columns_ddl}"
        ),
        compression=CODEC,
    )


def _stored(spark: SparkSession, pieces: Iterator[_Piece]) -> DataFrame:
    """Materialize the pieces as a DataFrame in batches. The driver sends arrays, which executors explode into rows."""
    schema = StructType.fromDDL(", ".join(f"{name} bigint" for name in _Piece._fields))
    batch_dfs = [empty_dataframe(spark, schema)]
    while len(
        batch := np.fromiter(islice(pieces, _PIECES_PER_BATCH), (np.int64, len(schema)))
    ):
        offsets = [*range(0, len(batch), _PIECES_PER_ARRAY), len(batch)]
        arrays = pa.table(
            [pa.ListArray.from_arrays(offsets, column) for column in batch.T],
            schema.names,
        )
        batch_dfs.append(
            materialize(
                spark.createDataFrame(arrays).select(inline(arrays_zip(*schema.names)))
            )
        )
    return union_all(batch_dfs)


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its tokens and their placement.

    Each document is tokenized and terminated with ``end_id``, so an empty document is just that id. Every token is in
    exactly one piece. The columns are ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id``, the ``offset`` in that sequence, and ``token_ids`` as little-endian unsigned 32-bit integers. A
    document's pieces are ordered by sequence id. Within a shard, neighbor ties are broken and new seeds are chosen by
    ascending ``doc_id``, nulls last. Duplicate rows are packed separately.
    """
    tokenized = _tokenize_and_index(documents, tokenizer_path, end_id, shard_bytes)
    shards = tokenized.where("position = 0")
    shard_metadata = (
        shards.select("shard", "lengths", size("lengths").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = sizes_to_offsets(
        np.bincount(
            shard_metadata["shard"].to_numpy(), shard_metadata["size"].to_numpy()
        ).astype(np.int64)
    )
    packer = _Packer(
        shard_metadata["lengths"].combine_chunks().flatten().to_numpy(), window
    )
    pieces = _stored(
        documents.sparkSession, packer.fill_windows(CorpusIndex(shards, shard_offsets))
    )

    piece_end = F.sum("length").over(
        Window.partitionBy("number").orderBy("sequence_id", "offset")
    )
    placements = pieces.withColumn("start", piece_end - col("length"))
    numbered_docs = tokenized.withColumn(
        "number", lit(shard_offsets)[col("shard").cast("int")] + col("position")
    )
    return numbered_docs.join(
        broadcast(placements) if pieces.count() <= _PIECES_PER_BATCH else placements,
        "number",
    ).select(
        "doc_id",
        "start",
        "length",
        (F.length("token_ids") / 4).cast("bigint").alias("doc_tokens"),
        "sequence_id",
        "offset",
        expr("substring(token_ids, int(4 * start + 1), int(4 * length))").alias(
            "token_ids"
        ),
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, window: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``token_ids`` padded to ``window`` and the unpadded ``n_tokens``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))["token_ids"]
    concatenated = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(concatenated, lit(4 * window), lit(padding_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        padded.alias("token_ids"), F.sum("length").alias("n_tokens")
    )
