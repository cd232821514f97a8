"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of every window, so two texts that
share a window share a fingerprint at the same offset in it. Each fingerprint stores its context words. After the
join, each candidate match is extended over that context and kept if it reaches the window length, which gives
exact results without shuffling any text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)

from gondola.functions.binding import let
from gondola.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from gondola.llm.corpus import DOC_KEY, select_key_and_text, anti_join_documents
from gondola.llm.tasks import Columns, Texts, with_derived_columns
from gondola.llm.words import (
    ALPHANUMERIC_UNCASED,
    WordSpans,
    hash_ngrams,
    count_remaining_words,
)
from gondola.operators.execution import materialize

# Benchmark fingerprints are recorded in a bitmap of 2**PREFILTER_BITS bits, which filters out nearly all
# fingerprints of clean text before the join. An oversized benchmark only raises the false positive rate.
PREFILTER_BITS = 26

_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: bigint, span: int, position: bigint, before: array<bigint>, after: array<bigint>>>"""


def _kgram_size(span: int | np.ndarray) -> int | np.ndarray:
    return (span + 1) // 2


def winnow(words: RaggedArray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and fingerprints of the minimum-hash k-grams in each window of ``span`` words, keeping ties."""
    kgram_hashes = hash_ngrams(words.values, _kgram_size(span))
    width = span - _kgram_size(span) + 1
    n_windows = max(len(kgram_hashes) - width + 1, 0)
    min_hashes = reduce(
        np.minimum,
        (kgram_hashes[offset : offset + n_windows] for offset in range(width)),
    )
    within_text = count_remaining_words(words)[:n_windows] >= span
    is_selected = np.zeros(len(kgram_hashes), bool)
    for offset in range(width):
        is_selected[offset : offset + n_windows] |= (
            kgram_hashes[offset : offset + n_windows] == min_hashes
        ) & within_text
    positions = np.flatnonzero(is_selected)
    return positions, (kgram_hashes[positions] + np.uint64(span)).view(np.int64)


def _with_context_words(
    words: RaggedArray, selections: Sequence[tuple[int, np.ndarray, np.ndarray]]
) -> pa.ListArray:
    """Group the selected fingerprints by text and attach the words a window can cover on each side, nearest first."""
    spans = np.concatenate(
        [np.full(len(positions), span) for span, positions, _ in selections]
    )
    positions, fingerprints = (
        np.concatenate([selection[i] for selection in selections]) for i in (1, 2)
    )
    order = np.argsort(positions, kind="stable")
    spans, positions, fingerprints = spans[order], positions[order], fingerprints[order]
    text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
    ends = positions + _kgram_size(spans)
    max_context = spans - _kgram_size(spans)
    n_before = np.minimum(max_context, positions - words.bounds[text_idx])
    n_after = np.minimum(max_context, words.bounds[text_idx + 1] - ends)
    fields = {
        "fingerprint": fingerprints,
        "span": spans.astype(np.int32),
        "position": positions - words.bounds[text_idx],
        "before": RaggedArray(
            words.values[-concat_ranges(1 - positions, n_before)],
            sizes_to_offsets(n_before),
        ).to_arrow(),
        "after": RaggedArray(
            words.values[concat_ranges(ends, n_after)], sizes_to_offsets(n_after)
        ).to_arrow(),
    }
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds),
        pa.record_batch(fields).to_struct_array(),
    )


def _benchmark_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct fingerprints. ``span`` is ``window``, or the item's word count if that is smaller."""

    def compute_fingerprints(texts: Texts) -> Columns:
        words = WordSpans(texts, ALPHANUMERIC_UNCASED).hashes()
        spans = np.clip(words.sizes, 1, window)
        selections = []
        for span in set(spans.tolist()):
            positions, fingerprints = winnow(words, span)
            matches_span = np.repeat(spans == span, words.sizes)[positions]
            selections.append(
                (span, positions[matches_span], fingerprints[matches_span])
            )
        return [_with_context_words(words, selections)]

    items_df = with_derived_columns(
        benchmark.select("item_id", "text"),
        compute_fingerprints,
        f"prints {_FINGERPRINTS_SCHEMA}",
    )
    fingerprints_df = (
        items_df.select("item_id", inline("prints")).drop("position").distinct()
    )
    return materialize(
        fingerprints_df.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        )
    )


def _document_fingerprints(
    documents: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Return each document's unique ``row`` ID, ``n_words`` and the fingerprints (``prints``) that pass the prefilter."""
    bit_index = col("fingerprint").bitwiseAND((1 << PREFILTER_BITS) - 1)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    cell_masks = (
        items_df.groupBy(shiftright(bit_index, 6).alias("cell"))
        .agg(bit_or(mask).alias("mask"))
        .toArrow()
    )
    prefilter = np.zeros(1 << PREFILTER_BITS - 6, np.int64)
    prefilter[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    prefilter_bc = documents.sparkSession.sparkContext.broadcast(prefilter)
    spans = {window, *items_df.agg(collect_set("span")).first()[0]}

    def compute_fingerprints(texts: Texts) -> Columns:
        words = WordSpans(texts, ALPHANUMERIC_UNCASED).hashes()
        bitmap = prefilter_bc.value
        selections = []
        for span in spans:
            positions, fingerprints = winnow(words, span)
            is_candidate = (
                bitmap[fingerprints >> 6 & len(bitmap) - 1] >> (fingerprints & 63) & 1
                == 1
            )
            selections.append(
                (span, positions[is_candidate], fingerprints[is_candidate])
            )
        return words.sizes, _with_context_words(words, selections)

    docs_df = with_derived_columns(
        select_key_and_text(documents),
        compute_fingerprints,
        f"n_words bigint, prints {_FINGERPRINTS_SCHEMA}",
    ).drop("text")
    return materialize(docs_df.withColumn("row", monotonically_increasing_id()))


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    matches = zip_with(
        left_col, right_col, lambda left, right: coalesce(left == right, lit(False))
    )
    return array_position(array_append(matches, False), False) - 1


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(
        sorted_bounds, lambda bounds: merge_intervals(bounds["starts"], bounds["ends"])
    )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's ``n_words``, the word ``spans`` it shares with ``benchmark`` items, and their ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Spans are half-open intervals
    from ``start`` to ``end``. They cover every occurrence of ``window`` consecutive words of an item, or of the whole
    item if it is shorter. Items without words match nothing. Items with a null ID produce spans but are omitted from
    ``item_ids``, which is deduplicated.
    """
    items_df = _benchmark_fingerprints(benchmark, window)
    docs_df = _document_fingerprints(documents, items_df, window)
    candidates_df = docs_df.select("row", inline("prints")).join(
        items_df, ["fingerprint", "span"]
    )
    matches_df = candidates_df.select(
        "row",
        "item_id",
        "span",
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (
            col("position")
            + ceil(col("span") / 2)
            + _common_prefix_length("after", "item_after")
        ).alias("end"),
    ).where(col("end") - col("start") >= col("span"))
    overlaps_df = matches_df.groupBy("row").agg(
        _merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    overlap_cols = [
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    ]
    return docs_df.join(overlaps_df, "row", "left").select(
        *DOC_KEY, "n_words", *overlap_cols
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents in which ``find_benchmark_overlaps`` finds an overlap and return the rest unchanged."""
    return anti_join_documents(
        documents,
        find_benchmark_overlaps(documents, benchmark, window).where(size("spans") > 0),
    )
