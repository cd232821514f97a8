"""Count words or byte sequences across a corpus and sum their weights per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)

from gondola.llm.arrays import KeyIndex, RaggedArray, run_offsets
from gondola.llm.corpus import DOC_KEY, select_key_and_text
from gondola.llm.tasks import Columns, Texts, with_derived_columns, scan
from gondola.operators.execution import materialize

KeyExtractor = Callable[[Texts], RaggedArray]

# A task flushes its partial counts once it holds this many distinct keys.
KEYS_PER_TASK = 1 << 21
# A key is common if its relative frequency exceeds 1 / COMMON_ONE_IN, so there are fewer than this many common keys.
COMMON_ONE_IN = 1 << 23


class _KeyCounter:
    """Counts sorted by key. New keys are buffered and merged in batches to amortize the merge cost."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.counts = np.empty(0, np.int64)
        self._waiting: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        self._waiting.append(keys)
        if sum(map(len, self._waiting)) >= KEYS_PER_TASK:
            self.merge()

    def merge(self) -> None:
        new_keys, counts = np.unique(
            np.concatenate([self.keys[:0], *self._waiting]), return_counts=True
        )
        keys = np.concatenate([self.keys, new_keys])
        counts = np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = run_offsets(keys)[:-1]
        self.keys, self.counts, self._waiting = (
            keys[starts],
            np.add.reduceat(counts[order], starts),
            [],
        )


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, marked: Column
) -> DataFrame:
    """Return each distinct ``key`` with its ``total`` occurrence count and its count in ``marked`` documents.

    Counts are pre-aggregated before the shuffle, so even the most frequent key produces only a few rows per task.
    """

    def to_columns(counter: _KeyCounter, is_marked: bool) -> Columns:
        counter.merge()
        return counter.keys.view(np.int64), counter.counts, counter.counts * is_marked

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = {False: _KeyCounter(), True: _KeyCounter()}
        for batch in batches:
            keys = extract_keys(batch["text"].to_pylist())
            marked_mask = np.repeat(
                batch["marked"].to_numpy(zero_copy_only=False), keys.sizes
            )
            for is_marked, counter in counters.items():
                counter.add(keys.values[marked_mask == is_marked])
                if len(counter.keys) >= KEYS_PER_TASK:
                    yield to_columns(counter, is_marked)
                    counters[is_marked] = _KeyCounter()
        yield from (
            to_columns(counter, is_marked) for is_marked, counter in counters.items()
        )

    texts_df = documents.select("text", coalesce(marked, lit(False)).alias("marked"))
    partial_counts_df = scan(
        texts_df, count_partition, "key bigint, total bigint, marked bigint"
    )
    return partial_counts_df.groupBy("key").agg(
        F.sum("total").alias("total"), F.sum("marked").alias("marked")
    )


def sum_weights(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    weights: DataFrame,
    occurrences: int,
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``n_keys`` and the sum of each weight column over its keys.

    ``weights`` must contain every ``key`` in the documents, its ``total`` count out of all ``occurrences``, and the
    weight columns. Common keys use a broadcast lookup table whose size is bounded by ``COMMON_ONE_IN``. The
    remaining keys are joined, and are too rare to skew the join.
    """
    weight_cols = [name for name in weights.columns if name not in ("key", "total")]
    is_common = col("total") > occurrences // COMMON_ONE_IN
    common_weights = weights.where(is_common).drop("total").toArrow()
    # Missing keys map to index -1, so append a zero to serve as their weight.
    padded_weights = [
        np.append(common_weights[name].to_numpy(), 0.0) for name in weight_cols
    ]
    lookup_bc = documents.sparkSession.sparkContext.broadcast(
        (KeyIndex(common_weights["key"].to_numpy().view(np.uint64)), padded_weights)
    )

    def sum_common_weights(texts: Texts) -> Columns:
        index, columns = lookup_bc.value
        keys = extract_keys(texts)
        positions = index.find(keys.values)
        sums = [
            RaggedArray(column.take(positions), keys.bounds).reduce(np.add)
            for column in columns
        ]
        return keys.sizes, keys.where(positions < 0).to_arrow(), *sums

    schema = ", ".join(
        [
            "n_keys bigint, rare array<bigint>",
            *(f"{name} double" for name in weight_cols),
        ]
    )
    common_sums_df = with_derived_columns(
        select_key_and_text(documents), sum_common_weights, schema
    ).drop("text")
    common_sums_df = materialize(
        common_sums_df.withColumn("row", monotonically_increasing_id())
    )
    rare_weights_df = common_sums_df.select("row", explode("rare").alias("key")).join(
        weights.where(~is_common), "key"
    )
    rare_sums_df = rare_weights_df.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in weight_cols)
    )
    sums = [
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in weight_cols
    ]
    return common_sums_df.join(rare_sums_df, "row", "left").select(
        *DOC_KEY, "n_keys", *sums
    )
