"""Set similarity self-join using MinHash locality-sensitive hashing (LSH).

MinHash banding (Broder 1997; Indyk and Motwani 1998) hashes likely matches into the same buckets. Within a bucket,
a bitmap filter (Sandes, Teodoro and Melo 2020) prunes nearly all pairs below the threshold before they are materialized.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    col,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    transform,
    xxhash64,
)

from gondola.operators.execution import materialize
from gondola.operators.joins import lookup_join, salted_join

HASHES_PER_BAND = 8

_BITMAP_WORDS = 4


def required_band_count(threshold: float, false_negative_rate: float) -> int:
    """Return the number of bands needed to stay within ``false_negative_rate`` for pairs exactly at the threshold."""
    collision_probability = threshold**HASHES_PER_BAND
    return (
        1
        if collision_probability >= 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-collision_probability)
        )
    )


def _minhash_signature(hashed_tokens: Column, num_bands: int) -> Column:
    """Compute a non-empty set's LSH ``buckets`` (one combined MinHash per band) and a ``bitmap`` with a bit per token."""
    rng = np.random.default_rng(0)
    multipliers, weights = rng.integers(
        0, 2**64, (2, num_bands, HASHES_PER_BAND), dtype=np.uint64
    ) | np.uint64(1)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())

    @arrow_udf("struct<buckets: array<bigint>, bitmap: array<bigint>>")
    def compute_signatures(token_sets: pa.Array) -> pa.Array:
        hashes = token_sets.flatten().to_numpy().view(np.uint64)
        start_offsets = (
            token_sets.offsets.to_numpy()[:-1] - token_sets.offsets[0].as_py()
        )
        buckets = np.zeros((len(token_sets), num_bands), np.uint64)
        for band in range(num_bands):
            for multiplier, weight in zip(multipliers[band], weights[band]):
                buckets[:, band] += (
                    np.minimum.reduceat(hashes * multiplier, start_offsets) * weight
                )

        word_indices = hashes // 64 % _BITMAP_WORDS
        bit_masks = np.uint64(1) << hashes % 64
        bitmap = [
            np.bitwise_or.reduceat(bit_masks * (word_indices == i), start_offsets)
            for i in range(_BITMAP_WORDS)
        ]
        field_arrays = [to_list_array(buckets), to_list_array(np.column_stack(bitmap))]
        return pa.StructArray.from_arrays(field_arrays, ["buckets", "bitmap"])

    return compute_signatures(hashed_tokens)


def _suffix_columns(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def _find_candidate_pairs(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct id pairs that share a bucket and pass the bitmap filter. Hot buckets are salted."""
    members_df = sets_df.select("id", explode("buckets").alias("bucket"))
    shared_buckets_df = members_df.groupBy("bucket").count().where(col("count") > 1)
    pair_counts_df = materialize(
        shared_buckets_df.select("bucket", F.pow("count", 2).alias("pairs"))
    )
    bitmaps_df = sets_df.select("id", size("tokens").alias("size"), "bitmap")
    candidates_df = materialize(
        lookup_join(members_df, pair_counts_df, ["bucket"], "left_semi").join(
            bitmaps_df, "id"
        )
    )
    left_df, right_df = (
        _suffix_columns(candidates_df, suffix, *bitmaps_df.columns) for suffix in "ab"
    )

    # Each differing bit implies a token that is in only one set, which gives an upper bound on Jaccard similarity.
    hamming_distance = sum(
        bit_count(col("bitmap_a")[i].bitwiseXOR(col("bitmap_b")[i]))
        for i in range(_BITMAP_WORDS)
    )
    total_size = col("size_a") + col("size_b")
    may_be_similar = (total_size - hamming_distance) / (
        total_size + hamming_distance
    ) >= threshold
    pairs_df = salted_join(left_df, right_df, ["bucket"], pair_counts_df).where(
        (col("id_a") < col("id_b")) & may_be_similar
    )
    return pairs_df.select("id_a", "id_b").distinct()


def find_similar_pairs(
    sets_df: DataFrame, threshold: float, false_negative_rate: float = 0.002
) -> DataFrame:
    """Return the pairs of rows whose Jaccard ``similarity`` is at least ``threshold``.

    Each input row has a ``key`` and distinct ``tokens``. Every returned pair is verified against the full sets. A pair
    exactly at the threshold is missed with probability ``false_negative_rate``, and more similar pairs far less often.
    """
    # The generated ids depend on row order, which is safe here because the result is materialized immediately.
    sets_df = materialize(
        sets_df.select(
            "key", transform("tokens", lambda token: xxhash64(token)).alias("tokens")
        )
        .withColumn(
            "signature",
            _minhash_signature(
                col("tokens"), required_band_count(threshold, false_negative_rate)
            ),
        )
        .select(
            monotonically_increasing_id().alias("id"), "key", "tokens", "signature.*"
        )
    )
    pairs_df = _find_candidate_pairs(sets_df, threshold)
    tokens_df = sets_df.select("id", "key", "tokens")
    for suffix in "ab":
        pairs_df = lookup_join(
            pairs_df,
            _suffix_columns(tokens_df, suffix, *tokens_df.columns),
            [f"id_{suffix}"],
        )
    intersection_size = size(array_intersect("tokens_a", "tokens_b"))
    return pairs_df.select(
        least("key_a", "key_b").alias("key_a"),
        greatest("key_a", "key_b").alias("key_b"),
        (
            intersection_size
            / (size("tokens_a") + size("tokens_b") - intersection_size)
        ).alias("similarity"),
    ).where(col("similarity") >= threshold)
