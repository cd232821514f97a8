"""DataFrame transformations for upserts and surrogate id generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from gondola.operators.joins import lookup_join

# New ids come from this many interleaved sequences, one per hash bucket, so tasks can number buckets independently.
NUM_ID_BUCKETS = 1 << 16


def align_id_down(row_id: Column) -> Column:
    """Round the id down to a multiple of ``NUM_ID_BUCKETS``."""
    return row_id - pmod(row_id, lit(NUM_ID_BUCKETS))


def next_aligned_id(last_id: Column) -> Column:
    """Return the smallest positive multiple of ``NUM_ID_BUCKETS`` above ``last_id``, which may be null (empty table)."""
    return align_id_down(greatest(last_id, lit(0))) + NUM_ID_BUCKETS


def with_new_ids(
    df: DataFrame, first_id: Column, unique_key: Sequence[str]
) -> DataFrame:
    """Assign each row a unique ``id`` of at least ``first_id``, without a global sort or count.

    The ``unique_key`` columns must uniquely identify each row. Ids depend on no other columns, so task retries
    and reruns produce the same ids.
    """
    bucket = pmod(xxhash64(*unique_key), lit(NUM_ID_BUCKETS))
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy(*unique_key)).cast("long")
        - 1
    )
    return df.withColumn("id", first_id + index_in_bucket * NUM_ID_BUCKETS + bucket)


def apply_updates(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
    coalesce_columns: Sequence[str] = (),
) -> DataFrame:
    """Return all target rows, overwriting ``update_columns`` in those that match a source row on ``key``.

    ``source_df`` must have one row per key, while ``target_df`` may have any number. Columns in
    ``coalesce_columns`` are also updated, but only where the source value is not null.
    """
    updates_df = source_df.select(
        *key, struct(*update_columns, *coalesce_columns).alias("_change")
    )
    update = col("_change")
    assignments = {
        name: when(update.isNotNull(), update[name]).otherwise(col(name))
        for name in update_columns
    }
    assignments |= {
        name: coalesce(update[name], col(name)) for name in coalesce_columns
    }
    return (
        lookup_join(target_df, updates_df, key, "left")
        .withColumns(assignments)
        .drop("_change")
    )


def find_unmatched_rows(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key does not exist in the target."""
    return lookup_join(source_df, target_df.select(*key).distinct(), key, "left_anti")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``holders``."""
    return df.groupBy(*key).agg(count("*").alias("holders")).where(col("holders") > 1)
