"""Skew-aware joins that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gondola.operators.execution import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20

# Target number of output rows per salt bucket when salting a key of a many-to-many join.
PAIRS_PER_PART = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a DataFrame that is expected to be small, and add a broadcast hint if it is.

    Broadcasting avoids shuffling the other side of a join. A DataFrame that exceeds the row or byte limit
    is returned unchanged, so joins with it use a shuffle.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return df
    if arrow_table.num_rows == 0:
        return df.limit(0)
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, in a way that lets Spark split skewed partitions.

    The join is null-safe, which also keeps it eligible for skew handling. Adaptive query execution (AQE) splits
    a skewed join only if both sides come directly from a shuffle. With plain equality, a lookup table that
    was just grouped by the join key would skip its shuffle and pin each key to one task.
    """
    key_aliases = {name: f"_summary_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def compute_per_distinct_key(
    df: DataFrame, key: Sequence[str], add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute expensive columns that depend only on ``key`` once per distinct key, and join them back to ``df``."""
    return lookup_join(df, materialize(add_columns(df.select(*key).distinct())), key)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    pair_counts_df: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys. ``pair_counts_df`` holds each key's output size in ``pairs``.

    AQE detects skew from input size, so it misses keys with few input rows but a large output. For these keys,
    ``left_df`` rows are hashed into salt buckets and ``right_df`` rows are replicated to every bucket.
    If ``num_partitions`` is set, the join uses that many partitions even if both inputs would fit in one.
    """
    hot_keys_df = pair_counts_df.where(col("pairs") > PAIRS_PER_PART)
    hot_keys_df = broadcast_if_small(
        hot_keys_df.select(*key, ceil(col("pairs") / PAIRS_PER_PART).alias("_parts"))
    )
    num_salts = col("_parts")
    salt = when(num_salts.isNull(), 0).otherwise(
        pmod(xxhash64(*left_df.columns), num_salts)
    )
    all_salts = explode(sequence(lit(0), coalesce(num_salts - 1, lit(0))))
    salted_df = lookup_join(left_df, hot_keys_df, key, "left").withColumn("_part", salt)
    replicated_df = lookup_join(right_df, hot_keys_df, key, "left").withColumn(
        "_part", all_salts
    )
    if num_partitions:
        salted_df = salted_df.repartition(num_partitions, *key, "_part")
        replicated_df = replicated_df.repartition(num_partitions, *key, "_part").hint(
            "merge"
        )
    return salted_df.join(replicated_df, [*key, "_part"]).drop("_part", "_parts")
