"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their 1-based rank in a new ``place`` column.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at most
    ``count`` rows per partition. Null keys form their own group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= count)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` must break any ties that would affect the result."""
    return top_n_per_key(df, key, order_by, 1).drop("place")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id. Intended for logs in which rows with the same id are exact duplicates."""
    return first_per_key(df, [id_column], [id_column])
