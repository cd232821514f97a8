"""Exact medians computed from histograms, without collecting each group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col


def median_prices(histogram_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``median_price`` per key from a histogram with one row per distinct ``price`` and its ``count``.

    The result also includes ``min_price``, ``max_price`` and the total count, ``prices``. If that count is even, the
    median is the mean of the two middle values. A null price must have a count of 0, and a key with only a null
    price gets a null median. Only distinct prices are sorted, regardless of how many rows they represent.
    """
    price_window = Window.partitionBy(*key).orderBy("price")
    unbounded_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_stats = {
        "prices": F.sum("count").over(unbounded_window),
        "min_price": F.min("price").over(unbounded_window),
        "max_price": F.max("price").over(unbounded_window),
    }
    cumulative_count = col("through")
    total_count = col("prices")
    return (
        histogram_df.withColumns(
            {"through": F.sum("count").over(price_window), **key_stats}
        )
        .where(
            (2 * cumulative_count >= total_count)
            & (2 * (cumulative_count - col("count")) <= total_count)
        )
        .groupBy(*key, *key_stats)
        .agg(avg("price").cast("decimal(11,3)").alias("median_price"))
    )
