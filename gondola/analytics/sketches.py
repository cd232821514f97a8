"""Approximate distinct counts and quantiles from mergeable sketches whose size is independent of the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from gondola.functions.prices import is_offer
from gondola.schemas import SNAPSHOT_KEY

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _group_by_snapshot_and_market(df: DataFrame) -> GroupedData:
    """Group by supermarket and date, plus a market-wide grouping set per date with a null supermarket."""
    return df.groupingSets([list(SNAPSHOT_KEY), ["extracted_date"]], *SNAPSHOT_KEY)


def build_daily_name_sketches(products: DataFrame) -> DataFrame:
    """Count each snapshot's active rows and build a HyperLogLog sketch of their names.

    Names are hashed first because the sketch would ignore an empty string.
    """
    sketch = hll_sketch_agg(xxhash64("name"), _HLL_LG_CONFIG_K)
    return (
        products.where("is_active")
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("listings"), sketch.alias("names"))
    )


def estimate_trailing_distinct_names(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct names over the ``days`` days ending on each snapshot, per supermarket and market-wide."""
    windowed_sketches = sketches.withColumn(
        "days_later", explode(sequence(lit(0), lit(days - 1)))
    ).withColumn("extracted_date", date_add("extracted_date", col("days_later")))
    return (
        _group_by_snapshot_and_market(windowed_sketches)
        .agg(
            F.sum("listings").alias("listings"),
            hll_sketch_estimate(hll_union_agg("names")).alias("product_names"),
            (F.min("days_later") == 0).alias("ends_on_snapshot"),
        )
        .where("ends_on_snapshot")
        .drop("ends_on_snapshot")
    )


def compute_price_quantiles(products: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` of offer prices per snapshot and market-wide per date."""
    estimates = percentile_approx("price", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        _group_by_snapshot_and_market(products.where(is_offer()))
        .agg(count("*").alias("priced"), estimates.alias("estimates"))
        .select(
            *SNAPSHOT_KEY,
            "priced",
            *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
