"""Unit price normalization, effective promotion prices and discount verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, min_by, unix_date, when

from gondola.analytics.history import product_history_window, consecutive_run_id
from gondola.functions import prices
from gondola.functions.text import is_non_empty
from gondola.operators.joins import compute_per_distinct_key
from gondola.operators.snapshots import deduplicate_daily
from gondola.schemas import PRODUCT_KEY

# Normalized discount labels that mean no promotion. 'none' comes from a null coupon converted to a string.
NO_PROMOTION_LABELS = ("", "none")


def _parse_unit_prices(labels: DataFrame) -> DataFrame:
    label = col("label")
    is_parsed = col("unit_price").isNotNull()
    status = (
        when(is_parsed, "ok")
        .when(is_non_empty(label), "unreadable")
        .otherwise("missing")
    )
    return (
        labels.withColumn("label", prices.compact("price_per_unit"))
        .withColumn("understood", when(prices.is_unit_price(label), label))
        .withColumns(prices.parse_unit_price(col("understood")))
        .withColumns({"status": status, "base_unit": when(is_parsed, col("base_unit"))})
        .drop("label", "understood")
    )


def with_unit_prices(products: DataFrame) -> DataFrame:
    """Add ``unit_price`` in euros per ``base_unit``, and a parse ``status`` that explains any null value."""
    return compute_per_distinct_key(products, ["price_per_unit"], _parse_unit_prices)


def compute_effective_prices(products: DataFrame) -> DataFrame:
    """Compute the per-item price with and without the promotion for each promoted offer."""
    return (
        products.where(prices.is_offer() & prices.is_discounted())
        .select("id", "price", prices.compact("discount_value").alias("label"))
        .where(~col("label").isin(*NO_PROMOTION_LABELS))
        .withColumns(prices.parse_promotion(col("label"), col("price")))
        .drop("price", "label")
    )


def find_discount_episodes(products: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find runs of consecutive offers that advertise the same discount percentage.

    Each run's starting price is compared with the lowest price in the preceding ``lookback_days`` days.
    """
    lookback_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(unix_date("extracted_date"))
        .rangeBetween(-lookback_days, -1)
    )
    claimed_pct = col("claimed_pct")
    promo_price = col("promo_price")
    prior_low = col("prior_low")
    return (
        deduplicate_daily(products.where(prices.is_offer()))
        .withColumn("claimed_pct", prices.parse_discount_percent("discount_value"))
        .withColumn(
            "starts_run",
            ~claimed_pct.eqNullSafe(lag(claimed_pct).over(product_history_window())),
        )
        .withColumns(
            {
                "run": consecutive_run_id(col("starts_run")),
                "prior_low": F.min("price").over(lookback_window),
            }
        )
        .where(claimed_pct.isNotNull())
        .groupBy(*PRODUCT_KEY, "run", claimed_pct)
        .agg(
            F.min("extracted_date").alias("start_date"),
            F.max("extracted_date").alias("end_date"),
            min_by("price", "extracted_date").alias("promo_price"),
            min_by("prior_low", "extracted_date").alias("prior_low"),
        )
        .select(
            *PRODUCT_KEY, "start_date", "end_date", claimed_pct, promo_price, prior_low
        )
        .withColumn("real_pct", 100 * prices.ratio(prior_low - promo_price, prior_low))
        .withColumn("no_real_cut", promo_price >= prior_low)
    )
