"""Catalog size, price and discount statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    row_number,
    trunc,
    when,
)

from gondola.feeds.impressions import UNKNOWN_CATEGORY
from gondola.functions.numbers import parse_finite_number
from gondola.functions.prices import is_discounted, ratio
from gondola.operators.joins import lookup_join
from gondola.operators.medians import median_prices
from gondola.operators.snapshots import latest_date, latest_snapshots
from gondola.schemas import PRICE, PRODUCT, SNAPSHOT_KEY


def _price_stats(price: Column) -> list[Column]:
    """Return min, max and average price aggregates, each defaulting to 0 if there are no non-null prices."""
    zero = lit(0).cast(PRICE)
    return [
        coalesce(F.min(price), zero).alias("min_price"),
        coalesce(F.max(price), zero).alias("max_price"),
        coalesce(ratio(F.sum(price), count(price)), lit(0.0)).alias("avg_price"),
    ]


def summarize_products(products: DataFrame) -> DataFrame:
    """Aggregate active rows across all dates into one summary row.

    The latest extraction date also takes inactive rows into account.
    """
    is_active = col("is_active")
    return products.agg(
        count_if(is_active).alias("total_products"),
        *_price_stats(when(is_active, col("price"))),
        count_if(is_active & is_discounted()).alias("discounts_count"),
        F.max("extracted_date").alias("latest_extraction_date"),
    )


def per_retailer(products: DataFrame) -> DataFrame:
    """Aggregate active rows across all dates by supermarket, ranked by descending row count.

    The ranking window is unpartitioned, so it runs in a single task, but on only one row per supermarket.
    """
    return (
        products.where("is_active")
        .groupBy("supermarket")
        .agg(
            count("*").alias("products"),
            count("price").alias("priced"),
            *_price_stats(col("price")),
            count_if(is_discounted()).alias("discounted"),
        )
        .withColumn(
            "size_order",
            row_number().over(Window.orderBy(desc("products"), "supermarket")),
        )
    )


def summarize_extraction(raw_impressions: DataFrame) -> DataFrame:
    """Compute statistics for each raw impression snapshot, ignoring prices that do not parse as finite numbers."""
    return (
        raw_impressions.withColumn("price", parse_finite_number(col("price")))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("total_products"),
            count_distinct("extracted_category").alias("total_categories"),
            count_distinct("source_file").alias("files_processed"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg("price").alias("avg_price"),
            count_if(is_discounted()).alias("discounts_count"),
        )
    )


def count_by_category(raw_impressions: DataFrame) -> DataFrame:
    """Count raw impressions by snapshot and page category."""
    return (
        raw_impressions.fillna(UNKNOWN_CATEGORY, ["extracted_category"])
        .groupBy(*SNAPSHOT_KEY, "extracted_category")
        .agg(count("*").alias("products"))
    )


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the active rows from each supermarket's latest snapshot."""
    return latest_snapshots(products).where("is_active").select(*PRODUCT.names)


def get_current_catalog(products: DataFrame) -> DataFrame:
    """Return the current products with the number of days their snapshot lags the table's latest date."""
    return get_current_products(products).withColumn(
        "days_behind", datediff(latest_date(products), "extracted_date")
    )


def compute_weekly_rollup(products: DataFrame) -> DataFrame:
    """Compute counts, median price and discount share of active rows by supermarket and week, with all subtotals.

    Rows are pre-aggregated by name and by price before the grouping sets expand them, so even the overall
    median sorts only the distinct prices.
    """
    group_cols = ["supermarket", "week_start"]
    active = products.where("is_active").withColumn(
        "week_start", trunc("extracted_date", "week")
    )
    listing_stats = (
        active.groupBy(*group_cols, "name")
        .agg(
            count("*").alias("listings"), count_if(is_discounted()).alias("discounted")
        )
        .cube(*group_cols)
        .agg(
            F.sum("listings").alias("listings"),
            count_distinct("name").alias("product_names"),
            (F.sum("discounted") / F.sum("listings")).alias("discount_share"),
        )
    )
    histogram = (
        active.where(col("price") > 0)
        .groupBy(*group_cols, "price")
        .count()
        .groupingSets(
            [
                [*cols, "price"]
                for cols in (group_cols, group_cols[:1], group_cols[1:], [])
            ],
            *group_cols,
            "price",
        )
        .agg(F.sum("count").alias("count"))
    )
    rollup = lookup_join(
        listing_stats, median_prices(histogram, group_cols), group_cols, "left"
    )
    return rollup.select(
        *group_cols, "listings", "product_names", "median_price", "discount_share"
    )
