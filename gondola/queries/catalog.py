"""Queries for product catalog statistics, price history and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gondola.analytics import (
    catalog,
    comparison,
    history,
    identity,
    promotions,
    quality,
    sketches,
)
from gondola.feeds import cleaning
from gondola.queries.workspace import new_warehouse
from gondola.sources.datasets import read_feed, read_table


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prod_products")


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the production catalog's size, price range, discounts and latest date.

    Active rows from all dates are aggregated into one row, so a product is counted once per day it is listed.
    """
    return catalog.summarize_products(_read_products(spark, data_dir))


def products_per_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, price range and discounted product count per supermarket.

    Covers active rows from all dates and ranks supermarkets by size, largest first.
    """
    return catalog.per_retailer(_read_products(spark, data_dir))


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the products, categories, files, prices and discounts in each raw impression snapshot.

    Useful as a quick completeness check for a capture session.
    """
    return catalog.summarize_extraction(read_feed(spark, data_dir, "impression"))


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by page category in each raw impression snapshot.

    A missing or unusually small category was probably not fully browsed.
    """
    return catalog.count_by_category(read_feed(spark, data_dir, "impression"))


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active products in each supermarket's latest snapshot.

    This is the current-state view of the daily history. ``days_behind`` shows how far each supermarket's load lags.
    """
    return catalog.get_current_catalog(_read_products(spark, data_dir))


def weekly_catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate catalog size, median price and discount share by supermarket and week, with all subtotals.

    A null supermarket or week marks a subtotal row. Medians and distinct name counts are exact at every level.
    """
    return catalog.compute_weekly_rollup(_read_products(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a report of raw rows that would violate production table constraints.

    Parquet does not enforce constraints, so this replaces a database's not-null, length and unique checks.
    """
    raw_dfs = read_table(spark, data_dir, "raw_stores"), read_table(
        spark, data_dir, "raw_products"
    )
    return new_warehouse(spark).save(
        "reports/violations", quality.find_constraint_violations(*raw_dfs)
    )


def landed_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate per raw snapshot and flag sharp drops.

    A sharp drop usually means the site changed its markup and a selector no longer matches.
    """
    return quality.compute_field_coverage(read_table(spark, data_dir, "raw_products"))


def unit_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw tiles whose parsed price is inconsistent with their unit price and pack size.

    A mismatch is a difference of a factor of two or more, which usually means the label was parsed incorrectly.
    """
    offers_df = cleaning.cast_tile_products(
        read_feed(spark, data_dir, "tile").withColumn("price_label", col("price"))
    )
    columns = (
        "row_id",
        "supermarket",
        "name",
        "extracted_date",
        "price_label",
        "price",
        "price_per_unit",
    )
    return quality.find_unit_price_mismatches(offers_df.select(*columns))


def staging_production_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what promoting each staged snapshot would insert or update.

    Products are matched to production rows on name, supermarket and date. Nothing is written.
    """
    return quality.compute_staging_drift(
        read_table(spark, data_dir, "staging_products"), _read_products(spark, data_dir)
    )


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each supermarket's daily load as missing, incomplete, frozen or healthy.

    A frozen load is identical to the previous one, which happens when all its pages came from a stale cache.
    """
    return quality.check_snapshot_health(_read_products(spark, data_dir))


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the product history.

    Each active, priced row is compared with the product's previous one, regardless of the gap between dates.
    """
    return history.price_changes(_read_products(spark, data_dir))


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the product history as intervals of constant price and discount.

    Intervals are much more compact than daily rows and support point-in-time price lookups.
    """
    return new_warehouse(spark).save(
        "prod/price_intervals",
        history.build_price_intervals(_read_products(spark, data_dir)),
    )


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning, retained and dropped products between each supermarket's consecutive snapshots.

    Dates without a load are skipped, so they do not cause products to count as dropped.
    """
    return history.compute_assortment_churn(_read_products(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index per supermarket, unaffected by assortment changes.

    The index starts at 100 and moves by the geometric mean change of products priced in both consecutive snapshots.
    """
    return history.compute_chained_price_index(_read_products(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are likely parsing errors, based on each product's price history.

    An outlier differs from the product's median by a factor of five or more. At least five prices are required.
    """
    return history.find_price_outliers(_read_products(spark, data_dir))


def pack_size_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products replaced by a smaller pack (shrinkflation) and the implied unit price change.

    The new pack must have the same name apart from its size and appear within a week of the old pack's last date.
    """
    return history.find_pack_size_reductions(_read_products(spark, data_dir))


def compare_prices_across_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest supermarket and price spread for products sold by multiple supermarkets on the same date.

    Name matching ignores case, accents and punctuation because each supermarket formats names differently.
    """
    return comparison.compute_price_spreads(_read_products(spark, data_dir))


def retailer_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices for each pair of supermarkets across the products both sell.

    A ``price_ratio`` below 1 means the first is cheaper. Only prices from the same date are compared.
    """
    return comparison.compute_price_gaps(_read_products(spark, data_dir))


def price_change_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each supermarket follows another's price increases and cuts within a week.

    A supermarket that follows most of a competitor's changes within a day or two is probably monitoring its prices.
    """
    return comparison.compute_price_follow_stats(_read_products(spark, data_dir))


def normalize_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize unit price labels to euros per kilogram, litre or piece.

    This makes prices quoted per kilo, per 100 g or per piece comparable. Unrecognized labels are marked
    unreadable.
    """
    return promotions.with_unit_prices(_read_products(spark, data_dir)).select(
        "id", "status", "base_unit", "unit_price"
    )


def promotion_effective_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective price per unit and the required quantity for each promotion.

    Supports percentage discounts, multi-buy offers such as '3x2' and second-unit discounts.
    """
    return promotions.compute_effective_prices(_read_products(spark, data_dir))


def promotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advertised percentage discount with the lowest price in the preceding 30 days.

    ``no_real_cut`` marks promotions whose price is not below that minimum.
    """
    return promotions.find_discount_episodes(_read_products(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count for each trailing week from persisted daily sketches.

    Sketches are mergeable, so other date ranges can be computed without rescanning the history. A null
    supermarket marks the total across all supermarkets.
    """
    daily_sketches_df = new_warehouse(spark).save(
        "prod/name_sketches",
        sketches.build_daily_name_sketches(_read_products(spark, data_dir)),
    )
    return sketches.estimate_trailing_distinct_names(daily_sketches_df)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per snapshot and per date across all supermarkets.

    Returns the 10th, 50th, 90th and 99th percentiles. A null supermarket marks the market-wide row.
    """
    return sketches.compute_price_quantiles(_read_products(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listings to one identity per product across renames, URL changes and supermarkets.

    Listings are linked by normalized name or, within a supermarket, by URL. Links are transitive, so each
    connected component is one product.
    """
    return identity.resolve_product_identities(_read_products(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate product names.

    Pairs share at least 75% of their trigrams and are candidates for matching across supermarkets.
    """
    return identity.find_similar_names(_read_products(spark, data_dir))
