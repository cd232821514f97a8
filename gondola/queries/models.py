"""Machine learning queries. Each trains a model and returns its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.learning import categories, matches, price_changes, usual_prices, zones
from gondola.queries.workspace import new_warehouse
from gondola.sources.datasets import read_table


def classify_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every raw product name, training on names labelled with a page category.

    This provides categories for the tile feed, which has none. The model is saved with its accuracy on held-out names.
    """
    return categories.classify_names(
        read_table(spark, data_dir, "raw_products"), new_warehouse(spark)
    )


def learn_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each pair of listings is the same product, training on labelled pairs.

    Features cover shared tokens, abbreviations and pack sizes. The model is saved with its F1 score on held-out pairs.
    """
    return matches.score_pairs(
        read_table(spark, data_dir, "match_labels"), new_warehouse(spark)
    )


def estimate_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's median price alongside the price predicted from its name and supermarket.

    The estimate can validate new listings and impute missing prices. The model is saved with its held-out error.
    """
    return usual_prices.estimate_prices(
        read_table(spark, data_dir, "prod_products"), new_warehouse(spark)
    )


def predict_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-day price change for each offer in the last week of data.

    The model is trained only on earlier dates and is saved with its ranking performance on the held-out week.
    """
    return price_changes.predict_changes(
        read_table(spark, data_dir, "prod_products"), new_warehouse(spark)
    )


def forecast_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-day price change for each current offer, training on the full history.

    Use the result to prioritize which pages to refresh.
    """
    return price_changes.forecast(read_table(spark, data_dir, "prod_products"))


def store_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current stores into 20 compact geographic zones.

    Zones are used for regional reporting. Their centroids are saved so that new stores can be assigned to a zone.
    """
    return zones.cluster_store_zones(
        read_table(spark, data_dir, "prod_stores"), new_warehouse(spark)
    )
