"""Queries over the production stores table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.analytics import shopping, stores
from gondola.sources.datasets import read_table


def store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect openings, closures, relocations and schedule changes between consecutive store snapshots.

    Stores are matched on store id. A date with no load for a supermarket does not produce closures.
    """
    return stores.detect_store_changes(read_table(spark, data_dir, "prod_stores"))


def store_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total weekly opening time for each store row and whether it opens on Sunday.

    Schedules use the format 'L-S 9-21 | D 10:00-14:30'. Segments in any other format are counted as unparsed.
    """
    return stores.compute_opening_hours(read_table(spark, data_dir, "prod_stores"))


def nearest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest current stores within 10 km of each geolocated search.

    Stores from all supermarkets are considered. Distances are great-circle distances in metres.
    """
    searches_df = read_table(spark, data_dir, "search_log")
    return shopping.find_nearest_stores(
        searches_df, read_table(spark, data_dir, "prod_stores")
    )


def store_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the competitor stores within 1 km of each current store.

    Returns the number of competitor stores and supermarkets, and the distance to the nearest competitor.
    """
    return stores.find_nearby_competitors(read_table(spark, data_dir, "prod_stores"))


def store_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current stores into sites by transitively linking stores at most 50 m apart.

    A site is a mall, or a single store with several markers at slightly different coordinates.
    """
    return stores.cluster_stores_into_sites(read_table(spark, data_dir, "prod_stores"))
