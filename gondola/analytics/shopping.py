"""Nearest stores, cheapest offers and cheapest baskets for shopper searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, desc, inline, struct

from gondola.analytics.catalog import get_current_products
from gondola.analytics.stores import get_current_stores, filter_valid_coordinates
from gondola.functions.instants import utc_date
from gondola.operators import proximity
from gondola.operators.execution import materialize, estimate_num_tasks
from gondola.operators.joins import lookup_join
from gondola.operators.proximity import POSITION_COLUMNS
from gondola.operators.ranking import first_per_key
from gondola.search.matching import SearchableCatalog

# Target number of shopping list items per task. Each item expands to one row per supermarket.
ITEMS_PER_TASK = 10_000

# An area is a grid cell of coordinates rounded to 0.01 degrees. The radius bounds the distance from its center.
_AREA_DECIMALS = 2
_AREA_RADIUS_M = 790


def find_nearest_stores(
    searches: DataFrame, stores: DataFrame, count: int = 3, radius_m: int = 10_000
) -> DataFrame:
    """Return the ``count`` nearest current stores within ``radius_m`` of each search with valid coordinates."""
    search_locations = filter_valid_coordinates(searches).select(
        "query_id", *POSITION_COLUMNS
    )
    nearest = proximity.find_nearest(
        search_locations, get_current_stores(stores), radius_m, count
    )
    results = lookup_join(search_locations.distinct(), nearest, POSITION_COLUMNS)
    return results.select(
        "query_id", "place", "id", "supermarket", "store_id", "distance_m"
    )


def find_cheapest_offers(terms: DataFrame, products: DataFrame) -> DataFrame:
    """Return the cheapest current offer per distinct ``term`` and supermarket, breaking ties by lowest ID."""
    offers = (
        get_current_products(products)
        .where(col("price") > 0)
        .select("id", "name", "supermarket", "price")
    )
    return first_per_key(
        SearchableCatalog.of(offers).match(terms).drop("rank"),
        ["term", "supermarket"],
        ["price", "id"],
    )


def find_cheapest_baskets(searches: DataFrame, products: DataFrame) -> DataFrame:
    """For each visitor and date, pick the supermarket that covers the most search terms, then the lowest total.

    Each item is shuffled as one row with an array of its prices and exploded only after repartitioning by shopping
    list, so the per-supermarket rows are never shuffled.
    """
    list_key = ["visitor_id", "list_date"]
    search_terms = searches.select(
        "visitor_id", utc_date("searched_at").alias("list_date"), "term"
    ).dropna()
    items = materialize(search_terms.distinct())
    prices = collect_list(struct("supermarket", "price")).alias("prices")
    prices_by_term = find_cheapest_offers(items, products).groupBy("term").agg(prices)
    baskets = (
        lookup_join(items, prices_by_term, ["term"])
        .repartition(
            estimate_num_tasks(items.sparkSession, items.count(), ITEMS_PER_TASK),
            *list_key,
        )
        .select(*list_key, inline("prices"))
        .groupBy(*list_key, "supermarket")
        .agg(F.count("*").alias("covered"), F.sum("price").alias("total"))
    )
    best_baskets = first_per_key(
        baskets, list_key, [desc("covered"), "total", "supermarket"]
    )
    term_counts = items.groupBy(*list_key).agg(F.count("*").alias("terms"))
    return term_counts.join(best_baskets, list_key, "left").fillna(0, ["covered"])


def _get_candidate_offers(
    searches: DataFrame, offers: DataFrame, stores: DataFrame, radius_m: int
) -> DataFrame:
    """Return the offers that could be the cheapest within ``radius_m``, for each distinct ``term`` and ``area``.

    Candidates come from supermarkets that may be in range of some point in the area. Offers that rank after the
    cheapest one from a supermarket in range of the entire area are pruned.
    """
    areas = searches.select("term", "area", "area.*").distinct()
    nearby_stores = proximity.find_nearest(
        areas, stores, radius_m + _AREA_RADIUS_M, per=["supermarket"]
    )
    is_always_in_range = col("distance_m") <= radius_m - _AREA_RADIUS_M
    nearby_stores = nearby_stores.select(
        *POSITION_COLUMNS, "supermarket", is_always_in_range.alias("is_sure")
    )
    cheaper_offers_window = (
        Window.partitionBy("term", "area")
        .orderBy("price", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup_join(
            lookup_join(areas, nearby_stores, POSITION_COLUMNS),
            offers,
            ["term", "supermarket"],
        )
        .withColumn("is_beaten", count_if("is_sure").over(cheaper_offers_window) > 0)
        .where(~col("is_beaten"))
        .select("area", *offers.columns)
    )


def find_cheapest_nearby_offers(
    searches: DataFrame, products: DataFrame, stores: DataFrame, radius_m: int = 5_000
) -> DataFrame:
    """Return the cheapest match for each geolocated search among supermarkets with a store within ``radius_m``.

    Searches for a term in the same grid cell share a candidate set, so each needs exact distances to only one or
    two supermarkets rather than all of them.
    """
    area = struct(
        *(
            F.round(col_name, _AREA_DECIMALS).alias(col_name)
            for col_name in POSITION_COLUMNS
        )
    ).alias("area")
    valid_searches = (
        filter_valid_coordinates(searches)
        .select("query_id", "term", *POSITION_COLUMNS, area)
        .dropna()
    )
    current_stores = materialize(get_current_stores(stores))
    area_candidates = _get_candidate_offers(
        valid_searches,
        find_cheapest_offers(valid_searches, products),
        current_stores,
        radius_m,
    )
    search_candidates = materialize(
        lookup_join(valid_searches.distinct(), area_candidates, ["term", "area"])
    )
    nearby_stores = proximity.find_nearest(
        search_candidates, current_stores, radius_m, per=["supermarket"]
    ).drop("id", "place")
    cheapest = first_per_key(
        lookup_join(
            search_candidates, nearby_stores, [*POSITION_COLUMNS, "supermarket"]
        ),
        ["query_id"],
        ["price", "id"],
    )
    return cheapest.select(
        "query_id", "id", "name", "supermarket", "price", "store_id", "distance_m"
    )
