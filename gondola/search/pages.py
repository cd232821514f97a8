"""Compute the first result page of each logged search against the catalog as of the search date.

Results are ordered by rank and then by id, so any prefix of that order with at least a full page of hits determines
the page. The first pass considers only a term's top ranks and, within a rank shared by many products, only each day's
lowest ids. Incomplete pages are retried with a larger candidate limit, which keeps the rows processed per page
roughly constant regardless of catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    explode,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    when,
)

from gondola.functions.instants import utc_date
from gondola.operators.execution import materialize, union_all
from gondola.operators.joins import broadcast_if_small, lookup_join
from gondola.operators.ranking import top_n_per_key
from gondola.operators.snapshots import collect_distinct_dates, snapshot_calendar
from gondola.schemas import LISTING_KEY, PRODUCT_KEY, SNAPSHOT_KEY
from gondola.search.matching import SearchableCatalog

# Initial candidate limit, in pages, and the factor by which it grows on each retry.
FIRST_TRY_PAGES = 4
WIDENING = 64

# Depth d covers approximately the lowest 1 / 4**d of a day's ids.
_DEPTHS = range(1, 8)


def _expand_listings_by_day_and_depth(
    products: DataFrame, searches: DataFrame
) -> DataFrame:
    """Explode each active row by every search ``day`` on which it is current and every ``depth`` that covers its id."""
    search_days = lit(collect_distinct_dates(searches, "day")).cast("array<date>")
    effective_days = F.filter(
        search_days,
        lambda day: day.between(
            col("extracted_date"), least(day, date_sub("next_date", 1))
        ),
    )
    calendar = broadcast_if_small(
        snapshot_calendar(products).select(
            *SNAPSHOT_KEY, explode(effective_days).alias("day")
        )
    )
    listings = lookup_join(products.where("is_active"), calendar, SNAPSHOT_KEY)
    id_cutoffs = listings.groupBy("day").agg(
        percentile_approx("id", [0.25**depth for depth in _DEPTHS]).alias("cuts")
    )
    max_depth = size(F.filter("cuts", lambda cutoff: col("id") <= cutoff))
    depth = explode(sequence(lit(0), max_depth)).alias("depth")
    return lookup_join(listings, broadcast_if_small(id_cutoffs), ["day"]).select(
        *LISTING_KEY, "id", "price", "day", depth
    )


def _compute_rank_tiers(matches: DataFrame) -> DataFrame:
    """Per term and rank, count the products at that rank (``products``) and at higher ranks (``better``)."""
    higher_ranked_count = F.sum("products").over(
        Window.partitionBy("term").orderBy(desc("rank"))
    ) - col("products")
    return (
        matches.groupBy("term", "rank")
        .agg(count("*").alias("products"))
        .withColumn("better", higher_ranked_count)
    )


def top_hits_as_of(
    searches: DataFrame, products: DataFrame, page_size: int = 10
) -> DataFrame:
    """Return each search's first page of hits, using each supermarket's latest snapshot as of the search date.

    Each term is matched once against the distinct products of the full history, and each page is computed
    once per term and day, regardless of how many searches share it.
    """
    page_key = ["term", "day"]
    queries = searches.select(
        "query_id", "term", utc_date("searched_at").alias("day")
    ).dropna()
    matches = materialize(
        SearchableCatalog.of(
            products.where("is_active").select(*PRODUCT_KEY).distinct()
        ).match(queries)
    )
    listings = _expand_listings_by_day_and_depth(products, queries)
    tiers = _compute_rank_tiers(matches)

    completed_pages, pending, candidate_limit = (
        [],
        queries.select(*page_key).distinct(),
        FIRST_TRY_PAGES * page_size,
    )
    while not completed_pages or not pending.isEmpty():
        pruning_depth = sum(
            (col("products") >= float(candidate_limit * 4**depth)).cast("int")
            for depth in _DEPTHS
        )
        tier_depths = tiers.withColumn(
            "depth", when(col("better") < candidate_limit, pruning_depth)
        )
        selected_tiers = tier_depths.dropna().join(
            pending.groupBy("term").agg(collect_set("day").alias("days")), "term"
        )
        hits = lookup_join(matches, selected_tiers, ["term", "rank"]).join(
            listings, [*PRODUCT_KEY, "depth"]
        )
        hits = hits.where(array_contains("days", col("day"))).select(
            "term", "rank", *listings.columns
        )
        pages = materialize(
            top_n_per_key(hits, page_key, [desc("rank"), "id"], page_size)
        )
        pruned_page_keys = pending.join(
            tier_depths.where(~col("depth").eqNullSafe(0)), "term", "left_semi"
        )
        pending = materialize(
            pruned_page_keys.join(
                pages.where(col("place") == page_size), page_key, "left_anti"
            )
        )
        completed_pages.append(pages.join(pending, page_key, "left_anti"))
        candidate_limit *= WIDENING

    results = lookup_join(queries.distinct(), union_all(completed_pages), page_key)
    return results.select(
        "query_id",
        "place",
        "id",
        "name",
        "supermarket",
        "price",
        "extracted_date",
        "rank",
    )
