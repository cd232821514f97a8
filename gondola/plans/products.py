"""Product loads: land shop pages as raw snapshots, stage them, then publish and index the product history."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gondola.feeds import captures, cleaning, crawls, impressions
from gondola.feeds.tile_pages import GridConfig
from gondola.functions.numbers import plain_decimal_text
from gondola.operators.execution import cached, materialize, union_all
from gondola.operators.joins import lookup_join
from gondola.operators.merge import find_duplicate_keys
from gondola.operators.ranking import first_per_key
from gondola.operators.snapshots import collect_distinct_dates
from gondola.plans.run import (
    STEPS,
    Run,
    landing_order,
    reload_snapshots,
    staging_order,
    upsert,
)
from gondola.schemas import LISTING_KEY, OFFER_FIELDS
from gondola.search.index import has_index, refresh_index

NAME_KEY = ("name", "extracted_date")


def land_tiles(
    fetch_log: DataFrame, cache: DataFrame, run: Run, grid: GridConfig = GridConfig()
) -> None:
    """Write all tiles reached by the crawls to the raw layer, and record the pages that still need fetching."""
    fetch_log = run.select(fetch_log)
    replay_result = crawls.replay_crawls(fetch_log, cache, grid)
    run.warehouse.pages_to_fetch.replace_snapshots(fetch_log, replay_result.to_fetch)
    run.warehouse.raw("tile_products").replace_snapshots(fetch_log, replay_result.tiles)


def land_impressions(pages: DataFrame, run: Run) -> None:
    """Write the deduplicated products from saved pages to the raw layer, and quarantine invalid pages.

    The pages may come from :func:`gondola.feeds.captures.get_latest_pages` or from a directory of files.
    """
    pages = run.select(pages).select(*captures.PAGE_KEY, "body")
    with cached(impressions.parse_pages(pages)) as parsed_df:
        run.warehouse.set_aside(
            "land_impression_products", parsed_df.select(*captures.PAGE_KEY, "reason")
        )
        products_df = impressions.extract_unique_products(parsed_df).withColumn(
            "price", plain_decimal_text(col("price"))
        )
        run.warehouse.raw("impression_products").replace_snapshots(
            parsed_df, products_df
        )


def select_best_tiles(
    raw_df: DataFrame, run: Run, order: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Return the best offer per product and day from raw tiles. Tiles with an invalid price are quarantined."""
    valid_df = run.warehouse.set_aside(
        "stage_tile_products", cleaning.validate_tile_products(raw_df)
    )
    return cleaning.without_null_texts(
        cleaning.deduplicate_offers(cleaning.cast_tile_products(valid_df), order)
    )


def cast_impressions(raw_df: DataFrame, run: Run, keep_url: bool = False) -> DataFrame:
    """Cast raw impressions to the staging schema. Rows with an invalid price are quarantined."""
    valid_df = run.warehouse.set_aside(
        "stage_impression_products", cleaning.check_impression_products(raw_df)
    )
    return cleaning.cast_impression_products(valid_df, keep_url)


def stage_tiles(
    raw_df: DataFrame, run: Run, order: Sequence[Column | str] = ("row_id",)
) -> None:
    """Upsert the best tiles into staging. Products missing from a same-day rerun are not deleted."""
    upsert(
        run.warehouse.staging_products,
        select_best_tiles(raw_df, run, order),
        LISTING_KEY,
        OFFER_FIELDS,
        run,
    )


def stage_impressions(
    raw_df: DataFrame,
    run: Run,
    order: Sequence[str] = ("row_id",),
    keep_url: bool = False,
) -> None:
    """Cast raw impressions and reload their snapshots in staging. ``order`` breaks ties between duplicate names."""
    typed_df = cast_impressions(raw_df, run, keep_url).select(
        "*", landing_order(*order)
    )
    reload_snapshots(
        run.warehouse.staging_products, raw_df, typed_df, [*LISTING_KEY, *order], run
    )


def _publish(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], run: Run
) -> None:
    """Upsert into the production products table, and refresh its search index if one exists."""
    dates_to_reindex = collect_distinct_dates(df) if has_index(run.warehouse) else []
    upsert(run.warehouse.prod_products, df, key, columns, run)
    refresh_index(run.warehouse, dates_to_reindex)


def promote_by_retailer(staged: DataFrame, run: Run) -> None:
    """Publish the first staged row per name, supermarket and day."""
    _publish(
        first_per_key(staged, LISTING_KEY, staging_order(staged)),
        LISTING_KEY,
        OFFER_FIELDS,
        run,
    )


def promote_by_name(staged: DataFrame, run: Run) -> None:
    """Publish staged rows keyed only on name and day, which can reassign a product to another supermarket.

    If a key is duplicated in staging or in production, the match is ambiguous and its staged rows are
    quarantined.
    """
    prod_table = run.warehouse.prod_products
    dfs_by_reason = {
        "name_repeated_in_staging": staged,
        "name_repeated_in_production": prod_table.read(collect_distinct_dates(staged)),
    }
    duplicates_df = union_all(
        find_duplicate_keys(df, NAME_KEY).withColumn("reason", lit(reason))
        for reason, df in dfs_by_reason.items()
    )
    reasons_df = duplicates_df.groupBy(*NAME_KEY).agg(F.max("reason").alias("reason"))
    valid_df = run.warehouse.set_aside(
        "promote_products",
        materialize(lookup_join(staged, reasons_df, NAME_KEY, "left")),
    )
    _publish(valid_df, NAME_KEY, [*OFFER_FIELDS, "supermarket"], run)


def _publishing_steps(feed: str, run: Run) -> dict[str, Callable[[], None]]:
    """Build the 'promote' and 'index' steps. Promotion refreshes an existing index, so 'index' only adds missing dates."""
    warehouse = run.warehouse
    return {
        "promote": lambda: promote_by_retailer(
            run.staged_from(feed, warehouse.staging_products), run
        ),
        "index": lambda: refresh_index(
            warehouse, set(run.dates).difference(warehouse.search_index.dates())
        ),
    }


def load_tile_products(
    fetch_log: DataFrame,
    cache: DataFrame,
    run: Run,
    steps: Collection[str] = STEPS,
    grid: GridConfig = GridConfig(),
) -> None:
    """Run the tile feed's product load, or only the given ``steps``. Every step is safe to rerun."""
    run = run.for_input(fetch_log)
    crawl_order = [
        "base_url",
        "cgid",
        col("page_start").cast("long"),
        col("pos").cast("int"),
    ]
    plan = {
        "land": lambda: land_tiles(fetch_log, cache, run, grid),
        "stage": lambda: stage_tiles(
            run.warehouse.raw("tile_products").read(run.dates), run, crawl_order
        ),
        **_publishing_steps("tile_products", run),
    }
    run.execute(plan, steps)


def load_impression_products(
    pages: DataFrame, run: Run, steps: Collection[str] = STEPS
) -> None:
    """Run the impression feed's product load, or only the given ``steps``. Every step is safe to rerun."""
    run = run.for_input(pages)
    plan = {
        "land": lambda: land_impressions(pages, run),
        "stage": lambda: stage_impressions(
            run.warehouse.raw("impression_products").read(run.dates), run, order=()
        ),
        **_publishing_steps("impression_products", run),
    }
    run.execute(plan, steps)
