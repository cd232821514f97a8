"""Daily loads, both end to end and as individual steps. Each query reads back and returns the table it wrote."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gondola import schemas
from gondola.analytics import quality
from gondola.feeds import captures, cleaning
from gondola.operators.snapshots import (
    collect_distinct_dates,
    latest_snapshots,
    on_last_date,
)
from gondola.plans import backfill, maintenance, nightly, products, stores
from gondola.queries.workspace import new_pipeline_run, new_warehouse
from gondola.sources import json_lines
from gondola.sources.database import Database
from gondola.sources.datasets import read_feed, read_table


def _typed(raw_df: DataFrame, **column_types: str) -> DataFrame:
    return raw_df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in column_types.items()}
    )


def json_stores_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage and promote all JSON locator documents, and return the production stores.

    This is the tile feed's end-to-end store pipeline. The first row per store id and date is kept. Unparseable
    documents and rows that fail type casting are quarantined.
    """
    run = new_pipeline_run(spark, data_dir, "prod_stores")
    stores.load_json_stores(read_table(spark, data_dir, "store_documents"), run)
    return run.warehouse.prod_stores.read()


def xml_stores_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage and promote all XML locator documents, and return the production stores.

    This is the impression feed's end-to-end store pipeline. Its store ids change between days, so stores are
    matched on coordinates.
    """
    run = new_pipeline_run(spark, data_dir, "prod_stores")
    stores.load_xml_stores(read_table(spark, data_dir, "store_documents"), run)
    return run.warehouse.prod_stores.read()


def tile_products_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage, promote and index all crawls, and return the production products.

    This is the tile feed's end-to-end product pipeline. Pages are read from the cache when available, and tiles
    are deduplicated to the top-ranked one per product name and date.
    """
    run = new_pipeline_run(spark, data_dir, "prod_products")
    fetch_log_df = read_table(spark, data_dir, "fetch_log")
    cache_df = read_table(spark, data_dir, "page_cache")
    products.load_tile_products(fetch_log_df, cache_df, run)
    return run.warehouse.prod_products.read()


def impression_products_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage, promote and index all captured pages, and return the production products.

    This is the impression feed's end-to-end product pipeline. Invalid pages are quarantined without blocking others.
    """
    run = new_pipeline_run(spark, data_dir, "prod_products")
    products.load_impression_products(
        captures.get_latest_pages(read_table(spark, data_dir, "proxy_captures")), run
    )
    return run.warehouse.prod_products.read()


def all_feeds_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four loads against one warehouse and return the ledger of row outcomes per snapshot.

    Each landed row is counted as rejected, superseded by a duplicate, matched to a production row or inserted.
    """
    run = new_pipeline_run(spark, data_dir, "prod_stores", "prod_products")
    nightly.run_nightly(data_dir, run)
    return nightly.get_ledger_table(run.warehouse).read()


def resume_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that stops before promoting its latest date, resume it, and return the production products.

    The second call relies only on state persisted by the first. It promotes the remaining date and skips
    completed ones.
    """
    raw_df = read_table(spark, data_dir, "raw_products")
    run = new_pipeline_run(spark, data_dir, "prod_products")
    backfill.backfill_products(
        raw_df, run, hold_from=max(collect_distinct_dates(raw_df), default=date.max)
    )
    backfill.backfill_products(raw_df, run)
    return run.warehouse.prod_products.read()


def land_json_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land stores from JSON locator documents and return the raw table.

    Every array element is stored as unvalidated text, so later steps can be rerun without the source documents.
    """
    run = new_pipeline_run(spark, data_dir)
    stores.land_json(read_table(spark, data_dir, "store_documents"), run)
    landed_df = _typed(
        run.warehouse.raw("json_stores").read(), document_id="long", pos="int"
    )
    return landed_df.select(
        "document_id", "pos", *landed_df.drop("document_id", "pos").columns
    )


def land_xml_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land XML markers with valid coordinates, one per snapshot and store id, and return the raw table.

    Addresses and opening hours are assembled from their component fields. A marker without an id gets one derived
    from its position.
    """
    run = new_pipeline_run(spark, data_dir)
    stores.land_xml(read_table(spark, data_dir, "store_documents"), run)
    return _typed(run.warehouse.raw("xml_stores").read(), document_id="long", pos="int")


def land_tile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land tiles by traversing each crawl from its menu to its grid pages, and return the raw table.

    Only pages the crawl would request are included, and pagination stops at a category's first empty page.
    Duplicates are kept.
    """
    run = new_pipeline_run(spark, data_dir)
    products.land_tiles(
        read_table(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "page_cache"),
        run,
    )
    return _typed(
        run.warehouse.raw("tile_products").read(), page_start="long", pos="int"
    )


def land_impression_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land products from captured pages, one per snapshot and name, and return the raw table.

    Prices come from each page's embedded product list, which is joined to its product cards for the display names.
    """
    run = new_pipeline_run(spark, data_dir)
    products.land_impressions(
        captures.get_latest_pages(read_table(spark, data_dir, "proxy_captures")), run
    )
    landed_df = _typed(run.warehouse.raw("impression_products").read(), price="double")
    return landed_df.select(
        *schemas.SNAPSHOT_KEY, "name", *landed_df.drop(*schemas.LISTING_KEY).columns
    )


def stage_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every raw store snapshot into staging and return the staging table.

    Coordinates are cast to decimals and missing strings become ''. Snapshots absent from the input are unchanged.
    """
    run = new_pipeline_run(spark, data_dir, "staging_stores")
    stores.stage(read_table(spark, data_dir, "raw_stores"), run)
    return run.warehouse.staging_stores.read().select(*schemas.STAGING_STORES.names)


def stage_tile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the top-ranked raw tile per product and date into staging, and return the staging table.

    Labels such as '1,25 €' are parsed into prices. Products missing from a later same-day crawl remain staged.
    """
    run = new_pipeline_run(spark, data_dir, "staging_products")
    products.stage_tiles(read_feed(spark, data_dir, "tile"), run)
    return run.warehouse.staging_products.read().select(*schemas.STAGING_PRODUCTS.names)


def stage_impression_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every raw impression snapshot into staging and return the staging table.

    Each raw row is either staged or quarantined. Other supermarkets' rows for the same date are unchanged.
    """
    run = new_pipeline_run(spark, data_dir, "staging_products")
    products.stage_impressions(read_feed(spark, data_dir, "impression"), run)
    return run.warehouse.staging_products.read().select(*schemas.STAGING_PRODUCTS.names)


def staging_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run staging and count the rows that would be quarantined, by raw snapshot and reason.

    Run this before a backfill to check whether a snapshot is worth loading.
    """
    return quality.summarize_rejections(
        {
            "stage_stores": cleaning.check_stores(
                read_table(spark, data_dir, "raw_stores")
            ),
            "stage_tile_products": cleaning.validate_tile_products(
                read_feed(spark, data_dir, "tile")
            ),
            "stage_impression_products": cleaning.check_impression_products(
                read_feed(spark, data_dir, "impression")
            ),
        }
    )


def promote_stores_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each supermarket's latest staged snapshot by store id, and return the production stores.

    A matched store gets the staged address, hours and coordinates, and keeps its id. Rows with a null store id or
    address are quarantined.
    """
    run = new_pipeline_run(spark, data_dir, "prod_stores")
    stores.promote_by_id(
        latest_snapshots(read_table(spark, data_dir, "staging_stores"), chain="name"),
        run,
    )
    return run.warehouse.prod_stores.read()


def promote_stores_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each supermarket's latest staged snapshot by coordinates, and return the production stores.

    Intended for feeds with unstable store ids. Ids that end up at multiple locations are reported but not rejected.
    """
    run = new_pipeline_run(spark, data_dir, "prod_stores")
    stores.promote_by_location(
        latest_snapshots(read_table(spark, data_dir, "staging_stores"), chain="name"),
        run,
    )
    return run.warehouse.prod_stores.read()


def promote_products_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged date by name and supermarket, and return the production products.

    This is the standard promotion: supermarkets never overwrite each other, and only that date's partition is
    rewritten.
    """
    run = new_pipeline_run(spark, data_dir, "prod_products")
    products.promote_by_retailer(
        on_last_date(read_table(spark, data_dir, "staging_products")), run
    )
    return run.warehouse.prod_products.read()


def promote_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged date by name only, and return the production products.

    Intended for catalogs with unique names, as it can reassign a product to another supermarket. Names that
    occur in multiple rows are quarantined.
    """
    run = new_pipeline_run(spark, data_dir, "prod_products")
    products.promote_by_name(
        on_last_date(read_table(spark, data_dir, "staging_products")), run
    )
    return run.warehouse.prod_products.read()


def deactivate_delisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate delisted products and return the active flag of every production row.

    A product is delisted once it is missing from its supermarket's last three snapshots. Its history is then
    excluded from search and statistics.
    """
    run = new_pipeline_run(spark, data_dir, "prod_products")
    maintenance.deactivate_delisted(run)
    prod_df = run.warehouse.prod_products.read()
    return prod_df.select(
        "id", "supermarket", "name", "extracted_date", "is_active", "last_updated"
    )


def export_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the production products as JSON Lines and read them back.

    Every object includes all columns for non-Spark consumers. The round trip shows that the export is lossless.
    """
    path = new_warehouse(spark).path("exports/products")
    json_lines.export_json(read_table(spark, data_dir, "prod_products"), path)
    return json_lines.read_export(spark, path, schemas.PROD_PRODUCTS)


def publish_stores_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all production stores to the session's JDBC database and read back the active ones.

    The copy serves SQL clients. The database is configured with ``spark.gondola.jdbc.url``.
    """
    database = Database.from_session(spark)
    database.replace_table(
        read_table(spark, data_dir, "prod_stores"), "published_stores"
    )
    return (
        database.read_table(spark, "published_stores")
        .where("is_active")
        .select(*schemas.STORE.names)
    )
