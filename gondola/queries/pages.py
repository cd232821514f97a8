"""Queries over pages fetched by the crawler and captured by the proxy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, md5, posexplode

from gondola.feeds import captures, crawls, impressions, page_cache, tile_pages
from gondola.operators.ranking import deduplicate_by_id
from gondola.plans import pages
from gondola.queries.workspace import new_warehouse
from gondola.sources.datasets import read_table


def _read_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.get_latest_pages(read_table(spark, data_dir, "proxy_captures"))


def _project_distinct_fetches(pages: DataFrame, **values: Column) -> DataFrame:
    """Add the ``values`` columns and deduplicate by ``fetch_id``, dropping ``body`` first to avoid shuffling it."""
    return deduplicate_by_id(pages.withColumns(values).drop("body"), "fetch_id")


def menu_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category links from the menu of every fetched home page.

    Returns the raw 'Ver todo' links in page order, showing which categories were available to the crawler.
    """
    home_pages_df = tile_pages.filter_home_pages(
        read_table(spark, data_dir, "fetch_log")
    )
    links_df = _project_distinct_fetches(
        home_pages_df, hrefs=tile_pages.extract_menu_hrefs("body")
    ).select("*", posexplode("hrefs"))
    return links_df.select(
        "fetch_id", "pos", *crawls.CRAWL_KEY, col("col").alias("href")
    )


def top_level_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level category slugs that each crawl must visit.

    Each slug is the first path segment of a menu link on the crawl's latest home page.
    """
    return crawls.get_top_level_slugs(read_table(spark, data_dir, "fetch_log"))


def category_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product count reported by each fetched category page.

    The count determines how many grid pages are requested. It defaults to 0 if missing or unparseable.
    """
    category_pages_df = tile_pages.filter_category_pages(
        read_table(spark, data_dir, "fetch_log")
    )
    return _project_distinct_fetches(
        category_pages_df, total=tile_pages.extract_result_total("body")
    ).select("fetch_id", *crawls.CATEGORY_KEY, "total")


def plan_grid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the paginated requests needed to cover each crawled category.

    Each request covers up to 100 products and includes its canonical URL and cache key.
    """
    return tile_pages.build_grid_requests(
        crawls.get_category_totals(read_table(spark, data_dir, "fetch_log"))
    )


def extract_product_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product tiles from every fetched grid page.

    Name, prices, discount, image and link are returned as they appear on the page. Pages that no crawl reaches
    are included.
    """
    grid_pages_df = tile_pages.filter_grid_pages(
        read_table(spark, data_dir, "fetch_log")
    )
    return tile_pages.explode_tiles(
        _project_distinct_fetches(grid_pages_df, tiles=tile_pages.page_tiles("body")),
        col("tiles"),
        "fetch_id",
    )


def pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's requests that have neither a cache entry nor a successful fetch.

    This is the crawl frontier. Fetching it can reveal more requests, one level of the site at a time.
    """
    return crawls.to_fetch(
        read_table(spark, data_dir, "fetch_log"),
        read_table(spark, data_dir, "page_cache"),
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's reported product count with the pages and tiles actually fetched.

    A shortfall indicates failed requests, empty pages or an incorrect reported count.
    """
    return crawls.coverage(read_table(spark, data_dir, "fetch_log"))


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retried and abandoned requests per supermarket and date.

    Also reports the mean time to recovery, which helps with tuning timeouts and retry delays.
    """
    return crawls.build_retry_report(read_table(spark, data_dir, "fetch_log"))


def resolve_cached_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical URL, cache key and cache hit flag for each logged request.

    Hits are saved with their HTML, and distinct misses are saved as a list of pages to fetch.
    """
    fetch_log_df = read_table(spark, data_dir, "fetch_log")
    cache_df = read_table(spark, data_dir, "page_cache")
    resolved_df = pages.split_by_cache(fetch_log_df, cache_df, new_warehouse(spark))
    return resolved_df.select(
        "fetch_id", "full_url", "cache_key", "hit", md5("html").alias("html_md5")
    )


def upsert_page_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert successful fetches into the page cache and return the updated cache.

    The latest page per URL is kept and errors are never cached, so batches can be merged in any order.
    """
    warehouse = new_warehouse(spark)
    pages.import_cache(read_table(spark, data_dir, "page_cache"), warehouse)
    pages.cache_responses(read_table(spark, data_dir, "fetch_log"), warehouse)
    return warehouse.page_cache.read().select(
        "cache_key", "url", md5("html").alias("html_md5"), "fetched_at"
    )


def stale_cached_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cache entries older than a successful fetch of the same URL, with the lag in hours.

    Crawls prefer the cache, so these entries keep serving outdated prices until they are replaced.
    """
    return page_cache.find_stale_entries(
        read_table(spark, data_dir, "page_cache"),
        read_table(spark, data_dir, "fetch_log"),
    )


def select_captured_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the supermarket pages in the proxy log, keeping the latest response per file name.

    The proxy records all browser traffic. Only the supermarket's own HTML pages are kept for extraction.
    """
    saved_df = pages.save_captured_pages(
        read_table(spark, data_dir, "proxy_captures"), new_warehouse(spark)
    )
    body = coalesce("body", lit(b""))
    size = length(body).cast("long").alias("body_bytes")
    digest = md5(body).alias("body_md5")
    return saved_df.select(*captures.PAGE_KEY, "seq", "url", size, digest, "responses")


def overwritten_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captured URLs that were overwritten by a later capture with the same file name.

    File names are truncated to 100 characters, so long URLs can collide and the earlier page's products are lost.
    """
    return captures.find_overwritten_pages(
        read_table(spark, data_dir, "proxy_captures")
    )


def extract_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the embedded JSON product list from each valid saved page.

    Sites embed this list for analytics. It contains each product's slug, price, coupon and unit price.
    """
    return impressions.explode_impressions(
        impressions.parse_pages(_read_saved_pages(spark, data_dir))
    )


def extract_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the display name and link per product slug from each saved page.

    The embedded list identifies products only by slug, so their names come from these cards.
    """
    return impressions.explode_cards(
        impressions.with_cards(_read_saved_pages(spark, data_dir))
    )


def page_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved pages that failed product extraction, with the failure reason.

    Possible reasons are invalid UTF-8, a missing product list, malformed JSON or an element without a valid price.
    """
    parsed_df = impressions.parse_pages(_read_saved_pages(spark, data_dir))
    return parsed_df.select(*captures.PAGE_KEY, "seq", "reason").where(
        col("reason").isNotNull()
    )


def extract_nav_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category links from the navigation of saved landing pages.

    Each link has a label, slug, category code and absolute URL, identifying the pages to visit in a capture session.
    """
    return captures.nav_categories(_read_saved_pages(spark, data_dir))


def nav_category_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct navigation categories per supermarket and date.

    Compare dates to see which categories were added or removed.
    """
    return captures.aggregate_nav_slugs(extract_nav_categories(spark, data_dir))


def capture_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each captured page's link depth from a landing page.

    A null depth means the page is unreachable from any landing page because intermediate pages were not captured.
    """
    return captures.compute_link_depths(read_table(spark, data_dir, "proxy_captures"))
