"""Replay tile feed crawls from the fetch log and report on their coverage and retries.

A crawl covers one shop on one day. All crawls are processed together, with one join per level of the site hierarchy.
HTML makes up most of the data, so pages are parsed in the scan stage and only the extracted values are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    unix_micros,
    when,
)

from gondola.feeds import tile_pages
from gondola.feeds.page_cache import with_cache_key, newest_first, is_successful_fetch
from gondola.feeds.tile_pages import GRID_PAGE_SIZE, GridConfig
from gondola.functions import urls
from gondola.functions.text import is_non_empty
from gondola.operators.execution import materialize, union_all
from gondola.operators.joins import lookup_join
from gondola.operators.ranking import first_per_key
from gondola.schemas import SNAPSHOT_KEY
from gondola.session import configure_small_arrow_batches

CRAWL_KEY = (*SNAPSHOT_KEY, "base_url")
CATEGORY_KEY = (*CRAWL_KEY, "cgid")
_REQUEST_KEY = (*CRAWL_KEY, "full_url")

# SQL LIKE patterns for home and category page URLs, and for grid page URLs.
_FOLDERS, _GRIDS = "%/", "%?cgid=%&start=%"
_PAGINATION_PATTERN = r"(?s)\A(.*)&start=(0|[1-9][0-9]*)&sz=([1-9][0-9]*)\z"


class ReplayResult(NamedTuple):
    """The raw products extracted by the crawls, and the requests that still need to be fetched."""

    tiles: DataFrame
    to_fetch: DataFrame


def _get_latest_per_key(
    pages: DataFrame, key: tuple[str, ...], **value_cols: Column
) -> DataFrame:
    """Return the key columns and ``value_cols`` of the latest page per key."""
    return first_per_key(pages.withColumns(value_cols), key, newest_first()).select(
        *key, *value_cols
    )


def get_top_level_slugs(fetch_log: DataFrame) -> DataFrame:
    """Return the category slugs on each crawl's latest home page, numbered alphabetically."""
    home_pages = _get_latest_per_key(
        tile_pages.filter_home_pages(fetch_log),
        CRAWL_KEY,
        slugs=tile_pages.extract_menu_slugs("body"),
    )
    slugs = home_pages.select(
        *CRAWL_KEY, posexplode(sort_array("slugs")).alias("place", "slug")
    )
    return slugs.select(*CRAWL_KEY, "slug", (col("place") + 1).alias("slug_order"))


def get_category_totals(fetch_log: DataFrame) -> DataFrame:
    """Return the product ``total`` reported on each crawled category's latest page."""
    return _get_latest_per_key(
        tile_pages.filter_category_pages(fetch_log),
        CATEGORY_KEY,
        total=tile_pages.extract_result_total("body"),
    )


def truncate_at_first_empty_page(grid_pages: DataFrame) -> DataFrame:
    """Drop each category's first page without ``tiles`` and all later pages. ``missing`` pages do not count as empty."""
    empty_pages = grid_pages.where(~col("missing") & (F.size("tiles") == 0))
    end_offsets = empty_pages.groupBy(*CATEGORY_KEY).agg(
        F.min("page_start").alias("end")
    )
    is_before_end = col("end").isNull() | (col("page_start") < col("end"))
    return (
        lookup_join(grid_pages, end_offsets, CATEGORY_KEY, "left")
        .where(is_before_end)
        .drop("end")
    )


def _parse_crawl_pages(
    fetch_log: DataFrame, cache: DataFrame, with_tiles: bool
) -> DataFrame:
    """Parse ``slugs``, ``total`` and ``tiles`` from every fetched or ``cached`` page that a crawl may request.

    A page is only parsed as the page types its URL matches. A cache entry whose key does not match its URL could
    be any type, so it is parsed as all of them.
    """
    configure_small_arrow_batches(fetch_log.sparkSession)
    full_url, url = col("full_url"), col("url")
    is_home = full_url == concat("base_url", lit("/"))
    fetched_pages = with_cache_key(fetch_log.where(is_successful_fetch())).withColumns(
        {
            "cached": lit(False),
            "home": is_home,
            "category": full_url.like(_FOLDERS) & ~is_home,
        }
    )
    has_key_mismatch = col("cache_key") != urls.cache_key(url)
    is_home_or_category = url.like(_FOLDERS) | has_key_mismatch
    cached_pages = cache.where(is_non_empty("html")).withColumnRenamed("html", "body")
    cached_pages = cached_pages.withColumns(
        {
            "cached": lit(True),
            "home": is_home_or_category,
            "category": is_home_or_category,
        }
    )
    pages = union_all(
        [
            fetched_pages.withColumn("grid", full_url.like(_GRIDS)),
            cached_pages.withColumn("grid", url.like(_GRIDS) | has_key_mismatch),
        ]
    )

    def body_if(page_type: str) -> Column:
        return when(col(page_type), col("body"))

    value_cols = {
        "slugs": tile_pages.extract_menu_slugs(body_if("home")),
        "total": tile_pages.extract_result_total(body_if("category")),
    }
    value_cols["tiles"] = (
        tile_pages.page_tiles(body_if("grid"))
        if with_tiles
        else lit(None).cast("string")
    )
    parsed_pages = pages.where("home OR category OR grid").withColumns(value_cols)
    return materialize(
        parsed_pages.select(
            "cached", *_REQUEST_KEY, "cache_key", "fetched_at", "fetch_id", *value_cols
        )
    )


def _join_responses(requests: DataFrame, pages: DataFrame, value_col: str) -> DataFrame:
    """Join each request to its page's ``value_col``, preferring the cache, and flag unmatched requests as ``missing``."""
    cached_pages = pages.where("cached").select(
        "cache_key", struct(value_col).alias("in_cache")
    )
    fetched_pages = _get_latest_per_key(
        pages.where("NOT cached"), _REQUEST_KEY, in_log=struct(value_col)
    )
    page = coalesce("in_cache", "in_log")
    return (
        requests.withColumn("cache_key", urls.cache_key("full_url"))
        .join(cached_pages, "cache_key", "left")
        .join(fetched_pages, list(_REQUEST_KEY), "left")
        .withColumns({value_col: page[value_col], "missing": page.isNull()})
        .drop("in_cache", "in_log")
    )


def _traverse_crawls(
    fetch_log: DataFrame, pages: DataFrame, grid: GridConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the home, category and grid page requests of all crawls, joined to their responses."""
    home_requests = (
        fetch_log.select(*CRAWL_KEY)
        .distinct()
        .withColumn("full_url", format_string("%s/", "base_url"))
    )
    home_pages = _join_responses(home_requests, pages, "slugs")
    slugs = home_pages.select(*CRAWL_KEY, explode("slugs").alias("cgid"))
    category_requests = slugs.withColumn(
        "full_url", format_string("%s/%s/", "base_url", "cgid")
    )
    category_pages = materialize(_join_responses(category_requests, pages, "total"))
    grid_pages = _join_responses(
        tile_pages.build_grid_requests(
            category_pages.select(*CATEGORY_KEY, "total"), grid
        ),
        pages,
        "tiles",
    )
    return home_pages, category_pages, grid_pages


def _get_missing_requests(*request_dfs: DataFrame) -> DataFrame:
    return union_all(
        df.where("missing").select(*_REQUEST_KEY, "cache_key") for df in request_dfs
    )


def replay_crawls(
    fetch_log: DataFrame, cache: DataFrame, grid: GridConfig = GridConfig()
) -> ReplayResult:
    """Traverse each crawl from its home page menu through category pages to grid pages, ignoring other fetches."""
    home_pages, category_pages, grid_pages = _traverse_crawls(
        fetch_log, _parse_crawl_pages(fetch_log, cache, with_tiles=True), grid
    )
    grid_pages = materialize(grid_pages)
    tiles = tile_pages.explode_tiles(
        truncate_at_first_empty_page(grid_pages),
        col("tiles"),
        *CATEGORY_KEY,
        "page_start",
    )
    return ReplayResult(
        tiles, _get_missing_requests(home_pages, category_pages, grid_pages)
    )


def to_fetch(
    fetch_log: DataFrame, cache: DataFrame, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Return the same pending requests as :func:`replay_crawls`, without parsing any grid pages."""
    return _get_missing_requests(
        *_traverse_crawls(
            fetch_log, _parse_crawl_pages(fetch_log, cache, with_tiles=False), grid
        )
    )


def coverage(fetch_log: DataFrame, grid: GridConfig = GridConfig()) -> DataFrame:
    """Compare each category's reported total with the grid pages and tiles that its crawl actually fetched.

    A fetched page counts only if its offset and size match a planned page. Planned pages are never expanded into
    rows, so a corrupt total cannot cause a row explosion.
    """
    totals = get_category_totals(fetch_log).withColumn(
        "address", grid.category_address()
    )
    grid_fetches = with_cache_key(fetch_log.where(is_successful_fetch())).where(
        col("full_url").like(_GRIDS)
    )
    url_prefix, start, size = (
        regexp_extract("full_url", _PAGINATION_PATTERN, group) for group in (1, 2, 3)
    )
    fetched_pages = _get_latest_per_key(
        grid_fetches, _REQUEST_KEY, tiles=tile_pages.count_tiles("body")
    ).select(
        *CRAWL_KEY,
        url_prefix.alias("address"),
        start.try_cast("long").alias("start"),
        size.alias("sz"),
        "tiles",
    )
    total, start = col("total"), col("start")
    is_planned = (start % GRID_PAGE_SIZE == 0) & (
        col("sz").try_cast("long") == tile_pages.page_size(total, start)
    )
    tile_count = F.sum(when(is_planned, col("tiles")).otherwise(0))
    planned_pages = expr(f"total DIV {GRID_PAGE_SIZE}") + (
        total % GRID_PAGE_SIZE > 0
    ).cast("int")
    return (
        totals.join(fetched_pages, [*CRAWL_KEY, "address"], "left")
        .groupBy(*CATEGORY_KEY, "total")
        .agg(
            planned_pages.alias("planned_pages"),
            count_if(is_planned).alias("fetched_pages"),
            count_if(is_planned & (col("tiles") == 0)).alias("empty_pages"),
            tile_count.alias("tiles"),
            (total - tile_count).alias("shortfall"),
        )
    )


def _sorted_params() -> Column:
    return when(F.size("params") > 0, sort_array("params"))


def build_retry_report(fetch_log: DataFrame) -> DataFrame:
    """Count the requests that succeeded on the first attempt, on a retry or never, per supermarket and day."""
    attempt = struct("fetched_at", "fetch_id")
    request_stats = (
        fetch_log.select(
            *SNAPSHOT_KEY,
            "url",
            _sorted_params().alias("params"),
            "fetch_id",
            "fetched_at",
            "status",
        )
        .distinct()
        .groupBy(*SNAPSHOT_KEY, "url", "params")
        .agg(
            count("*").alias("attempts"),
            count_if(col("status").isNull()).alias("timeouts"),
            F.min(attempt).alias("first"),
            F.min(when(is_successful_fetch(), attempt)).alias("success"),
        )
    )
    first_attempt = col("first")
    first_success = col("success")
    recovery_seconds = (
        unix_micros(first_success["fetched_at"])
        - unix_micros(first_attempt["fetched_at"])
    ) / 1e6
    return request_stats.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum("timeouts").alias("timeouts"),
        count_if(first_success == first_attempt).alias("first_try"),
        count_if(first_success > first_attempt).alias("recovered"),
        count_if(first_success.isNull()).alias("given_up"),
        avg(when(first_success > first_attempt, recovery_seconds)).alias(
            "avg_recovery_seconds"
        ),
    )
