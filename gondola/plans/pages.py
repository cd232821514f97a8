"""Persist the crawler's page cache and the shop pages captured by the proxy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola import schemas
from gondola.feeds import captures, page_cache
from gondola.functions.instants import utc_date
from gondola.operators.ranking import deduplicate_by_id
from gondola.sources.tables import DatePartitionedTable
from gondola.sources.warehouse import Warehouse


def import_cache(entries_df: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the page cache from externally stored entries."""
    warehouse.page_cache.versions.overwrite(
        entries_df.withColumn("fetched_date", utc_date("fetched_at"))
    )


def cache_responses(fetch_log_df: DataFrame, warehouse: Warehouse) -> None:
    """Add successful responses to the page cache. An entry is only ever superseded by a newer one.

    The write is append-only, so no stored HTML is read or rewritten. Readers select each page's latest version.
    """
    warehouse.page_cache.add(page_cache.build_cache_entries(fetch_log_df))


def split_by_cache(
    fetch_log_df: DataFrame, cache_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Save each request with its cached HTML, if any, and save the distinct cache misses as a list to fetch."""
    requests_df = page_cache.with_cache_key(
        deduplicate_by_id(fetch_log_df.select("fetch_id", "url", "params"), "fetch_id")
    )
    joined_df = page_cache.with_cached_html(requests_df, cache_df).withColumn(
        "hit", col("html").isNotNull()
    )
    resolved_df = warehouse.save(
        "crawl/resolved_requests", joined_df.drop("url", "params")
    )
    warehouse.save(
        "crawl/cache_misses",
        resolved_df.where(~col("hit")).select("full_url", "cache_key").distinct(),
    )
    return resolved_df


def save_captured_pages(responses_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save the latest response per file name, bytes unchanged, with that file's response count in ``responses``."""
    schema = schemas.extend_schema(
        schemas.PROXY_CAPTURES, source_file=schemas.TEXT, responses=schemas.BIGINT
    )
    table = DatePartitionedTable(
        warehouse.spark,
        warehouse.path("crawl/captured_pages"),
        schema,
        sort_by=("supermarket",),
    )
    pages_df = captures.get_latest_pages(responses_df).join(
        captures.count_responses(responses_df), list(captures.PAGE_KEY)
    )
    table.replace_snapshots(responses_df, pages_df)
    return table.read()
