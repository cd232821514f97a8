"""Build canonical request URLs and look them up in the page cache."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_micros

from gondola.functions import urls
from gondola.functions.instants import to_micros, utc_date
from gondola.functions.text import is_non_empty, null_to_empty

MIN_ERROR_STATUS = 400


def is_successful_fetch() -> Column:
    """Return whether a fetch has a non-error HTTP status. The result is null for timeouts, which have no status."""
    return col("status") < MIN_ERROR_STATUS


def newest_first() -> list[Column]:
    """Return the sort order that puts the latest fetch first, breaking ties by ``fetch_id``."""
    return [desc("fetched_at"), desc("fetch_id")]


def with_cache_key(requests: DataFrame) -> DataFrame:
    """Add ``full_url`` and ``cache_key`` columns derived from ``url`` and ``params``."""
    requests_with_url = requests.withColumn(
        "full_url", urls.full_url(col("url"), col("params"))
    )
    return requests_with_url.withColumn("cache_key", urls.cache_key("full_url"))


def get_valid_cached_pages(cache: DataFrame) -> DataFrame:
    """Return the key and ``html`` of non-empty cache entries. Entries never expire, but empty ones are cache misses."""
    return cache.where(is_non_empty("html")).select("cache_key", "html")


def with_cached_html(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Left join requests to the cache on ``cache_key``, adding ``html`` (null on a cache miss)."""
    return requests.join(get_valid_cached_pages(cache), "cache_key", "left")


def build_cache_entries(fetch_log: DataFrame) -> DataFrame:
    """Convert successful fetches to the page cache schema."""
    return with_cache_key(fetch_log.where(is_successful_fetch())).select(
        "cache_key",
        col("full_url").alias("url"),
        null_to_empty("body").alias("html"),
        "fetched_at",
        "fetch_id",
        utc_date("fetched_at").alias("fetched_date"),
    )


def find_stale_entries(cache: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Find cache entries that crawls still use even though the same URL has a more recent successful fetch.

    Entries never expire, so each stale entry carries outdated prices into every new snapshot.
    """
    latest_fetches = (
        with_cache_key(fetch_log.where(is_successful_fetch()))
        .groupBy("cache_key")
        .agg(F.max("fetched_at").alias("refetched_at"))
    )
    hours_behind = (unix_micros("refetched_at") - unix_micros("cached_at")) / to_micros(
        timedelta(hours=1)
    )
    return (
        cache.where(is_non_empty("html"))
        .select("cache_key", "url", col("fetched_at").alias("cached_at"))
        .join(latest_fetches, "cache_key")
        .where(col("refetched_at") > col("cached_at"))
        .withColumn("hours_behind", hours_behind)
    )
