"""Streaming queries. Each replays one input table in several batches, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from gondola.queries.workspace import new_warehouse
from gondola.sources.datasets import read_table
from gondola.streaming import crawling, offers, searches
from gondola.streaming.runner import StreamingJob, assign_arrival_batches, replay


def _replay_input_table(job: StreamingJob, data_dir: str, id_column: str) -> DataFrame:
    source_df = read_table(job.warehouse.spark, data_dir, job.source)
    return replay(job, source_df, assign_arrival_batches(source_df, id_column))


def stream_captured_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each snapshot's deduplicated products as recaptured pages replace earlier captures.

    A product missing from a recaptured page is deleted, or sourced from another page that still lists it.
    """
    return _replay_input_table(
        crawling.CapturedProductsJob(new_warehouse(spark)), data_dir, "seq"
    )


def stream_page_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page cache incrementally from crawler responses.

    A late-arriving response never overwrites a newer page.
    """
    cache_df = _replay_input_table(
        crawling.PageCacheJob(new_warehouse(spark)), data_dir, "fetch_id"
    )
    return cache_df.select(
        "cache_key", "url", "fetch_id", "fetched_at", md5("html").alias("html_md5")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crawler errors, timeouts and throttling per supermarket in ten-minute windows.

    Redelivered fetches are deduplicated, and a late-arriving fetch updates its window.
    """
    return _replay_input_table(
        crawling.FetchHealthJob(new_warehouse(spark)), data_dir, "fetch_id"
    )


def stream_offer_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the top-ranked tile offer per product and day into staging as offers arrive.

    Competing offers are ranked the same way whether they arrive in one batch or in different batches.
    """
    return _replay_input_table(
        offers.OfferStagingJob(new_warehouse(spark)), data_dir, "row_id"
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each published price that is at least 10% below the product's previous price.

    A late-arriving snapshot can add, update or retract alerts.
    """
    return _replay_input_table(
        offers.PriceDropJob(new_warehouse(spark)), data_dir, "id"
    )


def stream_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and top hit in the current catalog for each incoming search.

    The catalog is analysed once, and each distinct term is matched once.
    """
    job = searches.SearchAnswersJob(
        new_warehouse(spark), read_table(spark, data_dir, "prod_products")
    )
    return _replay_input_table(job, data_dir, "query_id")


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's incoming searches.

    A session ends after more than 30 minutes of inactivity. A late-arriving search can merge two sessions.
    """
    return _replay_input_table(
        searches.SearchSessionsJob(new_warehouse(spark)), data_dir, "query_id"
    )
