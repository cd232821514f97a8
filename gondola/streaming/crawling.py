"""Streaming jobs for crawler fetches and proxy captures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import ArrayType

from gondola.feeds import captures, impressions
from gondola.feeds.page_cache import is_successful_fetch
from gondola.functions.instants import utc_date, window_start
from gondola.operators.execution import cached
from gondola.operators.joins import lookup_join
from gondola.operators.ranking import first_per_key
from gondola.operators.snapshots import distinct_snapshots
from gondola.plans.pages import cache_responses
from gondola.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    LISTING_KEY,
    SNAPSHOT_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from gondola.sources.versions import VersionedTable
from gondola.sources.warehouse import Warehouse
from gondola.streaming.runner import StreamingJob

TOO_MANY_REQUESTS = 429

_PARSED_PAGES_SCHEMA = build_schema(
    supermarket=TEXT,
    extracted_date=DATE,
    source_file=TEXT,
    seq=BIGINT,
    impressions=ArrayType(
        build_schema(slug=TEXT, price=DOUBLE, coupon=TEXT, item_variant=TEXT)
    ),
    reason=TEXT,
    cards=ArrayType(build_schema(slug=TEXT, pos=INT, name=TEXT, url=TEXT)),
)
_CAPTURED_PRODUCTS_SCHEMA = build_schema(
    supermarket=TEXT,
    extracted_date=DATE,
    name=TEXT,
    discount_value=TEXT,
    price=DOUBLE,
    price_per_unit=TEXT,
    url=TEXT,
    source_file=TEXT,
    extracted_category=TEXT,
)
_PAGE_ERRORS_SCHEMA = build_schema(
    supermarket=TEXT, extracted_date=DATE, source_file=TEXT, seq=BIGINT, reason=TEXT
)
_FETCHES_SCHEMA = build_schema(
    fetch_id=BIGINT, supermarket=TEXT, status=INT, window_start=TIMESTAMP, day=DATE
)
_HEALTH_COUNT_COLUMNS = (
    "attempts",
    "succeeded",
    "http_errors",
    "timeouts",
    "throttled",
)
_HEALTH_WINDOWS_SCHEMA = build_schema(
    supermarket=TEXT,
    window_start=TIMESTAMP,
    **dict.fromkeys(_HEALTH_COUNT_COLUMNS, BIGINT),
    day=DATE,
)


class PageCacheJob(StreamingJob):
    """Upserts the latest successful response per URL into the page cache from a stream of fetches."""

    name = "page_cache"
    source = "fetch_log"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.cache = warehouse.page_cache

    def apply(self, batch_df: DataFrame) -> None:
        cache_responses(batch_df, self.warehouse)

    def result(self) -> DataFrame:
        return self.cache.read()


class FetchHealthJob(StreamingJob):
    """Counts streamed fetches by supermarket and outcome in tumbling windows."""

    name = "fetch_health"
    source = "fetch_log"

    def __init__(self, warehouse: Warehouse, window: timedelta = timedelta(minutes=10)):
        super().__init__(warehouse)
        self.window = window
        self.fetches = self.table("fetches", _FETCHES_SCHEMA, "day")
        self.windows = self.revised_table(
            "windows", _HEALTH_WINDOWS_SCHEMA, ["window_start", "supermarket"], "day"
        )

    def apply(self, batch_df: DataFrame) -> None:
        fetches_df = batch_df.withColumn(
            "window_start", window_start("fetched_at", self.window)
        )
        dates = self.fetches.add_unseen(
            fetches_df.withColumn("day", utc_date("window_start")), "fetch_id"
        )
        if not dates:
            return
        # Re-aggregate only the batch's time range so that files outside it are skipped.
        start_micros = unix_micros("window_start")
        min_start, max_start = (
            timestamp_micros(lit(bound))
            for bound in fetches_df.agg(
                F.min(start_micros), F.max(start_micros)
            ).first()
        )
        in_batch_range = col("window_start").between(min_start, max_start)
        status = col("status")
        counts_df = (
            self.fetches.read(dates)
            .where(in_batch_range)
            .groupBy("supermarket", "window_start", "day")
            .agg(
                count("*").alias("attempts"),
                count_if(is_successful_fetch()).alias("succeeded"),
                count_if(~is_successful_fetch()).alias("http_errors"),
                count_if(status.isNull()).alias("timeouts"),
                count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            )
        )
        self.windows.replace(
            dates, lambda existing_df: existing_df.where(in_batch_range), counts_df
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")


class CapturedProductsJob(StreamingJob):
    """Maintains each snapshot's deduplicated products from a stream of proxy responses.

    The parsed result of each page's latest response is stored without its HTML. If a later response removes
    a product, the job can fall back to another page that lists it without parsing that page again.
    """

    name = "captured_products"
    source = "proxy_captures"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.pages = VersionedTable(
            self.table("pages", _PARSED_PAGES_SCHEMA),
            captures.PAGE_KEY,
            [desc("seq")],
            "seq",
        )
        self.products = self.revised_table(
            "products", _CAPTURED_PRODUCTS_SCHEMA, LISTING_KEY
        )
        self.quarantine = self.revised_table(
            "quarantine", _PAGE_ERRORS_SCHEMA, captures.PAGE_KEY
        )

    def apply(self, batch_df: DataFrame) -> None:
        responses_df = captures.get_shop_responses(batch_df).select(
            *captures.PAGE_KEY, "seq", "body"
        )
        with cached(impressions.parse_pages(responses_df)) as parsed_df:
            dates = self.pages.add(parsed_df)
            snapshots_df = distinct_snapshots(parsed_df)
        if not dates:
            return

        def filter_affected_snapshots(df: DataFrame) -> DataFrame:
            return lookup_join(df, snapshots_df, SNAPSHOT_KEY, "left_semi")

        latest_pages_df = first_per_key(
            filter_affected_snapshots(self.pages.versions.read(dates)),
            self.pages.key,
            self.pages.order,
        )
        self.quarantine.replace(
            dates,
            filter_affected_snapshots,
            latest_pages_df.where(col("reason").isNotNull()),
        )
        self.products.replace(
            dates,
            filter_affected_snapshots,
            impressions.extract_unique_products(latest_pages_df),
        )

    def result(self) -> DataFrame:
        return self.products.read()
