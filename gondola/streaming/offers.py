"""Streaming jobs for raw and published products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from gondola.analytics.history import find_price_drops
from gondola.feeds import cleaning
from gondola.functions.prices import is_offer
from gondola.operators.execution import cached, union_all
from gondola.operators.joins import broadcast_if_small, lookup_join
from gondola.operators.ranking import first_per_key
from gondola.operators.snapshots import collect_distinct_dates
from gondola.schemas import (
    BIGINT,
    DATE,
    LISTING_KEY,
    PRICE,
    PRODUCT_KEY,
    RAW_PRODUCTS,
    TEXT,
    extend_schema,
    build_schema,
)
from gondola.sources.versions import VersionedTable
from gondola.sources.warehouse import Warehouse
from gondola.streaming.runner import StreamingJob

# Number of opening-price partitions to retain. A late snapshot older than all of them requires a price history scan.
RETAINED_OPENINGS = 3

_OFFERS_SCHEMA = build_schema(
    name=TEXT,
    supermarket=TEXT,
    extracted_date=DATE,
    row_id=BIGINT,
    discount_value=TEXT,
    price=PRICE,
    price_per_unit=TEXT,
    image=TEXT,
    url=TEXT,
)
_PRICES_SCHEMA = build_schema(
    id=BIGINT, supermarket=TEXT, name=TEXT, extracted_date=DATE, price=PRICE
)
_ALERTS_SCHEMA = extend_schema(_PRICES_SCHEMA, previous_date=DATE, previous_price=PRICE)


class OfferStagingJob(StreamingJob):
    """Maintains the highest-priority tile offer per product and date from a stream of raw products.

    Null strings are preserved in storage because a null discount ranks above '' when compared with later offers.
    """

    name = "offers"
    source = "raw_products"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        priority = cleaning.offer_priority(["row_id"])
        self.offers = VersionedTable(
            self.table("staging", _OFFERS_SCHEMA), LISTING_KEY, priority, "row_id"
        )
        self.quarantine = self.table(
            "quarantine", extend_schema(RAW_PRODUCTS, reason=TEXT)
        )

    def apply(self, batch_df: DataFrame) -> None:
        validated_df = cleaning.validate_tile_products(
            batch_df.where(col("feed") == "tile")
        )
        self.quarantine.add_unseen(
            validated_df.where(col("reason").isNotNull()), "row_id"
        )
        self.offers.add(
            cleaning.cast_tile_products(
                validated_df.where(col("reason").isNull())
            ).select(*_OFFERS_SCHEMA.names)
        )

    def result(self) -> DataFrame:
        return cleaning.without_null_texts(self.offers.read())


class PriceDropJob(StreamingJob):
    """Maintains alerts for price drops of 10% or more from a stream of published products.

    A late-arriving snapshot can change the previous price of a later snapshot, so alerts for the products in a
    batch are recomputed from the batch's earliest date onward. All other alerts are left unchanged.
    """

    name = "price_drops"
    source = "prod_products"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.prices = self.table("prices", _PRICES_SCHEMA)
        self.openings = self.table(
            "openings", extend_schema(_PRICES_SCHEMA, day=DATE), "day"
        )
        self.alerts = self.revised_table("alerts", _ALERTS_SCHEMA, ["id"])

    def _opening_prices(self, day: date) -> DataFrame:
        """Return each product's latest offer before ``day``, persisted to avoid a full history scan per batch.

        Opening prices are rolled forward from an earlier partition. Partitions after ``day`` are now stale and
        are cleared, as are all but the latest ``RETAINED_OPENINGS`` of the rest.
        """
        existing_dates = collect_distinct_dates(self.openings.read(), "day")
        retained_dates = [
            opening_date for opening_date in existing_dates if opening_date <= day
        ][-RETAINED_OPENINGS:]
        self.openings.clear(set(existing_dates).difference(retained_dates))
        start_date = max(retained_dates, default=date.min)
        incremental_dates = [
            price_date
            for price_date in self.prices.dates()
            if start_date <= price_date < day
        ]
        if incremental_dates:
            history_df = union_all(
                [self.openings.read([start_date]), self.prices.read(incremental_dates)]
            )
            latest_df = first_per_key(
                history_df, PRODUCT_KEY, [desc("extracted_date"), desc("id")]
            )
            self.openings.overwrite(latest_df.withColumn("day", lit(day)))
        return self.openings.read([day]).drop("day")

    def apply(self, batch_df: DataFrame) -> None:
        with cached(
            batch_df.where(is_offer()).select(*_PRICES_SCHEMA.names)
        ) as offers_df:
            if batch_dates := self.prices.add_unseen(offers_df, "id"):
                self._revise_alerts(
                    broadcast_if_small(offers_df.select(*PRODUCT_KEY).distinct()),
                    batch_dates[0],
                )

    def _revise_alerts(self, product_keys_df: DataFrame, start_date: date) -> None:
        """Recompute alerts for the given products from ``start_date`` onward."""

        def filter_affected_products(df: DataFrame) -> DataFrame:
            return lookup_join(df, product_keys_df, PRODUCT_KEY, "left_semi")

        dates = [day for day in self.prices.dates() if day >= start_date]
        price_drops_df = find_price_drops(
            filter_affected_products(
                self._opening_prices(start_date).unionByName(self.prices.read(dates))
            )
        )
        self.alerts.replace(
            dates,
            filter_affected_products,
            price_drops_df.where(col("extracted_date") >= start_date),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
