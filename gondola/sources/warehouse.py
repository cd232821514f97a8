"""Table definitions and storage layout for the raw, staging and production layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from gondola import schemas
from gondola.sources.tables import DatePartitionedTable, RawTable
from gondola.sources.versions import VersionedTable

_STORE_FIELDS = ("store_id", "address", "schedule", "holidays", "latitude", "longitude")
_PRODUCT_FIELDS = ("discount_value", "price", "price_per_unit", "name", "image", "url")

RAW_COLUMNS = {
    "json_stores": ("document_id", "pos", *_STORE_FIELDS),
    "xml_stores": (*_STORE_FIELDS, "name", "category", "document_id", "pos"),
    "tile_products": ("base_url", "cgid", "page_start", "pos", *_PRODUCT_FIELDS),
    "impression_products": (*_PRODUCT_FIELDS, "source_file", "extracted_category"),
}

# Paths of the staging and production tables, relative to the warehouse root.
TYPED_TABLES = {
    "staging_stores": "staging/stores",
    "staging_products": "staging/products",
    "prod_stores": "prod/stores",
    "prod_products": "prod/products",
}

_STORE_ORDER = ("name", "store_id")

# Staged rows record their source position because ids do not preserve source order. Null for imported rows.
_LANDING_ORDER = {"landing_order": ArrayType(schemas.BIGINT)}


class Warehouse:
    """A catalog of the tables under one root directory. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table, report or model."""
        return f"{self.root}/{name}"

    def raw(self, feed: str) -> RawTable:
        """Return the raw snapshot table for a feed in ``RAW_COLUMNS``. Each feed has its own table."""
        return RawTable(self.spark, self.path(f"raw/{feed}"), RAW_COLUMNS[feed])

    def _typed(
        self, name: str, schema: StructType, sort_by: Sequence[str]
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self.path(TYPED_TABLES[name]), schema, sort_by=sort_by
        )

    @property
    def staging_stores(self) -> DatePartitionedTable:
        """Typed stores, without a unique key."""
        return self._typed(
            "staging_stores",
            schemas.extend_schema(schemas.STAGING_STORES, **_LANDING_ORDER),
            _STORE_ORDER,
        )

    @property
    def staging_products(self) -> DatePartitionedTable:
        """Typed products, without a unique key."""
        schema = schemas.extend_schema(schemas.STAGING_PRODUCTS, **_LANDING_ORDER)
        return self._typed("staging_products", schema, schemas.PRODUCT_KEY)

    @property
    def prod_stores(self) -> DatePartitionedTable:
        """The published store history."""
        return self._typed("prod_stores", schemas.PROD_STORES, _STORE_ORDER)

    @property
    def prod_products(self) -> DatePartitionedTable:
        """The published product history."""
        return self._typed("prod_products", schemas.PROD_PRODUCTS, schemas.PRODUCT_KEY)

    @property
    def search_index(self) -> DatePartitionedTable:
        """The inverted index of the published products."""
        return DatePartitionedTable(
            self.spark,
            self.path("prod/search_index"),
            schemas.SEARCH_INDEX,
            sort_by=("lexeme",),
        )

    @property
    def page_cache(self) -> VersionedTable:
        """The latest page per cache key, partitioned by fetch date. ``fetch_id`` is null for imported rows."""
        schema = schemas.extend_schema(
            schemas.PAGE_CACHE, fetch_id=schemas.BIGINT, fetched_date=schemas.DATE
        )
        versions = DatePartitionedTable(
            self.spark,
            self.path("crawl/page_cache"),
            schema,
            "fetched_date",
            ("cache_key",),
        )
        return VersionedTable(
            versions, ["cache_key"], [desc("fetched_at"), desc("fetch_id")], "fetch_id"
        )

    @property
    def pages_to_fetch(self) -> DatePartitionedTable:
        """Each crawl's requests that could not be served from the page cache or the fetch log."""
        return DatePartitionedTable(
            self.spark, self.path("crawl/pages_to_fetch"), schemas.PAGES_TO_FETCH
        )

    @property
    def repeated_store_ids(self) -> DatePartitionedTable:
        """Store ids that appear at multiple locations for the same supermarket and date."""
        return DatePartitionedTable(
            self.spark,
            self.path("reports/repeated_store_ids"),
            schemas.DUPLICATE_STORE_IDS,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned, full-refresh table and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def quarantine(self, step: str) -> DatePartitionedTable:
        """Return a step's quarantine table, which stores each rejected record as JSON with its rejection reason."""
        return DatePartitionedTable(
            self.spark, self.path(f"quarantine/{step}"), schemas.QUARANTINE
        )

    def set_aside(
        self, step: str, validated_df: DataFrame, chain: str = "supermarket"
    ) -> DataFrame:
        """Quarantine the rows with a non-null ``reason`` and return the valid rows.

        This replaces the step's earlier quarantine records for the same snapshots, so reruns add no duplicates.
        """
        quarantine_df = _to_quarantine_records(
            validated_df.where(col("reason").isNotNull()), chain
        )
        scope_df = validated_df.select(
            col(chain).alias("supermarket"), "extracted_date"
        )
        self.quarantine(step).replace_snapshots(scope_df, quarantine_df)
        return validated_df.where(col("reason").isNull()).drop("reason")


def _to_quarantine_records(
    rejected_df: DataFrame, chain: str = "supermarket"
) -> DataFrame:
    """Convert rejected rows with a ``reason`` to the quarantine schema."""
    payload_columns = [
        name
        for name in rejected_df.columns
        if name not in (chain, "extracted_date", "reason")
    ]
    record_json = to_json(struct(*payload_columns), {"ignoreNullFields": "false"})
    return rejected_df.select(
        col(chain).alias("supermarket"),
        "extracted_date",
        "reason",
        record_json.alias("record"),
    )
