"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gondola import schemas
from gondola.session import configure_small_arrow_batches
from gondola.sources.warehouse import TYPED_TABLES, Warehouse

INPUT_SCHEMAS = {
    "store_documents": schemas.STORE_DOCUMENTS,
    "fetch_log": schemas.FETCH_LOG,
    "page_cache": schemas.PAGE_CACHE,
    "proxy_captures": schemas.PROXY_CAPTURES,
    "raw_stores": schemas.RAW_STORES,
    "raw_products": schemas.RAW_PRODUCTS,
    "staging_stores": schemas.STAGING_STORES,
    "staging_products": schemas.STAGING_PRODUCTS,
    "prod_stores": schemas.PROD_STORES,
    "prod_products": schemas.PROD_PRODUCTS,
    "search_log": schemas.SEARCH_LOG,
    "match_labels": schemas.MATCH_LABELS,
}

# These tables contain full page bodies, so they need small Arrow batches even if their session is not the active one.
_PAGE_TABLES = ("store_documents", "fetch_log", "page_cache", "proxy_captures")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory using its declared schema.

    ``data_dir`` may also be a warehouse root, in which case its staging and production tables are used.
    """
    schema = INPUT_SCHEMAS[name]
    if name in _PAGE_TABLES:
        configure_small_arrow_batches(spark)
    if (
        name in TYPED_TABLES
        and (
            warehouse_table := getattr(Warehouse(spark, data_dir), name)
        ).folder.exists()
    ):
        return warehouse_table.read().select(*schema.names)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw products of the 'tile' or 'impression' feed."""
    return read_table(spark, data_dir, "raw_products").where(col("feed") == feed)
