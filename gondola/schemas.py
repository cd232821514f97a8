"""Schemas of the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BYTES = BinaryType()
PRICE = DecimalType(10, 2)
LATITUDE = DecimalType(10, 8)
LONGITUDE = DecimalType(11, 8)

# Maximum length of a store id or supermarket name in the store tables.
MAX_CODE_LENGTH = 50


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema.fields, *build_schema(**columns).fields])


STORE_DOCUMENTS = build_schema(
    document_id=BIGINT,
    supermarket=TEXT,
    extracted_date=DATE,
    doc_format=TEXT,
    body=TEXT,
)
FETCH_LOG = build_schema(
    fetch_id=BIGINT,
    supermarket=TEXT,
    extracted_date=DATE,
    base_url=TEXT,
    url=TEXT,
    params=ArrayType(build_schema(param=TEXT, val=TEXT)),
    status=INT,
    body=TEXT,
    fetched_at=TIMESTAMP,
)
PAGE_CACHE = build_schema(cache_key=TEXT, url=TEXT, html=TEXT, fetched_at=TIMESTAMP)
PROXY_CAPTURES = build_schema(
    seq=BIGINT,
    supermarket=TEXT,
    extracted_date=DATE,
    shop_domain=TEXT,
    url=TEXT,
    status=INT,
    content_type=TEXT,
    body=BYTES,
    captured_at=TIMESTAMP,
)
SEARCH_LOG = build_schema(
    query_id=BIGINT,
    visitor_id=BIGINT,
    term=TEXT,
    searched_at=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
MATCH_LABELS = build_schema(
    pair_id=BIGINT,
    left_supermarket=TEXT,
    left_name=TEXT,
    right_supermarket=TEXT,
    right_name=TEXT,
    same_product=BOOLEAN,
)

RAW_STORES = build_schema(
    row_id=BIGINT,
    supermarket=TEXT,
    extracted_date=DATE,
    store_id=TEXT,
    address=TEXT,
    schedule=TEXT,
    holidays=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    name=TEXT,
    category=TEXT,
)
RAW_PRODUCTS = build_schema(
    row_id=BIGINT,
    supermarket=TEXT,
    extracted_date=DATE,
    feed=TEXT,
    discount_value=TEXT,
    price=TEXT,
    price_per_unit=TEXT,
    name=TEXT,
    image=TEXT,
    url=TEXT,
    source_file=TEXT,
    extracted_category=TEXT,
)

# In the staging and production store tables, ``name`` holds the supermarket name.
STORE = build_schema(
    id=BIGINT,
    store_id=TEXT,
    address=TEXT,
    schedule=TEXT,
    holidays=TEXT,
    latitude=LATITUDE,
    longitude=LONGITUDE,
    extracted_date=DATE,
    name=TEXT,
)
PRODUCT = build_schema(
    id=BIGINT,
    discount_value=TEXT,
    price=PRICE,
    price_per_unit=TEXT,
    name=TEXT,
    image=TEXT,
    url=TEXT,
    supermarket=TEXT,
    extracted_date=DATE,
)
STAGING_STORES = extend_schema(STORE, created_at=TIMESTAMP, updated_at=TIMESTAMP)
STAGING_PRODUCTS = extend_schema(PRODUCT, created_at=TIMESTAMP, updated_at=TIMESTAMP)
PROD_STORES = extend_schema(
    STORE, is_active=BOOLEAN, created_at=TIMESTAMP, last_updated=TIMESTAMP
)
PROD_PRODUCTS = extend_schema(
    PRODUCT, is_active=BOOLEAN, created_at=TIMESTAMP, last_updated=TIMESTAMP
)

SEARCH_INDEX = build_schema(
    id=BIGINT, pos=INT, lexeme=TEXT, weight=TEXT, extracted_date=DATE
)
QUARANTINE = build_schema(
    supermarket=TEXT, extracted_date=DATE, reason=TEXT, record=TEXT
)
PAGES_TO_FETCH = build_schema(
    supermarket=TEXT, extracted_date=DATE, base_url=TEXT, full_url=TEXT, cache_key=TEXT
)
DUPLICATE_STORE_IDS = build_schema(
    name=TEXT, extracted_date=DATE, store_id=TEXT, holders=BIGINT
)

# A snapshot is one supermarket's listings on one day; a product's name identifies it across snapshots.
SNAPSHOT_KEY = ("supermarket", "extracted_date")
PRODUCT_KEY = ("supermarket", "name")
LISTING_KEY = ("name", "supermarket", "extracted_date")
OFFER_FIELDS = ("discount_value", "price", "price_per_unit", "image", "url")
