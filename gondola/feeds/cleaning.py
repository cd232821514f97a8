"""Give landed text its types.

Each ``check_`` function adds a ``reason`` to the rows that cannot be typed and leaves their values alone, so
the quarantine shows what was landed. The matching ``type_`` function converts the other rows. Turning a
broken value into null instead would be worse than refusing it: a null price outranks every real one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    length,
    lit,
    regexp_replace,
    translate,
    when,
)
from pyspark.sql.types import DecimalType

from gondola.functions.text import is_non_empty
from gondola.operators.ranking import first_per_key
from gondola.schemas import LATITUDE, LISTING_KEY, LONGITUDE, MAX_CODE_LENGTH, PRICE

_PRODUCT_TEXT_COLUMNS = ["discount_value", "price_per_unit", "name", "image", "url"]


def _coordinate_digits(column: str) -> Column:
    return when(col(column).rlike(r"^[0-9.-]+\z"), col(column))


def _tile_price_digits() -> Column:
    """A shelf label without its words and signs. This misreads '2 x 1,50 €' as 21.50, as the history does."""
    price = col("price")
    return when(
        price.rlike(r"[0-9]|^,+\z"),
        translate(regexp_replace(price, "[^0-9,.]+", ""), ",", "."),
    )


def _impression_price_digits() -> Column:
    return when(col("price").rlike(r"^[0-9.]+\z"), col("price"))


def _fails_cast(digits: Column, number_type: DecimalType) -> Column:
    return digits.isNotNull() & digits.try_cast(number_type).isNull()


def check_stores(raw: DataFrame) -> DataFrame:
    """Refuse coordinates that look like numbers but are none or overflow, and overlong codes."""
    reason = (
        when(_fails_cast(_coordinate_digits("latitude"), LATITUDE), "bad_latitude")
        .when(_fails_cast(_coordinate_digits("longitude"), LONGITUDE), "bad_longitude")
        .when(length("store_id") > MAX_CODE_LENGTH, "long_store_id")
        .when(length("supermarket") > MAX_CODE_LENGTH, "long_supermarket")
    )
    return raw.withColumn("reason", reason)


def type_stores(raw: DataFrame) -> DataFrame:
    """Stores in the staging layout, where ``name`` is the supermarket. Other coordinate texts become null."""
    return (
        raw.drop("name", "category")
        .withColumnRenamed("supermarket", "name")
        .fillna("", ["store_id", "address", "schedule", "holidays"])
        .withColumn("latitude", _coordinate_digits("latitude").try_cast(LATITUDE))
        .withColumn("longitude", _coordinate_digits("longitude").try_cast(LONGITUDE))
    )


def validate_tile_products(raw: DataFrame) -> DataFrame:
    """Drop nameless tiles, which are banners, and refuse prices such as '1.234,50 €'."""
    reason = when(_fails_cast(_tile_price_digits(), PRICE), "bad_price")
    return raw.where(is_non_empty("name")).withColumn("reason", reason)


def cast_tile_products(raw: DataFrame) -> DataFrame:
    """Tiles with parsed prices. Null texts stay, because :func:`best_offers` ranks them."""
    return raw.withColumn("price", _tile_price_digits().try_cast(PRICE))


def offer_priority(source_order: Sequence[Column | str]) -> list[Column | str]:
    """The order among rival offers: the greatest discount text, then the greatest price, nulls highest.

    Discounts compare as text, so '-9%' beats '-10%'.
    """
    return [
        desc_nulls_first("discount_value"),
        desc_nulls_first("price"),
        *source_order,
    ]


def deduplicate_offers(
    offers: DataFrame, source_order: Sequence[Column | str]
) -> DataFrame:
    """The first offer of each product and day by :func:`offer_priority`."""
    return first_per_key(offers, LISTING_KEY, offer_priority(source_order))


def without_null_texts(products: DataFrame) -> DataFrame:
    """From staging on, missing text is ''."""
    return products.fillna("", _PRODUCT_TEXT_COLUMNS)


def check_impression_products(raw: DataFrame) -> DataFrame:
    """Refuse prices that look like numbers but are none or overflow."""
    return raw.withColumn(
        "reason", when(_fails_cast(_impression_price_digits(), PRICE), "bad_price")
    )


def cast_impression_products(raw: DataFrame, keep_url: bool = False) -> DataFrame:
    """Impressions in the staging layout. Their links are relative, so they are blanked unless asked for."""
    blanks = dict.fromkeys(["image"] if keep_url else ["image", "url"], lit(""))
    return without_null_texts(raw).withColumns(
        {"price": _impression_price_digits().try_cast(PRICE), **blanks}
    )
