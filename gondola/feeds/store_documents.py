"""Extract stores from store locator documents: JSON for the tile feed, XML markers for the impression feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    format_string,
    lit,
    make_valid_utf8,
    posexplode,
    when,
    xxhash64,
)

from gondola.functions import markup
from gondola.functions.binding import evaluate_once
from gondola.functions.geo import is_valid_coordinate
from gondola.functions.json_values import (
    variant_to_text,
    parse_objects,
    parse_json_strict,
)
from gondola.functions.numbers import parse_finite_number, plain_decimal_text
from gondola.functions.text import (
    is_non_empty,
    join_non_blank,
    null_to_empty,
    or_null,
    strip,
)
from gondola.operators.ranking import first_per_key
from gondola.schemas import SNAPSHOT_KEY

DOCUMENT_KEY = ("document_id", *SNAPSHOT_KEY)

# Maps each raw column to its source field in a JSON store object.
JSON_FIELD_MAPPING = {
    "store_id": "codtda",
    "address": "direccion",
    "schedule": "horario",
    "holidays": "festivos",
    "latitude": "latitude",
    "longitude": "longitude",
}

# XML marker attributes: IDs (from most to least stable), address components and opening hours.
MARKER_ID_ATTRIBUTES = ("codsa", "codat", "tcm", "id")
MARKER_ADDRESS_ATTRIBUTES = ("address", "address2", "postal", "city", "state")
MARKER_HOURS_ATTRIBUTES = ("hours1", "hours2")
MARKER_ATTRIBUTES = (
    "lat",
    "lng",
    "name",
    "category",
    *MARKER_ID_ATTRIBUTES,
    *MARKER_ADDRESS_ATTRIBUTES,
    *MARKER_HOURS_ATTRIBUTES,
)


def documents_from_files(files: DataFrame, doc_format: str) -> DataFrame:
    """Convert saved files to locator documents. The ID is a file name hash and decides which duplicate store is kept."""
    decoded_body = make_valid_utf8(col("body").cast("string"))
    return files.withColumns(
        {
            "document_id": xxhash64("source_file"),
            "doc_format": lit(doc_format),
            "body": decoded_body,
        }
    )


def parse_json_documents(documents: DataFrame) -> DataFrame:
    """Parse the ``stores`` array of each JSON document, setting a ``reason`` if the document is invalid."""
    body, stores = col("body"), col("stores")
    reason = (
        when(forall(stores, lambda store: store.isNotNull()), None)
        .when(~is_non_empty(body), "empty_body")
        .when(parse_json_strict(body, "string").isNull(), "bad_json")
        .otherwise("no_store_array")
    )
    return (
        documents.where(col("doc_format") == "json")
        .withColumn(
            "stores",
            evaluate_once(
                parse_objects(body, JSON_FIELD_MAPPING.values(), inside="stores")
            ),
        )
        .select(*DOCUMENT_KEY, "stores", reason.alias("reason"))
    )


def json_stores(valid_documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one raw store per array element. Stores are not validated or deduplicated."""
    return valid_documents.select(
        *DOCUMENT_KEY, posexplode("stores").alias("pos", "store")
    ).select(
        *DOCUMENT_KEY,
        "pos",
        *(
            variant_to_text(col("store")[field]).alias(col_name)
            for col_name, field in JSON_FIELD_MAPPING.items()
        ),
    )


def parse_markers(documents: DataFrame) -> DataFrame:
    """Parse XML documents into one row per marker, setting a ``reason`` if its coordinates are missing or invalid.

    Parsing is lenient because a strict XML parser would lose everything after an unescaped '&'.
    """
    markers = markup.select(
        "body", "marker", **{name: markup.attribute(name) for name in MARKER_ATTRIBUTES}
    )
    latitude = col("latitude")
    longitude = col("longitude")
    reason = when(
        latitude.isNull() | longitude.isNull(), "unreadable_coordinates"
    ).when(~is_valid_coordinate(latitude, longitude), "coordinates_out_of_range")
    return (
        documents.where(col("doc_format") == "xml")
        .select(*DOCUMENT_KEY, posexplode(markers).alias("pos", "marker"))
        .select(*DOCUMENT_KEY, "pos", "marker.*")
        .withColumns(
            {
                "latitude": parse_finite_number(strip("lat")),
                "longitude": parse_finite_number(strip("lng")),
            }
        )
        .withColumn("reason", reason)
    )


def extract_marker_stores(valid_markers: DataFrame) -> DataFrame:
    """Convert markers to raw stores and deduplicate them, keeping the first per snapshot and store ID.

    The ID is selected before whitespace is stripped, so a whitespace-only ``codsa`` does not fall back to ``codat``.
    It falls back to the coordinates instead, like a marker with no ID.
    """
    source_id = strip(coalesce(*map(or_null, MARKER_ID_ATTRIBUTES)))
    stores = valid_markers.select(
        *DOCUMENT_KEY,
        "pos",
        coalesce(
            or_null(source_id), format_string("%.5f,%.5f", "latitude", "longitude")
        ).alias("store_id"),
        join_non_blank(", ", *MARKER_ADDRESS_ATTRIBUTES).alias("address"),
        join_non_blank(" | ", *MARKER_HOURS_ATTRIBUTES).alias("schedule"),
        lit("").alias("holidays"),
        *(
            plain_decimal_text(col(col_name)).alias(col_name)
            for col_name in ("latitude", "longitude")
        ),
        *(
            null_to_empty(strip(col_name)).alias(col_name)
            for col_name in ("name", "category")
        ),
    )
    return first_per_key(stores, [*SNAPSHOT_KEY, "store_id"], ["document_id", "pos"])
