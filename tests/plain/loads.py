"""Row-by-row reference implementations of the loads. Inserted rows have a null id, since any unused id is valid."""

import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.plain import pages
from tests.plain.common import (
    first_per_key,
    group_rows,
    get_row_key,
    filter_latest_snapshot,
    parse_number,
    format_number,
    select_fields,
)
from tests.plain.tree import parse

NOW = datetime(2025, 4, 2, tzinfo=UTC)
SNAPSHOT_KEY = "supermarket extracted_date"
LISTING_KEY = "name supermarket extracted_date"
OFFER_FIELDS = "discount_value price price_per_unit image url"
STORE_FIELDS = "store_id address schedule holidays latitude longitude"
STORE_ID_KEY = "store_id extracted_date name"
LOCATION_KEY = "latitude longitude extracted_date name"
STAGING_INSERT_DEFAULTS = {"id": None, "created_at": NOW, "updated_at": NOW}
PROD_INSERT_DEFAULTS = {
    "id": None,
    "created_at": NOW,
    "last_updated": NOW,
    "is_active": True,
}


def round_to_decimal(text, precision, scale):
    value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    if abs(value) >= 10 ** (precision - scale):
        raise OverflowError(text)
    return value


def convert_valid_rows(rows, convert):
    for row in rows:
        try:
            yield row | convert(row)
        except ArithmeticError:
            continue


def filled(row, columns):
    return {column: row[column] or "" for column in columns.split()}


def upsert(table, source_rows, key, columns, insert_defaults=PROD_INSERT_DEFAULTS):
    table = [dict(row) for row in table]
    existing_by_key = group_rows(table, key)
    for row in source_rows:
        for match in existing_by_key.get(get_row_key(row, key), []):
            match.update(
                {column: row[column] for column in columns.split() if column in row}
            )
            match["updated_at" if "updated_at" in match else "last_updated"] = NOW
        if get_row_key(row, key) not in existing_by_key:
            table.append(select_fields(row, f"{key} {columns}") | insert_defaults)
    return table


def land_json_stores(tables):
    for document in tables["store_documents"]:
        try:
            stores = pages.parse_strict_json(document["body"])["stores"]
        except (ValueError, TypeError, KeyError):
            continue
        if (
            document["doc_format"] == "json"
            and isinstance(stores, list)
            and all(isinstance(s, dict) for s in stores)
        ):
            for pos, store in enumerate(stores):
                values = map(
                    store.get,
                    [
                        "codtda",
                        "direccion",
                        "horario",
                        "festivos",
                        "latitude",
                        "longitude",
                    ],
                )
                texts = [
                    None if value is None else format_number(value) for value in values
                ]
                yield select_fields(document, f"document_id {SNAPSHOT_KEY}") | {
                    "pos": pos
                } | dict(zip(STORE_FIELDS.split(), texts))


def parse_store_marker(attrs):
    def concat_attrs(separator, names):
        return separator.join(
            filter(None, (attrs.get(name, "").strip() for name in names.split()))
        )

    latitude = parse_number(concat_attrs("", "lat"))
    longitude = parse_number(concat_attrs("", "lng"))
    if (
        latitude is None
        or longitude is None
        or abs(latitude) > 90
        or abs(longitude) > 180
    ):
        return None
    source_id = next(filter(None, map(attrs.get, ["codsa", "codat", "tcm", "id"])), "")
    return {
        "store_id": source_id.strip()
        or ",".join(
            str(round_to_decimal(repr(coord), 9, 5)) for coord in (latitude, longitude)
        ),
        "address": concat_attrs(", ", "address address2 postal city state"),
        "schedule": concat_attrs(" | ", "hours1 hours2"),
        "holidays": "",
        "latitude": format_number(latitude),
        "longitude": format_number(longitude),
        "name": concat_attrs("", "name"),
        "category": concat_attrs("", "category"),
    }


def land_xml_stores(tables):
    stores = [
        select_fields(document, f"document_id {SNAPSHOT_KEY}") | {"pos": pos} | store
        for document in tables["store_documents"]
        if document["doc_format"] == "xml"
        for pos, marker in enumerate(parse(document["body"]).all("marker"))
        if (store := parse_store_marker(marker.attrs))
    ]
    return first_per_key(stores, f"{SNAPSHOT_KEY} store_id", "document_id pos")


def typed_store(row):
    def parse_coordinate(text, precision):
        return (
            round_to_decimal(text, precision, 8)
            if text and set(text) <= set("0123456789.-")
            else None
        )

    if max(len(row["store_id"] or ""), len(row["supermarket"])) > 50:
        raise OverflowError(row)
    coordinates = {
        "latitude": parse_coordinate(row["latitude"], 10),
        "longitude": parse_coordinate(row["longitude"], 11),
    }
    return (
        filled(row, "store_id address schedule holidays")
        | coordinates
        | {"name": row["supermarket"]}
    )


def stage_stores(tables):
    incoming_snapshots = group_rows(tables["raw_stores"], SNAPSHOT_KEY)
    retained_rows = [
        row
        for row in tables["staging_stores"]
        if get_row_key(row, "name extracted_date") not in incoming_snapshots
    ]
    valid_rows = convert_valid_rows(tables["raw_stores"], typed_store)
    return retained_rows + [
        select_fields(row, f"{STORE_FIELDS} extracted_date name")
        | STAGING_INSERT_DEFAULTS
        for row in valid_rows
    ]


def publish_by_id(tables, stores, order):
    return upsert(
        tables["prod_stores"],
        first_per_key(stores, STORE_ID_KEY, order),
        STORE_ID_KEY,
        STORE_FIELDS,
    )


def publish_by_location(tables, stores):
    def priority(row):
        return row["store_id"] is not None, row["store_id"] or "", -row.get("id", 0)

    existing_by_location = group_rows(tables["prod_stores"], LOCATION_KEY)
    upsert_rows = []
    for location, candidates in group_rows(stores, LOCATION_KEY).items():
        selected = dict(max(candidates, key=priority))
        if selected["store_id"] is None:
            del selected["store_id"]
        if selected["address"] is not None and (
            "store_id" in selected or location in existing_by_location
        ):
            upsert_rows.append(selected)
    return upsert(tables["prod_stores"], upsert_rows, LOCATION_KEY, STORE_FIELDS)


def promote_stores_by_id(tables):
    staged = [
        row
        for row in filter_latest_snapshot(tables["staging_stores"], "name")
        if None not in get_row_key(row, "store_id address")
    ]
    return publish_by_id(tables, staged, "id")


def promote_stores_by_location(tables):
    return publish_by_location(
        tables, filter_latest_snapshot(tables["staging_stores"], "name")
    )


def json_stores_daily_load(tables):
    return publish_by_id(
        tables,
        convert_valid_rows(land_json_stores(tables), typed_store),
        "document_id pos",
    )


def xml_stores_daily_load(tables):
    return publish_by_location(
        tables, convert_valid_rows(land_xml_stores(tables), typed_store)
    )


def tile_price(row):
    text = row["price"] or ""
    if set(text) != {","} and not re.search("[0-9]", text):
        return {"price": None}
    return {
        "price": round_to_decimal(
            "".join(c for c in text.replace(",", ".") if c in "0123456789."), 10, 2
        )
    }


def deduplicate_tiles(raw_rows, order):
    def priority(row):
        return [
            (row[column] is None, row[column] or default)
            for column, default in (("discount_value", ""), ("price", 0))
        ]

    offers = sorted(
        convert_valid_rows([row for row in raw_rows if row["name"]], tile_price),
        key=lambda row: get_row_key(row, order),
    )
    deduplicated = [
        max(candidates, key=priority)
        for candidates in group_rows(offers, LISTING_KEY).values()
    ]
    return [
        row | filled(row, "discount_value price_per_unit image url")
        for row in deduplicated
    ]


def typed_impression(row):
    price = (
        round_to_decimal(row["price"], 10, 2)
        if row["price"] and set(row["price"]) <= set("0123456789.")
        else None
    )
    return filled(row, "discount_value price_per_unit name") | {
        "price": price,
        "image": "",
        "url": "",
    }


def filter_raw_feed(tables, feed):
    return [row for row in tables["raw_products"] if row["feed"] == feed]


def stage_tile_products(tables):
    deduplicated = deduplicate_tiles(filter_raw_feed(tables, "tile"), "row_id")
    return upsert(
        tables["staging_products"],
        deduplicated,
        LISTING_KEY,
        OFFER_FIELDS,
        STAGING_INSERT_DEFAULTS,
    )


def stream_offer_upserts(tables):
    return [
        select_fields(row, f"{LISTING_KEY} row_id {OFFER_FIELDS}")
        for row in deduplicate_tiles(filter_raw_feed(tables, "tile"), "row_id")
    ]


def stage_impression_products(tables):
    raw_rows = filter_raw_feed(tables, "impression")
    incoming_snapshots = group_rows(raw_rows, SNAPSHOT_KEY)
    retained_rows = [
        row
        for row in tables["staging_products"]
        if get_row_key(row, SNAPSHOT_KEY) not in incoming_snapshots
    ]
    return retained_rows + [
        select_fields(row, f"{LISTING_KEY} {OFFER_FIELDS}") | STAGING_INSERT_DEFAULTS
        for row in convert_valid_rows(raw_rows, typed_impression)
    ]


def promote_products_by_retailer(tables):
    staged = first_per_key(
        filter_latest_snapshot(tables["staging_products"], ""), LISTING_KEY, "id"
    )
    return upsert(tables["prod_products"], staged, LISTING_KEY, OFFER_FIELDS)


def promote_products_by_name(tables):
    merge_key = "name extracted_date"
    staged = group_rows(
        filter_latest_snapshot(tables["staging_products"], ""), merge_key
    )
    published = group_rows(tables["prod_products"], merge_key)
    unambiguous_rows = [
        rows[0]
        for key, rows in staged.items()
        if len(rows) == 1 and len(published.get(key, [])) <= 1
    ]
    return upsert(
        tables["prod_products"],
        unambiguous_rows,
        merge_key,
        f"{OFFER_FIELDS} supermarket",
    )


def tile_products_daily_load(tables):
    deduplicated = deduplicate_tiles(
        pages.land_tile_products(tables), "base_url cgid page_start pos"
    )
    return upsert(tables["prod_products"], deduplicated, LISTING_KEY, OFFER_FIELDS)


def impression_products_daily_load(tables):
    raw_rows = [
        row | {"price": format_number(row["price"])}
        for row in pages.land_impression_products(tables)
    ]
    return upsert(
        tables["prod_products"],
        convert_valid_rows(raw_rows, typed_impression),
        LISTING_KEY,
        OFFER_FIELDS,
    )


def resume_product_backfill(tables):
    candidates = deduplicate_tiles(filter_raw_feed(tables, "tile"), "row_id")
    candidates += convert_valid_rows(
        filter_raw_feed(tables, "impression"), typed_impression
    )
    return upsert(
        tables["prod_products"],
        first_per_key(candidates, LISTING_KEY, "row_id"),
        LISTING_KEY,
        OFFER_FIELDS,
    )


def all_feeds_nightly_run(tables):
    documents = group_rows(tables["store_documents"], "doc_format")
    impressions = [
        row | {"price": format_number(row["price"])}
        for row in pages.land_impression_products(tables)
    ]
    loads = {
        json_stores_daily_load: (
            documents.get(("json",), []),
            land_json_stores(tables),
            STORE_ID_KEY,
        ),
        xml_stores_daily_load: (
            documents.get(("xml",), []),
            land_xml_stores(tables),
            LOCATION_KEY,
        ),
        tile_products_daily_load: (
            tables["fetch_log"],
            pages.land_tile_products(tables),
            LISTING_KEY,
        ),
        impression_products_daily_load: (
            tables["proxy_captures"],
            impressions,
            LISTING_KEY,
        ),
    }
    audit_entries = []
    for (load, (source, raw_rows, merge_key)), convert in zip(
        loads.items(), [typed_store] * 2 + [tile_price, typed_impression]
    ):
        table = "prod_stores" if convert is typed_store else "prod_products"
        landed = group_rows(raw_rows, SNAPSHOT_KEY)
        existing = group_rows(tables[table], merge_key)
        for snapshot, (first_row, *_) in group_rows(source, SNAPSHOT_KEY).items():
            rows = landed.get(snapshot, [])
            valid_rows = list(
                convert_valid_rows(
                    [row for row in rows if convert is not tile_price or row["name"]],
                    convert,
                )
            )
            keys = group_rows(valid_rows, merge_key).keys()
            dropped_counts = {
                "rejected": len(rows) - len(valid_rows),
                "superseded": len(valid_rows) - len(keys),
            }
            counts = {
                "landed": len(rows),
                "matched": len(keys & existing.keys()),
                "inserted": len(keys - existing.keys()),
            }
            audit_entries.append(
                (
                    table,
                    {"load_name": load.__name__}
                    | select_fields(first_row, SNAPSHOT_KEY)
                    | dropped_counts
                    | counts,
                )
            )
        tables = tables | {table: load(tables)}
    published = {
        "prod_stores": group_rows(tables["prod_stores"], "name extracted_date"),
        "prod_products": group_rows(tables["prod_products"], SNAPSHOT_KEY),
    }
    return [
        row
        | {"published": len(published[table].get(get_row_key(row, SNAPSHOT_KEY), []))}
        for table, row in audit_entries
    ]


# Maps each query that inserts rows to the table whose existing ids the new ids must not collide with.
ID_SOURCE_TABLES = {
    stage_stores: "staging_stores",
    promote_stores_by_id: "prod_stores",
    promote_stores_by_location: "prod_stores",
    json_stores_daily_load: "prod_stores",
    xml_stores_daily_load: "prod_stores",
    stage_tile_products: "staging_products",
    stage_impression_products: "staging_products",
    promote_products_by_retailer: "prod_products",
    promote_products_by_name: "prod_products",
    tile_products_daily_load: "prod_products",
    impression_products_daily_load: "prod_products",
    resume_product_backfill: "prod_products",
}
QUERIES = [
    land_json_stores,
    land_xml_stores,
    stream_offer_upserts,
    all_feeds_nightly_run,
    *ID_SOURCE_TABLES,
]
