"""Factories for test input rows. All shops, products and addresses in the tests are fictional."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gondola.sources.datasets import INPUT_SCHEMAS

SHOP_URL = "https://shop.example"
NAV_CSS_CLASS = "home-food-view__category-SEO-links"


def day(day_number):
    """Return the date for a day number, where day 1 is 1 March 2025."""
    return date(2025, 2, 28) + timedelta(days=day_number)


def at(day_number, **time_offset):
    return datetime(2025, 2, 28, tzinfo=UTC) + timedelta(days=day_number, **time_offset)


def make_arrow_table(name, rows):
    """Build an Arrow table with the schema of the named input table.

    The first (id) column defaults to the 1-based row number. Other omitted columns are null.
    """
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist(
        [{schema.names[0]: row_number} | row for row_number, row in enumerate(rows, 1)],
        schema,
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(output_dir, tables):
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _to_decimal(value):
    return None if value is None else Decimal(str(value))


def _snapshot_fields(on, supermarket="sur"):
    return {"supermarket": supermarket, "extracted_date": day(on)}


def _audit_fields(on):
    return {
        "is_active": True,
        "created_at": at(on, microseconds=1),
        "updated_at": at(on),
        "last_updated": at(on),
    }


def make_product(name, price="1.00", on=30, **fields):
    text_fields = dict.fromkeys(
        ["discount_value", "price_per_unit", "image", "url"], ""
    )
    return (
        _snapshot_fields(on)
        | _audit_fields(on)
        | text_fields
        | {"name": name, "price": _to_decimal(price)}
        | fields
    )


def store(store_id, latitude=40, longitude=-3, on=30, **fields):
    coordinates = {
        "latitude": _to_decimal(latitude),
        "longitude": _to_decimal(longitude),
    }
    text_fields = {
        "store_id": store_id,
        "address": "Calle Sol 1",
        "schedule": "L-S 9-21",
        "holidays": "",
        "name": "sur",
    }
    return (
        {"extracted_date": day(on)}
        | _audit_fields(on)
        | coordinates
        | text_fields
        | fields
    )


def make_raw_product(name, price="1,00 €", on=30, **fields):
    return (
        _snapshot_fields(on)
        | {"feed": "tile", "name": name, "price": price, "discount_value": ""}
        | fields
    )


def make_raw_store(store_id, latitude="40", longitude="-3", on=30, **fields):
    values = {
        "store_id": store_id,
        "latitude": latitude,
        "longitude": longitude,
        "address": "Calle Luna 2",
    }
    return _snapshot_fields(on) | values | fields


def make_store_document(doc_format, body, on=30, **fields):
    return _snapshot_fields(on) | {"doc_format": doc_format, "body": body} | fields


def fetch(path, body, status=200, minute=0, on=30, params=None, **fields):
    query_params = params and [{"param": param, "val": val} for param, val in params]
    request = {"base_url": SHOP_URL, "url": SHOP_URL + path, "params": query_params}
    return (
        _snapshot_fields(on)
        | request
        | {"status": status, "body": body, "fetched_at": at(on, minutes=minute)}
        | fields
    )


def make_grid_fetch(cgid, start, size, body, **fields):
    params = [
        ("sz", str(size)),
        ("cgid", cgid),
        ("start", str(start)),
        ("pmin", "0.01"),
    ]
    return fetch("/grid", body, params=params, **fields)


def make_cache_entry(path, html, on=20):
    key = "urls:" + hashlib.md5((SHOP_URL + path).encode()).hexdigest()
    return {
        "cache_key": key,
        "url": SHOP_URL + path,
        "html": html,
        "fetched_at": at(on),
    }


def render_menu(*hrefs):
    return "".join(f'<li><a href="{href}">Ver todo</a>' for href in hrefs)


def render_result_count(text):
    return f'<div class="product-results-count"><span>{text}</span></div>'


def render_tile(name, price="1,25 €", discount="", href="/p.html"):
    return f"""
        <div class="product"><div class="image-container"><img class="tile-image" src="/i.jpg"></div>
        <div class="tile-body"><div class="pdp-link"><a href="{href}"><h2 class="link product-name-gtm">{name}</h2></a>
        </div><div class="discount-value"><span class="marker">{discount}</span></div>
        <div class="price"><span class="sales"><span class="value">{price}</span></span></div></div></div>"""


def make_capture(path, body, on=30, **fields):
    response = {
        "status": 200,
        "content_type": "text/html; charset=utf-8",
        "captured_at": at(on),
    }
    content = {
        "url": f"https://www.shop.example{path}",
        "body": body.encode() if isinstance(body, str) else body,
    }
    return (
        _snapshot_fields(on)
        | {"shop_domain": "shop.example"}
        | response
        | content
        | fields
    )


def render_listing_page(items, *cards):
    """Render a product listing page. ``items`` is a JSON string or a list; each card is a ``(slug, name)`` tuple."""
    titles = (
        f'<h2 class="product-card__title"><a href="/s/{slug}/R-1/p">{name}</a></h2>'
        for slug, name in cards
    )
    items_json = items if isinstance(items, str) else json.dumps(items)
    return f'<script>window["impressions"] = {items_json};</script>' + "".join(titles)


def search(
    term, visitor_id=1, minute=0, on=30, latitude=40.0, longitude=-3.0, **fields
):
    values = {
        "term": term,
        "visitor_id": visitor_id,
        "latitude": latitude,
        "longitude": longitude,
    }
    return values | {"searched_at": at(on, minutes=minute)} | fields
