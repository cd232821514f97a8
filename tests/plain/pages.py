"""Reference implementations of the queries over fetched and captured pages, processed one page at a time."""

import json
import re
from urllib.parse import urldefrag, urlencode, urljoin, urlsplit

from tests.plain.common import (
    distinct,
    first_per_key,
    group_rows,
    get_row_key,
    last_per_key,
    md5,
    parse_number,
    format_number,
    select_fields,
)
from tests.plain.tree import parse

CRAWL_KEY = "supermarket extracted_date base_url"
PAGE_KEY = "supermarket extracted_date source_file"
FETCH_ORDER = "fetched_at fetch_id"
NAV_SELECTOR = "nav.home-food-view__category-SEO-links"
CATEGORIES = ["Productos Frescos", "La Despensa", "Parafarmacia", "Mascotas", "Bebé"]
CATEGORY_KEYWORDS = [
    "productos-frescos",
    "la-despensa",
    "parafarmacia",
    "mascotas",
    "bebe",
]
CATEGORY_CODES = ["cat20002", "cat20001", "cat20008", "cat20007", "cat20006"]


def split_url_path(url):
    return list(filter(None, urlsplit(url).path.split("/")))


def make_cache_key_fields(address):
    return {"full_url": address, "cache_key": "urls:" + md5(address)}


def fetches(tables):
    for row in distinct(tables["fetch_log"], "fetch_id"):
        query = urlencode(
            sorted(
                (str(pair["param"]), str(pair["val"])) for pair in row["params"] or []
            )
        )
        yield row | make_cache_key_fields(row["url"] + (query and "?" + query))


def get_successful_fetches(tables):
    return [
        row
        for row in fetches(tables)
        if row["status"] is not None and row["status"] < 400
    ]


def get_homepage_fetches(tables):
    return [
        row
        for row in get_successful_fetches(tables)
        if not row["params"] and row["url"] == row["base_url"] + "/"
    ]


def menu(body):
    links = [
        a
        for a in parse(body).all("a")
        if [type(child) for child in a.children] == [str]
    ]
    return [a.attrs.get("href") for a in links if "Ver todo" in a.children[0]]


def slugs(body):
    return sorted(
        {
            segment.lower()
            for href in menu(body)
            for segment in split_url_path(href or "")[:1]
        }
    )


def total(body):
    text = (
        parse(body)
        .first(".product-results-count span", ".product-results-count")
        .text()
    )
    count = int("0" + "".join(re.findall("[0-9]", text.partition(" ")[0])))
    return count if count < 2**63 else 0


def build_grid_requests(base_url, cgid, count):
    for start in range(0, count, 100):
        size = min(100, count - start)
        query = urlencode({"cgid": cgid, "pmin": "0.01", "start": start, "sz": size})
        yield {"page_start": start, "sz": size} | make_cache_key_fields(
            f"{base_url}/grid?{query}"
        )


def tiles(body, base_url):
    for pos, tile in enumerate(parse(body).all("div.product")):
        details = tile.first(".tile-body")
        image = tile.first(".image-container img.tile-image")
        href = tile.first(
            ".pdp-link a[href]", ".image-container a[href]", "a[href]"
        ).attrs.get("href", "")
        yield {
            "pos": pos,
            "discount_value": details.first(".discount-value .marker").text(),
            "price": details.first(".price .sales .value").text(),
            "price_per_unit": details.first(
                ".unit-price-row .unit-price-per-unit"
            ).text(),
            "name": tile.first(".pdp-link h2.link.product-name-gtm").text(),
            "image": image.attrs.get("src") if image.tag else "",
            "url": href and urljoin(base_url, href),
        }


def get_category_pages(tables):
    for row in get_successful_fetches(tables):
        match = re.fullmatch(re.escape(row["base_url"]) + "/([^/]+)/", row["url"])
        if match and not row["params"]:
            yield row | {"cgid": match[1], "total": total(row["body"])}


def menu_category_links(tables):
    for row in get_homepage_fetches(tables):
        for pos, href in enumerate(menu(row["body"])):
            yield select_fields(row, f"fetch_id {CRAWL_KEY}") | {
                "pos": pos,
                "href": href,
            }


def top_level_slugs(tables):
    for row in last_per_key(get_homepage_fetches(tables), CRAWL_KEY, FETCH_ORDER):
        for order, slug in enumerate(slugs(row["body"]), 1):
            yield select_fields(row, CRAWL_KEY) | {"slug": slug, "slug_order": order}


def category_result_counts(tables):
    return [
        select_fields(row, f"fetch_id {CRAWL_KEY} cgid total")
        for row in get_category_pages(tables)
    ]


def plan_grid_requests(tables):
    for row in last_per_key(
        get_category_pages(tables), f"{CRAWL_KEY} cgid", FETCH_ORDER
    ):
        for request in build_grid_requests(*get_row_key(row, "base_url cgid total")):
            yield select_fields(row, f"{CRAWL_KEY} cgid") | request


def extract_product_tiles(tables):
    for row in get_successful_fetches(tables):
        if row["url"] == row["base_url"] + "/grid":
            yield from (
                select_fields(row, "fetch_id") | tile
                for tile in tiles(row["body"], row["base_url"])
            )


def get_latest_response_bodies(tables):
    request_key = f"{CRAWL_KEY} full_url"
    return {
        get_row_key(row, request_key): row["body"] or ""
        for row in last_per_key(
            get_successful_fetches(tables), request_key, FETCH_ORDER
        )
    }


def crawl_coverage(tables):
    bodies = get_latest_response_bodies(tables)
    for row in last_per_key(
        get_category_pages(tables), f"{CRAWL_KEY} cgid", FETCH_ORDER
    ):
        planned_keys = [
            (*get_row_key(row, CRAWL_KEY), r["full_url"])
            for r in build_grid_requests(*get_row_key(row, "base_url cgid total"))
        ]
        tile_counts = [
            len(parse(bodies[key]).all("div.product"))
            for key in planned_keys
            if key in bodies
        ]
        yield select_fields(row, f"{CRAWL_KEY} cgid total") | {
            "planned_pages": len(planned_keys),
            "fetched_pages": len(tile_counts),
            "empty_pages": tile_counts.count(0),
            "tiles": sum(tile_counts),
            "shortfall": row["total"] - sum(tile_counts),
        }


def replay_crawls(tables):
    bodies = get_latest_response_bodies(tables)
    cache = {row["cache_key"]: row["html"] for row in tables["page_cache"]}
    landed_tiles, missing_pages = [], []

    def resolve_page(crawl, address):
        page = cache.get(make_cache_key_fields(address)["cache_key"]) or bodies.get(
            (*crawl.values(), address)
        )
        if page is None:
            missing_pages.append(crawl | make_cache_key_fields(address))
        return page

    for rows in group_rows(tables["fetch_log"], CRAWL_KEY).values():
        crawl, base_url = select_fields(rows[0], CRAWL_KEY), rows[0]["base_url"]
        for slug in slugs(resolve_page(crawl, f"{base_url}/")):
            seen_empty_page = False
            for request in build_grid_requests(
                base_url, slug, total(resolve_page(crawl, f"{base_url}/{slug}/"))
            ):
                page = resolve_page(crawl, request["full_url"])
                page_tiles = list(tiles(page, base_url))
                seen_empty_page |= page is not None and not page_tiles
                if not seen_empty_page:
                    landed_tiles.extend(
                        crawl
                        | {"cgid": slug}
                        | select_fields(request, "page_start")
                        | tile
                        for tile in page_tiles
                    )
    return landed_tiles, missing_pages


def land_tile_products(tables):
    return replay_crawls(tables)[0]


def pages_to_fetch(tables):
    return replay_crawls(tables)[1]


def resolve_cached_pages(tables):
    cache = {row["cache_key"]: row["html"] or None for row in tables["page_cache"]}
    for row in fetches(tables):
        html = cache.get(row["cache_key"])
        yield select_fields(row, "fetch_id full_url cache_key") | {
            "hit": html is not None,
            "html_md5": md5(html),
        }


def stream_page_cache(tables):
    for row in last_per_key(get_successful_fetches(tables), "cache_key", FETCH_ORDER):
        yield select_fields(row, "cache_key fetch_id fetched_at") | {
            "url": row["full_url"],
            "html_md5": md5(row["body"] or ""),
        }


def upsert_page_cache(tables):
    existing_rows = [
        row | {"html_md5": md5(row["html"]), "is_new": False}
        for row in tables["page_cache"]
    ]
    incoming_rows = [row | {"is_new": True} for row in stream_page_cache(tables)]
    latest_rows = last_per_key(
        existing_rows + incoming_rows, "cache_key", "fetched_at is_new"
    )
    return [
        select_fields(row, "cache_key url html_md5 fetched_at") for row in latest_rows
    ]


def stale_cached_pages(tables):
    latest_fetch_times = {
        row["cache_key"]: row["fetched_at"] for row in stream_page_cache(tables)
    }
    for entry in tables["page_cache"]:
        cached_at = entry["fetched_at"]
        refetched_at = latest_fetch_times.get(entry["cache_key"])
        if entry["html"] and refetched_at and refetched_at > cached_at:
            hours_behind = (refetched_at - cached_at).total_seconds() / 3600
            staleness = {
                "cached_at": cached_at,
                "refetched_at": refetched_at,
                "hours_behind": hours_behind,
            }
            yield select_fields(entry, "cache_key url") | staleness


def get_shop_responses(tables):
    for row in tables["proxy_captures"]:
        if row["shop_domain"] in row["url"] and "text/html" in (
            row["content_type"] or ""
        ):
            try:
                text = (row["body"] or b"").decode()
            except UnicodeDecodeError:
                text = None
            stem = "_".join(row["url"].replace("https://", "").split("/"))
            yield row | {"source_file": stem[:100] + ".html", "text": text}


def get_latest_saved_pages(tables):
    return last_per_key(get_shop_responses(tables), PAGE_KEY, "seq")


def parse_strict_json(text):
    def reject_non_finite(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_non_finite)


def parse_impression_list(text):
    """Return the page's impressions and an error code, which is None if parsing succeeds."""
    if text is None:
        return [], "invalid_utf8"
    match = re.search(r'(?s)window\["impressions"\]\s*=\s*(\[.*?\]);', text)
    if not match:
        return [], "no_array"
    try:
        items = parse_strict_json(match[1])
    except ValueError:
        return [], "bad_json"
    prices = [
        (
            parse_number(str(item.get("price", 0)).strip())
            if isinstance(item, dict)
            else None
        )
        for item in items
    ]
    if None in prices:
        return [], "bad_element"
    field_names = ("item_name", "coupon", "item_variant")
    records = [
        {name: format_number(item.get(name, "")) for name in field_names}
        for item in items
    ]
    return [
        {"pos": pos, "slug": record["item_name"].strip(), "price": price}
        | select_fields(record, "coupon item_variant")
        for pos, (record, price) in enumerate(zip(records, prices))
    ], None


def extract_impressions(tables):
    return [
        select_fields(page, PAGE_KEY) | item
        for page in get_latest_saved_pages(tables)
        for item in parse_impression_list(page["text"])[0]
    ]


def page_error_report(tables):
    parse_results = [
        select_fields(page, f"{PAGE_KEY} seq")
        | {"reason": parse_impression_list(page["text"])[1]}
        for page in get_latest_saved_pages(tables)
    ]
    return [row for row in parse_results if row["reason"]]


def extract_product_cards(tables):
    cards = []
    for page in get_latest_saved_pages(tables):
        for pos, title in enumerate(parse(page["text"]).all("h2.product-card__title")):
            name = title.first("a").text()
            url = title.first("a").attrs.get("href", "").strip()
            if name and split_url_path(url)[1:]:
                cards.append(
                    select_fields(page, PAGE_KEY)
                    | {
                        "slug": split_url_path(url)[1],
                        "pos": pos,
                        "name": name,
                        "url": url,
                    }
                )
    return first_per_key(cards, f"{PAGE_KEY} slug", "pos")


def land_impression_products(tables):
    cards = {
        get_row_key(card, f"{PAGE_KEY} slug"): card
        for card in extract_product_cards(tables)
    }
    products = []
    for item in extract_impressions(tables):
        fallback_card = {
            "name": item["slug"].replace("-", " ").strip().capitalize(),
            "url": "",
        }
        category_matches = [
            keyword in item["source_file"].lower() for keyword in CATEGORY_KEYWORDS
        ]
        category_matches += [code in item["source_file"] for code in CATEGORY_CODES]
        products.append(
            item
            | select_fields(
                cards.get(get_row_key(item, f"{PAGE_KEY} slug"), fallback_card),
                "name url",
            )
            | {
                "discount_value": item["coupon"],
                "price_per_unit": item["item_variant"],
                "image": "",
            }
            | {
                "extracted_category": (
                    CATEGORIES[category_matches.index(True) % 5]
                    if any(category_matches)
                    else "Unknown"
                )
            }
        )
    deduplicated = first_per_key(
        products, "supermarket extracted_date name", "source_file pos"
    )
    return [
        select_fields(
            row,
            f"{PAGE_KEY} name discount_value price price_per_unit image url extracted_category",
        )
        for row in deduplicated
    ]


def stream_captured_products(tables):
    return [
        {name: value for name, value in row.items() if name != "image"}
        for row in land_impression_products(tables)
    ]


def extract_nav_categories(tables):
    for page in get_latest_saved_pages(tables):
        links = [
            (a.text(), a.attrs.get("href"))
            for a in parse(page["text"]).first(NAV_SELECTOR).all("a")
        ]
        for pos, (name, href) in enumerate(filter(all, links)):
            yield select_fields(page, PAGE_KEY) | {
                "pos": pos,
                "name": name,
                "slug": ["", *split_url_path(href)[:2]][-1],
                "cat_id": [*re.findall(r"cat\d+", href), ""][0],
                "url": urljoin("https://www." + page["shop_domain"], href),
            }


def nav_category_slugs(tables):
    links = [
        row | {"slug": row["slug"].lower()}
        for row in extract_nav_categories(tables)
        if row["slug"]
    ]
    for snapshot in group_rows(links, "supermarket extracted_date").values():
        for order, (_, rows) in enumerate(
            sorted(group_rows(snapshot, "slug").items()), 1
        ):
            slug_stats = {
                "page_count": len(group_rows(rows, "source_file")),
                "slug_order": order,
            }
            yield select_fields(rows[0], "supermarket extracted_date slug") | slug_stats


def capture_link_depth(tables):
    pages = last_per_key(
        get_shop_responses(tables), "supermarket extracted_date url", "seq"
    )
    for snapshot in group_rows(pages, "supermarket extracted_date").values():
        trees = {page["url"]: parse(page["text"]) for page in snapshot}
        queue = [url for url, tree in trees.items() if tree.all(NAV_SELECTOR)]
        depths = dict.fromkeys(queue, 0)
        for url in queue:
            for link in trees[url].all("a[href]"):
                target = urldefrag(urljoin(url, link.attrs["href"])).url
                if target in trees and target not in depths:
                    depths[target] = depths[url] + 1
                    queue.append(target)
        for page in snapshot:
            yield select_fields(page, "supermarket extracted_date url") | {
                "depth": depths.get(page["url"])
            }


QUERIES = [
    menu_category_links,
    top_level_slugs,
    category_result_counts,
    plan_grid_requests,
    extract_product_tiles,
    crawl_coverage,
    land_tile_products,
    pages_to_fetch,
    resolve_cached_pages,
    stream_page_cache,
    upsert_page_cache,
    stale_cached_pages,
    extract_impressions,
    page_error_report,
    extract_product_cards,
    land_impression_products,
    stream_captured_products,
    extract_nav_categories,
    nav_category_slugs,
    capture_link_depth,
]
