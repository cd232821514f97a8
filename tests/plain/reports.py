"""Brute-force reference implementations of the reports, using per-minute enumeration or pairwise comparison."""

import re
from itertools import combinations

from tests.plain.common import (
    find_connected_components,
    current_stores,
    group_rows,
    match_key,
    haversine_metres,
    select_fields,
)

DAYS, DAY, WEEK = "LMXJVSD", 1440, 7 * 1440


def parse_open_minutes(segment):
    match = re.fullmatch(
        rf"([{DAYS}])(?:-([{DAYS}]))? (\d\d?)(?::([0-5]\d))?-(\d\d?)(?::([0-5]\d))?",
        segment,
        re.ASCII,
    )
    if not match:
        return None
    open_minute, close_minute = (
        int(match[i]) * 60 + int(match[i + 1] or 0) for i in (3, 5)
    )
    if max(open_minute, close_minute) > DAY:
        return None
    first_day = DAYS.index(match[1])
    last_day = (DAYS * 2).index(match[2] or match[1], first_day)
    minutes = range(
        open_minute, close_minute if close_minute > open_minute else close_minute + DAY
    )
    return {
        (day * DAY + minute) % WEEK
        for day in range(first_day, last_day + 1)
        for minute in minutes
    }


def store_opening_hours(tables):
    for (schedule,), rows in group_rows(tables["prod_stores"], "schedule").items():
        segments = [
            parse_open_minutes(segment.strip())
            for segment in (schedule or "").split("|")
            if segment.strip()
        ]
        valid_segments = [segment for segment in segments if segment is not None]
        minutes = set().union(*valid_segments)
        schedule_stats = {
            "weekly_minutes": len(minutes) if valid_segments else None,
            "open_sunday": (
                max(minutes, default=0) >= WEEK - DAY if valid_segments else None
            ),
            "unread_pieces": segments.count(None),
        }
        yield from (select_fields(row, "id") | schedule_stats for row in rows)


def store_site_clusters(tables):
    for site in find_connected_components(
        current_stores(tables), lambda a, b: haversine_metres(a, b) <= 50
    ):
        site_stats = {
            "site_id": min(store["id"] for store in site),
            "site_stores": len(site),
            "site_supermarkets": len(group_rows(site, "name")),
        }
        yield from (
            select_fields(store, "id store_id")
            | {"supermarket": store["name"]}
            | site_stats
            for store in site
        )


def product_identity_groups(tables):
    products = []
    for (supermarket, name), rows in group_rows(
        tables["prod_products"], "supermarket name"
    ).items():
        identity_keys = {(supermarket, row["url"]) for row in rows if row["url"]} | {
            match_key(name)
        } - {""}
        min_id = min(row["id"] for row in rows)
        products.append(
            {
                "supermarket": supermarket,
                "name": name,
                "id": min_id,
                "marks": identity_keys,
            }
        )
    for group in find_connected_components(
        products, lambda a, b: not a["marks"].isdisjoint(b["marks"])
    ):
        group_stats = {
            "group_id": min(product["id"] for product in group),
            "group_size": len(group),
            "supermarkets": len(group_rows(group, "supermarket")),
        }
        yield from (
            select_fields(product, "supermarket name") | group_stats
            for product in group
        )


def find_similar_name_pairs(tables):
    keys = sorted({match_key(row["name"]) for row in tables["prod_products"]} - {""})
    trigrams = {key: {f" {key} "[i : i + 3] for i in range(len(key))} for key in keys}
    jaccard_scores = (
        ((a, b), len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(keys, 2)
    )
    return {
        pair: similarity for pair, similarity in jaccard_scores if similarity >= 0.75
    }


QUERIES = [store_opening_hours, store_site_clusters, product_identity_groups]
