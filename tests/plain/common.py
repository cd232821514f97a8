"""Shared helpers for the reference queries, which represent tables as lists of dicts."""

import hashlib
import math
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal


def select_fields(row, columns):
    return {column: row[column] for column in columns.split()}


def get_row_key(row, key_cols):
    return tuple(row[column] for column in key_cols.split())


def group_rows(rows, key_cols):
    groups = defaultdict(list)
    for row in rows:
        groups[get_row_key(row, key_cols)].append(row)
    return dict(groups)


def first_per_key(rows, key_cols, order_by):
    return [
        min(group, key=lambda row: get_row_key(row, order_by))
        for group in group_rows(rows, key_cols).values()
    ]


def last_per_key(rows, key_cols, order_by):
    return [
        max(group, key=lambda row: get_row_key(row, order_by))
        for group in group_rows(rows, key_cols).values()
    ]


def distinct(rows, id_column):
    return first_per_key(rows, id_column, id_column)


def filter_latest_snapshot(rows, partition_cols):
    latest_dates = {
        key: max(row["extracted_date"] for row in group)
        for key, group in group_rows(rows, partition_cols).items()
    }
    return [
        row
        for row in rows
        if row["extracted_date"] == latest_dates[get_row_key(row, partition_cols)]
    ]


def md5(text):
    return None if text is None else hashlib.md5(text.encode()).hexdigest()


def parse_number(text):
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_number and math.isfinite(float(text)) else None


def format_number(value):
    if not isinstance(value, float):
        return str(value)
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else text + ".0"


def strip_accents(text):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", text)
        if not unicodedata.category(c).startswith("M")
    )


def runs(text):
    return "".join(c if c.isalpha() or c.isdecimal() else " " for c in text).split()


def match_key(name):
    return " ".join(runs(strip_accents(name.lower())))


def is_located(row):
    lat, lon = get_row_key(row, "latitude longitude")
    return None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180


def current_stores(tables):
    return [
        row
        for row in filter_latest_snapshot(tables["prod_stores"], "name")
        if row["is_active"] and is_located(row)
    ]


def haversine_metres(a, b):
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(row[axis]) for row in (a, b) for axis in ("latitude", "longitude")
    )
    sin_half_dlat = math.sin((lat_a - lat_b) / 2)
    sin_half_dlon = math.sin((lon_a - lon_b) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return round(2 * 6_371_000 * math.asin(min(1, half_chord)))


def find_connected_components(nodes, are_adjacent):
    """Find connected components by breadth-first search, checking adjacency pairwise."""
    unvisited, components = list(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            adjacency_mask = [are_adjacent(node, other) for other in unvisited]
            component.extend(
                other
                for other, is_adjacent in zip(unvisited, adjacency_mask)
                if is_adjacent
            )
            unvisited = [
                other
                for other, is_adjacent in zip(unvisited, adjacency_mask)
                if not is_adjacent
            ]
        components.append(component)
    return components
