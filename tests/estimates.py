"""Accuracy checks for the approximate and ML queries, measured against exact pure-Python reference results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.comparing import assert_same_rows
from tests.plain.common import (
    current_stores,
    group_rows,
    get_row_key,
    filter_latest_snapshot,
    md5,
    select_fields,
)
from tests.plain.reports import find_similar_name_pairs


def offers(tables):
    return [
        row
        for row in tables["prod_products"]
        if row["is_active"] and (row["price"] or 0) > 0
    ]


def group_with_market_totals(rows):
    return group_rows(
        rows + [row | {"supermarket": None} for row in rows],
        "supermarket extracted_date",
    )


def is_held_out(name, label):
    return label is not None and md5(name)[0] in "012"


def approx_distinct_products(result, tables):
    groups = group_with_market_totals(
        [row for row in tables["prod_products"] if row["is_active"]]
    )
    assert Counter(
        get_row_key(row, "supermarket extracted_date") for row in result
    ) == Counter(list(groups))
    for row in result:
        window_dates = [
            row["extracted_date"] - timedelta(offset) for offset in range(7)
        ]
        names = [
            listing["name"]
            for day in window_dates
            for listing in groups.get((row["supermarket"], day), [])
        ]
        assert row["listings"] == len(names)
        assert row["product_names"] == pytest.approx(len(set(names)), rel=0.04, abs=1)


def approx_price_quantiles(result, tables):
    groups = group_with_market_totals(offers(tables))
    assert Counter(
        get_row_key(row, "supermarket extracted_date") for row in result
    ) == Counter(list(groups))
    for row in result:
        prices = sorted(
            offer["price"]
            for offer in groups[get_row_key(row, "supermarket extracted_date")]
        )
        assert row["priced"] == len(prices)
        for column, quantile in {
            "p10": 0.1,
            "p50": 0.5,
            "p90": 0.9,
            "p99": 0.99,
        }.items():
            assert row[column] in prices
            assert (
                bisect_left(prices, row[column]) <= (quantile + 0.005) * len(prices) + 1
            )
            assert (
                bisect_right(prices, row[column])
                >= (quantile - 0.005) * len(prices) - 1
            )


def similar_product_names(result, tables):
    actual = {get_row_key(row, "key_a key_b"): row["similarity"] for row in result}
    expected = find_similar_name_pairs(tables)
    assert len(actual) == len(result)
    assert actual.items() <= expected.items()
    assert len(expected) - len(actual) <= max(1, 0.01 * len(expected))
    return len(actual) / max(1, len(expected))


def classify_product_categories(result, tables):
    expected = []
    for (name,), rows in group_rows(
        [row for row in tables["raw_products"] if row["name"]], "name"
    ).items():
        label_counts = Counter(row["extracted_category"] for row in rows)
        label = min(
            label_counts.keys() - {None, "", "Unknown"},
            key=lambda label: (-label_counts[label], label),
            default=None,
        )
        expected.append(
            {"name": name, "label": label, "held_out": is_held_out(name, label)}
        )
    assert_same_rows(
        [select_fields(row, "name label held_out") for row in result], expected
    )

    train_labels = {
        row["label"] for row in result if row["label"] and not row["held_out"]
    }
    for row in result:
        assert row["predicted"] in (train_labels or {None})
        assert (
            0 <= row["confidence"] <= 1 if train_labels else row["confidence"] is None
        )
    is_correct = [row["predicted"] == row["label"] for row in result if row["held_out"]]
    if len(is_correct) >= 30:
        assert statistics.mean(is_correct) >= (0.9 if len(is_correct) >= 300 else 0.75)
        return statistics.mean(is_correct)


def learn_product_matches(result, tables):
    expected = [
        select_fields(row, "pair_id same_product")
        | {
            "held_out": is_held_out(
                min(row["left_name"], row["right_name"]), row["same_product"]
            )
        }
        for row in tables["match_labels"]
    ]
    assert_same_rows(
        [select_fields(row, "pair_id same_product held_out") for row in result],
        expected,
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result
    )
    held_out = [
        get_row_key(row, "predicted same_product") for row in result if row["held_out"]
    ]
    if len(held_out) >= 80:
        f1 = 2 * sum(map(all, held_out)) / sum(map(sum, held_out))
        assert f1 >= 0.85
        return f1


def estimate_product_prices(result, tables):
    offers_by_product = group_rows(offers(tables), "supermarket name")
    expected = []
    for key, rows in group_rows(tables["prod_products"], "supermarket name").items():
        median_price = (
            statistics.median(offer["price"] for offer in offers_by_product[key])
            if key in offers_by_product
            else None
        )
        label_fields = {
            "usual_price": median_price,
            "held_out": is_held_out(key[1], median_price),
        }
        expected.append(select_fields(rows[0], "supermarket name") | label_fields)
    assert_same_rows(
        [select_fields(row, "supermarket name usual_price held_out") for row in result],
        expected,
    )

    train_prices = [
        float(row["usual_price"])
        for row in result
        if row["usual_price"] and not row["held_out"]
    ]
    assert all(
        (
            0 < row["estimated_price"] < math.inf
            if train_prices
            else row["estimated_price"] is None
        )
        for row in result
    )
    held_out = [
        (row["estimated_price"], float(row["usual_price"]))
        for row in result
        if row["held_out"]
    ]
    if len(held_out) >= 100:
        baseline_price = statistics.median(train_prices)
        abs_log_error = sum(
            abs(math.log(estimate / actual)) for estimate, actual in held_out
        )
        relative_error = abs_log_error / sum(
            abs(math.log(baseline_price / actual)) for _, actual in held_out
        )
        assert relative_error <= 0.5
        return relative_error


def predict_price_changes(result, tables):
    prices = {
        get_row_key(row, "supermarket name extracted_date"): row["price"]
        for row in offers(tables)
    }
    latest_date = max(
        (row["extracted_date"] for row in tables["prod_products"]), default=None
    )
    expected = []
    for row in offers(tables):
        previous_price = prices.get(
            (row["supermarket"], row["name"], row["extracted_date"] - timedelta(1))
        )
        if previous_price and (latest_date - row["extracted_date"]).days < 7:
            expected.append(
                select_fields(row, "id supermarket name extracted_date")
                | {"changed": previous_price != row["price"]}
            )
    assert_same_rows(
        [
            select_fields(row, "id supermarket name extracted_date changed")
            for row in result
        ],
        expected,
    )

    assert all(0 <= row["probability"] <= 1 for row in result)
    positives, negatives = (
        sorted(row["probability"] for row in result if row["changed"] is label)
        for label in (True, False)
    )
    if min(len(positives), len(negatives)) >= 200:
        roc_auc = statistics.mean(
            (bisect_left(negatives, p) + bisect_right(negatives, p)) / 2
            for p in positives
        ) / len(negatives)
        assert roc_auc >= 0.58
        return roc_auc


def forecast_price_changes(result, tables):
    expected = [
        select_fields(row, "id supermarket name")
        | {"forecast_date": row["extracted_date"] + timedelta(1)}
        for row in offers(
            {
                "prod_products": filter_latest_snapshot(
                    tables["prod_products"], "supermarket"
                )
            }
        )
    ]
    assert_same_rows(
        [select_fields(row, "id supermarket name forecast_date") for row in result],
        expected,
    )
    assert all(0 <= row["probability"] <= 1 for row in result)


def store_zones(result, tables):
    coordinates = {
        row["id"]: (float(row["latitude"]), float(row["longitude"]))
        for row in current_stores(tables)
    }
    assert sorted(row["id"] for row in result) == sorted(coordinates)
    zones = group_rows(result, "centre_latitude centre_longitude")
    assert len(zones) == min(20, len(set(coordinates.values())))

    def compute_centroid(points):
        return [statistics.fmean(axis) for axis in zip(*points)]

    inertia = 0
    for centre, members in zones.items():
        points = [coordinates[row["id"]] for row in members]
        assert {row["zone_id"] for row in members} == {
            min(row["id"] for row in members)
        }
        assert math.dist(centre, compute_centroid(points)) <= 0.01
        assert all(
            math.dist(point, centre) <= math.dist(point, other) + 1e-9
            for point in points
            for other in zones
        )
        inertia += sum(math.dist(point, centre) ** 2 for point in points)
    if len(zones) > 1:
        global_centroid = compute_centroid(coordinates.values())
        unexplained_variance_ratio = inertia / sum(
            math.dist(point, global_centroid) ** 2 for point in coordinates.values()
        )
        assert unexplained_variance_ratio <= 0.2
        return unexplained_variance_ratio


CHECKS = {
    check.__name__: check
    for check in (
        approx_distinct_products,
        approx_price_quantiles,
        similar_product_names,
        classify_product_categories,
        learn_product_matches,
        estimate_product_prices,
        predict_price_changes,
        forecast_price_changes,
        store_zones,
    )
}
