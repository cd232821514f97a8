"""Test that saved models score new rows and that holdout data does not leak into training."""

import pytest
from pyspark.sql.functions import col, least, when

from gondola.analytics.stores import get_current_stores
from gondola.learning import categories, matches, price_changes, usual_prices, zones
from gondola.learning.evaluation import is_held_out, read_metrics
from gondola.sources.datasets import read_table
from tests.building import day
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def given(spark, data_root):
    return lambda table_name: read_table(spark, f"{data_root}/sf0.01", table_name)


def answers(df, key, column):
    return {
        tuple(row[name] for name in key): row[column]
        for row in df.select(*key, column).collect()
    }


def corrupt_holdout_labels(df, split_key, label_col, wrong_label):
    """Replace the label of every holdout row with `wrong_label`."""
    return df.withColumn(
        label_col,
        when(is_held_out(split_key, label_col), wrong_label).otherwise(col(label_col)),
    )


def test_saved_category_model_ignores_holdout_labels(given, warehouse):
    raw_df = given("raw_products")
    expected = answers(
        categories.classify_names(raw_df, warehouse), ["name"], "confidence"
    )
    assert read_metrics(warehouse, categories.MODEL_NAME).first().accuracy >= 0.75

    classified_df = categories.classify_names(
        corrupt_holdout_labels(raw_df, "name", "extracted_category", "Ferretería"),
        warehouse,
    )
    scored_df = categories.classify_new_names(classified_df.select("name"), warehouse)
    assert answers(scored_df, ["name"], "confidence") == pytest.approx(expected)
    assert read_metrics(warehouse, categories.MODEL_NAME).first().accuracy == 0


def test_saved_match_model_ignores_holdout_labels_and_is_symmetric(given, warehouse):
    pairs_df = given("match_labels")
    expected = answers(matches.score_pairs(pairs_df, warehouse), ["pair_id"], "score")
    assert read_metrics(warehouse, matches.MODEL).first().f1 >= 0.85

    split_key = least("left_name", "right_name")
    matches.score_pairs(
        corrupt_holdout_labels(
            pairs_df, split_key, "same_product", ~col("same_product")
        ),
        warehouse,
    )
    swapped_df = pairs_df.toDF(
        "pair_id",
        "right_supermarket",
        "right_name",
        "left_supermarket",
        "left_name",
        "same_product",
    )
    assert answers(
        matches.score_new_pairs(swapped_df, warehouse), ["pair_id"], "score"
    ) == pytest.approx(expected)


def test_saved_price_model_ignores_holdout_prices(given, warehouse):
    products_df = given("prod_products")
    key = ["supermarket", "name"]
    expected = answers(
        usual_prices.estimate_prices(products_df, warehouse), key, "estimated_price"
    )
    metrics = read_metrics(warehouse, usual_prices.MODEL).first()
    assert metrics.mean_log_error <= metrics.mean_log_error_of_median / 2

    usual_prices.estimate_prices(
        corrupt_holdout_labels(products_df, "name", "price", col("price") * 7),
        warehouse,
    )
    estimates_df = usual_prices.estimate_new_listing_prices(
        products_df.select(*key).distinct(), warehouse
    )
    assert answers(estimates_df, key, "estimated_price") == pytest.approx(
        expected, rel=1e-3
    )


def test_forecast_matches_backtest_predictions(given, warehouse):
    products_df = given("prod_products")
    key = ["supermarket", "name"]
    backtest_df = price_changes.predict_changes(products_df, warehouse).where(
        col("extracted_date") == day(27)
    )
    expected = answers(backtest_df, key, "probability")
    assert read_metrics(warehouse, price_changes.MODEL).first().area_under_curve >= 0.58

    history_df = products_df.where(col("extracted_date") < day(27))
    forecast = answers(
        price_changes.forecast(history_df, price_changes.load_model(warehouse)),
        key,
        "probability",
    )
    assert expected and {
        product: forecast[product] for product in expected
    } == pytest.approx(expected)


def test_saved_centroids_reproduce_zone_assignments(given, warehouse):
    clustered_df = zones.cluster_store_zones(given("prod_stores"), warehouse)
    reassigned_df = zones.assign_zones_to_new_stores(
        get_current_stores(given("prod_stores")).where("id % 2 = 0"), warehouse
    )
    assert_same_rows(
        collect_rows(reassigned_df.select(*clustered_df.columns)),
        collect_rows(clustered_df.where("id % 2 = 0")),
    )
