"""Test history reports when a store or product has multiple rows for the same date."""

from decimal import Decimal

from gondola.analytics import history, quality, stores
from gondola.queries.loads import xml_stores_daily_load
from gondola.search.pages import top_hits_as_of
from tests.awkward import DUPLICATE_PRODUCTS, DUPLICATE_STORES
from tests.building import (
    day,
    make_store_document,
    make_dataframe,
    make_product,
    search,
    store,
    write_tables,
)


def test_duplicate_store_is_not_reported_as_opened_or_closed(spark):
    changes_df = stores.detect_store_changes(
        make_dataframe(spark, "prod_stores", DUPLICATE_STORES)
    )
    assert changes_df.collect() == [
        ("gemelas", "t", day(27), day(26), "changed", True, False, False)
    ]


def test_store_loaded_at_second_location_is_reported_as_moved(spark, tmp_path):
    tables = {
        "prod_stores": [store("7", on=day_number) for day_number in (29, 30, 31)],
        "store_documents": [
            make_store_document("xml", '<marker lat="41" lng="-3" codsa="7"/>')
        ],
    }
    published_df = xml_stores_daily_load(spark, write_tables(tmp_path, tables))
    assert published_df.count() == 4
    changes_df = stores.detect_store_changes(published_df).select(
        "extracted_date", "change_kind", "moved"
    )
    assert sorted(changes_df.collect()) == [
        (day(30), "changed", True),
        (day(31), "changed", True),
    ]


def test_staging_drift_counts_distinct_names(spark):
    staging_df = make_dataframe(
        spark,
        "staging_products",
        [make_product("Miel", "2.00", on=29, supermarket="gemelos")],
    )
    drift_df = quality.compute_staging_drift(
        staging_df, make_dataframe(spark, "prod_products", DUPLICATE_PRODUCTS)
    )
    assert drift_df.collect() == [("gemelos", day(29), 1, 0, 0, 1, 0, 1)]


def test_price_changes_are_only_detected_between_dates(spark):
    products_df = make_dataframe(spark, "prod_products", DUPLICATE_PRODUCTS)
    assert history.price_changes(products_df).collect() == [
        ("gemelos", "Miel", day(30), 3, day(29), 2, 0.5)
    ]
    intervals_df = history.build_price_intervals(products_df).select(
        "name", "valid_from", "valid_to", "price", "snapshots"
    )
    assert sorted(intervals_df.collect()) == [
        ("Miel", day(28), day(29), Decimal(2), 3),
        ("Miel", day(30), day(30), Decimal(3), 1),
        ("Nata", day(29), day(29), Decimal(1), 2),
    ]


def test_search_returns_both_duplicate_products(spark):
    searches_df = make_dataframe(spark, "search_log", [search("miel", on=29)])
    hits_df = top_hits_as_of(
        searches_df, make_dataframe(spark, "prod_products", DUPLICATE_PRODUCTS)
    )
    assert sorted(hits_df.select("place", "id").collect()) == [(1, 2), (2, 3)]
