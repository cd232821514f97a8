"""Test that loads are idempotent and resumable, can run by date or step, and account for every rejected row."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from gondola.feeds.captures import get_latest_pages
from gondola.feeds.tile_pages import GridConfig
from gondola.operators.snapshots import collect_distinct_dates, latest_snapshots
from gondola.plans import backfill, maintenance, nightly, products, stores
from gondola.plans.run import STEPS, Run
from gondola.search import index
from gondola.search.index import postings
from gondola.sources.datasets import read_table
from gondola.sources.tables import DatePartitionedTable
from tests import plain
from tests.building import (
    SHOP_URL,
    render_result_count,
    day,
    fetch,
    make_dataframe,
    render_menu,
    make_product,
    make_raw_product,
    render_tile,
)
from tests.comparing import (
    Stopped,
    assert_same_rows,
    get_parquet_mtimes,
    collect_rows,
    tables_in,
)


@pytest.fixture
def given(spark, awkward_dir):
    return lambda table_name: read_table(spark, awkward_dir, table_name)


def count_quarantine_reasons(warehouse, step):
    return Counter(row.reason for row in warehouse.quarantine(step).read().collect())


def nullify_ids(rows):
    return [row | {"id": None} for row in rows]


def load(feed, read_input, run, steps=STEPS):
    if feed == "json_stores":
        stores.load_json_stores(read_input("store_documents"), run, steps)
    elif feed == "xml_stores":
        stores.load_xml_stores(read_input("store_documents"), run, steps)
    elif feed == "tile_products":
        products.load_tile_products(
            read_input("fetch_log"), read_input("page_cache"), run, steps
        )
    else:
        products.load_impression_products(
            get_latest_pages(read_input("proxy_captures")), run, steps
        )


EXPECTED_QUARANTINE_COUNTS = {
    "json_stores": {
        "land_json_stores": {"empty_body": 2, "bad_json": 7, "no_store_array": 6},
        "stage_stores": {"bad_latitude": 1, "long_supermarket": 1},
    },
    "xml_stores": {
        "land_xml_stores": {"unreadable_coordinates": 4, "coordinates_out_of_range": 1},
        "stage_stores": {"long_store_id": 1},
    },
    "tile_products": {"stage_tile_products": {"bad_price": 1}},
    "impression_products": {
        "land_impression_products": {
            "invalid_utf8": 1,
            "no_array": 15,
            "bad_json": 6,
            "bad_element": 12,
        },
        "stage_impression_products": {"bad_price": 1},
    },
}


@pytest.mark.parametrize("feed", EXPECTED_QUARANTINE_COUNTS)
def test_steps_run_individually_and_full_rerun_is_idempotent(
    given, awkward_dir, run, warehouse, feed
):
    entity = feed.split("_")[1]
    tables = [
        warehouse.raw(feed),
        getattr(warehouse, f"staging_{entity}"),
        getattr(warehouse, f"prod_{entity}"),
    ]
    for step in STEPS:
        load(feed, given, run, [step])
    first_run_rows = [collect_rows(table.read()) for table in tables]
    expected = plain.REFERENCE_QUERIES[f"{feed}_daily_load"](
        tables_in(awkward_dir) | {f"prod_{entity}": []}
    )
    assert_same_rows(nullify_ids(first_run_rows[-1]), expected)

    load(feed, given, run)
    for table, rows in zip(tables, first_run_rows):
        assert_same_rows(collect_rows(table.read()), rows)
    assert {
        step: count_quarantine_reasons(warehouse, step)
        for step in EXPECTED_QUARANTINE_COUNTS[feed]
    } == EXPECTED_QUARANTINE_COUNTS[feed]
    assert_same_rows(
        collect_rows(warehouse.search_index.read()),
        collect_rows(postings(warehouse.prod_products.read())),
    )


def test_incremental_daily_loads_match_full_load(given, awkward_dir, run, warehouse):
    for day_number in (30, 31):
        load("json_stores", given, replace(run, dates=[day(day_number)]))
        assert warehouse.prod_stores.dates()[-1] == day(day_number)
    published_rows = collect_rows(warehouse.prod_stores.read())
    assert len({row["id"] for row in published_rows}) == len(published_rows)
    expected = plain.loads.json_stores_daily_load(
        tables_in(awkward_dir) | {"prod_stores": []}
    )
    assert_same_rows(nullify_ids(published_rows), expected)


def test_load_does_not_rewrite_earlier_date_partitions(given, run, warehouse):
    documents_df = given("store_documents")
    stores.load_json_stores(
        documents_df.where(documents_df.extracted_date == day(30)), run
    )
    mtimes_before = get_parquet_mtimes(warehouse.root)
    stores.load_json_stores(
        documents_df.where(documents_df.extracted_date == day(31)), run
    )
    assert mtimes_before.items() < get_parquet_mtimes(warehouse.root).items()


def test_staged_and_quarantined_store_counts_sum_to_raw_count(given, run, warehouse):
    stores.stage(given("raw_stores"), run)
    quarantined_count = count_quarantine_reasons(warehouse, "stage_stores").total()
    assert (
        warehouse.staging_stores.read().count() + quarantined_count
        == given("raw_stores").count()
    )


def test_promotion_by_location_reports_rejected_rows_and_duplicate_ids(
    given, run, warehouse
):
    warehouse.prod_stores.overwrite(given("prod_stores"))
    stores.promote_by_location(latest_snapshots(given("staging_stores"), "name"), run)
    assert count_quarantine_reasons(warehouse, "promote_stores") == {
        "null_address": 1,
        "null_store_id": 1,
    }
    assert dict(
        warehouse.repeated_store_ids.read().select("store_id", "holders").collect()
    ) == {"a": 3, "": 2, "m": 4}


def test_promotion_by_name_quarantines_ambiguous_names(given, run, warehouse):
    warehouse.prod_products.overwrite(given("prod_products"))
    products.promote_by_name(given("staging_products"), run)
    assert count_quarantine_reasons(warehouse, "promote_products") == {
        "name_repeated_in_staging": 4,
        "name_repeated_in_production": 2,
    }


def test_stage_impressions_can_preserve_urls(spark, run, warehouse):
    products.stage_impressions(
        make_dataframe(
            spark, "raw_products", [make_raw_product("Sal", "1", url="/sal")]
        ),
        run,
        keep_url=True,
    )
    assert warehouse.staging_products.read().first().url == "/sal"


def test_resumed_backfill_skips_completed_work(given, awkward_dir, run, warehouse):
    backfill.backfill_products(
        given("raw_products"), run, hold_from=day(31), dates_per_batch=2
    )
    assert collect_distinct_dates(warehouse.prod_products.read()) == [day(30)]
    completed_mtimes = get_parquet_mtimes(warehouse.path("staging"))
    completed_mtimes |= get_parquet_mtimes(
        warehouse.path(f"prod/products/extracted_date={day(30)}")
    )

    backfill.backfill_products(given("raw_products"), run)
    assert completed_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()
    expected = plain.loads.resume_product_backfill(
        tables_in(awkward_dir) | {"prod_products": []}
    )
    assert_same_rows(
        nullify_ids(collect_rows(warehouse.prod_products.read())), expected
    )
    assert count_quarantine_reasons(warehouse, "stage_tile_products") == {
        "bad_price": 7
    }
    assert count_quarantine_reasons(warehouse, "stage_impression_products") == {
        "bad_price": 4
    }


def test_resumed_nightly_run_skips_completed_loads_and_preserves_counts(
    awkward_dir, run, warehouse, monkeypatch
):
    original_promote = products.promote_by_retailer

    def promote_then_fail(*args):
        original_promote(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(products, "promote_by_retailer", promote_then_fail)
        nightly.run_nightly(awkward_dir, run)
    completed_mtimes = get_parquet_mtimes(
        warehouse.path("prod/stores")
    ) | get_parquet_mtimes(warehouse.path("raw"))

    nightly.run_nightly(awkward_dir, run)
    assert completed_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()
    expected = plain.loads.all_feeds_nightly_run(
        tables_in(awkward_dir) | {"prod_stores": [], "prod_products": []}
    )
    assert_same_rows(collect_rows(nightly.get_ledger_table(warehouse).read()), expected)


def test_nightly_run_indexes_each_date_once_and_counts_in_one_pass(
    awkward_dir, run, warehouse, monkeypatch
):
    indexed_dates = []
    count_dfs = []
    original_account = nightly._account

    def spy_on_postings(df, tokenize):
        indexed_dates.extend(collect_distinct_dates(df))
        return postings(df, tokenize)

    monkeypatch.setattr(index, "postings", spy_on_postings)
    monkeypatch.setattr(
        nightly,
        "_account",
        lambda *args: count_dfs.append(original_account(*args)) or count_dfs[-1],
    )
    nightly.run_nightly(awkward_dir, run)

    published_df = warehouse.prod_products.read()
    assert sorted(indexed_dates) == collect_distinct_dates(published_df)
    assert_same_rows(
        collect_rows(warehouse.search_index.read()),
        collect_rows(postings(published_df)),
    )
    assert [
        df._jdf.queryExecution().optimizedPlan().toString().count("chain#")
        for df in count_dfs
    ] == [1] * 4


def test_unnamed_and_rejected_tiles_count_as_landed_but_not_as_duplicates(
    spark, awkward_dir, run, warehouse
):
    tiles = [make_raw_product(name) for name in (None, "", "nameless", "Pan", "Pan")]
    tiles += [make_raw_product(name, "1.234,50 €") for name in (None, "Pan", "Sal")]
    raw_df = make_dataframe(spark, "raw_products", tiles).selectExpr(
        "*", "'' base_url", "'' cgid", "0 page_start", "row_id pos"
    )
    warehouse.raw("tile_products").replace_snapshots(raw_df, raw_df)
    warehouse.prod_products.overwrite(
        make_dataframe(
            spark,
            "prod_products",
            [make_product("Pan"), make_product("Pan"), make_product("Sal")],
        )
    )
    tile_load = replace(
        nightly._build_feed_loads(awkward_dir, warehouse, GridConfig())[2],
        source=raw_df,
    )
    counts_df = nightly._account(tile_load, run).select(
        "landed", "rejected", "superseded", "matched", "inserted"
    )
    assert counts_df.collect() == [(8, 5, 1, 1, 1)]


def test_grid_url_is_configurable_per_shop(spark, run, warehouse):
    other_shop_url = "https://otra.example"
    fetches = []
    for shop_url, grid_path in {
        SHOP_URL: "/lista?cgid=pan&pmin=0.01",
        other_shop_url: "/es/Search-Grid?cgid=pan&pmin=2.50",
    }.items():
        pages = {
            "/": render_menu("/pan/"),
            "/pan/": render_result_count("1"),
            f"{grid_path}&start=0&sz=1": render_tile(shop_url),
        }
        fetches += [
            fetch(path, body, base_url=shop_url, url=shop_url + path)
            for path, body in pages.items()
        ]
    grid_config = GridConfig(
        "/lista", by_shop={other_shop_url: GridConfig("/es/Search-Grid", min_price=2.5)}
    )
    products.load_tile_products(
        make_dataframe(spark, "fetch_log", fetches),
        make_dataframe(spark, "page_cache", []),
        run,
        ["land"],
        grid_config,
    )
    assert {row.name for row in warehouse.raw("tile_products").read().collect()} == {
        SHOP_URL,
        other_shop_url,
    }
    assert warehouse.pages_to_fetch.read().isEmpty()


def test_repeated_deactivation_does_not_rewrite_files(given, run, warehouse):
    warehouse.prod_products.overwrite(given("prod_products"))
    maintenance.deactivate_delisted(run)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    maintenance.deactivate_delisted(run)
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_legacy_schema_upgrade_is_idempotent(spark, warehouse):
    table = warehouse.prod_products
    legacy_df = make_dataframe(
        spark, "prod_products", [make_product("Sal", url="/sal")]
    ).drop("url", "supermarket")
    DatePartitionedTable(spark, table.folder.path, legacy_df.schema).overwrite(
        legacy_df
    )
    maintenance.upgrade_product_table(table, "mercados")
    mtimes_before = get_parquet_mtimes(warehouse.root)
    maintenance.upgrade_product_table(table, "otro")
    assert get_parquet_mtimes(warehouse.root) == mtimes_before
    upgraded_df = spark.read.parquet(table.folder.path)
    assert upgraded_df.select("name", "supermarket", "url").collect() == [
        ("Sal", "mercados", None)
    ]


def test_run_rejects_naive_datetime_and_unknown_steps(given, run):
    with pytest.raises(ValueError, match="time zone"):
        Run(run.warehouse, datetime(2025, 4, 2))
    with pytest.raises(ValueError, match="publish"):
        load("json_stores", given, run, ["publish"])
