"""End-to-end tests for every CLI command."""

from itertools import starmap

import pyarrow.parquet as pq

from gondola.cli import main
from gondola.plans.nightly import get_ledger_table
from gondola.plans.pages import cache_responses
from gondola.sources.database import Database
from gondola.streaming.searches import SearchAnswersJob
from tests.building import (
    SHOP_URL,
    make_arrow_table,
    render_result_count,
    day,
    fetch,
    make_dataframe,
    render_listing_page,
    render_menu,
    make_product,
    search,
    render_tile,
    write_tables,
)
from tests.comparing import QUERIES


def test_saved_files_can_be_loaded_and_searched(warehouse, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/bebe.html").write_text(
        render_listing_page([{"item_name": "leche-de-cabra"}, {"item_name": "pan"}])
    )
    (tmp_path / "files/tiendas.xml").write_text('<marker lat="40" lng="-3" codsa="7"/>')
    warehouse_args = ["--warehouse", warehouse.root]
    snapshot_args = ["--supermarket", "sur", "--date", "2025-03-30"]
    for file_format in ("html", "xml"):
        main(
            [
                "load-files",
                file_format,
                "--folder",
                str(tmp_path / "files"),
                *snapshot_args,
                *warehouse_args,
            ]
        )
    published_df = warehouse.prod_stores.read()
    assert published_df.select("store_id", "name", "extracted_date").collect() == [
        ("7", "sur", day(30))
    ]

    main(["search", "CABRAS", *warehouse_args])
    stdout = capsys.readouterr().out
    assert "Leche de cabra" in stdout and "Pan" not in stdout


def test_load_runs_single_step_and_query_writes_output(
    spark, awkward_dir, warehouse, tmp_path
):
    main(
        [
            "load",
            "xml_stores",
            "--data",
            awkward_dir,
            "--warehouse",
            warehouse.root,
            "--steps",
            "land",
        ]
    )
    assert (
        warehouse.raw("xml_stores").dates() == [day(30)]
        and warehouse.staging_stores.dates() == []
    )

    main(
        [
            "query",
            "catalog_summary",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "summary"),
        ]
    )
    assert spark.read.parquet(
        str(tmp_path / "summary")
    ).first().latest_extraction_date == day(30)


def test_backfilled_warehouse_can_be_indexed_queried_exported_and_published(
    spark, awkward_dir, warehouse, tmp_path
):
    warehouse_args = ["--warehouse", warehouse.root]
    main(["backfill", "--data", awkward_dir, "--date", "2025-03-30", *warehouse_args])
    product_count = warehouse.prod_products.read().count()
    assert product_count and warehouse.prod_products.dates() == [day(30)]

    main(["index", *warehouse_args])
    assert (
        warehouse.search_index.read().select("id").distinct().count() == product_count
    )

    main(
        [
            "query",
            "catalog_summary",
            "--data",
            warehouse.root,
            "--output",
            str(tmp_path / "summary"),
        ]
    )
    main(
        [
            "export",
            "prod_products",
            "--folder",
            str(tmp_path / "export"),
            *warehouse_args,
        ]
    )
    main(["publish", "prod_products", "--into", "products_under_test", *warehouse_args])
    assert (
        spark.read.parquet(str(tmp_path / "summary")).first().total_products
        == product_count
    )
    assert spark.read.json(str(tmp_path / "export")).count() == product_count
    assert (
        Database.from_session(spark).read_table(spark, "products_under_test").count()
        == product_count
    )


def test_deactivated_products_are_excluded_from_streaming_search(
    spark, warehouse, tmp_path
):
    warehouse_args = ["--warehouse", warehouse.root]
    warehouse.prod_products.overwrite(
        make_dataframe(
            spark,
            "prod_products",
            [make_product("Pan", on=1), make_product("Sal", on=2)],
        )
    )
    main(["deactivate", "--snapshots", "1", *warehouse_args])
    assert dict(
        warehouse.prod_products.read().select("name", "is_active").collect()
    ) == {"Pan": False, "Sal": True}

    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("search_log", [search("pan"), search("sal")]),
        tmp_path / "inbox/first.parquet",
    )
    main(
        [
            "stream",
            "search_answers",
            "--inbox",
            str(tmp_path / "inbox"),
            *warehouse_args,
        ]
    )
    assert dict(
        SearchAnswersJob(warehouse).result().select("query_id", "hits").collect()
    ) == {1: 0, 2: 1}


def test_nightly_run_with_custom_grid_url_and_compound_token_index(
    warehouse, tmp_path, capsys
):
    tiles = render_tile("Omega-3") + render_tile("Omega 3")
    pages = {
        "/": render_menu("/a/"),
        "/a/": render_result_count("2"),
        "/g?cgid=a&pmin=1.00&start=0&sz=2": tiles,
    }
    data_dir = write_tables(tmp_path, {"fetch_log": starmap(fetch, pages.items())})
    warehouse_args = ["--warehouse", warehouse.root]
    main(["index", "--tokens", "compounds", *warehouse_args])
    main(
        [
            "nightly",
            "--data",
            data_dir,
            "--shop-grid",
            SHOP_URL,
            "/g",
            "1",
            *warehouse_args,
        ]
    )
    assert get_ledger_table(warehouse).read().collect() == [
        ("tile_products_daily_load", "sur", day(30), 2, 0, 0, 0, 2, 2)
    ]

    main(["search", "omega-3", *warehouse_args])
    stdout = capsys.readouterr().out
    assert "Omega-3" in stdout and "Omega 3" not in stdout


def test_compact_drops_outdated_pages(spark, warehouse):
    for day_number in (1, 2):
        cache_responses(
            make_dataframe(
                spark,
                "fetch_log",
                [fetch("/", f"day {day_number}", on=day_number, fetch_id=day_number)],
            ),
            warehouse,
        )
    main(["compact", "page_cache", "--warehouse", warehouse.root])
    assert [
        page.html
        for page in spark.read.parquet(warehouse.path("crawl/page_cache")).collect()
    ] == ["day 2"]


def test_every_query_is_listed(capsys):
    main(["queries"])
    assert set(QUERIES) <= set(capsys.readouterr().out.splitlines())
