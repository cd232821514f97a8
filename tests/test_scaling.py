"""Test scalability and fault tolerance: scan pruning, shuffle contents and correct results after task failures."""

import re

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, spark_partition_id

from gondola.analytics import catalog, history, shopping
from gondola.feeds import crawls, tile_pages
from gondola.operators.execution import materialize
from gondola.operators.snapshots import latest_snapshots, on_last_date
from gondola.plans import products
from gondola.search import index, matching
from gondola.session import clone_session
from gondola.sources.database import Database
from gondola.sources.datasets import read_table
from gondola.sources.warehouse import Warehouse
from tests import plain
from tests.building import (
    render_result_count,
    day,
    fetch,
    make_dataframe,
    make_grid_fetch,
    make_product,
    search,
    store,
    render_tile,
)
from tests.comparing import (
    assert_same_rows,
    get_parquet_mtimes,
    collect_rows,
    tables_in,
)


def get_scan_details(df, capsys, field):
    """Return the given field, such as 'ReadSchema', for each table scan in the plan."""
    df.explain("formatted")
    return re.findall(rf"^{field}: (.*)$", capsys.readouterr().out, re.MULTILINE)


def inject_first_attempt_failure(df):
    """The rows, from tasks whose first attempt has a made-up failure after delivering them."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (catalog.per_retailer, "discount_value price supermarket is_active"),
        (history.price_changes, "id price name supermarket extracted_date is_active"),
    ],
)
def test_reports_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys, report, columns
):
    result_df = report(read_table(spark, sample_dir, "prod_products"))
    (schema,), (filters,) = get_scan_details(
        result_df, capsys, "ReadSchema"
    ), get_scan_details(result_df, capsys, "PushedFilters")
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert "EqualTo(is_active,true)" in filters


@pytest.mark.parametrize("newest", [latest_snapshots, on_last_date])
def test_latest_snapshot_reads_use_partition_pruning(spark, warehouse, capsys, newest):
    warehouse.prod_products.overwrite(
        make_dataframe(
            spark,
            "prod_products",
            [make_product("Pan", on=day_num) for day_num in (1, 2, 3)],
        )
    )
    latest_df = newest(warehouse.prod_products.read())
    assert any(
        "extracted_date" in filters
        for filters in get_scan_details(latest_df, capsys, "PartitionFilters")
    )
    assert [row.extracted_date for row in latest_df.collect()] == [day(3)]


def capture_physical_plans(spark, action):
    """Call ``action`` and return the physical plans of the Spark queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList().takeRight(100)
        )

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return "\n".join(
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    )


def test_land_tiles_scans_page_bodies_once_without_shuffling_them(
    spark, awkward_dir, run
):
    fetch_log_df, page_cache_df = (
        read_table(spark, awkward_dir, name) for name in ("fetch_log", "page_cache")
    )
    plans = capture_physical_plans(
        spark, lambda: products.land_tiles(fetch_log_df, page_cache_df, run)
    )
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput \[\d+\]: (.*)", plans)
    assert exchange_inputs and not any(
        re.search(r"\b(body|html)#", columns) for columns in exchange_inputs
    )
    body_scan_plans = [
        plan
        for plan in plans.split("== Physical Plan ==")
        if re.search(r"ReadSchema: .*(body|html):", plan)
    ]
    assert len(body_scan_plans) == 1


def test_missing_pages_are_listed_without_parsing_grids(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.delattr(tile_pages, "page_tiles")
    missing_df = crawls.to_fetch(
        *(read_table(spark, awkward_dir, name) for name in ("fetch_log", "page_cache"))
    )
    assert_same_rows(
        collect_rows(missing_df), plain.pages.pages_to_fetch(tables_in(awkward_dir))
    )


def test_coverage_handles_implausibly_large_result_count(spark):
    total = 9 * 10**15
    pages = [
        fetch("/pan/", render_result_count("9.000.000.000.000.000 Resultados")),
        make_grid_fetch("pan", total - 100, 100, render_tile("Pan")),
    ]
    pages += [
        make_grid_fetch("pan", *unplanned_paging, render_tile("Otro"))
        for unplanned_paging in [(50, 100), (100, 99), (total, 100), ("00", 100)]
    ]
    (row,) = crawls.coverage(make_dataframe(spark, "fetch_log", pages)).collect()
    assert row[4:] == (total, total // 100, 1, 0, 1, total - 1)


def test_lexeme_filter_is_pushed_down_to_index_scan(spark, warehouse, capsys):
    index.rebuild_index(
        warehouse,
        make_dataframe(
            spark, "prod_products", [make_product("Pan 7"), make_product("Sal 70")]
        ),
    )
    lexemes_df = spark.createDataFrame(
        pa.table({"lexeme": [str(i) for i in range(25)]})
    )
    postings_df = index.filter_postings_by_lexemes(
        warehouse.search_index.read(), lexemes_df
    )
    (filters,) = get_scan_details(postings_df, capsys, "PushedFilters")
    assert filters.count("In(lexeme") == 3
    assert [row.lexeme for row in postings_df.collect()] == ["7"]


def test_task_retries_do_not_lose_or_duplicate_published_rows(
    spark, awkward_dir, run, warehouse
):
    warehouse.prod_products.overwrite(
        inject_first_attempt_failure(read_table(spark, awkward_dir, "prod_products"))
    )
    products.promote_by_retailer(
        inject_first_attempt_failure(
            on_last_date(read_table(spark, awkward_dir, "staging_products"))
        ),
        run,
    )
    published = collect_rows(warehouse.prod_products.read())
    assert len({row["id"] for row in published}) == len(published)
    expected = plain.loads.promote_products_by_retailer(tables_in(awkward_dir))
    assert_same_rows(
        *([row | {"id": None} for row in rows] for rows in (published, expected))
    )


def test_replace_table_retries_after_duplicate_jdbc_write(spark, monkeypatch):
    df = make_dataframe(spark, "prod_stores", [store("a"), store("b")])
    database = Database.from_session(spark)
    original_jdbc = type(df.write).jdbc

    def commit_twice(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(type(df.write), "jdbc", commit_twice)
    database.replace_table(df, "doubled_under_test")
    assert database.read_table(spark, "doubled_under_test").count() == 2


def test_large_date_partition_is_written_by_multiple_tasks(spark, sample_dir, tmp_path):
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    spark = clone_session(spark, small_partition_conf)
    df = (
        read_table(spark, sample_dir, "prod_products")
        .withColumn("extracted_date", lit(day(1)))
        .repartition(4)
    )
    Warehouse(spark, str(tmp_path)).prod_products.overwrite(materialize(df))
    assert len(get_parquet_mtimes(tmp_path)) > 1


def test_best_indexed_hits_prunes_unused_columns(spark, warehouse):
    warehouse.prod_products.overwrite(
        make_dataframe(
            spark,
            "prod_products",
            [make_product("Pan 1a", on=day_num) for day_num in (1, 2, 3)],
        )
    )
    index.rebuild_index(warehouse, warehouse.prod_products.read())
    searches_df = make_dataframe(spark, "search_log", [search('"pan 1a"')])
    results = []
    plans = capture_physical_plans(
        spark,
        lambda: results.extend(
            index.best_indexed_hits(warehouse, searches_df).collect()
        ),
    )
    assert [(row.hits, row.extracted_date) for row in results] == [(3, day(3))]
    assert "price#" in plans and not re.search(r"\b(image|url)#", plans)


def test_best_indexed_hits_aggregates_postings_for_one_row_per_product(
    spark, warehouse, monkeypatch
):
    product_rows = [
        make_product(name, on=day_num)
        for name in ("Pan tostado", "Pan fino")
        for day_num in range(1, 6)
    ]
    warehouse.prod_products.overwrite(
        make_dataframe(spark, "prod_products", product_rows)
    )
    index.rebuild_index(warehouse, warehouse.prod_products.read())
    captured_dfs = []
    original_profiles = index._profiles
    monkeypatch.setattr(
        index,
        "_profiles",
        lambda postings_df: captured_dfs.append(postings_df)
        or original_profiles(postings_df),
    )
    (best_hit,) = index.best_indexed_hits(
        warehouse, make_dataframe(spark, "search_log", [search("pan")])
    ).collect()
    assert (best_hit.hits, best_hit.name, best_hit.extracted_date) == (
        10,
        "Pan fino",
        day(5),
    )
    assert [postings_df.count() for postings_df in captured_dfs] == [2]


def test_best_indexed_hits_counts_all_active_rows_with_nulls_and_duplicates(
    spark, warehouse
):
    product_rows = [
        make_product("Pan", 1, on=1, is_active=False),
        make_product("Pan", 2, on=2),
        make_product("Pan", None, on=3),
    ]
    product_rows += [
        make_product("Pan", 4, on=3),
        make_product("Pan", 5, on=4, is_active=None),
        make_product("Sal", is_active=False),
    ]
    product_rows += [make_product("", 7, on=1), make_product(None, 8, on=2)]
    warehouse.prod_products.overwrite(
        make_dataframe(spark, "prod_products", product_rows)
    )
    index.rebuild_index(warehouse, warehouse.prod_products.read())
    searches_df = make_dataframe(
        spark, "search_log", map(search, ["pan", "pan", "sal", "-pan", "", None])
    )
    actual = {
        row.term: (row.hits, row.name, row.price)
        for row in index.best_indexed_hits(warehouse, searches_df).collect()
    }
    assert actual == {
        "pan": (3, "Pan", None),
        "sal": (0, None, None),
        "-pan": (2, None, 8),
        "": (0, None, None),
    }


def test_matching_partitions_by_pair_count_even_for_small_tables(spark, monkeypatch):
    monkeypatch.setattr(matching, "PAIRS_PER_TASK", 10)
    products_df = make_dataframe(
        spark, "prod_products", [make_product(f"Pan {i}") for i in range(100)]
    )
    searches_df = make_dataframe(
        spark, "search_log", [search(str(i)) for i in range(100)]
    )
    matches_df = matching.SearchableCatalog.of(products_df.coalesce(1)).match(
        searches_df
    )
    partition_ids = [
        partition_id
        for (partition_id,) in matches_df.select(spark_partition_id()).collect()
    ]
    assert len(partition_ids) == 100 and len(set(partition_ids)) == 10


def test_basket_totals_do_not_shuffle_per_supermarket_sums(spark):
    offers = [
        make_product(name, price, supermarket=f"c{price}")
        for name in ("Pan", "Sal")
        for price in (1, 2)
    ]
    searches_df = make_dataframe(
        spark, "search_log", map(search, ["pan", "pan", "sal", "miel"])
    )
    baskets_df = shopping.find_cheapest_baskets(
        searches_df, make_dataframe(spark, "prod_products", offers)
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        capture_physical_plans(spark, baskets_df.collect),
    )
    assert exchange_inputs and not any(
        "supermarket#" in columns and "sum#" in columns for columns in exchange_inputs
    )
    assert [
        (row.terms, row.supermarket, row.covered, row.total)
        for row in baskets_df.collect()
    ] == [(3, "c1", 2, 2)]


def test_anchor_selection_excludes_parsed_clauses_from_window_input(spark):
    searchable_catalog = matching.SearchableCatalog.of(
        make_dataframe(spark, "prod_products", [make_product("Pan tostado")])
    )
    searches_df = make_dataframe(
        spark, "search_log", [search("pan tostado or sal fina")]
    )
    plans = capture_physical_plans(spark, lambda: searchable_catalog.match(searches_df))
    window_inputs = re.findall(r"\) Window\w*\nInput \[\d+\]: (.*)", plans)
    assert window_inputs and not any("clauses#" in columns for columns in window_inputs)


def test_postings_for_skewed_date_are_partitioned_by_size(spark, monkeypatch):
    monkeypatch.setattr(index, "TEXT_BYTES_PER_TASK", 500)
    products_df = make_dataframe(
        spark, "prod_products", [make_product(f"Pan de {i}") for i in range(400)]
    )
    partition_sizes = index.postings(products_df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 1200 and max(partition_sizes) < 200


def test_search_hits_are_shuffled_without_intermediate_columns(spark):
    ids = [-(2**63), -1, 2**62, 2**62 + 1, 2**63 - 1]
    product_rows = [
        make_product("Pan", day_num, on=day_num) | {"id": row_id}
        for day_num, row_id in enumerate(reversed(ids), 1)
    ]
    hits_df = matching.search(
        make_dataframe(spark, "search_log", [search("pan")]),
        make_dataframe(spark, "prod_products", product_rows),
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*task#.*)",
        capture_physical_plans(spark, hits_df.collect),
    )
    assert exchange_inputs and not any(
        re.search(r"\b(days|id_share)#", columns) for columns in exchange_inputs
    )
    assert [(hit.id, hit.price) for hit in hits_df.collect()] == list(
        zip(ids, [5, 4, 3, 2, 1])
    )
