"""The nightly job: run all four loads into one warehouse and write a ledger that reconciles every landed row."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from gondola.feeds import captures, cleaning
from gondola.feeds.tile_pages import GridConfig
from gondola.functions.text import is_non_empty
from gondola.operators.execution import union_all
from gondola.operators.joins import lookup_join
from gondola.plans import products, stores
from gondola.plans.run import ProgressTracker, Run
from gondola.schemas import (
    BIGINT,
    DATE,
    LISTING_KEY,
    SNAPSHOT_KEY,
    TEXT,
    extend_schema,
    build_schema,
)
from gondola.sources.datasets import read_table
from gondola.sources.tables import DatePartitionedTable
from gondola.sources.warehouse import Warehouse

_OUTCOMES = ("rejected", "superseded", "matched", "inserted")
_LEDGER_SCHEMA = build_schema(
    load_name=TEXT,
    supermarket=TEXT,
    extracted_date=DATE,
    landed=BIGINT,
    **dict.fromkeys(_OUTCOMES, BIGINT),
)


@dataclass(frozen=True)
class _FeedLoad:
    """A feed's load function, its validation and casting of raw rows, and the upsert ``key`` used to publish them."""

    feed: str
    source: DataFrame
    execute: Callable[[Run, Collection[str]], None]
    check: Callable[[DataFrame], DataFrame]
    typed: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    published: DatePartitionedTable

    def per_snapshot(self, df: DataFrame) -> GroupedData:
        """Group typed rows by snapshot. For stores, the supermarket is in the ``name`` column."""
        supermarket_column = "supermarket" if "supermarket" in self.key else "name"
        return df.groupBy(
            col(supermarket_column).alias("supermarket"), "extracted_date"
        )

    def accounts(self, warehouse: Warehouse) -> DatePartitionedTable:
        return DatePartitionedTable(
            warehouse.spark,
            warehouse.path(f"nightly/accounts/{self.feed}"),
            _LEDGER_SCHEMA,
        )


def _validate_all_tiles(raw: DataFrame) -> DataFrame:
    """Run the staging validation, giving unnamed tiles a placeholder name so they count as rejected instead of being dropped."""
    is_named = col("is_named")
    flagged_df = raw.withColumns(
        {
            "is_named": is_non_empty("name"),
            "name": when(is_non_empty("name"), col("name")),
        }
    )
    validated_df = cleaning.validate_tile_products(
        flagged_df.fillna("nameless", ["name"])
    )
    return validated_df.withColumn(
        "reason", when(is_named, col("reason")).otherwise("no_name")
    )


def _build_feed_loads(
    data_dir: str, warehouse: Warehouse, grid: GridConfig
) -> list[_FeedLoad]:
    read_input = partial(read_table, warehouse.spark, data_dir)
    documents_df = read_input("store_documents")
    fetch_log_df = read_input("fetch_log")
    responses_df = read_input("proxy_captures")
    json_load = partial(stores.load_json_stores, documents_df)
    xml_load = partial(stores.load_xml_stores, documents_df)
    tile_load = partial(
        products.load_tile_products, fetch_log_df, read_input("page_cache"), grid=grid
    )
    impression_load = partial(
        products.load_impression_products, captures.get_latest_pages(responses_df)
    )
    make_store_load = partial(
        _FeedLoad,
        check=cleaning.check_stores,
        typed=cleaning.type_stores,
        published=warehouse.prod_stores,
    )
    make_product_load = partial(
        _FeedLoad,
        typed=cleaning.without_null_texts,
        key=LISTING_KEY,
        published=warehouse.prod_products,
    )
    return [
        make_store_load(
            "json_stores",
            documents_df.where("doc_format = 'json'"),
            json_load,
            key=stores.ID_KEY,
        ),
        make_store_load(
            "xml_stores",
            documents_df.where("doc_format = 'xml'"),
            xml_load,
            key=stores.LOCATION_KEY,
        ),
        make_product_load(
            "tile_products", fetch_log_df, tile_load, _validate_all_tiles
        ),
        make_product_load(
            "impression_products",
            responses_df,
            impression_load,
            cleaning.check_impression_products,
        ),
    ]


def _account(load: _FeedLoad, run: Run) -> DataFrame:
    """Count each snapshot's landed rows by outcome. Must be evaluated before the rows are published."""
    validated_df = load.typed(load.check(run.warehouse.raw(load.feed).read(run.dates)))
    key_counts_df = validated_df.groupBy(*load.key).agg(
        count("*").alias("landed"), count("reason").alias("rejected")
    )
    existing_keys_df = (
        load.published.read(run.dates)
        .select(*load.key, lit(True).alias("is_held"))
        .distinct()
    )
    has_valid_row = col("landed") > col("rejected")
    outcomes_df = load.per_snapshot(
        lookup_join(key_counts_df, existing_keys_df, load.key, "left")
    ).agg(
        F.sum("landed").alias("landed"),
        F.sum("rejected").alias("rejected"),
        count_if(has_valid_row & isnotnull("is_held")).alias("matched"),
        count_if(has_valid_row & isnull("is_held")).alias("inserted"),
    )
    return (
        run.select(load.source)
        .select(lit(f"{load.feed}_daily_load").alias("load_name"), *SNAPSHOT_KEY)
        .distinct()
        .join(outcomes_df, list(SNAPSHOT_KEY), "left")
        .fillna(0)
        .withColumn("superseded", expr("landed - rejected - matched - inserted"))
    )


def get_ledger_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the ledger table: ``landed`` row counts by outcome and the final ``published`` count, per load and snapshot."""
    return DatePartitionedTable(
        warehouse.spark,
        warehouse.path("nightly/ledger"),
        extend_schema(_LEDGER_SCHEMA, published=BIGINT),
    )


def run_nightly(data_dir: str, run: Run, grid: GridConfig = GridConfig()) -> None:
    """Load JSON stores, XML stores, tiles and impressions from the tables in ``data_dir``, and write the ledger.

    A run is identified by its timestamp. Restarting with the same timestamp skips completed loads and reuses the
    counts recorded before publishing.
    """
    warehouse, ledger_entries = run.warehouse, []
    progress = ProgressTracker(warehouse, f"nightly/progress/{run.time.timestamp()}")
    loads = [
        (load, run.for_input(load.source))
        for load in _build_feed_loads(data_dir, warehouse, grid)
    ]
    for load, feed_run in loads:
        counted_checkpoint = f"{load.feed}/counted"
        finished_checkpoint = f"{load.feed}/finished"
        if dates := progress.unfinished(counted_checkpoint, feed_run.dates):
            load.execute(replace(run, dates=dates), ["land", "stage"])
            load.accounts(warehouse).overwrite(
                _account(load, replace(run, dates=dates)), dates
            )
            progress.record(counted_checkpoint, dates)
        if dates := progress.unfinished(finished_checkpoint, feed_run.dates):
            load.execute(replace(run, dates=dates), ["promote"])
            progress.record(finished_checkpoint, dates)

    # Index last: the product feeds share date partitions, so the second would rewrite an index built after the first.
    for load, feed_run in loads:
        indexed_checkpoint = f"{load.feed}/indexed"
        if dates := progress.unfinished(indexed_checkpoint, feed_run.dates):
            load.execute(replace(run, dates=dates), ["index"])
            progress.record(indexed_checkpoint, dates)

    for load, feed_run in loads:
        published_counts_df = load.per_snapshot(
            load.published.read(feed_run.dates)
        ).agg(count("*").alias("published"))
        ledger_entries.append(
            load.accounts(warehouse)
            .read(feed_run.dates)
            .join(published_counts_df, list(SNAPSHOT_KEY), "left")
        )
    get_ledger_table(warehouse).overwrite(union_all(ledger_entries).fillna(0))
