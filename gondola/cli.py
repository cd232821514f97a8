"""The command line: load, stream into, search and export a warehouse, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
import textwrap
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from gondola.feeds.captures import get_latest_pages
from gondola.feeds.store_documents import documents_from_files
from gondola.feeds.tile_pages import GridConfig
from gondola.plans import backfill, maintenance, nightly, products, stores
from gondola.plans.run import STEPS, Run
from gondola.queries import all_queries
from gondola.search.analysis import TOKENIZERS
from gondola.search.index import rebuild_index, refresh_index, search_index
from gondola.session import build_session
from gondola.sources.database import URL_SETTING, Database
from gondola.sources.datasets import INPUT_SCHEMAS, read_table
from gondola.sources.html_folder import read_folder
from gondola.sources.json_lines import export_json
from gondola.sources.warehouse import RAW_COLUMNS, TYPED_TABLES, Warehouse
from gondola.streaming import crawling, offers, searches
from gondola.streaming.runner import read_parquet_stream

_STREAMING_JOBS = {
    job.name: job
    for job in (
        crawling.CapturedProductsJob,
        crawling.FetchHealthJob,
        crawling.PageCacheJob,
        offers.OfferStagingJob,
        offers.PriceDropJob,
        searches.SearchAnswersJob,
        searches.SearchSessionsJob,
    )
}


def _build_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    dates = [options.date] if options.date else None
    return Run(
        Warehouse(spark, options.warehouse), options.time or datetime.now(UTC), dates
    )


def _build_grid_config(options: argparse.Namespace) -> GridConfig:
    shop_overrides = {
        base_url: GridConfig(path, float(min_price))
        for base_url, path, min_price in options.shop_grid
    }
    return GridConfig(options.grid_path, options.min_price, shop_overrides)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> None:
    def read_input(name: str) -> DataFrame:
        return read_table(spark, options.data, name)

    run = _build_run(spark, options)
    steps = options.steps
    if options.feed == "json_stores":
        stores.load_json_stores(read_input("store_documents"), run, steps)
    elif options.feed == "xml_stores":
        stores.load_xml_stores(read_input("store_documents"), run, steps)
    elif options.feed == "tile_products":
        products.load_tile_products(
            read_input("fetch_log"),
            read_input("page_cache"),
            run,
            steps,
            _build_grid_config(options),
        )
    else:
        products.load_impression_products(
            get_latest_pages(read_input("proxy_captures")), run, steps
        )


def _cmd_load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    run = _build_run(spark, options)
    snapshot_cols = {
        "supermarket": lit(options.supermarket),
        "extracted_date": lit(options.date or run.time.date()),
    }
    files = read_folder(spark, options.folder, f".{options.format}").withColumns(
        snapshot_cols
    )
    if options.format == "html":
        products.load_impression_products(files, run, options.steps)
    else:
        load_stores = (
            stores.load_json_stores
            if options.format == "json"
            else stores.load_xml_stores
        )
        load_stores(documents_from_files(files, options.format), run, options.steps)


def _cmd_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    nightly.run_nightly(
        options.data, _build_run(spark, options), _build_grid_config(options)
    )


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    backfill.backfill_products(
        read_table(spark, options.data, "raw_products"), _build_run(spark, options)
    )


def _cmd_index(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    if options.tokens:
        rebuild_index(warehouse, warehouse.prod_products.read(), options.tokens)
    else:
        refresh_index(warehouse, options.dates or warehouse.prod_products.dates())


def _cmd_deactivate(spark: SparkSession, options: argparse.Namespace) -> None:
    maintenance.deactivate_delisted(
        Run(Warehouse(spark, options.warehouse), datetime.now(UTC)), options.snapshots
    )


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _STREAMING_JOBS[options.job](Warehouse(spark, options.warehouse))
    input_stream = read_parquet_stream(spark, options.inbox, INPUT_SCHEMAS[job.source])
    if options.every:
        job.start(input_stream, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(input_stream)


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    _STREAMING_JOBS[options.job](Warehouse(spark, options.warehouse)).compact()


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_json(read_table(spark, options.warehouse, options.table), options.folder)


def _cmd_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    Database.from_session(spark).replace_table(
        read_table(spark, options.warehouse, options.table), options.into
    )


def _cmd_search(spark: SparkSession, options: argparse.Namespace) -> None:
    terms = spark.range(1).select(explode(lit(options.terms)).alias("term"))
    _write_or_show(search_index(Warehouse(spark, options.warehouse), terms), options)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(all_queries()[options.name](spark, options.data), options)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(
            name,
            textwrap.indent(inspect.getdoc(query).replace("\n\n", "\n"), "    "),
            sep="\n",
        )


def _build_parser() -> argparse.ArgumentParser:
    data_args, warehouse_args, run_args, step_args, grid_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data_args.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or the root of a warehouse",
    )
    warehouse_args.add_argument(
        "--warehouse",
        required=True,
        help="root folder of the raw, staging and production tables",
    )
    run_args.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the one date to load (default: all in the input)",
    )
    run_args.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="stamp for written rows, with a zone (default: now)",
    )
    step_args.add_argument(
        "--steps",
        nargs="+",
        choices=STEPS,
        default=STEPS,
        help="steps to run (default: all)",
    )
    grid_args.add_argument(
        "--grid-path",
        default=GridConfig.path,
        help="where shops serve product grids (default: %(default)s)",
    )
    grid_args.add_argument(
        "--min-price",
        type=float,
        default=GridConfig.min_price,
        help="the lowest price that grids ask for",
    )
    shop_metavar = ("BASE_URL", "PATH", "MIN_PRICE")
    grid_args.add_argument(
        "--shop-grid",
        nargs=3,
        metavar=shop_metavar,
        action="append",
        default=[],
        help="a shop that differs",
    )
    output_args.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print its first rows)",
    )

    parser = argparse.ArgumentParser(prog="gondola", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load",
        parents=[data_args, warehouse_args, run_args, step_args, grid_args],
        help="load one feed's input",
    )
    load_parser.add_argument("feed", choices=RAW_COLUMNS)
    load_parser.set_defaults(command=_cmd_load)

    nightly_parser = subparsers.add_parser(
        "nightly",
        parents=[data_args, warehouse_args, run_args, grid_args],
        help="load all feeds, with a ledger",
    )
    nightly_parser.set_defaults(command=_cmd_nightly)

    load_files_parser = subparsers.add_parser(
        "load-files",
        parents=[warehouse_args, run_args, step_args],
        help="load a snapshot from saved files",
    )
    load_files_parser.add_argument(
        "format",
        choices=["html", "json", "xml"],
        help="list pages, or store locator documents",
    )
    load_files_parser.add_argument(
        "--folder", required=True, help="folder of the files"
    )
    load_files_parser.add_argument(
        "--supermarket", required=True, help="the supermarket that the files come from"
    )
    load_files_parser.set_defaults(command=_cmd_load_files)

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[data_args, warehouse_args, run_args],
        help="load all landed product snapshots",
    )
    backfill_parser.set_defaults(command=_cmd_backfill)

    search_parser = subparsers.add_parser(
        "search",
        parents=[warehouse_args, output_args],
        help="search the indexed products",
    )
    search_parser.add_argument("terms", nargs="+", metavar="term")
    search_parser.set_defaults(command=_cmd_search)

    index_parser = subparsers.add_parser(
        "index", parents=[warehouse_args], help="start or renew the search index"
    )
    index_mode = index_parser.add_mutually_exclusive_group()
    index_mode.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="the dates to index (default: all)",
    )
    index_mode.add_argument(
        "--tokens",
        choices=TOKENIZERS,
        help="build the whole index anew with this kind of tokens",
    )
    index_parser.set_defaults(command=_cmd_index)

    deactivate_parser = subparsers.add_parser(
        "deactivate", parents=[warehouse_args], help="switch off delisted products"
    )
    deactivate_parser.add_argument(
        "--snapshots",
        type=int,
        default=3,
        help="how many a product must have missed (default: 3)",
    )
    deactivate_parser.set_defaults(command=_cmd_deactivate)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[warehouse_args],
        help="keep a table current from arriving files",
    )
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which the job's input arrives as Parquet files",
    )
    stream_parser.add_argument(
        "--every",
        help="run on, with this interval, such as '1 minute' (default: catch up and stop)",
    )
    stream_parser.set_defaults(command=_cmd_stream)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[warehouse_args],
        help="drop a stopped stream's outdated rows",
    )
    compact_parser.add_argument("job", choices=_STREAMING_JOBS)
    compact_parser.set_defaults(command=_cmd_compact)

    export_parser = subparsers.add_parser(
        "export", parents=[warehouse_args], help="write a table as JSON Lines"
    )
    export_parser.add_argument("table", choices=TYPED_TABLES)
    export_parser.add_argument(
        "--folder", required=True, help="a new folder, or that of an earlier export"
    )
    export_parser.set_defaults(command=_cmd_export)

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[warehouse_args],
        help=f"copy a table to the database at {URL_SETTING}",
    )
    publish_parser.add_argument("table", choices=TYPED_TABLES)
    publish_parser.add_argument(
        "--into", required=True, help="the database table to replace"
    )
    publish_parser.set_defaults(command=_cmd_publish)

    query_parser = subparsers.add_parser(
        "query", parents=[data_args, output_args], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.set_defaults(command=_cmd_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gondola").setLevel(logging.INFO)
    options.command(build_session(), options)
