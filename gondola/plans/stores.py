"""Store pipelines: load store locator documents through the raw, staging and production layers."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from gondola.feeds import cleaning, store_documents
from gondola.operators.execution import cached, materialize
from gondola.operators.joins import lookup_join
from gondola.operators.merge import find_duplicate_keys
from gondola.operators.ranking import first_per_key
from gondola.operators.snapshots import collect_distinct_dates
from gondola.plans.run import (
    STEPS,
    Run,
    landing_order,
    reload_snapshots,
    staging_order,
    upsert,
)

ID_KEY = ("store_id", "extracted_date", "name")
LOCATION_KEY = ("latitude", "longitude", "extracted_date", "name")

_DETAIL_COLUMNS = ("address", "schedule", "holidays")
_DOCUMENT_ORDER = ("document_id", "pos")


def land_json(documents: DataFrame, run: Run) -> None:
    """Land stores from JSON documents and quarantine documents that fail to parse."""
    with cached(
        store_documents.parse_json_documents(run.select(documents))
    ) as parsed_df:
        valid_df = run.warehouse.set_aside("land_json_stores", parsed_df)
        run.warehouse.raw("json_stores").replace_snapshots(
            parsed_df, store_documents.json_stores(valid_df)
        )


def land_xml(documents: DataFrame, run: Run) -> None:
    """Land one marker per store id from XML documents and quarantine markers without valid coordinates."""
    documents = run.select(documents).where(col("doc_format") == "xml")
    with cached(store_documents.parse_markers(documents)) as markers_df:
        valid_df = run.warehouse.set_aside("land_xml_stores", markers_df)
        run.warehouse.raw("xml_stores").replace_snapshots(
            documents, store_documents.extract_marker_stores(valid_df)
        )


def stage(raw_df: DataFrame, run: Run, order_by: Sequence[str] = ("row_id",)) -> None:
    """Validate and cast raw stores, then reload their staging snapshots. ``order_by`` defines the source order."""
    valid_df = run.warehouse.set_aside("stage_stores", cleaning.check_stores(raw_df))
    typed_df = cleaning.type_stores(valid_df).select("*", landing_order(*order_by))
    scope_df = raw_df.select(col("supermarket").alias("name"), "extracted_date")
    reload_snapshots(
        run.warehouse.staging_stores, scope_df, typed_df, order_by, run, chain="name"
    )


def promote_by_id(staged_df: DataFrame, run: Run) -> None:
    """Upsert the first valid staged row per supermarket, store id and date into production."""
    reason = when(col("store_id").isNull(), "null_store_id").when(
        col("address").isNull(), "null_address"
    )
    valid_df = run.warehouse.set_aside(
        "promote_stores", staged_df.withColumn("reason", reason), chain="name"
    )
    deduped_df = first_per_key(valid_df, ID_KEY, staging_order(staged_df))
    upsert(
        run.warehouse.prod_stores,
        deduped_df,
        ID_KEY,
        [*_DETAIL_COLUMNS, "latitude", "longitude"],
        run,
    )


def promote_by_location(staged_df: DataFrame, run: Run) -> None:
    """Upsert one staged row per supermarket, location and date, for feeds with unstable store ids.

    Deduplication keeps the lexicographically greatest store id. A row with a null store id cannot be inserted,
    but can update an existing store, which keeps its current store id. Ids that end up at multiple locations
    are reported but not rejected.
    """
    prod_table = run.warehouse.prod_stores
    dates = collect_distinct_dates(staged_df)
    existing_keys_df = (
        prod_table.read(dates)
        .select(*LOCATION_KEY, lit(True).alias("is_published"))
        .distinct()
    )
    deduped_df = first_per_key(
        staged_df,
        LOCATION_KEY,
        [desc_nulls_last("store_id"), *staging_order(staged_df)],
    )
    reason = when(col("address").isNull(), "null_address").when(
        col("store_id").isNull() & col("is_published").isNull(), "null_store_id"
    )
    checked_df = (
        lookup_join(deduped_df, existing_keys_df, LOCATION_KEY, "left")
        .withColumn("reason", reason)
        .drop("is_published")
    )
    valid_df = run.warehouse.set_aside(
        "promote_stores", materialize(checked_df), chain="name"
    )
    upsert(
        prod_table,
        valid_df,
        LOCATION_KEY,
        _DETAIL_COLUMNS,
        run,
        unless_null=["store_id"],
    )
    run.warehouse.repeated_store_ids.overwrite(
        find_duplicate_keys(prod_table.read(dates), ID_KEY), dates
    )


def _read_staged_stores(feed: str, run: Run) -> DataFrame:
    return run.staged_from(feed, run.warehouse.staging_stores, chain="name")


def load_json_stores(
    documents: DataFrame, run: Run, steps: Collection[str] = STEPS
) -> None:
    """Run all or selected ``steps`` of the tile feed's store pipeline. Every step is safe to rerun."""
    run = run.for_input(documents.where(col("doc_format") == "json"))
    plan = {
        "land": lambda: land_json(documents, run),
        "stage": lambda: stage(
            run.warehouse.raw("json_stores").read(run.dates), run, _DOCUMENT_ORDER
        ),
        "promote": lambda: promote_by_id(_read_staged_stores("json_stores", run), run),
    }
    run.execute(plan, steps)


def load_xml_stores(
    documents: DataFrame, run: Run, steps: Collection[str] = STEPS
) -> None:
    """Run all or selected ``steps`` of the impression feed's store pipeline. Every step is safe to rerun."""
    run = run.for_input(documents.where(col("doc_format") == "xml"))
    plan = {
        "land": lambda: land_xml(documents, run),
        "stage": lambda: stage(
            run.warehouse.raw("xml_stores").read(run.dates), run, _DOCUMENT_ORDER
        ),
        "promote": lambda: promote_by_location(
            _read_staged_stores("xml_stores", run), run
        ),
    }
    run.execute(plan, steps)
