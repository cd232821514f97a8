"""Resumable backfill of historical product snapshots from the raw layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola.operators.execution import union_all
from gondola.operators.snapshots import collect_distinct_dates
from gondola.plans import products
from gondola.plans.run import ProgressTracker, Run, landing_order, reload_snapshots


def _stage_products(raw_df: DataFrame, run: Run) -> None:
    feed = col("feed")
    candidates_df = union_all(
        [
            products.select_best_tiles(raw_df.where(feed == "tile"), run),
            products.cast_impressions(raw_df.where(feed == "impression"), run),
        ]
    )
    ordered_df = candidates_df.select("*", landing_order("row_id"))
    scope_df = raw_df.where(feed.isin("tile", "impression"))
    reload_snapshots(
        run.warehouse.staging_products, scope_df, ordered_df, ["row_id"], run
    )


def backfill_products(
    raw_df: DataFrame, run: Run, hold_from: date = date.max, dates_per_batch: int = 7
) -> None:
    """Stage and promote the pending dates of both product feeds, oldest first.

    Dates are processed in batches to keep the cluster utilized and limit the work lost on interruption. Dates on
    or after ``hold_from`` are staged but not promoted; a later call without ``hold_from`` publishes them.
    """
    progress = ProgressTracker(run.warehouse, "backfill")
    pending_dates = progress.unfinished(
        "promote", collect_distinct_dates(run.select(raw_df))
    )
    for start in range(0, len(pending_dates), dates_per_batch):
        batch = pending_dates[start : start + dates_per_batch]
        dates_to_stage = progress.unfinished("stage", batch)
        if dates_to_stage:
            _stage_products(
                raw_df.where(col("extracted_date").isin(dates_to_stage)), run
            )
            progress.record("stage", dates_to_stage)
        dates_to_promote = [day for day in batch if day < hold_from]
        if dates_to_promote:
            products.promote_by_retailer(
                run.warehouse.staging_products.read(dates_to_promote), run
            )
            progress.record("promote", dates_to_promote)
