"""Helpers for querying a history of daily snapshots. ``chain`` is the name of the supermarket column."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number

from gondola.operators.joins import broadcast_if_small, lookup_join
from gondola.operators.ranking import first_per_key
from gondola.schemas import PRODUCT_KEY


def collect_distinct_dates(
    rows: DataFrame, date_column: str = "extracted_date"
) -> list[date]:
    """Collect the distinct dates in ascending order. The result is small: at most one value per calendar day."""
    return sorted(row[0] for row in rows.select(date_column).distinct().collect())


def distinct_snapshots(rows: DataFrame, chain: str = "supermarket") -> DataFrame:
    """Return the distinct (supermarket, date) pairs, with a broadcast hint if the result is small."""
    return broadcast_if_small(rows.select(chain, "extracted_date").distinct())


def latest_date(rows: DataFrame) -> Column:
    """Return the maximum ``extracted_date`` as a scalar subquery."""
    return rows.agg(F.max("extracted_date")).scalar()


def on_last_date(rows: DataFrame) -> DataFrame:
    """Filter to the latest date in the table. If it is partitioned by date, only that partition is read in full."""
    return rows.where(col("extracted_date") == latest_date(rows))


def latest_snapshots(rows: DataFrame, chain: str = "supermarket") -> DataFrame:
    """Return the rows of each supermarket's latest snapshot."""
    latest_dates_df = broadcast_if_small(
        rows.groupBy(chain).agg(F.max("extracted_date").alias("extracted_date"))
    )
    # Filter on literal dates to enable partition pruning.
    recent_df = rows.where(
        col("extracted_date").isin(collect_distinct_dates(latest_dates_df))
    )
    return lookup_join(
        recent_df, latest_dates_df, [chain, "extracted_date"], "left_semi"
    )


def deduplicate_daily(
    rows: DataFrame, entity_key: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Keep one row per entity (product or store) and date: the most recently published, with the highest ``id``."""
    return first_per_key(rows, [*entity_key, "extracted_date"], [desc("id")])


def snapshot_calendar(rows: DataFrame, chain: str = "supermarket") -> DataFrame:
    """Return one row per snapshot, with its ``previous_date``, ``next_date`` and ``age``.

    Age is measured in snapshots rather than days, and a supermarket's latest snapshot has age 0. Days on which
    the supermarket was not loaded are skipped.
    """
    newest_first_window = Window.partitionBy(chain).orderBy(desc("extracted_date"))
    calendar_df = (
        rows.select(chain, "extracted_date")
        .distinct()
        .select(
            "*",
            lead("extracted_date").over(newest_first_window).alias("previous_date"),
            lag("extracted_date").over(newest_first_window).alias("next_date"),
            (row_number().over(newest_first_window) - 1).alias("age"),
        )
    )
    return broadcast_if_small(calendar_df)


def with_snapshot_calendar(rows: DataFrame, chain: str = "supermarket") -> DataFrame:
    """Add the :func:`snapshot_calendar` columns to each row."""
    return lookup_join(rows, snapshot_calendar(rows, chain), [chain, "extracted_date"])
