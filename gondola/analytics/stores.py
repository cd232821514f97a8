"""Store change detection, opening hours, nearby competitors and site clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from gondola.functions import opening_hours as hours
from gondola.functions.binding import evaluate_once
from gondola.functions.geo import is_valid_coordinate
from gondola.operators import proximity
from gondola.operators.execution import materialize
from gondola.operators.joins import lookup_join, compute_per_distinct_key
from gondola.operators.proximity import POSITION_COLUMNS
from gondola.operators.snapshots import (
    latest_snapshots,
    deduplicate_daily,
    with_snapshot_calendar,
)

# Maps each change flag to the columns compared between consecutive snapshots of a store.
CHANGE_FLAGS = {
    "moved": POSITION_COLUMNS,
    "address_changed": ("address",),
    "hours_changed": ("schedule", "holidays"),
}


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and cast the coordinate columns to double."""
    valid_df = df.where(is_valid_coordinate(*map(col, POSITION_COLUMNS)))
    return valid_df.withColumns(
        {col_name: col(col_name).cast("double") for col_name in POSITION_COLUMNS}
    )


def get_current_stores(stores: DataFrame) -> DataFrame:
    """Return the active stores with valid coordinates from each supermarket's latest snapshot."""
    current_stores = filter_valid_coordinates(
        latest_snapshots(stores, chain="name").where("is_active")
    )
    return current_stores.select(
        "id", col("name").alias("supermarket"), "store_id", *POSITION_COLUMNS
    )


def detect_store_changes(stores: DataFrame) -> DataFrame:
    """Detect stores that opened, closed or changed between consecutive snapshots of their supermarket.

    Promoting to production by location can leave duplicate store IDs in a snapshot; the last published row is used.
    """
    store_key = ("name", "store_id")
    history_window = Window.partitionBy(*store_key).orderBy("extracted_date")
    change_exprs = {
        flag: struct(*cols) != lag(struct(*cols)).over(history_window)
        for flag, cols in CHANGE_FLAGS.items()
    }
    flagged_stores = deduplicate_daily(
        with_snapshot_calendar(stores, chain="name"), store_key
    ).withColumns(
        {
            "was_listed": lag("extracted_date")
            .over(history_window)
            .eqNullSafe(col("previous_date")),
            "stays_listed": lead("extracted_date")
            .over(history_window)
            .eqNullSafe(col("next_date")),
            **change_exprs,
        }
    )

    def build_event(kind: str, date_col: str, previous_date_col: str) -> Column:
        flags = [
            (col(flag) if kind == "changed" else lit(False)).alias(flag)
            for flag in CHANGE_FLAGS
        ]
        dates = col(date_col).alias("extracted_date"), col(previous_date_col).alias(
            "previous_date"
        )
        return struct(*dates, lit(kind).alias("change_kind"), *flags)

    opened_or_changed_event = when(
        ~col("was_listed"), build_event("opened", "extracted_date", "previous_date")
    ).when(
        greatest(*CHANGE_FLAGS),
        build_event("changed", "extracted_date", "previous_date"),
    )
    closed_event = when(
        ~col("stays_listed"), build_event("closed", "next_date", "extracted_date")
    )
    events = array_compact(array(opened_or_changed_event, closed_event))
    return flagged_stores.select(
        col("name").alias("supermarket"), "store_id", inline(events)
    )


def _parse_schedules(schedules: DataFrame) -> DataFrame:
    valid_segments = col("understood")
    intervals = col("spans")
    return (
        schedules.withColumn("pieces", hours.split_segments("schedule"))
        .withColumn("understood", F.filter("pieces", hours.is_understood))
        .withColumn(
            "spans",
            evaluate_once(
                when(
                    size(valid_segments) > 0, hours.parse_open_intervals(valid_segments)
                )
            ),
        )
        .select(
            "schedule",
            hours.weekly_minutes(intervals).alias("weekly_minutes"),
            hours.opens_on_sunday(intervals).alias("open_sunday"),
            (size("pieces") - size(valid_segments)).alias("unread_pieces"),
        )
    )


def compute_opening_hours(stores: DataFrame) -> DataFrame:
    """Compute each row's weekly open minutes and Sunday flag, both null if no schedule segment can be parsed."""
    return compute_per_distinct_key(
        stores.select("id", "schedule"), ["schedule"], _parse_schedules
    ).drop("schedule")


def find_nearby_competitors(stores: DataFrame, radius_m: int = 1_000) -> DataFrame:
    """Summarize the competing supermarkets' stores within ``radius_m`` of each current store."""
    current_stores = get_current_stores(stores)
    column_mapping = {
        "places": "rival_stores",
        "groups": "rival_supermarkets",
        "nearest_m": "nearest_rival_m",
    }
    competitor_stats = proximity.summarize_other_groups_nearby(
        current_stores, radius_m, "supermarket"
    ).withColumnsRenamed(column_mapping)
    with_competitors = lookup_join(
        current_stores, competitor_stats, [*POSITION_COLUMNS, "supermarket"], "left"
    )
    return with_competitors.fillna(0, ["rival_stores", "rival_supermarkets"]).drop(
        *POSITION_COLUMNS
    )


def cluster_stores_into_sites(stores: DataFrame, radius_m: int = 50) -> DataFrame:
    """Cluster current stores into sites, such as malls, by transitively linking stores within ``radius_m``."""
    clustered_stores = materialize(
        proximity.cluster_by_distance(get_current_stores(stores), radius_m)
    )
    site_stats = clustered_stores.groupBy("component").agg(
        F.min("id").alias("site_id"),
        count("*").alias("site_stores"),
        count_distinct("supermarket").alias("site_supermarkets"),
    )
    return lookup_join(clustered_stores, site_stats, ["component"]).select(
        "id", "supermarket", "store_id", *site_stats.columns[1:]
    )
