"""Maintenance jobs that update the published product history outside the daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gondola.operators.execution import materialize
from gondola.operators.joins import lookup_join
from gondola.operators.snapshots import with_snapshot_calendar
from gondola.plans.run import Run
from gondola.schemas import PRODUCT_KEY
from gondola.sources.tables import DatePartitionedTable


def find_delisted_products(
    products_df: DataFrame, grace_snapshots: int = 3
) -> DataFrame:
    """Return the products that are missing from their supermarket's latest ``grace_snapshots`` snapshots."""
    last_seen_df = (
        with_snapshot_calendar(products_df)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("age").alias("age"))
    )
    return last_seen_df.where(col("age") >= grace_snapshots).drop("age")


def deactivate_delisted(run: Run, grace_snapshots: int = 3) -> None:
    """Mark all active rows of delisted products as inactive. Only the affected date partitions are rewritten."""
    table = run.warehouse.prod_products
    history_df = table.read()
    delisted_df = materialize(
        find_delisted_products(history_df, grace_snapshots)
    ).withColumn("is_delisted", lit(True))

    def deactivate_rows(target_df: DataFrame) -> DataFrame:
        should_deactivate = col("is_delisted") & col("is_active")
        return lookup_join(target_df, delisted_df, PRODUCT_KEY, "left").withColumns(
            {
                "is_active": when(should_deactivate, False).otherwise(col("is_active")),
                "last_updated": when(should_deactivate, run.time).otherwise(
                    col("last_updated")
                ),
            }
        )

    table.update(
        lookup_join(
            history_df.where("is_active"), delisted_df, PRODUCT_KEY, "left_semi"
        ),
        deactivate_rows,
    )


def upgrade_product_table(table: DatePartitionedTable, supermarket: str) -> None:
    """Migrate a legacy single-supermarket table, which has no ``supermarket`` or ``url`` column, to the current schema.

    Both columns read as null in legacy files. Only their partitions are rewritten, so the migration is idempotent.
    """
    legacy_df = table.read().where(col("supermarket").isNull())
    table.update(legacy_df, lambda df: df.fillna(supermarket, ["supermarket"]))
