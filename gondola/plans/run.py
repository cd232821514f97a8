"""Run context shared by all loads, and the two write modes for typed tables: snapshot reload and upsert."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from time import monotonic

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from gondola.operators import merge
from gondola.operators.execution import cached, scratch_space, union_all
from gondola.operators.joins import lookup_join
from gondola.operators.snapshots import collect_distinct_dates, distinct_snapshots
from gondola.sources.files import Folder
from gondola.sources.tables import DatePartitionedTable
from gondola.sources.warehouse import Warehouse

STEPS = ("land", "stage", "promote", "index")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Context for a single pipeline run.

    ``time`` is the timestamp for every row the run writes. It is fixed up front, so a run can safely cross
    midnight or be rerun. ``dates`` are the dates to load and default to all dates in the input. They are loaded
    in one batch, which is equivalent to loading them sequentially because the date is part of every key.
    """

    warehouse: Warehouse
    time: datetime
    dates: Sequence[date] | None = None

    def __post_init__(self) -> None:
        if self.time.tzinfo is None:
            raise ValueError("The run time needs a time zone.")

    def for_input(self, df: DataFrame) -> Run:
        """Return this run with unset dates resolved from ``df``, so later steps skip dates landed by other runs."""
        return (
            self
            if self.dates is not None
            else replace(self, dates=collect_distinct_dates(df))
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter the input to this run's dates."""
        return (
            df
            if self.dates is None
            else df.where(col("extracted_date").isin(list(self.dates)))
        )

    def staged_from(
        self, feed: str, staging_table: DatePartitionedTable, chain: str = "supermarket"
    ) -> DataFrame:
        """Read the staged rows for the snapshots landed by ``feed``, since feeds share a staging table."""
        landed_df = (
            self.warehouse.raw(feed)
            .read(self.dates)
            .select(col("supermarket").alias(chain), "extracted_date")
        )
        return lookup_join(
            staging_table.read(self.dates),
            distinct_snapshots(landed_df, chain),
            [chain, "extracted_date"],
            "left_semi",
        )

    def execute(
        self, plan: Mapping[str, Callable[[], None]], steps: Collection[str]
    ) -> None:
        """Run the selected steps in plan order. Each step reads only the persisted output of the previous one."""
        if unknown_steps := set(steps).difference(STEPS):
            raise ValueError(
                f"Unknown steps {sorted(unknown_steps)}; choose from {STEPS}."
            )
        for name, step in plan.items():
            if name in steps:
                _log.info("Starting step '%s' in %s", name, self.warehouse.root)
                start_time = monotonic()
                with scratch_space(self.warehouse.spark):
                    step()
                _log.info(
                    "Finished step '%s' in %.1f s", name, monotonic() - start_time
                )


class ProgressTracker:
    """Track the completed steps of a job per date, using markers in a warehouse folder."""

    def __init__(self, warehouse: Warehouse, folder: str):
        self._folder = Folder(warehouse.spark, warehouse.path(folder))

    def unfinished(self, step: str, dates: Collection[date]) -> list[date]:
        """Return the given dates for which the step has not completed, oldest first."""
        return sorted(
            set(dates).difference(
                map(date.fromisoformat, (self._folder / step).names())
            )
        )

    def record(self, step: str, dates: Collection[date]) -> None:
        """Mark the step as complete. Steps are idempotent, so a failure just before this only causes a rerun."""
        for day in dates:
            (self._folder / step).mark(day.isoformat())


def landing_order(*columns: str) -> Column:
    """Build a sort key for a raw row's source position from integer columns that may be stored as strings."""
    return array(*(col(name).cast("long") for name in columns)).alias("landing_order")


def staging_order(staged_df: DataFrame) -> list[str]:
    """Return the columns that sort staged rows into source order. Externally staged rows only have ``id``."""
    return [name for name in ("landing_order", "id") if name in staged_df.columns]


def reload_snapshots(
    table: DatePartitionedTable,
    scope_df: DataFrame,
    source_df: DataFrame,
    order_by: Sequence[str],
    run: Run,
    chain: str = "supermarket",
) -> None:
    """Overwrite the staged snapshots in ``scope_df`` with ``source_df``, assigning new ids and the run timestamp.

    A rerun assigns ids from the same starting value as the first attempt, so the reload is idempotent.
    """
    run_time = lit(run.time)
    snapshots_df = distinct_snapshots(scope_df, chain).withColumn("in_scope", lit(True))
    dates = collect_distinct_dates(snapshots_df)

    def replace_in_scope_rows(target_df: DataFrame) -> DataFrame:
        target_df = lookup_join(
            target_df, snapshots_df, [chain, "extracted_date"], "left"
        ).fillna(False, ["in_scope"])
        is_current_run = col("in_scope") & (col("created_at") == run_time)
        max_id_other_dates = lit(table.max_id(set(table.dates()).difference(dates)))
        max_id_other_rows = greatest(
            F.max(when(~is_current_run, col("id"))), max_id_other_dates
        )
        min_id_current_run = F.min(when(is_current_run, col("id")))
        first_id = target_df.agg(
            greatest(
                merge.align_id_down(min_id_current_run),
                merge.next_aligned_id(max_id_other_rows),
            )
        ).scalar()
        inserts_df = merge.with_new_ids(source_df, first_id, order_by).withColumns(
            {"created_at": run_time, "updated_at": run_time}
        )
        return union_all([target_df.where(~col("in_scope")), inserts_df])

    table.update(dates, replace_in_scope_rows)


def upsert(
    table: DatePartitionedTable,
    source_df: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
    run: Run,
    unless_null: Sequence[str] = (),
) -> None:
    """Upsert ``source_df`` into a staging or production table, rewriting only the affected date partitions.

    ``source_df`` must have one row per key. Every matched target row gets ``update_columns`` and the run
    timestamp, and keeps its id, creation time and active flag. Rows with a new key are inserted as active.
    Unmatched target rows are unchanged.
    """
    run_time = lit(run.time)
    timestamp_col = (
        "last_updated" if "last_updated" in table.schema.names else "updated_at"
    )
    with cached(source_df.select(*key, *update_columns, *unless_null)) as incoming_df:
        timestamped_df = incoming_df.withColumn(timestamp_col, run_time)

        def apply_upsert(target_df: DataFrame) -> DataFrame:
            updated_df = merge.apply_updates(
                target_df,
                timestamped_df,
                key,
                [*update_columns, timestamp_col],
                unless_null,
            )
            first_id = merge.next_aligned_id(lit(table.max_id()).cast("long"))
            inserts_df = merge.with_new_ids(
                merge.find_unmatched_rows(timestamped_df, target_df, key), first_id, key
            )
            return union_all(
                [
                    updated_df,
                    inserts_df.withColumns(
                        {"created_at": run_time, "is_active": lit(True)}
                    ),
                ]
            )

        table.update(incoming_df, apply_upsert)
