"""Date-partitioned Parquet tables. Each table supports one writer at a time.

Overwriting a partition is not atomic, so an update to existing rows first writes its full result to a pending
directory and marks it as ready. If the writer is interrupted while copying it into the table, readers see the
pending result and the next writer completes the copy.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, lit, md5, when
from pyspark.sql.types import StructType

from gondola.operators.execution import empty_dataframe, union_all
from gondola.operators.joins import lookup_join
from gondola.operators.ranking import deduplicate_by_id
from gondola.operators.snapshots import collect_distinct_dates, distinct_snapshots
from gondola.schemas import DATE, SNAPSHOT_KEY, TEXT, build_schema
from gondola.session import clone_session
from gondola.sources.files import Folder

_PENDING = "_pending"
_READY = "_READY"
_APPLIED = "_APPLIED"
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def rebalance_by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by output partition. AQE splits large partitions across multiple tasks."""
    return df.hint("rebalance", *columns)


def _write_partitioned(
    df: DataFrame,
    root: Folder,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    mode: str,
) -> None:
    """Write partitioned Parquet. Overwrites are dynamic: only partitions present in ``df`` are replaced."""
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(root.path, mode=mode, partitionBy=list(partition_by))


def _write_empty_partition(folder: Folder, columns: DataFrame) -> None:
    columns.limit(0).write.parquet(folder.path, mode="overwrite")


@contextmanager
def _clear_unwritten_partitions(
    folders: Iterable[Folder], columns: DataFrame
) -> Iterator[None]:
    """Truncate the existing ``folders`` that the block did not overwrite. Relies on unique file names per write."""
    old_files = {folder: folder.any_entry() for folder in folders}
    yield
    for folder, old_file in old_files.items():
        if old_file and old_file.exists():
            _write_empty_partition(folder, columns)


class DatePartitionedTable:
    """A table partitioned by date. Files are sorted by ``sort_by`` to enable data skipping on Parquet statistics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "extracted_date",
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.date_column = date_column
        self.sort_by = sort_by
        self.folder = Folder(spark, path)

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        pending_table = self._unfinished_update()
        return sorted(
            self._folder_dates()
            | (pending_table._folder_dates() if pending_table else set())
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only ``dates`` without listing the others' files. A missing table reads as empty."""
        existing_dates = self._folder_dates()
        selected_dates = (
            existing_dates if dates is None else existing_dates.intersection(dates)
        )
        if pending_table := self._unfinished_update():
            return self._read_folders(
                selected_dates - pending_table._folder_dates()
            ).unionByName(pending_table.read(dates))
        return self._read_folders(selected_dates)

    def max_id(self, dates: Collection[date] | None = None) -> int | None:
        """Return the maximum ``id``, optionally within ``dates``, from Parquet footers without scanning rows."""
        if not (self.dates() if dates is None else dates):
            return None
        pushdown_table = DatePartitionedTable(
            clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS),
            self.folder.path,
            self.schema,
            self.date_column,
        )
        return pushdown_table.read(dates).agg(F.max("id")).first()[0]

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates. Unlike the other writes, this is not idempotent."""
        self.recover()
        df = rebalance_by_partition(self._conformed(df), self.date_column)
        _write_partitioned(df, self.folder, [self.date_column], self.sort_by, "append")

    def add_unseen(self, df: DataFrame, id_column: str) -> list[date]:
        """Deduplicate ``df`` by id, append the rows whose id is new, and return all dates in ``df``.

        Rows with the same id must be identical, so the lookup is pruned to the incoming partitions and id range.
        Retrying an interrupted append writes only the missing rows.
        """
        dates, min_id, max_id = df.agg(
            collect_set(self.date_column), F.min(id_column), F.max(id_column)
        ).first()
        if dates:
            self.recover()
            existing_df = self.read(dates).where(col(id_column).between(min_id, max_id))
            self.append(
                deduplicate_by_id(df, id_column).join(
                    existing_df, id_column, "left_anti"
                )
            )
        return sorted(dates)

    def overwrite(
        self, df: DataFrame, dates: Iterable[date] = (), is_clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``dates``.

        Use this only for data that can be recomputed without reading the table. Otherwise use :meth:`update`.
        Set ``is_clustered`` to skip the shuffle when each task already holds only a few dates.
        """
        self.recover()
        df = self._conformed(df)
        self._replace_folders(
            df if is_clustered else rebalance_by_partition(df, self.date_column), dates
        )

    def clear(self, dates: Iterable[date]) -> None:
        """Truncate the given date partitions."""
        self.recover()
        for day in dates:
            _write_empty_partition(
                self._folder_of(day),
                empty_dataframe(self.spark, self.schema).drop(self.date_column),
            )

    def update(
        self,
        scope: DataFrame | Iterable[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions in ``scope`` with ``transform(existing rows)``, without data loss on failure.

        If none of those partitions exist yet, the result is written directly, skipping the pending directory.
        """
        self.recover()
        affected_dates = self._folder_dates()
        if affected_dates:
            affected_dates &= set(
                collect_distinct_dates(scope, self.date_column)
                if isinstance(scope, DataFrame)
                else scope
            )
        updated_df = transform(self._read_folders(affected_dates))
        if not affected_dates:
            self.overwrite(updated_df)
            return
        with (self.folder / _PENDING).temporary_child(
            remove_first=_READY
        ) as pending_folder:
            pending_table = self._copy_at(pending_folder)
            pending_table.overwrite(updated_df)
            for day in affected_dates:
                pending_table._folder_of(day).create()
            pending_folder.mark(_READY)
            self._apply(pending_table)

    def replace_snapshots(
        self,
        scope_df: DataFrame,
        df: DataFrame,
        supermarket_column: str = "supermarket",
    ) -> None:
        """Replace the snapshots in ``scope_df`` with ``df``. Snapshots with no rows in ``df`` are cleared."""

        def merge_snapshots(existing_df: DataFrame) -> DataFrame:
            unaffected_df = lookup_join(
                existing_df,
                distinct_snapshots(scope_df, supermarket_column),
                [supermarket_column, "extracted_date"],
                "left_anti",
            )
            return union_all([unaffected_df, df])

        if self.folder.exists():
            self.update(scope_df, merge_snapshots)
        else:
            self.overwrite(df)

    def recover(self) -> None:
        """Apply a pending update that was marked ready before its writer was interrupted."""
        if pending_table := self._unfinished_update():
            self._apply(pending_table)

    def _unfinished_update(self) -> DatePartitionedTable | None:
        pending_root = self.folder / _PENDING
        for update_id in pending_root.names():
            entry_names = (pending_root / update_id).names()
            if _READY in entry_names and _APPLIED not in entry_names:
                return self._copy_at(pending_root / update_id)
        return None

    def _apply(self, pending_table: DatePartitionedTable) -> None:
        dates = pending_table._folder_dates()
        self._replace_folders(pending_table._read_folders(dates), dates)
        pending_table.folder.mark(_APPLIED)

    def _folder_dates(self) -> set[date]:
        prefix = f"{self.date_column}="
        return {
            date.fromisoformat(name[len(prefix) :])
            for name in self.folder.names()
            if name.startswith(prefix)
        }

    def _read_folders(self, dates: Collection[date]) -> DataFrame:
        if not dates:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(self._folder_of(day).path for day in sorted(dates))
        ).selectExpr(*self.schema.names)

    def _replace_folders(self, df: DataFrame, dates: Iterable[date]) -> None:
        with _clear_unwritten_partitions(
            map(self._folder_of, dates), df.drop(self.date_column)
        ):
            _write_partitioned(
                df, self.folder, [self.date_column], self.sort_by, "overwrite"
            )

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with nulls and dropping extra ones."""
        input_columns = set(df.columns)
        cast_exprs = (
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return df.selectExpr(*cast_exprs)

    def _copy_at(self, folder: Folder) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, folder.path, self.schema, self.date_column, self.sort_by
        )

    def _folder_of(self, day: date) -> Folder:
        return self.folder / f"{self.date_column}={day}"


def _safe_partition_name(supermarket: Column) -> Column:
    """Return the name if it is valid on every file system, otherwise its prefixed MD5 hash."""
    is_safe = supermarket.rlike(r"^[a-z][a-z0-9-]{0,49}\z")
    return when(is_safe, supermarket).otherwise(concat(lit("md5_"), md5(supermarket)))


class RawTable:
    """A raw-layer table with values stored as strings, partitioned by date and supermarket."""

    FOLDERS = ("extracted_date", "chain")

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark, self.columns = spark, columns
        self.schema = build_schema(
            supermarket=TEXT,
            extracted_date=DATE,
            **dict.fromkeys(columns, TEXT),
            chain=TEXT,
        )
        self.folder = Folder(spark, path)
        self._by_date = DatePartitionedTable(spark, path, self.schema)

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return self._by_date.dates()

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all snapshots, or only those for ``dates``."""
        return self._by_date.read(dates).drop("chain")

    def replace_snapshots(self, scope_df: DataFrame, df: DataFrame) -> None:
        """Replace the snapshots in ``scope_df`` with ``df``. Snapshots with no rows in ``df`` are cleared."""
        chain = _safe_partition_name(col("supermarket")).alias("chain")
        raw_df = df.select(
            *SNAPSHOT_KEY, *(col(name).cast("string") for name in self.columns), chain
        )
        affected_partitions = (
            scope_df.select("extracted_date", chain).distinct().collect()
            if self.folder.exists()
            else []
        )
        folders = [
            self.folder / f"extracted_date={day}/chain={name}"
            for day, name in affected_partitions
        ]
        with _clear_unwritten_partitions(folders, raw_df.drop(*self.FOLDERS)):
            _write_partitioned(
                rebalance_by_partition(raw_df, *self.FOLDERS),
                self.folder,
                self.FOLDERS,
                (),
                "overwrite",
            )
