"""Merge-on-read keyed tables, where an update appends only the changed rows.

Data is stored as date-partitioned Parquet. Reads resolve the current version of each key. ``compact`` removes
superseded versions on demand and is the only operation that rewrites existing files.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when
from pyspark.sql.types import StructType

from gondola.operators.joins import broadcast_if_small, lookup_join
from gondola.operators.ranking import first_per_key
from gondola.schemas import BOOLEAN, INT, extend_schema
from gondola.sources.tables import DatePartitionedTable


class VersionedTable:
    """A table that keeps the first row per ``key`` by ``order``. Rows with the same id must be identical."""

    def __init__(
        self,
        versions: DatePartitionedTable,
        key: Sequence[str],
        order: Sequence[Column | str],
        id_column: str,
    ):
        self.versions = versions
        self.key = key
        self.order = order
        self.id_column = id_column

    def add(self, df: DataFrame) -> list[date]:
        """Idempotently append the top-ranked row per key in ``df`` and return the dates of those rows."""
        return self.versions.add_unseen(
            first_per_key(df, self.key, self.order), self.id_column
        )

    def _outdated(self, versions_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*self.order)
        )
        return versions_df.withColumn("place", row_number).where("place > 1")

    def _without(self, versions_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
        join_keys = [*self.key, self.id_column]
        return lookup_join(
            versions_df,
            broadcast_if_small(superseded_df.select(*join_keys)),
            join_keys,
            "left_anti",
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the top-ranked row per key, optionally within ``dates``. Ranking does not shuffle payload columns."""
        versions_df = self.versions.read(dates)
        return self._without(versions_df, self._outdated(versions_df))

    def compact(self) -> None:
        """Remove superseded rows by rewriting the partitions that contain them."""
        superseded_df = self._outdated(self.versions.read())
        self.versions.update(
            superseded_df, lambda existing_df: self._without(existing_df, superseded_df)
        )


class RevisedTable:
    """Derived rows, one per ``key``, which must determine the date. Updates and deletes append a new revision."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        date_column: str,
    ):
        self.revisions = DatePartitionedTable(
            spark,
            path,
            extend_schema(schema, revision=INT, withdrawn=BOOLEAN),
            date_column,
            key,
        )
        self.schema, self.key = schema, list(key)

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        return first_per_key(revisions_df, self.key, [desc("revision")])

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the latest revision per key, excluding tombstones, optionally within ``dates``."""
        return (
            self._latest(self.revisions.read(dates))
            .where("NOT withdrawn")
            .select(*self.schema.names)
        )

    def replace(
        self,
        dates: Collection[date],
        key_filter: Callable[[DataFrame], DataFrame],
        df: DataFrame,
    ) -> None:
        """Upsert ``df`` and tombstone any other rows in ``dates`` that ``key_filter`` selects by key.

        Only changes are written, so retrying after an interruption appends exactly the missing revisions.
        """
        self.revisions.recover()
        row_struct = struct(*self.schema.names).cast(self.schema)
        existing_df = self._latest(key_filter(self.revisions.read(dates)))
        existing_df = existing_df.select(
            *self.key, "revision", when(~col("withdrawn"), row_struct).alias("old")
        )
        old, new = col("old"), col("new")
        changes_df = existing_df.join(
            df.select(*self.key, row_struct.alias("new")), self.key, "full"
        ).where(~old.eqNullSafe(new))
        new_revisions_df = changes_df.select(
            coalesce(new, old).alias("row"),
            coalesce(col("revision") + 1, lit(0)).alias("revision"),
            new.isNull().alias("withdrawn"),
        )
        self.revisions.append(new_revisions_df.select("row.*", "revision", "withdrawn"))

    def compact(self) -> None:
        """Rewrite revised partitions, dropping superseded revisions and tombstones."""

        def collapse_revisions(existing_df: DataFrame) -> DataFrame:
            return (
                self._latest(existing_df)
                .where("NOT withdrawn")
                .withColumn("revision", lit(0))
            )

        self.revisions.update(
            self.revisions.read().where("revision > 0"), collapse_revisions
        )
