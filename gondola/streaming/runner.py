"""Run a streaming job on a live stream, or replay historical data through it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gondola.operators.execution import scratch_space
from gondola.sources.files import Folder
from gondola.sources.tables import DatePartitionedTable
from gondola.sources.versions import RevisedTable, VersionedTable
from gondola.sources.warehouse import Warehouse


class StreamingJob(ABC):
    """Base class for jobs that merge micro-batches into warehouse tables.

    Each micro-batch has the schema of the input table named by ``source``.
    """

    name: str
    source: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def path(self, name: str) -> str:
        """Return the path of a table or directory owned by this job."""
        return self.warehouse.path(f"streams/{self.name}/{name}")

    def table(
        self, name: str, schema: StructType, date_column: str = "extracted_date"
    ) -> DatePartitionedTable:
        """Return a date-partitioned table owned by this job."""
        return DatePartitionedTable(
            self.warehouse.spark, self.path(name), schema, date_column
        )

    def revised_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        date_column: str = "extracted_date",
    ) -> RevisedTable:
        """Return a table owned by this job that supports updates and deletes."""
        return RevisedTable(
            self.warehouse.spark, self.path(name), schema, key, date_column
        )

    def compact(self) -> None:
        """Remove superseded rows from the job's tables.

        Like any other writer, this must not run concurrently with the stream.
        """
        for table in vars(self).values():
            if isinstance(table, (RevisedTable, VersionedTable)):
                table.compact()

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the tables. Must be idempotent: a restart may redeliver the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches processed so far."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger_options`` go to ``DataStreamWriter.trigger``."""

        def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_space(self.warehouse.spark):
                self.apply(batch_df)

        writer = stream_df.writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        )
        return writer.foreachBatch(apply_batch).trigger(**trigger_options).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files recursively from a directory, splitting any backlog into size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


def assign_arrival_batches(
    df: DataFrame, id_column: str, num_batches: int = 3
) -> Column:
    """Return a batch number column that buckets rows by approximate quantiles of an id that grows in arrival order."""
    boundaries = df.agg(
        percentile_approx(
            id_column, [i / num_batches for i in range(1, num_batches)], 100
        )
    ).first()[0]
    return sum(
        ((col(id_column) > boundary).cast("int") for boundary in boundaries or []),
        lit(0),
    )


def replay(job: StreamingJob, df: DataFrame, batch_number: Column) -> DataFrame:
    """Replay ``df`` through a new job in ``batch_number`` order and return the job's result.

    The stream is stopped after each batch and resumed from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_dir = Folder(spark, job.path("waiting"))
    input_dir = Folder(spark, job.path("inbox"))
    df.withColumn("delivery", batch_number).write.parquet(
        staging_dir.path, partitionBy="delivery"
    )
    input_dir.create()
    for partition in _list_delivery_partitions(staging_dir.names()):
        (staging_dir / partition).move_to(input_dir / partition)
        job.catch_up(read_parquet_stream(spark, input_dir.path, df.schema))
    return job.result()


def _list_delivery_partitions(names: Iterable[str]) -> list[str]:
    return sorted(
        (name for name in names if name.startswith("delivery=")),
        key=lambda name: int(name.split("=")[1]),
    )
