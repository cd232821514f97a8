"""Helpers for materializing, caching and parallelizing intermediate results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gondola.session import get_application_folder
from gondola.sources.files import Folder

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def estimate_num_tasks(
    spark: SparkSession, total_work: int | None, work_per_task: int
) -> int:
    """Return enough tasks to average at most ``work_per_task`` each and to use every core.

    Adaptive query execution sizes tasks by input bytes, which underestimates stages that later explode their rows.
    """
    return max(
        math.ceil((total_work or 0) / work_per_task),
        spark.sparkContext.defaultParallelism,
    )


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write the DataFrame to shared storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate size statistics,
    so later joins broadcast the result only if it really is small. ``compression`` overrides the session's codec.
    """
    spark = frame.sparkSession
    path = f"{_scratch_folder.get() or get_application_folder(spark)}/step-{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block once it succeeds. Use for blocks that write their results to tables."""
    with Folder(spark, get_application_folder(spark)).temporary_child() as folder:
        token = _scratch_folder.set(folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block, so that multiple writes can reuse it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
