"""Apply vectorized functions to a DataFrame's text column in size-bounded Arrow chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gondola.llm.arrays import run_offsets
from gondola.session import configure_small_arrow_batches

# Approximate chunk size, chosen so that the arrays derived from a chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size. This also bounds the row count in a chunk of empty texts.
ROW_BYTES = 128

Texts = list[bytes]
Columns = Sequence[Any]


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def _prepare_for_workers(df: DataFrame) -> DataFrame:
    """Configure small Arrow batches and add this package to the workers' PYTHONPATH so they can always import it."""
    spark = df.sparkSession
    configure_small_arrow_batches(spark)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
    return df


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        # Workers are reused across tasks, and Arrow would otherwise retain memory from earlier batches indefinitely.
        pa.default_memory_pool().release_unused()
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        for start, end in pairwise(run_offsets(np.cumsum(sizes) // CHUNK_BYTES)):
            yield batch.slice(start, end - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def scan(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of chunks, with ``text`` converted to UTF-8 bytes."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(iter_chunks(batches))
        )

    return (
        _prepare_for_workers(df)
        .withColumn("text", to_utf8_bytes("text"))
        .mapInArrow(run, spark_schema)
    )


def with_derived_columns(
    df: DataFrame, func: Callable[[Texts], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each row's ``text``. No other column leaves the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(pa.table({"text": texts}).to_batches())
        results = [
            _to_record_batch(
                func(chunk["text"].to_pylist()), arrow_schema
            ).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic, or Spark would evaluate it twice: for a downstream filter and for the result.
    derive_udf = arrow_udf(run, spark_schema).asNondeterministic()
    derived_df = _prepare_for_workers(df).select(
        "*", derive_udf(to_utf8_bytes("text")).alias("_derived")
    )
    return derived_df.select(*df.columns, "_derived.*")


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch. No ``text`` column is required."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for batch in batches
            for columns in func(batch)
        )

    return _prepare_for_workers(df).mapInArrow(run, spark_schema)


def map_groups(
    df: DataFrame, key: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return _prepare_for_workers(df).groupBy(*key).applyInArrow(run, spark_schema)
