"""Read saved documents stored as individual files in a directory."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, try_validate_utf8


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to its file system and the absolute path within it."""
    if re.match(r"\w+:/", path):
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(path)


def read_folder(spark: SparkSession, path: str, suffix: str = ".html") -> DataFrame:
    """Read each top-level file ending in ``suffix`` as one row: base name ``source_file`` and content ``body``.

    Executors list and read the files directly. Spark's file sources skip names that start with '_' or '.',
    fail on ':' and treat a subdirectory such as 'page=2' as a partition, all of which occur in URL-derived names.
    A missing directory raises an error, since it usually means a wrong path. An empty one returns no rows.
    """
    file_system, folder = resolve_filesystem(path)
    if file_system.get_file_info(folder).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No such folder: {path}")

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = [
            entry.base_name
            for entry in file_system.get_file_info(fs.FileSelector(folder))
            if entry.is_file
        ]
        yield from pa.table(
            {"source_file": pa.array(file_names, pa.string())}
        ).to_batches(10_000)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["source_file"].to_pylist():
                with file_system.open_input_file(f"{folder}/{file_name}") as file:
                    yield pa.record_batch(
                        {"source_file": [file_name], "body": [file.read()]}
                    )

    file_names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "source_file string"
    )
    # Set the partition count explicitly, since AQE only sees the size of the names and not of the files.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    matching_df = file_names_df.where(col("source_file").endswith(suffix)).repartition(
        num_partitions, "source_file"
    )
    return matching_df.mapInArrow(read_files, "source_file string, body binary")


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's size in bytes, its UTF-8 validity and, if valid, its length in characters."""
    text = try_validate_utf8(col("body").cast("string"))
    return files_df.select(
        "source_file",
        length("body").cast("long").alias("n_bytes"),
        text.isNotNull().alias("valid_utf8"),
        length(text).cast("long").alias("n_chars"),
    )
