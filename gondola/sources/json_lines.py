"""Lossless JSON Lines exports for consumers outside Spark."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gondola.sources.files import Folder

# Spark's default format truncates to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_EXPORT_ENTRY = re.compile(r"part-.*\.json|_SUCCESS|_temporary|\..*\.crc")


def export_json(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with one JSON object per row, including null fields.

    Raises if the directory contains anything other than a previous export, so a mistyped path cannot destroy data.
    """
    unexpected_names = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not _EXPORT_ENTRY.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not part of an export."
        )
    df.write.json(
        path,
        mode="overwrite",
        ignoreNullFields=False,
        timestampFormat=_TIMESTAMP_FORMAT,
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export. A malformed record fails the job instead of being parsed as nulls."""
    return spark.read.json(path, schema, mode="FAILFAST", lineSep="\n")
