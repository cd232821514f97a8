"""Helpers for reading corpus tables and joining per-document results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from gondola.operators.joins import broadcast_if_small

# IDs may be null or duplicated, so results use the ID and text hash as a composite join key.
DOC_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``."""
    return documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def is_held_out(folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is a multiple of ``folds``. Null IDs are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(True))


def _join_on_doc_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = [
        col("own.doc_id").eqNullSafe(col("listed.doc_id")),
        xxhash64("own.text") == col("listed.text_hash"),
    ]
    return documents.alias("own").join(
        broadcast_if_small(keys_df.select(*DOC_KEY)).alias("listed"),
        join_condition,
        how,
    )


def semi_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``DOC_KEY`` is in ``keys_df``. Texts are shuffled only if it is too large to broadcast."""
    return _join_on_doc_key(documents, keys_df, "left_semi")


def anti_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``DOC_KEY`` is not in ``keys_df``."""
    return _join_on_doc_key(documents, keys_df, "left_anti")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return documents.select(struct("*").alias("row"), "text")


def unpack_documents(packed_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct. Where ``new_text`` is not null, replace ``text`` and update ``n_chars`` if present."""
    row = col("row")
    row_schema = packed_df.schema["row"].dataType
    updated_row = row.withField("text", coalesce(new_text, row["text"]))
    if "n_chars" in row_schema.names:
        length = F.length(new_text).cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", coalesce(length, row["n_chars"]))
    return packed_df.select(updated_row.alias("row")).select("row.*")
