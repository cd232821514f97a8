"""Shared helpers for the ML jobs: the train/test split and storage of models and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, md5

from gondola.sources.warehouse import Warehouse


def is_held_out(name: Column | str, label_col: str) -> Column:
    """Flag about 3/16 of labelled rows as held out. Hashing the name keeps it from leaking across the split."""
    return col(label_col).isNotNull() & md5(name).rlike("^[012]")


def get_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows that are not ``held_out``."""
    return df.where(col(label_col).isNotNull() & ~col("held_out"))


def binary_label(flag_col: str) -> Column:
    """Cast a boolean column to a ``label`` whose metadata declares two classes, even if the data has only one."""
    return (
        col(flag_col)
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )


def model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return the storage path of a trained model."""
    return warehouse.path(f"models/{model_name}/model")


def save_metrics(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Save a single row of evaluation metrics alongside the model."""
    warehouse.save(f"models/{model_name}/quality", metrics)


def read_metrics(warehouse: Warehouse, model_name: str) -> DataFrame:
    """Read the evaluation metrics from the model's latest training run."""
    return warehouse.spark.read.parquet(warehouse.path(f"models/{model_name}/quality"))
