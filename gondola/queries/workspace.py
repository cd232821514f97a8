"""Isolated scratch warehouses for queries that write tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from gondola.plans.run import Run
from gondola.session import new_work_folder
from gondola.sources.datasets import read_table
from gondola.sources.warehouse import Warehouse

# Use a fixed run timestamp so that query results are reproducible.
RUN_TIME = datetime(2025, 4, 2, tzinfo=UTC)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared work directory."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def new_pipeline_run(spark: SparkSession, data_dir: str, *seed_tables: str) -> Run:
    """Create a run over all dates in a new warehouse seeded with the given staging or production tables."""
    warehouse = new_warehouse(spark)
    for table_name in seed_tables:
        getattr(warehouse, table_name).overwrite(
            read_table(spark, data_dir, table_name)
        )
    return Run(warehouse, RUN_TIME)
