"""Load input tables outside Spark, and compare results regardless of row order."""

import math
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from gondola.queries import all_queries, sql_statements
from gondola.sources.datasets import INPUT_SCHEMAS
from tests import plain

QUERIES = all_queries()
SQL = sql_statements()
EXACT_QUERIES = sorted({*SQL, *plain.REFERENCE_QUERIES})


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


@cache
def tables_in(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(directory):
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*.parquet")
    }


def get_expected_rows(query_name, data_dir):
    return (
        run_sql(SQL[query_name], data_dir)
        if query_name in SQL
        else list(plain.REFERENCE_QUERIES[query_name](tables_in(data_dir)))
    )


def _sort_rows(rows):
    def sort_key(row):
        exact_key = [(value is None, value) for _, value in sorted(row.items())]
        return [
            (is_null, round(value, 5) if isinstance(value, float) else value)
            for is_null, value in exact_key
        ], exact_key

    return sorted(rows, key=sort_key)


def _values_match(a, b):
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[column], expected_row[column])
            for column in expected_row
        )
        assert (
            rows_match
        ), f"of {len(actual)} rows, got {actual_row}; of {len(expected)} rows, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_query_matches_reference(spark, query_name, data_dir):
    """Assert that a query matches its SQL or pure-Python reference implementation.

    Newly generated ids only need to be unique and not already in use.
    """
    result_df = QUERIES[query_name](spark, data_dir)
    actual = collect_rows(result_df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    if table := plain.loads.ID_SOURCE_TABLES.get(
        plain.REFERENCE_QUERIES.get(query_name)
    ):
        existing_ids = {row["id"] for row in tables_in(data_dir)[table]}
        assert len({row["id"] for row in actual} - {None}) == len(actual)
        actual = [
            row if row["id"] in existing_ids else row | {"id": None} for row in actual
        ]
    assert_same_rows(actual, get_expected_rows(query_name, data_dir))
