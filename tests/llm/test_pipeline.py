"""Tests that every query handles empty input tables."""

import inspect

import pytest
from gondola.llm import queries
from gondola.llm.corpus import read_table

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def replace_document_text(rows, doc_id, text):
    return [
        row | {"text": text, "n_chars": len(text)} if row["doc_id"] == doc_id else row
        for row in rows
    ]


@pytest.mark.parametrize("query", [*QUERIES])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
