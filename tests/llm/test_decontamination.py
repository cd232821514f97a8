"""Tests that winnowing finds the same matches as an exhaustive comparison of windows."""

import random

import numpy as np
import pyarrow as pa

from gondola.llm import decontamination, queries
from gondola.llm.exact_sql import BENCHMARK_WINDOW_HITS_SQL
from gondola.llm.words import ALPHANUMERIC_UNCASED, WordSpans
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    TABLES,
    make_documents_df,
    generate_text,
    run_sql,
    write_tables,
)


def assert_contamination_matches_reference(spark, data_dir):
    expected = run_sql(BENCHMARK_WINDOW_HITS_SQL, data_dir)
    assert {row["contaminated"] for row in expected} == {False, True}
    assert_same_rows(
        collect_rows(queries.winnowed_contamination(spark, data_dir)), expected
    )


def test_hits_match_exhaustive_reference(spark, corpus_dir):
    assert_contamination_matches_reference(spark, corpus_dir)


def test_hits_match_reference_with_small_vocabulary_and_varied_item_lengths(
    spark, tmp_path
):
    rng = random.Random(5)

    def make_texts(lengths):
        return [
            " ".join(rng.choices("abc", weights=[6, 5, 1], k=length))
            for length in lengths
        ]

    items = ["z", "c c", "c a c", *make_texts([4, 5, 6, 7, 8, 9, 10, 11, 25, 40])]
    tables = {
        "documents": pa.table(
            {
                "doc_id": range(301),
                "text": [*make_texts(i % 50 for i in range(300)), "Z"],
            }
        ),
        "benchmark": pa.table({"item_id": range(len(items)), "text": items}),
    }
    assert_contamination_matches_reference(
        spark, write_tables(tmp_path, TABLES | tables)
    )


def test_fingerprints_are_sparse_and_cover_every_window():
    word_hashes = WordSpans(
        [generate_text(1, 5000).encode()], ALPHANUMERIC_UNCASED
    ).hashes()
    positions, _ = decontamination.winnow(word_hashes, 10)
    assert np.diff([-1, *positions, 4996]).max() <= 6 and len(positions) < 5000 / 3


def test_spans_cover_full_overlap_and_ignore_nine_word_matches(spark):
    item_words = generate_text("item", 40).split()
    texts = [
        f"x y {' '.join(item_words[3:31])} z {' '.join(item_words[:10])}",
        " ".join(item_words[5:14]),
    ]
    benchmark_df = make_documents_df(spark, [" ".join(item_words)]).toDF(
        "item_id", "text"
    )
    overlaps_df = decontamination.find_benchmark_overlaps(
        make_documents_df(spark, texts), benchmark_df
    ).select("doc_id", "spans", "item_ids")
    assert sorted(overlaps_df.collect()) == [(0, [(2, 30), (31, 41)], [0]), (1, [], [])]
