"""Tests for near-duplicate grouping against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gondola.llm import near_duplicates, odd_sketches, queries
from gondola.llm.arrays import RaggedArray
from gondola.llm.exact_sql import SHINGLE_COMPONENTS_SQL
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    TABLES,
    make_documents_df,
    replace_random_words,
    generate_text,
    run_sql,
    write_tables,
)


def assert_components_match_reference(spark, data_dir):
    components_df = queries.odd_sketch_near_duplicates(spark, data_dir)
    assert_same_rows(
        collect_rows(components_df), run_sql(SHINGLE_COMPONENTS_SQL, data_dir)
    )


def test_groups_match_all_pairs_reference(spark, corpus_dir):
    assert_components_match_reference(spark, corpus_dir)


def test_large_cluster_near_threshold_keeps_edges_across_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", 12 * near_duplicates.NODE_LOAD)
    rng = random.Random(2)
    texts = [generate_text("crowd", 200)]
    for seed in range(250):
        texts.append(replace_random_words(rng.choice(texts), seed, rng.randint(1, 5)))
    rng.shuffle(texts)
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    assert_components_match_reference(
        spark, write_tables(tmp_path, TABLES | {"documents": documents})
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))
        for prefix, num_shingles in zip("aabb", (100, 80, 100, 79))
    ]
    groups_df = near_duplicates.find_near_duplicate_groups(
        make_documents_df(spark, texts)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [0, 0, 2, 3]


@pytest.mark.parametrize(("similarity", "spread"), [(0.98, 0.008), (0.85, 0.022)])
def test_odd_sketches_estimate_high_similarity_accurately(similarity, spread):
    num_exclusive = round(200 * (1 - similarity))
    unions = np.random.default_rng(1).integers(2**64, size=(500, 400), dtype=np.uint64)
    left, right = (
        odd_sketches.compute_odd_sketches(
            odd_sketches.compute_minhashes(RaggedArray.of(list(sets)))
        )
        for sets in (unions[:, num_exclusive:], unions[:, :-num_exclusive])
    )
    estimates = odd_sketches.estimate_similarity(left, right)
    assert abs(estimates.mean() - similarity) < 0.004 and estimates.std() < spread
    assert (
        estimates.min()
        >= odd_sketches.Sketcher.for_threshold(similarity, 5).lowest_estimate
        > similarity - 0.12
    )
