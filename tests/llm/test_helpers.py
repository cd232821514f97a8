"""Tests for word hashing, key lookup and counting against naive equivalents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gondola.llm import counting, words
from gondola.llm.arrays import KeyIndex, RaggedArray
from tests.llm.building import make_documents_df, ascii_lower, plain_words, spaced_words

WORD_SPLIT_CASES = [
    (words.WHITESPACE_CASED, spaced_words),
    (words.WHITESPACE_UNCASED, lambda text: spaced_words(ascii_lower(text))),
    (words.ALPHANUMERIC_UNCASED, plain_words),
]
TEXT_FRAGMENTS = [*"aAÉé1_. \n\x0b\x1c\x00\xa0", "abcdefgh", "hgfedcba"]


@pytest.mark.parametrize(
    ("splitting", "split"),
    WORD_SPLIT_CASES,
    ids=["as written", "between spaces", "no punctuation"],
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_hashes_are_equal_iff_words_are_equal(splitting, split, texts):
    hashes = words.WordSpans([text.encode() for text in texts], splitting).hashes()
    pairs = {
        pair
        for text, row in zip(texts, hashes, strict=True)
        for pair in zip(split(text), row, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(*[st.sets(st.integers(0, 2**64 - 1)).map(list)] * 2)
def test_key_index_finds_only_indexed_keys(keys, other_keys):
    positions = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + other_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + other_keys
    ]


def test_counts_are_exact_when_task_exceeds_key_limit(spark):
    num_keys = counting.KEYS_PER_TASK + 5

    def emit_all_keys(texts):
        return RaggedArray.of([np.arange(num_keys, dtype=np.uint64) for _ in texts])

    documents_df = make_documents_df(spark, ["x" * 600_000] * 3).coalesce(1)
    counts_df = counting.count_keys(
        documents_df, emit_all_keys, col("doc_id") > 0
    ).where("key % 1000 = 0")
    assert counts_df.groupBy("total", "marked").count().collect() == [
        (3, 2, num_keys // 1000 + 1)
    ]
