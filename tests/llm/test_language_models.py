"""Tests for the distributed language models against textbook reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from gondola.llm import context_tree, counting, queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    make_documents_df,
    ascii_lower,
    generate_text,
    spaced_words,
    read_table_rows,
)


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, reversed context bytes, bit) for each bit of the text and its end marker."""
    data = context_tree.START * depth + ascii_lower(text).encode() + context_tree.END
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[position - depth : position][::-1], int(
                bits[bit_index]
            )


def weighted(seen):
    """Return the log2 weighted probability of (context, bit) pairs, recursing on the most recent context byte."""
    counts = [0, 0]
    estimate = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        estimate += math.log2((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not seen or b"" in children:
        return estimate
    low, high = sorted([estimate, sum(map(weighted, children.values()))])
    return high + math.log2(1 + 2 ** (low - high)) - 1


@pytest.mark.parametrize("depth", [2, 5, 7])
def test_code_lengths_match_weighted_probability_ratios(spark, monkeypatch, depth):
    monkeypatch.setattr(context_tree, "GRAMS_PER_TASK", 40)
    monkeypatch.setattr(counting, "COMMON_ONE_IN", 200)
    train_texts = [generate_text(1, 15), "Abab abab abab " * 6, None, "é"]
    held_out_texts = ["abab ABAB", "", "\x00中", generate_text(2, 4)]
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            trees[prefix].append((context, bit))

    scores_df = context_tree.compute_context_tree_scores(
        make_documents_df(spark, train_texts + held_out_texts), col("doc_id") < 4, depth
    )
    rows = sorted(scores_df.collect())
    for row, text in list(zip(rows, train_texts + held_out_texts, strict=True))[2:]:
        code_lengths = [
            weighted(trees[prefix]) - weighted([*trees[prefix], observation])
            for prefix, *observation in get_bit_contexts(text, depth)
        ]
        assert (row.bits, row.n_bytes) == (
            pytest.approx(sum(code_lengths)),
            len(code_lengths) // 8,
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = context_tree.compute_context_tree_scores(
        make_documents_df(spark, ["abc", None]), lit(False)
    )
    assert [row.bits_per_byte for row in scores_df.collect()] == pytest.approx([8, 8])


def test_unigram_baseline_matches_reference(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(counting, "COMMON_ONE_IN", 5000)
    rows = [
        (
            row["doc_id"],
            row["doc_id"] is None or zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0,
            row["text"],
        )
        for row in read_table_rows(corpus_dir)
    ]
    rows = [
        (doc_id, held_out, [*spaced_words(ascii_lower(text)), None])
        for doc_id, held_out, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, held_out, tokens in rows
    ]
    result = collect_rows(queries.context_tree_scoring(spark, corpus_dir))
    assert all(
        -math.inf < row.pop("score") < 0 < row.pop("bits_per_byte") for row in result
    )
    assert_same_rows(result, expected)


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    texts = [
        generate_text("held out", 200),
        generate_text("held out", 200)[::-1],
        *(generate_text(seed, 200) for seed in range(30)),
    ]
    scores_df = context_tree.compute_context_tree_scores(
        make_documents_df(spark, texts), col("doc_id") > 1
    )
    original_row, reversed_row, *_ = sorted(scores_df.collect())
    assert original_row.bits_per_byte < 2.5 and reversed_row.bits_per_byte > 8
