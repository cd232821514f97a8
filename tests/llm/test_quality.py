"""Tests for line-level quality rules, and for quality statistics against a pure Python reference."""

import random
import re
from collections import Counter

import pyarrow as pa

from gondola.llm import queries
from gondola.llm.quality import filter_by_quality, quality_report
from tests.comparing import get_physical_plan
from tests.llm.building import (
    TABLES,
    make_documents_df,
    generate_text,
    spaced_words,
    read_table_rows,
    write_tables,
)

LINE_CASES = {
    'She said: "It works."': None,
    "": None,
    "Write to us. someone@mail.example": None,
    "这是一个句子。": None,
    "Profit rose by 5% at Smith & Sons, which is > expected, or so the report says.\r": None,
    "Home | Shop | Contact.": "navigation",
    "News » Europe » Weather": "navigation",
    "  Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2025 Invented Ltd. ALL RIGHTS RESERVED.": "boilerplate",
    f"{generate_text(1, 50)} It changed its privacy policy.": None,
    "no sentence ends here": "punctuation",
    "cheap$$$ pills### here***.": "punctuation",
    "BUY!! NOW!! TODAY!!": "punctuation",
}


def assert_statistics_match_reference(spark, data_dir):
    for row, input_row in zip(
        queries.line_quality(spark, data_dir).collect(),
        read_table_rows(data_dir),
        strict=True,
    ):
        text, words = input_row["text"] or "", spaced_words(input_row["text"])
        lines = list(filter(spaced_words, text.split("\n")))
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        num_repeated_words = len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for i in range(5)
            }
        )
        failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
        expected_stats = (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        assert row[:7] == (
            input_row["doc_id"],
            *expected_stats,
            num_repeated_words,
            failed,
        ) and not (failed and row.kept)


def test_statistics_match_reference(spark, corpus_dir):
    assert_statistics_match_reference(spark, corpus_dir)


def test_statistics_match_reference_with_overlapping_repeated_ngrams(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a\n", "A\t", "b# ", "\n"], k=i % 60))
        for i in range(600)
    ]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    assert_statistics_match_reference(
        spark, write_tables(tmp_path, TABLES | {"documents": documents})
    )


def test_removed_lines_report_first_failed_rule(spark):
    (row,) = quality_report(make_documents_df(spark, ["\n".join(LINE_CASES)])).collect()
    assert row.removed_lines == [
        (line_number, reason)
        for line_number, reason in enumerate(LINE_CASES.values())
        if reason
    ]
    assert row.clean_text == "\n".join(
        line for line, reason in LINE_CASES.items() if not reason
    )


def test_drops_documents_with_over_30_percent_removed(spark):
    sentence = "One two three four five six seven eight nine ten eleven twelve and so."
    texts = [f"{sentence}\n{'x' * noise_length}" for noise_length in (29, 30)]
    assert filter_by_quality(make_documents_df(spark, texts)).collect() == [
        (0, sentence)
    ]


def test_filter_decisions_match_quality_labels(spark, data_root):
    expected_kept = {
        row["doc_id"]: row["quality"] == 1
        for row in read_table_rows(f"{data_root}/sf0.01", "labels")
    }
    rows = (
        queries.line_quality(spark, f"{data_root}/sf0.01")
        .where("NOT base_failed")
        .collect()
    )
    matches = [
        row.kept == expected_kept[row.doc_id]
        for row in rows
        if row.doc_id in expected_kept
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    filtered_df = filter_by_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    for df in (filtered_df, queries.line_quality(spark, sample_dir)):
        assert not re.search("Python|Pandas|Arrow|Exchange|RDD", get_physical_plan(df))
