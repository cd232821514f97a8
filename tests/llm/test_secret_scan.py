"""Tests for pattern- and entropy-based secret detection. All keys and passwords are fake and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from gondola.llm import queries
from gondola.llm.secret_scan import SecretRules, redact_secrets, window_entropies
from tests.llm.building import TABLES, make_documents_df, read_table_rows, write_tables

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def detect_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in SecretRules().find([text.encode()])[0]
    ]


def assert_secrets_match_reference(spark, data_dir):
    for row, input_row in zip(
        queries.entropy_secrets(spark, data_dir).collect(),
        read_table_rows(data_dir),
        strict=True,
    ):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, input_row["text"] or "")
            if len(match[group]) >= min_length
        )
        pattern_counts = Counter(pattern_index for _, pattern_index, _ in spans)
        expected_spans = [span for *_, span in spans]
        digest = hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert row[:5] == (
            input_row["doc_id"],
            pattern_counts[0],
            pattern_counts[1],
            pattern_counts[2],
            digest,
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected_spans


def test_pattern_detection_matches_regex_reference(spark, corpus_dir):
    assert_secrets_match_reference(spark, corpus_dir)


def test_pattern_detection_handles_overlaps_and_near_misses(spark, tmp_path):
    fragments = [
        "Token",
        "API_KEY",
        "to\N{KELVIN SIGN}en",
        "secret=",
        "=",
        " : ",
        '"',
        "AKIA",
        "0123456",
        "deadbeef",
        "Z",
    ]
    fragments += ["\N{GRINNING FACE}", " ", "\n"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    assert_secrets_match_reference(
        spark, write_tables(tmp_path, TABLES | {"documents": documents})
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ['ñ token = "aaaaaaaaaaaaaaaa"', "secret=short, PASSWD:zzzzzzzzzzzz"]
    data_dir = write_tables(
        tmp_path, TABLES | {"documents": pa.table({"doc_id": [1, 2], "text": texts})}
    )
    rows = sorted(queries.entropy_secrets(spark, data_dir).collect())
    assert [row.spans for row in rows] == ["assign:2:27,hex:11:27", "assign:14:33"]
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in rows
    )


def test_incremental_entropy_matches_per_window_reference():
    text = "".join(random.Random(1).choices("aaabc012", k=300))
    window_counts = [Counter(text[start : start + 20]).values() for start in range(281)]
    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        ("0123456789ABCDEF", 40),
        (string.ascii_uppercase + "234567", 32),
        (string.ascii_letters + "0123456789+/", 24),
    ],
)
def test_detects_full_span_of_random_keys_with_high_recall(alphabet, length):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
    assert (
        sum(("entropy", key) in detect_secrets(f"é uses {key}.") for key in keys) >= 970
    )


@pytest.mark.parametrize("length", [16, 19, 20, 24])
@pytest.mark.parametrize(
    "letters",
    ["ABCDEF", string.ascii_uppercase, string.ascii_lowercase, string.ascii_letters],
)
def test_detects_full_span_of_short_random_keys(letters, length):
    # These keys are synthetic test data.
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(letters + string.digits, k=length)) for _ in range(1000)
    ]
    assert (
        sum(("entropy", key) in detect_secrets(f"é uses {key}.") for key in keys) >= 970
    )


def test_detects_key_inside_low_entropy_padding():
    padded = "A" * 300 + "q7Zp2LxV9mKd4TgW8rYb3NcJ" + "A" * 300
    assert detect_secrets(padded) == [("entropy", padded)]


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaen THEQUICKBROWNFOXJUMPSOVERLAZYDOGS",
        "AbstractSingletonProxyFactoryBean getElementsByTagNameInDocument",
        "see /usr/share/doc/python3-pyspark/changelog_2024 or MAX_BROADCAST_JOIN_THRESHOLD",
        "id 3F2564E0-7B89-41D3-9A0C-6B75E82C4D1F",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQ",
        "data:image/png;base64,iVBORw0KGgoQ7zNSUhEUgXp2LxV9mK",
        "checksum: 9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B",
        "q7Zp2LxV9mKd4TgW8rYbEXAMPLEKEY",
    ],
)
def test_allowlist_suppresses_false_positives(text):
    assert detect_secrets(text) == []
    assert SecretRules(allowed_strings=(), allowed_contexts=()).find(
        [text.encode()]
    ) != [[]]


def test_redaction_masks_overlapping_secrets_once(spark):
    texts = [
        None,
        "plain",
        "ñ token='9f86d081884c7d659a2feaa0c55ad015' and q7Zp2LxV9mKd4TgW8rYb3NcJ",
    ]
    redacted = [
        row.text
        for row in sorted(redact_secrets(make_documents_df(spark, texts)).collect())
    ]
    assert redacted == [None, "plain", "ñ token='[SECRET]' and [SECRET]"]
