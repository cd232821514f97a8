"""Tests for the suffix automaton against naive matching, and for license detection in synthetic files."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gondola.llm import queries
from gondola.llm.license_texts import TEMPLATES
from gondola.llm.licenses import find_licenses
from gondola.llm.suffix_automaton import SuffixAutomaton
from tests.llm.building import (
    make_documents_df,
    plain_words,
    generate_text,
    read_table_rows,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_PARAGRAPHS = {
    template.label: template.text for template in TEMPLATES if len(template.text) > 100
}
TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 2), max_size=14)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TOKEN_LIST_STRATEGY, max_size=4), TOKEN_LIST_STRATEGY)
def test_maximal_matches_agree_with_brute_force(sequences, stream):
    expected = []
    for sequence_index, sequence in enumerate(sequences):
        for start in range(len(stream)):
            for offset in range(len(sequence)):
                length = [
                    a == b
                    for a, b in zip(
                        [*stream[start:], "end"], [*sequence[offset:], None]
                    )
                ].index(False)
                if length >= 2 and not (
                    start and offset and stream[start - 1] == sequence[offset - 1]
                ):
                    expected.append((start, length, sequence_index, offset))
    assert sorted(SuffixAutomaton(sequences).maximal_matches(stream, 2)) == sorted(
        expected
    )


def test_distinguishes_similar_license_templates(spark):
    texts = [
        f"{generate_text(1, 20)}\n# " + "\n# ".join(text.upper().split("\n"))
        for text in LICENSE_PARAGRAPHS.values()
    ]
    findings_per_doc = [
        row.findings
        for row in sorted(find_licenses(make_documents_df(spark, texts)).collect())
    ]
    assert [
        [(f.label, f.start, f.coverage) for f in findings]
        for findings in findings_per_doc
    ] == [[(label, 20, 1)] for label in LICENSE_PARAGRAPHS]


def test_matches_are_chained_across_edits_but_not_reordering(spark):
    words = plain_words(LICENSE_PARAGRAPHS["mit"])
    edited = [*words[2:20], "invented", "company", *words[21:40], *words[44:]]
    shuffled = [
        word
        for start in reversed(range(0, len(words), 10))
        for word in words[start : start + 10]
    ]
    texts = [
        " ".join(edited * 2),
        " ".join(shuffled),
        " ".join(words[:30]),
        "GNU General Public License, version 1",
    ]
    edited_findings, *other_findings = [
        row.findings
        for row in sorted(find_licenses(make_documents_df(spark, texts)).collect())
    ]
    expected_coverage = (2, len(words), (len(words) - 7) / len(words))
    assert [f[1:] for f in edited_findings] == [
        ("mit", start, start + len(edited), *expected_coverage)
        for start in (0, len(edited))
    ]
    assert other_findings == [[], [], []]


def test_detects_license_phrases_at_any_position(spark, corpus_dir):
    for row, input_row in zip(
        queries.license_spans(spark, corpus_dir).collect(),
        read_table_rows(corpus_dir),
        strict=True,
    ):
        words = plain_words(input_row["text"])
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[:6] == (
            input_row["doc_id"],
            len(words),
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
