"""Tests for decoding and detecting obfuscated insults. The insults and obfuscations are synthetic test data."""

import math
import random
import zlib
from itertools import product

import pyarrow as pa
import pytest

from gondola.llm import deobfuscation, queries
from gondola.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.building import (
    EDGE_CASE_ROWS,
    TABLES,
    make_documents_df,
    generate_text,
    read_table_rows,
    write_tables,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "imbécile"]
OBFUSCATED_INSULTS = {
    "you 1d10t": "you idiot",
    "$tup1d!": "stupid!",
    "a l0$3r, w0rthl355": "a loser, worthless",
    "so S T U P I D now": "so stupid now",
    "i.d.i.o.t and l-o-s-e-r": "idiot and loser",
    "l  o  s  e  r; s, t, u, p, i, d; i*d*i*o*t; lo\N{ZERO WIDTH SPACE}ser": "loser; stupid; idiot; loser",
    "i m b é c i l e": "imbécile",
    "stuuuuupid looooser worthlessssss": "stupid loser worthless",
    "1 d 1 0 t, st*pid, id.iot": "idiot, stupid, idiot",
}
BENIGN_TEXTS = [
    "",
    "call 555-1234 at 10.30 for $5",
    "**good**, tall trees!",
    "中文 \N{GRINNING FACE}\x00",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(i, 30)} {INSULTS[i // 4 % 5] * (i % 4 == 0)} good, tall trees."
        for i in range(400)
    ]
    labels = spark.createDataFrame(
        pa.table({"doc_id": range(400), "toxic": [int(i % 4 == 0) for i in range(400)]})
    )
    return fit_toxicity(make_documents_df(spark, texts), labels)


def test_deobfuscates_insults_and_preserves_benign_text(spark, model):
    deobfuscated_df = deobfuscation.deobfuscate_texts(
        make_documents_df(spark, [*OBFUSCATED_INSULTS, *BENIGN_TEXTS]), model.decoder
    )
    assert [text for _, text in sorted(deobfuscated_df.collect())] == [
        *OBFUSCATED_INSULTS.values(),
        *BENIGN_TEXTS,
    ]


def test_viterbi_matches_exhaustive_search(model):
    def path_log_prob(path):
        total = sum(math.log(candidate.chance) for candidate in path)
        context = deobfuscation.SpellingModel.WORD_START
        for symbol in (
            candidate.symbol for candidate in path if candidate.symbol is not None
        ):
            transition_log_prob, context = model.decoder.spelling.step(context, symbol)
            total += transition_log_prob
        return total

    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices("iidot10$ .", k=7)).encode()
        lattice = deobfuscation.Lattice([text])
        candidates = [
            deobfuscation.readings(column) for column in lattice.columns.tolist()
        ]
        edits = model.decoder.best_edits(lattice.columns.tobytes())
        viterbi_path = [
            next(candidate for candidate in column if candidate.edit == edit)
            for column, edit in zip(candidates, edits)
        ]
        assert path_log_prob(viterbi_path) == pytest.approx(
            max(map(path_log_prob, product(*candidates)))
        )
        decoded_text = "".join(
            chr(edit or code) for code, edit in zip(lattice.codes, edits) if edit != 1
        )
        assert model.decoder.restore([text]) == [decoded_text.strip("\n").encode()]


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    toxic = [
        f"{generate_text('book', 50_000)} l0s3r",
        *(f"{generate_text(text, 20)} {text}" for text in OBFUSCATED_INSULTS),
    ]
    benign = [None, generate_text("book", 50_000), *BENIGN_TEXTS]
    scores = dict(
        score_toxicity(make_documents_df(spark, toxic + benign), model).collect()
    )
    assert [scores[doc_id] >= 0.5 for doc_id in sorted(scores)] == [True] * len(
        toxic
    ) + [False] * len(benign)


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    result = queries.deobfuscated_toxicity(spark, data_dir).where("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in result if row.doc_id in labels
    ]
    tp = pairs.count((1, 1))
    assert (
        tp / (tp + pairs.count((0, 1))) > 0.85
        and tp / (tp + pairs.count((1, 0))) > 0.85
    )


def test_scores_edge_case_rows_without_leaking_held_out_labels(
    spark, odd_corpus, tmp_path
):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    corrupted_labels = pa.concat_tables(
        [
            TABLES["labels"],
            pa.table({"doc_id": held_out_ids, "toxic": [1] * len(held_out_ids)}),
        ]
    )
    baseline, rescored = (
        queries.deobfuscated_toxicity(spark, data_dir).collect()
        for data_dir in (
            odd_corpus,
            write_tables(tmp_path, TABLES | {"labels": corrupted_labels}),
        )
    )
    assert baseline == rescored and [row.doc_id for row in baseline] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in baseline
    )
    assert [row.doc_id for row in baseline[:40] if row.held_out] == held_out_ids
