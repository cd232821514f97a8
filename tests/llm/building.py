"""Small test corpora. All texts, labels, pages and credentials are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñä".split()

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = """row own listed text_hash size shard slot node keys tie key marked score kept count length findings words
    redacted first width fingerprint leader _derived a.b""".split()


def generate_text(seed, num_words):
    """Generate deterministic text from random pseudo-words, ten per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace randomly chosen words in the text with unique placeholders."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words) - 1), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_documents_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


QUESTION = generate_text("question", 30)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "ONE\n",
        "a b c d",
        "\x00 \N{NO-BREAK SPACE} É é \N{GRINNING FACE} İ 中文",
    ),
    generate_text("long", 120_000) + " Released under the MIT License. " + QUESTION,
    "x" * 50_000,
    "la " * 3000,
    *[generate_text("copied", 80)] * 3,
    replace_random_words(generate_text("copied", 80), 1, 1),
    f"{generate_text('leak', 40)} {QUESTION.encode().upper().decode()}",
    f"{generate_text('key', 40)} é password=9f86d081884c7d659a2feaa0c55ad015 {generate_text('rest', 20)}",
    f"Home | News | About\n{generate_text('page', 60)}\n\nAll rights reserved.",
    *(generate_text(seed, 20 + 7 * seed) for seed in range(25)),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (None, None),
        (None, generate_text("nameless", 30)),
        (None, generate_text("copied", 80)),
        (-(2**63), generate_text("least", 30)),
    ),
    *[(900, generate_text("twice", 30))] * 2,
    *((901, generate_text("namesake", 30)), (901, generate_text(3, 41))),
]

TABLES = {
    "documents": pa.table(
        {
            "doc_id": [doc_id for doc_id, _ in EDGE_CASE_ROWS],
            "text": [text for _, text in EDGE_CASE_ROWS],
            "lang": [("en", "de", None)[i % 3] for i in range(len(EDGE_CASE_ROWS))],
            "source": [("web", None)[i % 7 == 0] for i in range(len(EDGE_CASE_ROWS))],
            "n_chars": [
                None if text is None else len(text) for _, text in EDGE_CASE_ROWS
            ],
            **{name: [name] * len(EDGE_CASE_ROWS) for name in CONFLICTING_COLUMN_NAMES},
        }
    ),
    "labels": pa.table(
        {
            "doc_id": [0, 1, 20, 20, 21, 22, None, 900, 5000],
            "toxic": [0, 1, 1, 0, None, 0, 1, 0, 1],
        }
    ),
    "benchmark": pa.table(
        {
            "item_id": [10, 9, 9, 3, 4, 5, 6, None],
            "text": [
                QUESTION,
                QUESTION[40:],
                QUESTION[40:],
                None,
                "?!",
                "B, c",
                "la " * 12,
                generate_text(4, 48),
            ],
        }
    ),
    "pages": pa.table(
        {
            "page_id": [1, 2, 2, None],
            "url": [None, "a", "a", "b"],
            "html": [
                None,
                *["<article><h1>T&eacute;&#x1F600;</h1>"] * 2,
                "<main>" + "<p>Word." * 20_000,
            ],
            "text": ["clash"] * 4,
            "n_chars": [-1] * 4,
        }
    ),
}


def write_tables(output_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def read_table_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
