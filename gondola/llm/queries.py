"""Predefined queries that take ``(spark, data_dir)``, apply one operator to a full table and return a summary."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    log1p,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from gondola.llm.context_tree import compute_context_tree_scores
from gondola.llm.corpus import DOC_KEY, is_held_out, read_table
from gondola.llm.decontamination import find_benchmark_overlaps
from gondola.llm.license_texts import KEY_PHRASES
from gondola.llm.licenses import find_licenses
from gondola.llm.main_text import extract_main_text
from gondola.llm.near_duplicates import find_near_duplicate_groups
from gondola.llm.packing import pack_by_retrieval
from gondola.llm.quality import quality_report
from gondola.llm.secret_scan import ENTROPY_KIND, find_secrets
from gondola.llm.sharding import assign_shards
from gondola.llm.toxicity import fit_toxicity, score_toxicity
from gondola.llm.unigrams import compute_unigram_scores
from gondola.operators.joins import lookup_join

NUM_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def _to_distinct_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def deobfuscated_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability. 20% of the ids are held out and their labels are never used."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(5)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, partitioned by language, source and log length.

    Exact duplicates share a shard, unless there are so many that they must be split to keep the shards balanced.
    """
    documents = read_table(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    dimensions = ["lang", "source", log1p("n_chars")]
    return assign_shards(
        documents,
        dimensions,
        shards=NUM_SHARDS,
        columns=["doc_id", checksum],
        group_copies=True,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def context_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context-tree weighting and a unigram baseline. 10% is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(10)
    baseline_df = compute_unigram_scores(documents, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return lookup_join(
        compute_context_tree_scores(documents, ~held_out),
        baseline_df.dropDuplicates(DOC_KEY),
        DOC_KEY,
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def main_text_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, one block per line."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def winnowed_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched benchmark items."""
    overlaps_df = find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_matched_words = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_to_distinct_csv(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (size("spans") > 0).alias("contaminated"),
    )


def odd_sketch_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 0.85 similarity threshold on five-word shingle sets."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=0.85
    )


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document. The base columns count only exact key-phrase matches."""
    key_phrase_matches = F.filter(
        "quotes", lambda match: match["template"] < len(KEY_PHRASES)
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(key_phrase_matches).cast("bigint").alias("n_base"),
        array_min(key_phrase_matches["start"]).alias("first_word"),
        array_max(key_phrase_matches["start"]).alias("last_word"),
        _to_distinct_csv(key_phrase_matches["label"]).alias("base_labels"),
        _to_distinct_csv(
            concat(key_phrase_matches["label"], col("findings.label"))
        ).alias("labels"),
        coalesce(array_max("findings.coverage"), lit(0.0)).alias("score"),
    )


def entropy_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans. The base columns exclude entropy-based findings.

    A span covers the full regex match, so an assignment's span starts at its keyword.
    """
    kinds = ["assign", "access", "hex"]

    def build_span(secret: Column) -> Column:
        kind_order = array_position(lit([*kinds, ENTROPY_KIND]), secret["kind"])
        text = concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return struct(
            secret["match_start"].alias("start"),
            kind_order.alias("order"),
            text.alias("text"),
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, build_span))["text"], ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, kinds),
        sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret["kind"] != ENTROPY_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, how much text line cleaning removes, and whether it passes the filter."""
    return quality_report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "lost_chars",
    )


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the document chunks in each 4096-token sequence, with a checksum of their token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_by_retrieval(documents, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 4096-token sequences and return the position of each document chunk."""
    return packing_manifest(read_table(spark, data_dir, "documents"))
