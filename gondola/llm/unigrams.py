"""A smoothed word unigram model, used as the baseline for stronger language models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from gondola.llm.arrays import RaggedArray
from gondola.llm.corpus import DOC_KEY
from gondola.llm.counting import count_keys, sum_weights
from gondola.llm.tasks import Texts
from gondola.llm.words import WHITESPACE_UNCASED, WordSpans
from gondola.operators.execution import materialize

# 0xFF never occurs in UTF-8, so the end token cannot collide with a real word.
_END_TOKEN = b" \xff"


def _tokenize(texts: Texts) -> RaggedArray:
    return WordSpans([text + _END_TOKEN for text in texts], WHITESPACE_UNCASED).hashes()


def compute_unigram_scores(
    documents: DataFrame, is_training: Column, smoothing: float = 0.1
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``log10_probability`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. A token seen c times
    among N training tokens, V of them distinct, has probability (c + smoothing) / (N + smoothing * (V + 1)).
    """
    counts = materialize(count_keys(documents, _tokenize, is_training))
    train_count = col("marked")
    totals = counts.agg(
        F.sum("total"), F.sum(train_count), count_if(train_count > 0)
    ).first()
    total_tokens, train_tokens, vocab_size = (total or 0 for total in totals)
    weights = counts.select(
        "key",
        "total",
        log10(
            (train_count + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
        ).alias("log10_probability"),
        (train_count > 0).cast("double").alias("known"),
    )
    return sum_weights(documents, _tokenize, weights, total_tokens).select(
        *DOC_KEY,
        col("n_keys").alias("n_tokens"),
        col("known").cast("bigint").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "log10_probability",
    )
