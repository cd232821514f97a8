"""Score the toxicity of texts after deobfuscating them.

The classifier is a noisy-OR over cues (words and word prefixes): each cue independently makes a text toxic with its
own probability. An insult therefore has the same weight in a book as in a sentence, and length alone has no effect.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, log, when, xxhash64

from gondola.llm.arrays import KeyIndex, RaggedArray, sizes_to_offsets, distinct
from gondola.llm.counting import count_keys
from gondola.llm.deobfuscation import Decoder, fit_decoder
from gondola.llm.tasks import Texts, with_derived_columns
from gondola.llm.words import ALPHANUMERIC_UNCASED, WordSpans
from gondola.operators.execution import materialize

STEM_BYTES = (4, 6)
# The log-likelihood ratio that one in tens of thousands of benign words reaches by chance. A cue below this threshold
# is shrunk toward zero unless it explains at least SPARSITY toxic examples that no other cue explains.
MIN_LOG_LIKELIHOOD_RATIO = 11
SPARSITY = 0.5
_EM_ITERATIONS = 100
_MAX_STRENGTH = 0.95


def _extract_features(texts: Texts) -> RaggedArray:
    """Return the distinct hashes of each text's words and of the prefixes of its longer words."""
    words = WordSpans(texts, ALPHANUMERIC_UNCASED)
    stems = [
        words.beginnings(length).where(words.lengths > length) for length in STEM_BYTES
    ]
    return RaggedArray.of(
        [distinct(np.concatenate(parts)) for parts in zip(words.hashes(), *stems)]
    )


def _match_cues(texts: Texts, cues: KeyIndex) -> RaggedArray:
    features = _extract_features(texts)
    cue_ids = cues.find(features.values).astype(np.int64)
    return RaggedArray(cue_ids, features.bounds).where(cue_ids >= 0)


def _noisy_or(cue_sets: RaggedArray, strengths: np.ndarray, leak: float) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(
        RaggedArray(np.log1p(-strengths)[cue_sets.values], cue_sets.bounds).reduce(
            np.add
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation decoder and a noisy-OR classifier. ``leak`` is the score of a text with no cues."""

    decoder: Decoder
    cues: KeyIndex
    strengths: np.ndarray
    leak: float

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _noisy_or(
            _match_cues(self.decoder.restore(texts), self.cues),
            self.strengths,
            self.leak,
        )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, decoder: Decoder, limit: int
) -> DataFrame:
    """Return the deobfuscated ``text`` and label for up to ``limit`` ids, deduplicated by raw text and label."""
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    decoder_bc = documents.sparkSession.sparkContext.broadcast(decoder)
    restored = with_derived_columns(
        examples, lambda texts: [decoder_bc.value.restore(texts)], "restored string"
    )
    return materialize(restored.select(col("restored").alias("text"), "toxic"))


def _select_candidate_cues(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most strongly associated with toxic examples, and their log-likelihood ratios (LLR)."""

    def llr_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    count, toxic_count = examples.agg(F.count("*"), count_if("toxic")).first()
    base_rate = (toxic_count + 1) / (count + 2)
    toxic, total = col("marked"), col("total")
    llr = llr_term(toxic, total * base_rate) + llr_term(
        total - toxic, total * (1 - base_rate)
    )
    candidates = count_keys(examples, _extract_features, col("toxic")).where(
        (toxic > 1) & (toxic > total * (1 + base_rate) / 2)
    )
    top_cues = (
        candidates.select("key", llr.alias("evidence"))
        .orderBy(desc("evidence"), "key")
        .limit(limit)
        .toArrow()
    )
    return top_cues["key"].to_numpy().view(np.uint64), top_cues["evidence"].to_numpy()


def _fit_cue_strengths(
    cue_sets: RaggedArray, toxic: np.ndarray, total: np.ndarray, llr: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit cue strengths and the leak by expectation-maximization, given ``toxic`` and ``total`` counts per cue set."""
    set_ids, num_cues = cue_sets.owners, len(llr)
    support = np.bincount(cue_sets.values, total[set_ids], num_cues)
    shrinkage = np.exp(-np.logaddexp(0, llr - MIN_LOG_LIKELIHOOD_RATIO))
    strengths, leak = np.full(num_cues, 0.1), 0.01
    for _ in range(_EM_ITERATIONS):
        weights = toxic / _noisy_or(cue_sets, strengths, leak)
        expected_counts = strengths * np.bincount(
            cue_sets.values, weights[set_ids], num_cues
        )
        strengths = np.clip(
            (expected_counts - SPARSITY * shrinkage) / support, 0, _MAX_STRENGTH
        )
        leak = (leak * weights.sum() + 0.01) / (total.sum() + 1)
    return strengths, float(leak)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_cues: int = 2048,
) -> ToxicityModel:
    """Fit the decoder on all documents and the classifier on those listed in ``labels`` (doc_id, toxic).

    The classifier is trained on at most ``max_examples`` labeled ids, sampled by hash, and keeps at most ``max_cues``
    cues. Labels with nulls are ignored, and conflicting labels resolve to toxic. With no labels, nothing is toxic.
    """
    decoder = fit_decoder(documents)
    examples = _build_training_examples(documents, labels, decoder, max_examples)
    keys, llr = _select_candidate_cues(examples, max_cues)
    cues = KeyIndex(keys)
    matched = with_derived_columns(
        examples,
        lambda texts: [_match_cues(texts, cues).to_arrow()],
        "cues array<bigint>",
    )
    counts = sorted(
        matched.groupBy("cues")
        .agg(count_if("toxic").alias("toxic"), F.count("*").alias("total"))
        .collect()
    )
    cue_ids = np.array([cue for row in counts for cue in row.cues], np.int64)
    cue_sets = RaggedArray(cue_ids, sizes_to_offsets([len(row.cues) for row in counts]))
    toxic = np.array([row.toxic for row in counts])
    total = np.array([row.total for row in counts])
    return ToxicityModel(
        decoder, cues, *_fit_cue_strengths(cue_sets, toxic, total, llr)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1] that depends only on its text. Requires no shuffle."""
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    scored = with_derived_columns(
        documents.select("doc_id", "text"),
        lambda texts: [model_bc.value.score(texts)],
        "score double",
    )
    return scored.drop("text")
