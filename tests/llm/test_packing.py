"""Tests that sequence packing preserves all tokens, minimizes padding and follows the BM25 ranking."""

import math
import os
import pickle
import random
import struct
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from gondola.llm import bm25, packing, queries, retrieval, tokens
from gondola.llm.arrays import RaggedArray
from gondola.llm.packing import assemble_sequences, pack_by_retrieval
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    plain_words,
    generate_text,
    read_table_rows,
)
from tests.plain.common import group_rows


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_token_ids(texts, filename=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def token_ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_valid_packing(chunks, documents):
    """Assert that chunks are contiguous within each sequence and cover every document token exactly once."""
    for sequence in group_rows(chunks, "sequence_id").values():
        sequence.sort(key=lambda chunk: chunk["offset"])
        *offsets, end = accumulate((chunk["length"] for chunk in sequence), initial=0)
        assert [chunk["offset"] for chunk in sequence] == offsets and end <= 4096
    unmatched = group_rows(chunks, "doc_id doc_tokens start")
    for row, ids in zip(documents, encode_token_ids(row["text"] for row in documents)):
        ids, start = [*ids, 2], 0
        while start < len(ids):
            candidates = unmatched[row["doc_id"], len(ids), start]
            chunk = next(
                c
                for c in candidates
                if c["ids_crc32"]
                == zlib.crc32(token_ids_to_bytes(ids[start : start + c["length"]]))
            )
            candidates.remove(chunk)
            start += chunk["length"]
        assert start == len(ids)
    assert not any(unmatched.values())


def test_every_token_is_packed_exactly_once(spark, corpus_dir):
    chunks = collect_rows(queries.retrieval_packing(spark, corpus_dir))
    assert_valid_packing(chunks, read_table_rows(corpus_dir))
    assert len(group_rows(chunks, "sequence_id")) == math.ceil(
        sum(chunk["length"] for chunk in chunks) / 4096
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMORY_BITS", 6)
    monkeypatch.setattr(tokens, "MEMORY_IDS", 3000)
    rng = random.Random(1)
    fragments = [
        *"aAJséßÞ×'.,!&1Σİ \n\x1c\x85\xa0́̌\x00",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS[:7]] + [
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    ]
    encoder = tokens.Encoder(tokenizer_path(name))
    for start in range(0, len(texts), 20):
        batch = texts[start : start + 20]
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in batch])
        ] == encode_token_ids(batch, name)


def test_shard_bm25_scores_use_global_statistics(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{int(rng.random() ** 3 * 60)}" for _ in range(rng.randrange(30)))
        for _ in range(80)
    ]
    term_counts = [Counter(plain_words(text)) for text in texts]
    mean_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def score_term(term, counts):
        doc_freq = sum(term in other for other in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
        )

    statistics = bm25.shard_corpus(
        make_documents_df(spark, texts), shard_bytes=1000
    ).statistics
    index = bm25.ShardIndex([text.encode() for text in texts[:20]], statistics)
    for seed in range(20):
        other_ids = [doc_id for doc_id in range(20) if doc_id != seed]
        expected = [
            sum(score_term(term, term_counts[doc_id]) for term in term_counts[seed])
            for doc_id in other_ids
        ]
        assert index.scores(seed)[other_ids].tolist() == pytest.approx(expected)


def test_sequences_group_by_topic_and_round_trip_documents(spark):
    rng = random.Random(3)
    topics = [[f"{word}{topic}" for word in "abcdefghijkl"] for topic in "mnopqrstuv"]
    texts = [" ".join(rng.choices(topics[i % 10], k=12)) for i in range(600)]
    packed_df = pack_by_retrieval(
        make_documents_df(spark, texts),
        tokenizer_path(),
        end_id=2,
        window=128,
        shard_bytes=30_000,
    )
    chunks = sorted(
        collect_rows(packed_df),
        key=lambda chunk: (chunk["sequence_id"], chunk["offset"]),
    )
    assert sum(
        a["doc_id"] % 10 == b["doc_id"] % 10 for a, b in zip(chunks, chunks[1:])
    ) > 0.9 * len(chunks)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, padding_id=7, window=128).collect()
    }
    assert sum(row.n_tokens < 128 for row in sequences.values()) == 1
    assert all(
        row.token_ids[4 * row.n_tokens :]
        == token_ids_to_bytes([7] * (128 - row.n_tokens))
        for row in sequences.values()
    )
    restored = [b""] * len(texts)
    for chunk in chunks:
        sequence_bytes = sequences[chunk["sequence_id"]].token_ids
        restored[chunk["doc_id"]] += sequence_bytes[
            4 * chunk["offset"] : 4 * (chunk["offset"] + chunk["length"])
        ]
    assert restored == [
        token_ids_to_bytes([*ids, 2]) for ids in encode_token_ids(texts)
    ]


def test_duplicate_texts_do_not_skew_shards(spark):
    documents_df = make_documents_df(
        spark, [generate_text(i if i % 3 else "copy", 20) for i in range(3000)]
    )
    shard_sizes = Counter(
        row.shard for row in bm25.shard_corpus(documents_df, 40_000).rows.collect()
    )
    assert len(shard_sizes) >= 15 and max(shard_sizes.values()) < 1.4 * 3000 / len(
        shard_sizes
    )


def test_similar_texts_are_colocated_at_least_as_often_as_both_anchors_match(spark):
    def sum_weights(words):
        return sum(2 ** min(len(word.encode()), bm25.ANCHOR_BYTES) for word in words)

    texts = [
        text
        for seed in range(1000)
        for text in (
            generate_text(seed, 100),
            replace_random_words(generate_text(seed, 100), seed % 9, 5),
        )
    ]
    terms = [set(plain_words(text)) for text in texts]
    expected_matches = sum(
        (sum_weights(a & b) / sum_weights(a | b)) ** 2
        for a, b in zip(terms[::2], terms[1::2])
    )
    shards = [
        row.shard
        for row in sorted(
            bm25.shard_corpus(make_documents_df(spark, texts), 70_000).rows.collect()
        )
    ]
    assert (
        len(set(shards)) > 20
        and sum(a == b for a, b in zip(shards[::2], shards[1::2]))
        > expected_matches
        > 700
    )


def reference_bm25_scores(texts):
    """Return the all-pairs BM25 score matrix, with one row per query text."""
    term_counts = [Counter(plain_words(text)) for text in texts]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    mean_length = sum(counts.total() for counts in term_counts) / len(term_counts)
    idf = {
        term: math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }

    def score(query, counts):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        return sum(
            idf[term] * counts[term] * 2.2 / (counts[term] + length_norm)
            for term in query.keys() & counts.keys()
        )

    return [[score(query, counts) for counts in term_counts] for query in term_counts]


def test_sequence_selects_top_neighbours_across_shards(spark):
    texts = [generate_text(seed, 20) for seed in range(100)]
    packed_df = pack_by_retrieval(
        make_documents_df(spark, texts),
        tokenizer_path(),
        2,
        window=20_000,
        shard_bytes=1500,
    )
    seed, *neighbour_ids = [
        row.doc_id for row in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    seed_scores = reference_bm25_scores(texts)[seed]
    scores = [seed_scores[doc_id] for doc_id in neighbour_ids]
    assert scores[:10] == pytest.approx(sorted(scores, reverse=True)[:10])


def test_competing_sequences_requery_for_best_unused_neighbour(spark, monkeypatch):
    selected_chunks = []
    original_stored = packing._stored
    monkeypatch.setattr(
        packing,
        "_stored",
        lambda session, chunks: selected_chunks.extend(chunks)
        or original_stored(session, iter(selected_chunks)),
    )
    monkeypatch.setattr(retrieval, "CANDIDATES_PER_BLOCK", 40)
    texts = [f"All {generate_text(seed, 10 + seed % 20)}" for seed in range(60)]
    packed_df = pack_by_retrieval(
        make_documents_df(spark, texts),
        tokenizer_path(),
        2,
        window=160,
        shard_bytes=2500,
    )
    rows = {(row.sequence_id, row.offset): row for row in packed_df.collect()}
    scores = reference_bm25_scores(texts)
    remaining_tokens = Counter({row.doc_id: row.doc_tokens for row in rows.values()})
    for chunk in selected_chunks:
        row, seed_scores = (
            rows[chunk.sequence_id, chunk.offset],
            scores[rows[chunk.sequence_id, 0].doc_id],
        )
        assert not row.offset or seed_scores[row.doc_id] == pytest.approx(
            max(seed_scores[doc_id] for doc_id in +remaining_tokens)
        )
        remaining_tokens[row.doc_id] -= row.length
    assert len(remaining_tokens) == len(texts) and not any(remaining_tokens.values())


@pytest.mark.parametrize("common_one_in", [1 << 23, 10_000, 1])
def test_document_frequencies_are_exact_for_large_vocabulary(
    spark, monkeypatch, common_one_in
):
    monkeypatch.setattr(bm25, "COMMON_ONE_IN", common_one_in)
    rng = random.Random(4)
    texts = [
        " ".join(f"w{rng.randrange(20_000)}" for _ in range(2000)) for _ in range(12)
    ]
    indexed_df = packing._tokenize_and_index(
        make_documents_df(spark, texts), tokenizer_path(), 2, shard_bytes=60_000
    )
    expected = reference_bm25_scores(texts)
    shards = group_rows(collect_rows(indexed_df.orderBy("position")), "shard")
    assert len(shards) > 1
    for rows in shards.values():
        index, doc_ids = pickle.loads(rows[0]["index"]), [row["doc_id"] for row in rows]
        for position, seed in enumerate(doc_ids):
            assert index.scores(position).tolist() == pytest.approx(
                [expected[seed][doc_id] for doc_id in doc_ids]
            )


def test_indexing_has_at_most_one_python_operator_per_stage(spark, monkeypatch, capsys):
    monkeypatch.setattr(bm25, "COMMON_ONE_IN", 1)
    monkeypatch.setattr(packing, "materialize", lambda df, **kwargs: df.explain())
    packing._tokenize_and_index(
        make_documents_df(spark, ["a b", "b c"]), tokenizer_path(), 2, shard_bytes=1000
    )
    stages = capsys.readouterr().out.split("Exchange")
    assert (
        max(
            stage.count("MapInArrow") + stage.count("ArrowEvalPython")
            for stage in stages
        )
        == 1
    )


def test_texts_are_compressed_for_shuffle(spark):
    texts = [None, "", "año " * 50, *(generate_text(seed, 1000) for seed in range(10))]
    table = (
        bm25.shard_corpus(make_documents_df(spark, texts), 20_000)
        .rows.toArrow()
        .sort_by("doc_id")
    )
    expected = [(text or "").encode() for text in texts]
    assert table.nbytes < 0.7 * sum(map(len, expected))
    assert bm25.decompress_texts(table)["text"].to_pylist() == expected


def test_serialized_index_compresses_below_one_byte_per_posting_and_preserves_scores():
    rng = random.Random(5)
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(3000), 300)).encode()
        for _ in range(400)
    ]
    index = bm25.ShardIndex([*texts, b""], bm25.CorpusStatistics(401, 300, ()))
    serialized = pickle.dumps(index)
    assert len(zlib.compress(serialized)) < 400 * 300
    assert pickle.loads(serialized).scores(7).tolist() == index.scores(7).tolist()


def build_corpus_index(spark, texts, per_shard):
    """Build a corpus index with one partition per shard, numbering the texts in input order."""
    statistics = bm25.CorpusStatistics(len(texts), 300, ())
    bounds = [*range(0, len(texts), per_shard), len(texts)]
    shards = [
        bm25.ShardIndex(
            [text.encode() for text in texts[start : start + per_shard]], statistics
        )
        for start in bounds[:-1]
    ]
    shards_rdd = spark.sparkContext.parallelize(
        list(enumerate(map(pickle.dumps, shards))), len(shards)
    )
    return retrieval.CorpusIndex(
        spark.createDataFrame(shards_rdd, "shard bigint, index binary"),
        np.array(bounds),
    )


def test_driver_does_not_hold_all_query_terms_in_memory(spark):
    rng = random.Random(6)
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(2000), 1500))
        for _ in range(600)
    ]
    index = build_corpus_index(spark, texts, per_shard=200)
    index.neighbours([0], np.arange(600) < 3)
    tracemalloc.start()
    try:
        rankings = index.neighbours(range(600), np.arange(600) < 3)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * 600 * 1500
    assert [rankings[seed].numbers[0] for seed in range(3)] == [0, 1, 2]


def build_bm25_queries(index, seeds):
    terms = RaggedArray.of([index.terms_of(seed) for seed in seeds])
    return bm25.QueryBlock(
        [bm25.QueryPostings.of(terms.values, terms.owners, len(terms))], len(terms)
    )


@pytest.mark.parametrize("dense_one_in", [0, 45, 10**9])
@pytest.mark.parametrize("depth", [1, 4, 300])
def test_shard_top_k_handles_duplicate_and_empty_texts(
    monkeypatch, dense_one_in, depth
):
    monkeypatch.setattr(bm25, "_DENSE_ONE_IN", dense_one_in)
    monkeypatch.setattr(bm25, "_PAIRS_AT_ONCE", 3000)
    monkeypatch.setattr(retrieval, "_TEXTS_AT_ONCE", 70)
    rng = random.Random(7)
    texts = [
        " ".join(f"w{int(rng.random() ** 3 * 400)}" for _ in range(rng.randrange(25)))
        for _ in range(120)
    ]
    texts = rng.choices([*texts, *[texts[0], ""] * 20], k=250)
    encoded = [text.encode() for text in texts]
    eligible = np.arange(10, 250)
    frequencies = bm25.DocumentFrequencies(
        *np.unique(bm25._extract_distinct_terms(encoded).values, return_counts=True)
    )
    index = bm25.ShardIndex(
        encoded,
        bm25.CorpusStatistics(250, len(" ".join(texts).split()) / 250, (frequencies,)),
    )
    hits_per_query = retrieval._best_of(
        retrieval.IndexShard(1000, 250, index),
        build_bm25_queries(index, range(250)),
        eligible,
        depth,
    )
    for hits, scores in zip(hits_per_query, reference_bm25_scores(texts), strict=True):
        expected_ids = sorted(
            (doc_id for doc_id in eligible if scores[doc_id]),
            key=lambda doc_id: -round(scores[doc_id], 6),
        )[:depth]
        assert (hits["number"][hits["score"] > 0] - 1000).tolist() == expected_ids
        assert hits["score"][: len(expected_ids)].tolist() == pytest.approx(
            [scores[doc_id] for doc_id in expected_ids]
        )


def test_each_index_partition_is_scored_in_separate_task(spark, monkeypatch):
    call_counts = spark.sparkContext.accumulator(0)
    original_best_of = retrieval._best_of

    def spy_best_of(*args):
        call_counts.add(1 << 8 * TaskContext.get().partitionId())
        return original_best_of(*args)

    monkeypatch.setattr(retrieval, "_best_of", spy_best_of)
    build_corpus_index(
        spark, [generate_text(seed, 10) for seed in range(24)], per_shard=2
    ).neighbours([0], np.ones(24, bool))
    assert list(call_counts.value.to_bytes(12)) == [1] * 12


def test_rare_term_frequencies_are_deduplicated_per_shard(spark, monkeypatch):
    monkeypatch.setattr(bm25, "COMMON_ONE_IN", 1)
    texts = [
        None,
        "",
        "alone",
        *(generate_text(seed, 20) for seed in range(12) for _ in range(seed + 1)),
    ]
    corpus = bm25.shard_corpus(make_documents_df(spark, texts), 5000)
    table = bm25.decompress_texts(corpus.rows.toArrow())
    terms = (
        bm25._extract_distinct_terms(table["text"].to_pylist()).to_arrow().to_pylist()
    )
    shard_terms = [
        (shard, term)
        for shard, doc_terms in zip(table["shard"].to_pylist(), terms)
        for term in doc_terms
    ]
    doc_freqs = Counter(term for _, term in shard_terms)
    actual = [
        (row.shard, *pair)
        for row in corpus.rare.collect()
        for pair in zip(row["keys"], row["totals"])
    ]
    assert len({shard for shard, *_ in actual}) > 1
    assert sorted(actual) == sorted(
        {
            (shard, term, doc_freqs[term])
            for shard, term in shard_terms
            if doc_freqs[term] > 1
        }
    )


def test_pruning_shard_preserves_scores_of_remaining_texts():
    texts = [b"", *(generate_text(seed, 30).encode() for seed in range(29))]
    frequencies = bm25.DocumentFrequencies(
        *np.unique(bm25._extract_distinct_terms(texts).values, return_counts=True)
    )
    full_index, pruned_index = (
        bm25.ShardIndex(texts, bm25.CorpusStatistics(30, 30, (frequencies,)))
        for _ in range(2)
    )
    for step in (3, 6, 30):
        size_before = len(pickle.dumps(pruned_index))
        pruned_index.keep(np.arange(30) % step == 0)
        serialized = pickle.dumps(pruned_index)
        assert len(serialized) < size_before
        for seed in range(0, 30, step):
            assert (
                pickle.loads(serialized).scores(seed)[::step].tolist()
                == full_index.scores(seed)[::step].tolist()
            )


def test_pruning_shrinks_index_between_blocks_without_changing_packing(
    spark, monkeypatch
):
    index_sizes = []
    original_neighbours = retrieval.CorpusIndex.neighbours

    def spy_neighbours(index, seeds, eligible):
        index_sizes.append(sum(len(row["index"]) for row in index._shards.collect()))
        return original_neighbours(index, seeds, eligible)

    documents_df = make_documents_df(
        spark,
        [
            None,
            "",
            *(f"All {generate_text(seed % 25, 10 + seed % 25)}" for seed in range(30)),
        ],
    )
    expected = sorted(
        pack_by_retrieval(
            documents_df, tokenizer_path(), 2, window=300, shard_bytes=500
        ).collect()
    )
    monkeypatch.setattr(packing, "TOKENS_WORTH_DROPPING", 0)
    monkeypatch.setattr(retrieval.CorpusIndex, "neighbours", spy_neighbours)
    assert (
        sorted(
            pack_by_retrieval(
                documents_df, tokenizer_path(), 2, window=300, shard_bytes=500
            ).collect()
        )
        == expected
    )
    assert len(set(index_sizes)) > 2 and index_sizes[-1] < index_sizes[0] / 2
