"""Brute-force DuckDB reference implementations of two built-in queries, for independently verifying their results."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

BENCHMARK_WINDOW_HITS_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS span
    FROM benchmark
    WHERE span > 0
), item_windows AS (
    SELECT item_id, unnest([words[i:i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS phrase FROM items
), positions AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), doc_windows AS (
    SELECT doc, place, ahead[1:span] AS phrase
    FROM positions JOIN (SELECT DISTINCT span FROM items) ON span <= len(ahead)
), hits AS (
    SELECT doc, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM (
        SELECT doc, item_id, unnest(range(place, place + len(phrase))) AS hit
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

SHINGLE_COMPONENTS_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW five AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
), sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc AS source, b.doc AS target
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc AS other FROM docs
    UNION
    SELECT doc, target FROM reached JOIN links ON source = other
)
SELECT own.doc_id, (SELECT count(*) FROM sets WHERE sets.doc = own.doc) AS n_shingles,
       min(others.doc_id) AS component_id, own.doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs own JOIN reached USING (doc) JOIN docs others ON others.doc = other
GROUP BY own.doc, own.doc_id
"""
